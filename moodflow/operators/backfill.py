"""Batch backfill: rebuild the three count tables from the archive.

Counts are keyed by the posts' own creation time (2-second windows), so a
backfill is deterministic and can be re-run: each run publishes a new version
that readers take in place of the earlier one. Rejected lines are quarantined
beside them with their reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.scoring import Lexicon
from moodflow.operators.enrich import (SENTIMENT, TAG_SENTIMENT, WORD_SENTIMENT, all_counts,
                                       enrich, with_window)
from moodflow.sources import archive
from moodflow.sources.versions import latest_path, publish_version

TERM_COLUMN = {SENTIMENT: None, TAG_SENTIMENT: "tag", WORD_SENTIMENT: "word"}

# Posts that one task counts; each brings the task's hash tables a row per tag and word.
POSTS_PER_TASK = 20_000


def counts_by_window(posts: DataFrame, lex: Lexicon, per_task: int = POSTS_PER_TASK) -> DataFrame:
    """``all_counts`` of posts (``line_id, text, created_at``) in their creation-time windows.

    Few words occur twice in a 2-second window, so the counts have nearly as
    many rows as the posts have words. Posts are brought together by window
    and counted there, and the counts themselves are never shuffled. Posts
    without a time, and windows of more than ``per_task`` posts, would all go
    to one task; they are counted where they are and then added up.
    """
    windowed = with_window(posts, "created_at")
    window = F.unix_micros("window_end")
    crowded = [r.window for r in windowed.where("window_end IS NOT NULL").groupBy(window.alias("window"))
               .count().where(F.col("count") > per_task).collect()]
    apart = F.col("window_end").isNull() | window.isin(crowded)
    tasks = max(posts.sparkSession.sparkContext.defaultParallelism, posts.count() // per_task + 1)
    together = windowed.where(~apart).repartition(tasks, "window_end")
    return (all_counts(enrich(together, lex, outside=("window_end",)))
            .unionByName(all_counts(enrich(windowed.where(apart), lex))))


def backfill(spark: SparkSession, lines: DataFrame, lexicon: DataFrame, target: str) -> DataFrame:
    """Write the three count tables and the quarantined lines as a new version under ``target``.

    Each run writes ``{target}/version=<id>/counts`` (the three tables as
    ``table_name=sentiment|tag_sentiment|word_sentiment`` partitions, written
    by one job) and ``.../rejects``, then records the
    version in ``{target}/_versions``; readers take the latest recorded
    version, so a new backfill replaces the earlier output for every reader
    without files being rewritten in place, and a failed run is never read.
    Lines are classified once and kept (memory, spilling to disk) while both
    outputs are written. Returns the counts read back in long form
    ``table_name, window_end, term, sentiment, count``.
    """
    # kept rows carry the raw line only when it is rejected (rejects are rare)
    classified = (archive.classify(lines.select("line_id", "value"))
                  .where(F.col("status").isin(archive.POST, archive.REJECTED))
                  .select("line_id", "status", "reason",
                          F.when(F.col("status") == archive.REJECTED, F.col("value")).alias("value"),
                          "text", "created_at")
                  .persist(StorageLevel.MEMORY_AND_DISK))

    def write(out: str) -> None:
        (classified.where(F.col("status") == archive.REJECTED).select("line_id", "reason", "value")
                   .write.parquet(f"{out}/rejects"))
        posts = classified.where(F.col("status") == archive.POST).select("line_id", "text", "created_at")
        counts_by_window(posts, Lexicon.load(lexicon)).write.partitionBy("table_name").parquet(f"{out}/counts")

    try:
        publish_version(spark, target, write)
    finally:
        classified.unpersist()
    return read_backfill(spark, target)


def read_table_of(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One backfilled table with its own term column (``tag`` or ``word``)."""
    rows = spark.read.parquet(f"{latest_path(spark, target)}/counts/table_name={name}")
    term = TERM_COLUMN[name]
    return rows.withColumnRenamed("term", term) if term else rows.drop("term")


def read_backfill(spark: SparkSession, target: str) -> DataFrame:
    """The three backfilled tables of the latest version, in long form."""
    return spark.read.parquet(f"{latest_path(spark, target)}/counts").select(
        "table_name", "window_end", "term", "sentiment", "count")
