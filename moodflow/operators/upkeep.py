"""Upkeep of stored counts: compaction, corrections, deletions and database loads.

Counts are in long form: ``table_name, window_end, term, sentiment, count``,
with a null term for label counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.scoring import Lexicon, score
from moodflow.functions.timebuckets import format_utc, hour_start, utc_day, window_start_of_end
from moodflow.operators.backfill import read_backfill
from moodflow.operators.enrich import all_counts, with_text_features, with_window
from moodflow.operators.fence import fence
from moodflow.sources import archive
from moodflow.sources.counts import TERM_COLUMN
from moodflow.sources.versions import has_update, publish_version

COUNT_KEYS = ["table_name", "window_end", "term", "sentiment"]

# Stored counts that one task corrects.
COUNTS_PER_TASK = 300_000

# Widest text that the database's columns hold, in characters.
MAX_TERM, MAX_SENTIMENT = 300, 25

# Writes the rows of one load of one table, in place of what an earlier call
# with the same table and load wrote: (rows, table name, load name).
TableWriter = Callable[[DataFrame, str, str], None]


def compact_history(counts: DataFrame) -> DataFrame:
    """Keep the latest UTC day of counts in its windows and sum older ones into hours.

    Adds ``window_start``. Counts compacted before, which have that column
    already, can be compacted again. Rows without a time stay as they are.
    """
    if "window_start" not in counts.columns:
        counts = counts.withColumn("window_start", window_start_of_end(F.col("window_end")))
    start = F.col("window_start")
    latest_day = counts.select(F.max(utc_day(start))).scalar()
    older = utc_day(start) < latest_day
    hour = hour_start(start)
    return (counts.withColumns({
                "window_start": F.when(older, hour).otherwise(start),
                "window_end": F.when(older, hour + F.make_dt_interval(hours=F.lit(1)))
                               .otherwise(F.col("window_end"))})
            .groupBy("table_name", "window_start", "window_end", "term", "sentiment")
            .agg(F.sum("count").alias("count")))


def lexicon_before(lexicon: DataFrame, days: int = 30) -> DataFrame:
    """The lexicon's entries as they were ``days`` before its latest addition."""
    latest = lexicon.select(F.max("added_at")).scalar()
    return lexicon.where(F.col("added_at") <= latest - F.make_dt_interval(F.lit(days)))


def relabelling_changes(posts: DataFrame, old: Lexicon, new: Lexicon) -> DataFrame:
    """What a new lexicon changes in the archive counts: ``COUNT_KEYS`` and ``change``, never 0.

    ``posts`` has ``line_id, text, created_at``. Posts that keep their label
    are left out before anything is counted.
    """
    featured = with_text_features(posts)
    before = score(featured, old).select(*featured.columns, F.col("sentiment").alias("before"))
    both = fence(score(before, new).select("created_at", "tags", "words", "before",
                                           F.col("sentiment").alias("after")))
    moves = F.array(F.struct(F.col("after").alias("sentiment"), F.lit(1).alias("weight")),
                    F.struct(F.col("before").alias("sentiment"), F.lit(-1).alias("weight")))
    moved = both.where("before <> after").select("created_at", "tags", "words", F.inline(moves))
    return _as_changes(all_counts(with_window(moved, "created_at"), "weight"))


def _as_changes(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("count") != 0).withColumnRenamed("count", "change")


def add_changes(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """``counts`` with ``changes`` added, without those that become 0.

    A count meets one change at most, so they are brought together first and
    then added; adding within the files that are read would hold every count
    in memory and save no shuffled row.
    """
    tasks = max(counts.sparkSession.sparkContext.defaultParallelism, counts.count() // COUNTS_PER_TASK + 1)
    return (counts.unionByName(changes.withColumnRenamed("change", "count"))
                  .repartition(tasks, *COUNT_KEYS)
                  .groupBy(*COUNT_KEYS).agg(F.sum("count").alias("count"))
                  .where(F.col("count") != 0))


def apply_changes(spark: SparkSession, target: str, changes: DataFrame, update: str) -> None:
    """Publish the archive counts under ``target`` with ``changes`` added, once for each ``update``."""
    if has_update(spark, target, update):
        return
    corrected = add_changes(read_backfill(spark, target), changes)
    publish_version(spark, target, lambda path: corrected.write.partitionBy("table_name")
                    .parquet(f"{path}/counts"), update)


def delete_notices(lines: DataFrame) -> DataFrame:
    """Post ids that the archive's delete notices name: ``post_id, notices``."""
    skipped = (archive.classify(lines.select("value"), keep_doc=True, keep_value=False)
               .where(F.col("status") == archive.SKIPPED))
    return (skipped.select(archive.integer_field(F.col("doc"), "$.delete.status.id").alias("post_id"))
                   .where(F.col("post_id").isNotNull())
                   .groupBy("post_id").agg(F.count(F.lit(1)).alias("notices")))


def deletion_changes(deleted: DataFrame, lex: Lexicon) -> DataFrame:
    """What taking out posts (``line_id, text, created_at``) changes in the archive counts."""
    labelled = fence(score(with_text_features(deleted), lex)).withColumn("weight", F.lit(-1))
    return _as_changes(all_counts(with_window(labelled, "created_at"), "weight"))


def database_rows(counts: DataFrame) -> DataFrame:
    """Counts as the text that the database stores, and whether it can hold them (``loaded``).

    Rows without a time, or with a term or label too wide for its column, do
    not fit; they are never cut.
    """
    fits = (F.col("window_end").isNotNull() & (F.char_length("sentiment") <= MAX_SENTIMENT)
            & (F.col("term").isNull() | (F.char_length("term") <= MAX_TERM)))
    return counts.select("table_name", format_utc(F.col("window_end")).alias("timestamp"), "term",
                         "sentiment", F.col("count").cast("string").alias("count"), fits.alias("loaded"))


def load_database(rows: DataFrame, write: TableWriter, load: str) -> None:
    """Write the fitting ``database_rows`` to the three count tables through ``write``."""
    for name, term in TERM_COLUMN.items():
        columns = ["timestamp", *([F.col("term").alias(term)] if term else []), "sentiment", "count"]
        write(rows.where(F.col("loaded") & (F.col("table_name") == name)).select(*columns), name, load)


def folder_writer(root: str) -> TableWriter:
    """A writer that keeps each load as a published table, ``{root}/{table name}/{load name}``."""
    def write(rows: DataFrame, table_name: str, load: str) -> None:
        publish_version(rows.sparkSession, f"{root}/{table_name}/{load}", rows.write.parquet)
    return write
