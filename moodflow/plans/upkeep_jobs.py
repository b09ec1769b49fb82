"""Jobs that keep stored counts small, right and available to the dashboard's database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.scoring import Lexicon
from moodflow.operators import upkeep
from moodflow.operators.backfill import backfill
from moodflow.session import fresh_dir
from moodflow.sources import archive
from moodflow.sources.counts import merged_history
from moodflow.sources.tables import read_balanced, read_table
from moodflow.sources.versions import publish_version, read_latest


def count_history_compaction(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """The latest day of stored counts in 2-second windows, everything older in hours.

    Published as a new version under ``target``, so readers see either the
    counts before or those after, never a mixture.
    """
    compacted = upkeep.compact_history(merged_history(spark, d))
    target = target or fresh_dir(spark, "compacted-counts")
    publish_version(spark, target, compacted.write.parquet)
    return read_latest(spark, target).select(
        "table_name", "window_start", "window_end", "term", "sentiment", "count")


def lexicon_update_corrections(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """What the last 30 days of lexicon entries change in the archive counts.

    ``target`` holds archive counts made with the lexicon of before (made here
    if none is given); the changes are added to them once.
    """
    lexicon = read_table(spark, d, "lexicon")
    before = upkeep.lexicon_before(lexicon)
    lines = read_balanced(spark, d, "archive_lines")
    if target is None:
        target = fresh_dir(spark, "archive-counts")
        backfill(spark, lines, before, target)
    posts = archive.parse_posts(lines).select("line_id", "text", "created_at")
    path = fresh_dir(spark, "count-changes")
    upkeep.relabelling_changes(posts, Lexicon.load(before), Lexicon.load(lexicon)).write.parquet(path)
    changes = spark.read.parquet(path)
    latest = lexicon.agg(F.max("added_at").cast("string")).first()[0]
    upkeep.apply_changes(spark, target, changes, f"lexicon {latest}")
    return changes


def apply_delete_notices(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Take the posts that delete notices name out of the stored posts and the archive counts.

    Writes ``{target}/posts``, the archived posts without the deleted ones, and
    ``{target}/counts``, the archive counts without them. Returns each id named
    with its notices and the post lines it removed.
    """
    lines, lexicon = read_balanced(spark, d, "archive_lines"), read_table(spark, d, "lexicon")
    target = target or fresh_dir(spark, "deletions")
    upkeep.delete_notices(lines).write.parquet(f"{target}/notices")
    notices = spark.read.parquet(f"{target}/notices")
    posts = archive.parse_posts(lines)
    posts.join(notices, "post_id", "left_anti").write.parquet(f"{target}/posts")
    (posts.select("line_id", "post_id", "text", "created_at").join(notices, "post_id", "left_semi")
          .write.parquet(f"{target}/deleted"))
    deleted = spark.read.parquet(f"{target}/deleted")

    backfill(spark, lines, lexicon, f"{target}/counts")
    changes = upkeep.deletion_changes(deleted, Lexicon.load(lexicon))
    upkeep.apply_changes(spark, f"{target}/counts", changes, "delete notices")
    removed = deleted.groupBy("post_id").agg(F.count(F.lit(1)).alias("removed_lines"))
    return notices.join(removed, "post_id", "left").select(
        "post_id", "notices", F.coalesce("removed_lines", F.lit(0)).alias("removed_lines"))


def count_database_load(spark: SparkSession, d: str, write: upkeep.TableWriter | None = None) -> DataFrame:
    """Load the merged counts into the dashboard's three database tables through ``write``.

    Without a writer the tables are kept as folders. Rows that the database
    cannot hold are set aside whole. Returns every row and whether it was loaded.
    """
    target = fresh_dir(spark, "database-load")
    upkeep.database_rows(merged_history(spark, d)).write.parquet(f"{target}/rows")
    rows = spark.read.parquet(f"{target}/rows")
    rows.where("NOT loaded").write.parquet(f"{target}/set-aside")
    upkeep.load_database(rows, write or upkeep.folder_writer(f"{target}/tables"), "history")
    return rows
