"""Compaction, corrections and deletions of stored counts, and loads into a database."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from moodflow.functions.scoring import Lexicon
from moodflow.operators import upkeep
from moodflow.operators.backfill import backfill, read_backfill
from moodflow.operators.enrich import all_counts, enrich
from moodflow.plans import archive_jobs, serving_jobs, topic_jobs, upkeep_jobs
from moodflow.sources import archive
from moodflow.sources.versions import read_latest
from moodflow.streaming import queries
from tests.conftest import assert_same_rows

COUNTS = "table_name string, window_end timestamp, term string, sentiment string, count long"
LEXICON = "lexicon_id long, term string, kind string, weight int, added_at timestamp"


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_older_days_are_summed_into_hours(spark):
    counts = spark.createDataFrame([
        ("sentiment", datetime(2026, 1, 1, 10, 0, 2), None, "positive", 1),
        ("sentiment", datetime(2026, 1, 1, 11, 0, 0), None, "positive", 2),    # starts at 10:59:58
        ("sentiment", datetime(2026, 1, 2, 0, 0, 0), None, "positive", 4),     # starts the day before
        ("word_sentiment", datetime(2026, 1, 2, 0, 0, 2), "a", "negative", 8),
        ("word_sentiment", None, "a", "negative", 16)], COUNTS)
    got = {(r.window_start, r.window_end, r["count"]) for r in upkeep.compact_history(counts).collect()}
    assert got == {
        (datetime(2026, 1, 1, 10), datetime(2026, 1, 1, 11), 3),
        (datetime(2026, 1, 1, 23), datetime(2026, 1, 2), 4),
        (datetime(2026, 1, 2), datetime(2026, 1, 2, 0, 0, 2), 8),
        (None, None, 16)}


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_compaction_keeps_totals_and_settles(spark, request, scale):
    tables = request.getfixturevalue(scale)
    once = upkeep_jobs.count_history_compaction(spark, tables)
    assert_same_rows(upkeep.compact_history(once).select(once.columns).collect(), once.collect())

    def totals(counts):
        return counts.groupBy("table_name", "term", "sentiment").agg(F.sum("count")).collect()
    assert_same_rows(totals(once), totals(serving_jobs.count_history_merge(spark, tables)))


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_corrected_counts_equal_a_rebuild(spark, request, scale):
    tables = request.getfixturevalue(scale)
    lexicon = spark.read.parquet(f"{tables}/lexicon.parquet")
    lines = spark.read.parquet(f"{tables}/archive_lines.parquet")
    target = folder()
    backfill(spark, lines, upkeep.lexicon_before(lexicon), target)
    want = archive_jobs.archive_backfill_counts(spark, tables).collect()
    for _ in range(2):   # the second update is the same and changes nothing
        changes = upkeep_jobs.lexicon_update_corrections(spark, tables, target)
        assert_same_rows(read_backfill(spark, target).collect(), want)
    assert changes.where("change = 0").isEmpty()
    per_term = changes.groupBy("table_name", "window_end", "term").agg(F.sum("change").alias("sum"))
    assert per_term.where("sum <> 0").isEmpty()


def test_changes_are_added_after_one_shuffle(spark):
    noon = datetime(2026, 1, 1, 12)
    counts = spark.createDataFrame([
        ("sentiment", noon, None, "positive", 2), ("sentiment", None, None, "positive", 3),
        ("word_sentiment", noon, "a", "positive", 1), ("word_sentiment", noon, "b", "positive", 4)], COUNTS)
    changes = spark.createDataFrame([
        ("sentiment", None, None, "positive", -1), ("word_sentiment", noon, "a", "positive", -1),
        ("word_sentiment", None, "a", "negative", 1)], COUNTS.replace("count long", "change long"))
    got = upkeep.add_changes(counts, changes)
    assert_same_rows(got.collect(), [
        ("sentiment", noon, None, "positive", 2), ("sentiment", None, None, "positive", 2),
        ("word_sentiment", noon, "b", "positive", 4), ("word_sentiment", None, "a", "negative", 1)])
    # No task holds the counts that it reads: nothing is added up before the shuffle.
    plan = upkeep.add_changes(counts, changes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1], plan


def test_delete_notices_remove_every_copy(spark):
    def notice(post_id):
        return json.dumps({"delete": {"status": {"id": post_id}}})

    def post(post_id, text="good #day"):
        return json.dumps({"id": post_id, "text": text, "created_at": "2026-01-01 00:00:00"})
    # made-up archive lines: a notice may come before its post, twice, or without one
    values = [notice(1), post(1), post(1), post(2), notice(1), notice(3), notice("2"), post(None),
              json.dumps({"delete": {}}), json.dumps({"text": "x", "delete": {"status": {"id": 2}}}), "", "{"]
    tables = folder()
    (spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
          .write.parquet(f"{tables}/archive_lines.parquet"))
    (spark.createDataFrame([(1, "good", "polarity", 50, datetime(2026, 1, 1))], LEXICON)
          .write.parquet(f"{tables}/lexicon.parquet"))
    target = folder()
    got = upkeep_jobs.apply_delete_notices(spark, tables, target).collect()
    assert {tuple(r) for r in got} == {(1, 2, 2), (3, 1, 0)}
    assert {r.line_id for r in spark.read.parquet(f"{target}/posts").collect()} == {3, 7, 9}
    labels = read_backfill(spark, f"{target}/counts").where("table_name = 'sentiment'")
    assert {(r.sentiment, r["count"]) for r in labels.collect()} == {("positive", 2), ("neutral", 1)}


def test_rows_too_wide_for_the_database_are_set_aside(spark):
    noon = datetime(2026, 1, 1, 12)
    counts = spark.createDataFrame([
        ("sentiment", noon, None, "positive", 7), ("word_sentiment", noon, "\U0001F642" * 300, "neutral", 1),
        ("word_sentiment", noon, "b" * 301, "neutral", 2), ("tag_sentiment", None, "#c", "neutral", 3)], COUNTS)
    rows = upkeep.database_rows(counts)
    written = {}

    def record(rows, table_name, load):
        written[table_name, load] = [tuple(r) for r in rows.collect()]
    upkeep.load_database(rows, record, "a")
    assert written == {("sentiment", "a"): [("2026-01-01 12:00:00", "positive", "7")],
                       ("tag_sentiment", "a"): [],
                       ("word_sentiment", "a"): [("2026-01-01 12:00:00", "\U0001F642" * 300, "neutral", "1")]}
    assert {r["count"] for r in rows.where("NOT loaded").collect()} == {"2", "3"}


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_replayed_archive_is_counted_once(spark, request, scale):
    tables, target = request.getfixturevalue(scale), folder()
    posts = archive.parse_posts(spark.read.parquet(f"{tables}/archive_lines.parquet"))
    labelled = enrich(posts, Lexicon.load(spark.read.parquet(f"{tables}/lexicon.parquet")))
    want = all_counts(labelled.withColumn("window_end", F.lit(0))).drop("window_end").collect()
    for _ in range(2):   # going on after the end adds nothing
        assert_same_rows(topic_jobs.archive_replay_to_dashboard(spark, tables, target).collect(), want)
    assert read_latest(spark, f"{target}/view").count() == 3
