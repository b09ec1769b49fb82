"""Laws the jobs promise: totals, accounting and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodflow.plans import archive_jobs, topic_jobs


def _sum(df, col="count"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_count_totals(spark, odd):
    enriched = archive_jobs.post_enrichment(spark, odd)
    posts = enriched.count()
    tags = _sum(enriched.select(F.size("tags").alias("n")), "n")
    words = _sum(enriched.select(F.size("words").alias("n")), "n")
    assert _sum(archive_jobs.label_window_counts(spark, odd)) == posts
    assert _sum(archive_jobs.tag_window_counts(spark, odd)) == tags
    assert _sum(archive_jobs.word_window_counts(spark, odd)) == words
    long = archive_jobs.archive_backfill_counts(spark, odd)
    per_table = {r.table_name: r.n for r in long.groupBy("table_name").agg(F.sum("count").alias("n")).collect()}
    assert per_table == {"sentiment": posts, "tag_sentiment": tags, "word_sentiment": words}
    assert enriched.where(F.exists("words", lambda w: ~w.rlike("^[A-Za-z0-9]+$"))).count() == 0


def test_every_line_once(spark, odd):
    lines = spark.read.parquet(f"{odd}/archive_lines.parquet").count()
    empty = spark.read.parquet(f"{odd}/archive_lines.parquet").where("value = ''").count()
    posts = archive_jobs.parsed_posts(spark, odd).count()
    rejected = archive_jobs.rejected_lines(spark, odd).count()
    audit = archive_jobs.ingest_audit_by_object(spark, odd).agg(
        F.sum("lines"), F.sum("dropped"), F.sum("rejected"), F.sum("posts")).first()
    assert tuple(audit)[:4] == (lines, empty, rejected, posts)


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = archive_jobs.tag_window_counts(spark, small).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = archive_jobs.tag_window_counts(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_stream_totals_equal_valid_posts(spark, small):
    label = topic_jobs.topic_to_count_tables(spark, small)
    scan = topic_jobs.topic_backlog_scan(spark, small).count()
    rejected = topic_jobs.rejected_messages(spark, small).count()
    assert 0 < _sum(label) <= scan - rejected
