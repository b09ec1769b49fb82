"""Count store upserts, connected components, the classifier and lexicon growth."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from moodflow.operators.graph import connected_components
from moodflow.operators.learn import Classifier, pool_ratings, post_labels, text_features, train_classifier
from moodflow.operators.store import WordCountStore
from moodflow.operators.subjects import subjects
from moodflow.plans import model_jobs, serving_jobs
from moodflow.sources.topic import classify_messages, distinct_messages, message_table
from tests.conftest import assert_same_rows


def _merged_words(spark, tables):
    return serving_jobs.count_history_merge(spark, tables).where("table_name = 'word_sentiment'").select(
        "window_end", F.col("term").alias("word"), "sentiment", "count")


def test_upsert_any_order_and_repeats(spark, odd):
    rows = spark.read.parquet(f"{odd}/word_sentiment.parquet")
    want = _merged_words(spark, odd).collect()
    store = WordCountStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    late = rows.where("batch_id % 3 = 0")
    early = rows.where("batch_id % 3 <> 0")
    store.apply(late)
    store.apply(early)
    store.apply(late)       # a replay changes nothing
    store.apply(rows)       # everything again
    assert_same_rows(store.compacted().collect(), want)
    assert store.version() == 4


def test_upsert_later_write_replaces(spark):
    schema = "equip_id long, run_id long, batch_id long, timestamp string, word string, " \
             "sentiment string, count string"
    first = spark.createDataFrame([(1, 1, 0, "2026-01-01 00:00:02", "a", "positive", "3"),
                                   (2, 1, 0, "2026-01-01 00:00:02", "b", "positive", "0")], schema)
    later = spark.createDataFrame([(9, 1, 0, "2026-01-01 00:00:02", "a", "positive", "5")], schema)
    store = WordCountStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    store.apply(later)
    store.apply(first)      # older write arrives after: ignored
    got = {(r.word, r["count"]) for r in store.compacted().collect()}
    assert got == {("a", 5), ("b", 0)}


@pytest.mark.parametrize("stop_at", ["compacted", "contrib", "batches", "versions"])
def test_a_stopped_apply_is_repeated_in_full(spark, monkeypatch, stop_at):
    schema = "equip_id long, run_id long, batch_id long, timestamp string, word string, " \
             "sentiment string, count string"
    first = spark.createDataFrame([(1, 1, 0, "2026-01-01 00:00:02", "a", "positive", "3")], schema)
    second = spark.createDataFrame([(2, 1, 1, "2026-01-02 00:00:02", "b", "positive", "4")], schema)
    store = WordCountStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    store.apply(first)
    write = DataFrameWriter.parquet

    def stop_after(self, path, *args, **kwargs):
        if stop_at == "versions" and "versions" in path:
            raise InterruptedError
        write(self, path, *args, **kwargs)
        if f"/{stop_at}" in path:
            raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stop_after)
        with pytest.raises(InterruptedError):
            store.apply(second)
    assert {(r.word, r["count"]) for r in store.compacted().collect()} == {("a", 3)}
    days = store._days()
    store.apply(second)
    assert {(r.word, r["count"]) for r in store.compacted().collect()} == {("a", 3), ("b", 4)}
    assert store._days()["20260101"] == days["20260101"]   # an untouched day is not rewritten
    assert store.applied_batches().count() == 2


def test_registered_upsert_equals_merge(spark, small):
    assert_same_rows(model_jobs.count_store_upsert(spark, small).collect(),
                     _merged_words(spark, small).collect())


def test_connected_components(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y"), ("d", "d"), ("e", "c")],
                                  "src string, dst string")
    got = {(r.node, r.cluster, r.size) for r in connected_components(spark, edges).collect()}
    assert got == {("a", "a", 4), ("b", "a", 4), ("c", "a", 4), ("e", "a", 4),
                   ("x", "x", 2), ("y", "x", 2)}


def test_long_chain_converges(spark):
    n = 400
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)], "src long, dst long")
    got = connected_components(spark, edges).select("cluster", "size").distinct().collect()
    assert [(r.cluster, r.size) for r in got] == [(0, n + 1)]


def test_classifier_labels_every_post_consistently(spark, small):
    labels = model_jobs.learned_sentiment_classifier(spark, small)
    posts = spark.read.parquet(f"{small}/archive_lines.parquet")
    from moodflow.sources import archive
    parsed = archive.parse_posts(posts)
    joined = labels.join(parsed.select("line_id", "text"), "line_id")
    assert joined.count() == parsed.count()
    assert joined.where(~F.col("sentiment").isin("positive", "neutral", "negative")).count() == 0
    # identical texts get identical labels
    assert joined.groupBy("text").agg(F.countDistinct("sentiment").alias("n")).where("n > 1").count() == 0


def test_classifier_held_out_quality(spark, data_root):
    report = model_jobs.classifier_report(spark, f"{data_root}/sf0.1").first()
    assert report.held_out_posts > 50
    assert report.classifier_agreement >= max(0.5, report.lexicon_agreement)


def test_post_labels_skip_ties_and_take_the_first_text(spark):
    # made-up ratings
    schema = "rating_id long, post_id long, text string, rating string"
    new = spark.createDataFrame([(5, 1, "new text", " Positive "), (6, 2, "tied", "negative"),
                                 (7, 3, "unusable", "great"), (8, 4, "x", None)], schema)
    old = spark.createDataFrame([(1, 1, "old text", "positive"), (2, 1, "old text", "neutral"),
                                 (3, 2, "tied", "neutral")], schema)
    got = [tuple(r) for r in post_labels(pool_ratings(new, old)).collect()]
    assert got == [(1, "new text", "positive")]


def test_a_saved_classifier_labels_a_stream_alike(spark, tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model_jobs.learned_sentiment_classifier(spark, tiny, folder)
    labels = model_jobs.stream_learned_labels(spark, tiny, f"{folder}/model").collect()
    posts = distinct_messages(message_table(spark, tiny).where("topic = 'posts'"))
    posts = classify_messages(posts).where("status = 'post'").select("kafka_partition", "msg_offset", "text")
    outside = Classifier.load(spark, f"{folder}/model").predict(posts, key="msg_offset").drop("text")
    assert len(labels) > 50
    assert_same_rows(labels, outside.collect())


def test_fitting_takes_a_task_per_core_and_labels_follow_the_model(spark):
    # made-up ratings
    moods = {"positive": "lovely sunny \u2764", "negative": "awful rainy", "neutral": "plain"}
    rows = [(i, i, f"{moods[mood]} word{i}", mood) for i, mood in enumerate(list(moods) * 20)]
    rated = spark.createDataFrame(rows, "rating_id long, post_id long, text string, rating string")
    lexicon = spark.createDataFrame([(1, "lovely", "polarity", 50.0)],
                                    "lexicon_id long, term string, kind string, weight double")
    cores, tracker = spark.sparkContext.defaultParallelism, spark.sparkContext.statusTracker()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    spark.sparkContext.setJobGroup("fitting", "fit a classifier")
    try:
        classifier, _ = train_classifier(pool_ratings(rated), lexicon)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("fitting")
              for s in tracker.getJobInfo(j).stageIds]
    passes = [s.numTasks for s in stages if s and s.name.startswith("treeAggregate")]
    assert passes and max(passes) <= cores

    posts = rated.select("post_id", "text").unionByName(spark.createDataFrame(
        [(100, ""), (101, "unknown words only"), (102, "lovely awful lovely")], "post_id long, text string"))
    given = {r.post_id: r.sentiment for r in classifier.predict(posts, key="post_id").collect()}
    model = classifier.model.transform(text_features(posts, classifier.lex, key="post_id"))
    assert given == {r.post_id: ("positive", "neutral", "negative")[int(r.prediction)]
                     for r in model.select("post_id", "prediction").collect()}
    assert {given[i] for i in range(60)} == set(moods)


def test_subjects_are_told_apart(spark):
    about = [["river", "bridge", "harbour", "boats"], ["engine", "wheels", "garage", "brakes"]]
    rows = [(about[i % 2][i // 2 % 4:] + about[i % 2][:2] + ["lovely"], ("positive", "negative")[i % 2])
            for i in range(200)] + [(["so"], "neutral"), ([], "neutral")]
    rows += [([f"filler{i}"], "neutral") for i in range(4000)]
    posts = spark.createDataFrame(rows, "words array<string>, sentiment string")
    opinions = spark.createDataFrame([("lovely",)], "term string")
    found = {r.topic: r for r in subjects(posts, opinions, topics=2).collect()}
    assert found[None].posts == 4002 and found[None].terms is None
    assert sorted((sorted(r.terms[:4]), r.posts, r.net) for t, r in found.items() if t) == [
        (sorted(about[0]), 100, 1.0), (sorted(about[1]), 100, -1.0)]
    assert subjects(posts.limit(0), opinions).count() == 0


def test_lexicon_expansion_grows_from_seeds(spark, small):
    grown = model_jobs.lexicon_expansion(spark, small)
    seeds = grown.where("round = 0").count()
    new = grown.where("round > 0")
    assert seeds > 0 and new.count() > 0
    assert new.where("weight < -100 OR weight > 100 OR support < 5").count() == 0
    assert grown.groupBy("term").count().where("count > 1").count() == 0


def test_count_table_ddl_and_stored_layout(spark, small):
    import uuid

    from moodflow.sources.counts import create_count_tables, merge_history, to_stored_layout
    from moodflow.plans import archive_jobs
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    db = f"counts_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    names = create_count_tables(spark, location, db)
    assert len(names) == 3 and spark.table(names[0]).count() == 0
    # typed counts -> stored text layout -> merged history gives the counts back
    counts = archive_jobs.label_window_counts(spark, small).where("window_end IS NOT NULL")
    per_window = F.unix_seconds("window_end")
    stored = to_stored_layout(counts, "sentiment", 1, per_window).withColumn(
        "equip_id", F.monotonically_increasing_id())
    assert_same_rows(merge_history(stored, "sentiment").drop("term").collect(), counts.collect())
