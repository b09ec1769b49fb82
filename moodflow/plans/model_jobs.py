"""Jobs for scoring quality, learned models, approximations and the count store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.scoring import Lexicon, resolve_lexicon
from moodflow.operators import approx
from moodflow.operators.enrich import distinct_posts, enrich, word_occurrences
from moodflow.operators.learn import (Classifier, expand_lexicon, pool_ratings, text_features,
                                      train_classifier, usable_ratings)
from moodflow.operators.replay import publish_to_files, replay_messages
from moodflow.operators.store import WordCountStore
from moodflow.operators.subjects import subjects
from moodflow.plans import topic_jobs
from moodflow.session import fresh_dir
from moodflow.sources import archive
from moodflow.sources.tables import read_balanced, read_table
from moodflow.streaming import consumer, queries

log = logging.getLogger(__name__)


def _posts(spark: SparkSession, d: str) -> DataFrame:
    return archive.parse_posts(read_balanced(spark, d, "archive_lines"))


def _lexicon_df(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "lexicon")


def scorer_agreement(spark: SparkSession, d: str) -> DataFrame:
    """Confusion counts between human ratings and the lexicon scorer's labels."""
    ratings = usable_ratings(read_balanced(spark, d, "rated_posts"))
    scored = text_features(ratings, Lexicon.load(_lexicon_df(spark, d)), key="rating_id")
    return (scored.groupBy("rating", F.col("lexicon_label").alias("predicted"))
                  .agg(F.count(F.lit(1)).alias("ratings")))


def learned_sentiment_classifier(spark: SparkSession, d: str, model_dir: str | None = None) -> DataFrame:
    """Learn from human ratings, save the model and its held-out report, label every post line."""
    clf, report = train_classifier(pool_ratings(read_table(spark, d, "rated_posts")), _lexicon_df(spark, d))
    log.info("held-out agreement: %s", report.first())
    path = model_dir or fresh_dir(spark, "classifier")
    clf.save(f"{path}/model")
    report.write.parquet(f"{path}/report")
    return clf.predict(_posts(spark, d).select("line_id", "text")).select("line_id", "sentiment")


def _train_on_all_ratings(spark: SparkSession, d: str) -> tuple[Classifier, DataFrame]:
    ratings = pool_ratings(read_table(spark, d, "rated_posts"), read_table(spark, d, "past_ratings"))
    return train_classifier(ratings, _lexicon_df(spark, d))


def classifier_report(spark: SparkSession, d: str) -> DataFrame:
    """How often the learned classifier and the lexicon scorer agree with people on held-out posts."""
    return _train_on_all_ratings(spark, d)[1]


def stream_learned_labels(spark: SparkSession, d: str, model_dir: str | None = None) -> DataFrame:
    """Arriving posts labelled by a saved classifier.

    ``model_dir`` names a saved classifier; without it one is learned from all
    ratings and saved first. The stream only loads it.
    """
    target = fresh_dir(spark, "learned-labels")
    if model_dir is None:
        model_dir = f"{target}/model"
        _train_on_all_ratings(spark, d)[0].save(model_dir)
    job = queries.learned_labels_job(target, Classifier.load(spark, model_dir))
    consumer.run_to_end(topic_jobs.message_stream(spark, d), job, f"{target}/_checkpoint")
    return consumer.stored_output(spark, target, queries.LEARNED_LABELS).drop("run_id", "batch_id")


def lexicon_expansion(spark: SparkSession, d: str) -> DataFrame:
    """The lexicon grown by propagating polarity through word neighbourhoods."""
    from moodflow.functions.text import words
    lists = _posts(spark, d).select(words(F.col("text")).alias("words"))
    return expand_lexicon(spark, lists, _lexicon_df(spark, d))


def _distinct_scored(spark: SparkSession, d: str) -> DataFrame:
    e = enrich(_posts(spark, d).select("line_id", "post_id", "text", "created_at"),
               Lexicon.load(_lexicon_df(spark, d)))
    return distinct_posts(e.select("line_id", "post_id", "created_at", "polarity"))


def approx_distinct_posters_hourly(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct posting accounts per hour."""
    return approx.distinct_posters_hourly(
        distinct_posts(_posts(spark, d).select("line_id", "post_id", "created_at", "user_id")))


def approx_top_words(spark: SparkSession, d: str) -> DataFrame:
    """Words holding at least 1% of their label's word occurrences."""
    e = enrich(_posts(spark, d).select("line_id", "text"), Lexicon.load(_lexicon_df(spark, d)))
    return approx.heavy_words(word_occurrences(e))


def approx_polarity_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate hourly median and 90th percentile of polarity."""
    return approx.polarity_quantiles(_distinct_scored(spark, d))


def count_store_upsert(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Upsert the stored word counts into a compacted table; return the table."""
    store = WordCountStore(spark, root or fresh_dir(spark, "word-store"))
    store.apply(read_table(spark, d, "word_sentiment"))
    return store.compacted()


def archive_to_topic(spark: SparkSession, d: str, topic_dir: str | None = None) -> DataFrame:
    """Replay every non-empty archived line as an unkeyed message; report the count."""
    messages = replay_messages(read_balanced(spark, d, "archive_lines"))
    path = topic_dir or fresh_dir(spark, "posts-topic")
    published = publish_to_files(messages, path)
    log.info("published %d lines to %s", published, path)
    return spark.read.parquet(path).select("line_id", "value")


def discussion_topics(spark: SparkSession, d: str) -> DataFrame:
    """What distinct posts talk about, in ten topics, and the sentiment of each."""
    lexicon, path = _lexicon_df(spark, d), fresh_dir(spark, "subjects")
    posts = enrich(_posts(spark, d).select("line_id", "post_id", "text"), Lexicon.load(lexicon))
    # The topic model reads its posts many times: parse and label them once.
    distinct_posts(posts.select("line_id", "post_id", "words", "sentiment")).write.parquet(path)
    return subjects(spark.read.parquet(path), resolve_lexicon(lexicon))
