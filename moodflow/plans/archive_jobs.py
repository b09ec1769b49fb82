"""Jobs over the post archive: parsing, enrichment, counts and post analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.records import api_fields, to_delimited
from moodflow.functions.scoring import Lexicon, resolve_lexicon
from moodflow.functions.text import clean_text, hashtags, words
from moodflow.functions.timebuckets import bucket_end, bucket_start, hour_start
from moodflow.operators import analytics
from moodflow.operators.enrich import (distinct_posts, duplicate_post_ids, enrich,
                                       label_counts, tag_counts, tag_occurrences, with_window,
                                       word_counts, word_occurrences)
from moodflow.operators.keywords import match_campaigns, normalise_terms
from moodflow.operators.replay import publish_to_files
from moodflow.session import fresh_dir
from moodflow.sources import archive
from moodflow.sources.tables import read_balanced, read_table
from moodflow.sources.topic import to_payload


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_balanced(spark, d, "archive_lines")


def _posts(spark: SparkSession, d: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return archive.parse_posts(_lines(spark, d), keep)


def _lexicon(spark: SparkSession, d: str) -> Lexicon:
    return Lexicon.load(read_table(spark, d, "lexicon"))


def _enriched(spark: SparkSession, d: str, posts: DataFrame | None = None,
              fields: tuple[str, ...] = ()) -> DataFrame:
    """Enriched post lines carrying only ``line_id``, ``text`` and ``fields``.

    Narrowing before enrichment lets the parser skip fields a job never uses.
    """
    if posts is None:
        posts = _posts(spark, d).select("line_id", "text", *fields)
    return enrich(posts, _lexicon(spark, d))


def parsed_posts(spark: SparkSession, d: str) -> DataFrame:
    """Archived lines parsed into post records (one row per post line)."""
    return _posts(spark, d)


def rejected_lines(spark: SparkSession, d: str, rejects_dir: str | None = None) -> DataFrame:
    """Quarantine archived lines that cannot be read as posts, with the reason.

    The rejects (line, raw value, reason) are written as a table under
    ``rejects_dir`` (a fresh folder under the checkpoint root by default) and
    returned from it as ``line_id, reason``.
    """
    path = rejects_dir or fresh_dir(spark, "rejected-lines")
    archive.write_rejects(archive.rejected_lines(_lines(spark, d), with_value=True), path)
    return spark.read.parquet(path).select("line_id", "reason")


def ingest_audit_by_object(spark: SparkSession, d: str) -> DataFrame:
    """Every archived line accounted for per bucket and object."""
    return archive.ingest_audit(_lines(spark, d))


def lexicon_entries(spark: SparkSession, d: str) -> DataFrame:
    """The resolved scoring lexicon: one current entry per normalised term."""
    return resolve_lexicon(read_table(spark, d, "lexicon"))


def hashtag_extraction(spark: SparkSession, d: str) -> DataFrame:
    """Hashtags of each post line, from the raw text, in order."""
    return _posts(spark, d).select("line_id", hashtags(F.col("text")).alias("tags"))


def text_cleaning(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned text and words of each post line."""
    w = _posts(spark, d).select("line_id", words(F.col("text")).alias("words"))
    return w.select("line_id", clean_text(F.col("words")).alias("clean_text"), "words")


def polarity_scores(spark: SparkSession, d: str) -> DataFrame:
    """Lexicon polarity and label of each post line."""
    return _enriched(spark, d).select("line_id", "hits", "polarity", "sentiment")


def post_enrichment(spark: SparkSession, d: str) -> DataFrame:
    """Tags, words, polarity and label of every post line."""
    return _enriched(spark, d).select("line_id", "tags", "words", "polarity", "sentiment")


def tag_occurrences_job(spark: SparkSession, d: str) -> DataFrame:
    """One row per hashtag occurrence with the post's label."""
    return tag_occurrences(_enriched(spark, d))


def word_occurrences_job(spark: SparkSession, d: str) -> DataFrame:
    """One row per word occurrence with the post's label."""
    return word_occurrences(_enriched(spark, d))


def event_time_windows(spark: SparkSession, d: str) -> DataFrame:
    """The 2-second creation-time window of each dated post line."""
    p = _posts(spark, d).where(F.col("created_at").isNotNull())
    return p.select("line_id", bucket_start(F.col("created_at"), 2).alias("window_start"),
                    bucket_end(F.col("created_at"), 2).alias("window_end"))


def _windowed(spark: SparkSession, d: str) -> DataFrame:
    return with_window(_enriched(spark, d, fields=("created_at",)), "created_at")


def label_window_counts(spark: SparkSession, d: str) -> DataFrame:
    """Posts per 2-second creation-time window and label."""
    return label_counts(_windowed(spark, d))


def tag_window_counts(spark: SparkSession, d: str) -> DataFrame:
    """Tag occurrences per 2-second creation-time window, tag and label."""
    return tag_counts(_windowed(spark, d))


def word_window_counts(spark: SparkSession, d: str) -> DataFrame:
    """Word occurrences per 2-second creation-time window, word and label."""
    return word_counts(_windowed(spark, d))


def archive_backfill_counts(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Rebuild the three count tables from the archive by creation time.

    Writes ``sentiment``, ``tag_sentiment`` and ``word_sentiment`` (typed
    Parquet, replacing earlier backfill output) and the quarantined lines
    under ``target`` (a fresh folder under the checkpoint root by default),
    and returns the counts read back in long form.
    """
    from moodflow.operators.backfill import backfill
    target = target or fresh_dir(spark, "backfill")
    return backfill(spark, _lines(spark, d), read_table(spark, d, "lexicon"), target)


def duplicate_posts(spark: SparkSession, d: str) -> DataFrame:
    """Post ids archived on more than one post line."""
    return duplicate_post_ids(_posts(spark, d, keep=("bucket",)))


def _distinct_enriched(spark: SparkSession, d: str, *cols: str) -> DataFrame:
    """Distinct posts with the enrichment columns ``cols``.

    Posts are enriched first (row-local) and de-duplicated on the narrow
    projection, so the shuffle carries the few needed fields, not the text.
    """
    wanted = [c for c in ("post_id", *cols) if c in archive.POST_FIELDS and c != "text"]
    e = _enriched(spark, d, fields=tuple(dict.fromkeys(wanted))).select("line_id", "post_id", *cols)
    return distinct_posts(e)


def polarity_histogram(spark: SparkSession, d: str) -> DataFrame:
    """Distinct posts per tenth of polarity."""
    return analytics.polarity_histogram(_distinct_enriched(spark, d, "hits", "score_sum"))


def user_sentiment_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per account: distinct posts per label and mean polarity."""
    return analytics.user_profile(_distinct_enriched(spark, d, "user_id", "polarity", "sentiment"))


def top_posters(spark: SparkSession, d: str) -> DataFrame:
    """The 20 accounts with the most distinct posts, with their share."""
    return analytics.top_posters(distinct_posts(_posts(spark, d).select("line_id", "post_id", "user_id")))


def engagement_by_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Average favourites and retweets of distinct posts per label."""
    return analytics.engagement(
        _distinct_enriched(spark, d, "sentiment", "favorite_count", "retweet_count"))


def location_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Distinct posts per normalised account location and label."""
    return analytics.location_sentiment(_distinct_enriched(spark, d, "location", "sentiment"))


def top_words_by_label(spark: SparkSession, d: str) -> DataFrame:
    """The 20 most frequent words of each label across all post lines."""
    return analytics.top_words(word_occurrences(_enriched(spark, d)))


def tag_cooccurrence(spark: SparkSession, d: str) -> DataFrame:
    """Distinct posts carrying each unordered pair of different tags."""
    tagged = _posts(spark, d).select("line_id", "post_id", hashtags(F.col("text")).alias("tags"))
    p = distinct_posts(tagged)
    return analytics.tag_pairs(p)


def tag_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Tags grouped into connected components of frequent co-occurrence."""
    from moodflow.operators.graph import connected_components
    pairs = tag_cooccurrence(spark, d).where(F.col("posts") >= 3)
    return connected_components(spark, pairs.select(F.col("tag_a").alias("src"),
                                                    F.col("tag_b").alias("dst"))).select(
        F.col("node").alias("tag"), "cluster", "size")


def api_record_export(spark: SparkSession, d: str, topic_dir: str | None = None) -> DataFrame:
    """Each post line as the seven-field semicolon record of the API feed, published.

    Records are published as unkeyed messages to a flat-record topic folder
    (``topic_dir``, fresh under the checkpoint root by default; Kafka through
    ``sources.topic.write_topic``) and returned from it as ``line_id, record``.
    """
    docs = archive.post_documents(_lines(spark, d))
    records = docs.select("line_id", to_delimited(api_fields(F.col("doc"))).alias("record"))
    path = topic_dir or fresh_dir(spark, "flat-topic")
    publish_to_files(records.select("line_id", F.lit(None).cast("binary").alias("key"),
                                    to_payload(F.col("record")).alias("value")), path)
    return spark.read.parquet(path).select("line_id", F.col("value").cast("string").alias("record"))


def tracked_keyword_feed(spark: SparkSession, d: str, topic_dir: str | None = None) -> DataFrame:
    """Post lines mentioning campaign terms, with the number of terms matched.

    Each matching post is published once (with the campaigns it matches) to a
    tracked topic folder (``topic_dir``, fresh under the checkpoint root by
    default); the matches are returned as ``line_id, campaign, matched``.
    """
    terms = normalise_terms(read_table(spark, d, "track_terms"))
    p = _posts(spark, d).select("line_id", "text", words(F.col("text")).alias("words"))
    matches = match_campaigns(p, terms, "line_id", carry=("text",))
    path = topic_dir or fresh_dir(spark, "tracked-topic")
    staged = (matches.groupBy("line_id")
                     .agg(F.first("text").alias("text"),
                          F.sort_array(F.collect_list(F.struct("campaign", "matched"))).alias("campaigns")))
    publish_to_files(staged.select("line_id", F.lit(None).cast("binary").alias("key"),
                                   to_payload(F.to_json(F.struct("text", "campaigns"))).alias("value")),
                     path)
    published = spark.read.parquet(path)
    return (published.select("line_id", F.inline(F.from_json(
                F.col("value").cast("string"),
                "struct<text:string, campaigns:array<struct<campaign:string, matched:int>>>")["campaigns"]))
            .select("line_id", "campaign", "matched"))


def campaign_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Hourly label counts of distinct posts matching each campaign."""
    terms = normalise_terms(read_table(spark, d, "track_terms"))
    e = _distinct_enriched(spark, d, "created_at", "words", "sentiment").where(
        F.col("created_at").isNotNull())
    m = match_campaigns(e.select("line_id", "words", "created_at", "sentiment"), terms, "line_id",
                        carry=("created_at", "sentiment"))
    return (m.groupBy("campaign", hour_start(F.col("created_at")).alias("hour_start"), "sentiment")
             .agg(F.count(F.lit(1)).alias("posts")))


