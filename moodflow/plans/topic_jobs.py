"""Jobs over the message topic: batch scans and streams run to completion.

The streaming jobs read the topic-shaped table as a file stream (a stand-in
for the Kafka source, which has the same columns), run until everything
available is processed, and return the merged final result. Each run keeps
its checkpoint and outputs in a fresh folder under the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.records import parse_delimited
from moodflow.functions.scoring import Lexicon
from moodflow.operators.keywords import normalise_terms
from moodflow.operators.replay import replay_messages, topic_messages
from moodflow.session import fresh_dir, path_exists
from moodflow.sources import archive
from moodflow.sources.tables import balance, read_balanced, read_table
from moodflow.sources.topic import (FLAT_TOPIC, POSTS_TOPIC, classify_messages, decode_payload,
                                    distinct_messages, message_table, message_table_stream,
                                    partition_stats, table_glob)
from moodflow.sources.versions import VERSIONS, latest_path, publish_version
from moodflow.streaming import consumer, queries


# Table files read per micro-batch, so that a backlog is worked off in pieces.
FILES_PER_BATCH = 64


def _messages(spark: SparkSession, d: str) -> DataFrame:
    return balance(message_table(spark, d))


def message_stream(spark: SparkSession, d: str) -> DataFrame:
    """The topic as a stream, a bounded number of files at a time."""
    return message_table_stream(spark, table_glob(d), FILES_PER_BATCH)


def _lexicon(spark: SparkSession, d: str) -> Lexicon:
    return Lexicon.load(read_table(spark, d, "lexicon"))


def topic_backlog_scan(spark: SparkSession, d: str) -> DataFrame:
    """The posts topic read once, earliest to latest, payloads decoded."""
    m = distinct_messages(_messages(spark, d).where(F.col("topic") == POSTS_TOPIC))
    return m.select("kafka_partition", "msg_offset", "msg_ts", decode_payload(F.col("value")).alias("value"))


def rejected_messages(spark: SparkSession, d: str, rejects_dir: str | None = None) -> DataFrame:
    """Quarantine posts-topic messages that cannot be read as posts, with the reason.

    The rejects (partition, offset, payload, reason) are written as a table
    under ``rejects_dir`` (fresh under the checkpoint root by default) and
    returned from it as ``kafka_partition, msg_offset, reason``.
    """
    m = distinct_messages(_messages(spark, d).where(F.col("topic") == POSTS_TOPIC))
    rejects = (classify_messages(m).where(F.col("status") == archive.REJECTED)
               .select("kafka_partition", "msg_offset", "reason", "value"))
    path = rejects_dir or fresh_dir(spark, "rejected-messages")
    archive.write_rejects(rejects, path)
    return spark.read.parquet(path).select("kafka_partition", "msg_offset", "reason")


def topic_partition_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per topic partition: messages, copies, offset and time ranges."""
    return partition_stats(_messages(spark, d))


def flat_record_parse(spark: SparkSession, d: str) -> DataFrame:
    """Flat-topic records split back into typed fields."""
    m = distinct_messages(_messages(spark, d).where(F.col("topic") == FLAT_TOPIC))
    text = decode_payload(F.col("value"))
    parsed = m.where(text.isNotNull()).select("kafka_partition", "msg_offset",
                                              parse_delimited(text).alias("r"))
    return parsed.select("kafka_partition", "msg_offset", "r.*")


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Valid posts per band of lateness (arrival time minus creation time)."""
    m = distinct_messages(_messages(spark, d).where(F.col("topic") == POSTS_TOPIC))
    posts = classify_messages(m).where(F.col("status") == archive.POST)
    late = F.unix_micros("msg_ts") - F.unix_micros("created_at")
    s = 1_000_000
    band = (F.when(F.col("created_at").isNull(), F.lit("unknown"))
             .when(late < 0, F.lit("early"))
             .when(late < 10 * s, F.lit("0-10s"))
             .when(late < 60 * s, F.lit("10-60s"))
             .when(late < 600 * s, F.lit("1-10m"))
             .when(late < 3600 * s, F.lit("10-60m"))
             .otherwise(F.lit("1h+")))
    return posts.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("posts"))


def _run_counts(spark: SparkSession, d: str, clock: str = "event", preview_rows: int = 0,
                stats: bool = False) -> str:
    target = fresh_dir(spark, "consumer")
    job = consumer.count_job(target, _lexicon(spark, d), clock=clock, preview_rows=preview_rows,
                             stats=stats)
    consumer.run_to_end(message_stream(spark, d), job, f"{target}/_checkpoint")
    return target


def topic_to_count_tables(spark: SparkSession, d: str) -> DataFrame:
    """The consumer run over the topic; returns the final label counts.

    Each micro-batch quarantines its rejects, appends the three count tables
    under its run and batch ids and prints up to 20 rows of each count.
    """
    return consumer.final_counts(spark, _run_counts(spark, d, preview_rows=20), "sentiment")


def stream_tag_window_counts(spark: SparkSession, d: str) -> DataFrame:
    """The consumer run over the topic; returns the final tag counts."""
    return consumer.final_counts(spark, _run_counts(spark, d), "tag_sentiment")


def stream_word_window_counts(spark: SparkSession, d: str) -> DataFrame:
    """The consumer run over the topic; returns the final word counts."""
    return consumer.final_counts(spark, _run_counts(spark, d), "word_sentiment")


def arrival_batch_stamp(spark: SparkSession, d: str) -> DataFrame:
    """Label counts stamped with their micro-batch's processing time."""
    target = _run_counts(spark, d, clock="arrival")
    return (consumer.stored_output(spark, target, "sentiment")
            .select("run_id", "batch_id", F.col("window_end").alias("batch_time"), "sentiment", "count"))


def console_preview(spark: SparkSession, d: str) -> DataFrame:
    """The consumer with a 20-row console preview of each count per batch."""
    target = _run_counts(spark, d, preview_rows=20)
    parts = [consumer.stored_output(spark, target, name)
             .groupBy("run_id", "batch_id").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "run_id", "batch_id", "rows",
                     F.least(F.col("rows"), F.lit(20)).alias("previewed"))
             for name in consumer.TERM_COLUMN]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stream_count_freshness(spark: SparkSession, d: str) -> DataFrame:
    """Per consumer micro-batch: posts, rejects and how far the batch lags the newest message.

    Runs the consumer over the topic with batch statistics on and returns
    ``run_id, batch_id, batch_time, posts, rejected, newest_msg_ts, lag_seconds``
    (lag = batch processing time minus the newest message time in the batch).
    """
    target = _run_counts(spark, d, stats=True)
    return consumer.stored_output(spark, target, consumer.BATCH_STATS).select(
        "run_id", "batch_id", "batch_time", "posts", "rejected", "newest_msg_ts", "lag_seconds")


def sliding_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Label counts over one-minute windows sliding every ten seconds."""
    target = fresh_dir(spark, "sliding")
    consumer.run_to_end(message_stream(spark, d), queries.sliding_job(target, _lexicon(spark, d)),
                        f"{target}/_checkpoint")
    return queries.sliding_result(spark, target)


def stream_top_tags_per_minute(spark: SparkSession, d: str) -> DataFrame:
    """The five most used hashtags in every arrival minute."""
    target = fresh_dir(spark, "minute-tags")
    consumer.run_to_end(message_stream(spark, d), queries.minute_tags_job(target), f"{target}/_checkpoint")
    return queries.minute_tags_result(spark, target)


def user_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Per-account activity sessions split by 30 minutes of silence."""
    target = fresh_dir(spark, "sessions")
    consumer.run_to_end(message_stream(spark, d), queries.sessions_job(target), f"{target}/_checkpoint")
    return queries.sessions_result(spark, target)


def stream_post_dedup(spark: SparkSession, d: str) -> DataFrame:
    """Each post id passed through once, from its first delivery."""
    target = fresh_dir(spark, "post-dedup")
    consumer.run_to_end(message_stream(spark, d), queries.first_deliveries_job(target), f"{target}/_checkpoint")
    return consumer.stored_output(spark, target, queries.FIRST_DELIVERIES).drop("run_id", "batch_id")


def watermarked_event_counts(spark: SparkSession, d: str) -> DataFrame:
    """Creation-time label counts emitted once the lateness watermark passes."""
    target = fresh_dir(spark, "watermarked")
    stream = queries.watermarked_counts(message_stream(spark, d), _lexicon(spark, d))
    q = (stream.writeStream.format("parquet").option("path", f"{target}/counts")
               .option("checkpointLocation", f"{target}/_checkpoint").outputMode("append")
               .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema("window_end timestamp, sentiment string, count long").parquet(
        f"{target}/counts")


def campaign_alerts(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Each campaign's hours of live posts, and whether they turned clearly more negative.

    The alerts are published under ``{target}/alerts``; ``read_latest`` gives
    those that hold now, each campaign and hour once.
    """
    target = target or fresh_dir(spark, "campaign-alerts")
    terms = normalise_terms(read_table(spark, d, "track_terms"))
    job = queries.campaign_hours_job(target, _lexicon(spark, d), terms)
    consumer.run_to_end(message_stream(spark, d), job, f"{target}/_checkpoint")
    hours = queries.campaign_hours_result(spark, target)
    queries.publish_alerts(hours, f"{target}/alerts")
    return hours


def archive_replay_to_dashboard(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Replay the archive through the topic, count it as a stream and keep the live view current.

    Everything lies under ``target``: ``topic``, the count tables, ``rejects``
    and ``view``. Called again with the same ``target`` after a stop, it goes
    on from the stream's checkpoint. Returns the counts over all windows.
    """
    target = target or fresh_dir(spark, "platform")
    topic = f"{target}/topic"
    if not path_exists(spark, f"{topic}/{VERSIONS}"):
        lines = read_balanced(spark, d, "archive_lines")
        publish_version(spark, topic, topic_messages(replay_messages(lines)).write.parquet)
    job = consumer.count_job(target, _lexicon(spark, d), clock="arrival", live_view=f"{target}/view")
    messages = message_table_stream(spark, latest_path(spark, topic), FILES_PER_BATCH)
    consumer.run_to_end(messages, job, f"{target}/_checkpoint")
    return (spark.read.parquet(f"{target}/{consumer.COUNTS}").groupBy("table_name", "term", "sentiment")
                 .agg(F.sum("count").alias("count")))
