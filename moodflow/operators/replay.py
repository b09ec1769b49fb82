"""Replaying an archive into the posts topic.

Every line of every object in both buckets becomes one unkeyed message whose
payload is the line's UTF-8 bytes, unchanged; empty lines are dropped, lines
of only white space are kept. Both buckets feed one topic, so copies of a
record in either bucket are all published (UNION ALL semantics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.sources.topic import POSTS_TOPIC, to_payload, write_topic


def replay_messages(lines: DataFrame) -> DataFrame:
    """``line_id, key, value`` for every non-empty line (``key`` null)."""
    return (lines.where(F.col("value") != "")
                 .select("line_id", F.lit(None).cast("binary").alias("key"),
                         to_payload(F.col("value")).alias("value")))


def topic_messages(messages: DataFrame, partitions: int = 8) -> DataFrame:
    """``replay_messages`` as the posts topic would hold them; a line's id is its offset."""
    return messages.select(F.lit(POSTS_TOPIC).alias("topic"),
                           F.pmod("line_id", F.lit(partitions)).cast("int").alias("kafka_partition"),
                           F.col("line_id").cast("long").alias("msg_offset"), F.col("key").alias("msg_key"),
                           "value", F.current_timestamp().alias("msg_ts"))


def publish(messages: DataFrame, servers: str, topic: str = "posts",
            options: dict[str, str] | None = None) -> int:
    """Publish to a Kafka topic; returns the number of messages sent."""
    staged = messages.cache()
    n = staged.count()
    write_topic(staged, servers, topic, options)
    staged.unpersist()
    return n


def publish_to_files(messages: DataFrame, path: str) -> int:
    """Publish to a topic-shaped Parquet folder (a file stand-in for Kafka).

    The written files are counted afterwards, so the number reported is what
    was stored.
    """
    messages.write.parquet(path)
    return messages.sparkSession.read.parquet(path).count()
