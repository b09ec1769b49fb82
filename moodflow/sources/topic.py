"""The message topic: Kafka adapters, topic-shaped tables and payload decoding.

Messages carry ``topic, kafka_partition, msg_offset, msg_key, value, msg_ts``
(Kafka's ``partition``, ``offset``, ``key`` and ``timestamp`` renamed). A
message is one (topic, partition, offset); delivery is at least once, so the
same message can be read twice, byte for byte. Payloads on ``posts`` are JSON
post records, read under the archive's line rules after UTF-8 validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.sources import archive

POSTS_TOPIC, FLAT_TOPIC = "posts", "posts-flat"
MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]

# Explicit payload schema of a topic-shaped message stream.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("msg_ts", T.TimestampType(), False),
])


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select("topic", F.col("partition").alias("kafka_partition"),
                     F.col("offset").alias("msg_offset"), F.col("key").alias("msg_key"),
                     "value", F.col("timestamp").alias("msg_ts"))


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of messages.

    ``options`` pass through to the source (``maxOffsetsPerTrigger`` for
    back-pressure, ``kafka.*`` client settings, ...).
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                   .option("subscribe", topic).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return _from_kafka(reader.load())


def scan_topic(spark: SparkSession, servers: str, topic: str,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a Kafka topic once, from its earliest to its latest offset (bounded)."""
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
                   .option("subscribe", topic).option("startingOffsets", "earliest")
                   .option("endingOffsets", "latest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return _from_kafka(reader.load())


def write_topic(df: DataFrame, servers: str, topic: str,
                options: dict[str, str] | None = None) -> None:
    """Publish ``value`` (bytes or string) as unkeyed messages to a Kafka topic.

    Producer settings such as idempotence, compression, linger and batch size
    pass through as ``kafka.*`` options.
    """
    writer = (df.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"))
                .write.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def message_table(spark: SparkSession, base_dir: str, name: str = "topic_messages") -> DataFrame:
    """A topic-shaped table stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def message_table_stream(spark: SparkSession, path_glob: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic-shaped Parquet files read as a message stream (a stand-in for Kafka).

    ``path_glob`` names a folder or a glob of files; new files are new batches.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path_glob)


def table_glob(base_dir: str, name: str = "topic_messages") -> str:
    """A glob matching exactly the file ``{base_dir}/{name}.parquet``."""
    return f"{base_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies removed."""
    return messages.dropDuplicates(MESSAGE_KEY)


def decode_payload(value: Column) -> Column:
    """The payload as UTF-8 text; null when null or not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def to_text(value: Column, trim: bool = False) -> Column:
    """Payload bytes to text (null unless valid UTF-8), optionally trimmed of white space."""
    from moodflow.functions.text import trim_space
    text = decode_payload(value)
    return trim_space(text) if trim else text


def to_payload(text: Column) -> Column:
    """Text to UTF-8 payload bytes, unchanged."""
    return F.encode(text, "UTF-8")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Classify messages as lines: dropped, rejected (with reason), skipped or post.

    A null or empty payload is dropped; invalid UTF-8 is rejected as
    ``invalid_utf8``; anything else is read under the archive's line rules.
    Adds ``payload`` (decoded text) and the post fields.
    """
    m = messages.withColumn("payload", decode_payload(F.col("value")))
    c = archive.classify(m, "payload")
    invalid = F.col("value").isNotNull() & (F.length("value") > 0) & F.col("payload").isNull()
    return c.withColumns({
        "status": F.when(invalid, F.lit(archive.REJECTED)).otherwise(F.col("status")),
        "reason": F.when(invalid, F.lit(archive.INVALID_UTF8)).otherwise(F.col("reason")),
    })


def partition_stats(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, redelivered copies, offset and time ranges.

    Two aggregates: copies collapse per offset first (map-side), then per
    partition; a partition's offsets never gather in one place as a list.
    """
    per_offset = (messages.groupBy(*MESSAGE_KEY)
                          .agg(F.count(F.lit(1)).alias("_n"), F.min("msg_ts").alias("_t0"),
                               F.max("msg_ts").alias("_t1")))
    return (per_offset.groupBy("topic", "kafka_partition")
                      .agg(F.count(F.lit(1)).alias("messages"),
                           (F.sum("_n") - F.count(F.lit(1))).alias("copies"),
                           F.min("msg_offset").alias("min_offset"),
                           F.max("msg_offset").alias("max_offset"),
                           F.min("_t0").alias("first_ts"), F.max("_t1").alias("last_ts")))
