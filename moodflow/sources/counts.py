"""The stored count tables: schemas, readers, writers and history merging.

Stored rows carry ``equip_id`` (insertion serial), ``run_id`` (one consumer
checkpoint), ``batch_id`` (micro-batch within the run), ``timestamp`` (batch
time as ``yyyy-MM-dd HH:mm:ss`` UTC text), the term for tag and word tables,
``sentiment`` and ``count`` as text. The *merged history* turns them into one
logical count per table, time, term and label:

* rows whose count is null or not decimal digits (after trimming) are ignored;
* rows sharing table, run, batch, term and label are copies of one write
  (a replayed batch): only the copy with the greatest ``equip_id`` counts;
* counts of the remaining rows are summed over all runs per time, term, label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.functions.timebuckets import parse_utc
from moodflow.sources.tables import read_table

SENTIMENT, TAG_SENTIMENT, WORD_SENTIMENT = "sentiment", "tag_sentiment", "word_sentiment"
TERM_COLUMN = {SENTIMENT: None, TAG_SENTIMENT: "tag", WORD_SENTIMENT: "word"}

# Stored layout of the three count tables (one row per batch, [term,] label).
STORED_SCHEMAS = {
    name: T.StructType(
        [T.StructField("equip_id", T.LongType(), False),
         T.StructField("run_id", T.LongType(), False),
         T.StructField("batch_id", T.LongType(), False),
         T.StructField("timestamp", T.StringType(), False)]
        + ([T.StructField(term, T.StringType(), False)] if term else [])
        + [T.StructField("sentiment", T.StringType(), False),
           T.StructField("count", T.StringType(), True)])
    for name, term in TERM_COLUMN.items()
}

# Typed layout written by moodflow's own jobs (counts as numbers, times as
# timestamps), partitioned by run and batch so a replayed batch overwrites.
TYPED_SCHEMAS = {
    name: T.StructType(
        [T.StructField("window_end", T.TimestampType(), True)]
        + ([T.StructField(term, T.StringType(), False)] if term else [])
        + [T.StructField("sentiment", T.StringType(), False),
           T.StructField("count", T.LongType(), False)])
    for name, term in TERM_COLUMN.items()
}

_DIGITS = r"^[\t-\r \x1c-\x1f\x85\p{Z}]*[0-9]+[\t-\r \x1c-\x1f\x85\p{Z}]*$"


def valid_count(count_col: str = "count") -> Column:
    return F.col(count_col).isNotNull() & F.col(count_col).rlike(_DIGITS)


def numeric_count(count_col: str = "count") -> Column:
    return F.regexp_extract(F.col(count_col), "[0-9]+", 0).try_cast("long")


def counting_rows(stored: DataFrame, table_name: str) -> DataFrame:
    """The rows of a stored table that count: valid, latest copy of each write.

    Returns ``run_id, batch_id, window_end, term, sentiment, count``.
    """
    term = TERM_COLUMN[table_name]
    term_col = F.col(term) if term else F.lit(None).cast("string")
    rows = (stored.where(valid_count())
                  .select("equip_id", "run_id", "batch_id", parse_utc(F.col("timestamp")).alias("window_end"),
                          term_col.alias("term"), "sentiment",
                          numeric_count().alias("count")))
    # One value per aggregate, both of fixed width, so that Spark can hash them.
    return (rows.groupBy("run_id", "batch_id", "term", "sentiment")
                .agg(F.max_by("window_end", "equip_id").alias("window_end"),
                     F.max_by("count", "equip_id").alias("count"))
                .select("run_id", "batch_id", "window_end", "term", "sentiment", "count"))


def merge_history(stored: DataFrame, table_name: str) -> DataFrame:
    """Merged history of one stored table: ``window_end, term, sentiment, count``."""
    rows = counting_rows(stored, table_name)
    return (rows.groupBy("window_end", "term", "sentiment")
                .agg(F.sum("count").alias("count")))


def merged_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read and merge one stored table; the term column keeps its own name."""
    merged = merge_history(read_table(spark, base_dir, table_name), table_name)
    term = TERM_COLUMN[table_name]
    if term:
        return merged.withColumnRenamed("term", term)
    return merged.drop("term")


def merged_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All three merged histories in one long frame with ``table_name``."""
    parts = []
    for name in (SENTIMENT, TAG_SENTIMENT, WORD_SENTIMENT):
        m = merge_history(read_table(spark, base_dir, name), name)
        parts.append(m.select(F.lit(name).alias("table_name"), "window_end", "term",
                              "sentiment", "count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Column types for JDBC targets: text columns as VARCHAR of the stored widths
# (some databases map Spark strings to CLOB, which refuses equality pushdown).
JDBC_COLUMN_TYPES = {
    SENTIMENT: "timestamp VARCHAR(50), sentiment VARCHAR(25), count VARCHAR(25)",
    TAG_SENTIMENT: "timestamp VARCHAR(50), tag VARCHAR(300), sentiment VARCHAR(25), count VARCHAR(25)",
    WORD_SENTIMENT: "timestamp VARCHAR(50), word VARCHAR(300), sentiment VARCHAR(25), count VARCHAR(25)",
}


def create_count_tables(spark: SparkSession, location: str, database: str | None = None) -> list[str]:
    """Define the three typed count tables as Parquet tables at ``location``.

    Each is partitioned by ``run_id`` and ``batch_id`` so a replayed batch
    overwrites only its own partition. Returns the qualified table names.
    """
    names = []
    for name, schema in TYPED_SCHEMAS.items():
        qualified = f"{database}.{name}" if database else name
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}, run_id BIGINT, batch_id BIGINT) "
                  f"USING parquet PARTITIONED BY (run_id, batch_id) LOCATION '{location}/{name}'")
        names.append(qualified)
    return names


def to_stored_layout(counts: DataFrame, table_name: str, run_id: int,
                     batch_id: int | Column) -> DataFrame:
    """Typed counts in the stored text layout (batch time as text, count as text).

    The stored layout has one time per (run, batch): use it for counts timed
    by their batch (the arrival clock), or pass a ``batch_id`` column that
    gives every window its own batch.
    """
    from moodflow.functions.timebuckets import format_utc
    term = TERM_COLUMN[table_name]
    bid = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    cols = [F.lit(run_id).cast("long").alias("run_id"), bid.cast("long").alias("batch_id"),
            format_utc(F.col("window_end")).alias("timestamp")]
    cols += [F.col(term)] if term else []
    cols += [F.col("sentiment"), F.col("count").cast("string").alias("count")]
    return counts.select(*cols)


def write_counts_jdbc(counts: DataFrame, table_name: str, url: str, run_id: int,
                      batch_id: int | Column,
                      properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append one batch's counts to a JDBC table in the stored layout.

    JDBC appends are at least once; rows carry ``run_id`` and ``batch_id`` so
    readers drop replayed copies (the count-history merge does).
    """
    props = dict(properties or {})
    (to_stored_layout(counts, table_name, run_id, batch_id).write.mode("append")
        .option("batchsize", batch_size)
        .option("createTableColumnTypes", JDBC_COLUMN_TYPES[table_name])
        .jdbc(url, table_name, properties=props))


def read_counts_jdbc(spark: SparkSession, table_name: str, url: str,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read a stored count table over JDBC (filters push down to the database)."""
    return spark.read.jdbc(url, table_name, properties=dict(properties or {}))
