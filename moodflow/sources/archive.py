"""Reading archived post records: one JSON record per line.

Every line is classified exactly once:

* ``dropped``  - the value is the empty string;
* ``rejected`` - not JSON (``malformed``, which includes white-space-only and
  truncated lines), JSON but not an object (``not_object``), or an object
  whose top-level ``text`` is not a string (``text_not_string``);
* ``skipped``  - an object without a top-level ``text`` key (delete notices,
  ``Text`` spelt with a capital);
* ``post``     - an object whose ``text`` is a string, possibly empty.

Parsing uses Spark's variant type, which keeps JSON types (a number stays a
number), ignores text after a complete value and, with duplicate keys
allowed, keeps the last value of a repeated key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.timebuckets import parse_utc
from moodflow.operators.fence import fence
from moodflow.session import apply_required_conf

DROPPED, REJECTED, SKIPPED, POST = "dropped", "rejected", "skipped", "post"
MALFORMED, NOT_OBJECT, TEXT_NOT_STRING, INVALID_UTF8 = (
    "malformed", "not_object", "text_not_string", "invalid_utf8")

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

POST_FIELDS = ["post_id", "text", "created_at", "user_id", "location",
               "followers_count", "favorite_count", "retweet_count"]


def read_lines(spark: SparkSession, path: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read archive objects under ``path`` as lines (``value STRING``).

    Lines split on ``\\n`` only (a bare ``\\r`` stays inside the line), and
    nested folders are listed recursively. With ``streaming`` the objects are
    read as a file stream, ``max_files_per_trigger`` objects per batch.
    """
    if streaming:
        reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(path)
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)


def merge_sources(*frames: DataFrame) -> DataFrame:
    """Fan several sources into one feed, keeping every copy (UNION ALL)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _is_integer(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant")).isin(*_INTEGER_TYPES)


def integer_field(v: Column, path: str) -> Column:
    """The JSON integer at ``path`` of a document; null for anything else."""
    return F.when(_is_integer(v, path), F.try_variant_get(v, path, "bigint"))


def _string(v: Column, path: str) -> Column:
    return F.when(F.schema_of_variant(F.variant_get(v, path, "variant")) == "STRING",
                  F.try_variant_get(v, path, "string"))


def classify(df: DataFrame, value_col: str = "value", keep_doc: bool = False,
             keep_value: bool = True) -> DataFrame:
    """Add ``status``, ``reason`` and the post fields to rows holding a line.

    ``value_col`` holds the line as a string; a null value counts as dropped.
    Post fields are null unless ``status`` is ``post``:
    ``post_id`` (top-level ``id`` when a JSON integer), ``text``, ``created_at``
    (``yyyy-MM-dd HH:mm:ss`` UTC, else null), ``user_id`` (``user.id_str``),
    ``location`` (``user.location``), ``followers_count``, ``favorite_count``
    and ``retweet_count`` (when JSON integers). With ``keep_doc`` the parsed
    document stays available as the variant column ``doc``; without
    ``keep_value`` the raw line is dropped once classified.
    """
    apply_required_conf(df.sparkSession)
    value = F.col(value_col)
    # Parse once into a column; everything below reads the parsed column.
    staged = df.withColumn("_v", F.try_parse_json(value))
    v = F.col("_v")
    staged = staged.withColumn("_tt", F.schema_of_variant(F.variant_get(v, "$.text", "variant")))
    text_type = F.col("_tt")
    is_empty = value.isNull() | (value == "")
    # A parsed document is an object exactly when its first non-blank
    # character opens one; cheaper than asking for the whole document schema.
    is_object = value.rlike(r"^[ \t\r\n]*\{")
    status = (F.when(is_empty, F.lit(DROPPED))
               .when(v.isNull(), F.lit(REJECTED))
               .when(~is_object, F.lit(REJECTED))
               .when(text_type.isNull(), F.lit(SKIPPED))
               .when(text_type == "STRING", F.lit(POST))
               .otherwise(F.lit(REJECTED)))
    reason = (F.when(is_empty, F.lit(None))
               .when(v.isNull(), F.lit(MALFORMED))
               .when(~is_object, F.lit(NOT_OBJECT))
               .when(text_type.isNull() | (text_type == "STRING"), F.lit(None))
               .otherwise(F.lit(TEXT_NOT_STRING)))
    staged = staged.withColumns({"status": status, "reason": reason}).drop("_tt")
    if not keep_value:
        staged = staged.drop(value_col)
    # Fence the parse and the status so later filters on status are not
    # rewritten into the parser; the post fields are read above the fence,
    # where columns a job does not use are pruned away.
    staged = fence(staged)
    v = F.col("_v")
    is_post = F.col("status") == POST
    fields = {
        "post_id": integer_field(v, "$.id"),
        "text": F.try_variant_get(v, "$.text", "string"),
        "created_at": parse_utc(_string(v, "$.created_at")),
        "user_id": F.try_variant_get(v, "$.user.id_str", "string"),
        "location": F.try_variant_get(v, "$.user.location", "string"),
        "followers_count": integer_field(v, "$.user.followers_count"),
        "favorite_count": integer_field(v, "$.favorite_count"),
        "retweet_count": integer_field(v, "$.retweet_count"),
    }
    out = staged.withColumns({k: F.when(is_post, c) for k, c in fields.items()})
    return out.withColumnRenamed("_v", "doc") if keep_doc else out.drop("_v")


def post_documents(lines: DataFrame) -> DataFrame:
    """Post lines with their parsed JSON document: ``line_id, doc VARIANT``."""
    return (classify(lines.select("line_id", "value"), keep_doc=True, keep_value=False)
            .where(F.col("status") == POST).select("line_id", "doc"))


def parse_posts(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Post lines of an archive: ``line_id`` plus the post fields.

    One row per post line; copies of a record on several lines all appear.
    ``keep`` names extra line columns (such as ``bucket``) to carry along.
    """
    return (classify(lines.select("line_id", *keep, "value"), keep_value=False)
            .where(F.col("status") == POST)
            .select("line_id", *keep, *POST_FIELDS))


def rejected_lines(lines: DataFrame, with_value: bool = False) -> DataFrame:
    """Lines that cannot be read as posts, with the reason."""
    cols = ["line_id", "reason"] + (["value"] if with_value else [])
    return (classify(lines.select("line_id", "value"), keep_value=with_value)
            .where(F.col("status") == REJECTED)
            .select(*cols))


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Per bucket and object: lines, dropped, rejected, skipped and posts.

    Counting is one aggregate with map-side partial counts, so an object that
    holds a large share of all lines does not concentrate raw rows in a task.
    """
    c = classify(lines.select("bucket", "object_key", "value"), keep_value=False)

    def n(status: str) -> Column:
        return F.count(F.when(F.col("status") == status, 1)).alias(status)

    return (c.groupBy("bucket", "object_key")
             .agg(F.count(F.lit(1)).alias("lines"), n(DROPPED), n(REJECTED), n(SKIPPED),
                  n(POST).alias("posts")))


def write_rejects(rejects: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store quarantined lines or messages (with value and reason) as Parquet."""
    rejects.write.mode(mode).parquet(path)
