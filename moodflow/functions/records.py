"""The API feed's flat record: seven fields, each followed by ';'.

Fields: user id, text, creation time shifted five hours back, followers,
location, favourites and retweets. Nothing is escaped, so ';' or newlines in
text stay as they are; a missing, null or unusable field is written 'None'.
The reverse parser accepts only records that split unambiguously.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodflow.functions.timebuckets import format_utc, parse_utc

NONE = "None"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
FLAT_FIELDS = ["user_id", "text", "created_at", "followers_count", "location",
               "favorite_count", "retweet_count"]
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def shift_time(text: Column, hours: int = -5, pattern: str = TIME_FORMAT) -> Column:
    """Parse ``text`` as UTC, add ``hours`` (no daylight saving), format it back."""
    ts = parse_utc(text, pattern)
    return format_utc(ts + F.make_dt_interval(F.lit(0), F.lit(hours)), pattern)


def _field_text(doc: Column, path: str) -> Column:
    """A JSON field as record text: strings as they are, integers as digits."""
    kind = F.schema_of_variant(F.variant_get(doc, path, "variant"))
    return (F.when(kind == "STRING", F.try_variant_get(doc, path, "string"))
             .when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(doc, path, "bigint").cast("string"))
             .when(kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT"),
                   F.try_variant_get(doc, path, "string")))


def api_fields(doc: Column) -> Column:
    """The seven record fields of a parsed post document, as a struct of strings."""
    created = F.when(F.schema_of_variant(F.variant_get(doc, "$.created_at", "variant")) == "STRING",
                     shift_time(F.try_variant_get(doc, "$.created_at", "string")))
    return F.struct(
        _field_text(doc, "$.user.id_str").alias("user_id"),
        _field_text(doc, "$.text").alias("text"),
        created.alias("created_at"),
        _field_text(doc, "$.user.followers_count").alias("followers_count"),
        _field_text(doc, "$.user.location").alias("location"),
        _field_text(doc, "$.favorite_count").alias("favorite_count"),
        _field_text(doc, "$.retweet_count").alias("retweet_count"),
    )


def to_delimited(fields: Column) -> Column:
    """``f1;f2;...;f7;`` with null fields written 'None' (``concat_ws`` would skip them)."""
    parts = []
    for name in FLAT_FIELDS:
        parts += [F.coalesce(fields[name].cast("string"), F.lit(NONE)), F.lit(";")]
    return F.concat(*parts)


def to_quoted_delimited(fields: Column) -> Column:
    """A CSV-quoted variant with ';' as separator, for consumers that need escaping."""
    return F.to_csv(fields, {"sep": ";", "quoteAll": "true", "nullValue": NONE})


def parse_delimited(value: Column) -> Column:
    """Split a flat record back into typed fields.

    Well formed: ends with ';' and holds exactly seven ';'. Then the fields are
    read in order; 'None' is null; counts are BIGINT when all decimal digits;
    the time is read as ``yyyy-MM-dd HH:mm:ss``; strings are not trimmed.
    Otherwise ``ok`` is false and every field null. Returns a struct.
    """
    ok = value.endswith(";") & (F.length(value) - F.length(F.replace(value, F.lit(";"), F.lit(""))) == 7)
    parts = F.split(value, ";", -1)

    def part(i: int) -> Column:
        raw = F.get(parts, i)
        return F.when(ok & (raw != NONE), raw)

    def count(i: int) -> Column:
        raw = part(i)
        return F.when(raw.rlike(r"^[0-9]+\z"), raw.try_cast("long"))

    return F.struct(
        ok.alias("ok"),
        part(0).alias("user_id"),
        part(1).alias("text"),
        parse_utc(part(2)).alias("created_at"),
        count(3).alias("followers_count"),
        part(4).alias("location"),
        count(5).alias("favorite_count"),
        count(6).alias("retweet_count"),
    )
