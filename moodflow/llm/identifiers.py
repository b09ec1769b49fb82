"""Personal identifiers: those of a known format, and others found by their context.

Mail addresses, network addresses, card numbers and phone numbers have formats
that a pattern and a checksum recognise. They are the seeds of a bootstrap:
the words around them form patterns ("call me at _"), and a pattern that
mostly holds phone numbers makes a phone number of whatever else stands there,
such as one without a country code. Patterns and the identifiers in them form
a graph. Trust spreads through it from the seeds, round by round: a pattern is
as trustworthy as what it holds, an unknown identifier as its best pattern.

Everything here counts different identifiers, not occurrences, so a text that
is copied a thousand times weighs no more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.llm.stored import stored
from moodflow.sources.tables import read_table

# In the order in which spans at one place are listed.
KINDS = ["email", "ip", "card", "phone"]
OTHER = "other"
# A match begins where its first part does, unless the match before ended there.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Words in a row that hold a digit or an @, from the first of these on.
    OTHER: r"[0-9@]\S*+(?:\s++[^\s0-9@]*+[0-9@]\S*+)*+",
}
# No text without such a character holds the kind.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+", OTHER: ""}
# Context is looked for in so many characters before and after; longer
# words than that are none. An unknown identifier is at most so long, too.
CONTEXT, MAX_LENGTH = 60, 100
ROUNDS = 3
MIN_TRUST = 0.7
# Rows of one busy pattern or identifier are spread over so many tasks.
SALTS = 16
DOCUMENT = ["doc_id", "hash"]


def _valid() -> Column:
    """Whether ``text``, a match of the format of ``kind``, is one of the kind."""
    kind, digits = F.col("kind"), F.regexp_replace("text", "[^0-9]", "")
    return (F.when(kind == "ip", F.col("text").rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"))
             .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
             .when(kind == "phone", F.length(digits).between(10, 15))
             .otherwise(True))


def _occurrences(docs: DataFrame) -> DataFrame:
    """Every match of every format: ``doc_id, hash, copies, kind, start, end, text, before, after``.

    ``doc_id`` and ``hash`` (of the text) tell documents apart, ``copies``
    counts equal ones. Each document also has a row without ``text``.
    """
    def where_likely(kind: str, found: Column) -> Column:
        return F.when(F.col("likely") & F.contains("text", F.lit(SIGNS[kind])), found)

    gaps = [where_likely(kind, F.split("text", pattern, -1)).alias(f"gaps_{kind}") for kind, pattern in FORMATS.items()]
    matches = [where_likely(kind, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias(f"matches_{kind}")
               for kind, pattern in FORMATS.items()]
    kinds = [F.struct(F.lit(kind).alias("kind"), F.col(f"gaps_{kind}").alias("gaps"),
                      F.col(f"matches_{kind}").alias("matches")) for kind in FORMATS]
    # A match lies between two gaps; after the last gap there is none.
    around = F.arrays_zip("k.gaps", "k.matches", F.slice("k.gaps", F.lit(2), F.greatest(F.lit(1), F.size("k.gaps"))).alias("next"))
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                 .select("doc_id", F.xxhash64("text").alias("hash"), "text", F.col("text").rlike("[0-9@]").alias("likely"))
                 .select(*DOCUMENT, *gaps, *matches)
                 .select(*DOCUMENT, F.explode(F.array(*kinds)).alias("k"))
                 .select(*DOCUMENT, "k.kind", F.posexplode_outer(around).alias("at", "m"))
                 .where(F.col("m.matches").isNotNull() | (F.col("kind") == OTHER))
                 .select(*DOCUMENT, "kind", "at", F.char_length("m.gaps").alias("skipped"), F.col("m.matches").alias("text"),
                         F.right("m.gaps", F.lit(CONTEXT)).alias("before"), F.left("m.next", F.lit(CONTEXT)).alias("after"))
                 .groupBy(*DOCUMENT, "kind", "at", "skipped", "text", "before", "after")
                 .agg(F.count("*").alias("copies")))
    length = F.coalesce(F.char_length("text"), F.lit(0))
    end = F.sum(F.col("skipped") + length).over(Window.partitionBy(*DOCUMENT, "kind").orderBy("at"))
    return (found.withColumn("end", end).withColumn("start", F.col("end") - length)
                 .where(F.col("text").isNull() | _valid())
                 .select(*DOCUMENT, "copies", "kind", "start", "end", "text", "before", "after"))


def _unknown(found: DataFrame) -> DataFrame:
    """The ``other`` matches that overlap none of a known kind, without the punctuation around them."""
    known, lead = F.col("kind") != OTHER, F.regexp_extract("before", r"\S*$", 0)
    near = Window.partitionBy(*DOCUMENT).orderBy("start")
    before = F.max(F.when(known, F.col("end"))).over(near.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(F.when(known, F.col("start"))).over(near.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    edge = r"^[^\p{L}\p{N}+(]*+"
    # What the first word has before its digit belongs to the match.
    return (found.where("text IS NOT NULL").withColumn("lead", F.when(known, "").otherwise(lead))
                 .withColumns({"start": F.col("start") - F.char_length("lead"), "text": F.concat("lead", "text"),
                               "before": F.expr("left(before, char_length(before) - char_length(lead))")})
                 .withColumns({"ends": before, "begins": after})
                 .where(~known & (F.char_length("text") <= MAX_LENGTH))
                 .where("coalesce(ends <= start, true) AND coalesce(begins >= end, true)").drop("ends", "begins", "lead")
                 .withColumn("start", F.col("start") + F.char_length(F.regexp_extract("text", edge, 0)))
                 .withColumn("text", F.regexp_extract("text", edge + r"(.*[\p{L}\p{N}])", 1))
                 .withColumn("end", F.col("start") + F.char_length("text")).where("text != ''"))


def _patterns() -> Column:
    """The patterns of an occurrence: the two words before it, and the words on both sides."""
    two = F.regexp_extract(F.lower("before"), r"(?:^|\s)(\S+\s+\S+)\s*$", 1)
    one = F.regexp_extract(F.lower("before"), r"(?:^|\s)(\S+)\s*$", 1)
    following = F.regexp_extract(F.lower("after"), r"^\s*(\S+)(?=\s|$)", 1)
    return F.array_compact(F.array(
        F.when(two != "", F.concat(F.regexp_replace(two, r"\s+", " "), F.lit(" _"))),
        F.when((one != "") & (following != ""), F.concat(one, F.lit(" _ "), following))))


def _join(many: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """An inner join on ``key`` that no busy key can hold up: its rows in ``many`` go to ``SALTS`` tasks."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    salt = F.pmod(F.xxhash64(*[c for c in many.columns if c != key]), F.lit(SALTS)).cast("int")
    return many.withColumn("salt", salt).join(few.withColumn("salt", salts), [key, "salt"]).drop("salt")


def trusted_patterns(places: DataFrame, rounds: int = ROUNDS, min_trust: float = MIN_TRUST) -> DataFrame:
    """``pattern, kind, trust`` of the patterns that mostly hold identifiers of one kind.

    ``places`` has ``kind, text, patterns`` for each occurrence. The trust of a
    pattern is the trust in the different texts it holds, summed and divided
    by their number plus one. Texts of a known kind are fully trusted. Others
    are trusted as far as the other patterns they occur in are, each of which
    may be right by itself.
    """
    edges = (places.select(F.explode("patterns").alias("pattern"), F.lower("text").alias("text"), "kind").distinct())
    # What cannot reach the least trust, were all its texts certain, goes first.
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") / (F.col("n") + 1) >= min_trust)
    edges = stored(_join(edges, sizes, "pattern"), "pattern-edges")
    seeds = (edges.where(F.col("kind") != OTHER).groupBy("pattern", "n", "kind")
                  .agg(F.count("*").cast("double").alias("sure")))
    shared = edges.where(F.col("kind") == OTHER).select("pattern", "text", "n")
    shared = stored(_join(shared, shared.groupBy("text").agg(F.count("*").alias("places")).where("places > 1"), "text")
                    .drop("places"), "pattern-links")
    doubt = F.log1p(-F.least("trust", F.lit(0.999)))
    trust = seeds.select("pattern", "kind", (F.col("sure") / (F.col("n") + 1)).alias("trust"))
    for _ in range(0 if shared.isEmpty() else rounds):
        given = _join(shared, trust, "pattern").select("pattern", "text", "kind", doubt.alias("doubt"))
        total = given.groupBy("text", "kind").agg(F.sum("doubt").alias("total"))
        # A text does not vouch for the pattern that vouches for it.
        learned = (_join(shared, total, "text").join(given, ["pattern", "text", "kind"], "left")
                   .groupBy("pattern", "n", "kind")
                   .agg(F.sum(1 - F.exp(F.col("total") - F.coalesce("doubt", F.lit(0.0)))).alias("sure")))
        trust = stored(seeds.unionByName(learned).groupBy("pattern", "n", "kind").agg(F.sum("sure").alias("sure"))
                       .select("pattern", "kind", (F.col("sure") / (F.col("n") + 1)).alias("trust")), "pattern-trust")
    return trust.where(F.col("trust") >= min_trust)


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for each row of ``doc_id, text``.

    ``spans`` has ``start, kind, end, known`` for each identifier by start and
    kind; places count code points, and ``end`` is the first after it.
    ``known`` tells identifiers of a known format from those found by context.
    Null and empty texts have none; repeated rows and null ids are kept.
    """
    found = stored(_occurrences(docs), "identifiers")
    place = [*DOCUMENT, "start", "end", "kind"]
    known = found.where((F.col("kind") != OTHER) & F.col("text").isNotNull())
    unknown = stored(_unknown(found).select(*place, "text", _patterns().alias("patterns")), "unknown")
    trust = trusted_patterns(known.select("kind", "text", _patterns().alias("patterns"))
                             .unionByName(unknown.select("kind", "text", "patterns")))
    discovered = (_join(unknown.select(*DOCUMENT, "start", "end", F.explode("patterns").alias("pattern")), trust, "pattern")
                  .groupBy(*DOCUMENT, "start", "end")
                  .agg(F.max(F.struct("trust", "kind"))["kind"].alias("kind")))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("order"), "end", "kind", "known"))
    whole = found.where("text IS NULL").select(
        *DOCUMENT, "copies", *[F.lit(None).cast(t).alias(c) for c, t in
                               [("start", "long"), ("end", "long"), ("kind", "string"), ("known", "boolean")]])
    spans = (known.select(*place, F.lit(True).alias("known"))
                  .unionByName(discovered.select(*place, F.lit(False).alias("known"))))
    return (whole.unionByName(spans, allowMissingColumns=True)
                 .groupBy(*DOCUMENT).agg(F.max("copies").alias("copies"), F.array_sort(F.collect_list(span)).alias("spans"))
                 .select("doc_id", F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["end"], s["known"]))
                                    .alias("spans"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
                 .drop("copy"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["known"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal identifiers of every document: counts and a digest of known formats, and all spans."""
    known = F.filter("spans", lambda s: s["known"])
    return find_identifiers(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(_count, KINDS), F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
