"""Lexicon scorer: polarity with intensifiers and negation, and the label.

A post's words are lower-cased for scoring. A *hit* is a word that is a
polarity term. Its value is ``weight * p``, where ``p`` is the percentage of
the word just before it if that word is an intensifier, else 100, clamped to
-10000..10000. Let ``b`` be the word before the hit, or before its intensifier
when it has one: the value is multiplied by -1 if ``b`` is a negator, else by
2. ``polarity = sum / (20000 * hits)``, 0.0 with no hits. The label is
'positive' above zero, 'neutral' at exactly zero, else 'negative'. Sums are
integers, so the zero test does not depend on summation order.

What the lexicon says about each word comes from one of two places:

* a lexicon of up to ``MAX_INLINE_TERMS`` terms becomes a hash table inside the
  plan, read row by row; no shuffle or join;
* a larger one is joined to the posts' words (AQE picks broadcast or shuffle by
  size), and what it says is gathered again per post.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import trim_space

# Largest lexicon that is written into the plan, which every task receives.
MAX_INLINE_TERMS = 50_000
# What the lexicon says about a word; a term is of one kind, the other fields are null.
INFO = "struct<weight:int,pct:int,neg:boolean>"

POLARITY, INTENSIFIER, NEGATOR = "polarity", "intensifier", "negator"


def resolve_lexicon(lexicon: DataFrame) -> DataFrame:
    """One current entry per normalised term.

    Terms are trimmed and lower-cased; among entries with the same normalised
    term the greatest ``lexicon_id`` wins, whatever its kind. A winning
    polarity or intensifier entry with a null weight removes the term.
    Returns ``term, kind, weight, lexicon_id`` (weight null for negators).
    """
    norm = lexicon.select(
        F.lower(trim_space(F.col("term"))).alias("term"),
        F.struct(F.col("lexicon_id"), F.col("kind"), F.col("weight")).alias("e"),
    )
    latest = norm.groupBy("term").agg(F.max_by("e", "e.lexicon_id").alias("e"))
    return (latest
            .where(~((F.col("e.kind").isin(POLARITY, INTENSIFIER)) & F.col("e.weight").isNull()))
            .where(F.col("e.kind").isin(POLARITY, INTENSIFIER, NEGATOR))
            .select("term", F.col("e.kind").alias("kind"),
                    F.when(F.col("e.kind") == NEGATOR, F.lit(None).cast("int"))
                     .otherwise(F.col("e.weight")).cast("int").alias("weight"),
                    F.col("e.lexicon_id").alias("lexicon_id")))


class Lexicon:
    """A resolved lexicon, held for scoring.

    Up to ``MAX_INLINE_TERMS`` terms are held on the driver by kind; a larger
    lexicon stays a DataFrame, ``entries``, with the columns of ``resolve_lexicon``.
    """

    def __init__(self, polarity: dict[str, int], intensifiers: dict[str, int],
                 negators: list[str], entries: DataFrame | None = None):
        self.polarity = polarity
        self.intensifiers = intensifiers
        self.negators = negators
        self.entries = entries

    @property
    def inline(self) -> bool:
        return self.entries is None

    @classmethod
    def load(cls, lexicon: DataFrame, max_inline: int = MAX_INLINE_TERMS) -> "Lexicon":
        """Resolve ``lexicon``; at most ``max_inline + 1`` terms come to the driver."""
        resolved = resolve_lexicon(lexicon)
        rows = resolved.limit(max_inline + 1).collect()
        if len(rows) > max_inline:
            return cls({}, {}, [], resolved)
        return cls({r.term: r.weight for r in rows if r.kind == POLARITY},
                   {r.term: r.weight for r in rows if r.kind == INTENSIFIER},
                   sorted(r.term for r in rows if r.kind == NEGATOR))


def _hash_table(lex: Lexicon) -> tuple[Column, int]:
    """An array of small maps, term to ``INFO``, and its length; a term's checksum is its place.

    Spark searches a map from end to end, so each holds about one term. The
    table is one JSON literal, which the optimizer parses once.
    """
    terms: dict[str, dict] = {}
    for field, values in (("weight", lex.polarity), ("pct", lex.intensifiers),
                          ("neg", dict.fromkeys(lex.negators, True))):
        for term, value in values.items():
            terms.setdefault(term, {})[field] = value
    places: list[dict] = [{} for _ in range(max(1, len(terms)))]
    for term, info in terms.items():
        places[zlib.crc32(term.encode()) % len(places)][term] = info
    return F.from_json(F.lit(json.dumps(places)), f"array<map<string,{INFO}>>"), len(places)


def _hit_value(info: Column, i: Column) -> Column:
    """Signed integer value of a hit at position ``i`` of per-word lexicon info."""
    here, prev = F.get(info, i), F.get(info, i - 1)
    prev_pct = prev["pct"]
    p = F.coalesce(prev_pct, F.lit(100))
    b = F.when(prev_pct.isNotNull(), F.get(info, i - 2)["neg"]).otherwise(prev["neg"])
    raw = here["weight"].cast("long") * p.cast("long")
    clamped = F.least(F.greatest(raw, F.lit(-10000)), F.lit(10000))
    negated = F.coalesce(b, F.lit(False))
    return F.when(here["weight"].isNotNull(),
                  clamped * F.when(negated, F.lit(-1)).otherwise(F.lit(2)))


def label(total: Column) -> Column:
    """'positive' above zero, 'neutral' at exactly zero, else 'negative'."""
    return (F.when(total > 0, F.lit("positive"))
             .when(total == 0, F.lit("neutral"))
             .otherwise(F.lit("negative")))


def polarity_of(total: Column, hits: Column) -> Column:
    return F.when(hits > 0, total / (F.lit(20000.0) * hits)).otherwise(F.lit(0.0))


def word_info(words: Column, lex: Lexicon) -> Column:
    """What an inline lexicon says about each word; null for words it does not hold."""
    table, size = _hash_table(lex)

    def one(word: Column) -> Column:
        place = (F.crc32(word.cast("binary")) % size).cast("int")
        return F.try_element_at(F.get(table, place), word)
    return F.transform(F.transform(words, F.lower), one)


def _with_joined_info(df: DataFrame, lex: Lexicon, words_col: str, key: str) -> DataFrame:
    """``df`` with ``_info``, as ``word_info`` gives it, from a join with the lexicon."""
    entries = lex.entries.select(
        F.col("term").alias("_word"),
        F.struct(F.when(F.col("kind") == POLARITY, F.col("weight")).alias("weight"),
                 F.when(F.col("kind") == INTENSIFIER, F.col("weight")).alias("pct"),
                 F.when(F.col("kind") == NEGATOR, True).alias("neg")).alias("_said"))
    placed = df.select(F.col(key).alias("_key"),
                       F.posexplode(F.transform(words_col, F.lower)).alias("_at", "_word"))
    # Only the words that the lexicon holds go back to their post.
    found = (placed.join(entries, "_word").groupBy("_key")
                   .agg(F.map_from_entries(F.collect_list(F.struct("_at", "_said"))).alias("_found")))
    return (df.join(found, df[key] == found["_key"], "left")
              .withColumn("_info", F.transform(words_col, lambda _, at: F.try_element_at("_found", at)))
              .drop("_key", "_found"))


def score(df: DataFrame, lex: Lexicon, words_col: str = "words", key: str = "line_id") -> DataFrame:
    """Add ``hits INT, score_sum BIGINT, polarity DOUBLE, sentiment STRING``.

    ``score_sum`` is the integer sum of hit values (polarity's numerator).
    ``key`` must identify rows uniquely; only a lexicon too large to inline
    needs it. Such a lexicon scores micro-batches, but not a streaming DataFrame.
    """
    if lex.inline:
        staged = df.withColumn("_info", word_info(F.col(words_col), lex))
    elif df.isStreaming:
        raise ValueError("a streaming DataFrame needs a lexicon small enough to inline "
                         f"(at most {MAX_INLINE_TERMS} terms); score its micro-batches instead")
    else:
        staged = _with_joined_info(df, lex, words_col, key)
    # One step at a time, so that each word is looked up once and every later
    # expression reads the arrays.
    staged = staged.withColumn("_vals", F.transform("_info", lambda x, i: _hit_value(F.col("_info"), i)))
    return staged.withColumns({
        "hits": F.size(F.filter("_vals", lambda v: v.isNotNull())).cast("int"),
        "score_sum": F.aggregate("_vals", F.lit(0).cast("long"),
                                 lambda acc, v: acc + F.coalesce(v, F.lit(0))),
    }).drop("_info", "_vals").withColumns({
        "polarity": polarity_of(F.col("score_sum"), F.col("hits")),
        "sentiment": label(F.col("score_sum")),
    })


__all__ = ["resolve_lexicon", "Lexicon", "score", "word_info", "label", "polarity_of"]
