"""Campaign keyword tracking: which posts mention which campaign's terms.

Terms are normalised (trimmed, lower-cased, one leading '#' removed, empty
results dropped) and match a post when equal to one of its lower-cased
words: whole words, any case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import trim_space

# Largest term list matched inline (as a map literal inside the projection,
# searched linearly per distinct word of a post); larger lists are matched
# with a join on the exploded words instead.
MAX_INLINE_TERMS = 1000


def normalise_terms(track_terms: DataFrame) -> DataFrame:
    """Distinct ``campaign, term`` pairs with normalised terms."""
    t = F.lower(trim_space(F.col("term")))
    t = F.regexp_replace(t, "^#", "")
    return (track_terms.select("campaign", t.alias("term"))
                       .where(F.col("term") != "").distinct())


def match_campaigns(posts: DataFrame, terms: DataFrame, key: str,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per matching (post, campaign): ``key, campaign, matched, *carry``.

    ``posts`` needs ``words``; ``matched`` is the number of distinct
    normalised terms of that campaign found in the post.
    """
    rows = terms.limit(MAX_INLINE_TERMS + 1).collect()
    if len(rows) <= MAX_INLINE_TERMS:
        return _match_inline(posts, rows, key, carry)
    return _match_by_join(posts, terms, key, carry)


def _match_inline(posts: DataFrame, term_rows, key: str, carry: tuple[str, ...]) -> DataFrame:
    by_term: dict[str, list[str]] = {}
    for r in term_rows:
        by_term.setdefault(r.term, []).append(r.campaign)
    if not by_term:
        return posts.limit(0).select(key, F.lit(None).cast("string").alias("campaign"),
                                     F.lit(None).cast("int").alias("matched"), *carry)
    keys = sorted(by_term)
    lookup = F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]),
        F.array(*[F.array(*[F.lit(c) for c in sorted(by_term[k])]) for k in keys]))
    lw = F.array_distinct(F.transform("words", lambda w: F.lower(w)))
    hits = F.flatten(F.transform(
        F.filter(lw, lambda w: F.try_element_at(lookup, w).isNotNull()),
        lambda w: F.transform(F.element_at(lookup, w),
                              lambda c: F.struct(c.alias("campaign"), w.alias("term")))))
    staged = posts.select(key, *carry, hits.alias("_hits")).where(F.size("_hits") > 0)
    per_campaign = F.transform(
        F.array_distinct(F.transform("_hits", lambda h: h["campaign"])),
        lambda c: F.struct(c.alias("campaign"),
                           F.size(F.filter("_hits", lambda h: h["campaign"] == c)).alias("matched")))
    return (staged.select(key, *carry, F.explode(per_campaign).alias("m"))
                  .select(key, "m.campaign", F.col("m.matched").cast("int").alias("matched"), *carry))


def _match_by_join(posts: DataFrame, terms: DataFrame, key: str, carry: tuple[str, ...]) -> DataFrame:
    lw = F.array_distinct(F.transform("words", lambda w: F.lower(w)))
    exploded = posts.select(key, *carry, F.explode(lw).alias("term"))
    joined = exploded.join(terms, "term")
    agg = [F.count(F.lit(1)).cast("int").alias("matched")] + [F.first(c).alias(c) for c in carry]
    return joined.groupBy(key, "campaign").agg(*agg)
