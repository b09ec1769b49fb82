"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 1
(as they come) and 0 (all sources alike), which favours small sources. The
exponent is found by bisection: the largest that reaches a target entropy, or
that uses a repetition limit to the full. The weights become token budgets,
and each source fills its budget with passes over its documents, every pass
in a new order of blocks, so that no source is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.session import ensure_checkpoint_dir
from moodflow.sources.tables import read_table

BLOCK_TOKENS = 1_000_000
# Up to so many sources, their budgets are sent to all tasks (about 50 bytes
# each), so that the documents of a large source stay where they are.
SENT_SOURCES = 100_000
MAX_REPEATS = 2.0
# Exponents tried per pass over the sources, and passes: 16 ** 6 steps in all.
GRID, PASSES = 16, 6


def _entropy(exponent: float) -> Column:
    power = F.pow("tokens", F.lit(exponent))
    return F.log(F.sum(power)) - exponent * F.sum(power * F.log("tokens")) / F.sum(power)


def _repeats(exponent: float) -> Column:
    """How often the most repeated source is seen while the least repeated is seen once."""
    power = F.pow("tokens", F.lit(exponent - 1))
    return F.max(power) / F.min(power)


def find_exponent(sources: DataFrame, max_repeats: float = MAX_REPEATS,
                  min_entropy: float | None = None) -> float:
    """The exponent for ``source, tokens`` rows.

    With ``min_entropy`` (in nats) the largest exponent whose weights have that
    entropy; 0 if none has. Otherwise the smallest exponent that repeats no
    source more than ``max_repeats`` times while every source is used up once.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tries = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        row = sources.agg(*[(_entropy(x) if min_entropy is not None else _repeats(x)).alias(f"x{i}")
                            for i, x in enumerate(tries)]).first()
        if row[0] is None:
            return 1.0
        # Both measures fall as the exponent grows.
        above = sum(v >= (min_entropy if min_entropy is not None else max_repeats) for v in row)
        low, high = tries[max(0, above - 1)], tries[min(GRID, above)]
        if low == high:
            break
    return low if min_entropy is not None else high if above else 0.0


def mix(spark: SparkSession, docs: DataFrame, max_repeats: float = MAX_REPEATS,
        min_entropy: float | None = None, budget: int | None = None, seed: int = 0) -> DataFrame:
    """The reading order of ``doc_id, source, text`` documents after mixing.

    One row for each time a document is read: ``doc_id, source, tokens,
    repeat`` (from 1), ``block`` and ``position``, the share of the source's
    budget read before it. Reading all rows by ``position`` keeps to the
    weights all the way. ``budget`` is in tokens; without one it is the least
    that reads every document at least once. Tokens are words parted by white
    space; a null or empty text counts as one. A null source is a source.
    """
    ensure_checkpoint_dir(spark)
    tokens = F.greatest(F.lit(1), F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))).cast("long")
    sized = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("key"), "source",
                        tokens.alias("tokens")).checkpoint()
    sources = sized.groupBy("key").agg(F.sum("tokens").alias("tokens")).checkpoint()
    exponent = find_exponent(sources, max_repeats, min_entropy)
    weight = F.pow("tokens", F.lit(exponent))
    total, once, n = sources.agg(F.sum(weight), F.max(F.col("tokens") / weight), F.count("*")).first()
    scale = (budget / total if budget is not None else once) if total else 0.0
    plan = sources.select(
        "key", (weight * scale).alias("budget"),
        F.ceil(F.col("tokens") / BLOCK_TOKENS).alias("blocks"),
        # A budget that is a whole number of passes but for rounding is one.
        F.ceil(F.round(weight * scale / F.col("tokens"), 9)).cast("int").alias("repeats"))
    dealt = (sized.join(F.broadcast(plan) if n <= SENT_SOURCES else plan, "key")
                  .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("blocks")))
                  .select("key", "doc_id", "source", "tokens", "block", "budget", "repeats"))
    order = F.xxhash64(F.lit(seed), "repeat", "block")
    # Where each block begins: one row per block and pass, not per document.
    begins = (dealt.groupBy("key", "block", "repeats").agg(F.sum("tokens").alias("size"))
                   .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
                   .withColumn("begin", F.sum("size").over(Window.partitionBy("key").orderBy("repeat", order, "block"))
                               - F.col("size"))
                   .select("key", "block", "repeat", "begin"))
    inside = Window.partitionBy("key", "block", "repeat").orderBy(F.xxhash64(F.lit(seed), "repeat", "doc_id"), "doc_id")
    read = (dealt.where("repeats > 0").withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
                 .join(begins, ["key", "block", "repeat"])
                 .withColumn("before", F.col("begin") + F.sum("tokens").over(inside.rowsBetween(
                     Window.unboundedPreceding, 0)) - F.col("tokens")))
    # Tokens are whole numbers: half of one is room for rounding, whatever the source's size.
    return (read.where(F.col("before") < F.col("budget") - F.least(F.lit(0.5), F.col("budget") / 2))
                .select("doc_id", "source", "tokens", "repeat", "block",
                        (F.col("before") / F.col("budget")).alias("position")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading order of all documents, mixed by source."""
    return mix(spark, read_table(spark, tables_dir, "documents"))
