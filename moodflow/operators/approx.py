"""Approximate aggregates: distinct accounts, heavy-hitter words, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions.timebuckets import hour_start

# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_posters_hourly(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct accounts per UTC hour (HyperLogLog++ sketches).

    Sketches merge map-side, so the shuffle carries one small sketch per
    hour and partition, not the account ids.
    """
    return (posts.where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
                 .groupBy(hour_start(F.col("created_at")).alias("hour_start"))
                 .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def heavy_words(occurrences: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Words holding at least ``min_share`` of their label's word occurrences.

    Counts per (label, word) combine map-side before the shuffle, so a hot
    word costs one partial row per partition; the label totals (one row per
    label, so a bounded broadcast) are summed from that aggregate. Shares are exact, well inside the allowed error.
    """
    per_word = occurrences.groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("n"))
    # totals come from the per-word aggregate, so both sides share one exchange
    totals = per_word.groupBy("sentiment").agg(F.sum("n").alias("total"))
    return (per_word.join(F.broadcast(totals), "sentiment")
                    .select("sentiment", "word", (F.col("n") / F.col("total")).alias("est_share"))
                    .where(F.col("est_share") >= min_share))


def polarity_quantiles(scored: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC hour: exact post count and approximate median and 90th percentile."""
    q = F.percentile_approx("polarity", [0.5, 0.9], accuracy)
    return (scored.where(F.col("created_at").isNotNull())
                  .groupBy(hour_start(F.col("created_at")).alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                  .select("hour_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


__all__ = ["distinct_posters_hourly", "heavy_words", "polarity_quantiles"]
