"""Post-level analytics over enriched (usually de-duplicated) posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow import LABELS
from moodflow.functions.text import squash_space


def _label_counts(prefix_total: str = "posts") -> list:
    return [F.count(F.lit(1)).alias(prefix_total)] + [
        F.count(F.when(F.col("sentiment") == lab, 1)).alias(lab) for lab in LABELS]


def polarity_histogram(scored: DataFrame) -> DataFrame:
    """Posts per tenth of polarity: bin = floor(10 * polarity), 10 folded into 9.

    The bin comes exactly from the integer score: polarity is
    score_sum / (20000 * hits), so 10 * polarity = score_sum / (2000 * hits).
    Posts without hits fall in bin 0.
    """
    exact = F.when(F.col("hits") > 0,
                   F.floor(F.col("score_sum") / (F.col("hits").cast("double") * 2000)))
    b = F.least(F.coalesce(exact, F.lit(0)), F.lit(9)).cast("int")
    return (scored.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("posts"))
                  .select((F.col("bin") / 10.0).alias("bin_low"), "posts"))


def user_profile(scored: DataFrame) -> DataFrame:
    """Per account: posts, posts per label and mean polarity.

    One aggregate keyed by account; partial aggregation keeps a very active
    account from concentrating raw rows in one task.
    """
    return (scored.where(F.col("user_id").isNotNull())
                  .groupBy("user_id")
                  .agg(*_label_counts(), F.avg("polarity").alias("mean_polarity")))


def top_posters(posts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most posts and their share of all posts.

    The share's denominator is a scalar subquery over the same per-account
    aggregate (its exchange is reused); the ranking is a global top-``n``
    (per-partition top-n, then a merge of n rows per partition).
    """
    per_user = (posts.where(F.col("user_id").isNotNull())
                     .groupBy("user_id").agg(F.count(F.lit(1)).alias("posts")))
    total = per_user.select(F.sum("posts")).scalar()
    top = per_user.orderBy(F.desc("posts"), F.asc("user_id")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("posts"), F.asc("user_id"))).cast("int"))
    return ranked.select("rank", "user_id", "posts", (F.col("posts") / total).alias("share"))


def engagement(scored: DataFrame) -> DataFrame:
    """Per label: posts and mean favourites and retweets over known values."""
    return scored.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("favorite_count").cast("double").alias("mean_favorites"),
        F.avg("retweet_count").cast("double").alias("mean_retweets"))


def normalise_location(location: F.Column) -> F.Column:
    """Trim, collapse inner white space, lower-case; empty or null -> 'unknown'."""
    norm = F.lower(squash_space(location))
    return F.when(norm.isNull() | (norm == ""), F.lit("unknown")).otherwise(norm)


def location_sentiment(scored: DataFrame) -> DataFrame:
    """Posts per normalised location and label."""
    return (scored.groupBy(normalise_location(F.col("location")).alias("location"), "sentiment")
                  .agg(F.count(F.lit(1)).alias("posts")))


def top_words(occurrences: DataFrame, n: int = 20) -> DataFrame:
    """Per label, the ``n`` most frequent exact words, ranked."""
    per_word = occurrences.groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("sentiment").orderBy(F.desc("occurrences"), F.asc("word"))
    return (per_word.withColumn("rank", F.row_number().over(w).cast("int"))
                    .where(F.col("rank") <= n).select("sentiment", "rank", "word", "occurrences"))


def tag_pairs(posts_with_tags: DataFrame) -> DataFrame:
    """Posts per unordered pair of different tags found together.

    Each post's tags become a sorted set; its pairs (a < b) are generated
    inside the row and counted by one aggregate with map-side combining, so
    popular tags never gather their posts in one task. Work is proportional
    to the sum over posts of k*(k-1)/2 for k distinct tags, the size of the
    answer's support.
    """
    tags = F.array_sort(F.array_distinct(F.col("tags")))
    n = F.size(tags)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(
            F.slice(tags, i + 1, F.greatest(n - i, F.lit(0))),
            lambda b: F.struct(F.element_at(tags, i).alias("tag_a"), b.alias("tag_b")))))
    return (posts_with_tags.where(F.size("tags") >= 2)
            .select(F.explode(pairs).alias("p"))
            .groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("posts")))
