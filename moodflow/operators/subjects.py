"""The subjects that posts talk about, and how people feel about them.

A topic model (latent Dirichlet allocation) is fitted to the posts' subject
words: words that are neither in nearly every post nor opinion words. Each post
then counts for its likeliest topic.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow import LABELS

TOPICS = 10
TERMS_SHOWN = 8
# Words in more than this share of posts join sentences together, whatever they are about.
COMMON_SHARE = 0.05
MIN_POSTS = 5
MIN_LETTERS = 4
# The most frequent subject words that the model knows; this bounds its size.
VOCABULARY = 20_000


def subject_words(posts: DataFrame, opinion_terms: DataFrame) -> list[str]:
    """The vocabulary of a topic model over ``words``, most frequent first."""
    seen = posts.select(F.explode(F.array_distinct(F.transform("words", F.lower))).alias("term"))
    return [r.term for r in
            seen.where(F.col("term").rlike(f"^[a-z]{{{MIN_LETTERS},}}$")).groupBy("term").count()
                .where((F.col("count") >= MIN_POSTS) & (F.col("count") <= COMMON_SHARE * posts.count()))
                .join(opinion_terms.select("term"), "term", "left_anti")
                .orderBy(F.desc("count"), "term").limit(VOCABULARY).collect()]


def subjects(posts: DataFrame, opinion_terms: DataFrame, topics: int = TOPICS) -> DataFrame:
    """One row per topic: its main terms, its posts per label and their net sentiment.

    ``posts`` has ``words`` and ``sentiment`` and is read several times. ``net``
    is (positive - negative) / posts. Posts without a subject word are counted
    under a null topic, so that the rows add up to all posts.
    """
    spark, vocabulary = posts.sparkSession, subject_words(posts, opinion_terms)
    if not vocabulary:
        vectors = posts.select("sentiment", F.lit(None).cast("int").alias("topic"))
        terms = spark.createDataFrame([], "topic int, terms array<string>")
    else:
        counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="lower", outputCol="features")
        counted = counter.transform(posts.select("sentiment", F.transform("words", F.lower).alias("lower")))
        model = LDA(k=topics, seed=1, maxIter=20, subsamplingRate=0.1).fit(counted)
        shares = vector_to_array("topicDistribution")
        likeliest = F.array_position(shares, F.array_max(shares)).cast("int")
        vectors = model.transform(counted).select(
            "sentiment", F.when(F.array_max(shares) > 0, likeliest).alias("topic"))
        terms = spark.createDataFrame(
            [(r.topic + 1, [vocabulary[i] for i in r.termIndices])
             for r in model.describeTopics(TERMS_SHOWN).collect()], "topic int, terms array<string>")
    counts = vectors.groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"), *[F.count_if(F.col("sentiment") == name).alias(name) for name in LABELS])
    return (counts.join(F.broadcast(terms), "topic", "left")
                  .select("topic", "terms", "posts", *LABELS,
                          ((F.col("positive") - F.col("negative")) / F.col("posts")).alias("net")))
