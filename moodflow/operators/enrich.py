"""Post enrichment and the count tables built from it.

``enrich`` attaches hashtags (from the raw text), words (from the cleaned
text), polarity and label to every post. The counts are built from it:
posts per window and label, and tag or word occurrences per window, term and
the post's label. All of it is row-local until the final aggregate, which
Spark runs as partial (map-side) plus final aggregation, so hot terms such as
``RT`` collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions.scoring import Lexicon, score
from moodflow.functions.text import hashtags, words
from moodflow.functions.timebuckets import window_end
from moodflow.operators.fence import fence

SENTIMENT, TAG_SENTIMENT, WORD_SENTIMENT = "sentiment", "tag_sentiment", "word_sentiment"


def with_text_features(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tags`` (from raw text) and ``words`` (from cleaned text)."""
    return posts.withColumns({"tags": hashtags(F.col(text_col)),
                              "words": words(F.col(text_col))})


def enrich(posts: DataFrame, lex: Lexicon, text_col: str = "text",
           key: str = "line_id", outside: tuple[str, ...] = ()) -> DataFrame:
    """Attach ``tags, words, hits, polarity, sentiment`` to every post.

    A post with empty text or no words has empty arrays, polarity 0.0 and
    label 'neutral'. The result is fenced with a generator so that later
    filters on the label do not copy the text and scoring expressions into
    several places of the plan; columns named ``outside`` are not fenced.
    """
    featured = with_text_features(posts, text_col)
    scored = score(featured, lex, "words", key)
    return fence(scored, *outside)


def tag_occurrences(enriched: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per element of a post's tags: key, 1-based position, tag, label."""
    return enriched.select(key, "sentiment", F.posexplode("tags").alias("pos", "tag")).select(
        key, (F.col("pos") + 1).cast("int").alias("position"), "tag", "sentiment")


def word_occurrences(enriched: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per element of a post's words: key, 1-based position, word, label."""
    return enriched.select(key, "sentiment", F.posexplode("words").alias("pos", "word")).select(
        key, (F.col("pos") + 1).cast("int").alias("position"), "word", "sentiment")


def with_window(enriched: DataFrame, time_col: str, seconds: int = 2) -> DataFrame:
    """Add ``window_end``: end of the epoch-aligned window holding ``time_col``."""
    return enriched.withColumn("window_end", window_end(F.col(time_col), seconds))


def label_counts(windowed: DataFrame) -> DataFrame:
    """Posts per window and label (posts without words count too)."""
    return windowed.groupBy("window_end", "sentiment").agg(F.count(F.lit(1)).alias("count"))


def tag_counts(windowed: DataFrame) -> DataFrame:
    """Tag occurrences per window, exact tag and the post's label."""
    return (windowed.select("window_end", "sentiment", F.explode("tags").alias("tag"))
                    .groupBy("window_end", "tag", "sentiment")
                    .agg(F.count(F.lit(1)).alias("count")))


def word_counts(windowed: DataFrame) -> DataFrame:
    """Word occurrences per window, exact word and the post's label."""
    return (windowed.select("window_end", "sentiment", F.explode("words").alias("word"))
                    .groupBy("window_end", "word", "sentiment")
                    .agg(F.count(F.lit(1)).alias("count")))


def all_counts(windowed: DataFrame, weight: str | None = None) -> DataFrame:
    """The three count tables in one long frame.

    ``table_name, window_end, term, sentiment, count`` with ``term`` null for
    label counts. One expand-and-aggregate pass: each post contributes one
    label row plus one row per tag and per word, and a single aggregate counts
    all three, so the enriched posts are read once. With ``weight``, a column of
    ``windowed``, a post counts for as much as it says.
    """
    units = F.concat(
        F.array(F.struct(F.lit(SENTIMENT).alias("t"), F.lit(None).cast("string").alias("term"))),
        F.transform("tags", lambda x: F.struct(F.lit(TAG_SENTIMENT).alias("t"), x.alias("term"))),
        F.transform("words", lambda x: F.struct(F.lit(WORD_SENTIMENT).alias("t"), x.alias("term"))),
    )
    total = F.sum(weight) if weight else F.count(F.lit(1))
    return (windowed.select("window_end", "sentiment", *([weight] if weight else []),
                            F.explode(units).alias("u"))
                    .groupBy(F.col("u.t").alias("table_name"), "window_end",
                             F.col("u.term").alias("term"), "sentiment")
                    .agg(total.alias("count")))


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One line per post: for each non-null ``post_id`` the smallest ``line_id``.

    Lines with a null ``post_id`` are all kept. One aggregate in one pass:
    the grouping key is the post id, or the line id for lines without one
    (tagged apart so the two never collide), so null ids spread across tasks
    instead of forming one hot group; ``min`` of a struct led by ``line_id``
    keeps the first line's fields and combines map-side.
    """
    cols = [c for c in posts.columns if c != "post_id"]
    key = F.struct(F.col("post_id").isNull().alias("no_id"),
                   F.coalesce(F.col("post_id"), F.col("line_id")).alias("id"))
    firsts = (posts.groupBy(key.alias("_key"))
                   .agg(F.min(F.struct(*[F.col(c) for c in cols], F.col("post_id"))).alias("r")))
    return firsts.select(*[F.col(f"r.{c}").alias(c) for c in posts.columns])


def duplicate_post_ids(posts: DataFrame) -> DataFrame:
    """Post ids found on two or more post lines, with line and bucket counts."""
    return (posts.where(F.col("post_id").isNotNull())
                 .groupBy("post_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      # a post has a handful of copies, so the set is small
                      F.size(F.collect_set("bucket")).cast("long").alias("buckets"),
                      F.min("line_id").alias("first_line_id"))
                 .where(F.col("lines") >= 2))
