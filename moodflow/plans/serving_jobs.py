"""Jobs over the stored count histories: the dashboard and tag reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators import serving
from moodflow.session import fresh_dir
from moodflow.sources.counts import SENTIMENT, TAG_SENTIMENT, WORD_SENTIMENT, merged_history, merged_table
from moodflow.sources.tables import read_table
from moodflow.sources.versions import publish_version, read_latest


def _sentiment(spark: SparkSession, d: str) -> DataFrame:
    return merged_table(spark, d, SENTIMENT)


def _tags(spark: SparkSession, d: str) -> DataFrame:
    return merged_table(spark, d, TAG_SENTIMENT)


def _words(spark: SparkSession, d: str) -> DataFrame:
    return merged_table(spark, d, WORD_SENTIMENT)


def count_history_merge(spark: SparkSession, d: str) -> DataFrame:
    """Replayed and parallel writes merged into one count per time, term, label."""
    return merged_history(spark, d)


def live_dashboard_view(spark: SparkSession, d: str, view_dir: str | None = None) -> DataFrame:
    """Each label's 20 latest stored windows, published as a table that readers can query.

    Each call publishes a new version under ``view_dir``. The consumer does the
    same after each of its batches (``count_job(live_view=...)``).
    """
    view_dir = view_dir or fresh_dir(spark, "live-view")
    publish_version(spark, view_dir, serving.latest_per_sentiment(_sentiment(spark, d), 20).write.parquet)
    return read_latest(spark, view_dir)


def word_history_lookup(spark: SparkSession, d: str, word: str = "good") -> DataFrame:
    """Per-label series of one exact word."""
    return serving.term_history(_words(spark, d), "word", word)


def tag_history_lookup(spark: SparkSession, d: str, tag: str = "#zephyrlaunch") -> DataFrame:
    """Per-label series of one exact hashtag."""
    return serving.term_history(_tags(spark, d), "tag", tag)


def label_series(spark: SparkSession, d: str, label: str = "positive") -> DataFrame:
    """The stored count series of one label in time order."""
    return serving.series(_sentiment(spark, d), label)


def word_label_history(spark: SparkSession, d: str, word: str = "good",
                       label: str = "negative") -> DataFrame:
    """Series of one exact word under one label."""
    hist = serving.term_history(_words(spark, d), "word", word)
    return serving.series(hist, label)


def tag_search(spark: SparkSession, d: str, fragment: str = "launch") -> DataFrame:
    """Tags containing a fragment literally; per label the 20 latest rows."""
    return serving.search_tags(_tags(spark, d), fragment, 20)


def labels_seen(spark: SparkSession, d: str, word: str = "good") -> DataFrame:
    """Labels a word has carried, in order of first appearance."""
    return serving.labels_seen(_words(spark, d), word)


def series_extent(spark: SparkSession, d: str) -> DataFrame:
    """Time and count extent of the latest 50 positive windows."""
    return serving.extent(_sentiment(spark, d), "positive", 50)


def tag_activity(spark: SparkSession, d: str) -> DataFrame:
    """The 20 tags seen positively in the most windows."""
    return serving.tag_activity(_tags(spark, d), "positive", 20)


def label_composition(spark: SparkSession, d: str) -> DataFrame:
    """The labels' latest 20 windows side by side, with a total."""
    return serving.composition(_sentiment(spark, d), 20)


def rolling_mean(spark: SparkSession, d: str) -> DataFrame:
    """Trailing mean of each label's latest counts."""
    return serving.smooth(_sentiment(spark, d), 20)


def latest_rows(spark: SparkSession, d: str) -> DataFrame:
    """The 30 newest label-count rows."""
    return serving.latest(_sentiment(spark, d), 30)


def top_tag_rows(spark: SparkSession, d: str) -> DataFrame:
    """The 20 positive (window, tag) rows with the greatest counts."""
    return serving.top_tags(_tags(spark, d), "positive", 20)


def capped_scan(spark: SparkSession, d: str, n: int = 150_000) -> DataFrame:
    """The first n word-count rows in time, word, label order."""
    return serving.head(_words(spark, d), "word", n)


def hourly_sentiment_rollup(spark: SparkSession, d: str) -> DataFrame:
    """Label counts per hour with each label's share."""
    return serving.hourly_rollup(_sentiment(spark, d))


def daily_top_tags(spark: SparkSession, d: str) -> DataFrame:
    """Each day's ten most mentioned tags."""
    return serving.daily_top_tags(_tags(spark, d), 10)


def trending_tags(spark: SparkSession, d: str) -> DataFrame:
    """Tags growing most in the last stored hour."""
    return serving.trending_tags(_tags(spark, d), 20)


def tag_net_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Per tag: mentions per label and a net score."""
    return serving.tag_net_sentiment(_tags(spark, d))


def tag_first_seen(spark: SparkSession, d: str) -> DataFrame:
    """Per tag: first and last window, windows and mentions."""
    return serving.tag_first_seen(_tags(spark, d))


def tag_bursts(spark: SparkSession, d: str) -> DataFrame:
    """Hours where a tag's mentions jump above its recent level."""
    return serving.tag_bursts(_tags(spark, d))


def tag_sentiment_shift(spark: SparkSession, d: str) -> DataFrame:
    """Tags whose net sentiment moved most between the two latest stored days."""
    return serving.tag_sentiment_shift(_tags(spark, d), 20)
