"""Streaming queries over the posts topic beyond the three count tables.

Each ``*_job`` returns a ``StreamJob`` whose per-batch outputs are stored by
batch (stateless, replay-safe); the matching ``*_result`` function merges the
stored rows into the final answer. ``watermarked_counts`` uses Spark's own
streaming state instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions.scoring import Lexicon
from moodflow.functions.text import hashtags
from moodflow.functions.timebuckets import hour_start, minute_start
from moodflow.operators.enrich import enrich
from moodflow.operators.keywords import match_campaigns
from moodflow.operators.learn import Classifier
from moodflow.session import path_exists
from moodflow.sources import archive
from moodflow.sources.topic import POSTS_TOPIC, classify_messages
from moodflow.sources.versions import publish_version


FIRST_DELIVERIES = "first_deliveries"


def watermarked_counts(messages: DataFrame, lex: Lexicon, lateness: str = "10 minutes",
                       seconds: int = 2) -> DataFrame:
    """Label counts per creation-time window, emitted once the watermark passes.

    Posts later than the watermark are dropped by Spark's streaming
    aggregation; each window is emitted once, in append mode.
    """
    posts = (classify_messages(messages.where(F.col("topic") == POSTS_TOPIC))
             .where((F.col("status") == archive.POST) & F.col("created_at").isNotNull())
             .select("kafka_partition", "msg_offset", "created_at", "text"))
    deduped = (posts.withWatermark("created_at", lateness)
                    .dropDuplicates(["kafka_partition", "msg_offset", "created_at"]))
    labelled = enrich(deduped, lex, key="msg_offset")
    w = F.window("created_at", f"{seconds} seconds")
    return (labelled.groupBy(w.alias("w"), "sentiment").agg(F.count(F.lit(1)).alias("count"))
                    .select(F.col("w.end").alias("window_end"), "sentiment", "count"))


LEARNED_LABELS = "learned_labels"


CAMPAIGN_HOURS = "campaign_hours"
HOURS_BEFORE = 24
MIN_POSTS = 5


def publish_alerts(hours: DataFrame, path: str) -> None:
    """Publish the alerts that ``hours`` call for as the latest version of the table at ``path``.

    Each campaign and hour is in it once. An alert that later posts cancel is
    no longer there.
    """
    publish_version(hours.sparkSession, path, hours.where("alert").drop("alert").write.parquet)
