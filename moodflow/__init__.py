"""moodflow: opinion tracking over short posts on Spark.

Reads archived or streamed post records, cleans their text, extracts hashtags
and words, labels each post positive, neutral or negative with a lexicon
scorer, keeps time-bucketed counts per label, hashtag and word, and serves
the dashboard and analytics queries over those counts.
"""

LABELS = ("positive", "neutral", "negative")

__all__ = ["LABELS"]
