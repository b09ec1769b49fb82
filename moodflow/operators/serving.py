"""Dashboard and report queries over the merged count histories.

Every function takes a merged history (``moodflow.sources.counts``) and
returns a lazy DataFrame. Top-N per label uses ``row_number`` over a window,
which Spark plans as a per-partition group limit before the shuffle, and
every limit follows a total order so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow import LABELS
from moodflow.functions.timebuckets import bucket_start, hour_start, utc_day, window_start_of_end


def for_sentiment(counts: DataFrame, label: str) -> DataFrame:
    """Rows of one label."""
    return counts.where(F.col("sentiment") == label)


def latest_per_sentiment(counts: DataFrame, n: int = 20, term: str | None = None) -> DataFrame:
    """Each label's ``n`` latest rows (newest ``window_end`` first, then term)."""
    order = [F.col("window_end").desc()] + ([F.col(term).asc()] if term else [])
    w = Window.partitionBy("sentiment").orderBy(*order)
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def chronological(counts: DataFrame, *keys: str) -> DataFrame:
    """Sort into time order, then by the given keys."""
    return counts.orderBy("window_end", *keys)


def term_history(counts: DataFrame, term_col: str, value: str) -> DataFrame:
    """Per-label series of one exact, case-sensitive term, in time order."""
    return chronological(
        counts.where(F.col(term_col) == F.lit(value)).select("window_end", "sentiment", "count"),
        "sentiment")


def series(counts: DataFrame, label: str) -> DataFrame:
    """The count series of one label in time order (gaps stay absent)."""
    return for_sentiment(counts, label).select("window_end", "count").orderBy("window_end")


def search_tags(tag_counts: DataFrame, fragment: str, n: int = 20) -> DataFrame:
    """Rows whose tag contains ``fragment`` literally; per label the ``n`` latest."""
    hits = tag_counts.where(F.instr(F.col("tag"), fragment) > 0)
    return latest_per_sentiment(hits, n, term="tag").select("window_end", "tag", "sentiment", "count")


def labels_seen(word_counts: DataFrame, word: str) -> DataFrame:
    """Labels a word has carried, ranked by first appearance, then label."""
    firsts = (word_counts.where(F.col("word") == F.lit(word))
                         .groupBy("sentiment").agg(F.min("window_end").alias("first_seen")))
    w = Window.orderBy("first_seen", "sentiment")
    return firsts.withColumn("position", F.row_number().over(w).cast("int"))


def extent(counts: DataFrame, label: str = "positive", n: int = 50) -> DataFrame:
    """Min and max time and count of a label's ``n`` latest rows (numeric counts)."""
    latest = latest_per_sentiment(for_sentiment(counts, label), n)
    return latest.agg(F.min("window_end").alias("min_time"), F.max("window_end").alias("max_time"),
                      F.min("count").alias("min_count"), F.max("count").alias("max_count"))


def tag_activity(tag_counts: DataFrame, label: str = "positive", n: int = 20) -> DataFrame:
    """Tags with a row in the most windows under ``label``; top ``n`` by windows, tag."""
    per_tag = (for_sentiment(tag_counts, label)
               .groupBy("tag").agg(F.count_distinct("window_end").alias("windows")))
    return per_tag.orderBy(F.desc("windows"), F.asc("tag")).limit(n)


def composition(counts: DataFrame, n: int = 20) -> DataFrame:
    """Each label's ``n`` latest rows stacked on time, with a total.

    A missing or cut cell stays null; the total counts it as zero.
    """
    latest = latest_per_sentiment(counts, n)
    wide = latest.groupBy("window_end").pivot("sentiment", list(LABELS)).agg(F.first("count"))
    for lab in LABELS:
        if lab not in wide.columns:
            wide = wide.withColumn(lab, F.lit(None).cast("long"))
    total = sum((F.coalesce(F.col(lab), F.lit(0)) for lab in LABELS), F.lit(0))
    return wide.select("window_end", *[F.col(lab).cast("long").alias(lab) for lab in LABELS],
                       total.cast("long").alias("total"))


def smooth(counts: DataFrame, n: int = 20) -> DataFrame:
    """Trailing mean over each label's ``n`` latest rows, width max(1, rows // 5).

    Frame bounds must be literals while the width depends on each label's row
    count, so one trailing frame per possible width (at most ``n // 5``) is
    evaluated and the label's own width picks among them. The mean is null
    until the frame holds ``w`` rows.
    """
    latest_rows = latest_per_sentiment(counts, n)
    by_label = Window.partitionBy("sentiment")
    ordered = by_label.orderBy("window_end")
    staged = (latest_rows
              .withColumn("_n", F.count(F.lit(1)).over(by_label))
              .withColumn("_w", F.greatest(F.lit(1), F.floor(F.col("_n") / 5)).cast("int"))
              .withColumn("_i", F.row_number().over(ordered)))
    mean = F.lit(None).cast("double")
    for width in range(max(1, n // 5), 0, -1):
        frame_mean = F.avg("count").over(ordered.rowsBetween(1 - width, Window.currentRow))
        mean = F.when(F.col("_w") == width, frame_mean).otherwise(mean)
    mean = F.when(F.col("_i") >= F.col("_w"), mean)
    return staged.select("window_end", "sentiment", "count", mean.cast("double").alias("mean"))


def latest(counts: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` newest rows of any label (time desc, then label)."""
    return counts.orderBy(F.desc("window_end"), F.asc("sentiment")).limit(n)


def top_tags(tag_counts: DataFrame, label: str = "positive", k: int = 20) -> DataFrame:
    """The ``k`` (window, tag) rows of a label with the greatest counts."""
    return (for_sentiment(tag_counts, label).select("window_end", "tag", "count")
            .orderBy(F.desc("count"), F.asc("window_end"), F.asc("tag")).limit(k))


def head(counts: DataFrame, term_col: str, n: int, bucket_seconds: int = 3600) -> DataFrame:
    """The first ``n`` rows in time, term, label order: a bounded read.

    A plain ``orderBy().limit(n)`` for a large ``n`` ends in one task that
    merges up to ``n`` rows from every partition. Instead, rows are counted
    per time bucket (a small aggregate), the bucket where the running count
    first reaches ``n`` is found on the driver (one row per bucket), and only
    rows up to that bucket are sorted, so the final merge sees at most ``n``
    plus one bucket's rows.
    """
    bucket = F.unix_micros(bucket_start(F.col("window_end"), bucket_seconds))
    # rows without a time sort first (Spark's ascending order puts nulls first)
    per_bucket = counts.groupBy(bucket.alias("b")).count().orderBy(F.asc_nulls_first("b")).collect()
    seen, cutoff = 0, None
    for row in per_bucket:
        seen += row["count"]
        if seen >= n and row["b"] is not None:
            cutoff = row["b"]
            break
    rows = counts
    if cutoff is not None:
        rows = counts.where(F.col("window_end").isNull() | (bucket <= F.lit(cutoff)))
    return (rows.select("window_end", term_col, "sentiment", "count")
                .orderBy(F.asc_nulls_first("window_end"), term_col, "sentiment").limit(n))


def hourly_rollup(counts: DataFrame) -> DataFrame:
    """Label counts per UTC hour (of the window start) with each label's share."""
    hourly = (counts.withColumn("hour_start", hour_start(window_start_of_end(F.col("window_end"))))
                    .groupBy("hour_start", "sentiment").agg(F.sum("count").alias("count")))
    return hourly.withColumn(
        "share", F.col("count") / F.sum("count").over(Window.partitionBy("hour_start")))


def daily_top_tags(tag_counts: DataFrame, n: int = 10) -> DataFrame:
    """Each UTC day's ``n`` most mentioned tags (all labels), ranked."""
    day = utc_day(window_start_of_end(F.col("window_end")))
    daily = tag_counts.groupBy(day.alias("day"), "tag").agg(F.sum("count").alias("mentions"))
    w = Window.partitionBy("day").orderBy(F.desc("mentions"), F.asc("tag"))
    return (daily.withColumn("rank", F.row_number().over(w).cast("int"))
                 .where(F.col("rank") <= n).select("day", "rank", "tag", "mentions"))


def trending_tags(tag_counts: DataFrame, n: int = 20) -> DataFrame:
    """Tags whose mentions grew most in the last hour against the hour before.

    T is the latest window_end; current counts windows in (T-1h, T], previous
    in (T-2h, T-1h]; score = (current + 1) / (previous + 1) for current >= 1.
    """
    hour = F.make_dt_interval(F.lit(0), F.lit(1))
    tt = tag_counts.select(F.max("window_end")).scalar()
    recent = tag_counts.where((F.col("window_end") > tt - hour - hour) & (F.col("window_end") <= tt))
    cur = F.col("window_end") > tt - hour
    per_tag = recent.groupBy("tag").agg(
        F.sum(F.when(cur, F.col("count")).otherwise(0)).alias("current"),
        F.sum(F.when(~cur, F.col("count")).otherwise(0)).alias("previous"))
    scored = (per_tag.where(F.col("current") >= 1)
                     .withColumn("score", (F.col("current") + 1) / (F.col("previous") + 1)))
    return (scored.orderBy(F.desc("score"), F.desc("current"), F.asc("tag")).limit(n)
                  .select("tag", F.col("current").cast("long"), F.col("previous").cast("long"), "score"))


def tag_net_sentiment(tag_counts: DataFrame) -> DataFrame:
    """Per tag: mentions per label and net = (positive - negative) / total."""
    s = {lab: F.coalesce(F.sum(F.when(F.col("sentiment") == lab, F.col("count"))), F.lit(0))
         for lab in LABELS}
    per_tag = tag_counts.groupBy("tag").agg(*[c.cast("long").alias(lab) for lab, c in s.items()])
    total = F.col("positive") + F.col("neutral") + F.col("negative")
    return per_tag.withColumn("net", (F.col("positive") - F.col("negative")) / total)


def tag_first_seen(tag_counts: DataFrame) -> DataFrame:
    """Per tag: first and last window, distinct windows and mentions."""
    return tag_counts.groupBy("tag").agg(
        F.min("window_end").alias("first_seen"), F.max("window_end").alias("last_seen"),
        F.count_distinct("window_end").alias("windows"), F.sum("count").alias("mentions"))


def tag_bursts(tag_counts: DataFrame,
               lookback_hours: int = 6, min_mentions: int = 10, factor: float = 3.0) -> DataFrame:
    """Hours in which a tag's mentions reach ``factor`` times its recent level.

    m = mentions of a tag in a UTC hour (of window_end - 2 s). For hours at
    least ``lookback_hours`` after the first hour of the whole history and
    m >= ``min_mentions``: baseline = mean of m over the previous
    ``lookback_hours`` hours, absent hours counting 0. Returned when
    m >= factor * baseline. The baseline is a range window over the tag's
    hourly rows (hours as epoch numbers), so absent hours need no filling.
    """
    hour = hour_start(window_start_of_end(F.col("window_end")))
    hourly = tag_counts.groupBy("tag", hour.alias("hour_start")).agg(F.sum("count").alias("m"))
    h0 = tag_counts.select(F.min(hour)).scalar()
    hnum = (F.unix_seconds(F.col("hour_start")) / 3600).cast("long")
    w = (Window.partitionBy("tag").orderBy(hnum)
               .rangeBetween(-lookback_hours, -1))
    with_base = hourly.withColumn("baseline", F.coalesce(F.sum("m").over(w), F.lit(0)) / lookback_hours)
    gate = F.col("hour_start") >= h0 + F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    return (with_base.where(gate)
                     .where((F.col("m") >= min_mentions) & (F.col("m") >= factor * F.col("baseline")))
                     .select("tag", "hour_start", F.col("m").cast("long").alias("mentions"),
                             F.col("baseline").cast("double")))


def tag_sentiment_shift(tag_counts: DataFrame, n: int = 20, min_mentions: int = 5) -> DataFrame:
    """Tags whose net sentiment moved most between the two latest UTC days.

    Days are the UTC dates of window starts (window_end - 2 s). D is the
    latest day of the history and D-1 the calendar day before it. For tags
    with at least ``min_mentions`` mentions on both days, net = (positive -
    negative) / mentions per day and shift = net(D) - net(D-1). Returns the
    ``n`` tags with the largest absolute shift, then tag ascending.
    """
    day = utc_day(window_start_of_end(F.col("window_end")))
    daily = tag_counts.groupBy(day.alias("day"), "tag").agg(
        F.sum("count").alias("mentions"),
        F.sum(F.when(F.col("sentiment") == "positive", F.col("count"))
               .when(F.col("sentiment") == "negative", -F.col("count")).otherwise(0)).alias("balance"))
    latest = tag_counts.select(F.max(day)).scalar()
    cur = daily.where(F.col("day") == latest).select(
        "tag", F.col("mentions").alias("latest_mentions"),
        (F.col("balance") / F.col("mentions")).alias("latest_net"))
    prev = daily.where(F.col("day") == F.date_sub(latest, 1)).select(
        "tag", F.col("mentions").alias("previous_mentions"),
        (F.col("balance") / F.col("mentions")).alias("previous_net"))
    both = (cur.join(prev, "tag")
               .where((F.col("latest_mentions") >= min_mentions) & (F.col("previous_mentions") >= min_mentions))
               .withColumn("shift", F.col("latest_net") - F.col("previous_net")))
    return (both.orderBy(F.desc(F.abs("shift")), F.asc("tag")).limit(n)
                .select("tag", "previous_net", "latest_net", "shift",
                        F.col("previous_mentions").cast("long"), F.col("latest_mentions").cast("long")))
