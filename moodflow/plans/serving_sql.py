"""Reference SQL (DuckDB dialect) for the queries over stored count histories.

Each statement reads the raw stored tables ``sentiment``, ``tag_sentiment``
and ``word_sentiment`` and states the query's answer directly, so tests can
compare the Spark job with an independent engine.
"""

from __future__ import annotations


def merged(table: str, term: str | None) -> str:
    """The merged history of one stored table as a DuckDB subquery."""
    term_sql = term if term else "CAST(NULL AS VARCHAR)"
    return f"""(
  SELECT strptime(ts, '%Y-%m-%d %H:%M:%S') AS window_end, term, sentiment, sum(cnt) AS count
  FROM (
    SELECT run_id, batch_id, term, sentiment,
           arg_max(timestamp, equip_id) AS ts, arg_max(cnt, equip_id) AS cnt
    FROM (
      SELECT equip_id, run_id, batch_id, timestamp, {term_sql} AS term, sentiment,
             CAST(regexp_extract(count, '[0-9]+') AS BIGINT) AS cnt
      FROM {table}
      WHERE count IS NOT NULL AND regexp_matches(count, '^\\s*[0-9]+\\s*$')
    ) v
    GROUP BY run_id, batch_id, term, sentiment
  ) l
  GROUP BY 1, 2, 3
)"""


S = merged("sentiment", None)
T = merged("tag_sentiment", "tag")
W = merged("word_sentiment", "word")

COUNT_HISTORY_MERGE = f"""
SELECT 'sentiment' AS table_name, window_end, term, sentiment, count FROM {S} s
UNION ALL SELECT 'tag_sentiment', window_end, term, sentiment, count FROM {T} t
UNION ALL SELECT 'word_sentiment', window_end, term, sentiment, count FROM {W} w
"""

LIVE_DASHBOARD_VIEW = f"""
SELECT window_end, sentiment, count FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY window_end DESC) AS rn FROM {S} s
) WHERE rn <= 20
"""

WORD_HISTORY_LOOKUP = f"""
SELECT window_end, sentiment, count FROM {W} w WHERE term = 'good' ORDER BY window_end, sentiment
"""

TAG_HISTORY_LOOKUP = f"""
SELECT window_end, sentiment, count FROM {T} t WHERE term = '#zephyrlaunch' ORDER BY window_end, sentiment
"""

LABEL_SERIES = f"""
SELECT window_end, count FROM {S} s WHERE sentiment = 'positive' ORDER BY window_end
"""

WORD_LABEL_HISTORY = f"""
SELECT window_end, count FROM {W} w WHERE term = 'good' AND sentiment = 'negative' ORDER BY window_end
"""

TAG_SEARCH = f"""
SELECT window_end, tag, sentiment, count FROM (
  SELECT window_end, term AS tag, sentiment, count,
         row_number() OVER (PARTITION BY sentiment ORDER BY window_end DESC, term) AS rn
  FROM {T} t WHERE strpos(term, 'launch') > 0
) WHERE rn <= 20
"""

LABELS_SEEN = f"""
SELECT sentiment, first_seen,
       CAST(row_number() OVER (ORDER BY first_seen, sentiment) AS INTEGER) AS position
FROM (SELECT sentiment, min(window_end) AS first_seen FROM {W} w WHERE term = 'good' GROUP BY 1)
"""

SERIES_EXTENT = f"""
SELECT min(window_end) AS min_time, max(window_end) AS max_time,
       min(count) AS min_count, max(count) AS max_count
FROM (SELECT * FROM {S} s WHERE sentiment = 'positive' ORDER BY window_end DESC LIMIT 50)
"""

TAG_ACTIVITY = f"""
SELECT term AS tag, count(DISTINCT window_end) AS windows FROM {T} t
WHERE sentiment = 'positive' GROUP BY 1 ORDER BY windows DESC, tag LIMIT 20
"""

_LATEST20 = f"""(SELECT window_end, sentiment, count FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY window_end DESC) AS rn FROM {S} s
) WHERE rn <= 20)"""

LABEL_COMPOSITION = f"""
SELECT window_end,
       max(count) FILTER (WHERE sentiment = 'positive') AS positive,
       max(count) FILTER (WHERE sentiment = 'neutral') AS neutral,
       max(count) FILTER (WHERE sentiment = 'negative') AS negative,
       CAST(sum(count) AS BIGINT) AS total
FROM {_LATEST20} l GROUP BY window_end
"""

ROLLING_MEAN = f"""
WITH r AS (
  SELECT window_end, sentiment, count,
         row_number() OVER (PARTITION BY sentiment ORDER BY window_end) AS i,
         greatest(1, count(*) OVER (PARTITION BY sentiment) // 5) AS w
  FROM {_LATEST20} l
)
SELECT a.window_end, a.sentiment, a.count,
       CASE WHEN a.i >= a.w THEN avg(b.count) END AS mean
FROM r a JOIN r b ON a.sentiment = b.sentiment AND b.i BETWEEN a.i - a.w + 1 AND a.i
GROUP BY a.window_end, a.sentiment, a.count, a.i, a.w
"""

LATEST_ROWS = f"""
SELECT window_end, sentiment, count FROM {S} s ORDER BY window_end DESC, sentiment LIMIT 30
"""

TOP_TAG_ROWS = f"""
SELECT window_end, term AS tag, count FROM {T} t WHERE sentiment = 'positive'
ORDER BY count DESC, window_end, tag LIMIT 20
"""

CAPPED_SCAN = f"""
SELECT window_end, term AS word, sentiment, count FROM {W} w
ORDER BY window_end, word, sentiment LIMIT 150000
"""

HOURLY_SENTIMENT_ROLLUP = f"""
SELECT hour_start, sentiment, count, count / sum(count) OVER (PARTITION BY hour_start) AS share
FROM (SELECT date_trunc('hour', window_end - INTERVAL 2 SECOND) AS hour_start, sentiment,
             sum(count) AS count FROM {S} s GROUP BY 1, 2)
"""

DAILY_TOP_TAGS = f"""
SELECT day, rank, tag, mentions FROM (
  SELECT day, tag, mentions,
         CAST(row_number() OVER (PARTITION BY day ORDER BY mentions DESC, tag) AS INTEGER) AS rank
  FROM (SELECT CAST(window_end - INTERVAL 2 SECOND AS DATE) AS day, term AS tag,
               sum(count) AS mentions FROM {T} t GROUP BY 1, 2)
) WHERE rank <= 10
"""

TRENDING_TAGS = f"""
WITH t AS (SELECT * FROM {T} x), m AS (SELECT max(window_end) AS te FROM t),
agg AS (
  SELECT term AS tag,
    sum(CASE WHEN window_end > te - INTERVAL 1 HOUR AND window_end <= te THEN count ELSE 0 END) AS current,
    sum(CASE WHEN window_end > te - INTERVAL 2 HOUR AND window_end <= te - INTERVAL 1 HOUR
             THEN count ELSE 0 END) AS previous
  FROM t, m GROUP BY 1
)
SELECT tag, CAST(current AS BIGINT) AS current, CAST(previous AS BIGINT) AS previous,
       (current + 1) / (previous + 1) AS score
FROM agg WHERE current >= 1 ORDER BY score DESC, current DESC, tag LIMIT 20
"""

TAG_NET_SENTIMENT = f"""
SELECT tag, positive, neutral, negative,
       (positive - negative) / (positive + neutral + negative) AS net
FROM (SELECT term AS tag,
        CAST(coalesce(sum(count) FILTER (WHERE sentiment = 'positive'), 0) AS BIGINT) AS positive,
        CAST(coalesce(sum(count) FILTER (WHERE sentiment = 'neutral'), 0) AS BIGINT) AS neutral,
        CAST(coalesce(sum(count) FILTER (WHERE sentiment = 'negative'), 0) AS BIGINT) AS negative
      FROM {T} t GROUP BY 1)
"""

TAG_FIRST_SEEN = f"""
SELECT term AS tag, min(window_end) AS first_seen, max(window_end) AS last_seen,
       count(DISTINCT window_end) AS windows, sum(count) AS mentions
FROM {T} t GROUP BY 1
"""

TAG_BURSTS = f"""
WITH h AS (
  SELECT term AS tag, date_trunc('hour', window_end - INTERVAL 2 SECOND) AS hour_start,
         sum(count) AS m FROM {T} t GROUP BY 1, 2
), h0 AS (SELECT min(hour_start) AS first_hour FROM h),
b AS (
  SELECT tag, hour_start, m,
         coalesce(sum(m) OVER (PARTITION BY tag ORDER BY epoch(hour_start) // 3600
                               RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) / 6.0 AS baseline
  FROM h
)
SELECT tag, hour_start, CAST(m AS BIGINT) AS mentions, baseline
FROM b, h0
WHERE hour_start >= first_hour + INTERVAL 6 HOUR AND m >= 10 AND m >= 3 * baseline
"""

TAG_SENTIMENT_SHIFT = f"""
WITH t AS (SELECT * FROM {T} x),
d AS (
  SELECT CAST(window_end - INTERVAL 2 SECOND AS DATE) AS day, term AS tag, sum(count) AS mentions,
         sum(CASE sentiment WHEN 'positive' THEN count WHEN 'negative' THEN -count ELSE 0 END) AS bal
  FROM t GROUP BY 1, 2
), last AS (SELECT max(day) AS dl FROM d)
SELECT c.tag, p.bal / p.mentions AS previous_net, c.bal / c.mentions AS latest_net,
       c.bal / c.mentions - p.bal / p.mentions AS shift,
       CAST(p.mentions AS BIGINT) AS previous_mentions, CAST(c.mentions AS BIGINT) AS latest_mentions
FROM d c JOIN d p ON c.tag = p.tag, last
WHERE c.day = dl AND p.day = dl - 1 AND c.mentions >= 5 AND p.mentions >= 5
ORDER BY abs(shift) DESC, c.tag LIMIT 20
"""

# Query name -> reference SQL.
ORACLE_SQL = {
    "count_history_merge": COUNT_HISTORY_MERGE,
    "live_dashboard_view": LIVE_DASHBOARD_VIEW,
    "word_history_lookup": WORD_HISTORY_LOOKUP,
    "tag_history_lookup": TAG_HISTORY_LOOKUP,
    "label_series": LABEL_SERIES,
    "word_label_history": WORD_LABEL_HISTORY,
    "tag_search": TAG_SEARCH,
    "labels_seen": LABELS_SEEN,
    "series_extent": SERIES_EXTENT,
    "tag_activity": TAG_ACTIVITY,
    "label_composition": LABEL_COMPOSITION,
    "rolling_mean": ROLLING_MEAN,
    "latest_rows": LATEST_ROWS,
    "top_tag_rows": TOP_TAG_ROWS,
    "capped_scan": CAPPED_SCAN,
    "hourly_sentiment_rollup": HOURLY_SENTIMENT_ROLLUP,
    "daily_top_tags": DAILY_TOP_TAGS,
    "trending_tags": TRENDING_TAGS,
    "tag_net_sentiment": TAG_NET_SENTIMENT,
    "tag_first_seen": TAG_FIRST_SEEN,
    "tag_bursts": TAG_BURSTS,
    "tag_sentiment_shift": TAG_SENTIMENT_SHIFT,
}
