"""Operators on small frames the tests build, with odd rows included."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pyspark.sql import functions as F

from moodflow.functions.records import shift_time, to_quoted_delimited
from moodflow.functions.scoring import Lexicon
from moodflow.functions.text import words
from moodflow.operators import keywords
from moodflow.operators.analytics import tag_pairs
from moodflow.operators.backfill import counts_by_window
from moodflow.operators.enrich import all_counts, enrich, with_window
from tests.conftest import assert_same_rows

T0 = datetime(2026, 3, 1, 0, 0, 0)


def brute_sessions(rows, gap=timedelta(minutes=30)):
    by_user = {}
    for u, t in rows:
        if u is not None and t is not None:
            by_user.setdefault(u, []).append(t)
    out = []
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev >= gap:
                out.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((u, start, prev, n))
    return out


def test_keyword_strategies_agree(spark):
    # made-up posts and campaign terms
    posts = spark.createDataFrame(
        [(1, "Crash after the update #Refund"), (2, "crashes are not crash"), (3, "LATE late Late"),
         (4, ""), (5, "nothing here")], "line_id long, text string").withColumn("words", words(F.col("text")))
    terms = keywords.normalise_terms(spark.createDataFrame(
        [(1, "Complaints", " Crash"), (2, "Complaints", "refund"), (3, "Complaints", "#Refund"),
         (4, "Late", "LATE"), (5, "Late", "late "), (6, "Empty", " # "), (7, "Empty", "#")],
        "term_id long, campaign string, term string"))
    inline = keywords._match_inline(posts, terms.collect(), "line_id", ())
    joined = keywords._match_by_join(posts, terms, "line_id", ())
    want = [(1, "Complaints", 2), (2, "Complaints", 1), (3, "Late", 1)]
    assert_same_rows(inline.collect(), want)
    assert_same_rows(joined.collect(), want)


def test_tag_pairs_with_many_tags_in_one_post(spark):
    tags = [f"#t{i:02d}" for i in range(40)]
    df = spark.createDataFrame([(1, tags + tags[:5]), (2, ["#a", "#A", "#a"]), (3, ["#x"]), (4, [])],
                               "line_id long, tags array<string>")
    got = tag_pairs(df).collect()
    assert len(got) == 40 * 39 // 2 + 1
    assert ("#A", "#a", 1) in [tuple(r) for r in got]


def test_time_shift_and_quoted_records(spark):
    df = spark.createDataFrame([("2020-01-01 03:00:00",), ("2020-03-01 02:00:00",), ("bad",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(shift_time(F.col("t"))).collect()]
    assert got == ["2019-12-31 22:00:00", "2020-02-29 21:00:00", None, None]
    rec = spark.createDataFrame([("7", "a;b\nc", None)], "user_id string, text string, created_at string")
    q = rec.select(to_quoted_delimited(F.struct("user_id", "text", "created_at")).alias("q")).first().q
    assert q == '"7";"a;b\nc";"None"'


def test_posts_are_counted_where_their_window_is(spark):
    noon, later = datetime(2026, 1, 1, 12), datetime(2026, 1, 1, 12, 0, 2)
    posts = spark.createDataFrame(
        [(1, "good #a #a day", noon), (2, "good day", noon), (3, "bad", noon), (4, "bad day", later),
         (5, "", later), (6, "good", None), (7, "good #a", None)],
        "line_id long, text string, created_at timestamp")
    lex = Lexicon({"good": 50, "bad": -50}, {}, [])
    want = all_counts(with_window(enrich(posts, lex), "created_at")).collect()
    for per_task in (1, 2, 100):   # windows with more posts than a task takes are counted apart
        assert_same_rows(counts_by_window(posts, lex, per_task).collect(), want)
    # The posts are shuffled by window; only those counted apart have their counts shuffled.
    plan = counts_by_window(posts, lex)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == plan.count("ENSURE_REQUIREMENTS") == 1, plan
