"""Streams over the topic: equal to brute force, independent of batching and restarts."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from moodflow.plans import topic_jobs
from moodflow.streaming import queries
from tests import brute
from tests.conftest import assert_same_rows


def split_topic(tables: str, parts: int) -> tuple[str, list[str]]:
    """Write the topic table as ``parts`` files in arrival order (oldest file first)."""
    t = pq.read_table(f"{tables}/topic_messages.parquet").sort_by("msg_ts")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"part-{i:04d}.parquet"
        pq.write_table(t.slice(i * step, step), f"{staged}/{name}")
        names.append(name)
    return folder, [f"{staged}/{n}" for n in names]


def publish(files: list[str], folder: str) -> None:
    for f in files:
        os.link(f, f"{folder}/{os.path.basename(f)}")
        time.sleep(0.02)


@pytest.fixture(scope="module")
def topic_posts(small):
    return brute.valid_topic_posts(small)


def label_counts(posts):
    c = Counter((brute.bucket_end(p["msg_ts"], 2), p["sentiment"]) for p in posts)
    return [k + (v,) for k, v in c.items()]


def test_sliding_minute_tags_sessions_and_dedup(spark, small, topic_posts):
    sliding = Counter()
    for p in topic_posts:
        first = brute.bucket_start(p["msg_ts"], 10)
        for k in range(6):
            start = first - timedelta(seconds=10 * k)
            sliding[(start, start + timedelta(seconds=60), p["sentiment"])] += 1
    assert_same_rows(topic_jobs.sliding_sentiment(spark, small).collect(),
                     [k + (v,) for k, v in sliding.items()])

    per_minute = defaultdict(Counter)
    for p in topic_posts:
        for t in p["tags"]:
            per_minute[brute.bucket_start(p["msg_ts"], 60)][t] += 1
    want = [(m, i + 1, t, n) for m, c in per_minute.items()
            for i, (t, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5])]
    assert_same_rows(topic_jobs.stream_top_tags_per_minute(spark, small).collect(), want)

    by_user = defaultdict(list)
    for p in topic_posts:
        if p["user_id"] is not None and p["created_at"] is not None:
            by_user[p["user_id"]].append(p["created_at"])
    sessions = []
    for u, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev >= timedelta(minutes=30):
                sessions.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        sessions.append((u, start, prev, n))
    assert_same_rows(topic_jobs.user_sessions(spark, small).collect(), sessions)

    first = {}
    for p in topic_posts:
        if p["post_id"] is None:
            continue
        key = (p["msg_ts"], p["kafka_partition"], p["msg_offset"])
        if p["post_id"] not in first or key < first[p["post_id"]]:
            first[p["post_id"]] = key
    want = [(pid, k[1], k[2], k[0]) for pid, k in first.items()]
    assert_same_rows(topic_jobs.stream_post_dedup(spark, small).collect(), want)


def test_topic_batch_queries(spark, small, topic_posts):
    bands = Counter()
    for p in topic_posts:
        if p["created_at"] is None:
            bands["unknown"] += 1
            continue
        late = (p["msg_ts"] - p["created_at"]).total_seconds()
        bands["early" if late < 0 else "0-10s" if late < 10 else "10-60s" if late < 60 else
              "1-10m" if late < 600 else "10-60m" if late < 3600 else "1h+"] += 1
    assert_same_rows(topic_jobs.late_arrivals(spark, small).collect(), list(bands.items()))

    rows = brute.table(small, "topic_messages")
    stats = defaultdict(lambda: {"rows": 0, "offsets": set(), "ts": []})
    for r in rows:
        s = stats[(r["topic"], r["kafka_partition"])]
        s["rows"] += 1
        s["offsets"].add(r["msg_offset"])
        s["ts"].append(brute.as_naive(r["msg_ts"]))
    want = [(t, p, len(s["offsets"]), s["rows"] - len(s["offsets"]), min(s["offsets"]),
             max(s["offsets"]), min(s["ts"]), max(s["ts"])) for (t, p), s in stats.items()]
    assert_same_rows(topic_jobs.topic_partition_stats(spark, small).collect(), want)

    flat = {}
    for r in rows:
        if r["topic"] == "posts-flat" and r["value"] is not None:
            try:
                flat[(r["kafka_partition"], r["msg_offset"])] = bytes(r["value"]).decode("utf-8")
            except UnicodeDecodeError:
                pass
    got = {(r.kafka_partition, r.msg_offset): r for r in topic_jobs.flat_record_parse(spark, small).collect()}
    assert set(got) == set(flat)
    for key, text in flat.items():
        ok = text.endswith(";") and text.count(";") == 7
        assert got[key].ok == ok
        if ok:
            fields = text.split(";")[:7]
            assert got[key].user_id == (None if fields[0] == "None" else fields[0])
            assert got[key].text == (None if fields[1] == "None" else fields[1])
