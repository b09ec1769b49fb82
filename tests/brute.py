"""Brute-force statements of the archive and topic queries in plain Python.

Built from Python's json module and the rules in ``plain_rules``; used to
check the Spark jobs on the small test tables.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from tests import plain_rules as ref

EPOCH = datetime(1970, 1, 1)


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


def post_of(value: str) -> dict:
    doc, _ = json.JSONDecoder().raw_decode(value.lstrip(" \t\r\n"))
    user = doc.get("user") if isinstance(doc.get("user"), dict) else {}
    created = doc.get("created_at")
    try:
        ts = datetime.strptime(created, "%Y-%m-%d %H:%M:%S") if isinstance(created, str) else None
    except ValueError:
        ts = None
    uid, loc = user.get("id_str"), user.get("location")
    return {"post_id": _int(doc.get("id")), "text": doc["text"], "created_at": ts,
            "user_id": uid if isinstance(uid, str) else None,
            "location": loc if isinstance(loc, str) else None,
            "followers_count": _int(user.get("followers_count")),
            "favorite_count": _int(doc.get("favorite_count")),
            "retweet_count": _int(doc.get("retweet_count")), "doc": doc}


def lexicon(tables_dir: str):
    best = {}
    for r in table(tables_dir, "lexicon"):
        t = r["term"].strip().lower()
        if t not in best or r["lexicon_id"] > best[t]["lexicon_id"]:
            best[t] = r
    pol, ints, negs = {}, {}, set()
    for t, r in best.items():
        if r["kind"] == "polarity" and r["weight"] is not None:
            pol[t] = r["weight"]
        elif r["kind"] == "intensifier" and r["weight"] is not None:
            ints[t] = r["weight"]
        elif r["kind"] == "negator":
            negs.add(t)
    return pol, ints, negs


def enriched_posts(tables_dir: str) -> list[dict]:
    """Every post line with tags, words, hits, total, polarity and label."""
    pol, ints, negs = lexicon(tables_dir)
    out = []
    for r in table(tables_dir, "archive_lines"):
        if ref.classify_line(r["value"])[0] != "post":
            continue
        p = post_of(r["value"])
        p.update(line_id=r["line_id"], bucket=r["bucket"])
        p["tags"], p["words"] = ref.tags(p["text"]), ref.words(p["text"])
        hits, total = ref.score(p["words"], pol, ints, negs)
        p.update(hits=hits, total=total, polarity=total / (20000 * hits) if hits else 0.0,
                 sentiment=ref.label(total))
        out.append(p)
    return out


def distinct(posts: list[dict]) -> list[dict]:
    first = {}
    keep = []
    for p in sorted(posts, key=lambda p: p["line_id"]):
        if p["post_id"] is None:
            keep.append(p)
        elif p["post_id"] not in first:
            first[p["post_id"]] = p
            keep.append(p)
    return keep


def bucket_end(ts: datetime, seconds: int) -> datetime:
    us = (ts - EPOCH) // timedelta(microseconds=1)
    w = seconds * 1_000_000
    return EPOCH + timedelta(microseconds=us - us % w + w)


def bucket_start(ts: datetime, seconds: int) -> datetime:
    return bucket_end(ts, seconds) - timedelta(seconds=seconds)


def window_counts(posts, kind: str):
    c = Counter()
    for p in posts:
        we = bucket_end(p["created_at"], 2) if p["created_at"] else None
        if kind == "label":
            c[(we, p["sentiment"])] += 1
        else:
            for t in p["tags" if kind == "tag" else "words"]:
                c[(we, t, p["sentiment"])] += 1
    return [k + (v,) for k, v in c.items()]


def as_naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def valid_topic_posts(tables_dir: str, topic: str = "posts") -> list[dict]:
    """Valid posts of the posts topic, one per (partition, offset)."""
    pol, ints, negs = lexicon(tables_dir)
    seen = {}
    for r in table(tables_dir, "topic_messages"):
        if r["topic"] == topic:
            seen[(r["kafka_partition"], r["msg_offset"])] = r
    out = []
    for (part, off), r in seen.items():
        value = r["value"]
        if value is None or len(value) == 0:
            continue
        try:
            text = bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            continue
        if ref.classify_line(text)[0] != "post":
            continue
        p = post_of(text)
        p.update(kafka_partition=part, msg_offset=off, msg_ts=as_naive(r["msg_ts"]))
        p["tags"], p["words"] = ref.tags(p["text"]), ref.words(p["text"])
        _, total = ref.score(p["words"], pol, ints, negs)
        p.update(sentiment=ref.label(total))
        out.append(p)
    return out


def close(a: float, b: float) -> bool:
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


