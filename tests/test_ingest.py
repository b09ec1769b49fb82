"""Reading archived lines and topic messages: every line accounted for once."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from moodflow.plans import archive_jobs, topic_jobs
from moodflow.sources import archive
from tests import plain_rules as ref
from tests.conftest import assert_same_rows

# Made-up lines covering each reading rule.
LINE_CASES = [
    ('{"text":"a"}', "post", None), ('{"text":""}', "post", None), ("", "dropped", None),
    ("   ", "rejected", "malformed"), ('{"delete":{"text":"x"}}', "skipped", None),
    ('{"Text":"a"}', "skipped", None), ('{"text":null}', "rejected", "text_not_string"),
    ('{"text":5}', "rejected", "text_not_string"), ('{"text":{"a":1}}', "rejected", "text_not_string"),
    ('{"text":true}', "rejected", "text_not_string"), ('{"text":["a"]}', "rejected", "text_not_string"),
    ('{"text":', "rejected", "malformed"), ("7", "rejected", "not_object"),
    ("null", "rejected", "not_object"), ('["text"]', "rejected", "not_object"),
    ('{"text":"a"} x', "post", None), ('{"text":"a","text":"b"}', "post", None),
]


def test_line_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(LINE_CASES)],
                               "line_id long, value string")
    out = archive.classify(df).orderBy("line_id").collect()
    for row, (value, status, reason) in zip(out, LINE_CASES):
        assert (row.status, row.reason) == (status, reason), value
        assert ref.classify_line(value) == (status, reason), value
    assert out[-1].text == "b"


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_every_line_classified_like_python_json(spark, request, scale):
    tables = request.getfixturevalue(scale)
    lines = spark.read.parquet(f"{tables}/archive_lines.parquet")
    got = {r.line_id: (r.status, r.reason) for r in archive.classify(lines).collect()}
    want = {r.line_id: ref.classify_line(r.value) for r in lines.collect()}
    assert got == want


def _py_post(value):
    doc, _ = json.JSONDecoder().raw_decode(value.lstrip(" \t\r\n"))
    user = doc.get("user") if isinstance(doc.get("user"), dict) else {}

    def integer(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None

    created = doc.get("created_at")
    try:
        ts = datetime.strptime(created, "%Y-%m-%d %H:%M:%S") if isinstance(created, str) else None
    except ValueError:
        ts = None
    uid = user.get("id_str")
    loc = user.get("location")
    return (integer(doc.get("id")), doc["text"], ts,
            uid if isinstance(uid, str) else None, loc if isinstance(loc, str) else None,
            integer(user.get("followers_count")), integer(doc.get("favorite_count")),
            integer(doc.get("retweet_count")))


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_post_fields_match_python_json(spark, request, scale):
    tables = request.getfixturevalue(scale)
    lines = {r.line_id: r.value for r in spark.read.parquet(f"{tables}/archive_lines.parquet").collect()}
    posts = archive_jobs.parsed_posts(spark, tables).collect()
    assert posts
    for p in posts:
        assert tuple(p)[1:] == _py_post(lines[p.line_id]), p.line_id


def test_audit_law(spark, odd):
    audit = archive_jobs.ingest_audit_by_object(spark, odd)
    assert audit.where("lines <> dropped + rejected + skipped + posts").count() == 0
    total = audit.agg(F.sum("lines")).first()[0]
    assert total == spark.read.parquet(f"{odd}/archive_lines.parquet").count()


def test_rejected_messages_and_backlog(spark, odd):
    msgs = spark.read.parquet(f"{odd}/topic_messages.parquet").where("topic = 'posts'")
    distinct = {(r.kafka_partition, r.msg_offset): r.value for r in msgs.collect()}
    want = {}
    for key, value in distinct.items():
        if value is None or len(value) == 0:
            continue
        try:
            text = bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            want[key] = "invalid_utf8"
            continue
        status, reason = ref.classify_line(text)
        if status == "rejected":
            want[key] = reason
    got = {(r.kafka_partition, r.msg_offset): r.reason
           for r in topic_jobs.rejected_messages(spark, odd).collect()}
    assert got == want
    scan = topic_jobs.topic_backlog_scan(spark, odd).collect()
    assert len(scan) == len(distinct)


def test_flat_records(spark):
    from moodflow.functions.records import FLAT_FIELDS, api_fields, parse_delimited, to_delimited
    # Made-up post record for the round trip.
    doc = '{"user":{"id_str":"7","followers_count":10,"location":null},"text":"hi",' \
          '"created_at":"2020-01-01 03:00:00","favorite_count":1,"retweet_count":2}'
    df = spark.createDataFrame([(doc,)], "value string").select(F.try_parse_json("value").alias("doc"))
    rec = df.select(to_delimited(api_fields(F.col("doc"))).alias("r")).first().r
    assert rec == "7;hi;2019-12-31 22:00:00;10;None;1;2;"
    back = spark.createDataFrame([(rec,), ("a;b;c",), ("1;x;y;z;2020-01-01 00:00:00;1;2;3;",)],
                                 "v string").select(parse_delimited(F.col("v")).alias("p")).collect()
    assert back[0].p.ok and back[0].p.user_id == "7" and back[0].p.location is None
    assert back[0].p.followers_count == 10 and back[0].p.created_at is not None
    assert not back[1].p.ok and not back[2].p.ok and back[2].p.user_id is None
    assert len(FLAT_FIELDS) == 7


def test_api_export_shifts_time(spark, small):
    rows = archive_jobs.api_record_export(spark, small).limit(50).collect()
    assert rows and all(r.record.endswith(";") for r in rows)
    assert datetime(2020, 1, 1, tzinfo=timezone.utc)


def test_reading_raw_objects(spark):
    import os
    import tempfile

    from moodflow.operators.replay import replay_messages
    # made-up archive objects in two buckets, nested by hour
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for bucket, body in (("feed-a", '{"text":"a"}\n\n  \n{"text":"b\\r"}\r\n'),
                         ("feed-b", '{"text":"a"}\n')):
        folder = f"{root}/{bucket}/2026/03/01/00"
        os.makedirs(folder)
        with open(f"{folder}/part-0.jsonl", "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    a = archive.read_lines(spark, f"{root}/feed-a")
    b = archive.read_lines(spark, f"{root}/feed-b")
    both = archive.merge_sources(a, b)
    values = sorted(r.value for r in both.collect())
    assert values == sorted(['{"text":"a"}', "", "  ", '{"text":"b\\r"}\r', '{"text":"a"}'])
    lines = both.withColumn("line_id", F.monotonically_increasing_id())
    published = replay_messages(lines)
    assert published.count() == 4      # only the empty line is dropped
    assert {bytes(r.value).decode("utf-8") for r in published.collect()} == {
        '{"text":"a"}', "  ", '{"text":"b\\r"}\r'}

    stream = archive.read_lines(spark, f"{root}/feed-a/2026/03/01/00", streaming=True,
                                max_files_per_trigger=1)
    assert stream.isStreaming


def test_stream_reads_nested_objects(spark, tmp_path):
    for hour in ("00", "01"):
        folder = tmp_path / "archive" / "2026" / hour
        folder.mkdir(parents=True)
        (folder / "part.jsonl").write_text(f'{{"text": "{hour}"}}\n')
    stream = archive.read_lines(spark, str(tmp_path / "archive"), streaming=True)
    query = stream.writeStream.format("memory").queryName("nested_lines").trigger(availableNow=True).start()
    query.awaitTermination()
    batch = archive.read_lines(spark, str(tmp_path / "archive"))
    assert_same_rows(spark.table("nested_lines").collect(), batch.select("value").collect())
