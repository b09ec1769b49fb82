"""The command-line runner: job lookup, writing and refusing to overwrite."""

from __future__ import annotations

import tempfile

import pytest

from moodflow.__main__ import find_job, main
from moodflow.plans import archive_jobs, serving_jobs


def test_job_lookup():
    assert find_job("live_dashboard_view") is serving_jobs.live_dashboard_view
    assert find_job("tag_occurrences") is archive_jobs.tag_occurrences_job
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_writes_and_keeps_existing_output(spark, tiny):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/latest"
    assert main(["latest_rows", tiny, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 30
    with pytest.raises(Exception):
        main(["latest_rows", tiny, "--out", out])
    assert main(["latest_rows", tiny, "--out", out, "--replace", "--format", "json"]) == 0
    assert spark.read.json(out).count() == 30


def test_consumer_goes_on_where_it_stopped(spark, tiny):
    from moodflow.sources.topic import table_glob
    from moodflow.sources.versions import read_latest
    from moodflow.streaming.__main__ import main as consume
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    totals = []
    for _ in range(2):
        assert consume([target, "--lexicon", f"{tiny}/lexicon.parquet", "--folder", table_glob(tiny),
                        "--live-view", "--stop-at-end"]) == 0
        totals.append(spark.read.parquet(f"{target}/counts/table_name=sentiment").groupBy().sum("count").first()[0])
    assert totals[0] == totals[1] > 0
    assert read_latest(spark, f"{target}/view").count() == 3
