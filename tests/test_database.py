"""Loads into a relational database, against a connection that keeps its tables in a file."""

from __future__ import annotations

import fcntl
import pickle
import re
import tempfile
from functools import partial

import pytest
from pyspark.sql import functions as F
from moodflow.sources import database


class Tables:
    """A stand-in for a database driver's connection that knows the statements of a load.

    Changes are written to the file on commit. ``fail`` names a statement to stop at.
    """

    def __init__(self, path, fail=None):
        self.path, self.fail, self.changes = path, fail, []

    def cursor(self):
        return self

    def executemany(self, sql, rows):
        for row in rows:
            self.execute(sql, row)

    def execute(self, sql, values):
        if self.fail and sql.startswith(self.fail):
            raise ConnectionError(sql)
        self.changes.append((sql, tuple(values)))
        if sql.startswith("SELECT"):
            self.found = tuple(values) in read(self.path).get("count_loads", [])

    def fetchone(self):
        return ("found",) if self.found else None

    def commit(self):
        with open(f"{self.path}.lock", "w") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            tables = read(self.path)
            for sql, values in self.changes:
                if copied := re.match(r"INSERT INTO (\w+) .* SELECT .* FROM (\w+) WHERE task", sql):
                    rows = [r[2:] for r in tables.get(copied[2], []) if r[1] == values[0]]
                    tables.setdefault(copied[1], []).extend(rows)
                elif added := re.match(r"INSERT INTO (\w+)", sql):
                    tables.setdefault(added[1], []).append(values)
                elif cleared := re.match(r"DELETE FROM (\w+) WHERE load_name", sql):
                    tables[cleared[1]] = [r for r in tables.get(cleared[1], []) if r[0] != values[0]]
            with open(self.path, "wb") as f:
                pickle.dump(tables, f)

    def rollback(self):
        self.changes = []

    def close(self):
        pass


def read(path):
    try:
        with open(path, "rb") as f:
            return pickle.load(f)
    except FileNotFoundError:
        return {}


def new_file():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables"


def counts(spark, n):
    return spark.range(n, numPartitions=3).select(
        F.lit("2026-01-01 00:00:00").alias("timestamp"), F.lit("neutral").alias("sentiment"), F.col("id").cast("string").alias("count"))


def test_a_repeated_load_is_there_once(spark):
    path = new_file()
    write = database.connection_writer(partial(Tables, path), mark="?")
    for load, n in [("1-0", 2500), ("1-0", 2500), ("1-1", 7), ("1-2", 0)]:
        write(counts(spark, n), "sentiment", load)
    tables = read(path)
    assert sorted(int(r[2]) for r in tables["sentiment"]) == sorted([*range(2500), *range(7)])
    assert tables["count_loads"] == [("sentiment", "1-0"), ("sentiment", "1-1"), ("sentiment", "1-2")]
    assert tables["sentiment_staging"] == []


@pytest.mark.parametrize("statement", ["INSERT INTO sentiment_staging", "INSERT INTO count_loads", "INSERT INTO sentiment (",
                                       "DELETE"])
def test_a_load_that_stops_midway_leaves_nothing_and_can_be_repeated(spark, statement):
    path = new_file()
    with pytest.raises(Exception):
        database.connection_writer(partial(Tables, path, statement), mark="?")(counts(spark, 50), "sentiment", "1-0")
    assert not read(path).get("sentiment") and not read(path).get("count_loads")
    database.connection_writer(partial(Tables, path), mark="?")(counts(spark, 50), "sentiment", "1-0")
    assert len(read(path)["sentiment"]) == 50 and read(path)["sentiment_staging"] == []
