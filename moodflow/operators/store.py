"""A compacted word-count table kept current by idempotent upserts.

Stored word-count rows arrive batch by batch (a batch is one run and batch
id), in any order and possibly more than once. The store keeps:

* ``contrib``  - append-only record of every counted row: the key
  (run, batch, word, label), its ``equip_id``, window and count,
  partitioned by run so an apply reads only the runs it touches;
* ``compacted`` - one row per (window_end, word, sentiment) with the summed
  count and the number of contributing rows, in a folder per apply and day;
* ``versions`` - for each apply, the folder that holds each day. An apply
  rewrites the days it touches and keeps the folders of the others;
* ``batches``  - the ledger of applied batches (greatest ``equip_id`` seen).

Applying rows follows the counting rules of the count-history merge: rows
with unusable counts are ignored and, per (run, batch, word, label), only
the copy with the greatest ``equip_id`` counts. A row already applied (same
or smaller ``equip_id``) changes nothing; a later write replaces the earlier
contribution. The result is therefore the same for any order or repetition of
batch applications.

Every apply writes under a token of its own and records itself in
``versions`` last. What a stopped apply has written bears a token that no
version names, so it is never read, and a retry applies everything anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.timebuckets import parse_utc
from moodflow.session import path_exists
from moodflow.sources.counts import numeric_count, valid_count

KEY = ["run_id", "batch_id", "word", "sentiment"]
OUT_KEY = ["window_end", "word", "sentiment"]
ROW_SCHEMA = "window_end timestamp, word string, sentiment string, count long, n long"
VERSION_SCHEMA = "version int, token string, day string, path string"


def _day() -> Column:
    """The folder name of a row's day."""
    return F.coalesce(F.date_format("window_end", "yyyyMMdd"), F.lit("none"))


class WordCountStore:
    """A compacted word-count table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _exists(self, sub: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{sub}")

    def _versions(self) -> DataFrame:
        return self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.root}/versions")

    def _days(self) -> dict[str, str]:
        """The folder that holds each day of the current version."""
        v = self.version()
        return {r.day: r.path for r in self._versions().where(F.col("version") == v).collect() if r.day} if v else {}

    def version(self) -> int:
        """Number of the latest applied version (0 when empty)."""
        return (self._versions().agg(F.max("version")).first()[0] or 0) if self._exists("versions") else 0

    def _read_days(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.schema(ROW_SCHEMA).parquet(*paths) if paths
                else self.spark.createDataFrame([], ROW_SCHEMA))

    def compacted(self) -> DataFrame:
        """The current compacted table: ``window_end, word, sentiment, count``."""
        return self._read_days(list(self._days().values())).select(*OUT_KEY, "count")

    def _recorded(self, table: str) -> DataFrame:
        """The rows of ``table`` that finished applies have written."""
        return self.spark.read.parquet(f"{self.root}/{table}").join(
            self._versions().select("token").distinct(), "token", "left_semi")

    def applied_batches(self) -> DataFrame:
        """The ledger: one row per applied (run, batch) write with its version."""
        return self._recorded("batches").drop("token")

    def apply(self, stored_rows: DataFrame) -> int:
        """Upsert stored ``word_sentiment`` rows; returns the new version number."""
        v, token = self.version(), uuid.uuid4().hex[:12]
        days = self._days()
        cand = (stored_rows.where(valid_count())
                .select("run_id", "batch_id", "word", "sentiment", "equip_id",
                        parse_utc(F.col("timestamp")).alias("window_end"),
                        numeric_count().alias("count"))
                .groupBy(*KEY).agg(F.max_by(F.struct("equip_id", "window_end", "count"),
                                            "equip_id").alias("c"))
                .select(*KEY, "c.*"))
        if v:
            current = (self._recorded("contrib")
                       .join(cand.select(*KEY), KEY, "left_semi")
                       .groupBy(*KEY).agg(F.max_by(F.struct("equip_id", "window_end", "count"),
                                                   "equip_id").alias("o"))
                       .select(*KEY, "o.*"))
            old = current.select(*KEY, *[F.col(c).alias(f"old_{c}")
                                         for c in ("equip_id", "window_end", "count")])
            joined = cand.join(old, KEY, "left")
            changed = joined.where(F.col("old_equip_id").isNull()
                                   | (F.col("equip_id") > F.col("old_equip_id")))
        else:
            changed = cand.select("*", *[F.lit(None).cast(t).alias(f"old_{c}") for c, t in
                                         (("equip_id", "long"), ("window_end", "timestamp"),
                                          ("count", "long"))])
        staged_path = f"{self.root}/_staged/{v + 1}-{token}"
        changed.write.parquet(staged_path)
        changed = self.spark.read.parquet(staged_path)

        plus = changed.select(*OUT_KEY, "count", F.lit(1).alias("n"))
        minus = (changed.where(F.col("old_equip_id").isNotNull())
                 .select(F.col("old_window_end").alias("window_end"), "word", "sentiment",
                         (-F.col("old_count")).alias("count"), F.lit(-1).alias("n")))
        delta = plus.unionByName(minus).withColumn("day", _day())
        touched = [r.day for r in delta.select("day").distinct().collect()]
        before = self._read_days([days[d] for d in touched if d in days]).withColumn("day", _day())
        compacted = (before.unionByName(delta).groupBy("day", *OUT_KEY)
                           .agg(F.sum("count").alias("count"), F.sum("n").alias("n")).where(F.col("n") > 0))
        path = f"{self.root}/compacted/{v + 1}-{token}"
        compacted.write.partitionBy("day").parquet(path)
        for d in touched:
            days.pop(d, None)
            if path_exists(self.spark, f"{path}/day={d}"):
                days[d] = f"{path}/day={d}"
        mark = {"version": F.lit(v + 1), "token": F.lit(token)}
        (changed.select(*KEY, "equip_id", "window_end", "count").withColumns(mark)
                .write.mode("append").partitionBy("run_id").parquet(f"{self.root}/contrib"))
        (cand.groupBy("run_id", "batch_id").agg(F.max("equip_id").alias("max_equip_id"))
             .withColumns(mark).write.mode("append").parquet(f"{self.root}/batches"))
        # A row without a day records a version that holds nothing, too.
        rows = [(v + 1, token, None, None), *((v + 1, token, d, p) for d, p in days.items())]
        self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/versions")
        return v + 1
