"""Loading the input tables of a tracker deployment from a folder of Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def balance(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it arrives in too few splits.

    Parsing and text work is CPU-bound per row. A table stored as a few large
    unsplittable files (one row group each) would otherwise be processed by a
    few tasks; those scans are redistributed round-robin first. Scans of large
    tables already have at least as many splits as cores and pass unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_balanced(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``read_table`` followed by ``balance``."""
    return balance(read_table(spark, base_dir, name))
