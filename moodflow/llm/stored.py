"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodflow.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared folder and read from there.

    What follows starts from the files, so a lost executor repeats none of the
    work before, and Spark plans joins by the size it finds.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
