"""Tables published as whole versions.

A version is written to a folder of its own and recorded once it is complete;
readers take the latest recorded one. So no reader ever sees half a table, and
a run that stops midway leaves the version before it in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.session import path_exists

VERSIONS = "_versions"


def publish_version(spark: SparkSession, root: str, write: Callable[[str], None],
                    update: str | None = None) -> str:
    """Let ``write`` fill a new folder under ``root``, then make it the latest version.

    ``update`` names the change that the version brings, for ``has_update``.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/version={version}"
    write(path)
    (spark.createDataFrame([(version, path, update)], "version string, path string, update string")
          .coalesce(1).write.mode("append").parquet(f"{root}/{VERSIONS}"))
    return path


def latest_path(spark: SparkSession, root: str) -> str:
    """Folder of the latest complete version."""
    return spark.read.parquet(f"{root}/{VERSIONS}").orderBy(F.desc("version")).first().path


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete version of a table published without subfolders."""
    return spark.read.parquet(latest_path(spark, root))


def has_update(spark: SparkSession, root: str, update: str) -> bool:
    """Whether a version that brings ``update`` has been published."""
    return (path_exists(spark, f"{root}/{VERSIONS}") and
            not spark.read.parquet(f"{root}/{VERSIONS}").where(F.col("update") == update).isEmpty())
