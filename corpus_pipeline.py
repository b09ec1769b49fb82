"""From raw documents to a mixed training corpus, stage by stage.

``STAGES`` names the steps in order. Each takes the documents that the one
before kept, written as Parquet to the cluster's shared folder, so a restart
or a lost executor never goes back further than one stage. The last stage
returns the order in which to read the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodflow.llm import decontaminate, language, mixing, simhash, toxicity
from moodflow.session import fresh_dir
from moodflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are mostly in one language."""
    return language.keep_identified(spark, docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are likelier ordinary than toxic."""
    return toxicity.drop_toxic(spark, docs, read_table(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(spark, docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The order in which to read the documents, small sources repeated."""
    return mixing.mix(spark, docs)


STAGES = [
    ("language", identify_language),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's result."""
    docs, folder = read_table(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
