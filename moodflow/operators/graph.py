"""Connected components of an undirected graph given as an edge DataFrame.

Alternating star contraction: a large-star step hooks every larger neighbour
of a node to the smallest node it knows, a small-star step does so with the
smaller neighbours. Each pair of steps roughly halves the length of the
longest chain, so the number of rounds grows with its logarithm; they stop
when the edges no longer change, when every node hangs on the smallest node
of its component. Every round's edges are checkpointed to shared storage, so
a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.session import ensure_checkpoint_dir


def _hook(pairs: DataFrame) -> DataFrame:
    """For ``a, b`` rows, each ``a`` with the smallest of itself and its ``b``.

    An aggregate and a join rather than a window: neither gathers the
    neighbours of a busy node in one task.
    """
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return pairs.join(least, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _hook(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    hooked = _hook(edges)
    return (hooked.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .unionByName(hooked.select("a", F.col("m").alias("b"))).distinct())


def component_labels(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, cluster`` for every node of ``src, dst`` rows that has a neighbour.

    ``cluster`` is the smallest node of the component. Nodes can be of any
    type that sorts; self-loops and rows with a null are ignored.
    """
    ensure_checkpoint_dir(spark)
    edges = (edges.where("src != dst")
                  .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
                  .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("cluster")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("cluster")).unionByName(roots)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``component_labels`` with each component's number of nodes as ``size``."""
    labels = component_labels(spark, edges)
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select("node", "cluster", "size")
