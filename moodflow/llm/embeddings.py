"""Near-duplicate vectors by cross-polytope hashing.

Each hash table turns a vector by three rounds of random sign flips and fast
Hadamard transforms and takes the largest coordinate with its sign, three
times over; a second probe swaps the least certain of the three for its
runner-up. Vectors that share a bucket are compared exactly. That gives the
connected groups; links are then counted within each group, again by exact
comparison, so a pair that no table brought together still counts if its
group holds both.

Neither step lists all pairs of a group. Buckets and groups are compared in
blocks of at most ``2 * CHUNK`` vectors, so a large one is spread over many
tasks, and a block returns one row per vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators.graph import component_labels
from moodflow.session import ensure_checkpoint_dir
from moodflow.sources.tables import read_table

MIN_COSINE = 0.98
TABLES = 10
HASHES = 3
CHUNK = 1024
SEED = 7


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Sign flips and a fast Hadamard transform, once per row of ``signs``."""
    for flip in signs:
        x = x * flip
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
            x = x.reshape(len(x), -1)
            half *= 2
    return x


def bucket_keys(x: np.ndarray) -> np.ndarray:
    """The buckets of unit vectors: two for each table."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng, keys, rows = np.random.default_rng(SEED), [], np.arange(len(x))
    for table in range(TABLES):
        best, second, gap = [], [], []
        for _ in range(HASHES):
            y = _rotate(x, rng.choice([-1.0, 1.0], (3, width)))
            size = np.abs(y)
            top = size.argmax(axis=1)
            most = size[rows, top]
            size[rows, top] = -1
            next_top = size.argmax(axis=1)
            gap.append(most - size[rows, next_top])
            best.append(2 * top + (y[rows, top] > 0))
            second.append(2 * next_top + (y[rows, next_top] > 0))
        best, second = np.stack(best), np.stack(second)
        probe = best.copy()
        weakest = np.stack(gap).argmin(axis=0)
        probe[weakest, rows] = second[weakest, rows]
        for code in (best, probe):
            key = np.full(len(x), table, np.int64)
            for part in code:
                key = key * (2 * width) + part
            keys.append(key)
    return np.stack(keys, axis=1)


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    # Scaled first, so that no square over- or underflows.
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hash(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for length, part in frame.groupby(frame["vector"].map(len)):
            yield pd.DataFrame({"id": part["id"], "label": part["label"], "length": length,
                                "keys": list(bucket_keys(_units(part["vector"])))})


def _blocks(members: DataFrame) -> DataFrame:
    """``group, one, two, chunk, id`` for each block that a member takes part in.

    A group of n chunks gives a block for each pair of chunks; a group with one
    member gives none.
    """
    sizes = (members.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
                    .select("group", F.ceil(F.col("n") / CHUNK).alias("chunks")))
    placed = members.join(sizes, "group").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")))
    return (placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
                  .select("group", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"),
                          "chunk", "id"))


def _compare(blocks: DataFrame, vectors: DataFrame, result: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
             schema: str) -> DataFrame:
    """``result`` of every block's rows and the matrix of links between them.

    Blocks arrive sorted within partitions, many to a batch; only the last
    block of a batch waits for the next.
    """
    key = ["group", "one", "two"]

    def blocks_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for frame in frames:
            frame = frame if waiting is None else pd.concat([waiting, frame], ignore_index=True)
            change = np.flatnonzero((frame[key].to_numpy()[1:] != frame[key].to_numpy()[:-1]).any(axis=1)) + 1
            bounds = [0, *change]
            yield from (frame.iloc[a:b] for a, b in zip(bounds, bounds[1:]))
            waiting = frame.iloc[bounds[-1]:]
        if waiting is not None and len(waiting):
            yield waiting

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, rows = [], 0
        for block in blocks_of(frames):
            if len(block) > 1:
                x = _units(block["vector"])
                ids = block["id"].to_numpy()
                out.append(result(block, (x @ x.T >= MIN_COSINE) & (ids[:, None] != ids)))
                rows += len(out[-1])
            if rows >= 10_000:
                yield pd.concat(out)
                out, rows = [], 0
        if out:
            yield pd.concat(out)

    return (blocks.join(vectors.select("id", "vector"), "id").select(*key, "chunk", "id", "vector")
                  .repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, schema))


def _joined(block: pd.DataFrame, linked: np.ndarray) -> pd.DataFrame:
    """An edge from each vector to the smallest id it is connected to in the block."""
    ids = block["id"].to_numpy()
    least = ids.copy()
    while True:
        offer = np.minimum(np.where(linked, least, np.iinfo(np.int64).max).min(axis=1), least)
        if (offer == least).all():
            break
        least = offer
    edge = least != ids
    return pd.DataFrame({"src": ids[edge], "dst": least[edge]})


def _counted(block: pd.DataFrame, linked: np.ndarray) -> pd.DataFrame:
    """How many vectors each one links to, those of its own chunk only in its own block."""
    chunk = block["chunk"].to_numpy()
    if block["one"].iloc[0] != block["two"].iloc[0]:
        linked = linked & (chunk[:, None] != chunk)
    return pd.DataFrame({"id": block["id"], "n": linked.sum(axis=1)})


def near_duplicates(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """``id, n_links, component_id`` for each row of ``id, vector, label``.

    Vectors link if their labels are equal and their cosine is at least
    ``MIN_COSINE``. A vector without a label, of zero length, null or with a
    component that is null or not finite links with nothing, nor do vectors of
    different lengths. Rows that repeat an id do not link with each other.
    """
    ensure_checkpoint_dir(spark)
    value = F.col("vector").cast("array<double>")
    sound = (F.col("label").isNotNull() & (F.size(value) > 0)
             & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
             & F.exists(value, lambda v: v != 0))
    usable = vectors.where(sound).select("id", "label", value.alias("vector"))
    hashed = usable.mapInPandas(_hash, "id long, label long, length int, keys array<long>")
    # Ids only: vectors are fetched for buckets that hold more than one.
    members = hashed.select("id", F.explode("keys").alias("key"), "label", "length").select(
        F.xxhash64("label", "length", "key").alias("group"), "id").distinct()
    labelled = usable.select("id", "label", "vector")
    edges = _compare(_blocks(members), labelled, _joined, "src long, dst long").distinct()
    groups = component_labels(spark, edges).checkpoint()
    counts = (_compare(_blocks(groups.select(F.col("cluster").alias("group"), F.col("node").alias("id"))),
                       labelled, _counted, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n_links")))
    found = groups.withColumnRenamed("node", "id").join(counts, "id")
    return (vectors.select("id").join(found, "id", "left")
                   .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                           F.coalesce("cluster", "id").alias("component_id")))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings; the first of each group is kept."""
    table = read_table(spark, tables_dir, "embeddings")
    found = near_duplicates(spark, table.select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))
