"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is set if it is set in over half of the hashes
of a document's word shingles, so similar documents differ in few bits. To
find all pairs within ``d`` bits without comparing everything, the 64 bits are
cut into ``d + 2`` blocks: ``d`` differing bits leave at least two blocks
untouched, so each close pair agrees on some pair of blocks and meets in a
join on those. The join's condition is the exact bit distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.operators.graph import component_labels
from moodflow.session import ensure_checkpoint_dir
from moodflow.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Shingles whose bits are counted at once.
SLICE = 1 << 16


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned number; 0 without words.

    Words are separated by ASCII white space; only A-Z are lower-cased. A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = [0, *(ends[:n - 1] + 1).tolist()]
    last = ends[-n:].tolist()
    digest, count = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, SLICE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(first[at:at + SLICE], last[at:at + SLICE])], dtype=">u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(count * 2 > n).tobytes(), "big")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a BIGINT with the same 64 bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint_text(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return of(text)


def _bits(value: Column, begin: int, end: int) -> Column:
    return F.shiftrightunsigned(value, begin).bitwiseAND(F.lit((1 << (end - begin)) - 1))


def _block_keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each row once for every pair of blocks, with their bits as ``key``."""
    cuts = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    spans = list(zip(cuts, cuts[1:]))
    keys = [F.struct(F.lit(i).alias("pair"), _bits(F.col("fp"), *a).alias("one"), _bits(F.col("fp"), *b).alias("two"))
            for i, (a, b) in enumerate(combinations(spans, 2))]
    return prints.withColumn("key", F.explode(F.array(*keys)))


def link_fingerprints(spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp, root`` for fingerprints linked, directly or not, within ``max_bits`` bits.

    ``prints`` holds different values of ``fp``. Large groups of near copies
    are joined up first through neighbours in sort order; the join then only
    has to find links between groups, never all pairs within one.
    """
    ensure_checkpoint_dir(spark)
    close = f"bit_count({{}} ^ {{}}) <= {max_bits}"
    keyed = _block_keys(prints.select("fp"), max_bits)
    beside = F.lag("fp").over(Window.partitionBy("key").orderBy("fp"))
    neighbours = (keyed.withColumn("other", beside).where(close.format("fp", "other"))
                       .select(F.col("fp").alias("src"), F.col("other").alias("dst")))
    groups = component_labels(spark, neighbours)
    grouped = (prints.select("fp").join(groups, prints["fp"] == groups["node"], "left")
                     .select("fp", F.coalesce("cluster", "fp").alias("root")).checkpoint())
    keyed = _block_keys(grouped, max_bits)
    mixed = (keyed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"))
                  .where("least < most").select("key"))
    keyed = keyed.join(mixed, "key")
    a, b = keyed.alias("a"), keyed.alias("b")
    between = (a.join(b, F.expr(f"a.key = b.key AND a.root < b.root AND {close.format('a.fp', 'b.fp')}"))
                .select(F.col("a.root").alias("src"), F.col("b.root").alias("dst")))
    merged = component_labels(spark, between)
    return (grouped.join(merged, grouped["root"] == merged["node"], "left")
                   .select("fp", F.coalesce("cluster", "root").alias("root")))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``doc_id, text``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own included. Null texts count
    as empty; all texts without words share fingerprint 0. Rows without an id
    take part, but never name a group.
    """
    ensure_checkpoint_dir(spark)
    marked = docs.select("doc_id", fingerprint("text", shingle_words).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = prints.join(link_fingerprints(spark, prints, max_bits), "fp").checkpoint()
    names = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    return (marked.join(roots.join(names, "root").select("fp", "component_id"), "fp")
                  .select("doc_id", "fp", "component_id"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of near duplicates of every document."""
    found = near_duplicates(spark, read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """Of each group of near duplicates only the document with the smallest id.

    Rows that repeat an id stay or go together.
    """
    copies = (near_duplicates(spark, docs, shingle_words, max_bits)
              .where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
