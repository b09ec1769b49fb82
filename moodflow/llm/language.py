"""Language identification by mixture inference.

A document is read as words drawn from several languages. Letter trigram
counts of labelled documents give each word a likelihood under every
language; expectation-maximisation estimates the share of each language in
the document; and the set of languages is the one with the best likelihood
after a penalty for every language added.

Trigrams are hashed into ``SLOTS`` cells, so a model holds languages x SLOTS
numbers however large the corpus is, and can be sent to every executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.words import Words, groups
from moodflow.sources.tables import read_table

SLOTS = 1 << 16
UNKNOWN = "und"
EM_ROUNDS = 8
REFIT_ROUNDS = 3


@dataclass
class LanguageModel:
    """Languages and the log-probability of every trigram cell under each."""

    languages: list[str]
    log_prob: np.ndarray  # languages x SLOTS


def _cells(words: Words) -> np.ndarray:
    """The cell of the trigram around each letter; word edges count as a sign."""
    c = np.concatenate((np.zeros(1, np.uint32), words.codes, np.zeros(1, np.uint32)))
    h = (c[:-2] * np.uint32(0x9E3779B1)) ^ c[1:-1]
    h = (h * np.uint32(0x85EBCA77)) ^ c[2:]
    h = (h * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    return h[words.codes > 0]


def _count_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram cells per language of one partition, as (lang, cell, n)."""
    counts: dict[str, np.ndarray] = {}
    for frame in frames:
        for lang, part in frame.groupby("lang"):
            total = counts.setdefault(lang, np.zeros(SLOTS, np.int64))
            texts = part["text"].tolist()
            for piece in groups(texts):
                total += np.bincount(_cells(Words(texts[piece])), minlength=SLOTS)
    for lang, total in counts.items():
        cell = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "cell": cell.astype(np.int32), "n": total[cell]})


def train(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of ``lang, text`` rows; rows with a null are ignored."""
    counts = (labelled.select("lang", "text").dropna()
              .mapInPandas(_count_cells, "lang string, cell int, n long")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), SLOTS), 0.5)
    table[np.searchsorted(languages, counts["lang"]), counts["cell"]] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _mix(like: np.ndarray, share: np.ndarray, first: np.ndarray, size: np.ndarray,
         rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Language shares per document after some EM rounds, and log-likelihoods.

    Arrays hold one row per language; ``like`` has a column per word, ``share``
    one per document. A document's words begin at ``first``, ``size`` of them.
    """
    part = like * np.repeat(share, size, axis=1)
    total = part.sum(axis=0)
    for _ in range(rounds):
        part /= total
        share = np.add.reduceat(part, first, axis=1) / size
        part = like * np.repeat(share, size, axis=1)
        total = part.sum(axis=0)
    return share, np.add.reduceat(np.log(total), first)


def _identify(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's main language (-1: none) and that language's share."""
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    words = Words(texts)
    if not len(words.starts) or not model.languages:
        return best, score
    lengths = words.ends - words.starts
    begin, cells = np.cumsum(lengths) - lengths, _cells(words)
    logs = np.stack([np.add.reduceat(p[cells], begin) for p in model.log_prob])
    # Never below exp(-60): a word keeps some likelihood under every language.
    like = np.exp(np.maximum(logs - logs.max(axis=0), -60))
    docs, first, size = np.unique(words.doc, return_index=True, return_counts=True)
    n, size = len(model.languages), size.astype(np.int64)
    share, _ = _mix(like, np.full((n, len(docs)), 1 / n, np.float32), first, size, EM_ROUNDS)
    rank = np.argsort(np.argsort(-share, axis=0, kind="stable"), axis=0)
    chosen, value = share, np.full(len(docs), -np.inf)
    for k in range(1, n + 1):
        some = np.where(rank < k, np.maximum(share, 1e-9), 0).astype(np.float32)
        some, fit = _mix(like, some / some.sum(axis=0), first, size, REFIT_ROUNDS if k > 1 else 0)
        fit = fit - k * np.log(size + 1)
        better = fit > value
        if not better.any():
            break
        chosen = np.where(better, some, chosen)
        value = np.maximum(fit, value)
    best[docs], score[docs] = chosen.argmax(axis=0), chosen.max(axis=0)
    return best, score


def identifier(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function: text -> struct(lang, score).

    ``lang`` is the language with the largest share of the text's words and
    ``score`` that share. Null texts, texts without a letter and any text
    under a model without languages give ``und`` and 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model, rows = shared.value, texts.tolist()
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        found = [_identify(rows[piece], model) for piece in groups(rows)]
        if not found:
            return pd.DataFrame({"lang": [], "score": []})
        best, score = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"lang": names[best], "score": np.clip(score, 0.0, 1.0)})

    return identify


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept for evaluation: crc32 of its id, by remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    test = F.coalesce(held_out(3, 1), F.lit(False))
    identify = identifier(spark, train(docs.where(~test)))
    return (docs.select("doc_id", test.alias("held_out"), identify("text").alias("found"))
                .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def keep_identified(spark: SparkSession, docs: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Documents with a main language: at least ``min_share`` of their words."""
    found = identifier(spark, train(docs))("text")
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= min_share))
