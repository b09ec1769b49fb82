"""Document quality by co-training two classifiers.

One classifier sees what a document says (its letter and sign sequences), the
other what is known of the page around it (source, language, length, layout).
Each labels the unlabelled documents it is surest of for the other to learn
from, round after round. Both are then calibrated on documents that neither
has seen, and their evidence is added up to score every document.

The classifiers are fitted on a random sample of at most ``MAX_SAMPLE``
labelled and as many unlabelled documents; all documents are scored.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.words import groups
from moodflow.sources.tables import read_table

MAX_SAMPLE = 10_000
TEXT_SIZE = 256
LAYOUT_SIZE, SOURCE_SIZE, LANG_SIZE = 6, 32, 8
ROUNDS = 5
# Per round and class, the share of the unlabelled sample that is passed on.
SHARE = 0.05


def _text_view(texts: list[str | None]) -> np.ndarray:
    """Shares of hashed three-character sequences, digits and ASCII case folded apart."""
    out = np.zeros((len(texts), TEXT_SIZE), np.float32)
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        if len(data) > 2:
            cell = (data[:-2] * 0x9E3779B1 ^ data[1:-1] * 0x85EBCA77 ^ data[2:] * 0xC2B2AE3D) >> np.uint32(24)
            out[i] = np.sqrt(np.bincount(cell, minlength=TEXT_SIZE) / len(cell))
    return out


def _page_view(texts: list[str | None], sources: list[str | None], langs: list[str | None]) -> np.ndarray:
    """Length and layout, and hashed source and language."""
    out = np.zeros((len(texts), LAYOUT_SIZE + SOURCE_SIZE + LANG_SIZE), np.float32)
    for i, (text, source, lang) in enumerate(zip(texts, sources, langs)):
        text = text or ""
        n, lines = len(text) + 1, text.count("\n") + 1
        out[i, :LAYOUT_SIZE] = (1, np.log(n) / 10, np.log(lines) / 10, np.log(n / lines) / 10,
                                text.count(" ") / n, text.isupper())
        out[i, LAYOUT_SIZE + crc32((source or "").encode()) % SOURCE_SIZE] = 1
        out[i, LAYOUT_SIZE + SOURCE_SIZE + crc32((lang or "").encode()) % LANG_SIZE] = 1
    return out


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def _with_one(*columns: np.ndarray) -> np.ndarray:
    return np.stack([*columns, np.ones(len(columns[0]))], axis=1)


def co_train(views: list[np.ndarray], y: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights per view and of the combination.

    ``views`` are two matrices with a row per document; ``y`` is 1, 0 or, for
    documents without a label, -1. Every fourth labelled row only calibrates.
    """
    known = np.flatnonzero(y >= 0)
    check, train, free = known[::4], np.setdiff1d(known, known[::4]), np.flatnonzero(y < 0)
    learned = [(train, y[train].astype(float)) for _ in views]
    taken = [np.zeros(len(y), bool) for _ in views]
    weights = [_fit(v[rows], labels) for v, (rows, labels) in zip(views, learned)]
    base, batch = y[train].mean(), int(SHARE * len(free))
    for _ in range(ROUNDS if batch else 0):
        for teacher, student in ((0, 1), (1, 0)):
            left = free[~taken[student][free]]
            order = left[np.argsort(views[teacher][left] @ weights[teacher], kind="stable")]
            # In the proportion of the classes, so that neither drifts.
            low, high = order[:round(batch * (1 - base))], order[len(order) - round(batch * base):]
            rows, labels = learned[student]
            learned[student] = (np.concatenate([rows, low, high]),
                                np.concatenate([labels, np.zeros(len(low)), np.ones(len(high))]))
            taken[student][low] = taken[student][high] = True
        weights = [_fit(v[rows], labels) for v, (rows, labels) in zip(views, learned)]
    evidence = _with_one(*[v[check] @ w for v, w in zip(views, weights)])
    return weights, _fit(evidence, y[check].astype(float), ridge=0.1)


def _sample(docs: DataFrame, n: int) -> pd.DataFrame:
    """About ``n`` rows of both views, picked by hash of the id."""
    share = min(1.0, n / max(1, docs.count()))
    picked = docs.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    @F.pandas_udf("text binary, page binary")
    def views(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        rows = text.tolist()
        return pd.DataFrame({"text": [v.tobytes() for v in _text_view(rows)],
                             "page": [v.tobytes() for v in _page_view(rows, source.tolist(), lang.tolist())]})

    return (picked.select("doc_id", "quality", views("text", "source", "lang").alias("v"))
                  .select("doc_id", "quality", "v.text", "v.page").toPandas().sort_values("doc_id"))


def scorer(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> Callable[..., Column]:
    """Learn from ``labels`` (doc_id, quality); a function of text, source and lang columns.

    It returns the probability of good quality; nulls count as empty. Null
    labels are ignored. Without examples of both classes every document gets
    the probability that the labels have.
    """
    labels = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")))
    # Bounded before the join, so that the join can send the labels to the documents.
    share = min(1.0, MAX_SAMPLE / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text", "source", "lang")
    known = _sample(rows.join(F.broadcast(chosen), "doc_id"), 2 * MAX_SAMPLE)
    free = _sample(rows.withColumn("quality", F.lit(-1)), MAX_SAMPLE)
    frame = pd.concat([known, free[~free["doc_id"].isin(known["doc_id"])]])
    y = frame["quality"].to_numpy(int)
    if len(set(y[y >= 0])) < 2 or (y >= 0).sum() < 8:
        return lambda text, source, lang: F.lit(float(y[y >= 0].mean()) if (y >= 0).any() else 0.5)
    views = [np.stack([np.frombuffer(b, np.float32) for b in frame[c]]).astype(float) for c in ("text", "page")]
    shared = spark.sparkContext.broadcast(co_train(views, y))

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.Series:
        (by_text, by_page), combine = shared.value
        rows, out = [c.tolist() for c in (text, source, lang)], []
        for piece in groups(rows[0]):
            part = [c[piece] for c in rows]
            evidence = _with_one(_text_view(part[0]) @ by_text, _page_view(*part) @ by_page) @ combine
            out.append(1 / (1 + np.exp(-np.clip(evidence, -30, 30))))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return score


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of good quality for every document."""
    docs = read_table(spark, tables_dir, "documents")
    score = scorer(spark, docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", score("text", "source", "lang").alias("score"))
