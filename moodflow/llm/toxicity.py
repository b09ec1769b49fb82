"""Toxicity scores from two Kneser-Ney language models.

One bigram model is counted over documents labelled toxic, one over ordinary
ones; a word pair counts once per document, so that repetition within one does
not pass for usage. How likely a class makes a word by itself is judged, as
Kneser and Ney do, by the number of different words before it. Both models
discount their counts by amounts estimated from the counts themselves and give
what they save to counts shared by both, so a rare expression, on which neither
model has evidence of its own, counts for neither side.

A passage's score is the difference of the two log-likelihoods per word, a
document is as toxic as its worst passage, and two calibration numbers turn
that difference into a probability. All words and pairs are counted and weighed
on Spark; only those that speak clearly for one class travel to the executors,
since all others count as neutral anyway.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.language import held_out
from moodflow.llm.stored import stored
from moodflow.llm.words import Words, groups
from moodflow.sources.tables import read_table

CLASSES = ("ordinary", "toxic")
PASSAGE_WORDS = 40
# At most about this many labelled documents are used (a random sample beyond).
MAX_LABELLED = 1_000_000
# One labelled document in so many is kept out of the counts, for calibration.
CALIBRATION_FOLDS = 5
# Log-likelihood differences of a word up to a margin are taken for chance. The
# calibration documents choose among these.
MARGINS = (1.5, 2.0, 2.5, 3.0)
# An odd factor that keeps keys of different documents apart.
MIX = 0x5851F42D4C957F2D


@dataclass
class ToxicityModel:
    """What speaks for a class: log-likelihood differences (toxic less ordinary).

    ``word_gains`` belong to the sorted ``words``, ``pair_gains`` to the sorted
    ``pairs``. A pair that is not listed is worth as much as its second word,
    and a word that is not listed nothing.
    """

    words: np.ndarray
    word_gains: np.ndarray
    pairs: np.ndarray
    pair_gains: np.ndarray


def _pair_keys(words: Words) -> np.ndarray:
    """For each word, 32 bits of the word before it (0 at a text's start) and 32 of its own."""
    own = words.hashes().view(np.uint64) >> np.uint64(32)
    before = np.concatenate((np.zeros(1, np.uint64), own[:-1]))
    before[np.concatenate((np.ones(1, bool), words.doc[1:] != words.doc[:-1]))] = 0
    return (before << np.uint64(32) | own).view(np.int64)


def _count_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with each word pair, by class, from ``text, toxic`` rows."""
    for frame in frames:
        for toxic, part in frame.groupby("toxic"):
            texts = part["text"].tolist()
            for piece in groups(texts):
                if len((words := Words(texts[piece])).starts):
                    keys = _pair_keys(words)
                    once = np.unique(keys + words.doc * MIX, return_index=True)[1]
                    key, n = np.unique(keys[once], return_counts=True)
                    yield pd.DataFrame({"pair": key, "ordinary": n * (1 - toxic), "toxic": n * toxic})


@dataclass
class Discounts:
    """What is taken off the counts of one class: all of a 1, ``two`` of a 2, ``more`` of others.

    ``left`` is the sum of the counts after that, ``total`` before it.
    """

    two: float
    more: float
    left: float
    total: float

    def apply(self, count: str) -> Column:
        c = F.col(count)
        return F.when(c < 2, 0.0).when(c == 2, 2 - self.two).otherwise(c - self.more)


def _discounts(counts: DataFrame) -> list[Discounts]:
    """Chen and Goodman's estimates from how many counts are 1, 2, 3 and 4, for each class.

    0.75 stands in where there are too few counts to tell.
    """
    row = counts.agg(*(F.count_if(F.col(c) == i).alias(f"{c}{i}") for c in CLASSES for i in (1, 2, 3, 4)),
                     *(F.count_if(F.col(c) > 2).alias(f"{c}_more") for c in CLASSES),
                     *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CLASSES)).first()
    found = []
    for c in CLASSES:
        n1, n2, n3, n4 = (row[f"{c}{i}"] for i in (1, 2, 3, 4))
        two = more = 0.75
        if min(n1, n2, n3, n4):
            y = n1 / (n1 + 2 * n2)
            two, more = (min(i, max(0.1, i - (i + 1) * y * b / a)) for i, a, b in ((2, n2, n3), (3, n3, n4)))
        found.append(Discounts(two, more, row[c] - n1 - two * n2 - more * row[f"{c}_more"], row[c]))
    return found


def word_gains(pairs: DataFrame) -> DataFrame:
    """``word, p_ordinary, p_toxic, gain`` of every word in ``pair, ordinary, toxic`` rows.

    The two likelihoods are multiples of the shared one.
    """
    words = (pairs.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("word"))
             .agg(*(F.count_if(F.col(c) > 0).alias(c) for c in CLASSES), F.count("*").alias("either")))
    words = stored(words, "toxicity-words")
    discounts = _discounts(words)
    # The same share of both models is left to the shared counts.
    backoff = max((1 - d.left / d.total if d.total else 1.0) for d in discounts)
    contexts = words.agg(F.sum("either")).first()[0] or 1
    likely = [(1 - backoff) * d.apply(c) / (d.left or 1.0) * contexts / F.col("either") + backoff
              for c, d in zip(CLASSES, discounts)]
    return (words.select("word", likely[0].alias("p_ordinary"), likely[1].alias("p_toxic"))
                 .withColumn("gain", F.log(F.col("p_toxic") / F.col("p_ordinary"))))


def pair_gains(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pair, gain, word_gain`` of every pair that a class has evidence for."""
    left = pairs.select("pair", *CLASSES, *(d.apply(c).alias(f"{c}_left") for c, d in zip(CLASSES, _discounts(pairs))),
                        F.shiftrightunsigned("pair", 32).alias("before"))
    contexts = left.groupBy("before").agg(*(F.sum(c).alias(f"{c}_all") for c in CLASSES),
                                          *(F.sum(f"{c}_left").alias(f"{c}_kept") for c in CLASSES))
    both = (F.col("ordinary") + F.col("toxic")) / (F.col("ordinary_all") + F.col("toxic_all"))

    def likely(c: str) -> Column:
        n = F.greatest(F.col(f"{c}_all"), F.lit(1))
        return F.col(f"{c}_left") / n / both + (1 - F.col(f"{c}_kept") / n) * F.col(f"p_{c}")

    return (left.where("ordinary_left > 0 OR toxic_left > 0")
                .withColumn("word", F.col("pair").bitwiseAND(0xFFFFFFFF))
                .join(contexts, "before").join(words.withColumnRenamed("gain", "word_gain"), "word")
                .select("pair", F.log(likely("toxic") / likely("ordinary")).alias("gain"), "word_gain"))


def _fit(labelled: DataFrame) -> ToxicityModel:
    """Count both models over ``text, toxic`` rows."""
    pairs = stored(labelled.mapInPandas(_count_pairs, "pair long, ordinary long, toxic long")
                   .groupBy("pair").agg(*(F.sum(c).cast("int").alias(c) for c in CLASSES)), "toxicity-pairs")
    words, least = word_gains(pairs), min(MARGINS)
    clear = (words.where(F.abs("gain") > least).select("word", F.col("gain").cast("float"))
                  .toPandas().sort_values("word"))
    clear_pairs = (pair_gains(pairs, words).where((F.abs("gain") > least) | (F.abs("word_gain") > least))
                   .select("pair", F.col("gain").cast("float")).toPandas().sort_values("pair"))
    return ToxicityModel(clear["word"].to_numpy(np.int64), clear["gain"].to_numpy(),
                         clear_pairs["pair"].to_numpy(np.int64), clear_pairs["gain"].to_numpy())


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: np.ndarray) -> np.ndarray:
    """The values of ``wanted`` in sorted ``keys``; ``default`` where absent."""
    if not len(keys):
        return default
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def _worst_passages(texts: list[str | None], model: ToxicityModel, margins: tuple[float, ...]) -> np.ndarray:
    """The highest log-likelihood difference per word of any passage; 0 without words.

    One row for each text and one column for each margin.
    """
    worst, words = np.zeros((len(texts), len(margins))), Words(texts)
    if not len(words.starts):
        return worst
    keys = _pair_keys(words)
    gain = _look_up(model.words, model.word_gains, keys & 0xFFFFFFFF, np.zeros(len(keys)))
    gain = _look_up(model.pairs, model.pair_gains, keys, gain)
    docs, first, count = np.unique(words.doc, return_index=True, return_counts=True)
    # Passages of equal length, of PASSAGE_WORDS words or, in short texts, all.
    parts = np.maximum(1, count // PASSAGE_WORDS)
    place = np.arange(len(gain)) - np.repeat(first, count)
    passage = place * np.repeat(parts, count) // np.repeat(count, count)
    begins = np.flatnonzero(np.concatenate((np.ones(1, bool), (passage[1:] != passage[:-1])
                                            | (words.doc[1:] != words.doc[:-1]))))
    lengths = np.diff(np.append(begins, len(gain)))
    for column, margin in enumerate(margins):
        clear = np.sign(gain) * np.maximum(np.abs(gain) - margin, 0)
        worst[docs, column] = np.maximum.reduceat(np.add.reduceat(clear, begins) / lengths, np.cumsum(parts) - parts)
    return worst


def _differences(spark: SparkSession, model: ToxicityModel, margins: tuple[float, ...]) -> Callable[[Column | str], Column]:
    """A column function: a text's worst passage by each margin."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def differences(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        return pd.Series([found for piece in groups(rows)
                          for found in _worst_passages(rows[piece], shared.value, margins)], dtype=object)

    return differences


def _calibrate(bins: pd.DataFrame) -> tuple[float, float, float]:
    """Loss, slope and offset of a logistic curve through ``x, toxic, n`` rows."""
    if bins["toxic"].nunique() < 2:
        return 0.0, 1.0, (-5.0 if not len(bins) or bins["toxic"].max() == 0 else 5.0)
    x = np.stack([bins["x"], np.ones(len(bins))], axis=1)
    y, n, beta = bins["toxic"].to_numpy(float), bins["n"].to_numpy(float), np.zeros(2)
    ridge = np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + ridge, x.T @ (n * (y - p)) - ridge @ beta)
        beta += np.clip(step, -20, 20)
    loss = (n * np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ beta))).sum()
    return float(loss), float(beta[0]), float(beta[1])


def scorer(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> Callable[[Column | str], Column]:
    """Learn from ``labels`` (doc_id, toxic); a column function text -> probability.

    Null and empty texts, which have no passage, get the probability of a text
    that favours neither class. Null labels are ignored; a document labelled
    more than once is toxic if any label says so. Without toxic and ordinary
    examples every text scores near 0 (or near 1, if all are toxic).
    """
    labels = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    sampled = min(1.0, MAX_LABELLED / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < sampled * 1_000_000)
    joined = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    calibration = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(CALIBRATION_FOLDS)) == 0
    model = _fit(joined.where(~calibration).select("text", "toxic"))
    bins = (joined.where(calibration)
            .select("toxic", F.posexplode(_differences(spark, model, MARGINS)("text")).alias("margin", "x"))
            .groupBy("toxic", "margin", F.round("x", 3).alias("x")).agg(F.count("*").alias("n")).toPandas())
    _, slope, offset, margin = min((*_calibrate(bins[bins["margin"] == i]), m) for i, m in enumerate(MARGINS))
    differences = _differences(spark, model, (margin,))
    return lambda text: 1 / (1 + F.exp(-(differences(text)[0] * slope + offset)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    score = scorer(spark, docs, labels.where(~held_out(5, 0)))
    return (docs.select("doc_id", held_out(5, 0).alias("held_out"), score("text").alias("score"))
                .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are likelier ordinary than toxic."""
    return docs.where(scorer(spark, docs, labels)("text") < 0.5)
