"""Periodic runs: stretches of a text that repeat the same words over and over.

Crawled pages hold loops of a phrase ("read more read more read more ..."),
stuck generators and padded lists. A run is a stretch whose words recur at a
fixed distance, its period. Runs are found by a dictionary of basic factors:
every sequence of 1, 2, 4, 8, ... words gets a number that it shares with its
equals, each length built from pairs of the one before. Where a sequence comes
again within its own length, again at the same distance from the next word,
and so on, the places form an arithmetic progression, and its step is the
period of a run.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.words import groups

MIN_WORDS, MIN_REPEATS = 24, 3


def find_runs(words: list[list], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """``text, start, length, period`` rows of all runs in several texts, given as lists of words.

    A run has at least ``min_words`` words and ``min_repeats`` (3 or more)
    periods. ``period`` is the smallest at which its words recur, and no word
    before or after continues it. Rows are sorted.
    """
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    # One free place after each text, so that no sequence reaches into the next.
    begins = np.cumsum(sizes + 1) - sizes - 1
    number: dict = {}
    names = np.array([number.setdefault(w, len(number)) for text in words for w in text], dtype=np.int64)
    text = np.repeat(np.arange(len(words)), sizes)
    places = np.arange(len(names)) + text
    names += text * max(1, len(number))
    number_at = np.full(len(names) + len(words) + 1, -1, dtype=np.int64)
    found, length, longest = [], 1, int(sizes.max(initial=0))
    while len(places) and length // 2 <= longest // min_repeats:
        order = np.argsort(names, kind="stable")
        ordered, sorted_names = places[order], names[order]
        same = np.flatnonzero(sorted_names[1:] == sorted_names[:-1])
        step = np.zeros(len(places), dtype=np.int64)
        step[order[same]] = ordered[same + 1] - ordered[same]
        # A step between half the length and the length: each period is looked
        # for at one length only, just long enough that no shorter one hides it.
        near = np.flatnonzero((step > length // 2) & (step <= length))
        at, period = places[near], step[near]
        # Neighbouring places with one step extend the run as far as it goes.
        first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        last = np.append(first[1:], len(at))[:len(first)] - 1
        found.append(np.stack([at[first], at[last] - at[first] + period[first] + length, period[first]], axis=1))
        # Sequences of twice the length: only those whose halves both recur in the text.
        recurs = np.zeros(len(places), dtype=bool)
        recurs[order[same]] = recurs[order[same + 1]] = True
        numbers = np.empty(len(places), dtype=np.int64)
        numbers[order] = np.cumsum(np.diff(sorted_names, prepend=sorted_names[:1]) != 0)
        places, numbers = places[recurs], numbers[recurs]
        number_at[places] = numbers
        then = number_at[np.minimum(places + length, len(number_at) - 1)]
        number_at[places] = -1
        whole = then >= 0
        names = numbers[whole] * (int(numbers.max(initial=0)) + 1) + then[whole]
        places = places[whole]
        length *= 2
    start, size, period = np.concatenate(found).T if found else np.zeros((3, 0), dtype=np.int64)
    enough = size >= np.maximum(min_words, min_repeats * period)
    start, size, period = start[enough], size[enough], period[enough]
    owner = np.searchsorted(begins, start, side="right") - 1
    rows = np.stack([owner, start - begins[owner], size, period], axis=1)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def run_finder(min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS):
    """A column function: text -> struct(start, length, period, collapsed).

    The first three are arrays with one entry for each run, sorted by start
    and period; ``start`` counts words from 0. ``collapsed`` is the text with
    each run cut down to its first period and its words parted by one space.
    Words are parted by ASCII white space. A null text counts as empty.
    """
    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def runs(texts: pd.Series) -> pd.DataFrame:
        out = []
        rows = texts.tolist()
        for piece in groups(rows):
            words = [(text or "").encode("utf-8", "surrogatepass").split() for text in rows[piece]]
            found = find_runs(words, min_words, min_repeats)
            bounds = np.searchsorted(found[:, 0], np.arange(len(words) + 1))
            for i, text in enumerate(words):
                own = found[bounds[i]:bounds[i + 1], 1:]
                if len(own):
                    kept = np.ones(len(text), dtype=bool)
                    for start, length, period in own:
                        kept[start + period:start + length] = False
                    text = compress(text, kept)
                out.append((*own.T.tolist(), b" ".join(text).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["start", "length", "period", "collapsed"])

    return runs


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``doc_id, text``.

    ``runs`` holds ``start, length, period`` of every run, by start and
    period. Repeated rows and null ids are returned as they come.
    """
    found = F.col("found")
    return (docs.select("doc_id", run_finder(min_words, min_repeats)("text").alias("found"))
                .select("doc_id", F.arrays_zip(found["start"].alias("start"), found["length"].alias("length"),
                                               found["period"].alias("period")).alias("runs"),
                        found["collapsed"].alias("collapsed")))


def most_repeated(runs: Column) -> Column:
    """The run with the most periods; of equals the first. Null if there is none."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)
    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each document: its number of runs, the most repeated one, and digests.

    ``exponent_milli`` is how often that run repeats its period, in thousandths.
    ``runs_sha256`` covers all runs, ``collapsed_sha256`` the collapsed text.
    """
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.col("top")
    return (periodic_runs(docs).withColumn("top", most_repeated(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), top["start"].alias("start"),
                    top["length"].alias("length"), top["period"].alias("period"),
                    F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
