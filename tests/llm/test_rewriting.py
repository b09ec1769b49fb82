"""Fill-in-the-middle and periodic runs against brute force and exact round trips.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodflow.llm import infilling, runs
from tests.conftest import assert_same_rows

DOCS = "doc_id long, text string, n string, form int"


def odd_documents(spark):
    """Nulls, repeated rows and ids, markers, wide characters, a long text, and columns named like results."""
    texts = [None, "", " \n\t ", "x", "<M> in the text", "é😀 日本語 text with\x0bspaces " * 9, "a\n\nb", "word " * 200_000]
    rows = [(i, t, "n", 1) for i, t in enumerate(texts * 6)]
    return spark.createDataFrame(rows + rows[:9] + [(None, "no id here", None, None), (3, "same id", None, None)], DOCS)


def rearranged(doc_id, text):
    """The expected row for one document, by plain slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    p, m, s = text[:a], text[a:b], text[b:]
    spm = h[3] % 100 < 20
    return doc_id, len(text), "spm" if spm else "psm", a, b - a, f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def test_rearranged_documents_equal_plain_slicing(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").unionByName(
        odd_documents(spark).select("doc_id", "text"))
    found = infilling.rearrange(docs).collect()
    assert_same_rows(found, [rearranged(r.doc_id, r.text) for r in docs.collect()])
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_texts_are_restored(spark):
    docs = odd_documents(spark)
    for unit in (None, r"\S+", r"[^\n]*\n?", "z"):
        done = infilling.rearrange(docs, unit=unit, plain_percent=0, suffix_first_percent=50)
        back = done.select("doc_id", infilling.restore(F.col("output"), F.col("form")).alias("text"))
        assert_same_rows(back.collect(), docs.select("doc_id", F.coalesce("text", F.lit(""))).collect())


def test_cuts_lie_between_units(spark):
    docs = spark.createDataFrame([(i, "  one two  three\nfour five ") for i in range(200)], "doc_id long, text string")
    done = infilling.rearrange(docs, unit=r"\S+", plain_percent=0)
    assert {r.n for r in done.collect()} == {5}
    assert {r[0] for r in done.select("prefix_chars").distinct().collect()} == {0, 6, 11, 17, 22, 27}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 300), max_size=700), st.data())
def test_index_reaches_every_unit(widths, data):
    import numpy as np
    unit = data.draw(st.integers(0, len(widths)))
    assert infilling.UnitIndex(np.array(widths, dtype=np.int64)).offset(unit) == sum(widths[:unit])


def brute_runs(words):
    """All runs by comparing words at every distance."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            size = i - start + q
            if size >= max(24, 3 * q) and not any(words[start:start + size - d] == words[start + d:start + size]
                                                  for d in range(1, q)):
                found.append((start, size, q))
            i += 1
    return sorted(found)


def looping_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        phrase = rng.choices("ab" if rng.random() < 0.5 else "abcdef", k=rng.randint(1, 12))
        words += (phrase * 9)[:rng.randint(1, 90)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(150):
        texts = [looping_words(rng) for _ in range(rng.randint(0, 4))]
        assert runs.find_runs(texts).tolist() == [[i, *r] for i, words in enumerate(texts) for r in brute_runs(words)]


def test_run_report_equals_brute_force(spark):
    rng = random.Random(6)
    texts = {i: rng.choice(" \n\t").join(looping_words(rng)) for i in range(150)}
    # Words differ by other white space, which does not part them.
    texts |= {1000: "a b " * 30, 1001: "", 1002: None, 1003: "go on " * 12 + "stop " * 24}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def report(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = brute_runs(words)
        dropped = {i for s, size, q in found for i in range(s + q, s + size)}
        top = max(found, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        return (doc_id, len(found), *(top or (None,) * 3), top and 1000 * top[1] // top[2],
                digest("".join(f"{s},{size},{q}\n" for s, size, q in found)),
                digest(" ".join(w for i, w in enumerate(words) if i not in dropped)))

    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in texts.items()], DOCS)
    assert_same_rows(runs.run_report(docs).collect(), [report(i, t) for i, t in texts.items()])


def test_runs_of_odd_documents(spark):
    found = runs.run_report(odd_documents(spark))
    assert found.count() == odd_documents(spark).count()
    assert [(r.start, r.length, r.period) for r in found.where("doc_id = 7").collect()] == [(0, 200_000, 1)] * 2
    assert runs.run_report(odd_documents(spark).limit(0)).count() == 0
    assert infilling.rearrange(odd_documents(spark).limit(0)).count() == 0
