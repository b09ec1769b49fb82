"""The toxicity model against a plain version that counts with dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from moodflow.llm import toxicity
from moodflow.llm.words import Words


def _discounted(counts: Counter):
    """What modified Kneser-Ney leaves of each count, singles losing all."""
    sizes = Counter(counts.values())
    two = more = 0.75
    if all(sizes[i] for i in (1, 2, 3, 4)):
        y = sizes[1] / (sizes[1] + 2 * sizes[2])
        two = min(2, max(0.1, 2 - 3 * y * sizes[3] / sizes[2]))
        more = min(3, max(0.1, 3 - 4 * y * sizes[4] / sizes[3]))
    return Counter({k: 0 if n == 1 else 2 - two if n == 2 else n - more for k, n in counts.items()})


def _plain_gains(rows: list[tuple[str, int]]) -> tuple[dict, dict]:
    """Log-likelihood differences of words and of pairs with evidence."""
    pairs = [Counter(), Counter()]
    for text, toxic in rows:
        words = text.split()
        pairs[toxic].update(set(zip([None, *words], words)))
    every = set(pairs[0]) | set(pairs[1])
    contexts = Counter(w for _, w in every)
    own = [Counter(w for _, w in side) for side in pairs]
    left = [_discounted(c) for c in own]
    backoff = max(1 - sum(a.values()) / sum(b.values()) for a, b in zip(left, own))
    likely = [{w: (1 - backoff) * a[w] / sum(a.values()) / (n / len(every)) + backoff for w, n in contexts.items()}
              for a in left]
    kept, gains = [_discounted(c) for c in pairs], {}
    seen = [Counter(), Counter()]
    saved = [Counter(), Counter()]
    for side in (0, 1):
        for (v, w), n in pairs[side].items():
            seen[side][v] += n
            saved[side][v] += kept[side][v, w]
    for v, w in every:
        if kept[0][v, w] or kept[1][v, w]:
            shared = (pairs[0][v, w] + pairs[1][v, w]) / (seen[0][v] + seen[1][v])
            p = [kept[s][v, w] / max(1, seen[s][v]) / shared + (1 - saved[s][v] / max(1, seen[s][v])) * likely[s][w]
                 for s in (0, 1)]
            gains[v, w] = math.log(p[1] / p[0])
    return {w: math.log(likely[1][w] / likely[0][w]) for w in contexts}, gains


def _key(before: str | None, word: str) -> int:
    return int(toxicity._pair_keys(Words([f"{before or ''} {word}"]))[-1])


def test_gains_equal_a_plain_model(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnop"
    rows = []
    for i in range(60):
        toxic = int(i % 3 == 0)
        words = [rng.choice(letters[:6 + 10 * rng.randint(0, 1)]) for _ in range(rng.randint(1, 25))]
        rows.append((" ".join(words + ["zz"] * toxic), toxic))
    words, pairs = _plain_gains(rows)
    docs = spark.createDataFrame([*rows, (None, 0), ("", 1), ("12 ?", 1)], "text string, toxic int")
    counts = (docs.mapInPandas(toxicity._count_pairs, "pair long, ordinary long, toxic long")
              .groupBy("pair").sum("ordinary", "toxic").toDF("pair", "ordinary", "toxic"))
    by_word = toxicity.word_gains(counts)
    found = {r.word: r.gain for r in by_word.collect()}
    assert found == pytest.approx({_key(None, w) & 0xFFFFFFFF: gain for w, gain in words.items()})
    found = {r.pair: r.gain for r in toxicity.pair_gains(counts, by_word).collect()}
    assert found == pytest.approx({_key(v, w): gain for (v, w), gain in pairs.items()})
    assert words["zz"] > 0 and len(pairs) > 50


def test_the_worst_passage_counts():
    keys = np.sort(toxicity._pair_keys(Words(["bad"])) & 0xFFFFFFFF)
    model = toxicity.ToxicityModel(keys, np.full(1, 5.0), np.zeros(0, np.int64), np.zeros(0))
    long = "good " * 400
    scores = toxicity._worst_passages([None, "", long, long + "bad " * 40 + long, "bad"], model, (1.0, 3.0))
    assert scores[:3].max() == 0 and scores[3, 0] > 1.5 and scores[4].tolist() == [4.0, 2.0]
