"""How compression and wording share the work of finding license notices."""

from __future__ import annotations

import random

from moodflow.llm import licenses


def test_scattered_words_are_no_notice():
    """All words of a notice in order, but nothing that a compressor could reuse as a whole."""
    scanner = licenses.Scanner(licenses.known_notices())
    scattered = "Released one two under three four the five six MIT seven eight License."
    assert len(licenses.align("released under the mit license".split(), scattered.lower().rstrip(".").split())) == 5
    assert scanner.find(scattered) == []


def test_the_notice_that_saves_most_ranks_first():
    scanner = licenses.Scanner(licenses.NOTICES)
    for name, text in licenses.NOTICES.items():
        ranked = scanner.ranked([w.lower() for w in licenses.WORD.findall(f"Some words before. {text} And after.")])
        best = [notice.name for saved, notice, _, _ in ranked if saved == ranked[0][0]]
        assert name in best
        assert [m.name for _, _, m in scanner.find(text)] == [name]


def test_long_texts_with_changed_words():
    full, rng = licenses.known_notices(), random.Random(3)
    scanner = licenses.Scanner(full)
    for name in ("GPL-2.0-text", "GPL-3.0-text", "LGPL-2.1-text"):
        words = [w if rng.random() > 0.03 else "other" for w in full[name].split()]
        found = scanner.find(" ".join(words))
        assert [m.name for _, _, m in found] == [name]
        assert 0.9 < found[0][2].same < 1 and any(c.endswith("-> other") for c in found[0][2].changes)


def test_aligned_words_are_equal_and_in_order():
    rng = random.Random(4)
    a = [str(rng.randrange(80)) for _ in range(400)]
    b = [w for w in a if rng.random() > 0.1]
    pairs = licenses.align(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and len(pairs) > 0.95 * len(b)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert licenses.align([], a) == licenses.align(a, []) == []
