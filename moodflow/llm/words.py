"""Batches of texts as numpy arrays of code points and words.

Both language models of this package read texts through ``Words``: letters
are lower-cased, everything else separates words, and all work on a batch is
done on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Texts are handled in groups of about this many characters, so a batch of
# long texts needs no more memory than a batch of short ones.
GROUP_CHARS = 1_000_000


@lru_cache(maxsize=1)
def _fold_table() -> np.ndarray:
    """For every code point, its lower-case letter; 0 if it is no letter."""
    fold = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            fold[code] = ord(low) if len(low) == 1 else code
    return fold


class Words:
    """The words of several texts.

    ``codes`` holds the folded code points of all texts, ``starts`` and
    ``ends`` delimit words in it, and ``doc`` is each word's text number.
    Null texts count as empty.
    """

    def __init__(self, texts: list[str | None]):
        texts = [t or "" for t in texts]
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.n_docs = len(texts)
        self.codes = _fold_table()[points]
        letter = np.concatenate(([False], self.codes > 0, [False]))
        edges = np.flatnonzero(letter[1:] != letter[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        offsets = np.cumsum([len(t) + 1 for t in texts])
        self.doc = np.searchsorted(offsets, self.starts, side="right")

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.ends - self.starts
        if not len(lengths):
            return np.zeros(0, dtype=np.int64)
        letters = self.codes[self.codes > 0].astype(np.uint64)
        first = np.cumsum(lengths) - lengths
        place = np.arange(len(letters)) - np.repeat(first, lengths)
        base = np.full(int(lengths.max()), 0x9E3779B97F4A7C15, dtype=np.uint64)
        powers = np.cumprod(base)
        h = np.add.reduceat(letters * powers[place], first)
        h ^= h >> np.uint64(29)
        return (h * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def groups(texts: list[str | None]) -> Iterator[slice]:
    """Slices of ``texts`` holding about ``GROUP_CHARS`` characters each."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= GROUP_CHARS:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
