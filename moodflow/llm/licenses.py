"""License notices and whole license texts in documents, found by conditional compression.

A block of text that repeats a license notice compresses far better when the
notice is given to the compressor as a dictionary. Around every word that tells
of licensing, or every phrase of a long license text, a block of the notice's
length is cut, across line breaks, and compressed with and without each notice.
The notices that save most are lined up with the block word by word: the
wording confirms the winner, and decides where versions of one license save
about the same.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from importlib.resources import files

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.sources.tables import read_table

# Short notices by SPDX-style name, as they are put into files and pages.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                      "and associated documentation files, to deal in the Software without restriction.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Released into the public domain under CC0 1.0.",
    "proprietary": "All rights reserved.",
}
# Names that tell one license from another: a notice is not repeated without its own.
NAMES = frozenset("mit apache lesser affero mozilla by by-sa by-nc cc0".split())
CUES = re.compile(r"licen[sc]e|^permission$|^redistribution|^domain$|^reserved$|cc0")
CUES_SQL = r"(?i)licen[sc]e|permission\W+(is|to)\b|redistribution|public\W+domain|rights\W+reserved|cc0"
# A notice found saves this share of the size of its copy ...
MIN_SAVED = 0.3
# ... and a block in which it is looked for shrinks by this share of the notice's own size.
MIN_SHRUNK = 0.3
MIN_SAME = 0.8
# Notices that save nearly as much as the best one are told apart by their wording.
RIVAL = 0.8
# Notices of more words are looked for by all their phrases, not by cues alone.
LONG = 60
PHRASE = 3
# Share of a long notice's phrases that a block has at least. With every fifth
# word changed, two phrases in five are left.
MIN_PHRASES = 0.3
WORD = re.compile(r"[\w.-]*\w")
SCHEMA = "doc_id long, license string, begin int, end int, saved double, same double, changes array<string>"


def known_notices() -> dict[str, str]:
    """``NOTICES`` and the full license texts, the latter as ``<name>-text``."""
    texts = (f for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return NOTICES | {f"{f.name.removesuffix('.txt')}-text": f.read_text("utf-8") for f in texts}


def _anchors(words: list[str], long: bool) -> Iterator[tuple[int, object]]:
    """Places by which a text and a notice are lined up: phrases, or words that tell of licensing."""
    if long:
        yield from enumerate(zip(*(words[k:] for k in range(PHRASE))))
    else:
        yield from ((i, found[0].replace("licence", "license")) for i, word in enumerate(words)
                    if (found := CUES.search(word)))


def _common_phrases(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of the phrases that occur once in each text, as far as their order agrees."""
    once = []
    for words in (a, b):
        places = defaultdict(list)
        for i, phrase in _anchors(words, True):
            places[phrase].append(i)
        once.append({phrase: at[0] for phrase, at in places.items() if len(at) == 1})
    # The longest sequence that ascends in both texts; each place knows the one before.
    ends, chain, before = [], [], {}
    for i, j in ((i, once[1][phrase]) for phrase, i in once[0].items() if phrase in once[1]):
        at = bisect_left(ends, j)
        before[i, j] = chain[at - 1] if at else None
        ends[at:at + 1], chain[at:at + 1] = [j], [(i, j)]
    step, found = chain[-1] if chain else None, []
    while step:
        found.append(step)
        step = before[step]
    return found[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of equal words in two texts, in order.

    Common phrases come first and only what is between them is compared word by
    word, so long texts take little time.
    """
    pairs, i, j = [], 0, 0
    for p, q in [*(_common_phrases(a, b) if len(a) > LONG else []), (len(a), len(b))]:
        if p > i and q > j:
            blocks = SequenceMatcher(None, a[i:p], b[j:q], autojunk=len(a) > LONG).get_matching_blocks()
            pairs += [(i + m.a + k, j + m.b + k) for m in blocks for k in range(m.size)]
        if p < len(a):
            pairs.append((p, q))
        i, j = p + 1, q + 1
    return pairs


@dataclass
class Match:
    """A notice found: where its words are, size saved, words in common, changed wording."""

    name: str
    at: list[int]
    saved: float
    same: float
    changes: list[str]


class Notice:
    """A notice's words, its anchors and a compressor primed with it."""

    def __init__(self, name: str, text: str, plain: zstandard.ZstdCompressor):
        self.name, self.words, self.plain = name, WORD.findall(text.lower()), plain
        self.long = len(self.words) > LONG
        self.names = set() if self.long else NAMES.intersection(self.words)
        self.slack = max(8, len(self.words) // 5)
        self.anchors = defaultdict(list)
        for i, anchor in _anchors(self.words, self.long):
            self.anchors[anchor].append(i)
        content = " ".join(self.words).encode()
        self.size = len(plain.compress(content))
        self.primed = zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=(
            zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)))

    def blocks(self, anchors: list[tuple[int, object]]) -> Iterator[tuple[int, int]]:
        """Where in a text with these anchors the notice may be: first word and end."""
        n, last = len(self.words), None
        hits = [(i, self.anchors[a]) for i, a in anchors if a in self.anchors]
        places = [i for i, _ in hits]
        for i, own in hits:
            # A phrase that a long notice has more than once does not tell where it begins.
            if self.long and len(own) > 1:
                continue
            for p in own:
                begin, end = max(0, i - p), i - p + n
                if self.long:
                    # Other phrases of the same copy lead to about the same block.
                    if last is not None and abs(begin - last) < self.slack:
                        continue
                    if bisect_left(places, end) - bisect_left(places, begin) < MIN_PHRASES * n:
                        continue
                    last = begin
                yield begin, end

    def shrinks(self, block: bytes, size: int) -> int:
        """Bytes that knowing the notice saves of a block that takes ``size`` bytes without it."""
        return size - len(self.primed.compress(block))

    def confirm(self, text: list[str], begin: int, end: int) -> Match | None:
        """The notice by its exact wording, in a block of a text or, with words added, just around it."""
        begin = max(0, begin - self.slack)
        words = text[begin:end + self.slack]
        if not self.names.issubset(words):
            return None
        pairs = align(self.words, words)
        same = len(pairs) / len(self.words)
        if same < MIN_SAME:
            return None
        copy = " ".join(words[pairs[0][1]:pairs[-1][1] + 1]).encode("utf-8", "replace")
        size = len(self.plain.compress(copy))
        if (saved := self.shrinks(copy, size) / size) < MIN_SAVED:
            return None
        # Words before and after the notice are not its wording.
        steps = [(-1, pairs[0][1] - 1), *pairs, (len(self.words), pairs[-1][1] + 1)]
        changes = [f"{' '.join(self.words[i + 1:k])} -> {' '.join(words[j + 1:m])}"
                   for (i, j), (k, m) in zip(steps, steps[1:]) if (k, m) != (i + 1, j + 1)]
        return Match(self.name, [begin + j for _, j in pairs], saved, same, changes)


class Scanner:
    """Finds all of the given notices in texts."""

    def __init__(self, notices: dict[str, str]):
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.notices = [Notice(name, text, self.plain) for name, text in notices.items()]

    def ranked(self, words: list[str]) -> list[tuple[int, Notice, int, int]]:
        """Bytes saved, notice, first word and end of each block that a notice shrinks, best first."""
        anchors = {long: list(_anchors(words, long)) for long in {n.long for n in self.notices}}
        sizes, found = {}, []
        for notice in self.notices:
            for begin, end in set(notice.blocks(anchors[notice.long])):
                block = " ".join(words[begin:end]).encode("utf-8", "replace")
                if (begin, end) not in sizes:
                    sizes[begin, end] = len(self.plain.compress(block))
                saved = notice.shrinks(block, sizes[begin, end])
                if saved >= MIN_SHRUNK * notice.size:
                    found.append((saved, notice, begin, end))
        return sorted(found, key=lambda f: (-f[0], f[1].name, f[2]))

    def find(self, text: str) -> list[tuple[int, int, Match]]:
        """Begin, end and match of each notice in a text, in order."""
        spans = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        left, taken, kept = deque(self.ranked(words)), set(), []
        waiting: list[tuple[int, Match]] = []
        while left or waiting:
            # All that save nearly as much as the best one left are confirmed before one is chosen.
            best = max(waiting[0][0] if waiting else 0, left[0][0] if left else 0)
            while left and left[0][0] >= RIVAL * best:
                saved, notice, begin, end = left.popleft()
                if notice.long and 2 * len(taken.intersection(range(begin, end))) > end - begin:
                    continue
                if match := notice.confirm(words, begin, end):
                    waiting.append((saved, match))
            if not waiting:
                continue
            # Missing words weigh against a notice, as they tell versions of a license apart.
            waiting.sort(key=lambda w: (-round(len(w[1].at) * w[1].same ** 8), -w[1].saved, w[1].name, w[1].at))
            _, match = waiting.pop(0)
            if 2 * len(taken.intersection(match.at)) <= len(match.at):
                taken.update(match.at)
                kept.append((spans[match.at[0]][0], spans[match.at[-1]][1], match))
        return sorted(kept, key=lambda k: k[:2])


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """One row (``SCHEMA``) for each notice in each text of ``doc_id, text``.

    ``begin`` and ``end`` delimit the notice in the text, ``saved`` is the share
    of its compressed size that knowing the notice saves, ``same`` the share of
    the notice's words found in order, and ``changes`` lists other wording. Null
    and empty texts have no notices. Without ``notices`` those of
    ``known_notices`` are looked for.
    """
    notices = known_notices() if notices is None else notices

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(notices)
        for frame in frames:
            rows = [(doc_id, match.name, begin, end, match.saved, match.same, match.changes)
                    for doc_id, text in zip(frame["doc_id"], frame["text"]) for begin, end, match in scanner.find(text)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").where(F.col("text").rlike(CUES_SQL)).mapInPandas(scan, SCHEMA)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in every document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
