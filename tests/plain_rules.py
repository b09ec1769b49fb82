"""Plain-Python statements of the text and scoring rules, for brute-force checks.

These follow the rules as written (one regex pass with the ``regex``
module's Unicode classes), independently of the Spark expressions.
"""

from __future__ import annotations

import json

import regex

TAG = regex.compile(r"#[\p{L}\p{N}_]+")
NOISE = regex.compile(r"@[A-Za-z0-9]+|[^A-Za-z0-9]|[\p{L}\p{N}_]+://[^\x09-\x0d\x1c-\x1f\x85\p{Z}]+")
WORD = regex.compile(r"[A-Za-z0-9]+")


def tags(text: str) -> list[str]:
    return TAG.findall(text)


def words(text: str) -> list[str]:
    return WORD.findall(NOISE.sub(" ", text))


def score(ws: list[str], polarity: dict, intens: dict, negators: set) -> tuple[int, int]:
    lw = [w.lower() for w in ws]
    total, hits = 0, 0
    for i, w in enumerate(lw):
        if w not in polarity:
            continue
        hits += 1
        prev = lw[i - 1] if i >= 1 else None
        p = intens.get(prev, 100) if prev is not None else 100
        b_i = i - 2 if (prev is not None and prev in intens) else i - 1
        b = lw[b_i] if b_i >= 0 else None
        v = max(-10000, min(10000, polarity[w] * p))
        total += v * (-1 if b in negators else 2)
    return hits, total


def label(total: int) -> str:
    return "positive" if total > 0 else ("neutral" if total == 0 else "negative")


def classify_line(value):
    """(status, reason) of one archived line under the reading rules."""
    if value is None or value == "":
        return "dropped", None
    try:
        doc, _ = json.JSONDecoder().raw_decode(value.lstrip(" \t\r\n"))
    except ValueError:
        return "rejected", "malformed"
    if not isinstance(doc, dict):
        return "rejected", "not_object"
    if "text" not in doc:
        return "skipped", None
    if not isinstance(doc["text"], str):
        return "rejected", "text_not_string"
    return "post", None
