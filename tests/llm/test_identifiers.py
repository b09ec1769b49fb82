"""Personal identifiers against a plain search, and those that only their context gives away.

All names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from moodflow.llm import identifiers
from tests.conftest import assert_same_rows

DOCS = "doc_id long, text string, kind string, start int"
FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d // 10 + d % 10 for d in double)) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": all(int(p[-400:]) <= 255 for p in text.split(".")) if kind == "ip" else None,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain_row(doc_id, text):
    """The expected counts and digest of one document."""
    spans = [(m.start(), i, kind, m.end()) for i, (kind, pattern) in enumerate(FORMATS.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
    return (doc_id, *[sum(s[2] == kind for s in spans) for kind in FORMATS], hashlib.sha256(listed.encode()).hexdigest())


def odd_texts():
    rng = random.Random(2)
    pieces = ["a@b.c_d@e.f", "x@y", "@", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.02.3.255", "4111 1111 1111 1111", "4111-1111",
              "+1 ( 212 ) 555-0100", "+1 (212) 555-0100.", "+49 30 1234567", "tel:+4930123456", "\n", "é😀", "call", ".", "-", " ",
              "  ", "7", "(", "\t", "+", "00000000000000", "mail me.", " ", "9" * 30]
    mixed = ["".join(rng.choices(pieces + [" "] * 9, k=rng.randint(1, 14))) for _ in range(1500)]
    return [None, "", "no digit", "1 " * 60_000, "1.2.3.4 " * 20_000, "a@b" + ".c" * 50_000, *mixed]


def test_known_formats_equal_a_plain_search(spark, small, tmp_path):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    rows += [(10_000 + i, t) for i, t in enumerate(odd_texts())]
    rows += [(None, "1.2.3.4"), (None, "1.2.3.4"), (7, "1.2.3.4"), (7, None)]
    # Hold nothing, which a plain search takes very long to find out.
    endless = [(20_000, "a" * 300_000), (20_001, "9" * 200_000)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows + endless], DOCS)
    docs.repartition(8).write.parquet(f"{tmp_path}/documents.parquet")
    found = identifiers.document_identifiers(spark, str(tmp_path))
    assert_same_rows(found.drop("spans").collect(), [plain_row(*r) for r in rows] + [plain_row(i, "") for i, _ in endless])


def test_context_gives_unknown_identifiers_away(spark):
    texts = [f"so call me at +1 (212) 555-01{i:02} or write, room {i} is free" for i in range(20)]
    texts += ["so call me at (646) 555-0177 or write", "please Call  me at 555-0188, thanks", "room 77 is free",
              "born in 1999 or so", None, "", "call me at noon"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] * 2, DOCS)
    found = {(r.doc_id, texts[r.doc_id][s.start:s.end], s.kind) for r in identifiers.find_identifiers(docs).collect()
             for s in r.spans if not s.known}
    assert found == {(20, "(646) 555-0177", "phone"), (21, "555-0188", "phone")}


def test_trust_spreads_through_shared_identifiers(spark):
    seeds = [("phone", f"+1 212 555 01{i:02}", ["call me _"]) for i in range(20)]
    # "desk line _" holds nothing known, but numbers that also follow "call me".
    shared = [("other", f"555-02{i:02}", ["call me _", "desk line _"]) for i in range(5)]
    alone = [("other", "555-0300", ["desk line _"]), *[("other", str(i), ["in year _"]) for i in range(9)]]
    places = spark.createDataFrame(seeds + shared + alone, "kind string, text string, patterns array<string>")
    one = identifiers.trusted_patterns(places, rounds=1, min_trust=0.6)
    assert {(r.pattern, r.kind) for r in one.collect()} == {("call me _", "phone")}
    trust = {r.pattern: r.trust for r in identifiers.trusted_patterns(places, min_trust=0.5).collect()}
    assert set(trust) == {"call me _", "desk line _"} and trust["call me _"] > 20 / 26


def test_no_documents(spark):
    assert identifiers.find_identifiers(spark.createDataFrame([], DOCS)).count() == 0
