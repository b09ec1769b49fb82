"""The corpus operators against brute force, round trips and held-out documents.

All texts, labels and pages here are made up for the tests.
"""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from moodflow.llm import decontaminate, embeddings, language, licenses, maintext, mixing, quality
from moodflow.llm import simhash, toxicity, webarchive
from tests.conftest import assert_same_rows

DOCS = "doc_id long, text string, lang string, source string, score double"


def corpus(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")


def odd_documents(spark):
    """Nulls, repeated rows, an empty and a long text, and a column named like a result."""
    return spark.createDataFrame([(1, None, None, None, 1.0), (2, "", "en", "a", 1.0), (3, "12 !?", "en", "a", None),
                                  (4, "the same words again here", "en", "b", 1.0),
                                  (4, "the same words again here", "en", "b", 1.0),
                                  (5, "word " * 200_000, "en", "b", 1.0)], DOCS)


def test_language_of_held_out_documents(spark, small):
    found = language.document_languages(spark, small).where("held_out").join(
        spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg(F.expr("int(lang = lang_pred)")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and right[1] >= 0 and right[2] <= 1


def test_mixed_document_goes_to_its_main_language(spark):
    rows = [("en", "the house and the garden with the children"), ("de", "das Haus und der Garten mit den Kindern")]
    model = language.train(spark.createDataFrame(rows * 5, "lang string, text string"))
    texts = [rows[0][1] * 3 + " " + rows[1][1], rows[1][1] * 3 + " " + rows[0][1], None, "", "123"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = frame.select("i", language.identifier(spark, model)("text").alias("p")).orderBy("i").collect()
    assert [r.p.lang for r in found] == ["en", "de", "und", "und", "und"]
    assert 0.5 < found[0].p.score < 1 and found[2].p.score == 0


def test_toxic_words_are_learned(spark):
    rng = random.Random(1)
    words = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "an", "el", "or")]
    docs, labels = [], []
    for i in range(1200):
        text, toxic = rng.choices(words, k=60), i % 4 == 0
        if toxic:
            text[rng.randrange(60)] = text[rng.randrange(60)] = rng.choice(["vilewort", "badwort"])
        docs.append((i, " ".join(text), "en", "a", None))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(docs, DOCS)
    score = toxicity.scorer(spark, docs, spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id % 5 > 0"))
    wrong = (docs.where("doc_id % 5 = 0").select("doc_id", score("text").alias("p"))
                 .where("int(p >= 0.5) != int(doc_id % 4 = 0)").count())
    assert wrong <= 5


def test_simhash_equals_brute_force(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").unionByName(
        odd_documents(spark).selectExpr("doc_id + 1000000 AS doc_id", "text").distinct())
    rows = {r.doc_id: r.text for r in docs.collect()}

    def fingerprint(text):
        words = bytes(text or "", "utf-8").lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    rows = {k: v for k, v in rows.items() if len(v or "") < 20_000}
    prints = {k: fingerprint(v) for k, v in rows.items()}
    group = {k: k for k in rows}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(rows)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and root(a) != root(b):
                group[max(root(a), root(b))] = min(root(a), root(b))
    found = simhash.near_duplicates(spark, docs.where(F.coalesce(F.length("text"), F.lit(0)) < 20_000))
    assert_same_rows(found.selectExpr("doc_id", "fp", "component_id").collect(),
                     [(k, int(np.uint64(prints[k]).view(np.int64)), root(k)) for k in ids])


def test_near_fingerprints_link_at_any_bits(spark):
    rng = random.Random(3)
    base = rng.getrandbits(64)
    near = [base ^ sum(1 << b for b in rng.sample(range(64), 4)) for _ in range(40)]
    far = base ^ 0xFFFFFFFF
    prints = spark.createDataFrame([(int(np.uint64(x).view(np.int64)),) for x in {base, far, *near}], "fp long")
    sizes = [r[1] for r in simhash.link_fingerprints(spark, prints).groupBy("root").count().collect()]
    assert sorted(sizes) == [1, len({base, *near})]


def test_reparameterised_items_are_found(spark):
    item = "a train leaves Paris at 9 km from the station and then Paris waits while 9 people buy their tickets slowly"
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    other = item.replace("Paris", "Rome").replace("9", "14")
    texts = [f"before it. {item} after", f"so {other}!", other.replace("then Rome", "then Oslo"),
             "nothing of the kind is written in this ordinary text about trains", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontaminate.find_items(docs, benchmark).select("doc_id", "item_id", "exact").collect()
    assert_same_rows(found, [(0, 1, True), (1, 1, False)])
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4, 5}


def test_benchmark_items_in_text_of_one_case(spark):
    item = "Anna buys 12 apples in Lisbon and gives 5 of them to her brother Paul before they walk home"
    texts = [item.upper(), "say " + item.lower(), item.upper().replace("APPLES", "PEARS").replace("WALK", "RUN")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted(tuple(r) for r in found.select("doc_id", "item_id", "exact").collect()) == [(0, 7, True), (1, 7, True)]


def test_items_with_values_of_other_lengths(spark):
    item = "a train travels at 60 miles an hour for 3 hours, how far does it go from Paris before it stops"
    texts = [item.replace("60", "62.5"), item.replace("60", "1,200").replace("Paris", "New York City"), item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert_same_rows(found.collect(), [(0, 7, 1.0, False), (1, 7, 1.0, False), (2, 7, 1.0, True)])


def test_short_questions_with_other_numbers(spark):
    items = ["Anna has 5 apples and buys 3 more. How many does she have now?", "Tom reads 12 pages in 30 minutes on the train.",
             "What is 345 + 678 - 12?"]
    texts = ["Ben has 17 apples and buys 44 more. How many does she have now?", "Eva reads 7 pages in 25 minutes on the train.",
             "Tom has 2 cats and reads books on the train.", "In 2005 she bought apples and 3 pears.", "What is 1 + 2 - 3?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert_same_rows(found.select("doc_id", "item_id", "exact").collect(), [(0, 0, False), (1, 1, False)])


def test_short_items_are_found_with_their_own_values_only(spark):
    items = [(1, "What is 345 + 678 - 12?"), (2, "What is the capital of France?"), (3, "Define osmotic pressure.")]
    texts = ["Now: what is 345 + 678 - 12? Say it.", "Lima is the capital of Peru.", "What is the capital of France? Paris.",
             "Please define osmotic pressure in a word", "What is 346 + 678 - 12?", "They define pressure."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert_same_rows(found.collect(), [(0, 1, 1.0, True), (2, 2, 1.0, True), (3, 3, 1.0, True)])


def test_mixing_keeps_weights_and_every_document(spark):
    docs = spark.createDataFrame([(i, "a b c d", "en", "big" if i < 800 else "small", None) for i in range(900)], DOCS)
    order = mixing.mix(spark, docs, max_repeats=2.0)
    read = {r.source: (r.n, r.different) for r in order.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("different")).collect()}
    assert read["big"] == (800, 800)
    assert read["small"][1] == 100 and 199 <= read["small"][0] <= 201
    # Both halves of the order hold the same mixture.
    early = {r[0]: r[1] for r in order.where("position < 0.5").groupBy("source").count().collect()}
    assert abs(early["big"] - 400) <= 1 and abs(early["small"] - 100) <= 1
    assert mixing.mix(spark, docs, budget=400).agg(F.sum("tokens")).first()[0] <= 408


def test_mixing_reads_the_last_words_of_a_large_source(spark):
    docs = spark.range(3030).selectExpr("id AS doc_id", "if(id < 30, repeat('a ', 100000), 'a') AS text", "'big' AS source")
    assert mixing.mix(spark, docs).select("doc_id").distinct().count() == 3030


def test_exponent_meets_an_entropy(spark):
    sources = spark.createDataFrame([("a", 1000), ("b", 100), ("c", 10)], "source string, tokens long")
    x = mixing.find_exponent(sources, min_entropy=1.0)
    weights = np.array([1000, 100, 10]) ** x
    weights /= weights.sum()
    assert abs(-(weights * np.log(weights)).sum() - 1.0) < 1e-4


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CHUNK", 16)   # groups of several blocks
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 48))
    x = np.repeat(centres, 30, axis=0) + rng.normal(size=(600, 48)) * 0.12
    labels = rng.integers(0, 2, 600)
    rows = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(x, labels))]
    odd = [(900, None, 1), (901, [0.0] * 48, 1), (902, [float("nan")] * 48, 1), (903, x[0].tolist(), None),
           (904, [], 1), (905, [1e-200] * 48, 1), (906, [1.0] * 48, 1), (907, [1.0, 1.0], 1)]
    frame = spark.createDataFrame(rows + odd, "id long, vector array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(600, dtype=bool)
    found = {r.id: r for r in embeddings.near_duplicates(spark, frame).collect()}
    assert len(found) == 608
    total = sum(found[i].n_links for i in range(600))
    assert total >= 0.99 * linked.sum() and all(found[i].n_links <= linked[i].sum() for i in range(600))
    assert found[905].n_links == found[906].n_links == 1 and found[906].component_id == 905
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (900, 901, 902, 903, 904, 907))


ARC_V1 = (b"filedesc://a.arc 0.0.0.0 20010101000000 text/plain 69\n1 0 org\n"
          b"URL IP-address Archive-date Content-type Archive-length\n     \n")
ARC_V2_FIELDS = (b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
                 b"Archive-length\n")


def test_arc_versions_become_warc(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    block = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n<p>\xe9 WARC/1.1\r\n\r\n</p>"
    v1 = ARC_V1 + b"http://a.example/x y 1.2.3.4 20010203 text/html %d\n%s\n" % (len(block), block)
    body = b"2 0 org\n" + ARC_V2_FIELDS
    v2 = (b"filedesc://b.arc 0.0.0.0 20020101000000 text/plain 200 - - 0 b.arc %d\n%s" % (len(body), body)
          + b"http://b.example/ 1.2.3.4 20020203040506 text/html 200 - - 9 b.arc %d\n%s\n" % (len(block), block)
          + b"dns:b.example 1.2.3.4 20020203040506 text/dns 200 - - 9 b.arc 4\nA\r\n1\n")
    for name, data in (("a.arc", v1), ("b.arc", v2)):
        with open(f"{folder}/{name}", "wb") as file:
            file.write(data)
    webarchive.convert_arc(spark, f"{folder}/*.arc", f"{folder}/warc")
    rows = {(r.record_type, r.url): r for r in webarchive.read_warc(spark, f"{folder}/warc").collect()}
    first, again = rows["response", "http://a.example/x y"], rows["revisit", "http://b.example/"]
    assert bytes(first.payload) == block.partition(b"\r\n\r\n")[2] and first.date == "2001-02-03T00:00:00Z"
    assert again.refers_to == first.record_id and again.payload_digest == first.payload_digest
    assert again.payload_bytes == first.payload_bytes and again.date == "2002-02-03T04:05:06Z"
    assert bytes(rows["resource", "dns:b.example"].payload) == b"A\r\n1"
    assert sum(kind == "warcinfo" for kind, _ in rows) >= 1


def test_damaged_arc_is_refused():
    with pytest.raises(ValueError, match="cut short"):
        list(webarchive.parse_arc(ARC_V1 + b"http://a/ 1.2.3.4 20010203 text/html 99\nabc\n"))


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>Only this.", "Only this."),
    ("<nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>A &amp; <b>b</b>\n c<br>d<p>Of.</article>"
     "<aside>More</aside><footer>&copy; me</footer>", "Title\nA & b c d\nOf."),
    ("<article><p>Text.</p><div class='comments'><p>First!</p></div></article>", "Text."),
    ("<div class=cookie-notice>We use cookies</div><div><p>Kept</p><script>if(a<b){'</p>'}</script></div>", "Kept"),
    ("<header>Site</header><main><header><h2>Head</h2></header>Body<form><p>Search</p></form></main>", "Head\nBody"),
    ("<div><a href=1>one</a></div><div>short</div><p>" + "It is the end of the day and all is well in the town. " * 3
     + "</p>", "short\n" + ("It is the end of the day and all is well in the town. " * 3).strip()),
])
def test_main_text(html, text):
    assert maintext.main_text(html) == text


def test_license_wording(spark):
    texts = ["x\nThis work is licensed under the GNU General Public License, version 3.\ny",
             "this work is licensed under the GNU General Public License, version 2", "He got a driving licence.", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert set(found) == {0, 1} and found[0].license == "GPL-3.0" and found[1].license == "GPL-2.0"
    assert found[0].changes == [] and texts[0][found[0].begin:found[0].end].startswith("This work")


def test_licenses_in_running_text():
    words = "the tool reads tables and writes them again as often as anyone asks for it " * 6
    full = licenses.known_notices()
    texts = {
        f"{words}and it is released under the MIT License. {words}": ["MIT"],
        "Use it under the MIT License, released or not.\nLicensed under the Apache\n# License, Version 2.0. All rights\n"
        "# reserved.": ["MIT", "Apache-2.0", "proprietary"],
        "Choose: released under the MIT License; or licensed under the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
        "# " + full["MIT-text"].replace("\n", "\n# ") + words: ["MIT-text"],
        words + full["BSD-3-Clause-text"] + words + full["GPL-3.0-text"]: ["BSD-3-Clause-text", "GPL-3.0-text"],
        full["BSD-2-Clause-text"].replace("COPYRIGHT HOLDER", "AUTHOR"): ["BSD-2-Clause-text"],
        "The film was released under the new license for cinemas.": [],
    }
    scanner = licenses.Scanner(full)
    for text, names in texts.items():
        assert [match.name for _, _, match in scanner.find(text)] == names
    begin, end, _ = scanner.find(next(iter(texts)))[0]
    assert next(iter(texts))[begin:end] == "released under the MIT License"


def test_quality_of_held_out_documents(spark, small):
    docs, labels = corpus(spark, small)
    score = quality.scorer(spark, docs, labels.where(~language.held_out(5, 0)))
    found = (docs.join(labels.where(language.held_out(5, 0)), "doc_id")
                 .select("quality", score("text", "source", "lang").alias("p")).toPandas())
    good, bad = found[found.quality == 1].p.to_numpy(), found[found.quality == 0].p.to_numpy()
    assert (good[:, None] > bad).mean() > 0.8


def test_odd_and_empty_documents(spark):
    labels = spark.createDataFrame([(2, 1, 0), (4, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for docs, n in ((odd_documents(spark), 6), (odd_documents(spark).limit(0), 0)):
        score, good = toxicity.scorer(spark, docs, labels), quality.scorer(spark, docs, labels)
        scores = docs.select(score("text").alias("t"), good("text", "source", "lang").alias("q"))
        assert scores.where("t BETWEEN 0 AND 1 AND q BETWEEN 0 AND 1").count() == n
        assert language.keep_identified(spark, docs).columns == docs.columns
        assert toxicity.drop_toxic(spark, docs, labels).columns == docs.columns
        kept = simhash.keep_one_of_each(spark, docs)
        assert kept.columns == docs.columns and kept.count() == (5 if n else 0)
        assert decontaminate.drop_contaminated(docs, benchmark).count() == n
        assert mixing.mix(spark, docs, max_repeats=1.0).count() == n
        assert licenses.find_licenses(docs).count() == 0
