"""Text cleaning, hashtags and the lexicon scorer: hand-worked cases and brute force."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodflow.functions.scoring import Lexicon, resolve_lexicon, score
from moodflow.functions.text import NOISE_PATTERN, clean_text, hashtags, words
from moodflow.plans import archive_jobs
from tests import plain_rules as ref

TEXT_CASES = [
    ("RT @amy: Good day! #Sun https://t.co/x1", ["#Sun"], "RT Good day Sun"),
    ("@big_fan hi", [], "fan hi"),
    ("it isn't good", [], "it isn t good"),
    ("#a #a #A", ["#a", "#a", "#A"], "a a A"),
    ("#café #東京", ["#café", "#東京"], "caf"),
    ("#big_data", ["#big_data"], "big data"),
    ("see http://x.io/p#top now", ["#top"], "see now"),
    ("a#b ##c # d", ["#b", "#c"], "a b c d"),
    ("me@example.com", [], "me com"),
    ("A &amp; B &#39;", ["#39"], "A amp B 39"),
    ("caféhttp://x.io ok", [], "ok"),
    ("http://x.io\u00a0next", [], "next"),
    ("a\tb\nc", [], "a b c"),
    ("#e\u0301x", ["#e"], "e x"),
    ("#x²", ["#x²"], "x"),
    ("http:// x", [], "http x"),
    ("www.x.io 3.14", [], "www x io 3 14"),
    (":) 😀", [], ""),
    ("", [], ""),
    ("é_b://x y", [], "y"),
    ("@ab://x", [], "x"),
]


def _text_frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, text string")


def test_hand_worked_text_cases(spark):
    df = _text_frame(spark, [c[0] for c in TEXT_CASES])
    out = df.select("line_id", hashtags(F.col("text")).alias("tags"),
                    clean_text(words(F.col("text"))).alias("clean")).orderBy("line_id").collect()
    for row, (text, tags, clean) in zip(out, TEXT_CASES):
        assert (row.tags, row.clean) == (tags, clean), text
        assert ref.tags(text) == tags and " ".join(ref.words(text)) == clean, text


# Random texts mixing the characters the rules care about.
_ALPHABET = list("aZ09_#@:/. \t\n\u00a0\u0085\u2028é東²\u0301;&'") + ["http://", "://", "😀"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(_ALPHABET), max_size=25).map("".join),
                min_size=1, max_size=20))
def test_fast_cleaning_pass_matches_the_rule(spark, texts):
    df = _text_frame(spark, texts)
    rows = (df.select("line_id", words(F.col("text")).alias("w"), hashtags(F.col("text")).alias("t"),
                      F.regexp_extract_all(F.regexp_replace("text", NOISE_PATTERN, " "),
                                           F.lit("[A-Za-z0-9]+"), 0).alias("slow"))
              .orderBy("line_id").collect())
    for r, text in zip(rows, texts):
        assert r.w == ref.words(text) == r.slow, repr(text)
        assert r.t == ref.tags(text), repr(text)


def test_cleaning_is_idempotent(spark, small):
    tc = archive_jobs.text_cleaning(spark, small)
    again = tc.select("clean_text", clean_text(words(F.col("clean_text"))).alias("c2"))
    assert again.where("clean_text <> c2").count() == 0


SCORING_CASES = [
    ("Good service!", 0.6, "positive"),
    ("very good, very happy", 0.845, "positive"),
    ("not bad at all", 0.3, "positive"),
    ("great great app", 0.8, "positive"),
    ("bad update", -0.6, "negative"),
    ("not very good", -0.39, "negative"),
    ("really awful day", -1.0, "negative"),
    ("good idea but terrible app", -0.2, "negative"),
    ("good and bad", 0.0, "neutral"),
    ("just a café visit", 0.0, "neutral"),
    ("it isn't good", 0.6, "positive"),
    ("!!!", 0.0, "neutral"),
]


@pytest.fixture(scope="module")
def test_lexicon():
    return Lexicon({"good": 60, "great": 80, "happy": 70, "bad": -60, "awful": -90, "terrible": -100},
                   {"very": 130, "really": 120}, ["never", "no", "not"])


def test_hand_worked_scores(spark, test_lexicon):
    df = _text_frame(spark, [c[0] for c in SCORING_CASES]).withColumn("words", words(F.col("text")))
    out = score(df, test_lexicon).orderBy("line_id").collect()
    for row, (text, polarity, label) in zip(out, SCORING_CASES):
        assert (round(row.polarity, 6), row.sentiment) == (polarity, label), text


def test_join_strategy_matches_inline(spark, small):
    lex_df = spark.read.parquet(f"{small}/lexicon.parquet")
    inline = Lexicon.load(lex_df)
    joined = Lexicon.load(lex_df, max_inline=0)
    assert inline.inline and not joined.inline
    posts = archive_jobs.parsed_posts(spark, small).withColumn("words", words(F.col("text")))
    a = score(posts, inline).select("line_id", "hits", "polarity", "sentiment")
    b = score(posts, joined).select("line_id", "hits", "polarity", "sentiment")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lexicon_with_many_terms_of_every_kind(spark):
    rows = [(i, f"{kind[0]}{i}", kind, weight) for kind, weight in
            (("polarity", 50), ("intensifier", 200), ("negator", None)) for i in range(7000)]
    rows.append((7000, "\u0130stanbul's \"best\"", "polarity", 10))
    entries = spark.createDataFrame(rows, "lexicon_id long, term string, kind string, weight int")
    texts = ["p6999", "i6999 p0", "n6999 i1 p1", "n0 p5 p5", "other i5", ""]
    df = _text_frame(spark, texts).withColumn("words", words(F.col("text")))
    for lex in (Lexicon.load(entries), Lexicon.load(entries, max_inline=100)):
        got = score(df, lex).orderBy("line_id").select("hits", "score_sum").collect()
        assert [tuple(r) for r in got] == [(1, 10000), (1, 20000), (1, -10000), (2, 5000 * -1 + 10000), (0, 0), (0, 0)]


def test_lexicon_resolution_rules(spark):
    rows = [(1, " Good", "polarity", 50), (2, "good ", "polarity", 60), (3, "BAD", "polarity", -60),
            (4, "bad", "polarity", None), (5, "Not", "negator", None), (6, "very", "intensifier", 130),
            (7, "meh", "negator", None), (8, "meh", "polarity", 5)]
    df = spark.createDataFrame(rows, "lexicon_id long, term string, kind string, weight int")
    got = {r.term: (r.kind, r.weight, r.lexicon_id) for r in resolve_lexicon(df).collect()}
    assert got == {"good": ("polarity", 60, 2), "not": ("negator", None, 5),
                   "very": ("intensifier", 130, 6), "meh": ("polarity", 5, 8)}


def test_scores_match_brute_force_on_archive(spark, small):
    lex = Lexicon.load(spark.read.parquet(f"{small}/lexicon.parquet"))
    enriched = archive_jobs.post_enrichment(spark, small).collect()
    texts = {r.line_id: r.text for r in archive_jobs.parsed_posts(spark, small).collect()}
    polarity_rows = {r.line_id: r for r in archive_jobs.polarity_scores(spark, small).collect()}
    assert len(enriched) == len(texts) > 0
    for r in enriched:
        text = texts[r.line_id]
        assert r.tags == ref.tags(text)
        assert r.words == ref.words(text)
        hits, total = ref.score(r.words, lex.polarity, lex.intensifiers, set(lex.negators))
        expect = total / (20000 * hits) if hits else 0.0
        assert abs(r.polarity - expect) < 1e-12 and r.sentiment == ref.label(total)
        assert polarity_rows[r.line_id].hits == hits
