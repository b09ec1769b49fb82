"""Archive queries checked against brute-force Python on the small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from moodflow.plans import archive_jobs, model_jobs
from tests import brute
from tests.conftest import assert_same_rows

SCALES = ["small", "odd"]


@pytest.fixture(scope="module")
def posts_by_scale(request):
    cache = {}

    def get(tables):
        if tables not in cache:
            cache[tables] = brute.enriched_posts(tables)
        return cache[tables]
    return get


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("kind,job", [("label", "label_window_counts"), ("tag", "tag_window_counts"),
                                      ("word", "word_window_counts")])
def test_window_counts(spark, request, posts_by_scale, scale, kind, job):
    tables = request.getfixturevalue(scale)
    ours = getattr(archive_jobs, job)(spark, tables).collect()
    assert_same_rows(ours, brute.window_counts(posts_by_scale(tables), kind))


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_long_form(spark, request, posts_by_scale, scale):
    tables = request.getfixturevalue(scale)
    posts = posts_by_scale(tables)
    ours = archive_jobs.archive_backfill_counts(spark, tables).collect()
    want = ([("sentiment", w, None, s, c) for w, s, c in brute.window_counts(posts, "label")]
            + [("tag_sentiment",) + r for r in brute.window_counts(posts, "tag")]
            + [("word_sentiment",) + r for r in brute.window_counts(posts, "word")])
    assert_same_rows(ours, want)


def test_event_time_windows_and_occurrences(spark, small, posts_by_scale):
    posts = posts_by_scale(small)
    ours = archive_jobs.event_time_windows(spark, small).collect()
    want = [(p["line_id"], brute.bucket_start(p["created_at"], 2), brute.bucket_end(p["created_at"], 2))
            for p in posts if p["created_at"]]
    assert_same_rows(ours, want)
    tags = archive_jobs.tag_occurrences_job(spark, small).collect()
    assert_same_rows(tags, [(p["line_id"], i + 1, t, p["sentiment"])
                            for p in posts for i, t in enumerate(p["tags"])])
    words = archive_jobs.word_occurrences_job(spark, small).count()
    assert words == sum(len(p["words"]) for p in posts)


@pytest.mark.parametrize("scale", SCALES)
def test_duplicates_and_distinct_post_profiles(spark, request, posts_by_scale, scale):
    tables = request.getfixturevalue(scale)
    posts = posts_by_scale(tables)
    by_id = defaultdict(list)
    for p in posts:
        if p["post_id"] is not None:
            by_id[p["post_id"]].append(p)
    want = [(k, len(v), len({p["bucket"] for p in v}), min(p["line_id"] for p in v))
            for k, v in by_id.items() if len(v) >= 2]
    assert_same_rows(archive_jobs.duplicate_posts(spark, tables).collect(), want)

    d = brute.distinct(posts)
    prof = defaultdict(lambda: [0, Counter(), 0.0])
    for p in d:
        if p["user_id"] is not None:
            e = prof[p["user_id"]]
            e[0] += 1
            e[1][p["sentiment"]] += 1
            e[2] += p["polarity"]
    want = [(u, n, c["positive"], c["neutral"], c["negative"], s / n) for u, (n, c, s) in prof.items()]
    assert_same_rows(archive_jobs.user_sentiment_profile(spark, tables).collect(), want)

    hist = Counter()
    for p in d:
        b = 0 if p["hits"] == 0 else min(9, p["total"] * 10 // (20000 * p["hits"]))
        hist[b / 10.0] += 1
    assert_same_rows(archive_jobs.polarity_histogram(spark, tables).collect(), list(hist.items()))

    eng = defaultdict(list)
    for p in d:
        eng[p["sentiment"]].append(p)

    def mean(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) / len(vals) if vals else None
    want = [(s, len(v), mean([p["favorite_count"] for p in v]), mean([p["retweet_count"] for p in v]))
            for s, v in eng.items()]
    assert_same_rows(archive_jobs.engagement_by_sentiment(spark, tables).collect(), want)

    loc = Counter()
    for p in d:
        norm = " ".join((p["location"] or "").split()).lower() or "unknown"
        loc[(norm, p["sentiment"])] += 1
    assert_same_rows(archive_jobs.location_sentiment(spark, tables).collect(),
                     [k + (v,) for k, v in loc.items()])

    users = Counter(p["user_id"] for p in d if p["user_id"] is not None)
    total = sum(users.values())
    top = sorted(users.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert_same_rows(archive_jobs.top_posters(spark, tables).collect(),
                     [(i + 1, u, n, n / total) for i, (u, n) in enumerate(top)])


@pytest.mark.parametrize("scale", SCALES)
def test_tag_pairs_clusters_and_top_words(spark, request, posts_by_scale, scale):
    tables = request.getfixturevalue(scale)
    posts = posts_by_scale(tables)
    pairs = Counter()
    for p in brute.distinct(posts):
        ts = sorted(set(p["tags"]))
        for i, a in enumerate(ts):
            for b in ts[i + 1:]:
                pairs[(a, b)] += 1
    assert_same_rows(archive_jobs.tag_cooccurrence(spark, tables).collect(),
                     [k + (v,) for k, v in pairs.items()])

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for (a, b), n in pairs.items():
        if n >= 3:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(set)
    for (a, b), n in pairs.items():
        if n >= 3:
            comps[find(a)].update((a, b))
    want = [(t, min(c), len(c)) for c in comps.values() for t in c]
    assert_same_rows(archive_jobs.tag_clusters(spark, tables).collect(), want)

    occ = defaultdict(Counter)
    for p in posts:
        for w in p["words"]:
            occ[p["sentiment"]][w] += 1
    want = []
    for s, c in occ.items():
        for i, (w, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]):
            want.append((s, i + 1, w, n))
    assert_same_rows(archive_jobs.top_words_by_label(spark, tables).collect(), want)


@pytest.mark.parametrize("scale", SCALES)
def test_campaign_matching(spark, request, posts_by_scale, scale):
    tables = request.getfixturevalue(scale)
    posts = posts_by_scale(tables)
    terms = defaultdict(set)
    for r in brute.table(tables, "track_terms"):
        t = r["term"].strip().lower()
        t = t[1:] if t.startswith("#") else t
        if t:
            terms[r["campaign"]].add(t)
    feed, hourly = [], Counter()
    distinct_ids = {id(p) for p in brute.distinct(posts)}
    for p in posts:
        lw = {w.lower() for w in p["words"]}
        for camp, ts in terms.items():
            m = len(ts & lw)
            if m:
                feed.append((p["line_id"], camp, m))
                if id(p) in distinct_ids and p["created_at"]:
                    hourly[(camp, brute.bucket_start(p["created_at"], 3600), p["sentiment"])] += 1
    assert_same_rows(archive_jobs.tracked_keyword_feed(spark, tables).collect(), feed)
    assert_same_rows(archive_jobs.campaign_sentiment(spark, tables).collect(),
                     [k + (v,) for k, v in hourly.items()])


def test_api_records(spark, small, posts_by_scale):
    from datetime import timedelta

    def field(v):
        if v is None or isinstance(v, bool):
            return "None" if v is None else None
        if isinstance(v, (int, str)):
            return str(v)
        return None

    want = []
    for p in posts_by_scale(small):
        doc = p["doc"]
        user = doc.get("user") if isinstance(doc.get("user"), dict) else {}
        created = "None"
        if isinstance(doc.get("created_at"), str):
            try:
                from datetime import datetime
                t = datetime.strptime(doc["created_at"], "%Y-%m-%d %H:%M:%S") - timedelta(hours=5)
                created = t.strftime("%Y-%m-%d %H:%M:%S")
            except ValueError:
                created = "None"
        parts = [field(user.get("id_str")), field(doc.get("text")), created,
                 field(user.get("followers_count")), field(user.get("location")),
                 field(doc.get("favorite_count")), field(doc.get("retweet_count"))]
        want.append((p["line_id"], "".join((x if x is not None else "None") + ";" for x in parts)))
    assert_same_rows(archive_jobs.api_record_export(spark, small).collect(), want)


def test_scorer_agreement_counts(spark, small):
    pol, ints, negs = brute.lexicon(small)
    c = Counter()
    from tests import plain_rules as ref
    for r in brute.table(small, "rated_posts"):
        rating = (r["rating"] or "").strip().lower()
        if rating in ("positive", "neutral", "negative"):
            _, total = ref.score(ref.words(r["text"]), pol, ints, negs)
            c[(rating, ref.label(total))] += 1
    assert_same_rows(model_jobs.scorer_agreement(spark, small).collect(),
                     [k + (v,) for k, v in c.items()])


def test_approximate_queries_within_bounds(spark, small, posts_by_scale):
    posts = posts_by_scale(small)
    d = brute.distinct(posts)
    users = defaultdict(set)
    for p in d:
        if p["created_at"] and p["user_id"] is not None:
            users[brute.bucket_start(p["created_at"], 3600)].add(p["user_id"])
    got = {r.hour_start: r.users for r in model_jobs.approx_distinct_posters_hourly(spark, small).collect()}
    assert set(got) == set(users)
    assert all(abs(got[h] - len(u)) <= 0.05 * len(u) for h, u in users.items())

    occ = defaultdict(Counter)
    for p in posts:
        for w in p["words"]:
            occ[p["sentiment"]][w] += 1
    got = {(r.sentiment, r.word): r.est_share for r in model_jobs.approx_top_words(spark, small).collect()}
    for s, c in occ.items():
        total = sum(c.values())
        for w, n in c.items():
            share = n / total
            if share >= 0.012:
                assert (s, w) in got and abs(got[(s, w)] - share) <= 0.2 * share
            if share < 0.008:
                assert (s, w) not in got

    per_hour = defaultdict(list)
    for p in d:
        if p["created_at"]:
            per_hour[brute.bucket_start(p["created_at"], 3600)].append(p["polarity"])
    for r in model_jobs.approx_polarity_quantiles(spark, small).collect():
        vals = sorted(per_hour[r.hour_start])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = next(i for i, x in enumerate(vals, 1) if i >= q * len(vals))
            ranks = [i for i, x in enumerate(vals, 1) if x == v]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= max(1, 0.01 * len(vals))
