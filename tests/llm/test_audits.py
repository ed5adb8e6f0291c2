"""Source divergence, URL filtering and clustering against plain Python versions."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plantcast.llm.clustering import cluster_vectors
from plantcast.llm.divergence import radix_order, source_divergence
from plantcast.llm.url_filter import UrlRule, fit_ratio, judge_urls, with_score

LOWER = {c: c + 32 for c in range(65, 91)}


def divergence(rows, min_docs, top_terms):
    counts, found = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        found[lang or ""].update(set(words))
    out = []
    for lang, docs in found.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        groups = {s: c for (where, s), c in counts.items() if where == lang}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        own = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for s, p in own.items():
            pairs = [(-sum(abs(p[t] - own[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out += [(lang, s, part, i.decode(), -v, n) for n, (v, i) in enumerate(items, 1)]
    return sorted(out)


def test_source_divergence(spark, monkeypatch):
    rng = np.random.default_rng(4)
    words = ["a", "Ab", "ab", "\u00e9l\u00e8ve", "\u00c9l", "eightchr", "ninechars", "sixteencharacter", "seventeencharacte"]
    words += ["longer" * 9, "longer" * 9 + "s", "longer" * 40, "\u65e5\u672c", "x1y"]
    rows = [
        (rng.choice(["en", "de"]), rng.choice(["web", "news", "x"]), " ".join(rng.choice(words, rng.integers(0, 30))))
        for _ in range(200)
    ]
    rows += [(None, None, None), ("en", "empty", ""), ("en", None, "ab, ab! AB"), ("fr", "web", "rare"), ("fr", "x", "-")]
    rows += [("en", "web", "ab " * 50_000), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, place int")
    monkeypatch.setattr("plantcast.llm.divergence.CHUNK_BYTES", 2000)
    got = source_divergence(docs, min_docs=5, top_terms=4).collect()
    assert sorted(map(tuple, got)) == divergence(rows, 5, 4)
    assert source_divergence(docs.limit(0)).count() == 0


def test_radix_order():
    rng = np.random.default_rng(1)
    words = [rng.integers(0, 4, 500).astype(np.uint64) << np.uint64(s) for s in (60, 3)]
    assert radix_order(words).tolist() == np.lexsort(words[::-1]).tolist()


RULES = [UrlRule(True, "com"), UrlRule(False, "example.com", "/en/"), UrlRule(False, "net", "/fr/")]


def test_url_rules(spark):
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "mailto:a@b.com": ("", "", None),
        "http://b.COM/En?x": ("b.com", "/En", "com/"),
        "http://b.com": ("b.com", "", None),
        "x://Example.com/en/a#b": ("example.com", "/en/a", "example.com/en/"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "http://a.net/fr/http://b.com/": ("a.net", "/fr/http://b.com/", "net/fr/"),
        "http://a.net?u=/fr/": ("a.net", "", None),
        "http://\u00c9.com/\n": ("\u00c9.com", "/\n", "com/"),
        "http://long.org/" + "a/" * 50_000: ("long.org", "/" + "a/" * 50_000, None),
    }
    urls = [*expected, "http://b.com"]
    pages = spark.createDataFrame([(i, u, "y") for i, u in enumerate(urls)], "page_id long, url string, row string")
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule) == expected[urls[r.page_id]]
        if r.rule:
            assert r.verdict == ("allow" if r.rule == "com/" else "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_language_model_tells_held_out_urls_apart(spark):
    rng = np.random.default_rng(8)
    # made-up hosts of two kinds
    good, bad = ["garden", "museum", "library"], ["casino", "jackpot", "bets"]
    rows = []
    for i in range(600):
        kind = i % 2 == 0
        top = ("com" if kind else "net") if i < 400 else "org"
        rows.append((i, f"http://{rng.choice(good if kind else bad)}{rng.integers(99)}.{top}/fr/{rng.integers(9999)}"))
    verdicts = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    right = sum((verdicts[i] == "allow") == (i % 2 == 0) for i in range(400, 600))
    assert right >= 190


def test_scores_add_up_to_the_longest_context(spark):
    rows = [("abab", True), ("abba", True), ("bbb", False), ("ba", False), ("abc", False)]
    model = fit_ratio(spark.createDataFrame(rows, "url string, allow boolean"), longest=3, min_share=0.15)
    urls = spark.createDataFrame([(1, "abcb"), (2, "")], "row long, url string")
    found = {r.url: r.score for r in with_score(urls, model, longest=3).collect()}

    def count(sequence, allow):
        padded = [" " * (len(sequence) - 1) + u for u, a in rows if a == allow]
        return sum(p[i : i + len(sequence)] == sequence for p in padded for i in range(len(p)))

    def chance(sequence, allow):
        shorter = chance(sequence[1:], allow) if len(sequence) > 1 else 1 / 60
        here = sum(count(sequence[:-1] + c, allow) for c in "abc")
        return (count(sequence, allow) + 10 * shorter) / (here + 10)

    total = 0.0
    for i in range(4):
        ends = [("  " + "abcb")[i + 3 - n : i + 3] for n in (1, 2, 3)]
        common = [e for e in ends if count(e, True) / 8 + count(e, False) / 8 >= 0.15]
        total += math.log(chance(common[-1], True) / chance(common[-1], False)) if common else 0.0
    assert found["abcb"] == pytest.approx(total / 4, abs=1e-5) and found[""] == 0.0


def k_means(rows, k, rounds, dims):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    x = np.array([v for _, v in kept])
    first = sorted(range(len(kept)), key=lambda i: (hashlib.sha256(f"3:{kept[i][0]}".encode()).hexdigest(), kept[i][1]))[:k]
    centroids = x[first]
    for done in range(rounds + 1):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if done < rounds:
            for c in set(cluster):
                centroids[c] = x[cluster == c].sum(axis=0) // (cluster == c).sum()
    own = distances.min(axis=1)
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((i, c, d, own[cluster == c].sum(), own.sum(), marks[c]) for (i, _), c, d in zip(kept, cluster, own, strict=True))


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(9)
    rows = [(i, [float(v) for v in rng.normal(i % 5, 0.5, 6)]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(60)] + [rows[3], rows[3], (500, [0.0] * 6), (501, [0.0] * 6)]
    odd = [(600, None), (601, []), (602, [1.0] * 5), (603, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (604, [float("nan")] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = cluster_vectors(frame, k=5, rounds=4, dims=6).collect()
    assert sorted(map(tuple, got)) == k_means(rows + odd, 5, 4, 6)
    few = frame.where("vec_id in (500, 501, 600)")
    assert [(r.cluster, r.distance) for r in cluster_vectors(few, k=5, rounds=1, dims=6).collect()] == [(0, 0)] * 2
    assert cluster_vectors(frame.where("vec_id >= 600"), dims=6).count() == 0
