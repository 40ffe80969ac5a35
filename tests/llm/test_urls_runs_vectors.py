"""URL filters, periodic runs and whitening against brute force.  All rows are made up for the tests."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm.periodic import collapse_periodic_runs, periodic_runs
from caseflow.llm.urlfilter import GlobAutomaton, judge_urls
from caseflow.llm.whitening import characteristic_polynomial, largest_roots, whiten

SITES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def test_globs_against_regular_expressions():
    rng = random.Random(3)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**", "é"]) for _ in range(rng.randint(0, 7))) for _ in range(80)]
    patterns = [re.compile("".join({"**": ".*", "*": "[^/]*"}.get(part, part) for part in re.findall(r"\*\*|.", g)), re.DOTALL) for g in globs]
    automaton = GlobAutomaton([g.encode() for g in globs])
    for _ in range(3000):
        text = "".join(rng.choice("ab/é") for _ in range(rng.randint(0, 9)))
        expected = [i for i, p in enumerate(patterns) if p.fullmatch(text)]
        assert automaton.last_match(text.encode()) == (expected[-1] if expected else None)


def test_urls(spark):
    urls = {
        "https://Blog.Example.ORG/es/7?x=/en/1": ("blog.example.org", "/es/7", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://a.com/de/://x.org/": ("a.com", "/de/://x.org/", "com/de/", "block"),
        "http://a.net/x.org/": ("a.net", "/x.org/", None, "allow"),
        "http://big-casino.net": ("big-casino.net", "", None, "block"),
        "http://a.net/logo.png?v=1": ("a.net", "/logo.png", None, "block"),
        "http://a.net/logo.png/page\n": ("a.net", "/logo.png/page\n", None, "allow"),
        "no scheme.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://ÉÀ.com/de/" + "é" * 200_000: ("ÉÀ.com", "/de/" + "é" * 200_000, "com/de/", "block"),
    }
    rows = [(i, url) for i, url in enumerate(urls)] + [(0, next(iter(urls))), (None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumns({"host": F.lit(1), "verdict": F.lit("clash")})
    expected = [(i, *urls.get(url, ("", "", None, "allow"))) for i, url in rows]
    assert sorted(map(tuple, judge_urls(pages, SITES).collect()), key=str) == sorted(expected, key=str)
    assert judge_urls(pages.limit(0), SITES).count() == 0 and judge_urls(pages, [], []).where("verdict = 'block'").count() == 0


def _plain_runs(words):
    """Every maximal stretch of each period; of equal stretches the smallest period counts."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(q, len(words) + 1):
            if end == len(words) or words[end] != words[end - q]:
                if end - start >= max(24, 3 * q):
                    found.setdefault((start, end - start), q)
                start = end - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_against_all_periods():
    rng = random.Random(8)
    for trial in range(600):
        words = []
        while len(words) < rng.choice([20, 60, 250]):
            unit = [rng.choice("ab" if trial % 2 else "abcdefgh") for _ in range(rng.randint(1, 45))]
            words += (unit * 6)[:rng.randint(1, 5 * len(unit))]
        assert periodic_runs(" ".join(words).encode()) == _plain_runs(words)


def test_collapsed_texts(spark):
    texts = ["x " * 30, "a b c\n" * 9 + "end", None, "", " \t ", "é " * 23, "one two three", "A a " * 12, "w " * 1_000_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, texts[1]), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = collapse_periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (texts[r.doc_id or 0] or "").split()
        runs = _plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        again = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == runs
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in again)
        assert r.strongest == (None if not runs else max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2])))
    assert collapse_periodic_runs(docs.limit(0)).count() == 0


def test_polynomial_and_roots(spark):
    assert characteristic_polynomial(spark, np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)) == [1, -7, 15, -9]
    assert [round(r / 2**96, 20) for r in largest_roots([1, -7, 15, -9], 5)] == [3, 3, 1]
    assert characteristic_polynomial(spark, np.zeros((2, 2), object)) == [1, 0, 0] and largest_roots([1, 0, 0], 5) == []


@pytest.mark.parametrize("size", [1, 5, 24])
def test_whitening(spark, size):
    rng = np.random.default_rng(size)
    data = (rng.normal(size=(300, size)) @ rng.normal(size=(size, size))).round(3)
    rows = [(i, v) for i, v in enumerate(data.tolist())] + [(3, data[3].tolist()), (None, data[4].tolist())]
    odd = [(900, None), (901, [None] * size), (902, [float("nan")] * size), (903, [float("inf")] * size), (904, []), (905, [1.0] * (size + 1))]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("component", F.lit("clash"))
    got = whiten(table).collect()
    x = np.floor(np.array([v for _, v in rows]) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(got) == len(rows) * len(values)
    first = {(r.vec_id, r.component): r for r in got}
    signs = [np.sign(first[0, k + 1].whitened * ((x[0] - fit.mean(axis=0)) @ axes[:, k])) for k in range(len(values))]
    for i, row in enumerate(x[:300]):
        far = sum(int(d) ** 2 for d in len(fit) * row - fit.sum(axis=0))
        for k, value in enumerate(values):
            r = first[i, k + 1]
            assert (r.n, int(r.deviation)) == (len(fit), far) and r.explained == pytest.approx(value / np.trace(centred.T @ centred / len(fit)))
            assert r.whitened == pytest.approx(signs[k] * ((row - fit.mean(axis=0)) @ axes[:, k]) / np.sqrt(value), abs=1e-8) and r.identity_error < 1e-9


def test_whitening_of_equal_variances_and_of_tables_without_any(spark):
    square = [(i, [float(a), float(b), 5.0]) for i, (a, b) in enumerate([(0, 0), (0, 1), (1, 0), (1, 1)])]
    got = whiten(spark.createDataFrame(square, "vec_id long, embedding array<float>")).collect()
    assert len(got) == 8 and all(r.identity_error < 1e-9 and r.explained == pytest.approx(0.5) for r in got)
    for rows in ([], [(1, [1.0, 2.0])] * 3, [(1, None)]):
        assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
    huge = whiten(spark.createDataFrame([(1, [1e300]), (2, [0.0])], "vec_id long, embedding array<double>")).collect()
    assert [abs(r.whitened) for r in huge] == pytest.approx([1, 1])
