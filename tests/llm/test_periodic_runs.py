"""Periodic runs against a comparison of all periods, on made-up words."""

from __future__ import annotations

import random

from tapline.llm.periodic_runs import collapse_runs, find_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(12, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_match_a_comparison_of_all_periods():
    rng = random.Random(1)
    for _ in range(4000):
        n, kinds = rng.randint(0, 120), rng.choice([1, 2, 3, 5, 40])
        words = [b"%d" % rng.randrange(kinds) for _ in range(n)]
        for _ in range(rng.randint(0, 3) if n > 2 else 0):
            start = rng.randrange(n)
            period = rng.randint(1, max(1, (n - start) // 2))
            for i in range(start + period, min(n, start + rng.randint(2, 5) * period)):
                words[i] = words[i - period]
        assert find_runs(words) == all_runs(words), words


def test_very_long_texts():
    words = [b"%d" % i for i in range(300_000)]
    assert find_runs(words) == []
    assert find_runs(words[:200_000] * 2 + [b"end"]) == [(0, 400_000, 200_000)]
    assert find_runs([b"same"] * 500_000) == [(0, 500_000, 1)]


def test_collapsed_texts(spark):
    rows = [(1, "Well, " + "go on\n" * 7 + "now", "x"), (2, None, None), (3, " \t", "x"), (None, "a b c", None), (1, "Well, " + "go on\n" * 7 + "now", "x")]
    rows += [(4, "a b " * 5 + "a b", "x"), (5, "a b " * 5 + "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    first = (1, [(1, 14, 2)], "Well, go on now")
    expected = [first, (2, [], ""), (3, [], ""), (None, [], "a b c"), first, (4, [(0, 12, 2)], "a b"), (5, [], " ".join("abababababa"))]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert collapse_runs(docs.where("false")).count() == 0
