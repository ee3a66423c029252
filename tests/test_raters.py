"""Jobs about raters, against direct computations on small tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from helpers import sf_dir
from tapline.config import VOTE_COLUMNS
from tapline.operators.raters import estimate_skill, votes_by_rater
from tapline.plans import inputs, raters


def skill_by_loops(rows):
    """The same estimate with plain loops over (id, rater, votes, fails)."""
    batches = defaultdict(list)
    for batch, rater, votes, fails in rows:
        batches[batch].append((rater, votes, fails))
    q = {b: sum(f for *_, f in v) / sum(n for _, n, _ in v) for b, v in batches.items()}
    while True:
        prior = (1 + sum(q.values())) / (2 + len(q))
        sums = defaultdict(lambda: [1, 2, 1, 2])
        for b, votes in batches.items():
            for rater, n, fails in votes:
                for i, x in enumerate((q[b] * fails, q[b] * n, (1 - q[b]) * fails, (1 - q[b]) * n)):
                    sums[rater][i] += x
        skill = {r: (s[0] / s[1], s[2] / s[3]) for r, s in sums.items()}
        new = {}
        for b, votes in batches.items():
            bad, good = math.log(prior), math.log(1 - prior)
            for rater, n, fails in votes:
                d, a = skill[rater]
                bad += fails * math.log(d) + (n - fails) * math.log(1 - d)
                good += fails * math.log(a) + (n - fails) * math.log(1 - a)
            new[b] = 1 / (1 + math.exp(good - bad))
        change = max(abs(new[b] - q[b]) for b in q)
        q = new
        if change <= 1e-8:
            return skill


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_skill_equals_plain_loops(spark, data_set):
    votes = inputs.clean_votes(spark, sf_dir(data_set)).where("id IS NOT NULL").collect()
    pairs = defaultdict(lambda: [0, 0])
    for r in votes:
        pairs[r.id, r.rater][0] += 5
        pairs[r.id, r.rater][1] += sum(r[c] == 0 for c in VOTE_COLUMNS)
    expected = skill_by_loops([(*k, *v) for k, v in pairs.items()])
    found = {r.rater: r for r in raters.rater_skill(spark, sf_dir(data_set)).collect()}
    assert found.keys() == expected.keys()
    for rater, (detects, false_alarms) in expected.items():
        assert found[rater].detects == pytest.approx(detects, abs=1e-6)
        assert found[rater].false_alarms == pytest.approx(false_alarms, abs=1e-6)
        assert found[rater].batches == sum(r == rater for _, r in pairs)


def test_no_votes_no_raters(spark, scratch):
    votes = inputs.clean_votes(spark, sf_dir("sf0.001")).where("false")
    assert estimate_skill(votes_by_rater(votes), lambda: str(scratch / "no_skill")).count() == 0


def test_names_are_recovered_only_without_doubt(spark, monkeypatch):
    """Names made up for the test."""
    weights = [("joan doe", 2.0), ("joan  doe ", 1.0), ("ann lee", 1.0), ("andy lee", 3.0), ("bo van dam", 1.0), ("cy roe", None), ("mo", 1.0)]
    asked = ["Joan Doe", "a. lee", "an lee", "and. lee", "b. van dam", "b. dam", "c. roe", ". lee", "m", "MO", None]
    monkeypatch.setattr(inputs, "rater_weights", lambda *_: spark.createDataFrame(weights, "rater string, quality_group double"))
    monkeypatch.setattr(raters, "unknown_rater_votes", lambda *_: spark.createDataFrame([(a, 7) for a in asked], "rater string, rows long"))
    found = {r.rater: (r.matches, r.proposal) for r in raters.recover_rater_names(spark, "").collect()}
    assert found == {
        "Joan Doe": (2, None), "a. lee": (2, None), "an lee": (2, None), "and. lee": (1, "andy lee"), "b. van dam": (1, "bo van dam"),
        "b. dam": (0, None), "c. roe": (0, None), ". lee": (0, None), "m": (0, None), "MO": (1, "mo"), None: (0, None),
    }
