"""Sender activity, word use and shared people on small made-up messages against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsloom.functions.text import sender_address
from newsloom.plans import people_jobs


def test_activity_spans_months(spark):
    day = dt.datetime
    rows = [("a.b", "Ann", day(2001, 3, 31, 23)), ("a.b", "Ann", day(1999, 12, 1)), ("a.b", "ann", day(2000, 1, 1)),
            ("c.d", "Ann", day(2000, 2, 29)), ("a.b", None, day(2000, 1, 1))]
    found = people_jobs.activity(spark.createDataFrame(rows, "newsgroup string, sender string, posted_at timestamp"))
    assert {tuple(r) for r in found.collect()} == {
        ("a.b", "Ann", dt.date(1999, 12, 1), dt.date(2001, 3, 1), 2),
        ("a.b", "ann", dt.date(2000, 1, 1), dt.date(2000, 1, 1), 1),
        ("c.d", "Ann", dt.date(2000, 2, 1), dt.date(2000, 2, 1), 1),
    }


def test_word_use_counts_messages_once(spark):
    bodies = [(2000, "Don't don't CAFÉ café cafe x2"), (2000, None), (2000, ""), (2001, "café_Café ... don"), (2000, "t")]
    rows = [(dt.datetime(year, 6, 1), body) for year, body in bodies]
    found = people_jobs.word_use(spark.createDataFrame(rows, "posted_at timestamp, body string"))
    expected = {}
    for year, body in bodies:
        for word in {w.lower() for w in re.findall(r"(?:[^\W_]|́)+", body or "")}:
            expected[word, year] = expected.get((word, year), 0) + 1
    total = {year: sum(y == year for y, _ in bodies) for year, _ in bodies}
    assert {(r.word, r.year): (r.messages, r.share) for r in found.collect()} == {
        key: (n, pytest.approx(n / total[key[1]])) for key, n in expected.items()
    }


def test_shared_people_match_set_operations(spark):
    rows = [(f"g{g}", f"p{p}@x") for p in range(40) for g in range(9) if (p * 7 + g * g) % 5 < 2] * 2
    rows += [("g1", None), (None, "p1@x"), ("g2", ""), ("lone", "only@x")]
    circles = {}
    for group, address in rows:
        if group and address:
            circles.setdefault(group, set()).add(address)
    expected = {
        (a, b): (len(circles[a] & circles[b]), pytest.approx(len(circles[a] & circles[b]) / len(circles[a] | circles[b])))
        for a, b in combinations(sorted(circles), 2) if circles[a] & circles[b]
    }
    found = people_jobs.shared_people(spark.createDataFrame(rows, "newsgroup string, address string")).collect()
    assert {(r.group_a, r.group_b): (r.shared, r.similarity) for r in found} == expected
    assert len(found) == len(expected)


def test_address_in_empty_brackets_is_none(spark):
    rows = [("Joe <Joe@X.org>", "joe@x.org"), ("joe@x.org <>", None), ("a@b (Ann)", "a@b"), ("<a@b> <c@d>", "c@d"), ("Ann", None), (None, None)]
    found = spark.createDataFrame(rows, "sender string, expected string").select(sender_address(F.col("sender")).alias("a"), "expected")
    assert all(r.a == r.expected for r in found.collect())


def test_influence_equals_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    people = [f"p{k}@x" for k in range(40)]
    messages, sender = [], {}
    for k in range(400):
        # The last people never answer anybody, and some are never answered.
        address = people[int(rng.integers(40))] if k < 30 else people[int(rng.integers(25))]
        earlier = [f"m{j}" for j in rng.integers(0, k, 2)] if k >= 30 else []
        group = "g" if k % 7 else "h"
        messages.append((group, f"m{k}", earlier, None if k % 50 == 3 else address))
        sender[group, f"m{k}"] = messages[-1][3]
    weights = np.zeros((40, 40))
    for group, _, refs, address in messages:
        asked = [sender[group, ref] for ref in refs if (group, ref) in sender]
        if asked and address and asked[-1] and asked[-1] != address:
            weights[people.index(address), people.index(asked[-1])] += 1
    known = sorted({m[3] for m in messages if m[3]})
    index = [people.index(p) for p in known]
    weights, n = weights[np.ix_(index, index)], len(known)
    given = weights.sum(axis=1)
    step = np.where(given[:, None] > 0, weights / np.maximum(given, 1)[:, None], 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step.T, np.full(n, 0.15 / n))
    frame = spark.createDataFrame(messages, "newsgroup string, msg_id string, refs array<string>, address string")
    found = {r.address: r for r in people_jobs.ranked_people(frame).collect()}
    assert sorted(found) == known and (given == 0).any()
    for k, person in enumerate(known):
        assert found[person].score == pytest.approx(exact[k], rel=1e-4)
        assert (found[person].replies_given, found[person].replies_received) == (given[k], weights[:, k].sum())
    assert sum(r.score for r in found.values()) == pytest.approx(1)


def test_influence_without_replies_is_even(spark):
    frame = spark.createDataFrame([("g", "a", [], "x@x"), ("g", "b", ["a"], "x@x"), ("g", "c", ["zz"], "y@y")], "newsgroup string, msg_id string, refs array<string>, address string")
    assert {tuple(r) for r in people_jobs.ranked_people(frame).collect()} == {("x@x", 0, 0, 0.5), ("y@y", 0, 0, 0.5)}
    assert people_jobs.ranked_people(frame.limit(0)).count() == 0
