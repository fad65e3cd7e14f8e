"""Operators on small hand-built frames, each checked against a brute-force answer computed in Python.

The rows include the awkward cases: repeated keys, NULL values, ties and one group far larger than
the rest.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from newsloom.operators import dedupe, dictionaries
from newsloom.operators.sequence import next_in_order, number_within_groups, prefix_max_before, running_sum_before
from newsloom.operators.topk import top_k_per_group
from newsloom.plans.feed_jobs import assemble, gate, merge_bodies
from newsloom.plans.metrics_jobs import fleet_rate, latest_samples


def _skewed_rows(n: int = 3000, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot.group" if rnd.random() < 0.4 else f"g{rnd.randrange(12)}"
        rows.append((group, f"src{rnd.randrange(30):02d}", i + 1, f"<{rnd.randrange(n // 3)}@x>"))
    return rows


def test_number_within_groups_is_dense_in_order(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "newsgroup string, source_name string, position long, msg_id string")
    got = number_within_groups(df, ["newsgroup"], ["source_name", "position"], "n", num_partitions=7)
    result = {(r.newsgroup, r.source_name, r.position): r.n for r in got.collect()}
    expected = {}
    for group in {r[0] for r in rows}:
        ordered = sorted((r[1], r[2]) for r in rows if r[0] == group)
        for rank, (src, pos) in enumerate(ordered, start=1):
            expected[(group, src, pos)] = rank
    assert result == expected


def test_dedupe_keeps_first_copy_and_counts_all(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "newsgroup string, source_name string, position long, msg_id string")
    got = {(r.newsgroup, r.msg_id): (r.source_name, r.position, r.copies) for r in dedupe.dedupe_keys(df).collect()}
    expected = {}
    for g, s, p, m in sorted(rows, key=lambda r: (r[1], r[2])):
        if (g, m) in expected:
            first = expected[(g, m)]
            expected[(g, m)] = (first[0], first[1], first[2] + 1)
        else:
            expected[(g, m)] = (s, p, 1)
    assert got == expected
    assert sum(v[2] for v in got.values()) == len(rows)


def test_dictionary_ids_continue_stored_numbering(spark):
    msgs = spark.createDataFrame(
        [("g", "a", 1, "x"), ("g", "a", 2, "X"), ("g", "a", 3, "x"), ("g", "a", 4, None), ("h", "b", 1, "x")],
        "newsgroup string, source_name string, position long, subject string",
    )
    stored = spark.createDataFrame([("g", 5), ("g", 9), ("k", 3)], "newsgroup string, subject_id long")
    got = dictionaries.build_dictionary(msgs, "subject", stored, "subject_id", "subject_id")
    assert sorted(map(tuple, got.collect())) == [("g", 10, "x"), ("g", 11, "X"), ("h", 1, "x")]


def test_new_messages_are_scoped_to_the_group(spark):
    msgs = spark.createDataFrame([("g", "<1>"), ("h", "<1>"), ("g", "<2>")], "newsgroup string, msg_id string")
    stored = spark.createDataFrame([("g", "<1>"), ("k", "<2>")], "newsgroup string, msg_id string")
    assert sorted(map(tuple, dedupe.new_messages(msgs, stored).collect())) == [("g", "<2>"), ("h", "<1>")]


def test_block_running_aggregates_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [("hot" if i % 3 else "cold", i * 3 + rnd.randrange(3), rnd.randrange(100), f"m{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, pos long, v long, m string")
    maxed = {(r.g, r.pos, r.m): r.best for r in prefix_max_before(df, ["g"], "pos", "v", "best", block_size=64).collect()}
    summed = {(r.g, r.pos, r.m): r.s for r in running_sum_before(df, ["g"], "pos", ["m"], "v", "s", block_size=64).collect()}
    nxt = {(r.g, r.pos): r.nxt for r in next_in_order(df.select("g", "pos").distinct(), ["g"], "pos", "nxt", block_size=64).collect()}
    for g, pos, v, m in rows:
        earlier = [r for r in rows if r[0] == g and r[1] < pos]
        assert maxed[(g, pos, m)] == (max(r[2] for r in earlier) if earlier else None)
        before = [r for r in rows if r[0] == g and (r[1], r[3]) < (pos, m)]
        assert summed[(g, pos, m)] == sum(r[2] for r in before)
        later = [r[1] for r in rows if r[0] == g and r[1] > pos]
        assert nxt[(g, pos)] == (min(later) if later else None)


def test_top_k_per_group_matches_sorting(spark):
    rows = [("hot" if i % 4 else f"g{i % 5}", f"s{i % 97}", (i * 37) % 11) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, s string, n long").groupBy("g", "s").agg(F.sum("n").alias("n"))
    got = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("s")], 10, "s", salt_buckets=8)
    result = sorted((r.g, r["rank"], r.s) for r in got.collect())
    expected = []
    for g in {r.g for r in df.collect()}:
        ordered = sorted(((-r.n, r.s) for r in df.collect() if r.g == g))[:10]
        expected += [(g, i + 1, s) for i, (_, s) in enumerate(ordered)]
    assert result == sorted(expected)


def test_empty_body_gate_holds_after_ten_empties(spark):
    rows = [("g", i + 1, f"<{i}>", "") for i in range(12)] + [("h", 1, "<x>", "text")]
    df = spark.createDataFrame(rows, "newsgroup string, position long, msg_id string, body string")
    got = {(r.newsgroup, r.position): (r.empties_before, r.halted) for r in gate(df).collect()}
    assert [k for k, v in got.items() if v[1]] == [("g", 12)]
    assert got[("g", 12)] == (11, True) and got[("h", 1)] == (0, False)


def test_feed_bodies_decode_each_line(spark):
    lines = spark.createDataFrame(
        [("g", "<a>", 2, "café".encode("latin-1")), ("g", "<a>", 1, "naïve".encode()), ("g", "<a>", 1, "naïve".encode()),
         ("g", "<b>", 1, b"")],
        "newsgroup string, msg_id string, line_no int, line binary",
    )
    articles = spark.createDataFrame([("g", "<a>"), ("g", "<b>"), ("g", "<c>")], "newsgroup string, msg_id string")
    got = {r.msg_id: (r.body, r.fetched) for r in assemble(lines, articles).collect()}
    assert got == {"<a>": ("naïve\ncafé\n", True), "<b>": ("\n", True), "<c>": ("", False)}


def test_merge_bodies_never_replaces_with_empty(spark):
    stored = spark.createDataFrame([("g", 1, "hi"), ("g", 2, None), ("g", 3, "")], "newsgroup string, id long, body string")
    fetched = spark.createDataFrame([("g", 1, ""), ("g", 2, "new"), ("g", 4, "added"), ("g", 5, "")],
                                    "newsgroup string, id long, body string")
    got = sorted(map(tuple, merge_bodies(stored, fetched).collect()))
    assert got == [("g", 1, "hi"), ("g", 2, "new"), ("g", 3, ""), ("g", 4, "added")]


def test_fleet_rate_example(spark):
    at = dt.datetime(2026, 3, 3, 12, 0, 0)
    rows = [(1, "a", 10, at - dt.timedelta(seconds=30)), (2, "a", 30, at - dt.timedelta(seconds=10)),
            (3, "b", 5, at - dt.timedelta(seconds=20)), (4, "c", 99, at - dt.timedelta(minutes=2))]
    df = spark.createDataFrame(rows, "sample_id long, source_name string, per_minute long, sampled_at timestamp")
    assert tuple(fleet_rate(df, at).collect()[0]) == (35, 2)
    assert tuple(fleet_rate(df.limit(0), at).collect()[0]) == (0, 0)
    assert [r.sample_id for r in latest_samples(df, 3).collect()] == [4, 3, 2]


def test_a_load_of_few_groups_reads_only_their_partitions(spark, tmp_path):
    rows = [(f"g{k % 5}", f"m{k}") for k in range(20)]
    folder = str(tmp_path / "headers")
    spark.createDataFrame(rows, "newsgroup string, msg_id string").write.partitionBy("newsgroup").parquet(folder)
    stored = spark.read.parquet(folder)
    incoming = spark.createDataFrame([("g1", "m1"), ("g1", "m2"), (None, "m3"), ("new", "m4")], "newsgroup string, msg_id string")
    seen = dedupe.stored_in_groups_of(stored, incoming)
    assert {r.newsgroup for r in seen.collect()} == {"g1"} and len(seen.inputFiles()) >= 1
    assert "PartitionFilters: [newsgroup" in seen._jdf.queryExecution().toString()
    assert {r.msg_id for r in dedupe.new_messages(incoming, seen).collect()} == {r.msg_id for r in dedupe.new_messages(incoming, stored).collect()}
