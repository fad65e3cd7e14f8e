"""Reports over the small landed tables compared with brute-force answers computed in Python from the
message model (whose parsing rules are covered by test_message_model)."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from newsloom.plans import merge_jobs, reports
from newsloom.plans.inputs import Inputs
from pyspark.sql import functions as F

COLS = ["source_kind", "source_name", "position", "newsgroup", "msg_id", "synthetic", "subject", "sender",
        "posted_at", "has_refs", "accepted", "reject_reason"]


@pytest.fixture(scope="module")
def model(spark, sf_small):
    inputs = Inputs(spark, sf_small)
    mbox = [r.asDict() for r in inputs.mbox().select(*COLS).collect()]
    spool = [r.asDict() for r in inputs.spool().select(*COLS).collect()]
    feed_cols = [c for c in COLS if c not in ("sender", "subject")]
    feed = [r.asDict() for r in inputs.feed().select(
        *feed_cols, F.col("dec_sender.text").alias("sender"), F.col("dec_subject.text").alias("subject")).collect()]
    mbox_subjects = {(r.source_name, r.position): r.subject for r in inputs.mbox().select(
        "source_name", "position", F.col("dec_subject.text").alias("subject")).collect()}
    stored = {(r.newsgroup, r.msg_id) for r in inputs.table("archive_headers").select("newsgroup", "msg_id").collect()}
    records = {(r.file_path, r.position): bytes(r.record) for r in inputs.table("mbox_records").collect()}
    return {"mbox": mbox, "spool": spool, "feed": feed, "stored": stored, "records": records,
            "mbox_dec_subjects": mbox_subjects}


def _first_per_id(rows, order=lambda r: (r["source_name"], r["position"])):
    firsts, copies = {}, Counter()
    for r in sorted(rows, key=order):
        key = (r["newsgroup"], r["msg_id"])
        copies[key] += 1
        firsts.setdefault(key, r)
    return firsts, copies


def _accepted(rows):
    return [r for r in rows if r["accepted"] and r["newsgroup"] is not None]


KIND = {"mbox": 0, "spool": 1, "feed": 2}


def test_archive_group_summary(spark, sf_small, model):
    firsts, _ = _first_per_id(_accepted(model["mbox"]))
    accepted = Counter(r["newsgroup"] for r in _accepted(model["mbox"]))
    want = {}
    for g in accepted:
        m = [r for (gg, _), r in firsts.items() if gg == g]
        want[g] = (len(m), len({r["sender"] for r in m if r["sender"] is not None}),
                   len({r["subject"] for r in m if r["subject"] is not None}), sum(r["has_refs"] for r in m),
                   accepted[g] - len(m), min(r["posted_at"] for r in m), max(r["posted_at"] for r in m))
    got = {r.newsgroup: tuple(r)[1:] for r in reports.archive_group_summary(spark, sf_small).collect()}
    assert got == want


def test_group_message_counts(spark, sf_small, model):
    rows = [r for r in model["mbox"] + model["spool"] if r["newsgroup"] is not None]
    fresh = [r for r in rows if r["accepted"] and (r["newsgroup"], r["msg_id"]) not in model["stored"]]
    want = {}
    for g, k in {(r["newsgroup"], r["source_kind"]) for r in rows}:
        mine = [r for r in rows if (r["newsgroup"], r["source_kind"]) == (g, k)]
        acc = sum(r["accepted"] for r in mine)
        stored = len({r["msg_id"] for r in fresh if (r["newsgroup"], r["source_kind"]) == (g, k)})
        want[(g, k)] = (len(mine), acc, stored, acc - stored)
    got = {(r.newsgroup, r.source_kind): tuple(r)[2:] for r in reports.group_message_counts(spark, sf_small).collect()}
    assert got == want


def test_reject_summary(spark, sf_small, model):
    want = {}
    for r in sorted(model["mbox"] + model["spool"], key=lambda r: (r["source_name"], r["position"])):
        if r["accepted"]:
            continue
        key = (r["source_kind"], r["reject_reason"])
        n, name, pos = want.get(key, (0, r["source_name"], r["position"]))
        want[key] = (n + 1, name, pos)
    got = {(r.source_kind, r.reject_reason): tuple(r)[2:] for r in reports.reject_summary(spark, sf_small).collect()}
    assert got == want


def test_rollup_monthly_and_crossposts(spark, sf_small, model):
    both = _accepted(model["mbox"]) + _accepted(model["spool"])
    firsts, _ = _first_per_id(both, order=lambda r: (KIND[r["source_kind"]], r["source_name"], r["position"]))
    per_group = Counter(g for g, _ in firsts)
    want = {(g.split(".")[0], g, 2): n for g, n in per_group.items()}
    for h in {g.split(".")[0] for g in per_group}:
        want[(h, None, 1)] = sum(n for g, n in per_group.items() if g.split(".")[0] == h)
    want[(None, None, 0)] = sum(per_group.values())
    got = {(r.hierarchy, r.newsgroup, r.level): r.messages for r in reports.hierarchy_rollup(spark, sf_small).collect()}
    assert got == want

    months = defaultdict(list)
    for (g, _), r in firsts.items():
        months[(g, r["posted_at"].date().replace(day=1))].append(r["sender"])
    want_m = {k: (len(v), len({s for s in v if s is not None})) for k, v in months.items()}
    got_m = {(r.newsgroup, r.month): (r.messages, r.senders) for r in reports.monthly_posting_volume(spark, sf_small).collect()}
    assert got_m == want_m

    real = [r for r in both if not r["synthetic"]]
    groups = defaultdict(set)
    copies = Counter()
    for r in real:
        groups[r["msg_id"]].add(r["newsgroup"])
        copies[r["msg_id"]] += 1
    want_x = {m: (len(g), tuple(sorted(g)), copies[m]) for m, g in groups.items() if len(g) >= 2}
    got_x = {r.msg_id: (r.n_groups, tuple(r.groups), r.copies) for r in reports.crosspost_ids(spark, sf_small).collect()}
    assert got_x == want_x


def test_top_senders(spark, sf_small, model):
    firsts, _ = _first_per_id(_accepted(model["mbox"]))
    counts = defaultdict(Counter)
    for (g, _), r in firsts.items():
        if r["sender"] is not None:
            counts[g][r["sender"]] += 1
    want = {}
    for g, c in counts.items():
        total = sum(c.values())
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        for i, (s, n) in enumerate(ranked, start=1):
            want[(g, i)] = (s, n, n / total)
    got = {(r.newsgroup, r["rank"]): (r.sender, r.messages, r.share) for r in reports.top_senders_per_group(spark, sf_small).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and abs(got[k][2] - want[k][2]) < 1e-12


def test_new_groups_and_duplicates(spark, sf_small, model):
    stored_groups = {g for g, _ in model["stored"]}
    acc = Counter(r["newsgroup"] for r in _accepted(model["mbox"]) + _accepted(model["spool"]))
    want = {g: n for g, n in acc.items() if g not in stored_groups}
    got = {r.newsgroup: r.incoming for r in reports.new_group_partitions(spark, sf_small).collect()}
    assert got == want

    rows = sorted(_accepted(model["mbox"]), key=lambda r: (r["source_name"], r["position"]))
    seen_ids, seen_records, want_d = set(), set(), {}
    for r in rows:
        g = r["newsgroup"]
        a, ar, v, rp, st = want_d.get(g, (0, 0, 0, 0, 0))
        digest = hashlib.sha256(model["records"][(r["source_name"], r["position"])]).digest()
        if (g, r["msg_id"]) in model["stored"]:
            want_d[g] = (a + 1, ar + 1, v, rp, st)
            continue
        if (g, r["msg_id"]) not in seen_ids:
            want_d[g] = (a + 1, ar, v, rp, st + 1)
        elif (g, digest) in seen_records:
            want_d[g] = (a + 1, ar, v + 1, rp, st)
        else:
            want_d[g] = (a + 1, ar, v, rp + 1, st)
        seen_ids.add((g, r["msg_id"]))
        seen_records.add((g, digest))
    got_d = {r.newsgroup: tuple(r)[1:] for r in reports.duplicate_report(spark, sf_small).collect()}
    assert got_d == want_d


def test_merge_archive_sources(spark, sf_small, model):
    union = [r for r in _accepted(model["mbox"]) + _accepted(model["spool"]) + _accepted(model["feed"])
             if (r["newsgroup"], r["msg_id"]) not in model["stored"]]
    firsts, copies = _first_per_id(union, order=lambda r: (KIND[r["source_kind"]], r["source_name"], r["position"]))
    got = {(r.newsgroup, r.msg_id): (r.source_kind, r.source_name, r.position, r.copies, r.id)
           for r in merge_jobs.merge_archive_sources(spark, sf_small).collect()}
    assert {k: v[:4] for k, v in got.items()} == {
        k: (r["source_kind"], r["source_name"], r["position"], copies[k]) for k, r in firsts.items()}
    bases = {}
    for r in spark.read.parquet(f"{sf_small}/archive_headers.parquet").groupBy("newsgroup").agg(F.max("id").alias("m")).collect():
        bases[r.newsgroup] = r.m
    by_group = defaultdict(list)
    for (g, m), v in got.items():
        by_group[g].append(((KIND[v[0]], v[1], v[2]), v[4]))
    for g, items in by_group.items():
        ids = [i for _, i in sorted(items)]
        base = bases.get(g, 0)
        assert ids == list(range(base + 1, base + 1 + len(ids)))


def test_approximate_reports(spark, sf_small, model):
    rows = [r for r in _accepted(model["mbox"]) + _accepted(model["spool"]) + _accepted(model["feed"]) if r["sender"] is not None]
    exact = defaultdict(set)
    for r in rows:
        exact[r["newsgroup"]].add(r["sender"])
    got = {r.newsgroup: (r.est_senders, r.messages) for r in reports.approx_distinct_senders(spark, sf_small).collect()}
    assert got.keys() == exact.keys()
    for g, s in exact.items():
        assert abs(got[g][0] - len(s)) <= 0.05 * len(s)
        assert got[g][1] == sum(1 for r in rows if r["newsgroup"] == g)

    topics = defaultdict(Counter)
    subjects = model["mbox_dec_subjects"]
    for r in _accepted(model["mbox"]) + _accepted(model["feed"]):
        subject = subjects[(r["source_name"], r["position"])] if r["source_kind"] == "mbox" else r["subject"]
        if subject is None:
            continue
        topic = _topic(subject)
        if topic:
            topics[r["newsgroup"]][topic] += 1
    hitters = {(r.newsgroup, r.topic): r.est_messages for r in reports.subject_heavy_hitters(spark, sf_small).collect()}
    for g, c in topics.items():
        total = sum(c.values())
        for t, n in c.items():
            if n >= 0.01 * total:
                assert (g, t) in hitters and abs(hitters[(g, t)] - n) <= 0.001 * total
            if n < 0.009 * total:
                assert (g, t) not in hitters


def _topic(subject: str) -> str | None:
    import re

    stripped = re.sub(r"(?i)^(?:\s*re\s*:)+", "", subject)
    topic = re.sub(r"^\s+|\s+$", "", stripped).lower()
    return topic or None


def test_sender_group_spread(spark, sf_small, model):
    import re

    def address(sender):
        if sender is None:
            return None
        m = re.match(r"^.*<([^<>]*)>", sender, re.S)
        if m and m.group(1):
            return m.group(1).lower()
        t = re.search(r"(?:^|\s)(\S*@\S*)", sender)
        return t.group(1).lower() if t and t.group(1) else None

    rows = [r for r in model["mbox"] if r["accepted"]] + model["feed"]
    groups, counts = defaultdict(set), Counter()
    for r in rows:
        a = address(r["sender"])
        if a is None or r["newsgroup"] is None:
            continue
        groups[a].add(r["newsgroup"])
        counts[a] += 1
    want = {a: (len(g), counts[a], min(g)) for a, g in groups.items() if len(g) >= 2}
    got = {r.address: (r.groups, r.messages, r.first_group) for r in reports.sender_group_spread(spark, sf_small).collect()}
    assert got == want
