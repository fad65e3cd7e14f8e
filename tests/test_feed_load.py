"""The whole feed sync on the small landed tables against a brute-force answer in Python built from
the feed message model: group selection, resume, dedupe, the empty-body gate, ids and dictionaries."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from newsloom.plans import feed_jobs
from newsloom.plans.inputs import Inputs

PREFIXES = ("comp.", "humanities.", "microsoft.", "news.", "rec.", "sci.", "soc.", "talk.")


def test_feed_sync_matches_brute_force(spark, sf_small, tmp_path):
    inputs = Inputs(spark, sf_small)
    selected = {r.newsgroup for r in inputs.table("active_groups").collect()
                if r.newsgroup.startswith(PREFIXES) and r.last - r.first > 1000 and "binaries" not in r.newsgroup}
    saved = {r.source_name: r.position for r in inputs.table("source_state").collect()}
    stored = {(r.newsgroup, r.msg_id) for r in inputs.table("archive_headers").collect()}
    bases = defaultdict(lambda: (0, 0, 0))
    for r in inputs.table("archive_headers").groupBy("newsgroup").agg(
            F.max("id").alias("i"), F.max("subject_id").alias("s"), F.max("sender_id").alias("f")).collect():
        bases[r.newsgroup] = (r.i or 0, r.s or 0, r.f or 0)
    fetched = {(r.newsgroup, r.msg_id) for r in inputs.table("body_lines").select("newsgroup", "msg_id").collect()}
    rows = [r.asDict() for r in inputs.feed().select(
        "newsgroup", "position", "msg_id", "raw_msg_id", "accepted", "subject", "sender", "posted_at", "has_refs").collect()]

    fresh = [r for r in rows if r["newsgroup"] in selected and r["position"] > saved.get(r["newsgroup"], -1)
             and r["accepted"] and (r["newsgroup"], r["msg_id"]) not in stored]
    first = {}
    for r in sorted(fresh, key=lambda r: r["position"]):
        first.setdefault((r["newsgroup"], r["msg_id"]), r)
    passing, empties = [], defaultdict(int)
    for r in sorted(first.values(), key=lambda r: (r["newsgroup"], r["position"], r["msg_id"])):
        empty = (r["newsgroup"], r["raw_msg_id"]) not in fetched
        if empties[r["newsgroup"]] <= 10:
            passing.append(r)
        empties[r["newsgroup"]] += empty

    want = {}
    by_group = defaultdict(list)
    for r in passing:
        by_group[r["newsgroup"]].append(r)
    for g, items in by_group.items():
        items.sort(key=lambda r: r["position"])
        base_id, base_subject, base_sender = bases[g]
        subjects, senders = {}, {}
        for r in items:
            if r["subject"] is not None:
                subjects.setdefault(r["subject"], base_subject + len(subjects) + 1)
            if r["sender"] is not None:
                senders.setdefault(r["sender"], base_sender + len(senders) + 1)
        for rank, r in enumerate(items, start=1):
            want[(g, base_id + rank)] = (r["msg_id"], r["posted_at"], subjects.get(r["subject"]), senders.get(r["sender"]),
                                         r["has_refs"], "utf-8", None, dt.datetime(2026, 3, 4))
    out = feed_jobs.ingest_feed(spark, sf_small, archive_root=str(tmp_path / "feed"))
    got = {(r.newsgroup, r.id): tuple(r)[2:] for r in out.collect()}
    assert got == want


def test_second_sync_into_the_same_archive_adds_nothing(spark, sf_tiny, tmp_path):
    archive = str(tmp_path / "feed")
    first = feed_jobs.ingest_feed(spark, sf_tiny, archive_root=archive, batch_id=0)
    assert first.count() > 0
    assert feed_jobs.ingest_feed(spark, sf_tiny, archive_root=archive, batch_id=1).count() == 0
    rewritten = feed_jobs.ingest_feed(spark, sf_tiny, archive_root=archive, batch_id=0)
    assert sorted(map(tuple, rewritten.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)
