"""Header rows of the mbox and spool loads on the small landed tables against a brute-force answer
built in Python from the message model: new ids only, first copy wins, dense ids after the stored
highest id, and subject and sender dictionaries in first-seen order."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from newsloom.plans import mbox_jobs, spool_jobs
from newsloom.plans.inputs import Inputs

COLS = ["source_name", "position", "newsgroup", "msg_id", "accepted", "subject", "sender", "posted_at", "has_refs",
        "charset", "content_type"]


def _expected(inputs: Inputs, rows: list[dict]) -> dict:
    headers = inputs.table("archive_headers")
    stored = {(r.newsgroup, r.msg_id) for r in headers.select("newsgroup", "msg_id").collect()}
    bases = defaultdict(lambda: (0, 0, 0))
    for r in headers.groupBy("newsgroup").agg(F.max("id").alias("i"), F.max("subject_id").alias("s"),
                                              F.max("sender_id").alias("f")).collect():
        bases[r.newsgroup] = (r.i or 0, r.s or 0, r.f or 0)
    first = {}
    for r in sorted(rows, key=lambda r: (r["source_name"], r["position"])):
        if r["accepted"] and (r["newsgroup"], r["msg_id"]) not in stored:
            first.setdefault((r["newsgroup"], r["msg_id"]), r)
    by_group = defaultdict(list)
    for r in first.values():
        by_group[r["newsgroup"]].append(r)
    want = {}
    for g, items in by_group.items():
        items.sort(key=lambda r: (r["source_name"], r["position"]))
        base_id, base_subject, base_sender = bases[g]
        subjects, senders = {}, {}
        for r in items:
            if r["subject"] is not None:
                subjects.setdefault(r["subject"], base_subject + len(subjects) + 1)
            if r["sender"] is not None:
                senders.setdefault(r["sender"], base_sender + len(senders) + 1)
        for rank, r in enumerate(items, start=1):
            want[(g, base_id + rank)] = (r["msg_id"], r["posted_at"], subjects.get(r["subject"]), senders.get(r["sender"]),
                                         r["has_refs"], r["charset"], r["content_type"], dt.datetime(2026, 3, 4))
    return want


@pytest.mark.parametrize("kind", ["mbox", "spool"])
def test_header_rows_match_brute_force(spark, sf_small, tmp_path, kind):
    inputs = Inputs(spark, sf_small)
    model = inputs.mbox() if kind == "mbox" else inputs.spool()
    rows = [r.asDict() for r in model.select(*COLS).collect()]
    load = mbox_jobs.ingest_mbox if kind == "mbox" else spool_jobs.ingest_spool
    out = load(spark, sf_small, archive_root=str(tmp_path / kind))
    got = {(r.newsgroup, r.id): tuple(r)[2:] for r in out.collect()}
    assert got == _expected(inputs, rows)
