"""Feed body backfill on the small landed tables against a brute-force answer in Python."""

from __future__ import annotations

from newsloom.plans import feed_jobs
from newsloom.plans.inputs import Inputs


def _line_text(data: bytes) -> str:
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("iso-8859-1")


def test_backfill_targets_merge_and_report(spark, sf_small):
    inputs = Inputs(spark, sf_small)
    incoming = {(r.newsgroup, r.msg_id) for r in inputs.feed().filter("NOT synthetic").select("newsgroup", "msg_id").collect()}
    headers = [r for r in inputs.table("archive_headers").collect() if (r.newsgroup, r.msg_id) in incoming]
    stored = {(r.newsgroup, r.id): r.body for r in inputs.table("archive_bodies").collect()}
    targets = {}
    for h in headers:
        key = (h.newsgroup, h.id)
        if key not in stored:
            targets[key] = (h.msg_id, "missing")
        elif stored[key] == "":
            targets[key] = (h.msg_id, "empty")
    got = {(r.newsgroup, r.id): (r.msg_id, r.reason) for r in feed_jobs.bodies_to_backfill(spark, sf_small).collect()}
    assert got == targets

    lines = {}
    for r in inputs.table("body_lines").distinct().collect():
        lines.setdefault((r.newsgroup, r.msg_id), []).append((r.line_no, bytes(r.line)))
    fetched = {}
    for key, (msg_id, _) in targets.items():
        parts = sorted(lines.get((key[0], msg_id), []))
        fetched[key] = "".join(_line_text(b) + "\n" for _, b in parts)
    merged = dict(stored)
    for key, body in fetched.items():
        if body:
            merged[key] = body
    got_merged = {(r.newsgroup, r.id): r.body for r in feed_jobs.upsert_bodies(spark, sf_small).collect()}
    assert got_merged == merged

    report = {(r.newsgroup, r.id): (r.msg_id, r.body, r.filled) for r in feed_jobs.backfill_feed_bodies(spark, sf_small).collect()}
    assert report == {k: (v[0], merged.get(k), bool(merged.get(k))) for k, v in targets.items()}
