"""Two feed syncs into one archive against plain Python: held-back articles return, nothing is stored twice."""

from __future__ import annotations

from collections import defaultdict

from newsloom.plans import feed_jobs
from newsloom.plans.inputs import Inputs
from newsloom.plans.publish import read_table


def plain_syncs(syncs, selected, archived):
    """``(newsgroup, position, msg_id)`` that each sync stores, and the saved numbers after it."""
    stored, saved, results = set(archived), {}, []
    for records, fetched in syncs:
        added, groups = [], defaultdict(list)
        for r in records:
            if r["newsgroup"] in selected and r["position"] > saved.get(r["newsgroup"], -1):
                groups[r["newsgroup"]].append(r)
        for group, rows in groups.items():
            first = {}
            for r in sorted(rows, key=lambda r: r["position"]):
                if r["accepted"] and (group, r["msg_id"]) not in stored:
                    first.setdefault(r["msg_id"], r)
            empties, held = 0, []
            for r in sorted(first.values(), key=lambda r: (r["position"], r["msg_id"])):
                if empties > 10:
                    held.append(r["position"])
                else:
                    added.append((group, r["position"], r["msg_id"]))
                    stored.add((group, r["msg_id"]))
                empties += r["synthetic"] or (group, r["raw_msg_id"]) not in fetched
            passed = [r["position"] for r in rows if not held or r["position"] < min(held)]
            if passed:
                saved[group] = max(passed)
        results.append((added, dict(saved), {k for k in stored}))
    return results


def test_held_back_articles_return_in_the_second_sync(spark, tmp_path):
    # Made up for the test: a group whose 12th to 30th articles lack bodies at first, and articles without ids.
    def record(group, n, msg_id, subject="s"):
        return (group, n, subject, f"p{n % 3}@x", "Tue, 3 Dec 1996 10:00:00 GMT" if n != 7 else "no date", msg_id, None, 10, 1, None)

    def line(group, msg_id):
        return (group, msg_id, 1, b"text")

    overview = [record("comp.a", n, f"<{n}~@a>") for n in range(1, 31)] + [record("comp.b", 5, None, ""), record("comp.b", 5, None, None), record("comp.b", 6, "<6@b>")]
    lines = [line("comp.a", f"<{n}~@a>") for n in range(1, 4)]
    later = [record("comp.a", n, f"<{n}~@a>") for n in range(31, 35)] + [record("comp.a", 40, "<2~@a>"), record("comp.b", 9, None), record("comp.b", 10, "~~")]
    later_lines = [line("comp.a", f"<{n}~@a>") for n in range(10, 33)] + [line("comp.b", "~~"), line("comp.b", "<6@b>")]
    types = "newsgroup string, position long, subject string, sender string, date string, msg_id string, references string, bytes long, lines long, xref string"
    tables = {
        "active_groups": ([("comp.a", 1, 5000), ("comp.b", 1, 5000)], "newsgroup string, first long, last long"),
        "tz_abbrevs": ([("GMT", 0)], "abbr string, offset_seconds int"),
        "archive_headers": ([], "newsgroup string, id long, msg_id string, posted_at timestamp, subject_id long, sender_id long, has_refs boolean, charset string, content_type string, processed_at timestamp"),
        "archive_bodies": ([], "newsgroup string, id long, body string"),
        "overview_rows": (overview, types), "body_lines": (lines, "newsgroup string, msg_id string, line_no int, line binary"),
    }
    first = {name: spark.createDataFrame(*rows) for name, rows in tables.items()}
    second = first | {"overview_rows": spark.createDataFrame(overview + later, types), "body_lines": spark.createDataFrame(lines + later_lines, tables["body_lines"][1])}
    syncs = [Inputs(spark, "", first), Inputs(spark, "", second)]
    parsed = [[r.asDict() for r in inputs.feed().collect()] for inputs in syncs]
    fetched = [{(g, m) for g, m, *_ in rows} for rows in (lines, lines + later_lines)]
    expected = plain_syncs(list(zip(parsed, fetched)), {"comp.a", "comp.b"}, [])
    # Articles were held back, and all of them are stored in the end.
    assert len(expected[0][0]) < 20 and len(expected[1][0]) > 15

    archive = str(tmp_path / "archive")
    found = feed_jobs.resume_feed(spark, syncs, archive).collect()
    usable = {r["msg_id"] for r in parsed[1] if not r["synthetic"]}
    assert sorted((r.newsgroup, r.msg_id) for r in found if r.msg_id) == sorted((g, m) for g, _, m in expected[1][0] if m in usable)
    assert sum(r.msg_id is None for r in found) == sum(m not in usable for _, _, m in expected[1][0]) == 2
    headers = read_table(spark, archive, "headers").collect()
    assert len(headers) == len(expected[1][2]) == len({(r.newsgroup, r.msg_id) for r in headers})
    for group in ("comp.a", "comp.b"):
        ids = {r.id: r.processed_at for r in headers if r.newsgroup == group}
        assert sorted(ids) == list(range(1, len(ids) + 1))
    state = {r.newsgroup: r.position for r in read_table(spark, archive, "source_state", 1).collect()}
    assert state == expected[1][1]
    # A body that was missing at first is filled in, although its id holds a character that cleaning removes.
    bodies = {(r.newsgroup, r.id): r.body for r in read_table(spark, archive, "bodies").collect()}
    late = next(r for r in headers if r.msg_id == "<10@a>")
    assert bodies[late.newsgroup, late.id] == "text\n"
