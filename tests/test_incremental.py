"""Results kept up to date from batch to batch, against plain Python over everything at once."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from newsloom.plans import group_profiles, thread_updates, threads


def plain_threads(edges, ids):
    """The smallest id that each of ``ids`` is connected to over ``edges``."""
    parent = {k: k for k in ids}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in edges:
        if a in parent and b in parent:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {k: root(k) for k in ids}


def test_threads_after_each_batch_equal_those_over_everything(spark):
    rng = random.Random(21)
    numbers = list(range(240))
    rng.shuffle(numbers)
    batches, known = [], {}
    for batch in (1, 2, 3):
        rows = []
        for k in numbers[(batch - 1) * 80 : batch * 80]:
            # References go to earlier, later and unknown messages; some ids come twice with other references.
            refs = [f"m{rng.randrange(300)}" for _ in range(rng.choice([0, 0, 1, 1, 2]))]
            rows.append(("g" if k % 5 else "h", f"m{k}", "s", k, None, refs))
            if k % 9 == 0:
                rows.append(("g" if k % 5 else "h", f"m{k}", "s", k, "later text", [f"m{k % 7}"]))
        if batch > 1:
            rows.append((*batches[0][0][:5], ["m0", "m1", "m2"]))
        batches.append(rows)
        for group, msg_id, *_, refs in rows:
            known.setdefault((group, msg_id), (batch, refs))
    schema = "newsgroup string, msg_id string, source_name string, position long, references string, refs array<string>"
    found = thread_updates.thread_history(spark, [spark.createDataFrame(rows, schema) for rows in batches]).collect()

    def threads(last):
        ids = [key for key, (batch, _) in known.items() if batch <= last]
        return plain_threads([(key, (key[0], ref)) for key in ids for ref in known[key][1]], ids)

    earlier, final = threads(2), threads(3)
    sizes = Counter(final.values())
    assert len(found) == len(known)
    for r in found:
        key = (r.newsgroup, r.msg_id)
        assert (r.batch, r.thread_id, r.thread_size) == (known[key][0], final[key][1], sizes[final[key]])
        assert r.earlier_thread_id == (earlier[key][1] if key in earlier else None)
    assert any(earlier[key] != final[key] for key in earlier)


def test_profiles_cover_all_loads_so_far(spark, tmp_path):
    rng = random.Random(22)
    loads = []
    for _ in range(3):
        topics = [f"t{min(int(rng.expovariate(0.02)), 400)}" for _ in range(4000)]
        rows = [(rng.choice("aab"), rng.choice([f"p{rng.randrange(3000)}", None]), topic) for topic in topics]
        loads.append([*rows, ("c", None, None), (None, "p", "t")])
    for number, rows in enumerate(loads, start=1):
        group_profiles.add_load(spark.createDataFrame(rows, "newsgroup string, sender string, topic string"), str(tmp_path), number)
    found = {(r.load_no, r.newsgroup): r for r in group_profiles.profiles(spark, str(tmp_path), 3).collect()}
    seen = defaultdict(list)
    for number, rows in enumerate(loads, start=1):
        for row in rows:
            if row[0]:
                seen[row[0]].append(row)
        for group, messages in seen.items():
            row = found.pop((number, group))
            senders = len({m[1] for m in messages if m[1]})
            shares = {t: n / len(messages) for t, n in Counter(m[2] for m in messages if m[2]).items()}
            assert row.messages == len(messages) and row.est_senders == pytest.approx(senders, rel=0.05)
            assert {t for t, s in shares.items() if s >= 0.01} <= set(row.topics) <= {t for t, s in shares.items() if s >= 0.009}
            assert row.topics == sorted(row.topics)
    assert not found


def test_busiest_seconds_count_late_rows(spark, tmp_path):
    from newsloom.streaming.peaks import stream_peaks

    rng = random.Random(23)
    start = dt.datetime(2026, 3, 2, 10)
    log = [("g" if k % 3 else "h", start + dt.timedelta(microseconds=int(rng.triangular(0, 6e8, 2e8)) // 10**5 * 10**5)) for k in range(3000)]
    # Rows exactly sixty seconds apart count together, and repeated rows count each time.
    log += [("edge", start), ("edge", start + dt.timedelta(seconds=60)), ("edge", start + dt.timedelta(seconds=121)), ("edge", start + dt.timedelta(seconds=121))]
    rng.shuffle(log)
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    landing.mkdir()

    def land(number):
        rows = [(group, "s", 1, at) for group, at in log[number::3]]
        part = tmp_path / f"part{number}"
        spark.createDataFrame(rows, "newsgroup string, source_name string, position long, processed_at timestamp").coalesce(1).write.parquet(str(part))
        next(part.glob("*.parquet")).rename(landing / f"{number}.parquet")

    land(0)
    stream_peaks(spark, str(landing), work=work)
    land(1)
    land(2)
    found = {r.newsgroup: (r.per_minute, r.reached_at) for r in stream_peaks(spark, str(landing), work=work, files_per_trigger=1).collect()}
    expected = {}
    for group in ("g", "h", "edge"):
        times = [at for g, at in log if g == group]
        counts = [(-sum(at - dt.timedelta(seconds=60) <= other <= at for other in times), at) for at in set(times)]
        expected[group] = (-min(counts)[0], min(counts)[1])
    assert found == expected and found["edge"] == (2, start + dt.timedelta(seconds=60))


def test_mbox_files_are_numbered_in_the_batch_that_brings_them(spark, tmp_path):
    import gzip

    from newsloom.sources.mbox import read_mbox_files
    from newsloom.streaming.mbox_files import message_contents, stream_mbox_files

    folder, work = tmp_path / "in", str(tmp_path / "work")
    folder.mkdir()

    def write(name, n):  # made up for the test
        messages = [f"From a{k} Mon\r\nSubject: {name} {k}\n\nbody \xe9\n>From quoted\n\n".encode("latin-1") for k in range(n)]
        (folder / name).write_bytes(gzip.compress(b"".join(messages)))

    write("b.20010101.mbox.gz", 3)
    write("c.mbox.gz", 1)
    assert stream_mbox_files(spark, str(folder), work=work).count() == 4
    write("a.mbox.gz", 40)
    write("d.mbox.gz", 2)
    streamed = stream_mbox_files(spark, str(folder), work=work, files_per_trigger=1)
    whole = read_mbox_files(spark, str(folder))
    assert sorted(map(tuple, streamed.select(*whole.columns).collect())) == sorted(map(tuple, whole.collect()))
    contents = {(r.source_name.rsplit("/", 1)[-1], r.position): bytes(r.content) for r in message_contents(streamed).collect()}
    assert contents["a.mbox.gz", 40] == b"Subject: a.mbox.gz 39\n\nbody \xe9\n>From quoted" and len(contents) == 46


def test_threads_are_never_broadcast(spark):
    schema = "newsgroup string, msg_id string, source_name string, position long, references string, refs array<string>"
    batches = [spark.createDataFrame([("g", f"m{k}", "s", k, None, [f"m{k + 1}"])], schema) for k in (1, 2)]
    found = thread_updates.thread_history(spark, batches)
    nodes, edges = (spark.createDataFrame([("g", "m1", "m2")], "newsgroup string, msg_id string, ref_msg_id string") for _ in range(2))
    for rows in (found, threads.components(nodes, edges), threads.edges_within(batches[0])):
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    assert {(r.msg_id, r.thread_id, r.thread_size) for r in found.collect()} == {("m1", "m1", 2), ("m2", "m1", 2)}
