"""Reply-graph jobs (threads, depth, latency, dangling references) against brute-force answers.

The made-up graph has long chains, a cycle, a self reference, a diamond, references to ids that
exist nowhere or only in another group, and the same id in two groups.
"""

from __future__ import annotations

import datetime as dt
import random

from newsloom.plans.threads import dangling, depths, latency, parents, threads

BASE = dt.datetime(2000, 1, 1)


def _graph():
    rnd = random.Random(11)
    rows = []
    # A long chain in one group: m0 <- m1 <- ... <- m59.
    for i in range(60):
        rows.append(("big", f"<m{i:03d}>", [f"<m{i - 1:03d}>"] if i else [], BASE + dt.timedelta(minutes=i)))
    # A random forest with extra references to older messages and to nowhere.
    for i in range(200):
        refs = [f"<t{rnd.randrange(i):03d}>" for _ in range(rnd.randrange(3))] if i else []
        if rnd.random() < 0.2:
            refs.append("<nowhere>")
        when = None if rnd.random() < 0.1 else BASE + dt.timedelta(seconds=rnd.randrange(-5000, 5000) + i * 60)
        rows.append(("big", f"<t{i:03d}>", refs, when))
    # A cycle a <-> b with c below it, a self reference and a diamond.
    rows += [
        ("small", "<a>", ["<b>"], BASE), ("small", "<b>", ["<a>"], BASE), ("small", "<c>", ["<a>"], BASE),
        ("small", "<self>", ["<self>"], BASE),
        ("small", "<r>", [], BASE), ("small", "<x>", ["<r>"], BASE), ("small", "<y>", ["<r>"], BASE),
        ("small", "<z>", ["<x>", "<y>"], BASE + dt.timedelta(hours=1)),
        ("small", "<m000>", ["<m001>"], BASE), ("other", "<only-here>", ["<m000>", "<stored>"], BASE),
    ]
    return rows


def _frame(spark):
    return spark.createDataFrame(_graph(), "newsgroup string, msg_id string, refs array<string>, posted_at timestamp")


def _brute_threads(rows):
    nodes = {(g, m) for g, m, _, _ in rows}
    adj = {n: set() for n in nodes}
    for g, m, refs, _ in rows:
        for r in refs:
            if (g, r) in nodes and r != m:
                adj[(g, m)].add((g, r))
                adj[(g, r)].add((g, m))
    out, seen = {}, set()
    for n in sorted(nodes):
        if n in seen:
            continue
        comp, stack = set(), [n]
        while stack:
            cur = stack.pop()
            if cur in comp:
                continue
            comp.add(cur)
            stack.extend(adj[cur] - comp)
        seen |= comp
        label = min(m for _, m in comp)
        for c in comp:
            out[c] = (label, len(comp))
    return out


def _brute_parents(rows):
    nodes = {(g, m) for g, m, _, _ in rows}
    parent = {}
    for g, m, refs, _ in rows:
        candidates = [r for r in refs if (g, r) in nodes and r != m]
        parent[(g, m)] = candidates[-1] if candidates else None
    return parent


def _brute_depths(rows):
    parent = _brute_parents(rows)
    out = {}
    for (g, m) in parent:
        seen, cur, depth = set(), m, 0
        while parent[(g, cur)] is not None and cur not in seen:
            seen.add(cur)
            cur = parent[(g, cur)]
            depth += 1
        out[(g, m)] = (depth, cur) if parent[(g, cur)] is None else (None, None)
    return out


def test_threads_are_connected_components(spark):
    rows = _graph()
    got = {(r.newsgroup, r.msg_id): (r.thread_id, r.thread_size) for r in threads(_frame(spark)).collect()}
    assert got == _brute_threads(rows)


def test_reply_depth_follows_last_parent(spark):
    rows = _graph()
    got = {(r.newsgroup, r.msg_id): (r.parent_id, r.depth, r.root_id) for r in depths(parents(_frame(spark))).collect()}
    parent = _brute_parents(rows)
    want = {k: (parent[k], *v) for k, v in _brute_depths(rows).items()}
    assert got == want
    assert got[("big", "<m059>")] == ("<m058>", 59, "<m000>")
    assert got[("small", "<c>")] == ("<a>", None, None)


def test_reply_latency(spark):
    rows = _graph()
    times = {(g, m): t for g, m, _, t in rows}
    parent = _brute_parents(rows)
    pairs = {}
    for (g, m), p in parent.items():
        if p is not None and times[(g, m)] is not None and times[(g, p)] is not None:
            pairs.setdefault(g, []).append(int((times[(g, m)] - times[(g, p)]).total_seconds()))
    got = {r.newsgroup: (r.pairs, r.negative, r.mean_seconds, r.max_seconds) for r in latency(_frame(spark)).collect()}
    want = {g: (len(d), sum(x < 0 for x in d), sum(d) / len(d), max(d)) for g, d in pairs.items()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][:2] == want[g][:2] and abs(got[g][2] - want[g][2]) < 1e-6 and got[g][3] == want[g][3]


def test_dangling_references(spark):
    rows = _graph()
    stored = spark.createDataFrame([("archive", "<stored>")], "newsgroup string, msg_id string")
    ids_by_group = {(g, m) for g, m, _, _ in rows} | {("archive", "<stored>")}
    ids = {m for _, m in ids_by_group}
    want = {}
    for g, m, refs, _ in rows:
        for r in refs:
            e, s, o, d = want.get(g, (0, 0, 0, 0))
            same = (g, r) in ids_by_group
            want[g] = (e + 1, s + same, o + (not same and r in ids), d + (r not in ids))
    got = {r.newsgroup: (r.edges, r.resolved_same_group, r.resolved_other_group, r.dangling)
           for r in dangling(_frame(spark), stored).collect()}
    assert got == want


def test_thread_summaries(spark):
    from newsloom.plans.threads import thread_summaries

    rows = [(g, m, refs, t, f"sender{i % 7}" if i % 5 else None, f"subject {m}") for i, (g, m, refs, t) in enumerate(_graph())]
    df = spark.createDataFrame(
        rows, "newsgroup string, msg_id string, refs array<string>, posted_at timestamp, sender string, subject string"
    )
    comps = _brute_threads(_graph())
    members = {}
    for g, m, _, t, s, subj in rows:
        members.setdefault((g, comps[(g, m)][0]), []).append((t, m, s, subj))
    want = {}
    for key, items in members.items():
        dated = [x for x in items if x[0] is not None]
        first = min(items, key=lambda x: (x[0] is None, x[0] or BASE, x[1]))
        want[key] = (len(items), len({x[2] for x in items if x[2] is not None}),
                     min(x[0] for x in dated) if dated else None, max(x[0] for x in dated) if dated else None, first[3])
    got = {(r.newsgroup, r.thread_id): tuple(r)[2:] for r in thread_summaries(df).collect()}
    assert got == want
