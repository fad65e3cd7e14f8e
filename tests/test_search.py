"""Archive search against plain Python that scores every message for every search."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from newsloom.plans import search

WORD = re.compile(r"[^\W_]+")


def test_best_messages_equal_plain_scores(spark, tmp_path):
    rng = random.Random(31)
    vocabulary = ["the"] * 12 + ["compiler", "Kernel", "café", "x25", "modem", "rare"]
    messages = [(rng.choice("ab") + ".g", f"m{k}", " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))) for k in range(300)]
    messages += [("a.g", "n1", None), ("a.g", "n2", "KERNEL-kernel, kernel!"), ("a.g", "n3", "...")]
    searches = [("s1", "The Kernel modem modem"), ("s2", "rare CAFÉ"), ("s3", None), ("s4", "unknown"), ("s5", "--")]
    search.write_index(spark.createDataFrame(messages, "newsgroup string, msg_id string, text string"), str(tmp_path))
    found = search.find_messages(spark.createDataFrame(searches, "search string, text string"), str(tmp_path)).collect()

    counts = [Counter(w.lower() for w in WORD.findall(text or "")) for _, _, text in messages]
    mean = sum(c.total() for c in counts) / len(counts)
    expected = []
    for name, text in searches:
        words, scored = {w.lower() for w in WORD.findall(text or "")}, []
        for (group, msg_id, _), count in zip(messages, counts):
            score = 0
            for word in words & count.keys():
                n = sum(word in c for c in counts)
                score += math.log(1 + (len(messages) - n + 0.5) / (n + 0.5)) * 2.2 * count[word] / (count[word] + 0.3 + 0.9 * count.total() / mean)
            if words & count.keys():
                scored.append((-round(score, 6), group, msg_id))
        expected += [(name, rank, group, msg_id, -score) for rank, (score, group, msg_id) in enumerate(sorted(scored)[:10], start=1)]
    assert sorted(map(tuple, found)) == expected


def test_scores_are_not_shuffled_for_every_search_and_message(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "SHARED_WORDS_A_TASK", 50)
    messages = [("a.g", f"m{k:03}", "the same words") for k in range(200)] + [("a.g", "n", "other words")]
    search.write_index(spark.createDataFrame(messages, "newsgroup string, msg_id string, text string"), str(tmp_path))
    searches = spark.createDataFrame([("s1", "the same"), ("s2", "words")], "search string, text string")
    found = search.find_messages(searches, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(search#\d+, (newsgroup|block|message)", plan)
    best = {(r.search, r["rank"]): r.msg_id for r in found.collect()}
    assert [best["s1", k] for k in range(1, 11)] == [f"m{k:03}" for k in range(10)]
    assert len(best) == 20 and best["s2", 1] == "n"
