"""Spelling groups against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from newsloom.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


def test_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(14)
    words = ["".join(rng.choices("abcdeé×", k=rng.randint(5, 8))) for _ in range(60)] + ["Tomorrow", "ÉCLAIRS", "éclairs"]
    texts = []
    for rank, word in enumerate(words):
        variants = {word}
        for _ in range(12):  # up to three edits away, so that forms make chains
            changed = list(rng.choice(sorted(variants)))
            at = rng.randrange(len(changed))
            changed[at : at + rng.choice([0, 1])] = rng.choice(["", "a", "é", "z"])
            variants.add("".join(changed))
        for variant in variants:
            texts.append(" 1".join([variant] * rng.choice([1, 5, 6, 30, 200, 1100])))
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, None, "x"), (1, "", "x"), (1, "tomorow " * 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = [tuple(r) for r in spelling.group_spellings(spelling.word_occurrences(docs)).collect()]
    expected = plain_groups([r[1] for r in rows])
    assert len(found) == len(expected) and set(found) == expected
    assert any(form and form != root for _, form, root, *_ in expected)
    assert spelling.group_spellings(spelling.word_occurrences(docs.limit(0))).count() == 0


def test_words_are_never_broadcast(spark):
    vocabulary = spark.createDataFrame([("letters", 9), ("leters", 5), ("lettres", 5)], "word string, n long")
    words = spark.createDataFrame([("letters",)] * 30 + [("leters",)] * 5, "word string")
    for found in (spelling.near_words(vocabulary), spelling.group_spellings(words)):
        assert found.count() == 2
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
