"""Importance resampling against a plain count of word runs."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from newsloom.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(text: str | None) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_scores(texts, target):
    corpus, wanted = Counter(), Counter()
    for text in texts:
        corpus.update(plain_runs(text[1]))
    for text in target:
        wanted.update(plain_runs(text))
    all_corpus, all_wanted = sum(corpus.values()), sum(wanted.values())

    def gain(bucket):
        return math.floor(1000 * math.log((wanted[bucket] + 1) * (all_corpus + 10000) / ((corpus[bucket] + 1) * (all_wanted + 10000))))

    rows = []
    for doc_id, text in texts:
        runs = plain_runs(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, runs))
        rows.append((doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    return rows


def sample_texts(rng):
    lines = [" ".join(rng.choices(["a", "B", "çé", "word", "x-y", "7"], k=rng.randint(0, 9))) for _ in range(40)]
    texts = [(k, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for k in range(400)]
    return [*texts, (400, None), (401, ""), (402, "\n\n a\n\nb \n c\n"), (None, "a b c " * 10), (7, "a b"), (9, "long " * 5000)]


def test_scores_and_ranks_equal_a_plain_count(spark):
    texts = sample_texts(random.Random(12))
    target = ["a word\nx y word", None, "7 7 7 çé"]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, weight string")
    found = resampling.rank_drawn(resampling.score_documents(docs, spark.createDataFrame([(t,) for t in target], "text string")), 10).collect()
    expected = plain_scores(texts, target)
    assert sorted(((r.doc_id, r.n_features, r.weight, r.score) for r in found), key=repr) == sorted(expected, key=repr)
    # A text of n words has 3n - 3 runs.
    entered = sorted((-score, -1 if doc_id is None else doc_id) for doc_id, n, _, score in expected if n >= 57)
    drawn = sorted((r.rank, -r.score, -1 if r.doc_id is None else r.doc_id) for r in found if r.rank)
    assert [r[1:] for r in drawn] == entered[: len(entered) // 10] and [r[0] for r in drawn] == list(range(1, len(drawn) + 1))


def test_drawn_rows_keep_their_columns_and_read_like_the_target(spark):
    rng = random.Random(13)
    texts = [(k, " ".join(rng.choices(["wanted", "kind", "of", "text"] if k % 10 == 0 else ["other", "stuff", "of", "here"], k=40)), k) for k in range(1000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, score int")
    target = spark.createDataFrame([("wanted kind of text",)] * 50, "text string")
    drawn = resampling.resampled(docs, target)
    assert drawn.columns == docs.columns
    rows = drawn.collect()
    assert len(rows) == 50 and all(r.doc_id % 10 == 0 and r.score == r.doc_id for r in rows)
    assert resampling.resampled(docs.limit(0), target).count() == 0
    assert resampling.resampled(docs, target.limit(0)).count() == 50
