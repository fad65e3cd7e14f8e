"""Chat formatting, shards, mixing and vector search on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newsloom.llm import chat, impact_search, mixing, sharding
from newsloom.session import materialize


def test_chat_is_read_back_as_written(spark):
    # Made up for the test: texts that hold the template's marks, and turns out of order.
    rows = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", r"a <\|b <\\| <| %0A"),
        (2, 0, "assistant", "first"), (2, None, "us%\ner", None), (2, 0, "assistant", "first"), (3, 0, None, ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    for conv_id, parts in grouped.items():
        whole = "".join(f"{role}\n{text}\n" for _, role, text in sorted(parts))
        learned = "".join(text for _, role, text in sorted(parts) if role == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(parts), hashlib.sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {k: r.wrong_turn for k, r in found.items()} == {1: None, 2: 0, 3: 0}
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_shards_fit_and_split_only_where_needed(spark):
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 != 0, F.col("id")).alias("key"), (F.col("id") % 50).alias("size"), F.lit("x").alias("shard")
    )
    shards = sharding.assign_shards(rows, "key", "size", byte_limit=5000).groupBy("shard").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.first("shard_depth").alias("depth")
    ).collect()
    assert sum(r.n for r in shards) == 6000 and max(r.size for r in shards) <= 5000
    # No shard lies inside another, and a bucket was split only if it was too large.
    names = sorted(r.shard for r in shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    parents = {r.shard[:-1] for r in shards if r.depth}
    assert all(sum(r.size for r in shards if r.shard.startswith(p)) > 5000 for p in parents)
    assert sharding.assign_shards(rows.limit(0), "key", "size").count() == 0


def test_a_row_above_the_limit_has_its_own_shard(spark):
    rows = spark.createDataFrame([(1, 9000), (2, 10), (3, 10), (3, None)], "key long, size long")
    shards = sharding.assign_shards(rows, "key", "size", byte_limit=100).groupBy("shard").agg(F.count("*").alias("n"), F.max("size").alias("most"))
    assert all(r.n == 1 for r in shards.collect() if r.most == 9000)


@pytest.mark.parametrize("options", [{"most_passes": 3.0}, {"budget": 3000.0, "most_passes": 4.0}, {"least_entropy": 0.8}])
def test_weights_meet_their_target(spark, options):
    sources = spark.createDataFrame([("a", 900), ("b", 90), (None, 10), ("none", 0)], "source string, n_tokens long")
    rows = mixing.source_weights(sources, **options).collect()
    weights = [r.weight for r in rows if r.weight]
    assert sum(weights) == pytest.approx(1)
    if "least_entropy" in options:
        assert -sum(w * np.log(w) for w in weights) == pytest.approx(0.8, abs=1e-4)
    else:
        assert max(r.quota / r.n_tokens for r in rows if r.n_tokens) == pytest.approx(options["most_passes"], rel=1e-4)


def test_training_order_reads_quotas_in_proportion(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "large").when(F.col("id") < 3900, "small").alias("source"),
        (F.col("id") % 7 + 1).alias("n_tokens"),
    )
    order = mixing.training_order(docs, block_tokens=2000).toPandas()
    assert set(order.doc_id) == set(range(4000)) and not order.duplicated(["doc_id", "pass_no"]).any()
    assert not order.duplicated(["block", "place"]).any()
    whole = order.groupby("source").n_tokens.sum() / order.n_tokens.sum()
    blocks = order[order.block < order.block.max()].groupby(["block", "source"]).n_tokens.sum().unstack()
    assert (blocks.div(blocks.sum(axis=1), axis=0) - whole).abs().to_numpy().max() < 0.02
    assert mixing.training_order(docs.limit(0)).count() == 0


def test_mixing_keeps_every_row(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 1), (1, "a b", "s", 2), (None, None, None, 3), (4, "", "t", 4)], "doc_id long, text string, source string, copies int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {r.copies for r in mixed.collect()} == {1, 2, 3, 4}


def test_corpus_is_written_in_training_order(spark):
    docs = spark.range(600).select(
        F.col("id").alias("doc_id"), F.lit("some words here").alias("text"), F.when(F.col("id") < 500, "large").otherwise("small").alias("source")
    )
    order = mixing.training_order(mixing.word_tokens(docs)).orderBy("block", "place").collect()
    encoded = corpus_pipeline.encode_text(spark, corpus_pipeline.mix_sources(spark, docs, ""), "")
    assert [r.doc_id for r in encoded.collect()] == [r.doc_id for r in order]
    read_back = materialize(encoded).repartition(5).orderBy("mix_block", "mix_place").collect()
    assert [r.doc_id for r in read_back] == [r.doc_id for r in order]


def test_search_equals_brute_force(spark):
    rng = random.Random(8)
    vectors = [(k, [rng.choice([rng.gauss(0, 1), 0.5]) for _ in range(12)]) for k in range(600)]
    vectors[7] = (7, vectors[3][1])
    odd = [(700, None), (710, []), (720, [None] * 12), (730, [float("nan")] * 12), (740, [float("inf")] * 12), (750, [1.0, 2.0]), (None, [1.0] * 12)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in impact_search.best_matches(frame, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    scaled = np.array([[int(np.floor(1024 * x)) for x in v] for _, v in vectors])
    for query in range(0, 600, 10):
        scores = scaled @ scaled[query]
        best = sorted((k for k in range(600) if k != query), key=lambda k: (-scores[k], k))[:5]
        assert found[query] == [(k, scores[k]) for k in best]
    assert set(found) == set(range(0, 600, 10))


@pytest.mark.parametrize("size", [40.0, 1e5, 6e5])
def test_large_components_are_scored_exactly(spark, size):
    rng = random.Random(11)
    vectors = [(k, [rng.gauss(0, 1) * (size if k % 3 else 1) for _ in range(6)]) for k in range(300)]
    vectors.append((300, [-v for v in vectors[4][1]]))
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = {k: [int(np.floor(1024 * x)) for x in v] for k, v in vectors}
    found = defaultdict(list)
    for r in impact_search.best_matches(frame, F.col("vec_id") % 10 == 0, k=4).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for query in range(0, 301, 10):
        scores = {k: sum(a * b for a, b in zip(v, whole[query])) for k, v in whole.items() if k != query}
        assert found[query] == sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:4]
