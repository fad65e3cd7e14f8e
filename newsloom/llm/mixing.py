"""Mixing sources to target weights by temperature.

A source's share of all tokens is raised to an exponent between 0 (all sources alike) and 1 (as they
are), which bisection finds for a limit on repetition or a target entropy. The weights become a training
order in blocks that each hold every source in proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.operators.sequence import running_sum_before
from newsloom.session import materialize
from newsloom.sources.tables import read_table

# Tokens in a block of the training order.
BLOCK_TOKENS = 1 << 20
# Passes over a source that still teach about as much as new text.
MOST_PASSES = 2.0
# Bisection steps that one aggregation takes at once, and how many aggregations follow each other.
STEPS_AT_ONCE, CUTS = 4, 5
# Running sums are taken over about so many documents at a time.
CELL_DOCUMENTS = 4096
ORDER_BITS = 62
# Columns that tell where a row stands in the training order.
PLACES = ["mix_block", "mix_place"]


def source_weights(
    sources: DataFrame, budget: float | None = None, most_passes: float = MOST_PASSES, least_entropy: float | None = None
) -> DataFrame:
    """``sources`` (``source``, ``n_tokens``) with ``weight`` (of sum 1) and ``quota``, the tokens to read.

    The exponent is the smallest that reads no source more than ``most_passes`` times or, with
    ``least_entropy``, the largest whose weights have at least that entropy in nats. Without a ``budget``
    of tokens it is the least that reads every source in full. Where a limit is out of reach the nearest
    exponent, 1 or 0, is taken. Sources without tokens get weight and quota 0. The exponent is found by
    aggregations over the sources, so their number doesn't matter.
    """
    total = sources.agg(F.sum("n_tokens")).first()[0] or 0
    share = F.col("n_tokens") / F.lit(float(max(total, 1)))
    shares = sources.withColumn("share", share)
    if not total:
        return shares.select(*sources.columns, F.lit(0.0).alias("weight"), F.lit(0.0).alias("quota"))
    filled = shares.filter("n_tokens > 0")

    def measure(exponents: list[float]) -> list:
        """Per exponent: the sum of the powers, the largest and smallest power per share, and the entropy."""
        columns = []
        for k, exponent in enumerate(exponents):
            power = F.pow("share", F.lit(exponent))
            entropy = F.log(F.sum(power)) - exponent * F.sum(power * F.log("share")) / F.sum(power)
            per_share = power / F.col("share")
            columns.append(F.struct(F.sum(power), F.max(per_share), F.min(per_share), entropy).alias(f"at_{k}"))
        return list(filled.agg(*columns).first())

    def tokens_to_read(power_sum: float, least: float) -> float:
        return total * power_sum / least if budget is None else budget

    low, high = 0.0, 1.0
    for _ in range(CUTS):
        parts = 1 << STEPS_AT_ONCE
        steps = [low + (high - low) * k / parts for k in range(parts + 1)]
        if least_entropy is None:
            passes = [tokens_to_read(p, least) * most / p / total for p, most, least, _ in measure(steps)]
            reached = [x <= most_passes for x in passes]
        else:
            reached = [entropy < least_entropy for *_, entropy in measure(steps)]
        at = reached.index(True) if any(reached) else parts
        low, high = steps[max(0, at - 1)], steps[at]
    exponent = high if least_entropy is None else low
    power_sum, _, least, _ = measure([exponent])[0]
    weight = F.when(F.col("n_tokens") > 0, F.pow("share", F.lit(exponent)) / power_sum).otherwise(0.0)
    return shares.select(*sources.columns, weight.alias("weight"), (weight * tokens_to_read(power_sum, least)).alias("quota"))


def training_order(
    docs: DataFrame,
    budget: float | None = None,
    most_passes: float = MOST_PASSES,
    least_entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 7,
) -> DataFrame:
    """Which documents to read in which order: ``doc_id``, ``source``, ``n_tokens``, ``pass_no`` (from 0),
    ``block`` and ``place`` (from 0, within the block).

    ``docs`` has ``doc_id``, ``source`` and ``n_tokens``. Each pass over a source is a random permutation
    of its documents; the last one stops at the source's quota (see :func:`source_weights`). Each block
    takes from every source its weight's part of ``block_tokens``, to a document, and is shuffled. A null
    source is a source of its own. Rows that share an id, null included, count as one document of the
    smallest of their sources. Documents without tokens are read in every full pass.
    """
    units = docs.groupBy("doc_id").agg(F.min(F.coalesce("source", F.lit(""))).alias("source"), F.sum("n_tokens").alias("n_tokens"))
    units = materialize(units.withColumn("n_tokens", F.coalesce("n_tokens", F.lit(0)).cast("long")))
    sources = units.groupBy("source").agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_docs"))
    weights = source_weights(materialize(sources), budget, most_passes, least_entropy)
    # A quota that only rounding keeps from a full pass gets it.
    passes = F.greatest(F.lit(1), F.ceil(F.col("quota") / F.greatest("source_tokens", F.lit(1)) - 1e-9)).cast("int")
    plan = weights.withColumnRenamed("n_tokens", "source_tokens").withColumn("passes", passes)
    copies = units.join(plan, "source").withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
    shuffled = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "pass_no", "doc_id"), 64 - ORDER_BITS)
    cells = max(1, (units.count() // CELL_DOCUMENTS))
    ordered = running_sum_before(
        copies.withColumn("shuffled", shuffled), ["source", "pass_no"], "shuffled", ["doc_id"], "n_tokens", "before",
        block_size=(1 << ORDER_BITS) // cells,
    )
    offset = F.col("pass_no") * F.col("source_tokens") + F.col("before")
    taken = ordered.withColumn("offset", offset).filter((F.col("offset") < F.col("quota") * (1 + 1e-9)) | (F.col("source_tokens") == 0))
    block = F.when(F.col("weight") > 0, F.floor(F.col("offset") / (F.col("weight") * block_tokens))).otherwise(0)
    placed = taken.withColumn("block", block.cast("long"))
    in_block = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "pass_no"), "doc_id", "pass_no"))
    return placed.select("doc_id", "source", "n_tokens", "pass_no", "block", (in_block - 1).alias("place"))


def word_tokens(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words as ``n_tokens``, which measures shares well enough."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
    return docs.select("doc_id", "source", words.cast("long").alias("n_tokens"))


def placed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mixture reads it, once at least, and its ``mix_block`` and
    ``mix_place`` in the training order, which replace columns of those names."""
    order = training_order(word_tokens(docs)).select("doc_id", F.col("block").alias("mix_block"), F.col("place").alias("mix_place"))
    joined = docs.drop(*PLACES).alias("d").join(order.alias("o"), F.col("d.doc_id").eqNullSafe(F.col("o.doc_id")))
    return joined.select("d.*", *[f"o.{place}" for place in PLACES])


def in_training_order(placed: DataFrame) -> DataFrame:
    """Rows of :func:`placed_documents` sorted over all partitions."""
    return placed.repartitionByRange(*PLACES).sortWithinPartitions(*PLACES)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mixture reads it, in training order."""
    return in_training_order(placed_documents(docs)).drop(*PLACES)


def document_training_order(spark: SparkSession, root: str) -> DataFrame:
    """The training order of all documents, mixed by source."""
    return training_order(word_tokens(read_table(spark, root, "documents")))
