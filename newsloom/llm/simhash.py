"""Near-duplicate documents by SimHash fingerprints and a covering code.

Two fingerprints that differ in few bits agree in one of a few segments up to a single bit. Each segment
is covered by a Hamming code: every value lies within one bit of exactly one code word, its anchor. A
fingerprint is copied to all anchors within two bits (covering radius plus threshold), where it meets the
fingerprints that live there, and only those are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from newsloom.llm.components import connected_components
from newsloom.session import materialize
from newsloom.sources.tables import read_table

HASH_SEED = 42
# Hashes whose bits are counted at a time.
HASH_BLOCK = 1 << 15


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of ``text``: a bit is set if more than half of the shingles' hashes have it.

    Words are parted by ASCII white space and A-Z are lower-cased; repeated shingles count each time. A
    text of fewer words is one shingle, one without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = (ends - lengths)[: len(last)].tolist()
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(last), HASH_BLOCK):
        spans = zip(first[at : at + HASH_BLOCK], last[at : at + HASH_BLOCK])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, carry: bool = False) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row; a null text counts as empty.
    With ``carry`` the column ``document`` holds the whole row."""
    carried = ["document"] if carry else []
    schema = StructType.fromDDL("doc_id long, bits long")

    def compute(batches):
        for batch in batches:
            values = [fingerprint(text or "", shingle_words) for text in batch.column("text").to_pylist()]
            bits = np.array(values, np.uint64).view(np.int64)
            columns = [batch.column("doc_id"), pa.array(bits, pa.int64()), *map(batch.column, carried)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "bits", *carried])

    chosen = [F.col("doc_id").cast("long"), F.col("text").cast("string")]
    if carry:
        chosen.append(F.struct(*docs.columns).alias("document"))
        schema = StructType([*schema.fields, StructField("document", docs.schema)])
    return docs.select(*chosen).mapInArrow(compute, schema)


def segment_layout(max_distance: int) -> tuple[int, int]:
    """How many segments to cut 64 bits into, and the order m of their Hamming codes (2**m - 1 bits).

    With s segments, one of them differs in at most ``max_distance // s`` bits, which must be one at most.
    """
    segments = max_distance // 2 + 1
    order = (64 // segments + 1).bit_length() - 1
    if order < 3:
        raise ValueError("fingerprints of 64 bits can be linked at up to 17 differing bits")
    return segments, order


def anchors(bits: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """The anchor each fingerprint lives at, and all those it is compared at.

    Both frames have ``segment``, ``anchor`` and the columns of ``bits`` (distinct values of ``bits``).
    In a Hamming code the syndrome, the exclusive or of the positions of all set bits, names the bit to
    flip to reach the nearest code word. Flipping any bit i and the bit ``i ^ syndrome`` leads to a code
    word as well, and these are all those within two bits.
    """
    segments, order = segment_layout(max_distance)
    width = (1 << order) - 1
    parts = bits.select("*", F.explode(F.array(*[F.lit(s) for s in range(segments)])).alias("segment"))
    shifted = F.expr(f"shiftrightunsigned(bits, segment * {width})")
    parts = parts.withColumn("value", shifted.bitwiseAND(F.lit((1 << width) - 1)))
    syndrome = F.lit(0)
    for k in range(order):
        # Bit p - 1 stands for position p; this mask holds the positions that have bit k.
        mask = sum(1 << (p - 1) for p in range(1, width + 1) if p >> k & 1)
        parity = F.bit_count(F.col("value").bitwiseAND(F.lit(mask))) % 2
        syndrome = syndrome + parity * (1 << k)
    parts = parts.withColumn("syndrome", syndrome.cast("int"))

    def flip(position: str) -> str:
        return f"IF({position} = 0, 0L, shiftleft(1L, {position} - 1))"

    home = F.expr(f"value ^ {flip('syndrome')}")
    near = F.expr(
        f"IF(syndrome = 0, array(value), transform(filter(sequence(0, {width}), i -> i < (i ^ syndrome)),"
        f" i -> value ^ {flip('i')} ^ {flip('(i ^ syndrome)')}))"
    )
    return (
        parts.select(*bits.columns, "segment", home.alias("anchor")),
        parts.select(*bits.columns, "segment", F.explode(near).alias("anchor")),
    )


def near_pairs(bits: DataFrame, max_distance: int = 3) -> DataFrame:
    """``a`` and ``b``: the ``node`` of every two distinct fingerprints with at most ``max_distance``
    differing bits (``a < b``). ``bits`` holds ``node`` and distinct ``bits``. A pair can come up twice."""
    home, near = anchors(bits, max_distance)
    left, right = home.alias("l"), near.alias("r")
    close = F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= max_distance
    met = (F.col("l.segment") == F.col("r.segment")) & (F.col("l.anchor") == F.col("r.anchor"))
    pairs = left.join(right, met & close & (F.col("l.node") != F.col("r.node")))
    return pairs.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest document id that can be reached over links between fingerprints of
    at most ``max_distance`` differing bits. Documents with equal fingerprints are one node of that
    graph, however many they are. Null and empty texts share fingerprint zero. A row without an id gets
    the component of its fingerprint, null if no row with an id is near. Repeated rows stay repeated.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    nodes = marked.filter("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("node"))
    nodes = materialize(nodes)
    found = connected_components(near_pairs(nodes, max_distance))
    linked = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(linked, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the smallest id, null ids last.

    Every row is judged by its own fingerprint, so an id that stands for two different texts keeps both.
    """
    marked = fingerprints(docs, shingle_words, carry=True).withColumn("row", F.monotonically_increasing_id())
    marked = materialize(marked)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    nodes = materialize(marked.groupBy(F.col("bits").alias("node")).agg(first))
    found = connected_components(near_pairs(nodes.select("node", F.col("node").alias("bits")), max_distance))
    groups = nodes.join(found, "node", "left").groupBy(F.coalesce("component", "node").alias("component"))
    kept = groups.agg(F.min("first").alias("first")).select(F.col("first.row").alias("row"))
    return marked.join(kept, "row", "left_semi").select("document.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
