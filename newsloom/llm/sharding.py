"""Shards of bounded size by extendible hashing.

Every row has a path of hash bits. A bucket holds the rows whose paths begin with its prefix; one that
is over the byte limit splits on the next bit, the others stay, so shards differ in depth.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.session import materialize
from newsloom.sources.tables import read_table

# A shard holds at most this many bytes, the usual size of a shard that a training job streams.
SHARD_BYTES = 64 << 20
# Bits that the directory of a later pass looks further than that of the pass before.
DIRECTORY_STEP = 12
PATH_BITS = 128


def _bits(value) -> F.Column:
    return F.lpad(F.bin(value), 64, "0")


def _directory(rows: DataFrame, byte_limit: int, known: int, depth: int) -> DataFrame:
    """``cell`` (a path prefix of ``depth`` bits) and ``shard`` (the bucket it belongs to), for buckets
    that fit. All buckets of ``known`` bits in ``rows`` are over the limit already."""
    cells = rows.groupBy(F.substring("path", 1, depth).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("n")
    )
    cells = materialize(cells)
    prefixes = cells.select("*", F.explode(F.sequence(F.lit(known), F.lit(depth))).alias("bits"))
    prefixes = prefixes.withColumn("bucket", F.substring(F.col("cell"), F.lit(1), F.col("bits")))
    # A single row can't be split, whatever its size.
    fits = (F.sum("bytes") <= byte_limit) | (F.sum("n") == 1)
    fitting = prefixes.groupBy("bits", "bucket").agg(fits.alias("fits")).filter("fits")
    # Every longer prefix fits as well; the shortest one is the bucket that was never split.
    return prefixes.join(fitting, ["bits", "bucket"]).groupBy("cell").agg(F.min_by("bucket", "bits").alias("shard"))


def assign_shards(rows: DataFrame, key: str, bytes_column: str, byte_limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with ``shard``, the hash prefix of its bucket after a ``b``, and ``shard_depth``, its length.

    Rows of one key stay together unless they alone exceed the limit; then bits from the row's position
    split them, so neither a hot key nor repeated rows make a large shard. Only a single row above the
    limit does. Null keys are one key and null sizes count as 0. An empty table stays empty; columns named
    ``shard`` or ``shard_depth`` are replaced. ``rows`` is written to the checkpoint folder once: pass the
    columns that the manifest needs and let the shards' writer join the rest.
    """
    path = F.concat(_bits(F.xxhash64(F.col(key))), _bits(F.xxhash64(F.monotonically_increasing_id())))
    size = F.coalesce(F.col(bytes_column), F.lit(0)).cast("long")
    open_rows = materialize(rows.select(F.struct("*").alias("row"), path.alias("path"), size.alias("bytes")))
    total = open_rows.agg(F.sum("bytes")).first()[0] or 0
    known, depth = 0, max(1, math.ceil(math.log2(max(1, total / byte_limit)))) + 3
    done = None
    while True:
        found = open_rows.join(
            _directory(open_rows, byte_limit, known, depth), F.substring("path", 1, depth) == F.col("cell"), "left"
        )
        found = materialize(found.drop("cell"))
        fitting = found.filter("shard IS NOT NULL")
        done = fitting if done is None else done.unionByName(fitting)
        open_rows = found.filter("shard IS NULL").drop("shard")
        if depth == PATH_BITS or open_rows.isEmpty():
            break
        known, depth = depth, min(PATH_BITS, depth + DIRECTORY_STEP)
    kept = [c for c in rows.columns if c not in ("shard", "shard_depth")]
    return done.select(
        *[F.col("row")[c].alias(c) for c in kept],
        F.concat(F.lit("b"), "shard").alias("shard"),
        F.length("shard").alias("shard_depth"),
    )


def write_shards(rows: DataFrame, folder: str) -> None:
    """Write sharded ``rows`` to ``folder``, one sub-folder and one file per shard. Null shards get their own."""
    rows.repartition("shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, by its text's size in bytes."""
    docs = read_table(spark, root, "documents")
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return assign_shards(sizes, "doc_id", "n_bytes")
