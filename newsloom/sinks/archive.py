"""The archive store: five tables partitioned by newsgroup, written per batch and published by marker.

Plain Parquet has no transactions, so a batch is written under ``batch_id=<id>/attempt=<uuid>`` for
every table and becomes visible only when its marker row is written last. Readers join the tables
with the latest published attempt of each batch, so a half-written or retried batch is never seen
and rewriting a batch id replaces its rows instead of doubling them. Nothing is deleted.

A body can be stored again by a later batch; readers take the latest version. ``compact`` merges all
batches into one, whose marker hides the batches it replaces.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from newsloom.session import path_exists

SCHEMAS = {
    "headers": "newsgroup string, id long, msg_id string, posted_at timestamp, subject_id long, sender_id long, "
    "has_refs boolean, charset string, content_type string, processed_at timestamp",
    "refs": "newsgroup string, id long, ref_pos int, ref_msg_id string",
    "bodies": "newsgroup string, id long, body string",
    "subjects": "newsgroup string, subject_id long, subject string",
    "senders": "newsgroup string, sender_id long, sender string",
}
ARCHIVE_TABLES = list(SCHEMAS)
# Tables that loads write beside the archive tables; some are often empty, and then have no file to read a schema from.
SCHEMAS |= {
    "rejects": "source_kind string, source_name string, position long, newsgroup string, msg_id string, reject_reason string",
    "source_state": "source_name string, newsgroup string, position long, total long, in_progress boolean, updated_at timestamp",
    "held_back": "newsgroup string, position long, msg_id string, empties_before long",
    "backfill": "newsgroup string, id long, msg_id string, reason string, filled boolean",
    "marks": "newsgroup string, id long, subject_id long, sender_id long, from_batch boolean",
}
MARKERS = "_published"
MARKER_SCHEMA = "batch_id long, attempt string, tables string, published_at timestamp, replaces array<string>"
# The batch id of merged batches: older than any load, and never the id of a load that is written again.
MERGED_BATCH = -1


def _table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def write_batch(
    spark: SparkSession, root: str, batch_id: int, tables: dict[str, DataFrame], replaces: list[str] | None = None
) -> str:
    """Write every table of one batch, then publish it. Returns the attempt id.

    The five archive tables are written partitioned by ``newsgroup``; control tables written with
    them (rejects, source state, held-back rows) are partitioned by batch only. The marker row
    ``(batch_id, attempt, tables, published_at, replaces)`` is appended only after all writes succeeded;
    from then on readers no longer see the attempts in ``replaces``.
    """
    # A letter prefix keeps partition type inference from reading the attempt as a number.
    attempt = "a" + uuid.uuid4().hex
    for name, df in tables.items():
        tagged = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).withColumn("attempt", F.lit(attempt))
        by_group = name in ARCHIVE_TABLES and "newsgroup" in df.columns
        partitions = ["batch_id", "attempt"] + (["newsgroup"] if by_group else [])
        if by_group:
            # Gather each group's rows into few tasks so a batch writes few files per group; AQE
            # splits a group too large for one task and merges small ones.
            tagged = tagged.hint("rebalance", "newsgroup")
        tagged.write.mode("append").partitionBy(*partitions).parquet(_table_path(root, name))
    marker = spark.createDataFrame(
        [(int(batch_id), attempt, ",".join(sorted(tables)), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), replaces)],
        MARKER_SCHEMA,
    )
    marker.coalesce(1).write.mode("append").parquet(_table_path(root, MARKERS))
    return attempt


def published_batches(spark: SparkSession, root: str) -> DataFrame:
    """The latest published attempt of each batch id, with the names of its tables, without merged ones."""
    markers = spark.read.schema(MARKER_SCHEMA).parquet(_table_path(root, MARKERS))
    latest = Window.partitionBy("batch_id").orderBy(F.desc("published_at"), F.desc("attempt"))
    newest = markers.withColumn("_r", F.row_number().over(latest)).filter("_r = 1")
    replaced = markers.select(F.explode("replaces").alias("attempt"))
    return newest.join(replaced, "attempt", "left_anti").select("batch_id", "attempt", "tables")


def read_published(spark: SparkSession, root: str, table: str, schema: StructType | None = None,
                   batches: DataFrame | None = None) -> DataFrame:
    """Rows of ``table`` from published batch attempts only, or from ``batches`` (``batch_id``, ``attempt``).

    The marker table has one row per batch attempt; the semi join on the partition columns lets dynamic
    partition pruning skip unpublished attempts. A table that has no rows yet reads as empty with
    ``schema`` (when given).
    """
    batches = published_batches(spark, root) if batches is None else batches
    full = None
    if schema is not None:
        extra = [StructField("batch_id", LongType()), StructField("attempt", StringType())]
        full = StructType([f for f in schema.fields if f.name not in ("batch_id", "attempt")] + extra)
    if full is not None and not path_exists(spark, _table_path(root, table)):
        rows = spark.createDataFrame([], full)
    else:
        # With a schema, partition values (a newsgroup such as "2000") keep their declared types.
        reader = spark.read if full is None else spark.read.schema(full)
        rows = reader.parquet(_table_path(root, table))
    return rows.join(batches, on=["batch_id", "attempt"], how="left_semi")


def has_published(spark: SparkSession, root: str) -> bool:
    return path_exists(spark, _table_path(root, MARKERS))


def has_table(spark: SparkSession, root: str, table: str) -> bool:
    """Whether any batch has written ``table``."""
    return path_exists(spark, _table_path(root, table))


def latest_bodies(bodies: DataFrame) -> DataFrame:
    """One row per stored body of ``bodies`` (``newsgroup, id, body, batch_id``): its latest version."""
    return bodies.groupBy("newsgroup", "id").agg(F.max_by("body", "batch_id").alias("body"))


def compact(spark: SparkSession, root: str) -> None:
    """Merge all published batches into one, so that readers open few files.

    Readers find the same rows before and after. An interrupted run leaves the old batches in place, and a
    batch published meanwhile stays beside the merged one. A load that is written again afterwards finds
    its messages stored. Only the batch list, one short row per load, comes to the driver.
    """
    merged = published_batches(spark, root).collect()
    if [row.batch_id for row in merged] == [MERGED_BATCH]:
        return
    batches = spark.createDataFrame([(row.batch_id, row.attempt) for row in merged], "batch_id long, attempt string")
    tables = {}
    for name in sorted({name for row in merged for name in row.tables.split(",")}):
        schema = StructType.fromDDL(SCHEMAS[name]) if name in SCHEMAS else None
        rows = read_published(spark, root, name, schema, batches)
        if name == "bodies":
            rows = latest_bodies(rows)
        elif name == "marks":
            rows = rows.groupBy("newsgroup", "from_batch").agg(*[F.max(c).alias(c) for c in ("id", "subject_id", "sender_id")])
        elif name == "source_state":
            # Every load writes the whole state.
            rows = rows.filter(F.col("batch_id") == max(r.batch_id for r in merged if name in r.tables.split(",")))
        tables[name] = rows.drop("batch_id", "attempt")
    write_batch(spark, root, MERGED_BATCH, tables, replaces=[row.attempt for row in merged])
