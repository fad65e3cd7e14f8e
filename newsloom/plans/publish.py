"""Publishing one load batch to an archive folder and reading it back.

All tables of a batch (the five archive tables, rejects and any state table) are written under the
batch id and become visible together when the batch marker is written last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsloom.plans.archive_load import HEADER_COLUMNS, Batch, highest_ids
from newsloom.plans.inputs import Inputs
from newsloom.session import scratch_path
from newsloom.sinks import archive


def publish_batch(
    spark: SparkSession,
    batch: Batch,
    extra: dict[str, DataFrame] | None,
    archive_root: str | None,
    batch_id: int,
    purpose: str = "archive",
) -> DataFrame:
    """Write ``batch`` (and ``extra`` tables) as one published batch and return its header rows.

    ``archive_root`` defaults to a new folder under the shared checkpoint root. The returned header
    rows are read back from the published batch, so they are exactly what readers see.
    """
    root = archive_root or scratch_path(spark, purpose)
    tables = dict(batch.tables())
    tables.update(extra or {})
    archive.write_batch(spark, root, batch_id, tables)
    headers = read_table(spark, root, "headers", batch_id, batch.headers.schema)
    return headers.select(*HEADER_COLUMNS)


def read_table(
    spark: SparkSession, root: str, table: str, batch_id: int | None = None, schema: StructType | None = None
) -> DataFrame:
    """Published rows of one archive table without the batch bookkeeping columns."""
    if schema is None and table in archive.SCHEMAS:
        schema = StructType.fromDDL(archive.SCHEMAS[table])
    rows = archive.read_published(spark, root, table, schema)
    if batch_id is not None:
        rows = rows.filter(F.col("batch_id") == F.lit(int(batch_id)))
    return rows.drop("batch_id", "attempt")


def written_row_counts(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """``(table_name, newsgroup, rows)`` of one published batch, for the five archive tables."""
    parts = []
    for name in archive.ARCHIVE_TABLES:
        rows = read_table(spark, root, name, batch_id)
        parts.append(
            rows.groupBy("newsgroup").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "newsgroup", "rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def stored_headers(spark: SparkSession, inputs: Inputs, archive_root: str | None, batch_id: int | None = None) -> DataFrame:
    """Headers stored so far: the landed archive plus every batch published under ``archive_root``
    except ``batch_id`` itself, so rewriting a batch replaces its rows instead of finding them stored."""
    base = inputs.table("archive_headers").select(*HEADER_COLUMNS)
    if archive_root is None or not archive.has_published(spark, archive_root):
        return base
    published = archive.read_published(spark, archive_root, "headers", base.schema)
    if batch_id is not None:
        published = published.filter(F.col("batch_id") != F.lit(int(batch_id)))
    return base.unionByName(published.select(*HEADER_COLUMNS))


def stored_marks(spark: SparkSession, inputs: Inputs, archive_root: str | None, batch_id: int | None = None) -> DataFrame:
    """The highest ids in use: ``newsgroup, id, subject_id, sender_id, from_batch``, several rows per newsgroup.

    Every load publishes them with its batch, so a later one reads a row per newsgroup and batch instead of
    all stored headers. Headers are read only before the first load, or if a batch has them without such a
    table. The batch list, one short row per load, comes to the driver.
    """
    landed = highest_ids(inputs.table("archive_headers"), from_batch=False)
    if archive_root is None or not archive.has_published(spark, archive_root):
        return landed
    tables = [set(row.tables.split(",")) for row in archive.published_batches(spark, archive_root).collect() if row.batch_id != batch_id]
    name = "marks" if any("marks" in t for t in tables) and all("marks" in t for t in tables if "headers" in t) else "headers"
    rows = archive.read_published(spark, archive_root, name, StructType.fromDDL(archive.SCHEMAS[name]))
    if batch_id is not None:
        rows = rows.filter(F.col("batch_id") != F.lit(int(batch_id)))
    if name == "marks":
        return rows.drop("batch_id", "attempt")
    return landed.unionByName(highest_ids(rows, from_batch=True))


def stored_bodies(spark: SparkSession, inputs: Inputs, archive_root: str | None, batch_id: int | None = None) -> DataFrame:
    """``newsgroup, id, body`` of every version of every body stored so far, in the landed archive or by
    any batch published under ``archive_root`` except ``batch_id`` itself."""
    base = inputs.table("archive_bodies").select("newsgroup", "id", "body")
    if archive_root is None or not archive.has_published(spark, archive_root):
        return base
    published = archive.read_published(spark, archive_root, "bodies", StructType.fromDDL(archive.SCHEMAS["bodies"]))
    if batch_id is not None:
        published = published.filter(F.col("batch_id") != F.lit(int(batch_id)))
    return base.unionByName(published.select("newsgroup", "id", "body"))


def stored_dictionaries(spark: SparkSession, archive_root: str | None, batch_id: int | None = None) -> dict[str, DataFrame] | None:
    """The ``subjects`` and ``senders`` published under ``archive_root`` except by ``batch_id`` itself; None
    if nothing is published."""
    if archive_root is None or not archive.has_published(spark, archive_root):
        return None
    found = {}
    for name in ("subjects", "senders"):
        rows = archive.read_published(spark, archive_root, name, StructType.fromDDL(archive.SCHEMAS[name]))
        found[name] = rows if batch_id is None else rows.filter(F.col("batch_id") != F.lit(int(batch_id)))
    return found


def current_state(spark: SparkSession, inputs: Inputs, archive_root: str | None, batch_id: int | None = None) -> DataFrame:
    """The source state of the latest published batch before ``batch_id``, else the landed table."""
    if archive_root is None or not archive.has_published(spark, archive_root):
        return inputs.table("source_state")
    if not archive.has_table(spark, archive_root, "source_state"):
        return inputs.table("source_state")
    published = archive.read_published(spark, archive_root, "source_state")
    if batch_id is not None:
        published = published.filter(F.col("batch_id") < F.lit(int(batch_id)))
    if published.limit(1).count() == 0:
        return inputs.table("source_state")
    newest = published.agg(F.max("batch_id").alias("batch_id"))
    return published.join(newest, "batch_id", "left_semi").drop("batch_id", "attempt")
