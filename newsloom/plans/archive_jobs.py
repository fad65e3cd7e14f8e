"""Jobs over a published archive: fill its missing bodies, read it back as whole messages, compact it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsloom.plans.archive_load import HEADER_COLUMNS, highest_ids
from newsloom.plans.feed_jobs import refetched_bodies
from newsloom.plans.inputs import Inputs
from newsloom.plans.mbox_jobs import ingest_mbox
from newsloom.plans.publish import written_row_counts
from newsloom.plans.spool_jobs import ingest_spool
from newsloom.session import scratch_path
from newsloom.sinks import archive

MESSAGE = ["newsgroup", "id"]


def _published(spark: SparkSession, archive_root: str, table: str) -> DataFrame:
    return archive.read_published(spark, archive_root, table, StructType.fromDDL(archive.SCHEMAS[table]))


def adopt_landed_archive(spark: SparkSession, root: str, archive_root: str, batch_id: int = 0) -> None:
    """Publish the landed tables ``archive_headers`` and ``archive_bodies`` as a batch of their own."""
    inputs = Inputs(spark, root)
    headers = inputs.table("archive_headers").select(*HEADER_COLUMNS).dropDuplicates(MESSAGE)
    bodies = inputs.table("archive_bodies").select(*MESSAGE, "body").dropDuplicates(MESSAGE)
    archive.write_batch(spark, archive_root, batch_id, {"headers": headers, "bodies": bodies, "marks": highest_ids(headers, from_batch=True)})


def fill_bodies(spark: SparkSession, root: str, archive_root: str, batch_id: int) -> None:
    """Publish a batch with the fetched bodies of stored feed articles whose body is missing or empty."""
    headers, bodies = (_published(spark, archive_root, name) for name in ("headers", "bodies"))
    added, report = refetched_bodies(Inputs(spark, root), headers, bodies)
    archive.write_batch(spark, archive_root, batch_id, {"bodies": added, "backfill": report})


def load_archive(spark: SparkSession, root: str, archive_root: str) -> None:
    """Continue the landed archive with the mbox load, the spool load and a body backfill, a batch each."""
    adopt_landed_archive(spark, root, archive_root, 0)
    ingest_mbox(spark, root, archive_root, 1)
    ingest_spool(spark, root, archive_root, 2)
    fill_bodies(spark, root, archive_root, 3)


def archived_messages(spark: SparkSession, archive_root: str) -> DataFrame:
    """Every stored message as one row: its header with subject, sender, references and body.

    ``ref_ids`` is in header order and empty without references. ``subject``, ``sender`` and ``body`` are
    NULL where the archive holds none.
    """
    headers = _published(spark, archive_root, "headers")
    references = _published(spark, archive_root, "refs").groupBy(*MESSAGE).agg(
        F.array_sort(F.collect_list(F.struct("ref_pos", "ref_msg_id"))).alias("_refs")
    )
    bodies = archive.latest_bodies(_published(spark, archive_root, "bodies"))
    subjects, senders = (_published(spark, archive_root, t).drop("batch_id", "attempt") for t in ("subjects", "senders"))
    joined = headers.join(references, MESSAGE, "left").join(bodies, MESSAGE, "left")
    joined = joined.join(subjects, ["newsgroup", "subject_id"], "left").join(senders, ["newsgroup", "sender_id"], "left")
    ref_ids = F.coalesce(F.col("_refs.ref_msg_id"), F.array().cast("array<string>"))
    return joined.select(*MESSAGE, "msg_id", "posted_at", "subject", "sender", ref_ids.alias("ref_ids"), "body")


def read_archive_messages(spark: SparkSession, root: str) -> DataFrame:
    """The archive after an mbox load, a spool load and a body backfill, read back as whole messages."""
    target = scratch_path(spark, "archive")
    load_archive(spark, root, target)
    return archived_messages(spark, target)


def compact_archive(spark: SparkSession, root: str) -> DataFrame:
    """Merge the batches of several loads into one and count its rows per table and newsgroup."""
    target = scratch_path(spark, "archive")
    load_archive(spark, root, target)
    archive.compact(spark, target)
    return written_row_counts(spark, target, archive.MERGED_BATCH)
