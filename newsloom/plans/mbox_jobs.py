"""mbox loads: new ids, first copies, dictionaries, ids, header rows, the whole load and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import dedupe, dictionaries
from newsloom.plans import archive_load
from newsloom.plans import messages
from newsloom.plans.inputs import DEFAULT_PROCESSED_AT, Inputs
from newsloom.plans.publish import current_state, publish_batch, stored_dictionaries, stored_headers, stored_marks, written_row_counts
from newsloom.plans.state_jobs import after_checkpoint, mbox_progress, upsert_state
from newsloom.session import scratch_path


def _new_mbox(inputs: Inputs) -> DataFrame:
    accepted = inputs.mbox().filter(F.col("accepted"))
    return dedupe.new_messages(accepted, inputs.table("archive_headers"))


def new_mbox_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted mbox messages whose id is not yet stored for their newsgroup (repeats kept)."""
    return _new_mbox(Inputs(spark, root)).select("source_name", "position", "newsgroup", "msg_id")


def first_mbox_copies(spark: SparkSession, root: str) -> DataFrame:
    """One row per (newsgroup, msg_id) of the new mbox messages: the first copy and the copy count.

    Copies are collapsed before stored ids are removed, so a heavily repeated id is combined map-side.
    """
    inputs = Inputs(spark, root)
    accepted = inputs.mbox().filter(F.col("accepted"))
    return dedupe.new_messages(dedupe.dedupe_keys(accepted), inputs.table("archive_headers"))


def _kept(inputs: Inputs) -> DataFrame:
    return archive_load.stored_messages(inputs.mbox(), inputs.table("archive_headers"))


def mbox_subject_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """New subject dictionary rows per newsgroup, continuing the stored subject ids."""
    inputs = Inputs(spark, root)
    return dictionaries.build_dictionary(_kept(inputs), "subject", inputs.table("archive_headers"), "subject_id", "subject_id")


def mbox_sender_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """New sender dictionary rows per newsgroup, continuing the stored sender ids."""
    inputs = Inputs(spark, root)
    return dictionaries.build_dictionary(_kept(inputs), "sender", inputs.table("archive_headers"), "sender_id", "sender_id")


def mbox_header_ids(spark: SparkSession, root: str) -> DataFrame:
    """Header ids of newly stored mbox messages: dense per group after the stored highest id."""
    inputs = Inputs(spark, root)
    with_ids = dictionaries.assign_ids(_kept(inputs), inputs.table("archive_headers"))
    return with_ids.select("newsgroup", "msg_id", "id")


def mbox_batch(inputs: Inputs, processed_at: dt.datetime = DEFAULT_PROCESSED_AT, mbox: DataFrame | None = None,
               headers: DataFrame | None = None, known: dict[str, DataFrame] | None = None,
               bases: DataFrame | None = None) -> archive_load.Batch:
    msgs = inputs.mbox() if mbox is None else mbox
    stored = inputs.table("archive_headers") if headers is None else headers
    return archive_load.build_batch(msgs, stored, processed_at, known=known, bases=bases)


def mbox_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored header rows of the new mbox messages, with subject and sender dictionary ids."""
    return mbox_batch(Inputs(spark, root)).headers


def ingest_mbox(spark: SparkSession, root: str, archive_root: str | None = None, batch_id: int = 0,
                processed_at: dt.datetime = DEFAULT_PROCESSED_AT) -> DataFrame:
    """The whole mbox load over every record (saved progress ignored).

    Writes one published batch (headers, refs, bodies, subjects, senders, rejects and the updated
    source state) to ``archive_root`` (a new folder under the checkpoint root by default) and returns
    the header rows read back from the published batch. Messages already published under
    ``archive_root`` count as stored, so loading the same input again adds nothing.
    """
    inputs = Inputs(spark, root)
    headers = stored_headers(spark, inputs, archive_root, batch_id)
    batch = mbox_batch(inputs, processed_at, headers=headers, known=stored_dictionaries(spark, archive_root, batch_id),
                       bases=stored_marks(spark, inputs, archive_root, batch_id))
    state = upsert_state(current_state(spark, inputs, archive_root, batch_id), mbox_progress(inputs.table("mbox_records")), processed_at)
    return publish_batch(spark, batch, {"source_state": state}, archive_root, batch_id, purpose="mbox-archive")


def ingest_mbox_archive(spark: SparkSession, root: str) -> DataFrame:
    """The whole mbox load published as one batch; the new header rows."""
    return ingest_mbox(spark, root)


def resume_mbox(spark: SparkSession, root: str, archive_root: str | None = None, batch_id: int = 0,
                processed_at: dt.datetime = DEFAULT_PROCESSED_AT) -> DataFrame:
    """Resume an interrupted mbox load: only records past each file's saved position are loaded
    (busy files included, so a crash never blocks a file); afterwards every file is complete."""
    inputs = Inputs(spark, root)
    state = current_state(spark, inputs, archive_root, batch_id)
    records = after_checkpoint(inputs.table("mbox_records"), state)
    msgs = messages.mbox_messages(records, inputs.zones)
    headers = stored_headers(spark, inputs, archive_root, batch_id)
    batch = mbox_batch(inputs, processed_at, msgs, headers, stored_dictionaries(spark, archive_root, batch_id),
                       stored_marks(spark, inputs, archive_root, batch_id))
    new_state = upsert_state(state, mbox_progress(inputs.table("mbox_records")), processed_at)
    return publish_batch(spark, batch, {"source_state": new_state}, archive_root, batch_id, purpose="mbox-resume")


def resume_mbox_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Restart an interrupted mbox load from saved progress; the new header rows."""
    return resume_mbox(spark, root)


def write_mbox_batch(spark: SparkSession, root: str, archive_root: str | None = None, batch_id: int = 0) -> DataFrame:
    """Publish the mbox load as one batch and report the rows written per table and newsgroup."""
    target = archive_root or scratch_path(spark, "mbox-batch")
    ingest_mbox(spark, root, target, batch_id)
    return written_row_counts(spark, target, batch_id)


def write_archive_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows written per archive table and newsgroup by one published mbox batch."""
    return write_mbox_batch(spark, root)
