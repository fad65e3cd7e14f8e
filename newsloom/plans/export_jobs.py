"""The archive published as mbox files, and read back as the mbox load reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import groups
from newsloom.plans import archive_load, messages
from newsloom.plans.inputs import Inputs
from newsloom.plans.people_jobs import message_texts
from newsloom.session import materialize, scratch_path
from newsloom.sinks.mbox import write_mbox_files
from newsloom.sources.mbox import read_mbox_files


def read_back(spark: SparkSession, folder: str, zones: DataFrame) -> DataFrame:
    """Every message of the mbox files in ``folder`` with the year in its file's name; ``msg_id`` is NULL for a
    message without one."""
    # Paths come percent-encoded, with a plus sign as it is.
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    records = read_mbox_files(spark, folder).withColumn("file_path", path)
    found = archive_load.with_body(messages.mbox_messages(records, zones))
    year = F.regexp_extract(groups.file_name(F.col("source_name")), r"\.(\d{4})0101\.mbox\.gz$", 1).cast("int")
    return found.select(
        "newsgroup", year.alias("file_year"), F.when(~F.col("synthetic"), F.col("msg_id")).alias("msg_id"), "posted_at",
        "subject", "sender", F.col("refs").alias("ref_ids"), "body",
    )


def export_mbox_files(spark: SparkSession, root: str) -> DataFrame:
    """All messages of the mbox, spool and feed sources written as mbox files; the messages as read back."""
    inputs, folder = Inputs(spark, root), scratch_path(spark, "mbox-export")
    found = message_texts(inputs, ["posted_at", "subject", "sender", "refs", "synthetic", "source_kind"])
    # The id made up for a feed record stands for the record and not for the message.
    msg_id = F.when(~(F.col("synthetic") & (F.col("source_kind") == "feed")), F.col("msg_id")).alias("msg_id")
    chosen = materialize(found.select("newsgroup", msg_id, "posted_at", "subject", "sender", F.col("refs").alias("ref_ids"), "body"))
    write_mbox_files(chosen, folder)
    return read_back(spark, folder, inputs.zones)
