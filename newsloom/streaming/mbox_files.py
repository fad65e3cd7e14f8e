"""Mbox files that arrive in a folder, as a stream of numbered message records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.session import scratch_path
from newsloom.sources.mbox import mbox_chunks, numbered_records, read_mbox_messages
from newsloom.streaming.ingest import run_batches


def stream_mbox_files(spark: SparkSession, folder: str, glob: str = "*.mbox.gz", work: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """``file_path, position, record`` of all mbox files that have arrived under ``folder``, as ``read_mbox_files`` gives them.

    A file arrives whole and is read once, in the batch that brings it, so its messages are numbered from 1
    whatever else comes with it. Each batch writes its records under its id in ``work``, where they can be
    loaded as a table or as a stream; a replayed batch replaces its own. Running again with the same ``work``
    folder goes on with the files that are new.
    """
    work = work or scratch_path(spark, "mbox-files")
    reader = spark.readStream if files_per_trigger is None else spark.readStream.option("maxFilesPerTrigger", files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        # Written before it is numbered, because chunks have their order only as they are read.
        chunks = f"{work}/chunks/batch_id={batch_id}"
        batch.withColumn("_seq", F.monotonically_increasing_id()).write.mode("overwrite").parquet(chunks)
        landed = spark.read.parquet(chunks)
        numbered_records(landed, landed.select("file_path").distinct().count()).write.mode("overwrite").parquet(f"{work}/records/batch_id={batch_id}")

    run_batches(mbox_chunks(reader, folder, glob), f"{work}/checkpoint", land)
    return spark.read.parquet(f"{work}/records").drop("batch_id")


def message_contents(records: DataFrame) -> DataFrame:
    """``source_name, position, content`` of mbox ``records``: the bytes after the envelope line without the line
    ends that close the message."""
    text = F.regexp_replace(F.decode("content", "ISO-8859-1"), r"[\r\n]+\z", "")
    return read_mbox_messages(records).select("source_name", "position", F.encode(text, "ISO-8859-1").alias("content"))
