"""Mbox sources: landed mbox record tables and gzipped mbox files.

Both produce the raw message frame ``(source_kind, source_name, position, content)`` where
``content`` is the message bytes without the ``From `` envelope line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_FROM = bytearray(b"From ")
# The places of files are sent to all tasks up to this number of files.
MOST_SENT_FILES = 200_000


def strip_envelope(record: Column) -> Column:
    """Remove the first line when it starts with the five bytes ``From `` (through its LF)."""
    newline = F.instr(F.decode(record, "ISO-8859-1"), "\n")
    tail = F.when(newline == 0, F.lit(bytearray()).cast("binary")).otherwise(
        F.substring(record, newline + 1, F.length(record))
    )
    return F.when(F.substring(record, 1, 5) == F.lit(_FROM), tail).otherwise(record)


def read_mbox_messages(mbox_records: DataFrame) -> DataFrame:
    """One message row per mbox record: file path as source, ordinal as position, envelope removed.

    Bytes are kept exactly: no decoding, no CR removal, and ``>From `` is not unescaped.
    """
    return mbox_records.select(
        F.lit("mbox").alias("source_kind"),
        F.col("file_path").alias("source_name"),
        F.col("position").cast("long").alias("position"),
        strip_envelope(F.col("record")).alias("content"),
    )


def mbox_chunks(reader, root: str, glob: str = "*.mbox.gz") -> DataFrame:
    """Mbox files under ``root`` cut before every envelope line: ``file_path, _block, _chunk``.

    ``reader`` is ``spark.read`` or ``spark.readStream``. The text source splits on ``\nFrom `` and decompresses
    gzip itself (a gzip file is one task, so parallelism comes from many files; plain files are split).
    """
    text = reader.option("lineSep", "\nFrom ").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root)
    return text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").cast("binary").alias("_chunk"),
    )


def read_mbox_files(spark: SparkSession, root: str, glob: str = "*.mbox.gz") -> DataFrame:
    """Landed mbox records ``(file_path, position, record)`` read from mbox files under ``root``."""
    chunks = mbox_chunks(spark.read, root, glob)
    return numbered_records(chunks.withColumn("_seq", F.monotonically_increasing_id()), len(chunks.inputFiles()))


def numbered_records(chunks: DataFrame, files: int) -> DataFrame:
    """The records of whole mbox files from their ``chunks``, which ``_seq`` puts in order within a split.
    ``files`` is the number of files.

    The first chunk of a file keeps its ``From `` prefix and later chunks lose it to the separator, so it is
    put back; a preamble before the first envelope line is dropped.

    Positions are 1-based in file order without a window over a whole file: each split of a file is
    read in order by one task, so a chunk's rank within its split follows from its row id, and a small
    table with one row per split supplies the offset of the earlier splits and marks a file's first
    and last chunk. The scan is evaluated twice (splits table and rows) instead of shuffling every
    record of a large file into one task.
    """
    has_envelope = F.substring("_chunk", 1, 5) == F.lit(_FROM)
    splits = chunks.groupBy("file_path", "_block").agg(
        F.min("_seq").alias("_first_seq"),
        F.max("_seq").alias("_last_seq"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by(has_envelope, F.col("_seq")).alias("_opens"),
    )
    in_file = Window.partitionBy("file_path").orderBy("_block")
    preamble = F.when((F.col("_block") == 0) & ~F.col("_opens"), 1).otherwise(0)
    splits = splits.select(
        "file_path",
        "_block",
        "_first_seq",
        "_last_seq",
        preamble.alias("_dropped"),
        F.coalesce(F.sum(F.col("_n") - preamble).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"),
        (F.lead("_block").over(in_file).isNull()).alias("_last_split"),
    )
    # The splits table has one row per file split. Sent to the tasks that read the files, it spares a shuffle of all
    # messages, which would bring those of many large files to one task.
    joined = chunks.join(F.broadcast(splits) if files <= MOST_SENT_FILES else splits, ["file_path", "_block"])
    first_of_file = (F.col("_block") == 0) & (F.col("_seq") == F.col("_first_seq"))
    last_of_file = F.col("_last_split") & (F.col("_seq") == F.col("_last_seq"))
    kept = joined.filter(~(first_of_file & (F.col("_dropped") == 1)))
    position = F.col("_before") + F.col("_seq") - F.col("_first_seq") + 1 - F.col("_dropped")
    body = F.when(first_of_file, F.col("_chunk")).otherwise(F.concat(F.lit(_FROM), F.col("_chunk")))
    record = F.when(last_of_file, body).otherwise(F.concat(body, F.lit(bytearray(b"\n"))))
    return kept.select("file_path", position.cast("long").alias("position"), record.alias("record"))
