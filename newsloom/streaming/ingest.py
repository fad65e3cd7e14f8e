"""Continuous loads with Structured Streaming: mbox records, spool articles, overview dumps and the ingest rate.

Archives arrive decades out of order, so no watermark on posting dates is used: a message is never
too late. Each micro-batch is parsed once, when it arrives, and written under its batch id with an overwrite,
so a replayed batch replaces its own rows; the checkpoint makes a restart continue after the last committed
batch.

Of all messages with one id in a newsgroup the first in arrival order is stored, whichever batch brings it. A
table of winners keeps, with their decoded bodies, the messages of each batch that come before every one that
landed earlier. Header ids follow arrival order too, which a stream delivered in any split cannot know early,
so they are assigned when the winners are published: the archive is the same whatever the batch split.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.operators.dedupe import GROUP_ID, arrival, stored_in_groups_of
from newsloom.plans import archive_load, messages
from newsloom.plans.feed_jobs import feed_batch
from newsloom.plans.inputs import DEFAULT_PROCESSED_AT, Inputs
from newsloom.plans.publish import publish_batch
from newsloom.plans.spool_jobs import spool_state
from newsloom.functions import groups
from newsloom.plans.state_jobs import collapse_spaces, upsert_state
from newsloom.session import path_exists, scratch_path

MBOX_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("record", T.BinaryType()),
    ]
)
SPOOL_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())])
INGEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("newsgroup", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
LATE_TOLERANCE = "10 minutes"


def open_stream(spark: SparkSession, folder: str, glob: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run_batches(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Run ``stream`` to the end of the available input, calling ``on_batch(rows, batch_id)`` for each batch."""
    query = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


ORDER = ["source_name", "position"]


class Landing:
    """The messages that a stream has landed under ``work``: all of them parsed, and those that win.

    A winner is the first message with its id in its newsgroup among all that landed up to its batch. A
    later batch can hold one that comes before it, which then takes its place.
    """

    def __init__(self, inputs: Inputs, work: str, parse: Callable[[DataFrame], DataFrame]):
        self.spark = inputs.spark
        self.stored = inputs.table("archive_headers")
        self.work = work
        self.parse = parse

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
        folder = f"{self.work}/{table}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Parse and write one batch and the winners it brings; returns its parsed messages."""
        parsed = self._write(archive_load.parse_once(self.parse(batch)), "parsed", batch_id)
        first = archive_load.stored_messages(parsed, stored_in_groups_of(self.stored, parsed))
        if batch_id > 0:
            # Only ids and places of earlier winners are read here.
            earlier = self.all("winners").filter(F.col("batch_id") < batch_id).groupBy(*GROUP_ID).agg(F.min(arrival(*ORDER)).alias("_earlier"))
            first = first.join(earlier, GROUP_ID, "left").filter(F.col("_earlier").isNull() | (arrival(*ORDER) < F.col("_earlier"))).drop("_earlier")
        self._write(archive_load.with_content_body(first, parsed).drop("_row"), "winners", batch_id)
        return parsed

    def all(self, table: str) -> DataFrame:
        """All rows of ``parsed`` or ``winners`` with their ``batch_id``."""
        return self.spark.read.parquet(f"{self.work}/{table}")

    def archive_batch(self, processed_at: dt.datetime) -> archive_load.Batch:
        """The archive rows of everything landed so far."""
        winners = self.all("winners").drop("batch_id")
        last = winners.groupBy(*GROUP_ID).agg(F.min(arrival(*ORDER)).alias("_at"))
        last = last.select(*GROUP_ID, *[F.col(f"_at.{c}").alias(c) for c in ORDER])
        batch = archive_load.build_batch(winners.join(last, [*GROUP_ID, *ORDER], "left_semi"), self.stored, processed_at, deduplicated=True)
        # A message that landed twice is rejected once.
        batch.parsed = self.all("parsed").dropDuplicates(ORDER)
        batch.rejects = batch.parsed.filter(~F.col("accepted")).select(*archive_load.REJECT_COLUMNS)
        return batch


def _read_landed(spark: SparkSession, landed: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, landed):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(landed)


def table_pattern(root: str, name: str) -> str:
    """Where a stream finds a table that is one file or a folder of part files.

    It is a pattern because a stream takes the path of a single file only in that form.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_mbox(
    spark: SparkSession,
    root: str,
    source_folder: str,
    glob: str = "*.parquet",
    work: str | None = None,
    files_per_trigger: int | None = None,
    processed_at: dt.datetime = DEFAULT_PROCESSED_AT,
) -> DataFrame:
    """Load mbox records arriving in ``source_folder`` and publish the archive rows of all landed
    records; returns the new header rows. ``root`` holds the stored archive and zone tables.

    Each batch also writes the source state after it (positions over everything landed so far); the
    newest state is published with the archive rows.
    Running again with the same ``work`` folder resumes from the checkpoint.
    """
    inputs = Inputs(spark, root)
    work = work or scratch_path(spark, "mbox-stream")
    state_dir = f"{work}/state"
    landing = Landing(inputs, work, lambda rows: messages.mbox_messages(rows, inputs.zones))

    def land(batch: DataFrame, batch_id: int) -> None:
        # The state after batch n is the state after batch n - 1 with the files of batch n advanced to
        # the highest position landed for them; a replayed batch rewrites the same state.
        parsed = landing.add(batch, batch_id)
        previous = inputs.table("source_state") if batch_id == 0 else spark.read.parquet(f"{state_dir}/batch_id={batch_id - 1}")
        upsert_state(previous, batch_progress(parsed, previous), processed_at).write.mode("overwrite").parquet(
            f"{state_dir}/batch_id={batch_id}"
        )

    run_batches(open_stream(spark, source_folder, glob, MBOX_SCHEMA, files_per_trigger), f"{work}/checkpoint", land)
    state = latest_state(spark, state_dir, inputs)
    return publish_batch(spark, landing.archive_batch(processed_at), {"source_state": state}, f"{work}/archive", 0)


def latest_state(spark: SparkSession, state_dir: str, inputs: Inputs) -> DataFrame:
    """The source state written after the newest landed batch (the landed table before any batch)."""
    if not path_exists(spark, state_dir):
        return inputs.table("source_state")
    written = spark.read.parquet(state_dir)
    newest = written.agg(F.max("batch_id").alias("batch_id"))
    return written.join(newest, "batch_id", "left_semi").drop("batch_id")


def batch_progress(rows: DataFrame, previous: DataFrame) -> DataFrame:
    """Progress rows for the files of one landed batch: position and total are the highest position
    landed so far for the file (positions are contiguous from 1), never below the saved position."""
    seen = rows.groupBy("source_name").agg(F.max("position").alias("_max"))
    saved = previous.select("source_name", F.col("position").alias("_saved"))
    joined = seen.join(saved, "source_name", "left")
    reached = F.greatest(F.col("_max"), F.coalesce(F.col("_saved"), F.lit(0))).cast("long")
    group = collapse_spaces(groups.newsgroup_from_file_name(groups.file_name(F.col("source_name"))))
    return joined.select("source_name", group.alias("newsgroup"), reached.alias("position"), reached.alias("total"))


def stream_ingest_mbox(spark: SparkSession, root: str) -> DataFrame:
    """The mbox table read as a stream and appended to the archive exactly once."""
    return stream_mbox(spark, root, table_pattern(root, "mbox_records"))


def stream_spool(
    spark: SparkSession,
    root: str,
    source_folder: str,
    glob: str = "*.parquet",
    work: str | None = None,
    files_per_trigger: int | None = None,
    processed_at: dt.datetime = DEFAULT_PROCESSED_AT,
) -> DataFrame:
    """Load spool articles (``path``, ``content``) arriving in ``source_folder`` in any order and publish the
    archive rows of all landed articles; returns the new header rows. ``root`` holds the stored archive and
    zone tables.

    Of two articles with one id in a newsgroup the one with the lesser path is stored, even if it lands later.
    Rejected articles are published with their reason, and the source state counts the articles of each
    newsgroup. Running again with the same ``work`` folder resumes from the checkpoint.
    """
    inputs = Inputs(spark, root)
    work = work or scratch_path(spark, "spool-stream")
    landing = Landing(inputs, work, lambda rows: messages.spool_messages(rows, inputs.zones))
    run_batches(open_stream(spark, source_folder, glob, SPOOL_SCHEMA, files_per_trigger), f"{work}/checkpoint", landing.add)
    batch = landing.archive_batch(processed_at)
    state = upsert_state(inputs.table("source_state"), spool_state(batch.parsed), processed_at)
    return publish_batch(spark, batch, {"source_state": state}, f"{work}/archive", 0)


def stream_ingest_spool(spark: SparkSession, root: str) -> DataFrame:
    """The spool table read as a stream, each article stored once per newsgroup and id."""
    return stream_spool(spark, root, table_pattern(root, "spool_files"))


def stream_overview(
    spark: SparkSession,
    root: str,
    source_folder: str,
    glob: str = "*.parquet",
    work: str | None = None,
    files_per_trigger: int | None = None,
    processed_at: dt.datetime = DEFAULT_PROCESSED_AT,
) -> DataFrame:
    """Parse overview rows arriving in ``source_folder`` and publish the feed archive rows of all
    landed rows (saved progress ignored; rows landed twice count once); returns the new header rows."""
    inputs = Inputs(spark, root)
    schema = inputs.table("overview_rows").schema
    work = work or scratch_path(spark, "overview-stream")

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = archive_load.parse_once(messages.feed_messages(batch, inputs.zones))
        parsed.write.mode("overwrite").parquet(f"{work}/parsed/batch_id={batch_id}")

    run_batches(open_stream(spark, source_folder, glob, schema, files_per_trigger), f"{work}/checkpoint", land)
    records = spark.read.parquet(f"{work}/parsed").drop("batch_id")
    batch, held, _ = feed_batch(inputs, processed_at, resume=False, records=records)
    batch.rejects = batch.rejects.distinct()
    return publish_batch(spark, batch, {"held_back": held}, f"{work}/archive", 0)


def stream_ingest_overview(spark: SparkSession, root: str) -> DataFrame:
    """Overview dumps read as a stream and loaded once per newsgroup and message id."""
    return stream_overview(spark, root, table_pattern(root, "overview_rows"))


def stream_rate(
    spark: SparkSession,
    source_folder: str,
    glob: str = "*.parquet",
    work: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows per newsgroup per calendar minute from an ingest log read as a stream.

    The watermark trails the newest row by ten minutes, so rows up to ten minutes late still count in
    their own minute; state for older minutes is dropped. Update mode emits each changed minute with
    its full count; the result keeps, per minute, the count from the latest batch that touched it.
    """
    work = work or scratch_path(spark, "ingest-rate")
    updates = f"{work}/updates"
    stream = open_stream(spark, source_folder, glob, INGEST_LOG_SCHEMA, files_per_trigger)
    counts = (
        stream.withWatermark("processed_at", LATE_TOLERANCE)
        .groupBy("newsgroup", F.window("processed_at", "1 minute"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("newsgroup", F.col("window.start").alias("minute_start"), "n")
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(land)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = T.StructType(
        [
            T.StructField("newsgroup", T.StringType()),
            T.StructField("minute_start", T.TimestampType()),
            T.StructField("n", T.LongType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    emitted = _read_landed(spark, updates, schema)
    latest = emitted.groupBy("newsgroup", "minute_start").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.select("newsgroup", "minute_start", F.col("n").cast("long"))


def stream_ingest_rate(spark: SparkSession, root: str) -> DataFrame:
    """Messages handled per newsgroup per calendar minute, from the ingest log read as a stream."""
    return stream_rate(spark, table_pattern(root, "ingest_log"))
