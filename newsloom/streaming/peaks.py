"""The busiest sixty seconds of each newsgroup while loads run, exact however late log rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.session import ensure_utc, scratch_path
from newsloom.streaming.ingest import INGEST_LOG_SCHEMA, open_stream, run_batches, table_pattern

MINUTE = 60_000_000
BLOCK = ["newsgroup", "block"]


def in_blocks(counts: DataFrame) -> DataFrame:
    """``counts`` (``newsgroup, at, n``; ``at`` in microseconds) by calendar minute ``block``. Each row is in its own
    minute and, with ``own`` false, in the next one, whose trailing counts can reach back to it."""
    minute = F.floor(F.col("at") / MINUTE)
    return counts.select("*", F.explode(F.array(minute, minute + 1)).alias("block")).withColumn("own", F.col("block") == minute)


def block_peaks(blocks: DataFrame) -> DataFrame:
    """Per newsgroup and minute the highest count of rows within sixty seconds up to one of its rows, both ends
    included, and the earliest moment with that count. A task holds two minutes of one newsgroup."""
    trailing = Window.partitionBy(*BLOCK).orderBy("at").rangeBetween(-MINUTE, 0)
    counted = blocks.withColumn("trailing", F.sum("n").over(trailing)).filter("own")
    best = F.min(F.struct((-F.col("trailing")).alias("below"), "at")).alias("best")
    return counted.groupBy(*BLOCK).agg(best).select(*BLOCK, (-F.col("best.below")).alias("per_minute"), F.col("best.at").alias("at"))


def stream_peaks(spark: SparkSession, source_folder: str, glob: str = "*.parquet", work: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """``newsgroup, per_minute, reached_at`` over an ingest log that arrives in ``source_folder`` in any order.

    Each batch adds its rows to a log of counts under ``work`` and works out the minutes that they touch anew; for
    every minute the latest result counts. A replayed batch replaces its own rows. There is no watermark,
    because a row counts where its time falls, however late it is.
    """
    ensure_utc(spark)
    work = work or scratch_path(spark, "ingest-peaks")

    def land(batch: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("processed_at").alias("at")
        batch.groupBy("newsgroup", at).agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{work}/log/batch_id={batch_id}")
        log = spark.read.parquet(f"{work}/log").filter(F.col("batch_id") <= batch_id)
        added = log.filter(F.col("batch_id") == batch_id)
        # Rows too far from the new ones to matter are skipped by the statistics of their files.
        first, last = added.agg(F.min("at"), F.max("at")).first()
        near = log.filter(F.col("at").between((first or 0) - 2 * MINUTE, (last or 0) + 2 * MINUTE))
        counts = near.groupBy("newsgroup", "at").agg(F.sum("n").alias("n"))
        touched = in_blocks(added.select("newsgroup", "at")).select(*BLOCK).distinct()
        block_peaks(in_blocks(counts).join(touched, BLOCK, "left_semi")).write.mode("overwrite").parquet(f"{work}/peaks/batch_id={batch_id}")

    run_batches(open_stream(spark, source_folder, glob, INGEST_LOG_SCHEMA, files_per_trigger), f"{work}/checkpoint", land)
    latest = spark.read.parquet(f"{work}/peaks").groupBy(*BLOCK).agg(F.max_by(F.struct("per_minute", "at"), "batch_id").alias("peak"))
    best = F.min(F.struct((-F.col("peak.per_minute")).alias("below"), F.col("peak.at").alias("at"))).alias("best")
    return latest.groupBy("newsgroup").agg(best).select(
        "newsgroup", (-F.col("best.below")).alias("per_minute"), F.timestamp_micros("best.at").alias("reached_at")
    )


def stream_busiest_minute(spark: SparkSession, root: str) -> DataFrame:
    """The busiest sixty seconds of each newsgroup from the ingest log read as a stream."""
    return stream_peaks(spark, table_pattern(root, "ingest_log"))
