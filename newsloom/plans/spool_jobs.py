"""Spool loads: a tree with one old news article per file, each article filed under one newsgroup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.plans import archive_load
from newsloom.plans.inputs import DEFAULT_PROCESSED_AT, Inputs
from newsloom.plans.publish import current_state, publish_batch, stored_dictionaries, stored_headers, stored_marks
from newsloom.plans.state_jobs import upsert_state
from newsloom.session import scratch_path


def spool_state(spool: DataFrame) -> DataFrame:
    """One progress row per newsgroup: the number of articles filed under it.

    Sources are named ``spool:<newsgroup>``, since a feed keeps its article numbers under the plain name.
    """
    counts = spool.filter(F.col("newsgroup").isNotNull()).groupBy("newsgroup").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.concat(F.lit("spool:"), "newsgroup").alias("source_name"), "newsgroup", F.col("n").alias("position"), F.col("n").alias("total"))


def ingest_spool(spark: SparkSession, root: str, archive_root: str | None = None, batch_id: int = 0,
                 processed_at: dt.datetime = DEFAULT_PROCESSED_AT) -> DataFrame:
    """The whole spool load to one published batch; returns the new header rows.

    Arrival order is the path (every spool position is 1). Permission files are skipped by the reader;
    unparseable articles and articles without a usable newsgroup are written as rejects. Articles
    already stored in the landed archive or in batches published under ``archive_root`` are skipped.
    """
    inputs = Inputs(spark, root)
    target = archive_root or scratch_path(spark, "spool-archive")
    batch = archive_load.build_batch(inputs.spool(), stored_headers(spark, inputs, target, batch_id), processed_at,
                                     known=stored_dictionaries(spark, target, batch_id),
                                     bases=stored_marks(spark, inputs, target, batch_id))
    state = upsert_state(current_state(spark, inputs, target, batch_id), spool_state(batch.parsed), processed_at)
    return publish_batch(spark, batch, {"source_state": state}, target, batch_id)


def ingest_spool_archive(spark: SparkSession, root: str) -> DataFrame:
    """The whole spool load published as one batch; the new header rows."""
    return ingest_spool(spark, root)
