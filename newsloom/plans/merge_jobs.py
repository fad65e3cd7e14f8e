"""One archive from all three loads: union, then one stored message per newsgroup and id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import dedupe, dictionaries
from newsloom.plans.inputs import Inputs
from newsloom.plans.reports import kind_order

MERGE_ORDER = ["_kind", "source_name", "position"]
COLUMNS = ["source_kind", "source_name", "position", "newsgroup", "msg_id", "accepted"]


def merge_sources(messages: list[DataFrame], stored_headers: DataFrame) -> DataFrame:
    """First copy per ``(newsgroup, msg_id)`` over the union of accepted messages not yet stored,
    arrival order mbox, spool, feed, then source and position; with copies and new header ids."""
    union = messages[0].select(*COLUMNS)
    for m in messages[1:]:
        union = union.unionByName(m.select(*COLUMNS))
    union = union.filter(F.col("accepted") & F.col("newsgroup").isNotNull()).withColumn("_kind", kind_order())
    # Collapse copies first (partial aggregation before the shuffle), then drop stored ids.
    winners = dedupe.new_messages(dedupe.dedupe_keys(union, MERGE_ORDER), stored_headers)
    kinds = F.element_at(F.array(F.lit("mbox"), F.lit("spool"), F.lit("feed")), F.col("_kind") + 1)
    winners = winners.withColumn("source_kind", kinds)
    numbered = dictionaries.assign_ids(winners, stored_headers, MERGE_ORDER)
    return numbered.select("newsgroup", "msg_id", "source_kind", "source_name", "position", "copies", "id")


def merge_archive_sources(spark: SparkSession, root: str) -> DataFrame:
    """One stored message per newsgroup and id across the mbox, spool and feed loads."""
    inputs = Inputs(spark, root)
    return merge_sources([inputs.mbox(), inputs.spool(), inputs.feed()], inputs.table("archive_headers"))
