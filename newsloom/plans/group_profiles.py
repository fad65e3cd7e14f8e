"""A profile of each newsgroup that grows from load to load: messages, distinct senders and frequent topics.

A load leaves a summary that can be merged: counts, a HyperLogLog sketch of its senders and its more frequent
topics. Profiles are made from summaries alone, so no message of an earlier load is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import text
from newsloom.plans.inputs import Inputs
from newsloom.session import materialize, scratch_path

# Registers of a sketch as a power of two; the usual error is below 1%.
SKETCH_SIZE = 14
# A topic is listed from this share of a newsgroup's messages on, and kept in a summary from that share of a load's.
LISTED_SHARE, KEPT_SHARE = 0.009, 0.001


def add_load(messages: DataFrame, folder: str, load_no: int) -> None:
    """Write the summary of a load's accepted ``messages`` (``newsgroup, sender, topic``) under ``folder``.

    Topics with less than a thousandth of the load's messages in their newsgroup are left out: over all loads
    that hides less than a thousandth of its messages of any topic, and a summary has a thousand topics at
    most for each newsgroup.
    """
    rows = materialize(messages.filter(F.col("newsgroup").isNotNull()).select("newsgroup", "sender", "topic"))
    groups = rows.groupBy("newsgroup").agg(F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg("sender", SKETCH_SIZE).alias("senders"))
    groups.write.mode("overwrite").parquet(f"{folder}/groups/load_no={load_no}")
    counts = rows.filter(F.col("topic").isNotNull()).groupBy("newsgroup", "topic").agg(F.count(F.lit(1)).alias("n"))
    kept = counts.join(groups.select("newsgroup", "messages"), "newsgroup").filter(F.col("n") >= KEPT_SHARE * F.col("messages"))
    kept.select("newsgroup", "topic", "n").write.mode("overwrite").parquet(f"{folder}/topics/load_no={load_no}")


def profiles(spark: SparkSession, folder: str, last: int) -> DataFrame:
    """The profile of every newsgroup after each load from 1 to ``last``, from the summaries under ``folder``.

    ``topics`` has every topic with 1% of the newsgroup's messages so far, and none with less than 0.9%.
    """
    onward = F.explode(F.sequence(F.col("load_no").cast("int"), F.lit(last))).alias("load_no")

    def so_far(table: str) -> DataFrame:
        rows = spark.read.parquet(f"{folder}/{table}").filter(F.col("load_no") <= last)
        return rows.select(onward, *[c for c in rows.columns if c != "load_no"])

    key = ["load_no", "newsgroup"]
    groups = so_far("groups").groupBy(*key).agg(
        F.sum("messages").alias("messages"), F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("est_senders")
    )
    counts = so_far("topics").groupBy(*key, "topic").agg(F.sum("n").alias("n")).join(groups.select(*key, "messages"), key)
    listed = counts.filter(F.col("n") >= LISTED_SHARE * F.col("messages")).groupBy(*key)
    joined = groups.join(listed.agg(F.array_sort(F.collect_list("topic")).alias("topics")), key, "left")
    return joined.select(*key, "messages", "est_senders", F.coalesce("topics", F.array().cast("array<string>")).alias("topics"))


def with_topic(messages: DataFrame) -> DataFrame:
    return messages.filter("accepted").select("newsgroup", "sender", text.subject_topic(F.col("dec_subject.text")).alias("topic"))


def update_group_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Newsgroup profiles after an mbox load, a spool load and two feed loads."""
    inputs, folder = Inputs(spark, root), scratch_path(spark, "group-profiles")
    later = Inputs(spark, root, {"overview_rows": inputs.table("later_overview_rows")})
    loads = [inputs.mbox(), inputs.spool(), inputs.feed(), later.feed()]
    for load_no, messages in enumerate(loads, start=1):
        add_load(with_topic(messages), folder, load_no)
    return profiles(spark, folder, len(loads))
