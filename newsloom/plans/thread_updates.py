"""Discussion threads kept up to date: each batch of messages joins, extends or connects the threads so far.

The threads of earlier batches take part as one node each, so the rounds of the component search run over what
a batch connects and not over the whole archive. Tables of messages are joined with the hint ``merge``, so the
driver never collects them to be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import dedupe
from newsloom.plans.inputs import Inputs
from newsloom.plans.threads import NODE, components
from newsloom.session import materialize

# Of messages with one id the first counts, by source, place and references.
ORDER = ["source_name", "position", "references"]


@dataclass
class Threads:
    """``members``: every message with its ``batch`` and ``thread_id``; ``waiting``: references to messages that
    haven't come yet (``newsgroup, msg_id, ref_msg_id``)."""

    members: DataFrame
    waiting: DataFrame


def no_threads(spark: SparkSession) -> Threads:
    """The threads before the first batch."""
    return Threads(
        spark.createDataFrame([], "newsgroup string, msg_id string, batch int, thread_id string"),
        spark.createDataFrame([], "newsgroup string, msg_id string, ref_msg_id string"),
    )


def add_batch(threads: Threads, messages: DataFrame, batch: int) -> Threads:
    """The threads after ``messages`` (``newsgroup, msg_id, refs`` and the columns of ORDER) have come as ``batch``.

    Messages with an id that is known add nothing. A thread is named by its smallest id.
    """
    fresh = dedupe.new_messages(dedupe.first_copies(messages.select(*NODE, *ORDER, "refs"), ORDER), threads.members.hint("merge"))
    fresh = materialize(fresh.select(*NODE, "refs"))
    started = fresh.select(*NODE, F.lit(batch).alias("batch"), F.col("msg_id").alias("thread_id"))
    members = materialize(threads.members.unionByName(started))
    edges = materialize(fresh.select(*NODE, F.explode("refs").alias("ref_msg_id")).distinct().unionByName(threads.waiting))
    # Edges between messages become edges between the threads that they are in so far.
    asked = members.select("newsgroup", F.col("msg_id").alias("ref_msg_id"), F.col("thread_id").alias("_to")).hint("merge")
    found = edges.join(asked, ["newsgroup", "ref_msg_id"]).join(members.select(*NODE, "thread_id").hint("merge"), NODE)
    links = materialize(
        found.filter(F.col("thread_id") != F.col("_to")).select("newsgroup", F.col("thread_id").alias("msg_id"), F.col("_to").alias("ref_msg_id")).distinct()
    )
    touched = links.select(*NODE).unionByName(links.select("newsgroup", F.col("ref_msg_id").alias("msg_id")))
    joined = components(touched, links).select("newsgroup", F.col("msg_id").alias("thread_id"), F.col("thread_id").alias("_joined"))
    renamed = members.join(joined.hint("merge"), ["newsgroup", "thread_id"], "left")
    return Threads(
        materialize(renamed.select(*NODE, "batch", F.coalesce("_joined", "thread_id").alias("thread_id"))),
        materialize(edges.join(asked, ["newsgroup", "ref_msg_id"], "left_anti").select(*NODE, "ref_msg_id")),
    )


def thread_history(spark: SparkSession, batches: list[DataFrame]) -> DataFrame:
    """Every message after all ``batches`` with the batch that brought it, its thread and the thread's size, and
    the thread it was in before the last batch."""
    threads = earlier = no_threads(spark)
    for number, messages in enumerate(batches, start=1):
        earlier, threads = threads, add_batch(threads, messages, number)
    sizes = threads.members.groupBy("newsgroup", "thread_id").agg(F.count(F.lit(1)).alias("thread_size"))
    before = earlier.members.select(*NODE, F.col("thread_id").alias("earlier_thread_id"))
    joined = threads.members.join(sizes.hint("merge"), ["newsgroup", "thread_id"]).join(before.hint("merge"), NODE, "left")
    return joined.select(*NODE, "batch", "earlier_thread_id", "thread_id", "thread_size")


def update_threads(spark: SparkSession, root: str) -> DataFrame:
    """Threads after the mbox archive and two feed dumps have come one after the other."""
    inputs = Inputs(spark, root)
    later = Inputs(spark, root, {"overview_rows": inputs.table("later_overview_rows")})
    feeds = [source.feed().filter(~F.col("synthetic")) for source in (inputs, later)]
    return thread_history(spark, [messages.filter("accepted") for messages in (inputs.mbox(), *feeds)])
