"""The reply graph: discussion threads (connected components), reply depth, reply latency and
references that point outside the archive.

Graph jobs iterate joins over edge and label tables keyed by ``(newsgroup, msg_id)``; each round
is a distributed join and aggregation, and the loop only reads back one changed-row count. Lineage is
cut every round with a reliable checkpoint in the shared checkpoint folder. Written ids take far less room than
ids in memory, so joins of components have the hint ``merge``: else the driver would collect tables to broadcast
in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.plans.inputs import Inputs
from newsloom.plans.reports import message_set
from newsloom.session import materialize

NODE = ["newsgroup", "msg_id"]


def graph_nodes(messages: DataFrame) -> DataFrame:
    """The columns graph jobs need, computed once: the parsing behind them is not repeated per round."""
    return materialize(messages.select(*NODE, "refs", "posted_at"))


def edges_within(messages: DataFrame) -> DataFrame:
    """Reply edges ``(newsgroup, msg_id, ref_pos, ref_msg_id)`` of ``messages`` whose target is a
    message of the same set and newsgroup."""
    edges = messages.select(*NODE, F.posexplode("refs").alias("_pos", "ref_msg_id")).select(
        *NODE, (F.col("_pos") + 1).alias("ref_pos"), "ref_msg_id"
    )
    nodes = messages.select("newsgroup", F.col("msg_id").alias("ref_msg_id"))
    return edges.join(nodes.hint("merge"), ["newsgroup", "ref_msg_id"], "left_semi")


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(newsgroup, msg_id, thread_id)``: the smallest msg_id of each node's connected component.

    Min-label propagation with shortcutting: every round each node takes the smallest label among
    itself and its neighbours, then jumps to its label's label. Edges are undirected pairs. Nodes
    without edges are their own component and take no part in the rounds.
    """
    pairs = edges.select("newsgroup", F.col("msg_id").alias("a"), F.col("ref_msg_id").alias("b"))
    und = pairs.unionByName(pairs.select("newsgroup", F.col("b").alias("a"), F.col("a").alias("b")))
    und = und.filter(F.col("a") != F.col("b")).distinct()
    und = materialize(und)
    labels = und.select("newsgroup", "a").distinct().withColumn("label", F.col("a"))
    while True:
        via = und.join(labels.select("newsgroup", F.col("a").alias("b"), F.col("label").alias("_nl")).hint("merge"), ["newsgroup", "b"])
        best = via.groupBy("newsgroup", "a").agg(F.min("_nl").alias("_best"))
        step = labels.join(best.hint("merge"), ["newsgroup", "a"], "left").select(
            "newsgroup", "a", F.least("label", "_best").alias("label"), F.col("label").alias("_old")
        )
        jump = step.select("newsgroup", F.col("a").alias("label"), F.col("label").alias("_jump"))
        step = step.join(jump.hint("merge"), ["newsgroup", "label"], "left").select(
            "newsgroup", "a", F.least("label", F.coalesce("_jump", "label")).alias("label"), "_old"
        )
        step = materialize(step)
        changed = step.filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = step.drop("_old")
        if changed == 0:
            break
    linked = labels.select("newsgroup", F.col("a").alias("msg_id"), F.col("label").alias("_label"))
    found = nodes.select(*NODE).distinct().join(linked.hint("merge"), NODE, "left")
    return found.select(*NODE, F.coalesce("_label", "msg_id").alias("thread_id"))


def threads(messages: DataFrame) -> DataFrame:
    """Every message of the set with its thread id and thread size."""
    labels = components(messages, edges_within(messages))
    sizes = labels.groupBy("newsgroup", "thread_id").agg(F.count(F.lit(1)).alias("thread_size"))
    return labels.join(sizes.hint("merge"), ["newsgroup", "thread_id"]).select("newsgroup", "msg_id", "thread_id", "thread_size")


def thread_components(spark: SparkSession, root: str) -> DataFrame:
    """Discussion threads of the mbox archive: connected components of the reply graph per newsgroup."""
    return threads(graph_nodes(message_set(Inputs(spark, root).mbox())))


def parents(messages: DataFrame) -> DataFrame:
    """``(newsgroup, msg_id, parent_id)``: the last reference naming another message of the set."""
    edges = edges_within(messages).filter(F.col("ref_msg_id") != F.col("msg_id"))
    last = edges.groupBy(*NODE).agg(F.max_by("ref_msg_id", "ref_pos").alias("parent_id"))
    return messages.select(*NODE).join(last, NODE, "left")


def depths(parent_rows: DataFrame) -> DataFrame:
    """Depth and root of every node by pointer jumping over the parent links.

    Each round doubles the distance covered: a node's ancestor becomes its ancestor's ancestor and the
    distances add. Nodes whose chain reaches a root stop changing; nodes on or below a cycle never
    reach one, and get NULL once a round resolves no further node. Only unfinished nodes are written anew.
    """
    state = parent_rows.select(
        *NODE,
        "parent_id",
        F.coalesce("parent_id", "msg_id").alias("_anc"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("long").alias("_dist"),
        F.col("parent_id").isNull().alias("_done"),
    )
    state = materialize(state)
    finished, moving = state.filter("_done"), state.filter(~F.col("_done"))
    pending_before = None
    while True:
        targets = finished.unionByName(moving).select(
            "newsgroup", F.col("msg_id").alias("_anc"), F.col("_anc").alias("_anc2"),
            F.col("_dist").alias("_dist2"), F.col("_done").alias("_done2"),
        )
        step = moving.join(targets, ["newsgroup", "_anc"]).select(
            *NODE, "parent_id", F.col("_anc2").alias("_anc"), (F.col("_dist") + F.col("_dist2")).alias("_dist"),
            F.col("_done2").alias("_done"),
        )
        step = materialize(step)
        finished, moving = finished.unionByName(step.filter("_done")), step.filter(~F.col("_done"))
        pending = moving.count()
        if pending == 0 or pending == pending_before:
            break
        pending_before = pending
    state = finished.unionByName(moving)
    return state.select(
        *NODE, "parent_id",
        F.when(F.col("_done"), F.col("_dist")).alias("depth"),
        F.when(F.col("_done"), F.col("_anc")).alias("root_id"),
    )


def reply_depth(spark: SparkSession, root: str) -> DataFrame:
    """Each mbox message's parent, depth in its reply tree and root."""
    return depths(parents(graph_nodes(message_set(Inputs(spark, root).mbox()))))


def latency(messages: DataFrame) -> DataFrame:
    """Per newsgroup: reply/parent pairs with both dates, negative delays, mean and max delay (s)."""
    links = parents(messages).filter(F.col("parent_id").isNotNull())
    times = messages.select(*NODE, "posted_at")
    parent_times = times.select("newsgroup", F.col("msg_id").alias("parent_id"), F.col("posted_at").alias("_parent_at"))
    pairs = links.join(times, NODE).join(parent_times, ["newsgroup", "parent_id"])
    pairs = pairs.filter(F.col("posted_at").isNotNull() & F.col("_parent_at").isNotNull())
    delay = F.unix_seconds("posted_at") - F.unix_seconds("_parent_at")
    pairs = pairs.withColumn("_delay", delay)
    return pairs.groupBy("newsgroup").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("_delay") < 0).alias("negative"),
        F.avg("_delay").cast("double").alias("mean_seconds"),
        F.max("_delay").cast("long").alias("max_seconds"),
    )


def reply_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per newsgroup, how fast replies follow the message they answer."""
    return latency(graph_nodes(message_set(Inputs(spark, root).mbox())))


def dangling(messages: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Per newsgroup: reply edges, those resolving in the same group, only in other groups, or nowhere.

    Targets are the distinct ids of the load and the archive. Edges join them by id; a much-cited id
    is one hot join key, which adaptive skew-join handling splits across tasks.
    """
    edges = messages.select("newsgroup", F.explode("refs").alias("ref_msg_id"))
    targets = messages.select(*NODE).unionByName(stored_headers.select(*NODE)).distinct()
    same = targets.select("newsgroup", F.col("msg_id").alias("ref_msg_id"), F.lit(True).alias("_same"))
    anywhere = targets.select(F.col("msg_id").alias("ref_msg_id")).distinct().withColumn("_any", F.lit(True))
    flagged = edges.join(same, ["newsgroup", "ref_msg_id"], "left").join(anywhere, "ref_msg_id", "left")
    same_c = F.coalesce("_same", F.lit(False))
    any_c = F.coalesce("_any", F.lit(False))
    return flagged.groupBy("newsgroup").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(same_c).alias("resolved_same_group"),
        F.count_if(~same_c & any_c).alias("resolved_other_group"),
        F.count_if(~any_c).alias("dangling"),
    )


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Per newsgroup, reply edges whose target is in neither the load nor the archive."""
    inputs = Inputs(spark, root)
    return dangling(graph_nodes(message_set(inputs.mbox())), inputs.table("archive_headers"))


def thread_summaries(messages: DataFrame) -> DataFrame:
    """One row per discussion thread: its size, distinct participants, time span and opening subject.

    ``messages`` carries ``newsgroup, msg_id, refs, posted_at, sender, subject``. The opening subject
    is that of the earliest posted message of the thread (ties by msg_id; undated messages last).
    Aggregations are keyed by thread, with partial aggregation before the shuffle, so one very large
    thread costs a single small row per task until the final merge.
    """
    labels = threads(messages)
    joined = labels.join(messages.select(*NODE, "posted_at", "sender", "subject"), NODE)
    opening = F.min_by("subject", F.struct(F.col("posted_at").isNull(), F.col("posted_at"), F.col("msg_id")))
    return joined.groupBy("newsgroup", "thread_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("sender").alias("participants"),
        F.min("posted_at").alias("first_posted"),
        F.max("posted_at").alias("last_posted"),
        opening.alias("subject"),
    )


def thread_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per discussion thread of the mbox archive: messages, participants, time span and subject."""
    msgs = message_set(Inputs(spark, root).mbox())
    return thread_summaries(materialize(msgs.select(*NODE, "refs", "posted_at", "sender", "subject")))
