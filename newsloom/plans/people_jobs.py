"""Who posts where and when, who answers whom, and which words they use, across the archive's sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import text
from newsloom.operators import dedupe
from newsloom.plans.archive_load import with_body
from newsloom.plans.feed_jobs import assemble
from newsloom.plans.inputs import Inputs
from newsloom.plans.merge_jobs import MERGE_ORDER
from newsloom.plans.reports import kind_order, mbox_message_set
from newsloom.plans.threads import NODE, parents
from newsloom.session import materialize

WORD = r"[\p{L}\p{M}\p{Nd}]+"
# The share of a person's weight that goes on to the people they answer, and how far a score may be off.
PASSED_ON = 0.85
SCORE_ERROR = 1e-5


def merged_messages(inputs: Inputs, columns: list[str]) -> DataFrame:
    """Accepted messages of all sources with ``columns``, one per newsgroup and id: the first to arrive,
    mbox before spool before feed. A column that a source lacks is NULL for its messages."""
    wanted = dict.fromkeys(["source_kind", "source_name", "position", "newsgroup", "msg_id", "accepted", *columns])
    sources = [rows.select(*[c for c in wanted if c in rows.columns]) for rows in (inputs.mbox_and_spool(), inputs.feed())]
    union = sources[0].unionByName(sources[1], allowMissingColumns=True)
    accepted = union.filter(F.col("accepted") & F.col("newsgroup").isNotNull()).drop("accepted")
    return dedupe.first_copies(accepted.withColumn("_kind", kind_order()), MERGE_ORDER)


def activity(messages: DataFrame) -> DataFrame:
    """Per newsgroup and sender: the months of the first and last message and the number of messages."""
    return messages.filter(F.col("sender").isNotNull()).groupBy("newsgroup", "sender").agg(
        F.trunc(F.min("posted_at"), "month").alias("first_month"),
        F.trunc(F.max("posted_at"), "month").alias("last_month"),
        F.count(F.lit(1)).alias("messages"),
    )


def sender_activity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """When each sender was active in each newsgroup, over all sources."""
    return activity(merged_messages(Inputs(spark, root), ["sender", "posted_at"]))


def words_of(value: Column) -> Column:
    """All words of a text in lower case, repeats kept."""
    return F.transform(F.regexp_extract_all(value, F.lit(WORD), F.lit(0)), F.lower)


def word_use(bodies: DataFrame) -> DataFrame:
    """Per word and year of ``bodies`` (``posted_at``, ``body``): the messages that hold the word, and their
    share of all messages of the year.

    A word is a run of letters, combining marks and digits, in lower case.
    """
    dated = bodies.select(F.year("posted_at").alias("year"), "body")
    words = F.array_distinct(words_of(F.col("body")))
    uses = dated.select("year", F.explode(words).alias("word")).groupBy("word", "year").agg(F.count(F.lit(1)).alias("messages"))
    totals = dated.groupBy("year").agg(F.count(F.lit(1)).alias("_all"))
    return uses.join(totals, "year").select("word", "year", "messages", (F.col("messages") / F.col("_all")).alias("share"))


def message_texts(inputs: Inputs, columns: list[str]) -> DataFrame:
    """``newsgroup, msg_id, body`` and ``columns`` of every message of all sources; bodies are decoded after copies
    are dropped."""
    kept = materialize(merged_messages(inputs, [*columns, "content", "raw_msg_id"]))
    wanted = [*NODE, *columns, "body"]
    mailed = with_body(kept.filter(F.col("source_kind") != "feed")).select(*wanted)
    fed = kept.filter(F.col("source_kind") == "feed")
    named = fed.select("newsgroup", F.col("raw_msg_id").alias("msg_id")).distinct()
    fetched = assemble(inputs.table("body_lines"), named).withColumnRenamed("msg_id", "raw_msg_id")
    return mailed.unionByName(fed.join(fetched, ["newsgroup", "raw_msg_id"], "left").select(*wanted))


def word_use_by_year(spark: SparkSession, root: str) -> DataFrame:
    """How many messages use each word per posting year, over all sources."""
    return word_use(materialize(message_texts(Inputs(spark, root), ["posted_at"]).select("posted_at", "body")))


def shared_people(people: DataFrame) -> DataFrame:
    """Pairs of newsgroups with the people (``newsgroup``, ``address``) who post in both, and how alike the
    two circles are: those in both divided by those in either.

    People with the same set of newsgroups are counted together before pairs are formed, so the many who
    read the same few groups cost one set. A set is no longer than the list of newsgroups, and its pairs are
    formed in as many tasks as it has members.
    """
    known = people.filter((F.col("address") != "") & F.col("newsgroup").isNotNull())
    circles = known.groupBy("address").agg(F.array_sort(F.collect_set("newsgroup")).alias("_groups"))
    sets = materialize(circles.groupBy("_groups").agg(F.count(F.lit(1)).alias("_n")))
    sizes = sets.select(F.explode("_groups").alias("newsgroup"), "_n").groupBy("newsgroup").agg(F.sum("_n").alias("_size"))
    firsts = sets.select("_groups", "_n", F.posexplode("_groups").alias("_at", "group_a")).repartition("_groups", "_at")
    later = F.slice("_groups", F.col("_at") + 2, F.size("_groups"))
    pairs = firsts.select("group_a", F.explode(later).alias("group_b"), "_n")
    shared = pairs.groupBy("group_a", "group_b").agg(F.sum("_n").alias("shared"))
    for side in ("a", "b"):
        shared = shared.join(sizes.select(F.col("newsgroup").alias(f"group_{side}"), F.col("_size").alias(f"_{side}")), f"group_{side}")
    either = F.col("_a") + F.col("_b") - F.col("shared")
    return shared.select("group_a", "group_b", "shared", (F.col("shared") / either).alias("similarity"))


def newsgroup_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Related newsgroups: how many people post in both, over mbox and feed messages."""
    inputs = Inputs(spark, root)
    mbox = inputs.mbox().filter("accepted").select("newsgroup", "sender")
    feed = inputs.feed().select("newsgroup", F.col("dec_sender.text").alias("sender"))
    return shared_people(mbox.unionByName(feed).select("newsgroup", text.sender_address(F.col("sender")).alias("address")))


def answers(messages: DataFrame) -> DataFrame:
    """``author``, ``answered`` and ``replies``: how often each person replied to each other one.

    ``messages`` has ``newsgroup, msg_id, refs, address``. Replies to oneself, and those from or to a message
    without an address, don't count.
    """
    wrote = messages.select(*NODE, F.col("address").alias("author"))
    asked = messages.select("newsgroup", F.col("msg_id").alias("parent_id"), F.col("address").alias("answered"))
    replies = parents(messages).filter(F.col("parent_id").isNotNull()).join(wrote, NODE).join(asked, ["newsgroup", "parent_id"])
    return replies.filter(F.col("author") != F.col("answered")).groupBy("author", "answered").agg(F.count(F.lit(1)).alias("replies"))


def influence(people: DataFrame, replies: DataFrame, error: float = SCORE_ERROR) -> DataFrame:
    """``address`` and ``score`` of ``people`` (distinct ``address``) from ``replies`` (as ``answers`` gives them).

    Everybody starts with the same weight and passes 85% of what they receive on to those they answer, in
    proportion to the replies. The score is a person's share of all weight that ever arrived; what people
    who answer nobody would pass on goes to all alike, which leaves the shares as they are.

    What arrives in a round is written, as each round is a join over the whole network. Once nobody
    receives more than ``error`` times the starting weight, all later rounds together can add no more
    than that part to anybody's score.
    """
    given = replies.groupBy("author").agg(F.sum("replies").alias("given"))
    shares = replies.join(given, "author").select("author", "answered", (PASSED_ON * F.col("replies") / F.col("given")).alias("share"))
    shares = materialize(shares)
    rounds = [people.select("address", F.lit(1.0).alias("weight"))]
    while True:
        arriving = rounds[-1].join(shares, F.col("address") == F.col("author")).groupBy(F.col("answered").alias("address"))
        rounds.append(materialize(arriving.agg(F.sum(F.col("weight") * F.col("share")).alias("weight"))))
        most = rounds[-1].agg(F.max("weight")).first()[0]
        if most is None or most <= error:
            break
    received = materialize(reduce(DataFrame.unionByName, rounds).groupBy("address").agg(F.sum("weight").alias("weight")))
    total = received.agg(F.sum("weight")).first()[0]
    return received.select("address", (F.col("weight") / F.lit(total)).alias("score"))


def ranked_people(messages: DataFrame) -> DataFrame:
    """One row per address of ``messages`` (``newsgroup, msg_id, refs, address``): replies given and received,
    and the influence score."""
    people = materialize(messages.filter(F.col("address").isNotNull()).select("address").distinct())
    replies = materialize(answers(messages))
    scored = influence(people, replies)
    for name, side in (("replies_given", "author"), ("replies_received", "answered")):
        counted = replies.groupBy(F.col(side).alias("address")).agg(F.sum("replies").alias(name))
        scored = scored.join(counted, "address", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    return scored.select("address", "replies_given", "replies_received", "score")


def sender_influence(spark: SparkSession, root: str) -> DataFrame:
    """The people of the mbox archive by how much others answer them, over all newsgroups."""
    messages = mbox_message_set(Inputs(spark, root))
    return ranked_people(materialize(messages.select(*NODE, "refs", text.sender_address(F.col("sender")).alias("address"))))
