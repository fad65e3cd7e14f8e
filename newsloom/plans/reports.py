"""Reports over loads and the stored archive: counts, rejects, date quality, duplicates, rollups,
catalog coverage, charsets, senders, subjects and posting volume.

Aggregations run with map-side partial aggregation, so a newsgroup that carries a large share of
all messages is combined inside each task before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import groups, text
from newsloom.operators import dedupe
from newsloom.operators.topk import top_k_per_group
from newsloom.plans.catalog_jobs import catalog_rows
from newsloom.plans.inputs import Inputs
from newsloom.session import materialize



def kind_order() -> F.Column:
    """Arrival rank of a source kind when loads are merged: mbox, then spool, then feed."""
    return F.when(F.col("source_kind") == "mbox", 0).when(F.col("source_kind") == "spool", 1).otherwise(2)


# Message columns the reports and graph jobs read; only these travel through deduplication.
MESSAGE_SET_COLUMNS = [
    "source_kind", "source_name", "position", "newsgroup", "msg_id", "synthetic", "subject", "sender",
    "posted_at", "has_refs", "refs", "charset", "content_type",
]


def _project(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    wanted = MESSAGE_SET_COLUMNS + (extra or [])
    return messages.select(*[c for c in wanted if c in messages.columns])


def message_set(messages: DataFrame) -> DataFrame:
    """Accepted messages, one per ``(newsgroup, msg_id)``: the first in arrival order."""
    return dedupe.first_copies(_project(messages.filter(F.col("accepted"))))


def mbox_message_set(inputs: Inputs) -> DataFrame:
    return message_set(inputs.mbox())


def archive_summary(mbox: DataFrame) -> DataFrame:
    """Per newsgroup: distinct messages, senders, subjects, replies, copies dropped, date range."""
    first = message_set(mbox)
    # copies counts every accepted message of an id, so the accepted total needs no second pass.
    summary = first.groupBy("newsgroup").agg(
        F.sum("copies").alias("_accepted"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("sender").alias("senders"),
        F.count_distinct("subject").alias("subjects"),
        F.count_if(F.col("has_refs")).alias("replies"),
        F.min("posted_at").alias("first_posted"),
        F.max("posted_at").alias("last_posted"),
    )
    return summary.select(
        "newsgroup", "messages", "senders", "subjects", "replies",
        (F.col("_accepted") - F.col("messages")).cast("long").alias("duplicates"),
        "first_posted", "last_posted",
    )


def archive_group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per newsgroup of the mbox archive: messages, senders, subjects, replies and date range."""
    return archive_summary(Inputs(spark, root).mbox())


def _kind_order(df: DataFrame) -> DataFrame:
    return df.withColumn("_kind", kind_order())


def load_counts(messages: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Per newsgroup and source kind: incoming, accepted, stored (new first copies) and duplicates."""
    with_group = materialize(
        messages.filter(F.col("newsgroup").isNotNull()).select("newsgroup", "source_kind", "msg_id", "accepted")
    )
    firsts = with_group.filter(F.col("accepted")).select("source_kind", "newsgroup", "msg_id").distinct()
    firsts = dedupe.new_messages(firsts, stored_headers)
    stored = firsts.groupBy("newsgroup", "source_kind").agg(F.count(F.lit(1)).alias("stored"))
    counts = with_group.groupBy("newsgroup", "source_kind").agg(
        F.count(F.lit(1)).alias("incoming"), F.count_if(F.col("accepted")).alias("accepted")
    )
    joined = counts.join(stored, ["newsgroup", "source_kind"], "left").withColumn(
        "stored", F.coalesce("stored", F.lit(0)).cast("long")
    )
    return joined.select(
        "newsgroup", "source_kind", "incoming", "accepted", "stored",
        (F.col("accepted") - F.col("stored")).alias("duplicates"),
    )


def group_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incoming, accepted, stored and duplicate counts per newsgroup and source kind."""
    inputs = Inputs(spark, root)
    return load_counts(inputs.mbox_and_spool(), inputs.table("archive_headers"))


def rejects_by_reason(messages: DataFrame) -> DataFrame:
    """Rejected messages per source kind and reason, with the least ``(source_name, position)``."""
    rejected = messages.filter(~F.col("accepted"))
    agg = rejected.groupBy("source_kind", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.min(F.struct("source_name", "position")).alias("_ex")
    )
    return agg.select(
        "source_kind", "reject_reason", "rejected",
        F.col("_ex.source_name").alias("source_name"), F.col("_ex.position").alias("position"),
    )


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages by source kind and reason with an example each."""
    return rejects_by_reason(Inputs(spark, root).mbox_and_spool())


_CANDIDATES = ["date", "posting_date", "article_creation_date", "posted", "received"]


def date_quality(mbox_and_spool: DataFrame, feed: DataFrame) -> DataFrame:
    """Per source kind and chosen date header: messages, repaired strings and named zones."""
    idx = F.col("date_index") + 1
    raw = F.element_at(F.array(*[F.col(f"raw_{c}") for c in _CANDIDATES]), idx)
    rep = F.element_at(F.array(*[F.col(f"rep_{c}") for c in _CANDIDATES]), idx)
    named = F.element_at(F.array(*[F.col(f"d_{c}_zone_named") for c in _CANDIDATES]), idx)
    headers = mbox_and_spool.select(
        "source_kind",
        F.coalesce(F.col("date_from"), F.lit("none")).alias("chosen"),
        F.when(F.col("date_index").isNotNull(), raw != rep).alias("_repaired"),
        F.when(F.col("date_index").isNotNull(), named).alias("_named"),
    )
    feed_rows = feed.select(
        "source_kind",
        F.when(F.col("posted_at").isNotNull(), F.lit("date")).otherwise(F.lit("none")).alias("chosen"),
        F.when(F.col("posted_at").isNotNull(), F.col("raw_date") != F.col("rep_date")).alias("_repaired"),
        F.when(F.col("posted_at").isNotNull(), F.col("d_date_zone_named")).alias("_named"),
    )
    rows = headers.unionByName(feed_rows)
    return rows.groupBy("source_kind", "chosen").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.coalesce("_repaired", F.lit(False))).alias("repaired"),
        F.count_if(F.coalesce("_named", F.lit(False))).alias("zone_named"),
    )


def date_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Which header supplied each posting date, with repairs and named zones, per source kind."""
    inputs = Inputs(spark, root)
    return date_quality(inputs.mbox_and_spool(), inputs.feed())


def duplicate_breakdown(mbox: DataFrame, mbox_records: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Per newsgroup, why accepted mbox messages were not stored.

    A message whose id is archived for its group counts as archived. Of the rest, the first copy of
    each id is stored; a later one whose record bytes equal an earlier record of the group (same
    SHA-256) is verbatim; any other later copy is a repost. Equal records share their id, so among
    the unarchived rows of a group: stored = distinct ids, verbatim = rows - distinct records and
    reposts = distinct records - distinct ids. One aggregation computes all of it; its distinct counts
    are planned as aggregations on (group, id) and (group, record), partial before the shuffle, so
    neither a large group nor a heavily repeated id lands whole in one task.
    """
    hashes = mbox_records.select(
        F.col("file_path").alias("source_name"), "position", F.sha2("record", 256).alias("_rec")
    )
    acc = mbox.filter(F.col("accepted")).select("newsgroup", "msg_id", "source_name", "position").join(
        hashes, ["source_name", "position"]
    )
    archived_keys = stored_headers.select("newsgroup", "msg_id").distinct().withColumn("_archived", F.lit(True))
    acc = acc.join(archived_keys, ["newsgroup", "msg_id"], "left")
    fresh = F.col("_archived").isNull()
    counts = acc.groupBy("newsgroup").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(~fresh).alias("archived"),
        F.count_if(fresh).alias("_rows"),
        F.count_distinct(F.when(fresh, F.col("msg_id"))).alias("_ids"),
        F.count_distinct(F.when(fresh, F.col("_rec"))).alias("_recs"),
    )
    return counts.select(
        "newsgroup", "accepted", "archived",
        (F.col("_rows") - F.col("_recs")).cast("long").alias("verbatim"),
        (F.col("_recs") - F.col("_ids")).cast("long").alias("reposts"),
        F.col("_ids").cast("long").alias("stored"),
    )


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per newsgroup: accepted mbox messages that were archived, verbatim copies, reposts or stored."""
    inputs = Inputs(spark, root)
    return duplicate_breakdown(inputs.mbox(), inputs.table("mbox_records"), inputs.table("archive_headers"))


def _mbox_spool_set(inputs: Inputs) -> DataFrame:
    msgs = _kind_order(_project(inputs.mbox_and_spool().filter(F.col("accepted"))))
    return dedupe.first_copies(msgs, ["_kind", "source_name", "position"])


def rollup_counts(first: DataFrame) -> DataFrame:
    """Messages per newsgroup, with per-hierarchy subtotals and a grand total (ROLLUP)."""
    per_group = first.groupBy("newsgroup").agg(F.count(F.lit(1)).alias("n"))
    per_group = per_group.withColumn("hierarchy", groups.hierarchy(F.col("newsgroup")))
    rolled = per_group.rollup("hierarchy", "newsgroup").agg(
        F.sum("n").cast("long").alias("messages"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select("hierarchy", "newsgroup", level.alias("level"), "messages")


def hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Message counts per newsgroup with hierarchy subtotals and a grand total."""
    return rollup_counts(_mbox_spool_set(Inputs(spark, root)))


def monthly_volume(first: DataFrame) -> DataFrame:
    """Messages and distinct senders per newsgroup per UTC posting month."""
    dated = first.filter(F.col("posted_at").isNotNull())
    month = F.trunc(F.to_date("posted_at"), "month").alias("month")
    return dated.groupBy("newsgroup", month).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("sender").alias("senders")
    )


def monthly_posting_volume(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct senders per newsgroup and posting month."""
    return monthly_volume(_mbox_spool_set(Inputs(spark, root)))


def charset_shares(headers: DataFrame) -> DataFrame:
    """Share of a group's stored messages under each charset label."""
    counts = headers.groupBy("newsgroup", "charset").agg(F.count(F.lit(1)).alias("messages"))
    totals = counts.groupBy("newsgroup").agg(F.sum("messages").alias("_total"))
    return counts.join(totals, "newsgroup").select(
        "newsgroup", "charset", "messages", (F.col("messages") / F.col("_total")).cast("double").alias("share")
    )


def charset_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per newsgroup, the share of stored messages under each charset label."""
    return charset_shares(Inputs(spark, root).table("archive_headers"))


def coverage(catalog: DataFrame, active: DataFrame, headers: DataFrame, mbox_records: DataFrame) -> DataFrame:
    """Every newsgroup named by the catalog, the server list, the archive or an mbox file name."""
    cat = catalog_rows(catalog, active).select("newsgroup", "moderated", F.lit(True).alias("in_catalog"))
    server = active.select("newsgroup").distinct().withColumn("on_server", F.lit(True))
    stored = headers.groupBy("newsgroup").agg(F.count(F.lit(1)).alias("stored")).withColumn("archived", F.lit(True))
    files = mbox_records.select("file_path").distinct()
    mbox = files.select(groups.newsgroup_from_file_name(groups.file_name(F.col("file_path"))).alias("newsgroup"))
    mbox = mbox.distinct().withColumn("in_mbox", F.lit(True))
    joined = cat.join(server, "newsgroup", "full_outer").join(stored, "newsgroup", "full_outer").join(
        mbox, "newsgroup", "full_outer"
    )
    return joined.select(
        "newsgroup", flag("in_catalog"), flag("on_server"), flag("archived"), flag("in_mbox"), "moderated",
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
    )


def flag(name: str) -> F.Column:
    """A presence flag that is false where an outer join found no row."""
    return F.coalesce(F.col(name), F.lit(False)).alias(name)


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which groups lack descriptions, server presence, archived rows or mbox traffic."""
    inputs = Inputs(spark, root)
    return coverage(
        inputs.table("group_catalog"), inputs.table("active_groups"), inputs.table("archive_headers"),
        inputs.table("mbox_records"),
    )


def crossposts(messages: DataFrame) -> DataFrame:
    """Real message ids accepted under two or more newsgroups, with the sorted group list."""
    real = messages.filter(F.col("accepted") & ~F.col("synthetic") & F.col("newsgroup").isNotNull())
    per_group = real.groupBy("msg_id", "newsgroup").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_group.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sort_array(F.collect_list("newsgroup")).alias("groups"),
        F.sum("_n").cast("long").alias("copies"),
    )
    return agg.filter(F.col("n_groups") >= 2)


def crosspost_ids(spark: SparkSession, root: str) -> DataFrame:
    """Message ids stored under more than one newsgroup across mbox and spool loads."""
    return crossposts(Inputs(spark, root).mbox_and_spool())


def top_senders(first: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with most messages per newsgroup (ties by sender), with their share."""
    with_sender = first.filter(F.col("sender").isNotNull())
    counts = materialize(with_sender.groupBy("newsgroup", "sender").agg(F.count(F.lit(1)).alias("messages")))
    totals = counts.groupBy("newsgroup").agg(F.sum("messages").alias("_total"))
    top = top_k_per_group(counts, ["newsgroup"], [F.desc("messages"), F.asc("sender")], k, "sender")
    return top.join(totals, "newsgroup").select(
        "newsgroup", F.col("rank").cast("int"), "sender", "messages",
        (F.col("messages") / F.col("_total")).cast("double").alias("share"),
    )


def top_senders_per_group(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active senders of each newsgroup."""
    return top_senders(mbox_message_set(Inputs(spark, root)))


def approx_senders(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sender texts per newsgroup (HyperLogLog++, ``rsd`` standard error) and the
    exact message count. The sketch has a fixed size per group, so a huge group costs no more memory."""
    rows = messages.filter(F.col("accepted") & F.col("newsgroup").isNotNull() & F.col("sender").isNotNull())
    return rows.groupBy("newsgroup").agg(
        F.approx_count_distinct("sender", rsd).alias("est_senders"), F.count(F.lit(1)).alias("messages")
    )


def approx_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    """Fast estimate of distinct senders per newsgroup across all three sources."""
    inputs = Inputs(spark, root)
    cols = ["newsgroup", "sender", "accepted"]
    feed = inputs.feed().select("newsgroup", F.col("dec_sender.text").alias("sender"), "accepted")
    return approx_senders(inputs.mbox_and_spool().select(*cols).unionByName(feed))


def heavy_subjects(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Topics drawing at least ``min_share`` of their newsgroup's counted messages.

    Counts are exact: a partial aggregation per task collapses repeated topics before the shuffle,
    and a topic's count never exceeds its group's, so the share test is exact too.
    """
    topic = text.subject_topic(F.col("dec_subject.text"))
    rows = messages.filter(F.col("accepted") & F.col("newsgroup").isNotNull()).select(
        "newsgroup", topic.alias("topic")
    ).filter(F.col("topic").isNotNull())
    counts = materialize(rows.groupBy("newsgroup", "topic").agg(F.count(F.lit(1)).alias("est_messages")))
    totals = counts.groupBy("newsgroup").agg(F.sum("est_messages").alias("_total"))
    joined = counts.join(totals, "newsgroup")
    return joined.filter(F.col("est_messages") >= F.col("_total") * min_share).select(
        "newsgroup", "topic", "est_messages"
    )


def subject_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Per newsgroup, the subjects drawing at least one percent of its messages."""
    inputs = Inputs(spark, root)
    cols = ["newsgroup", "dec_subject", "accepted"]
    return heavy_subjects(inputs.mbox().select(*cols).unionByName(inputs.feed().select(*cols)))


def sender_spread(rows: DataFrame) -> DataFrame:
    """Sender addresses seen in two or more newsgroups."""
    addressed = rows.select("newsgroup", text.sender_address(F.col("sender")).alias("address")).filter(
        F.col("address").isNotNull()
    )
    per_group = addressed.groupBy("address", "newsgroup").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_group.groupBy("address").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("_n").cast("long").alias("messages"),
        F.min("newsgroup").alias("first_group"),
    )
    return agg.filter(F.col("groups") >= 2)


def sender_group_spread(spark: SparkSession, root: str) -> DataFrame:
    """Senders active in the most newsgroups across mbox and feed messages."""
    inputs = Inputs(spark, root)
    mbox = inputs.mbox().filter(F.col("accepted")).select("newsgroup", "sender")
    feed = inputs.feed().select("newsgroup", F.col("dec_sender.text").alias("sender"))
    return sender_spread(mbox.unionByName(feed))


def file_inventory(mbox_records: DataFrame) -> DataFrame:
    """Per mbox file: group, file date, message count, position range and integrity, and bytes."""
    agg = mbox_records.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("position").alias("min_position"),
        F.max("position").alias("max_position"),
        F.sum(F.length("record")).cast("long").alias("bytes"),
    )
    name = groups.file_name(F.col("file_path"))
    contiguous = (F.col("max_position") - F.col("min_position") + 1 == F.col("messages")) & (F.col("min_position") == 1)
    return agg.select(
        "file_path", groups.newsgroup_from_file_name(name).alias("newsgroup"), groups.file_date(name).alias("file_date"),
        "messages", "min_position", "max_position", contiguous.alias("contiguous"), "bytes",
    )


def mbox_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Each mbox file's group, date, message count and position integrity."""
    return file_inventory(Inputs(spark, root).table("mbox_records"))


def new_groups_of_load(messages: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Newsgroups of accepted messages that have nothing stored yet, with their message counts."""
    accepted = messages.filter(F.col("accepted") & F.col("newsgroup").isNotNull())
    return dedupe.new_groups(accepted, stored_headers)


def new_group_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Newsgroups of the mbox and spool load with nothing stored yet."""
    inputs = Inputs(spark, root)
    return new_groups_of_load(inputs.mbox_and_spool(), inputs.table("archive_headers"))



# Reference SQL (DuckDB dialect) for the reports that read stored or landed tables directly, over the
# input tables registered as views under their own names. Tests compare the jobs with them.

CHARSET_MIX_SQL = """
SELECT newsgroup, charset, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY newsgroup)::DOUBLE AS share
FROM archive_headers GROUP BY newsgroup, charset
"""

MBOX_FILE_INVENTORY_SQL = """
WITH f AS (
    SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, count(*) AS messages,
           min(position) AS min_position, max(position) AS max_position,
           sum(octet_length(record))::BIGINT AS bytes
    FROM mbox_records GROUP BY file_path
)
SELECT file_path,
       regexp_replace(regexp_replace(regexp_replace(file_name, '\\.gz$', ''), '\\.mbox$', ''), '\\.[0-9]{8}$', '')
           AS newsgroup,
       try_strptime(nullif(regexp_extract(file_name, '\\.([0-9]{8})\\.mbox\\.gz$', 1), ''), '%Y%m%d')::DATE
           AS file_date,
       messages, min_position, max_position,
       max_position - min_position + 1 = messages AND min_position = 1 AS contiguous, bytes
FROM f
"""

CATALOG_COVERAGE_SQL = """
WITH mbox_groups AS (
    SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(regexp_extract(file_path, '[^/]*$'),
               '\\.gz$', ''), '\\.mbox$', ''), '\\.[0-9]{8}$', '') AS newsgroup
    FROM mbox_records
),
names AS (
    SELECT newsgroup FROM group_catalog UNION SELECT newsgroup FROM active_groups
    UNION SELECT newsgroup FROM archive_headers UNION SELECT newsgroup FROM mbox_groups
)
SELECT n.newsgroup,
       n.newsgroup IN (SELECT newsgroup FROM group_catalog) AS in_catalog,
       n.newsgroup IN (SELECT newsgroup FROM active_groups) AS on_server,
       n.newsgroup IN (SELECT newsgroup FROM archive_headers) AS archived,
       n.newsgroup IN (SELECT newsgroup FROM mbox_groups) AS in_mbox,
       (SELECT coalesce(ends_with(trim(c.description, ' ' || chr(9)), '(Moderated)'), false)
        FROM group_catalog c WHERE c.newsgroup = n.newsgroup) AS moderated,
       (SELECT count(*) FROM archive_headers h WHERE h.newsgroup = n.newsgroup) AS stored
FROM names n
"""


def body_coverage(headers: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per newsgroup of the stored archive: header rows, and how many have a body row, none, an empty
    or a NULL body; body rows without a header; mean and largest body length in characters.

    One full outer join on ``(newsgroup, id)``, then one aggregation per group with partial
    aggregation before the shuffle.
    """
    h = headers.select("newsgroup", "id").distinct().withColumn("_h", F.lit(True))
    b = bodies.select("newsgroup", "id", "body").dropDuplicates(["newsgroup", "id"]).withColumn("_b", F.lit(True))
    joined = h.join(b, ["newsgroup", "id"], "full_outer")
    has_h = F.coalesce("_h", F.lit(False))
    has_b = F.coalesce("_b", F.lit(False))
    length = F.when(has_h & has_b, F.length("body"))
    return joined.groupBy("newsgroup").agg(
        F.count_if(has_h).alias("headers"),
        F.count_if(has_h & has_b).alias("with_body"),
        F.count_if(has_h & ~has_b).alias("missing"),
        F.count_if(has_h & has_b & (F.col("body") == "")).alias("empty"),
        F.count_if(has_h & has_b & F.col("body").isNull()).alias("null_body"),
        F.count_if(~has_h).alias("orphan_bodies"),
        F.avg(length).cast("double").alias("mean_chars"),
        F.max(length).cast("long").alias("max_chars"),
    )


def archive_body_report(spark: SparkSession, root: str) -> DataFrame:
    """Per newsgroup of the stored archive, how complete its bodies are: the input for a backfill."""
    inputs = Inputs(spark, root)
    return body_coverage(inputs.table("archive_headers"), inputs.table("archive_bodies"))


ARCHIVE_BODY_REPORT_SQL = """
WITH h AS (SELECT DISTINCT newsgroup, id FROM archive_headers),
b AS (SELECT newsgroup, id, any_value(body) AS body FROM archive_bodies GROUP BY newsgroup, id),
j AS (
    SELECT coalesce(h.newsgroup, b.newsgroup) AS newsgroup, h.id IS NOT NULL AS has_h, b.id IS NOT NULL AS has_b, b.body
    FROM h FULL OUTER JOIN b ON h.newsgroup = b.newsgroup AND h.id = b.id
)
SELECT newsgroup, count(*) FILTER (WHERE has_h) AS headers, count(*) FILTER (WHERE has_h AND has_b) AS with_body,
       count(*) FILTER (WHERE has_h AND NOT has_b) AS missing,
       count(*) FILTER (WHERE has_h AND has_b AND body = '') AS empty,
       count(*) FILTER (WHERE has_h AND has_b AND body IS NULL) AS null_body,
       count(*) FILTER (WHERE NOT has_h) AS orphan_bodies,
       avg(length(body)) FILTER (WHERE has_h AND has_b)::DOUBLE AS mean_chars,
       max(length(body)) FILTER (WHERE has_h AND has_b)::BIGINT AS max_chars
FROM j GROUP BY newsgroup
"""
