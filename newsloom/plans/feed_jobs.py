"""Feed loads: overview records and fetched body lines to archive rows, with body backfill,
the empty-body gate, sync planning and overview statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import text
from newsloom.operators.lookup import broadcast_if_small
from newsloom.operators.sequence import next_in_order, running_sum_before
from newsloom.plans import archive_load
from newsloom.plans.inputs import DEFAULT_PROCESSED_AT, Inputs
from newsloom.plans.publish import current_state, publish_batch, stored_bodies, stored_dictionaries, stored_headers, stored_marks
from newsloom.plans.state_jobs import STATE_BROADCAST_ROWS, feed_groups, upsert_state
from newsloom.session import materialize, scratch_path
from newsloom.sinks.archive import SCHEMAS
from newsloom.sources.overview import read_overview_records

# A group's run stops storing articles once it has seen more than this many empty bodies.
EMPTY_BODY_LIMIT = 10
ARTICLE = ["newsgroup", "msg_id"]
# The load time stamped on rows of repeated syncs, unless the caller gives another.
SECOND_SYNC_AT = dt.datetime(2026, 3, 5)


def line_text(line) -> F.Column:
    """One fetched line as text: UTF-8 when the bytes are valid UTF-8, else ISO-8859-1."""
    valid = F.is_valid_utf8(line.cast("string"))
    return F.when(valid, F.decode(line, "UTF-8")).otherwise(F.decode(line, "ISO-8859-1"))


def assemble(body_lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Bodies of ``articles`` (``newsgroup, msg_id``) from their distinct lines in ``line_no`` order
    (ties by line bytes), each decoded on its own and followed by a newline; '' without lines.

    Lines are aggregated per article (a bounded group), so a large newsgroup is spread by id.
    """
    lines = body_lines.select("newsgroup", "msg_id", "line_no", "line").distinct()
    lines = lines.withColumn("_text", line_text(F.col("line")))
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line", "_text")))
    bodies = lines.groupBy(*ARTICLE).agg(ordered.alias("_lines")).select(
        *ARTICLE, F.array_join(F.transform("_lines", lambda x: F.concat(x["_text"], F.lit("\n"))), "").alias("_body")
    )
    joined = articles.join(bodies, ARTICLE, "left")
    return joined.select(
        *ARTICLE, F.coalesce("_body", F.lit("")).alias("body"), F.col("_body").isNotNull().alias("fetched")
    )


def overview_articles(overview_rows: DataFrame) -> DataFrame:
    return overview_rows.filter(F.col("msg_id").isNotNull()).select(*ARTICLE).distinct()


def assemble_feed_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Every overview article's body rebuilt from its fetched lines."""
    inputs = Inputs(spark, root)
    return assemble(inputs.table("body_lines"), overview_articles(inputs.table("overview_rows")))


def with_fetched(articles: DataFrame, body_lines: DataFrame) -> DataFrame:
    """Add ``fetched``: whether any line was fetched for ``raw_msg_id``. Without lines a body is empty."""
    found = body_lines.select("newsgroup", F.col("msg_id").alias("raw_msg_id")).distinct().withColumn("fetched", F.lit(True))
    joined = articles.join(found, ["newsgroup", "raw_msg_id"], "left")
    return joined.withColumn("fetched", F.coalesce("fetched", F.lit(False)))


def gate(articles: DataFrame, limit: int = EMPTY_BODY_LIMIT, empty: F.Column | None = None) -> DataFrame:
    """Add ``empties_before`` (earlier articles of the group, by position then id, for which ``empty``
    holds, by default those with body '') and ``halted`` (more than ``limit`` of them)."""
    flagged = articles.withColumn("_empty", (F.col("body") == "" if empty is None else empty).cast("long"))
    counted = running_sum_before(flagged, ["newsgroup"], "position", ["msg_id"], "_empty", "empties_before")
    return counted.withColumn("halted", F.col("empties_before") > limit).drop("_empty")


def empty_body_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per newsgroup, which overview articles the empty-body limit holds back."""
    inputs = Inputs(spark, root)
    records = read_overview_records(inputs.table("overview_rows")).filter(F.col("msg_id").isNotNull())
    articles = records.select("newsgroup", "position", "msg_id", F.col("msg_id").alias("raw_msg_id"))
    gated = gate(with_fetched(articles, inputs.table("body_lines")), empty=~F.col("fetched"))
    return gated.select("newsgroup", "position", "msg_id", "empties_before", "halted")


def incoming_ids(feed_messages: DataFrame) -> DataFrame:
    """Distinct ids of overview records per newsgroup, cleaned and as the overview gives them, without made-up ones."""
    return feed_messages.filter(~F.col("synthetic")).select(*ARTICLE, "raw_msg_id").distinct()


def backfill_targets(headers: DataFrame, bodies: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored articles among ``incoming`` (``newsgroup, msg_id``) without a body row or with an empty body.

    ``bodies`` may hold several versions of a body; each is reduced to a flag before the shuffle.
    """
    stored = headers.select("newsgroup", "id", "msg_id").distinct().join(incoming, ARTICLE, "left_semi")
    empty = F.coalesce(F.col("body") == "", F.lit(False))
    flags = bodies.select("newsgroup", "id", empty.alias("_empty")).groupBy("newsgroup", "id").agg(F.min("_empty").alias("_empty"))
    reason = F.when(F.col("_empty").isNull(), "missing").when(F.col("_empty"), "empty")
    joined = stored.join(flags, ["newsgroup", "id"], "left")
    return joined.select("newsgroup", "id", "msg_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _targets(inputs: Inputs, incoming: DataFrame) -> DataFrame:
    return backfill_targets(inputs.table("archive_headers"), inputs.table("archive_bodies"), incoming)


def bodies_to_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Stored feed articles whose body is missing or empty."""
    inputs = Inputs(spark, root)
    return _targets(inputs, incoming_ids(inputs.feed()))


def merge_bodies(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """The whole bodies table after merging ``fetched`` (``newsgroup, id, body``): a non-empty fetched
    body replaces the stored one; empty fetched text never replaces anything."""
    new = fetched.filter(F.length("body") > 0).select("newsgroup", "id", F.col("body").alias("_new"))
    old = stored.select("newsgroup", "id", F.col("body").alias("_old")).distinct()
    joined = old.join(new, ["newsgroup", "id"], "full_outer")
    return joined.select("newsgroup", "id", F.coalesce("_new", "_old").alias("body"))


def fetched_bodies(body_lines: DataFrame, targets: DataFrame, incoming: DataFrame) -> DataFrame:
    """``newsgroup, id, body`` of ``targets`` from their fetched lines, '' without any.

    Lines are stored under the id as the overview gives it, which ``incoming`` maps to the cleaned one. If
    several such ids mean one article, the first that has lines counts.
    """
    named = incoming.join(targets.select(*ARTICLE).distinct(), ARTICLE, "left_semi")
    raw = named.select("newsgroup", F.col("raw_msg_id").alias("msg_id")).distinct()
    bodies = assemble(body_lines.join(raw, ARTICLE, "left_semi"), raw).withColumnRenamed("msg_id", "raw_msg_id")
    best = F.min_by("body", F.struct(F.col("body") == "", F.col("raw_msg_id")))
    found = named.join(bodies, ["newsgroup", "raw_msg_id"]).groupBy(*ARTICLE).agg(best.alias("body"))
    return targets.join(found, ARTICLE).select("newsgroup", "id", text.sanitize(F.col("body")).alias("body"))


def refetched_bodies(inputs: Inputs, headers: DataFrame, bodies: DataFrame, records: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The bodies that a backfill adds to an archive with these ``headers`` and ``bodies``, and a report with
    every article that lacked one: ``newsgroup, id, msg_id, reason, filled``. ``records`` are the parsed
    overview records, if there are any yet."""
    incoming = materialize(incoming_ids(inputs.feed() if records is None else records))
    targets = materialize(backfill_targets(headers, bodies, incoming))
    added = materialize(fetched_bodies(inputs.table("body_lines"), targets, incoming).filter(F.col("body") != ""))
    filled = added.select("newsgroup", "id", F.lit(True).alias("filled"))
    report = targets.join(filled, ["newsgroup", "id"], "left").withColumn("filled", F.coalesce("filled", F.lit(False)))
    return added, report.select("newsgroup", "id", "msg_id", "reason", "filled")


def _merged(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """The articles that lack a body, and the whole bodies table after fetched ones are merged in."""
    incoming = materialize(incoming_ids(inputs.feed()))
    targets = materialize(_targets(inputs, incoming))
    return targets, merge_bodies(inputs.table("archive_bodies"), fetched_bodies(inputs.table("body_lines"), targets, incoming))


def upsert_bodies(spark: SparkSession, root: str) -> DataFrame:
    """The whole stored bodies table after merging freshly fetched backfill bodies."""
    return _merged(Inputs(spark, root))[1]


def backfill(spark: SparkSession, inputs: Inputs, out_path: str) -> DataFrame:
    """Run the backfill: write the merged bodies table to ``out_path`` and report each target's body."""
    targets, merged = _merged(inputs)
    merged.write.mode("overwrite").partitionBy("newsgroup").parquet(out_path)
    written = spark.read.schema(merged.schema).parquet(out_path)
    out = targets.join(written, ["newsgroup", "id"], "left")
    return out.select("newsgroup", "id", "msg_id", "body", F.coalesce(F.length("body") > 0, F.lit(False)).alias("filled"))


def backfill_feed_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Re-fetch and merge bodies of stored feed articles whose body is missing or empty."""
    return backfill(spark, Inputs(spark, root), scratch_path(spark, "feed-bodies"))


def resumed_records(feed_messages: DataFrame, selected: DataFrame, state: DataFrame) -> DataFrame:
    """Feed messages of the selected groups past each group's saved article number."""
    saved = state.select(F.col("source_name").alias("newsgroup"), F.col("position").alias("_saved"))
    chosen = feed_messages.join(selected.select("newsgroup", "last"), "newsgroup", "left_semi")
    saved = broadcast_if_small(saved.join(selected.select("newsgroup"), "newsgroup"), STATE_BROADCAST_ROWS)
    joined = chosen.join(saved, "newsgroup", "left")
    return joined.filter(F.col("_saved").isNull() | (F.col("position") > F.col("_saved"))).drop("_saved")


def saved_positions(read: DataFrame, held: DataFrame) -> DataFrame:
    """``newsgroup, position``: where the next sync goes on after one that ``read`` these records.

    That is the highest article number read, or the highest below the first article of ``held``, so that
    articles held back are read again. A group whose first article is held back has no row.
    """
    first = held.groupBy("newsgroup").agg(F.min("position").alias("_held"))
    joined = read.groupBy("newsgroup", "position").agg(F.lit(1)).join(first, "newsgroup", "left")
    passed = joined.filter(F.col("_held").isNull() | (F.col("position") < F.col("_held")))
    return passed.groupBy("newsgroup").agg(F.max("position").alias("position"))


def feed_batch(inputs: Inputs, processed_at: dt.datetime, resume: bool = True, headers: DataFrame | None = None,
               state: DataFrame | None = None, known: dict[str, DataFrame] | None = None, bases: DataFrame | None = None,
               records: DataFrame | None = None, revisit_held: bool = False) -> tuple[archive_load.Batch, DataFrame, DataFrame]:
    """The archive rows of one feed sync, the rows held back by the empty-body gate, and the state rows.

    ``headers`` and ``state`` default to the landed archive headers and source state; a sync into a
    published archive passes what that archive already holds, with its subjects and senders as ``known`` and
    its highest ids as ``bases``. ``records`` are the parsed overview records, if they are written already.
    With ``revisit_held`` the saved article numbers let the next sync read held-back articles again.
    """
    headers = inputs.table("archive_headers") if headers is None else headers
    state = inputs.table("source_state") if state is None else state
    records = parsed_records(inputs) if records is None else records
    selected = feed_groups(inputs.table("active_groups"))
    if resume:
        msgs = resumed_records(records, selected, state)
    else:
        msgs = records.join(selected.select("newsgroup"), "newsgroup", "left_semi")
    kept = archive_load.stored_messages(msgs, headers)
    # An article without a usable id has no fetched lines that could be told to be its own.
    kept = materialize(kept.withColumn("raw_msg_id", F.when(~F.col("synthetic"), F.col("raw_msg_id"))))
    lines = inputs.table("body_lines")
    keys = with_fetched(kept.select("newsgroup", "position", "msg_id", "raw_msg_id"), lines)
    gated = materialize(gate(keys, empty=~F.col("fetched")))
    held = gated.filter("halted").select("newsgroup", "position", "msg_id", "empties_before")
    passing = gated.filter(~F.col("halted"))
    fetched = passing.filter("fetched").select("newsgroup", F.col("raw_msg_id").alias("msg_id")).distinct()
    bodies = assemble(lines.join(fetched, ARTICLE, "left_semi"), fetched)
    passing = kept.join(passing.select(*ARTICLE), ARTICLE, "left_semi").join(
        bodies.select("newsgroup", F.col("msg_id").alias("raw_msg_id"), "body"), ["newsgroup", "raw_msg_id"], "left"
    ).withColumn("body", F.coalesce(text.sanitize(F.col("body")), F.lit("")))
    batch = archive_load.build_batch(passing, headers, processed_at, deduplicated=True, known=known, bases=bases)
    batch.bodies = batch.bodies.filter(F.col("body") != "")
    batch.rejects = msgs.filter(~F.col("accepted")).select(
        "source_kind", "source_name", "position", "newsgroup", "msg_id", "reject_reason"
    )
    read = saved_positions(msgs, held if revisit_held else held.limit(0))
    progress = read.join(selected.select("newsgroup", F.col("last").alias("total")), "newsgroup").select(
        F.col("newsgroup").alias("source_name"), "newsgroup", "position", "total"
    )
    return batch, held, upsert_state(state, progress, processed_at)


def parsed_records(inputs: Inputs) -> DataFrame:
    """The overview records, parsed once and written."""
    return materialize(archive_load.parse_once(inputs.feed()))


def sync_feed(spark: SparkSession, inputs: Inputs, archive_root: str, batch_id: int, processed_at: dt.datetime,
              revisit_held: bool = False) -> tuple[DataFrame, archive_load.Batch]:
    """One feed sync into ``archive_root``: the published header rows, and the batch they come from.

    Articles of earlier batches whose body is missing or empty get the fetched one in the same ``bodies``
    table, and the table ``backfill`` reports them. Bodies that did not change are not written again.
    """
    stored = stored_headers(spark, inputs, archive_root, batch_id)
    records = parsed_records(inputs)
    batch, held, state = feed_batch(
        inputs, processed_at, headers=stored, state=current_state(spark, inputs, archive_root, batch_id),
        known=stored_dictionaries(spark, archive_root, batch_id), bases=stored_marks(spark, inputs, archive_root, batch_id),
        records=records, revisit_held=revisit_held,
    )
    added, report = refetched_bodies(inputs, stored, stored_bodies(spark, inputs, archive_root, batch_id), records)
    batch.bodies = batch.bodies.unionByName(added)
    extra = {"held_back": held, "source_state": state, "backfill": report}
    return publish_batch(spark, batch, extra, archive_root, batch_id), batch


def ingest_feed(spark: SparkSession, root: str, archive_root: str | None = None, batch_id: int = 0,
                processed_at: dt.datetime = DEFAULT_PROCESSED_AT) -> DataFrame:
    """The whole feed sync: selected groups past their saved article numbers to a published batch
    (archive tables, held-back rows and updated state); returns the header rows."""
    target = archive_root or scratch_path(spark, "feed-archive")
    return sync_feed(spark, Inputs(spark, root), target, batch_id, processed_at)[0]


def resume_feed(spark: SparkSession, syncs: list[Inputs], archive_root: str,
                processed_at: dt.datetime = SECOND_SYNC_AT) -> DataFrame:
    """Sync the feed into ``archive_root`` once for each of ``syncs``; the header rows that the last one adds.

    A sync starts after the article numbers that the one before saved, at the beginning without any. It reads
    articles that were held back again. ``msg_id`` is NULL for an article without a usable id.
    """
    nothing = syncs[0].spark.createDataFrame([], SCHEMAS["source_state"])
    for number, inputs in enumerate(syncs):
        inputs.tables["source_state"] = nothing
        headers, batch = sync_feed(spark, inputs, archive_root, number, processed_at, revisit_held=True)
    made_up = batch.stored.filter("synthetic").select("newsgroup", "id", F.lit(True).alias("_made_up"))
    msg_id = F.when(F.col("_made_up").isNull(), F.col("msg_id"))
    return headers.join(made_up, ["newsgroup", "id"], "left").withColumn("msg_id", msg_id).select(*headers.columns)


def resume_feed_sync(spark: SparkSession, root: str) -> DataFrame:
    """A first sync, and a second one after more records and bodies landed; the header rows of the second."""
    first = Inputs(spark, root)
    landed = {name: first.table(name).unionByName(first.table(f"later_{name}")) for name in ("overview_rows", "body_lines")}
    return resume_feed(spark, [first, Inputs(spark, root, landed)], scratch_path(spark, "feed-syncs"))


def size_stats(overview_rows: DataFrame) -> DataFrame:
    """Per newsgroup: articles, total and mean bytes, mean lines, largest article and its position."""
    records = read_overview_records(overview_rows)
    largest = F.max(F.struct(F.col("bytes"), (-F.col("position")).alias("neg_pos")))
    agg = records.groupBy("newsgroup").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum("bytes").alias("total_bytes"),
        F.avg("bytes").cast("double").alias("mean_bytes"),
        F.avg("lines").cast("double").alias("mean_lines"),
        F.max("bytes").alias("max_bytes"),
        largest.alias("_largest"),
    )
    return agg.select(
        "newsgroup", "articles", "total_bytes", "mean_bytes", "mean_lines", "max_bytes",
        F.when(F.col("max_bytes").isNotNull(), -F.col("_largest.neg_pos")).alias("largest_position"),
    )


def overview_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Article size statistics per newsgroup from the overview records."""
    return size_stats(Inputs(spark, root).table("overview_rows"))


def article_gaps(overview_rows: DataFrame) -> DataFrame:
    """Missing article-number ranges between consecutive distinct positions of each newsgroup."""
    positions = overview_rows.select("newsgroup", "position").distinct()
    with_next = next_in_order(positions, ["newsgroup"], "position", "_next")
    gaps = with_next.filter(F.col("_next") - F.col("position") > 1)
    return gaps.select(
        "newsgroup",
        (F.col("position") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("position") - 1).alias("missing"),
    )


def feed_article_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in each newsgroup's overview article numbers."""
    return article_gaps(Inputs(spark, root).table("overview_rows"))


def overview_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed overview records with rows landed twice removed."""
    return read_overview_records(Inputs(spark, root).table("overview_rows"))


def ingest_feed_archive(spark: SparkSession, root: str) -> DataFrame:
    """The whole feed sync published as one batch; the new header rows."""
    return ingest_feed(spark, root)


# Reference SQL (DuckDB dialect) stating what the overview jobs return, over the input tables
# registered as views under their own names. Tests compare the jobs with these statements.

READ_OVERVIEW_RECORDS_SQL = """
SELECT DISTINCT 'feed' AS source_kind, newsgroup AS source_name, newsgroup, position, subject, sender, date,
       msg_id, "references", bytes, lines, xref
FROM overview_rows
"""

OVERVIEW_SIZE_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM overview_rows)
SELECT newsgroup, count(*) AS articles, sum(bytes)::BIGINT AS total_bytes, avg(bytes)::DOUBLE AS mean_bytes,
       avg(lines)::DOUBLE AS mean_lines, max(bytes) AS max_bytes,
       CASE WHEN max(bytes) IS NULL THEN NULL
            ELSE min(position) FILTER (WHERE bytes = (SELECT max(bytes) FROM d d2 WHERE d2.newsgroup = d.newsgroup))
       END AS largest_position
FROM d GROUP BY newsgroup
"""

FEED_ARTICLE_GAPS_SQL = """
WITH p AS (SELECT DISTINCT newsgroup, position FROM overview_rows),
n AS (SELECT newsgroup, position, lead(position) OVER (PARTITION BY newsgroup ORDER BY position) AS q FROM p)
SELECT newsgroup, position + 1 AS gap_start, q - 1 AS gap_end, q - position - 1 AS missing
FROM n WHERE q - position > 1
"""

# A fetched body is '' exactly when the article has no lines, so emptiness needs no decoding here.
EMPTY_BODY_GATE_SQL = """
WITH a AS (SELECT DISTINCT newsgroup, position, msg_id, subject, sender, date, "references", bytes, lines, xref
           FROM overview_rows WHERE msg_id IS NOT NULL),
fetched AS (SELECT DISTINCT newsgroup, msg_id FROM body_lines),
e AS (
    SELECT a.newsgroup, a.position, a.msg_id, f.msg_id IS NULL AS empty
    FROM a LEFT JOIN fetched f ON f.newsgroup = a.newsgroup AND f.msg_id = a.msg_id
),
c AS (
    SELECT newsgroup, position, msg_id,
           coalesce(sum(empty::BIGINT) OVER (PARTITION BY newsgroup ORDER BY position, msg_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS empties_before
    FROM e
)
SELECT newsgroup, position, msg_id, empties_before, empties_before > 10 AS halted FROM c
"""
