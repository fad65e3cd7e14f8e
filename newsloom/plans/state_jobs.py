"""Load progress: which sources are pending, where a resumed load starts, and the updated state.

``source_state`` has one row per source (an mbox file path, or a newsgroup for feed sources). It grows
with the number of sources, not with messages, but at archive scale that can still be millions of
rows, so it is broadcast only behind a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import groups
from newsloom.operators.lookup import broadcast_if_small
from newsloom.plans.inputs import DEFAULT_PROCESSED_AT, Inputs

# State tables up to this many rows are shipped whole to every task instead of shuffled.
STATE_BROADCAST_ROWS = 2_000_000
STATE_COLUMNS = ["source_name", "newsgroup", "position", "total", "in_progress", "updated_at"]
# Hierarchies a feed load syncs, and the smallest article range worth syncing.
FEED_PREFIXES = ["comp.", "humanities.", "microsoft.", "news.", "rec.", "sci.", "soc.", "talk."]
MIN_POSTS = 1000


def file_totals(mbox_records: DataFrame) -> DataFrame:
    """``(source_name, live_total)``: the record count of every mbox file (partial counts per task)."""
    return mbox_records.groupBy(F.col("file_path").alias("source_name")).agg(
        F.count(F.lit(1)).alias("live_total")
    )


def _state(state: DataFrame) -> DataFrame:
    return broadcast_if_small(state, STATE_BROADCAST_ROWS)


def classify(totals: DataFrame, state: DataFrame) -> DataFrame:
    """Label each source pending, busy or complete from its saved state and its live total."""
    saved = _state(state.select("source_name", F.col("position").alias("saved_position"), "in_progress"))
    joined = totals.join(saved, "source_name", "left")
    pos = F.col("saved_position")
    live = F.col("live_total")
    status = (
        F.when(pos.isNull(), "pending")
        .when(~F.col("in_progress") & ((pos == 0) | (pos < live)), "pending")
        .when((pos > 0) & (pos >= live), "complete")
        .otherwise("busy")
    )
    return joined.select("source_name", "live_total", "saved_position", status.alias("status"))


def classify_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every mbox file labelled pending, busy or complete, with its live and saved counts."""
    inputs = Inputs(spark, root)
    return classify(file_totals(inputs.table("mbox_records")), inputs.table("source_state"))


def after_checkpoint(mbox_records: DataFrame, state: DataFrame) -> DataFrame:
    """Records past their file's saved position (all records of a file without a state row).

    The comparison is strict, so the boundary record is never read twice; busy files resume too.
    """
    saved = _state(state.select(F.col("source_name").alias("file_path"), F.col("position").alias("_saved")))
    joined = mbox_records.join(saved, "file_path", "left")
    return joined.filter(F.col("_saved").isNull() | (F.col("position") > F.col("_saved"))).drop("_saved")


def records_after_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """The mbox records a resumed load must still process."""
    inputs = Inputs(spark, root)
    records = inputs.table("mbox_records").select("file_path", "position")
    return after_checkpoint(records, inputs.table("source_state"))


def collapse_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"\s+", " ")


def upsert_state(state: DataFrame, progress: DataFrame, updated_at: dt.datetime) -> DataFrame:
    """Whole state table after a load: sources in ``progress`` (``source_name, newsgroup, position,
    total``) get the new position and total, are no longer in progress and carry ``updated_at``; a
    stored newsgroup is kept. Other state rows are unchanged. A full outer join keyed by source."""
    old = state.select(*[F.col(c).alias(f"_old_{c}") if c != "source_name" else F.col(c) for c in STATE_COLUMNS])
    joined = old.join(progress, "source_name", "full_outer")
    touched = F.col("position").isNotNull()
    return joined.select(
        "source_name",
        F.coalesce(F.col("_old_newsgroup"), F.col("newsgroup")).alias("newsgroup"),
        F.when(touched, F.col("position")).otherwise(F.col("_old_position")).cast("long").alias("position"),
        F.when(touched, F.col("total")).otherwise(F.col("_old_total")).cast("long").alias("total"),
        F.when(touched, F.lit(False)).otherwise(F.col("_old_in_progress")).alias("in_progress"),
        F.when(touched, F.lit(updated_at).cast("timestamp")).otherwise(F.col("_old_updated_at")).alias("updated_at"),
    )


def mbox_progress(mbox_records: DataFrame) -> DataFrame:
    """Progress rows of an mbox load that processed every record: position = total = record count."""
    totals = file_totals(mbox_records)
    group = collapse_spaces(groups.newsgroup_from_file_name(groups.file_name(F.col("source_name"))))
    return totals.select(
        "source_name",
        group.alias("newsgroup"),
        F.col("live_total").alias("position"),
        F.col("live_total").alias("total"),
    )


def updated_mbox_state(inputs: Inputs, processed_at: dt.datetime = DEFAULT_PROCESSED_AT) -> DataFrame:
    return upsert_state(inputs.table("source_state"), mbox_progress(inputs.table("mbox_records")), processed_at)


def upsert_source_state(spark: SparkSession, root: str) -> DataFrame:
    """The whole state table after an mbox load that processed every record."""
    return updated_mbox_state(Inputs(spark, root))


def progress(state: DataFrame) -> DataFrame:
    """Position, total, percentage done (half away from zero, exact decimal) and a status per source."""
    pct = F.round(
        F.try_divide(F.col("position").cast("decimal(38,6)") * 100, F.col("total").cast("decimal(38,6)")), 2
    ).cast("double")
    status = (
        F.when(F.col("in_progress"), "busy")
        .when((F.col("position") == F.col("total")) & (F.col("total") > 0), "done")
        .otherwise("open")
    )
    return state.select(
        "source_name", "newsgroup", "position", "total",
        F.when(F.col("total") == 0, F.lit(None).cast("double")).otherwise(pct).alias("pct"),
        status.alias("status"),
    )


def source_progress(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked source's progress."""
    return progress(Inputs(spark, root).table("source_state"))


def stale_busy(state: DataFrame, as_of: dt.datetime, idle: dt.timedelta) -> DataFrame:
    """Sources marked busy whose state was not updated since ``as_of - idle`` (or never)."""
    cutoff = as_of - idle
    updated = F.col("updated_at")
    idle_hours = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(updated)) / 3.6e9
    return state.filter(F.col("in_progress") & (updated.isNull() | (updated < F.lit(cutoff).cast("timestamp")))).select(
        "source_name", "newsgroup", "position", "total", idle_hours.cast("double").alias("idle_hours")
    )


def stale_busy_sources(spark: SparkSession, root: str) -> DataFrame:
    """Busy sources idle for six hours before 2026-03-04 00:00, so they can be resumed."""
    return stale_busy(Inputs(spark, root).table("source_state"), dt.datetime(2026, 3, 4), dt.timedelta(hours=6))


def feed_groups(active_groups: DataFrame, min_posts: int = MIN_POSTS, prefixes: list[str] = FEED_PREFIXES) -> DataFrame:
    """Server groups a feed load syncs: a known hierarchy, more than ``min_posts`` articles, no binaries."""
    name = F.col("newsgroup")
    known = None
    for prefix in prefixes:
        test = name.startswith(prefix)
        known = test if known is None else known | test
    span = F.col("last") - F.col("first")
    return active_groups.filter(known & (span > min_posts) & ~name.contains("binaries")).select(
        "newsgroup", "first", "last", span.alias("span")
    )


def select_feed_groups(spark: SparkSession, root: str) -> DataFrame:
    """The groups a feed load syncs (threshold 1,000 articles)."""
    return feed_groups(Inputs(spark, root).table("active_groups"))


def sync_plan(selected: DataFrame, state: DataFrame) -> DataFrame:
    """Per selected group, the article range still to fetch after its saved position."""
    saved = _state(state.select(F.col("source_name").alias("newsgroup"), F.col("position").alias("saved")))
    joined = selected.join(saved, "newsgroup", "left")
    fetch_from = F.greatest(F.col("first"), F.col("saved") + 1)
    to_fetch = F.greatest(F.col("last") - F.col("fetch_from") + 1, F.lit(0))
    out = joined.withColumn("fetch_from", fetch_from).withColumn("to_fetch", to_fetch)
    status = F.when(F.col("saved").isNull(), "new").when(F.col("to_fetch") == 0, "done").otherwise("behind")
    return out.select(
        "newsgroup", "saved", "fetch_from", F.col("last").alias("fetch_to"), "to_fetch", status.alias("status")
    )


def feed_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    """The article range each selected feed group still needs."""
    inputs = Inputs(spark, root)
    return sync_plan(feed_groups(inputs.table("active_groups")), inputs.table("source_state"))


# Reference SQL (DuckDB dialect) stating what each state job returns, over the input tables
# registered as views under their own names. Tests compare the jobs with these statements.

CLASSIFY_SOURCES_SQL = """
WITH totals AS (
    SELECT file_path AS source_name, count(*) AS live_total FROM mbox_records GROUP BY file_path
)
SELECT t.source_name, t.live_total, s.position AS saved_position,
       CASE WHEN s.source_name IS NULL THEN 'pending'
            WHEN NOT s.in_progress AND (s.position = 0 OR s.position < t.live_total) THEN 'pending'
            WHEN s.position > 0 AND s.position >= t.live_total THEN 'complete'
            ELSE 'busy' END AS status
FROM totals t LEFT JOIN source_state s ON s.source_name = t.source_name
"""

RECORDS_AFTER_CHECKPOINT_SQL = """
SELECT r.file_path, r.position
FROM mbox_records r LEFT JOIN source_state s ON s.source_name = r.file_path
WHERE s.source_name IS NULL OR r.position > s.position
"""

UPSERT_SOURCE_STATE_SQL = """
WITH totals AS (
    SELECT file_path AS source_name, count(*) AS n,
           regexp_replace(
               regexp_replace(regexp_replace(regexp_replace(regexp_extract(file_path, '[^/]*$'),
                   '\\.gz$', ''), '\\.mbox$', ''), '\\.[0-9]{8}$', ''),
               '\\s+', ' ', 'g') AS newsgroup
    FROM mbox_records GROUP BY file_path
)
SELECT coalesce(s.source_name, t.source_name) AS source_name,
       coalesce(s.newsgroup, t.newsgroup) AS newsgroup,
       CASE WHEN t.source_name IS NULL THEN s.position ELSE t.n END AS position,
       CASE WHEN t.source_name IS NULL THEN s.total ELSE t.n END AS total,
       CASE WHEN t.source_name IS NULL THEN s.in_progress ELSE false END AS in_progress,
       CASE WHEN t.source_name IS NULL THEN s.updated_at ELSE TIMESTAMP '2026-03-04 00:00:00' END AS updated_at
FROM source_state s FULL OUTER JOIN totals t ON s.source_name = t.source_name
"""

SOURCE_PROGRESS_SQL = """
SELECT source_name, newsgroup, position, total,
       CASE WHEN total = 0 THEN NULL
            ELSE sign(position) * sign(total)
                 * ((abs(position) * 20000 // abs(total) + 1) // 2) / 100.0 END::DOUBLE AS pct,
       CASE WHEN in_progress THEN 'busy' WHEN position = total AND total > 0 THEN 'done' ELSE 'open' END AS status
FROM source_state
"""

STALE_BUSY_SOURCES_SQL = """
SELECT source_name, newsgroup, position, total,
       (epoch_us(TIMESTAMP '2026-03-04 00:00:00') - epoch_us(updated_at)) / 3.6e9 AS idle_hours
FROM source_state
WHERE in_progress AND (updated_at IS NULL OR updated_at < TIMESTAMP '2026-03-03 18:00:00')
"""

SELECT_FEED_GROUPS_SQL = """
SELECT newsgroup, first, last, last - first AS span
FROM active_groups
WHERE (starts_with(newsgroup, 'comp.') OR starts_with(newsgroup, 'humanities.')
       OR starts_with(newsgroup, 'microsoft.') OR starts_with(newsgroup, 'news.')
       OR starts_with(newsgroup, 'rec.') OR starts_with(newsgroup, 'sci.')
       OR starts_with(newsgroup, 'soc.') OR starts_with(newsgroup, 'talk.'))
  AND last - first > 1000 AND NOT contains(newsgroup, 'binaries')
"""

FEED_SYNC_PLAN_SQL = """
WITH selected AS ({select}),
plan AS (
    SELECT g.newsgroup, s.position AS saved,
           CASE WHEN s.position IS NULL THEN g.first ELSE greatest(g.first, s.position + 1) END AS fetch_from,
           g.last AS fetch_to
    FROM selected g LEFT JOIN source_state s ON s.source_name = g.newsgroup
)
SELECT newsgroup, saved, fetch_from, fetch_to, greatest(fetch_to - fetch_from + 1, 0) AS to_fetch,
       CASE WHEN saved IS NULL THEN 'new'
            WHEN greatest(fetch_to - fetch_from + 1, 0) = 0 THEN 'done' ELSE 'behind' END AS status
FROM plan
""".replace("{select}", SELECT_FEED_GROUPS_SQL)
