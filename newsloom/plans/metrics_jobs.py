"""Ingest metrics: recent counts, trailing-minute rate samples, fleet rate, per-minute peaks, lateness,
per-source summaries and load durations, computed from ``ingest_log`` and ``rate_samples``.

Every job keys its shuffles by a group *and* a time bucket or a source, never by a whole newsgroup
alone, so the newsgroup that carries a large share of all ingest rows is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.sequence import prefix_max_before, running_sum_before
from newsloom.plans.inputs import Inputs
from newsloom.session import scratch_path

AS_OF = dt.datetime(2026, 3, 3, 12, 0, 0)
MINUTE_MICROS = 60_000_000
SAMPLE_EVERY = 1000
KEEP_SAMPLES = 100


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def recent_counts(ingest_log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows per newsgroup with ``processed_at >= as_of - 1 minute`` (no upper bound)."""
    recent = ingest_log.filter(F.col("processed_at") >= _ts(as_of - dt.timedelta(minutes=1)))
    return recent.groupBy("newsgroup").agg(F.count(F.lit(1)).alias("n"))


def recent_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages handled per newsgroup in the minute before 2026-03-03 12:00."""
    return recent_counts(Inputs(spark, root).table("ingest_log"), AS_OF)


def fleet_rate(rate_samples: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: the sum over sources of each source's latest (highest id) sample in the last minute."""
    recent = rate_samples.filter(F.col("sampled_at") >= _ts(as_of - dt.timedelta(minutes=1)))
    latest = recent.groupBy("source_name").agg(F.max_by("per_minute", "sample_id").alias("per_minute"))
    return latest.agg(
        F.coalesce(F.sum("per_minute"), F.lit(0)).cast("long").alias("total_per_minute"),
        F.count(F.lit(1)).cast("long").alias("sources"),
    )


def fleet_ingest_rate(spark: SparkSession, root: str) -> DataFrame:
    """Total ingest rate across all sources at 2026-03-03 12:00."""
    return fleet_rate(Inputs(spark, root).table("rate_samples"), AS_OF)


def trailing_minute_samples(ingest_log: DataFrame, every: int = SAMPLE_EVERY) -> DataFrame:
    """A sample at each row whose position is divisible by ``every``: the group's row count with
    ``processed_at`` in ``[t - 60 s, t]``.

    The count is the difference of two running counts of the group: up to and with ``t``, and before
    ``t - 60 s``. Rows of one instant are counted together first, so the cost grows with the log, not with
    samples times rows.
    """
    samples = ingest_log.filter(F.col("position") % every == 0).select(
        "source_name", "newsgroup", "position", F.col("processed_at").alias("sampled_at")
    )
    probes = samples.select("newsgroup", F.unix_micros("sampled_at").alias("_t")).distinct()
    arrivals = ingest_log.groupBy("newsgroup", F.unix_micros("processed_at").alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    # At one instant the start of a minute comes before the arrivals and its end after them.
    none, start, end = F.lit(None).cast("long"), F.lit(0), F.lit(2)
    edges = F.explode(F.array(
        F.struct((F.col("_t") - MINUTE_MICROS).alias("_at"), start.alias("_turn")), F.struct(F.col("_t").alias("_at"), end.alias("_turn"))
    )).alias("_edge")
    events = arrivals.select("newsgroup", "_at", F.lit(1).alias("_turn"), "_n", none.alias("_t")).unionByName(
        probes.select("newsgroup", "_t", edges).select("newsgroup", "_edge.*", F.lit(0).cast("long").alias("_n"), "_t")
    )
    running = running_sum_before(events, ["newsgroup"], "_at", ["_turn"], "_n", "_before", block_size=MINUTE_MICROS)
    signed = F.when(F.col("_turn") == end, F.col("_before")).otherwise(-F.col("_before"))
    counts = running.filter(F.col("_t").isNotNull()).groupBy("newsgroup", "_t").agg(F.sum(signed).alias("per_minute"))
    out = samples.withColumn("_t", F.unix_micros("sampled_at")).join(counts, ["newsgroup", "_t"], "left")
    return out.select(
        "source_name", "newsgroup", "position", F.coalesce("per_minute", F.lit(0)).cast("long").alias("per_minute"),
        "sampled_at",
    )


def sample_ingest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rate samples at every thousandth position of the ingest log."""
    return trailing_minute_samples(Inputs(spark, root).table("ingest_log"))


def project_rates(rate_samples: DataFrame) -> DataFrame:
    """Messages per minute scaled to hour, day and year, with comma-grouped display strings."""
    pm = F.col("per_minute").cast("long")
    scaled = {"per_minute": pm, "per_hour": pm * 60, "per_day": pm * 1440, "per_year": pm * 525600}
    cols = [F.col("sample_id"), F.col("source_name")] + [v.alias(k) for k, v in scaled.items()]
    texts = [F.format_number(v, 0).alias(f"{k}_text") for k, v in scaled.items()]
    return rate_samples.select(*cols, *texts)


def project_ingest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every rate sample as hour, day and year figures."""
    return project_rates(Inputs(spark, root).table("rate_samples"))


def latest_samples(rate_samples: DataFrame, keep: int = KEEP_SAMPLES) -> DataFrame:
    """The ``keep`` samples with the highest ids across all sources (a top-k, planned as
    TakeOrderedAndProject: each task keeps its own top ``keep`` before one small merge)."""
    return rate_samples.orderBy(F.desc("sample_id")).limit(keep)


def trim_rate_samples(spark: SparkSession, rate_samples: DataFrame, out_path: str, keep: int = KEEP_SAMPLES) -> DataFrame:
    """Write the kept samples as the new rate-sample table at ``out_path`` and return it."""
    latest_samples(rate_samples, keep).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def retain_latest_samples(spark: SparkSession, root: str) -> DataFrame:
    """The rate-sample table trimmed to its 100 newest samples, written and read back."""
    samples = Inputs(spark, root).table("rate_samples")
    return trim_rate_samples(spark, samples, scratch_path(spark, "rate-samples"))


def minute_counts(ingest_log: DataFrame) -> DataFrame:
    """Rows per newsgroup per calendar minute."""
    minute = F.date_trunc("minute", F.col("processed_at")).alias("minute_start")
    return ingest_log.groupBy("newsgroup", minute).agg(F.count(F.lit(1)).alias("n"))


def peak_minutes(ingest_log: DataFrame) -> DataFrame:
    """Per newsgroup the busiest minute (ties: earliest), its count, the group's rows and minutes."""
    counts = minute_counts(ingest_log)
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("minute_start").alias("m")))
    agg = counts.groupBy("newsgroup").agg(
        best.alias("_best"), F.sum("n").alias("total"), F.count(F.lit(1)).alias("minutes")
    )
    return agg.select(
        "newsgroup",
        F.col("_best.m").alias("minute_start"),
        (-F.col("_best.neg")).alias("n"),
        F.col("total").cast("long"),
        F.col("minutes").cast("long"),
    )


def peak_ingest_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Each newsgroup's busiest ingest minute."""
    return peak_minutes(Inputs(spark, root).table("ingest_log"))


def late_rows(ingest_log: DataFrame) -> DataFrame:
    """Distinct rows recorded before some lower position of the same source, with the largest lag."""
    distinct = ingest_log.select("source_name", "newsgroup", "position", "processed_at").distinct()
    with_prior = prefix_max_before(distinct, ["source_name"], "position", "processed_at", "_prior")
    late = with_prior.filter(F.col("_prior") > F.col("processed_at"))
    lag = (F.unix_micros("_prior") - F.unix_micros("processed_at")) / 1e6
    return late.groupBy("source_name", "position", "processed_at").agg(F.max(lag).alias("lag_seconds"))


def late_ingest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ingest log rows written after rows of higher positions of the same source."""
    return late_rows(Inputs(spark, root).table("ingest_log"))


def rate_summary(rate_samples: DataFrame) -> DataFrame:
    """Per source: sample count, mean and maximum rate, and the latest sample by id."""
    return rate_samples.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("per_minute").cast("double").alias("mean_per_minute"),
        F.max("per_minute").alias("max_per_minute"),
        F.max_by("per_minute", "sample_id").alias("latest_per_minute"),
        F.max_by("sampled_at", "sample_id").alias("latest_at"),
    )


def source_rate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sampled ingest rates summarised per source."""
    return rate_summary(Inputs(spark, root).table("rate_samples"))


def load_durations(ingest_log: DataFrame) -> DataFrame:
    """Per source: rows, distinct positions, first and last time, duration and positions per minute."""
    agg = ingest_log.groupBy("source_name").agg(
        F.min("newsgroup").alias("newsgroup"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("position").alias("positions"),
        F.min("processed_at").alias("started"),
        F.max("processed_at").alias("finished"),
    )
    seconds = (F.unix_micros("finished") - F.unix_micros("started")) / 1e6
    agg = agg.withColumn("seconds", seconds.cast("double"))
    per_minute = F.when(F.col("seconds") != 0, F.col("positions") * 60.0 / F.col("seconds"))
    return agg.select(
        "source_name", "newsgroup", "rows", "positions", "started", "finished", "seconds",
        per_minute.cast("double").alias("per_minute"),
    )


def load_duration_by_source(spark: SparkSession, root: str) -> DataFrame:
    """How long each source's load took and its average speed."""
    return load_durations(Inputs(spark, root).table("ingest_log"))


# Reference SQL (DuckDB dialect) stating what each metric job returns, over the input tables
# registered as views under their own names. Tests compare the jobs with these statements.

RECENT_INGEST_COUNTS_SQL = """
SELECT newsgroup, count(*) AS n FROM ingest_log
WHERE processed_at >= TIMESTAMP '2026-03-03 11:59:00'
GROUP BY newsgroup
"""

FLEET_INGEST_RATE_SQL = """
WITH latest AS (
    SELECT source_name, arg_max(per_minute, sample_id) AS per_minute FROM rate_samples
    WHERE sampled_at >= TIMESTAMP '2026-03-03 11:59:00' GROUP BY source_name
)
SELECT coalesce(sum(per_minute), 0)::BIGINT AS total_per_minute, count(*) AS sources FROM latest
"""

SAMPLE_INGEST_RATES_SQL = """
SELECT s.source_name, s.newsgroup, s.position,
       (SELECT count(*) FROM ingest_log r
        WHERE r.newsgroup = s.newsgroup
          AND r.processed_at BETWEEN s.processed_at - INTERVAL 60 SECOND AND s.processed_at) AS per_minute,
       s.processed_at AS sampled_at
FROM ingest_log s WHERE s.position % 1000 = 0
"""

PROJECT_INGEST_RATES_SQL = """
SELECT sample_id, source_name, per_minute, per_minute * 60 AS per_hour, per_minute * 1440 AS per_day,
       per_minute * 525600 AS per_year,
       format('{:,}', per_minute) AS per_minute_text, format('{:,}', per_minute * 60) AS per_hour_text,
       format('{:,}', per_minute * 1440) AS per_day_text, format('{:,}', per_minute * 525600) AS per_year_text
FROM rate_samples
"""

RETAIN_LATEST_SAMPLES_SQL = """
SELECT sample_id, source_name, per_minute, sampled_at FROM rate_samples ORDER BY sample_id DESC LIMIT 100
"""

STREAM_INGEST_RATE_SQL = """
SELECT newsgroup, date_trunc('minute', processed_at) AS minute_start, count(*) AS n
FROM ingest_log GROUP BY ALL
"""

PEAK_INGEST_MINUTES_SQL = """
WITH counts AS ({counts}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY newsgroup ORDER BY n DESC, minute_start) AS r,
           sum(n) OVER (PARTITION BY newsgroup) AS total, count(*) OVER (PARTITION BY newsgroup) AS minutes
    FROM counts
)
SELECT newsgroup, minute_start, n, total::BIGINT AS total, minutes FROM ranked WHERE r = 1
""".replace("{counts}", STREAM_INGEST_RATE_SQL)

LATE_INGEST_ROWS_SQL = """
WITH d AS (SELECT DISTINCT source_name, newsgroup, position, processed_at FROM ingest_log),
prior AS (
    SELECT a.source_name, a.position, a.processed_at, max(b.processed_at) AS later
    FROM d a JOIN d b ON a.source_name = b.source_name AND b.position < a.position
    GROUP BY ALL
)
SELECT source_name, position, processed_at, (epoch_us(later) - epoch_us(processed_at)) / 1e6 AS lag_seconds
FROM prior WHERE later > processed_at
"""

SOURCE_RATE_SUMMARY_SQL = """
SELECT source_name, count(*) AS samples, avg(per_minute)::DOUBLE AS mean_per_minute,
       max(per_minute) AS max_per_minute, arg_max(per_minute, sample_id) AS latest_per_minute,
       arg_max(sampled_at, sample_id) AS latest_at
FROM rate_samples GROUP BY source_name
"""

LOAD_DURATION_BY_SOURCE_SQL = """
WITH agg AS (
    SELECT source_name, min(newsgroup) AS newsgroup, count(*) AS rows, count(DISTINCT position) AS positions,
           min(processed_at) AS started, max(processed_at) AS finished
    FROM ingest_log GROUP BY source_name
)
SELECT *, (epoch_us(finished) - epoch_us(started)) / 1e6 AS seconds,
       CASE WHEN finished = started THEN NULL
            ELSE positions * 60.0 / ((epoch_us(finished) - epoch_us(started)) / 1e6) END::DOUBLE AS per_minute
FROM agg
"""
