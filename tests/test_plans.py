"""Physical plans of representative jobs: filters and column pruning reach the Parquet scan, no
cartesian product or nested-loop join appears, and Python runs only in Arrow-batched UDFs."""

from __future__ import annotations

import pytest

from newsloom.plans import feed_jobs, metrics_jobs, reports, state_jobs, threads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    reports.archive_group_summary,
    reports.top_senders_per_group,
    reports.crosspost_ids,
    threads.reply_latency,
    feed_jobs.assemble_feed_bodies,
    feed_jobs.empty_body_gate,
    state_jobs.classify_sources,
    metrics_jobs.late_ingest_rows,
    metrics_jobs.sample_ingest_rates,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_and_no_row_python(spark, sf_tiny, job):
    plan = _plan(job(spark, sf_tiny))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_metrics_stay_in_the_jvm_and_push_filters(spark, sf_tiny):
    plan = _plan(metrics_jobs.recent_ingest_counts(spark, sf_tiny))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "GreaterThanOrEqual(processed_at" in plan
    assert "ReadSchema: struct<newsgroup:string,processed_at:timestamp>" in _formatted(
        metrics_jobs.recent_ingest_counts(spark, sf_tiny)
    )


def test_overview_jobs_read_only_needed_columns(spark, sf_tiny):
    text = _formatted(feed_jobs.feed_article_gaps(spark, sf_tiny))
    assert "ReadSchema: struct<newsgroup:string,position:bigint>" in text


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
