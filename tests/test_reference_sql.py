"""Jobs that read landed tables directly, compared with reference SQL over the same tables.

Each job runs on the small scale folder and on the odd-rows folder (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from newsloom.plans import  metrics_jobs
from tests.compare import assert_matches_sql


def test_samples_and_recent_counts_at_other_parameters(spark, sf_small):
    """The landed positions stay below 1,000 and the log ends before the default moment, so the
    default parameters give empty results; smaller intervals and earlier moments exercise the jobs."""
    import datetime as dt

    from newsloom.plans.inputs import Inputs

    log = Inputs(spark, sf_small).table("ingest_log")
    every_ten = metrics_jobs.SAMPLE_INGEST_RATES_SQL.replace("% 1000", "% 10")
    assert assert_matches_sql(metrics_jobs.trailing_minute_samples(log, every=10), every_ten, sf_small) > 0
    moment = dt.datetime(2026, 3, 2, 12, 0, 0)
    earlier = metrics_jobs.RECENT_INGEST_COUNTS_SQL.replace("2026-03-03 11:59:00", "2026-03-02 11:59:00")
    assert assert_matches_sql(metrics_jobs.recent_counts(log, moment), earlier, sf_small) > 0
