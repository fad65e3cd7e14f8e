"""Whole loads on the smallest landed tables: reloads add nothing, ids do not depend on partitioning,
the stored tables join back to the messages, resumes finish, and a stream equals the batch load."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsloom.plans import mbox_jobs
from newsloom.plans.archive_load import HEADER_COLUMNS, highest_ids
from newsloom.plans.inputs import Inputs
from newsloom.plans.publish import read_table, stored_headers, stored_marks
from newsloom.sinks.archive import compact
from newsloom.streaming.ingest import stream_mbox


def _rows(df):
    return sorted(map(tuple, df.select(*HEADER_COLUMNS).collect()), key=repr)


def test_reload_adds_nothing(spark, sf_tiny, tmp_path):
    archive = str(tmp_path / "archive")
    first = mbox_jobs.ingest_mbox(spark, sf_tiny, archive_root=archive, batch_id=0)
    assert first.count() > 0
    again = mbox_jobs.ingest_mbox(spark, sf_tiny, archive_root=archive, batch_id=1)
    assert again.count() == 0
    # Rewriting batch 0 replaces its rows instead of doubling or dropping them.
    rewritten = mbox_jobs.ingest_mbox(spark, sf_tiny, archive_root=archive, batch_id=0)
    assert _rows(rewritten) == _rows(first)
    assert read_table(spark, archive, "headers").count() == first.count()


def test_ids_do_not_depend_on_partitioning(spark, sf_tiny):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(mbox_jobs.mbox_batch(Inputs(spark, sf_tiny)).headers)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(mbox_jobs.mbox_batch(Inputs(spark, sf_tiny)).headers)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_tables_join_back_to_messages(spark, sf_tiny):
    inputs = Inputs(spark, sf_tiny)
    batch = mbox_jobs.mbox_batch(inputs)
    joined = (
        batch.headers.join(batch.subjects, ["newsgroup", "subject_id"], "left")
        .join(batch.senders, ["newsgroup", "sender_id"], "left")
        .select("newsgroup", "msg_id", "subject", "sender")
    )
    stored = batch.stored.select("newsgroup", "msg_id", "subject", "sender")
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, stored.collect()), key=repr)
    headers = batch.headers
    assert headers.count() == headers.select("newsgroup", "id").distinct().count()
    assert headers.count() == headers.select("newsgroup", "msg_id").distinct().count()
    refs = batch.refs.groupBy("newsgroup", "id").count()
    with_refs = headers.filter("has_refs").select("newsgroup", "id")
    assert refs.select("newsgroup", "id").subtract(with_refs).count() == 0
    assert with_refs.subtract(refs.select("newsgroup", "id")).count() == 0
    # Ids are dense per group, after the stored highest id.
    bases = inputs.table("archive_headers").groupBy("newsgroup").agg(F.max("id").alias("base"))
    check = headers.groupBy("newsgroup").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n"))
    check = check.join(bases, "newsgroup", "left").withColumn("base", F.coalesce("base", F.lit(0)))
    assert check.filter((F.col("lo") != F.col("base") + 1) | (F.col("hi") != F.col("base") + F.col("n"))).count() == 0


def test_resume_twice_loads_nothing_more(spark, sf_tiny, tmp_path):
    archive = str(tmp_path / "archive")
    mbox_jobs.resume_mbox(spark, sf_tiny, archive_root=archive, batch_id=0)
    assert mbox_jobs.resume_mbox(spark, sf_tiny, archive_root=archive, batch_id=1).count() == 0


def test_stream_equals_batch(spark, sf_tiny, tmp_path):
    batch = _rows(mbox_jobs.ingest_mbox(spark, sf_tiny, archive_root=str(tmp_path / "batch")))
    work = str(tmp_path / "stream")
    streamed = stream_mbox(spark, sf_tiny, sf_tiny, glob="mbox_records.parquet", work=work)
    assert _rows(streamed) == batch
    # A restart from the same checkpoint finds nothing new and publishes the same rows.
    assert _rows(stream_mbox(spark, sf_tiny, sf_tiny, glob="mbox_records.parquet", work=work)) == batch


def test_stream_in_several_batches_equals_batch(spark, sf_tiny, tmp_path):
    """The records arrive as three files, newest file first, one per micro-batch."""
    from newsloom.plans.inputs import Inputs

    records = Inputs(spark, sf_tiny).table("mbox_records")
    landing = tmp_path / "landing"
    for i in range(3):
        part = records.filter(F.pmod(F.xxhash64("file_path"), F.lit(3)) == 2 - i)
        part.coalesce(1).write.parquet(str(landing / f"part{i}"))
    for i in range(3):
        src = next((landing / f"part{i}").glob("*.parquet"))
        src.rename(landing / f"records-{i}.parquet")
    batch = _rows(mbox_jobs.ingest_mbox(spark, sf_tiny, archive_root=str(tmp_path / "batch")))
    work = str(tmp_path / "work")
    streamed = stream_mbox(spark, sf_tiny, str(landing), glob="records-*.parquet", work=work, files_per_trigger=1)
    assert _rows(streamed) == batch
    state = {r.source_name: (r.position, r.total, r.in_progress) for r in read_table(spark, f"{work}/archive", "source_state").collect()}
    for r in records.groupBy("file_path").count().collect():
        assert state[r.file_path] == (r["count"], r["count"], False)


def test_stream_rate_counts_late_rows(spark, sf_small, tmp_path):
    """The ingest log arrives in time-ordered files, one per micro-batch; every row still counts.

    Rows more than ten minutes behind the newest row already seen would fall behind the watermark;
    the landed log keeps lateness within ten minutes, and so does this split."""
    from newsloom.plans.inputs import Inputs
    from newsloom.plans.metrics_jobs import minute_counts
    from newsloom.streaming.ingest import stream_rate

    log = Inputs(spark, sf_small).table("ingest_log")
    landing = tmp_path / "log"
    hours = F.hour("processed_at") + F.dayofmonth("processed_at") * 24
    for i, (lo, hi) in enumerate([(0, 60), (60, 66), (66, 200)]):
        part = log.filter((hours >= lo) & (hours < hi))
        part.coalesce(1).write.parquet(str(landing / f"p{i}"))
        src = next((landing / f"p{i}").glob("*.parquet"))
        src.rename(landing / f"log-{i}.parquet")
    got = stream_rate(spark, str(landing), glob="log-*.parquet", work=str(tmp_path / "rate"), files_per_trigger=1)
    want = minute_counts(log)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_overview_stream_equals_feed_batch(spark, sf_tiny, tmp_path):
    """The overview dump read as a stream gives the feed sync's rows with saved progress ignored."""
    from newsloom.plans.feed_jobs import feed_batch
    from newsloom.plans.inputs import DEFAULT_PROCESSED_AT
    from newsloom.streaming.ingest import stream_overview

    batch, _, _ = feed_batch(Inputs(spark, sf_tiny), DEFAULT_PROCESSED_AT, resume=False)
    streamed = stream_overview(spark, sf_tiny, sf_tiny, glob="overview_rows.parquet", work=str(tmp_path / "w"))
    assert _rows(streamed) == _rows(batch.headers)


def test_spool_reload_adds_nothing(spark, sf_tiny, tmp_path):
    from newsloom.plans import spool_jobs

    archive = str(tmp_path / "spool")
    assert spool_jobs.ingest_spool(spark, sf_tiny, archive_root=archive, batch_id=0).count() > 0
    assert spool_jobs.ingest_spool(spark, sf_tiny, archive_root=archive, batch_id=1).count() == 0


def test_a_reload_reads_its_numbers_from_the_published_marks(spark, sf_tiny, tmp_path):
    """Ids go on after the highest in use without a look at stored headers, also after batches are merged."""
    root, inputs = str(tmp_path / "archive"), Inputs(spark, sf_tiny)
    landed = highest_ids(inputs.table("archive_headers"), from_batch=False)
    mbox_jobs.ingest_mbox(spark, sf_tiny, archive_root=root, batch_id=0)
    expected = highest_ids(stored_headers(spark, inputs, root), from_batch=True)

    def highest(marks):
        return {tuple(r) for r in highest_ids(marks, from_batch=True).collect()}

    for _ in range(2):
        # The landed headers are gone, so only the marks can tell.
        marks = stored_marks(spark, Inputs(spark, sf_tiny, {"archive_headers": inputs.table("archive_headers").limit(0)}), root)
        assert highest(marks) == highest(expected)
        compact(spark, root)
    assert highest(stored_marks(spark, inputs, str(tmp_path / "none"))) == highest(landed)
