"""An archive of several loads: filled bodies, whole messages and compaction."""

from __future__ import annotations

from collections import Counter

from newsloom.plans import archive_jobs, feed_jobs
from newsloom.plans.mbox_jobs import ingest_mbox
from newsloom.sinks import archive


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_messages_read_back_are_the_same_after_compaction(spark, sf_tiny, tmp_path):
    root = str(tmp_path / "archive")
    archive_jobs.load_archive(spark, sf_tiny, root)
    before = archive_jobs.archived_messages(spark, root).collect()
    headers = archive.read_published(spark, root, "headers").collect()
    assert Counter((r.newsgroup, r.id) for r in before) == Counter((str(r.newsgroup), r.id) for r in headers)
    by_key = {(r.newsgroup, r.id): r for r in before}

    landed = {(r.newsgroup, r.id): r.body for r in spark.read.parquet(f"{sf_tiny}/archive_bodies.parquet").collect()}
    filled = {(r.newsgroup, r.id): r.body for r in feed_jobs.backfill_feed_bodies(spark, sf_tiny).collect() if r.filled}
    for r in spark.read.parquet(f"{sf_tiny}/archive_headers.parquet").collect():
        key = (r.newsgroup, r.id)
        found = by_key[key]
        assert (found.subject, found.sender, found.ref_ids) == (None, None, [])
        assert found.body == filled.get(key, landed.get(key))
    for r in headers:
        assert r.subject_id is None or r.batch_id == 0 or by_key[(str(r.newsgroup), r.id)].subject is not None

    archive.compact(spark, root)
    assert [r.batch_id for r in archive.published_batches(spark, root).collect()] == [archive.MERGED_BATCH]
    assert _rows(archive_jobs.archived_messages(spark, root)) == sorted(map(tuple, before), key=repr)
    attempts = archive.published_batches(spark, root).collect()
    archive.compact(spark, root)
    assert archive.published_batches(spark, root).collect() == attempts
    assert ingest_mbox(spark, sf_tiny, root, 1).count() == 0
    assert _rows(archive_jobs.archived_messages(spark, root)) == sorted(map(tuple, before), key=repr)


def test_feed_sync_fills_bodies_in_the_archive_and_writes_no_others(spark, sf_small, tmp_path):
    root = str(tmp_path / "feed")
    feed_jobs.ingest_feed(spark, sf_small, archive_root=root, batch_id=0)
    bodies = {(str(r.newsgroup), r.id): r.body for r in archive.read_published(spark, root, "bodies").collect()}
    report = archive.read_published(spark, root, "backfill").collect()
    expected = {(r.newsgroup, r.id): r for r in feed_jobs.backfill_feed_bodies(spark, sf_small).collect()}
    assert any(r.filled for r in report)
    assert {(r.newsgroup, r.id): r.filled for r in report} == {key: r.filled for key, r in expected.items()}
    for key, r in expected.items():
        assert bodies.get(key) == (r.body if r.filled else None)
    new = {(str(r.newsgroup), r.id) for r in archive.read_published(spark, root, "headers").collect()}
    assert set(bodies) <= new | set(expected)

    feed_jobs.ingest_feed(spark, sf_small, archive_root=root, batch_id=1)
    assert archive.read_published(spark, root, "bodies").filter("batch_id = 1").count() == 0

    archive.compact(spark, root)
    kept = {(str(r.newsgroup), r.id): r.body for r in archive.read_published(spark, root, "bodies").collect()}
    assert kept == bodies
    assert feed_jobs.ingest_feed(spark, sf_small, archive_root=root, batch_id=2).count() == 0
