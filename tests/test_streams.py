"""Continuous loads in several batches, against the batch loads over the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsloom.plans import spool_jobs
from newsloom.plans.archive_load import HEADER_COLUMNS
from newsloom.plans.inputs import Inputs
from newsloom.plans.publish import read_table
from newsloom.streaming.ingest import stream_spool


def rows(df):
    return sorted(map(tuple, df.select(*HEADER_COLUMNS).collect()), key=repr)


def test_spool_articles_in_any_order_equal_the_batch_load(spark, sf_tiny, tmp_path):
    """Later paths land first, one file at a time; the last file comes after a restart."""
    articles = Inputs(spark, sf_tiny).table("spool_files")
    # Made up for the test: copies under the greatest and the least path, and an id reused by another article.
    texts = articles.filter(F.col("content").cast("string").contains("Newsgroups") & ~F.col("path").contains("TARDIR")).orderBy("path").limit(4)
    copies = [texts.select(F.concat(F.lit(folder), "path").alias("path"), "content") for folder in ("a/", "zz/")]
    unreadable = spark.createDataFrame([("b/1", b"\x1f\x8b\x00 no header"), ("zz/2", b"Subject: no newsgroup\n\n")], articles.schema)
    articles = articles.unionByName(copies[0]).unionByName(copies[1]).unionByName(unreadable)
    folder = tmp_path / "tables"
    for name in ("archive_headers", "tz_abbrevs", "source_state"):
        Inputs(spark, sf_tiny).table(name).write.parquet(str(folder / f"{name}.parquet"))
    articles.write.parquet(str(folder / "spool_files.parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(number, low, high):
        part = tmp_path / f"part{number}"
        articles.filter((F.col("path") >= low) & (F.col("path") < high)).coalesce(1).write.parquet(str(part))
        next(part.glob("*.parquet")).rename(landing / f"articles-{number}.parquet")

    batch = rows(spool_jobs.ingest_spool(spark, str(folder), archive_root=str(tmp_path / "batch")))
    paths = sorted(r.path for r in articles.select("path").collect())
    middle = paths[len(paths) // 2]
    work = str(tmp_path / "work")
    land(0, middle, "zzz")
    stream_spool(spark, str(folder), str(landing), work=work, files_per_trigger=1)
    land(1, "b", middle)
    land(2, "", "b")
    streamed = stream_spool(spark, str(folder), str(landing), work=work, files_per_trigger=1)
    assert rows(streamed) == batch
    # Each batch was parsed when it came, and a restart without new files changes nothing.
    assert {r.batch_id for r in spark.read.parquet(f"{work}/parsed").select("batch_id").distinct().collect()} == {0, 1, 2}
    assert rows(stream_spool(spark, str(folder), str(landing), work=work)) == batch
    for table in ("rejects", "source_state", "bodies"):
        found, expected = (read_table(spark, root, table) for root in (f"{work}/archive", str(tmp_path / "batch")))
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, expected.select(found.columns).collect()), key=repr), table
