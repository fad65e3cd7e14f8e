"""Charsets, headers and dates that real archives get wrong, tables in part files, and repeated loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsloom.functions.dates import canonical_date
from newsloom.functions.encoded_words import decoded
from newsloom.functions.headers import split_header_fields
from newsloom.functions.mime import extract_body
from newsloom.plans import mbox_jobs
from newsloom.sinks import archive
from newsloom.sources.tables import read_table
from newsloom.streaming.ingest import stream_ingest_rate

# Made up for the test: charset names and bytes that decoders refuse.
WORDS = {"=?undefined?Q?caf=E9?=": "café", "=?utf-7?Q?a+2AA-?=": "a", "=?us\0ascii?Q?x?=": None}


def test_encoded_words_survive_any_charset(spark):
    frame = spark.createDataFrame([(w,) for w in WORDS], "word string")
    found = {r.word: r.text for r in frame.select("word", decoded(F.col("word"), F.lit(None).cast("string"))["text"].alias("text")).collect()}
    assert all(found[word] == text for word, text in WORDS.items() if text is not None)


@pytest.mark.parametrize("charset", ["undefined", "us\0ascii", "no-such-charset"])
def test_bodies_survive_any_charset(charset):
    head = f'Content-Type: text/plain; charset="{charset}"\nContent-Transfer-Encoding: quoted-printable\n\n'
    assert extract_body(head.encode() + b"caf=C3=A9") == "café"


def test_half_a_surrogate_pair_leaves_ascii():
    assert extract_body(b'Content-Type: text/plain; charset="utf-7"\n\na+2AA-b') == "ab"


def test_continuation_of_a_line_that_is_no_field(spark):
    block = spark.range(1).select(split_header_fields(F.lit("Subject: a\njunk line\n more: text\nFrom: b")).alias("fields"))
    assert [(f.name, f.value) for f in block.first().fields] == [("Subject", "a more: text"), ("From", "b")]


def test_weekday_before_an_iso_date(spark):
    row = spark.range(1).select(canonical_date(F.lit("Wed, 2008-08-13 10:00:00")).alias("d")).first()
    assert row.d == "\u00012008|08|13|10|00|00|"


def test_streams_read_tables_in_part_files(spark, sf_tiny, tmp_path):
    read_table(spark, sf_tiny, "ingest_log").repartition(3).write.parquet(str(tmp_path / "ingest_log.parquet"))
    whole = sorted(map(tuple, stream_ingest_rate(spark, sf_tiny).collect()))
    assert whole and sorted(map(tuple, stream_ingest_rate(spark, str(tmp_path)).collect())) == whole


def test_texts_keep_their_ids_in_later_loads(spark, sf_tiny, tmp_path):
    """Every second record is loaded first, then all of them."""
    root, half = str(tmp_path / "archive"), tmp_path / "half"
    for name in ("tz_abbrevs", "archive_headers", "source_state"):
        read_table(spark, sf_tiny, name).write.parquet(str(half / f"{name}.parquet"))
    read_table(spark, sf_tiny, "mbox_records").filter("position % 2 = 0").write.parquet(str(half / "mbox_records.parquet"))
    mbox_jobs.ingest_mbox(spark, str(half), archive_root=root, batch_id=1)
    second = mbox_jobs.ingest_mbox(spark, sf_tiny, archive_root=root, batch_id=2)
    assert second.count() > 0
    for value in ("subject", "sender"):
        texts = archive.read_published(spark, root, f"{value}s")
        assert texts.groupBy("newsgroup", value).count().filter("count > 1").count() == 0
        assert texts.groupBy("newsgroup", f"{value}_id").count().filter("count > 1").count() == 0
        headers = archive.read_published(spark, root, "headers").filter(f"{value}_id IS NOT NULL")
        assert headers.join(texts, ["newsgroup", f"{value}_id"], "left_anti").count() == 0
