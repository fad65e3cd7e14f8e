"""File sources: gzipped mbox files, spool trees, overview dumps and catalog files written by the test.

All file contents are made up for the tests.
"""

from __future__ import annotations

import gzip

from newsloom.sources.mbox import read_mbox_files
from newsloom.sources.overview import read_group_catalog_file, read_overview_dumps
from newsloom.sources.spool import read_spool_tree


def test_gzipped_mbox_files_split_into_numbered_records(spark, tmp_path):
    folder = tmp_path / "vol001" / "sci"
    folder.mkdir(parents=True)
    messages = [
        b"From a Mon Aug 11 22:15:34 2008\nSubject: one\n\nbody \xe9\n>From quoted\n",
        b"From b Mon Aug 11 22:16:34 2008\nSubject: two\n\nsecond\n",
        b"From c Mon Aug 11 22:17:34 2008\nSubject: three\n\nthird",
    ]
    with gzip.open(folder / "sci.homebrew.20140221.mbox.gz", "wb") as fh:
        fh.write(b"preamble line\n" + b"".join(messages))
    with gzip.open(folder / "sci.other.mbox.gz", "wb") as fh:
        fh.write(messages[0])
    (folder / "notes.txt").write_bytes(b"From x\nnot an mbox\n")
    rows = read_mbox_files(spark, str(tmp_path)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_path.rsplit("/", 1)[-1], {})[r.position] = bytes(r.record)
    assert by_file["sci.homebrew.20140221.mbox.gz"] == {1: messages[0], 2: messages[1], 3: messages[2]}
    assert by_file["sci.other.mbox.gz"] == {1: messages[0]}
    assert "notes.txt" not in by_file


def test_spool_tree(spark, tmp_path):
    (tmp_path / "net" / "general").mkdir(parents=True)
    (tmp_path / "net" / "general" / "1").write_bytes(b"Newsgroups: net.general\nTitle: t\n\nx\n")
    (tmp_path / "net" / "general" / "2").write_bytes(b"Newsgroups: net.general\nTitle: u\n\ny\n")
    got = {r.path: bytes(r.content) for r in read_spool_tree(spark, str(tmp_path)).collect()}
    assert got == {"net/general/1": b"Newsgroups: net.general\nTitle: t\n\nx\n", "net/general/2": b"Newsgroups: net.general\nTitle: u\n\ny\n"}


def test_overview_dumps_and_catalog_file(spark, tmp_path):
    (tmp_path / "comp.lang.c").mkdir()
    (tmp_path / "comp.lang.c" / "part1.tsv").write_text(
        "10\tHello \"there\"\tA <a@example.org>\t1 Jan 2000 10:00:00 +0000\t<1@x>\t\t120\t4\txref\n"
        "12\tRe: Hello\tB <b@example.org>\t2 Jan 2000 10:00:00 +0000\t<2@x>\t<1@x>\t80\t2\t\n"
    )
    rows = read_overview_dumps(spark, str(tmp_path)).orderBy("position").collect()
    assert [(r.newsgroup, r.position, r.subject, r.references, r.bytes) for r in rows] == [
        ("comp.lang.c", 10, 'Hello "there"', None, 120),
        ("comp.lang.c", 12, "Re: Hello", "<1@x>", 80),
    ]
    catalog = tmp_path / "catalog.tsv"
    catalog.write_text("comp.lang.c\tThe C language. (Moderated)\t\nmisc.test\t\n")
    got = {r.newsgroup: r.description for r in read_group_catalog_file(spark, str(catalog)).collect()}
    assert got["comp.lang.c"].startswith("The C language.")
    assert set(got) == {"comp.lang.c", "misc.test"}


def test_plain_mbox_split_across_tasks_keeps_file_order(spark, tmp_path):
    messages = [b"From n%d Mon Aug 11 22:15:34 2008\nSubject: s%d\n\n%s\n" % (i, i, b"x" * (i % 50)) for i in range(400)]
    (tmp_path / "comp.big.mbox").write_bytes(b"leading junk\n" + b"".join(messages))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_mbox_files(spark, str(tmp_path), glob="*.mbox")
        assert df.rdd.getNumPartitions() > 1
        rows = {r.position: bytes(r.record) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == {i + 1: m for i, m in enumerate(messages)}
