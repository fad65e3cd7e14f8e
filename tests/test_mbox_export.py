"""Messages written as mbox files come back as they were, whatever characters they hold."""

from __future__ import annotations

import datetime as dt
import gzip
import mailbox

from newsloom.plans.export_jobs import read_back
from newsloom.sinks.mbox import write_mbox_files
from newsloom.sources.mbox import read_mbox_files
from tests.helpers import zones


def test_messages_come_back_as_they_were(spark, tmp_path):
    at = dt.datetime
    # Made up for the test: text that mbox files and mail headers have special uses for.
    rows = [
        ("comp.lang.c++", "<1@x>", at(1999, 12, 31, 23, 59, 59), "  outer spaces ", "Жук <z@x>", ["<a@b>", "<a@b>"], "From here\n>From there\n\nFrom end"),
        ("comp.lang.c++", "<2@x>", at(2000, 1, 1), "=?utf-8?B?not a word", "a@b", [], "x" * 500 + "\r\nnext\x00é\n"),
        ("comp.lang.c++", None, at(2000, 1, 1), None, None, [], None),
        ("a.b", "<1@x>", at(1985, 2, 3, 4, 5, 6), "", "中文 \U0001f600", ["<c@d>"], " \n"),
        ("odd name.x%y", "<1@x>", at(1985, 2, 3), "long " * 100, "a@b", [], ""),
    ]
    schema = "newsgroup string, msg_id string, posted_at timestamp, subject string, sender string, ref_ids array<string>, body string"
    folder = tmp_path / "files"
    write_mbox_files(spark.createDataFrame(rows, schema), str(folder))
    names = {p.name for p in folder.iterdir() if not p.name.startswith(".")}
    assert names == {"comp.lang.c++.19990101.mbox.gz", "comp.lang.c++.20000101.mbox.gz", "a.b.19850101.mbox.gz", "odd name.x%y.19850101.mbox.gz"}
    found = [tuple(r) for r in read_back(spark, str(folder), zones(spark)).collect()]
    expected = [(g, t.year, m, t, s, f, r, (b or "").replace("\r\n", "\n").replace("\x00", "")) for g, m, t, s, f, r, b in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    # Another mail program reads the same messages.
    plain = tmp_path / "plain.mbox"
    plain.write_bytes(gzip.decompress((folder / "comp.lang.c++.19990101.mbox.gz").read_bytes()))
    message = next(iter(mailbox.mbox(plain)))
    assert message.get_payload(decode=True).decode() == rows[0][6] and message["Message-ID"] == "<1@x>"


def test_messages_are_numbered_where_they_are_read(spark, tmp_path):
    for name in ("a", "b"):  # made up for the test
        (tmp_path / f"{name}.mbox.gz").write_bytes(gzip.compress(b"From x\n\none\nFrom x\n\ntwo\n"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = read_mbox_files(spark, str(tmp_path))
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.file_path[-9:-8], r.position) for r in found.collect()) == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
