"""The message model on hand-built mbox and spool messages: reading, headers, MIME, words, ids,
subjects, senders, groups, dates, references and reject routing.

All messages, names and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from newsloom.functions import dates
from newsloom.plans import archive_load, messages
from newsloom.sources.mbox import read_mbox_messages
from newsloom.sources.spool import read_spool_articles
from tests.helpers import by_key, mbox_records, spool_files, zones

FILE = "vol001/sci/sci.homebrew.20140221.mbox.gz"

FIXTURE_MESSAGE = (
    b"From 17 Mon Aug 11 22:15:34 2008\n"
    b"From: Ada Example <ada@example.org>\n"
    b"Subject: =?iso-8859-1?Q?caf=E9_hours?=\n"
    b"Date: Mon, 11 Aug 2008 22:15:34 +0200 (CEST)\n"
    b"Message-ID: <17@example.org>\n"
    b"References: <15@example.org>\n\t<16@example.org>\n"
    b"Content-Type: text/plain; charset=ISO-8859-1\n"
    b"Content-Transfer-Encoding: quoted-printable\n"
    b"\n"
    b"Open d=E8s 8h.\n"
)


def _mbox(spark, records):
    rows = [(FILE, i + 1, r) for i, r in enumerate(records)]
    return archive_load.with_body(messages.mbox_messages(mbox_records(spark, rows), zones(spark)))


def test_envelope_line_removed_and_bytes_kept(spark):
    rows = [
        (FILE, 1, b"From x Mon Aug 11 22:15:34 2008\r\nSubject: a\r\n\r\n>From here\r\n"),
        (FILE, 2, b"Subject: no envelope\n\nbody\n"),
        (FILE, 3, b"From only-an-envelope"),
    ]
    got = by_key(read_mbox_messages(mbox_records(spark, rows)))
    assert bytes(got[1]["content"]) == b"Subject: a\r\n\r\n>From here\r\n"
    assert bytes(got[2]["content"]) == b"Subject: no envelope\n\nbody\n"
    assert bytes(got[3]["content"]) == b""
    assert {r["source_kind"] for r in got.values()} == {"mbox"}


def test_fixture_message_end_to_end(spark):
    row = _mbox(spark, [FIXTURE_MESSAGE]).collect()[0]
    assert row["newsgroup"] == "sci.homebrew"
    assert row["subject"] == "café hours"
    assert row["sender"] == "Ada Example <ada@example.org>"
    assert row["msg_id"] == "<17@example.org>" and not row["synthetic"]
    assert row["posted_at"] == dt.datetime(2008, 8, 11, 20, 15, 34)
    assert row["refs"] == ["<15@example.org>", "<16@example.org>"] and row["has_refs"]
    assert row["charset"] == "iso-8859-1"
    assert row["content_type"] == "quoted-printable"
    assert row["body"] == "Open dès 8h.\n"
    assert row["accepted"]


def test_header_fields_last_occurrence_and_unfolding(spark):
    record = (
        b"From x\nSubject: a\nno colon here\nSUBJECT: b\nReferences: <1@x>\n  <2@x>\n"
        b"X-Long: one\r\n\ttwo\n\nbody"
    )
    df = messages.with_fields(read_mbox_messages(mbox_records(spark, [(FILE, 1, record)])))
    fields = df.select(F.inline("fields")).collect()
    assert [(f.header_pos, f.name) for f in fields] == [(1, "Subject"), (2, "SUBJECT"), (3, "References"), (4, "X-Long")]
    assert fields[2].value == "<1@x>  <2@x>"
    assert fields[3].value == "one\ttwo"
    core = messages.with_core_headers(df).collect()[0]
    assert core["raw_subject"] == "b"


def test_content_meta_labels(spark):
    records = [
        b"Content-Type: text/plain; charset=ISO-8859-1\nContent-Transfer-Encoding: quoted-printable\n\nx",
        b"Subject: none\n\nx",
        b"Content-Type: text/plain; charset=x-user-DEFINED\n\nx",
        b'Content-Type: text/plain; charset="UTF-8"\n\nx',
        b"Content-Type: text/html\n\nx",
    ]
    got = by_key(messages.with_content_meta(messages.with_fields(read_mbox_messages(
        mbox_records(spark, [(FILE, i + 1, r) for i, r in enumerate(records)])))))
    assert (got[1]["charset"], got[1]["content_type"]) == ("iso-8859-1", "quoted-printable")
    assert (got[2]["charset"], got[2]["content_type"]) == ("ANSI", None)
    assert got[3]["charset"] == "ANSI"
    assert got[4]["charset"] == "utf-8"
    assert (got[5]["charset"], got[5]["content_type"]) == ("ANSI", "text/html")


def test_bodies_mime_rules(spark):
    multipart = (
        b"Message-ID: <m@x>\nDate: 1 Jan 2000 00:00:01 +0000\n"
        b"Content-Type: multipart/alternative; boundary=\"BB\"\n\n"
        b"preamble\n--BB\nContent-Type: text/plain; charset=utf-8\n\nfirst\n"
        b"--BB\nContent-Type: text/html\n\n<p>x</p>\n"
        b"--BB\nContent-Type: text/plain; charset=utf-8\nContent-Transfer-Encoding: base64\n\nc2Vjb25kIMOp\n"
        b"--BB--\nepilogue\n"
    )
    records = [
        multipart,
        b"Content-Type: text/html\n\n<p>only html</p>\n",
        b"Subject: empty\n\n",
        b"Subject: crlf\r\n\r\nline one\r\nline\x00 two\r\n",
        b"Subject: latin\n\ncaf\xe9\n",
    ]
    got = by_key(_mbox(spark, records))
    assert got[1]["body"] == "second é"
    assert got[2]["body"] is None
    assert got[3]["body"] == ""
    assert got[4]["body"] == "line one\nline two\n"
    assert got[5]["body"] == "café\n"


def test_ids_subjects_and_senders(spark):
    no_id = b"Subject: x\nFrom: A  B <x@example.org>\n\nbody"
    records = [
        b"Message-ID: <a'b ~c@x>\nSubject: " + b"a" * 260 + b"=?junk\n\nx",
        no_id,
        b"Message-ID: <s@x>\nSubject: Re: =?utf-8?B?Y2Fmw6k=?=\nFrom: Jos\xe9 <j@example.org>\n\nx",
        b"Message-ID: <t@x>\nSubject: x=41 plain\nFrom: \x81\x8d <k@example.org>\n\nx",
    ]
    got = by_key(_mbox(spark, records))
    assert got[1]["msg_id"] == "<abc@x>"
    assert got[1]["subject"] == "a" * 260
    assert got[2]["msg_id"] == hashlib.sha256(no_id).hexdigest()[:16] and got[2]["synthetic"]
    assert got[2]["sender"] == "A  B <x@example.org>"
    assert got[3]["subject"] == "Re: café"
    assert got[3]["sender"] == "José <j@example.org>"
    assert got[4]["subject"] == "x=41 plain"
    assert got[4]["sender"] == " <k@example.org>"


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("Tue, 3-Dec-85 10:00:00 EST", dt.datetime(1985, 12, 3, 15, 0, 0)),
        ("Mon, 11 Aug 2008 22:15:34 +0200 (CEST)", dt.datetime(2008, 8, 11, 20, 15, 34)),
        ("3 Dec 1985 10:00:00 -1900", dt.datetime(1985, 12, 3, 10, 0, 0)),
        ("Tue Dec  3 10:00:00 1985", dt.datetime(1985, 12, 3, 10, 0, 0)),
        ("2008-08-13 10:00:00", dt.datetime(2008, 8, 13, 10, 0, 0)),
        ("2008-08-13T10:00", dt.datetime(2008, 8, 13, 10, 0, 0)),
        ("sat, 1 jan 05 01:02:03 pst", dt.datetime(2005, 1, 1, 9, 2, 3)),
        ("1 Jan 2000 00:00:00 XYZT", dt.datetime(2000, 1, 1, 0, 0, 0)),
        ("31 Feb 2000 10:00:00 +0000", None),
        ("garbage", None),
    ],
)
def test_dates(spark, raw, expected):
    record = b"Message-ID: <d@x>\nDate: " + raw.encode() + b"\n\nx"
    row = _mbox(spark, [record]).collect()[0]
    assert row["posted_at"] == expected
    assert row["reject_reason"] == (None if expected else "no_date")


def test_repair_keeps_iso_dates(spark):
    rows = [(FILE, 1, b"Date: 2008-08-13 10:00:00 (x)\n\nx"), (FILE, 2, b"Date: 3 Dec 1985 10:00:00 -1900 EST\n\nx")]
    got = by_key(messages.mbox_messages(mbox_records(spark, rows), zones(spark)))
    assert got[1]["rep_date"] == "2008-08-13 10:00:00"
    assert got[2]["rep_date"] == "3 Dec 1985 10:00:00"


def test_references_split_and_clean(spark):
    record = b"Message-ID: <r@x>\nDate: 1 Jan 2000 10:00:00 +0000\nReferences: <a>  <b>\t<a> ' \n\nx"
    row = _mbox(spark, [record]).collect()[0]
    assert row["refs"] == ["<a>", "<b>", "<a>"]


def test_spool_group_dates_and_rejects(spark):
    rows = [
        ("vol1/net/general/1", b"From: site!ada\nNewsgroups: net.general,net.misc\nTitle: tape drives\n"
                                b"Article-I.D.: site.101\nPosted: Tue Dec  3 10:00:00 1985\n\nAny spares?\n"),
        ("vol1/net/general/2", b"Newsgroups: x@y, net.b\nMessage-ID: <2@x>\n"
                                b"Date: Tue Dec  3 00:00:00 1985\nPosted: Tue Dec  3 10:30:00 1985\n\nx"),
        ("vol1/net/general/3", b"Newsgroups: ..., net.c\nMessage-ID: <3@x>\nDate: Tue Dec  3 00:00:00 1985\n\nx"),
        ("vol1/net/general/4", b"Message-ID: <4@x>\nDate: Tue Dec  3 10:00:00 1985\n\nx"),
        ("vol1/net/general/5", b"\x1f\x8b\x08\x00binary junk without lines"),
        ("vol1/net/general/6", b"Newsgroups:  net.a ,net.b\nMessage-ID: <6@x>\n\nx"),
        ("vol1/net/.TARDIRPERMS_x", b"junk"),
    ]
    raw = read_spool_articles(spool_files(spark, rows))
    got = by_key(messages.header_messages(raw, zones(spark)), "source_name")
    assert len(got) == 6
    first = got["vol1/net/general/1"]
    assert (first["newsgroup"], first["subject"], first["msg_id"]) == ("net.general", "tape drives", "site.101")
    assert first["posted_at"] == dt.datetime(1985, 12, 3, 10, 0, 0) and first["charset"] == "ANSI"
    second = got["vol1/net/general/2"]
    assert second["newsgroup"] == "net.b" and second["posted_at"] == dt.datetime(1985, 12, 3, 10, 30, 0)
    third = got["vol1/net/general/3"]
    assert third["newsgroup"] == "net.c" and third["posted_at"] == dt.datetime(1985, 12, 3, 0, 0, 0)
    assert got["vol1/net/general/4"]["reject_reason"] == "no_newsgroup"
    assert got["vol1/net/general/5"]["reject_reason"] == "unparseable"
    sixth = got["vol1/net/general/6"]
    assert sixth["newsgroup"] == "net.a" and sixth["reject_reason"] == "no_date"


def test_date_quality_counts_chosen_headers_repairs_and_named_zones(spark):
    from newsloom.plans.reports import date_quality

    mbox_rows = [
        (FILE, 1, b"Message-ID: <1@x>\nDate: Mon, 11 Aug 2008 22:15:34 +0200 (CEST)\n\nx"),
        (FILE, 2, b"Message-ID: <2@x>\nDate: garbage\nNNTP-Posting-Date: 3 Dec 1985 10:00:00 EST\n\nx"),
        (FILE, 3, b"Message-ID: <3@x>\n\nx"),
    ]
    spool_rows = [
        ("v/1", b"Newsgroups: net.a\nMessage-ID: <4@x>\nDate: 3 Dec 1985 00:00:00 GMT\nPosted: Tue Dec  3 10:30:00 1985\n\nx"),
    ]
    raw = read_mbox_messages(mbox_records(spark, mbox_rows)).unionByName(read_spool_articles(spool_files(spark, spool_rows)))
    msgs = messages.header_messages(raw, zones(spark))
    feed = messages.feed_messages(
        spark.createDataFrame(
            [("g", 1, "s", "a", "1 Jan 2000 10:00:00 PST", "<f@x>", None, 1, 1, None),
             ("g", 2, "s", "a", None, "<g@x>", None, 1, 1, None)],
            "newsgroup string, position long, subject string, sender string, date string, msg_id string, "
            "references string, bytes long, lines long, xref string",
        ),
        zones(spark),
    )
    got = {(r.source_kind, r.chosen): (r.messages, r.repaired, r.zone_named) for r in date_quality(msgs, feed).collect()}
    assert got == {
        ("mbox", "Date"): (1, 1, 0),
        ("mbox", "NNTP-Posting-Date"): (1, 0, 1),
        ("mbox", "none"): (1, 0, 0),
        ("spool", "Posted"): (1, 0, 0),
        ("feed", "date"): (1, 0, 1),
        ("feed", "none"): (1, 0, 0),
    }


def test_dates_of_other_layouts_are_none(spark):
    """Two-digit years and seconds belong to the layout with dashes; ctime has seconds too."""
    good = ["Tue, 3-Dec-85 10:00:00 EST", "Dec 3 10:00:00 1985", "3 Dec 1985 10:00"]
    bad = ["3-Dec-1985 10:00:00", "3-Dec-85 10:00", "Dec 3 10:00 1985"]
    rows = spark.createDataFrame([(text,) for text in good + bad], "repaired string")
    found = {r.repaired: r.d_ts for r in dates.parse_dates(rows, {"repaired": "d"}, zones(spark)).collect()}
    assert all(found[text] for text in good) and not any(found[text] for text in bad)
