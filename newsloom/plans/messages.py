"""The message model shared by every load: raw rows to parsed, decoded, cleaned and routed messages.

Each step adds columns to a frame keyed by ``(source_kind, source_name, position)``. All steps are
narrow (no shuffle); the only joins are broadcast lookups of the zone table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions import dates, encoded_words, groups, headers, ids, references, text
from newsloom.sources.mbox import read_mbox_messages
from newsloom.sources.overview import read_overview_records
from newsloom.sources.spool import read_spool_articles

KEY = ["source_kind", "source_name", "position"]
SPOOL_DATE_HEADERS = ["date", "posting_date", "article_creation_date", "posted", "received"]
MBOX_DATE_HEADERS = ["date", "posting_date"]
DATE_HEADER_NAMES = {
    "date": "Date",
    "posting_date": "NNTP-Posting-Date",
    "article_creation_date": "X-Article-Creation-Date",
    "posted": "Posted",
    "received": "Received",
}


def is_spool() -> Column:
    return F.col("source_kind") == "spool"


def with_fields(raw: DataFrame) -> DataFrame:
    """Add ``fields``: the ordered, unfolded header fields of each message.

    The byte view and the header-block boundary are materialised as columns first so that later
    expressions reference them instead of recomputing them.
    """
    df = raw.withColumn("_text", headers.latin1_text(F.col("content")))
    df = df.withColumn("_hdr_end", headers.header_block_end(F.col("_text")))
    df = df.withColumn("_block", headers.header_block(F.col("_text"), F.col("_hdr_end")))
    return df.withColumn("fields", headers.split_header_fields(F.col("_block"))).drop("_block")


def with_core_headers(df: DataFrame) -> DataFrame:
    """Add the raw values of the core headers, the last occurrence of each winning.

    Spool articles fall back to the last ``Title`` for the subject and ``Article-I.D.`` for the id.
    """
    fields = F.col("fields")
    cols = {name: headers.last_field(fields, header) for name, header in headers.CORE_HEADERS.items()}
    cols["subject"] = F.when(
        is_spool(), F.coalesce(cols["subject"], headers.last_field(fields, "title"))
    ).otherwise(cols["subject"])
    cols["msg_id"] = F.when(
        is_spool(), F.coalesce(cols["msg_id"], headers.last_field(fields, "article-i.d."))
    ).otherwise(cols["msg_id"])
    return df.withColumns({f"raw_{k}": v for k, v in cols.items()})


def with_content_meta(df: DataFrame) -> DataFrame:
    """Add the stored ``charset`` and ``content_type`` labels from the MIME headers."""
    return df.withColumns(
        {
            "charset": headers.charset_label(F.col("fields")),
            "content_type": headers.content_type_label(F.col("fields")),
        }
    )


def with_decoded(df: DataFrame, bytes_view: bool = True) -> DataFrame:
    """Decode RFC 2047 words in subject, sender, references and id (``dec_*`` structs of text, valid)."""
    charset = F.col("charset")
    return df.withColumns(
        {
            f"dec_{name}": encoded_words.decoded(F.col(f"raw_{name}"), charset, bytes_view)
            for name in ("subject", "sender", "references", "msg_id")
        }
    )


def with_clean_values(df: DataFrame) -> DataFrame:
    """Add ``msg_id``/``synthetic``, store-ready ``subject`` and ``sender``, and ``references`` text."""
    msg_id, synthetic = ids.message_id(F.col("dec_msg_id")["text"], F.col("id_source"))
    subject = text.sanitize(text.normalize_subject(F.col("dec_subject")["text"]))
    sender = text.normalize_sender(F.col("dec_sender")["text"], F.col("dec_sender")["valid"], F.col("raw_sender"))
    return df.withColumns(
        {
            "msg_id": msg_id,
            "synthetic": synthetic,
            "subject": subject,
            "sender": sender,
            "references": F.col("dec_references")["text"],
        }
    )


def with_newsgroup(df: DataFrame) -> DataFrame:
    """mbox: from the file name; spool: the primary group of the Newsgroups header."""
    from_file = groups.newsgroup_from_file_name(groups.file_name(F.col("source_name")))
    return df.withColumn(
        "newsgroup", F.when(is_spool(), groups.primary_newsgroup(F.col("raw_newsgroups"))).otherwise(from_file)
    )


def with_posting_time(df: DataFrame, zones: DataFrame, spool: bool = True) -> DataFrame:
    """Add ``posted_at`` and ``date_from`` (the header that supplied it).

    mbox: Date, then NNTP-Posting-Date, the first that parses. spool: Date, NNTP-Posting-Date,
    X-Article-Creation-Date, Posted, Received; the first that parses and is not local midnight, else
    the first that parses. ``spool=False`` says the frame holds no spool articles, so only the two
    mbox candidates are parsed.
    """
    candidates = SPOOL_DATE_HEADERS if spool else MBOX_DATE_HEADERS
    repaired = {f"rep_{h}": dates.repair_date(F.col(f"raw_{h}")) for h in candidates}
    df = df.withColumns(repaired)
    df = dates.parse_dates(df, {f"rep_{h}": f"d_{h}" for h in candidates}, zones)
    mbox_ts, mbox_idx = dates.first_parsed([f"d_{h}" for h in MBOX_DATE_HEADERS])
    names = F.array(*[F.lit(DATE_HEADER_NAMES[h]) for h in candidates])
    if spool:
        spool_ts, spool_idx = dates.first_parsed([f"d_{h}" for h in SPOOL_DATE_HEADERS], skip_midnight=True)
        posted, idx = F.when(is_spool(), spool_ts).otherwise(mbox_ts), F.when(is_spool(), spool_idx).otherwise(mbox_idx)
    else:
        posted, idx = mbox_ts, mbox_idx
    return df.withColumns(
        {
            "posted_at": posted,
            "date_index": idx,
            "date_from": F.when(idx.isNotNull(), F.element_at(names, idx + 1)),
        }
    )


def with_rejects(df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (first failing test) and ``accepted``."""
    reason = (
        F.when(F.size("fields") == 0, F.lit("unparseable"))
        .when(is_spool() & F.col("newsgroup").isNull(), F.lit("no_newsgroup"))
        .when(F.col("posted_at").isNull(), F.lit("no_date"))
    )
    return df.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())


def with_refs(df: DataFrame) -> DataFrame:
    """Add ``refs``: the cleaned reply-edge targets in header order, and ``has_refs``."""
    return df.withColumn("refs", references.reference_ids(F.col("references"))).withColumn(
        "has_refs", F.size("refs") > 0
    )


def header_messages(raw: DataFrame, zones: DataFrame, spool: bool = True) -> DataFrame:
    """The full message model for mbox and spool raw rows (any mix of both kinds; ``spool=False``
    when there are no spool articles, which skips their extra date candidates)."""
    df = with_fields(raw).withColumn("id_source", F.col("content"))
    df = with_core_headers(df)
    df = with_content_meta(df)
    df = with_decoded(df, bytes_view=True)
    df = with_clean_values(df)
    df = with_newsgroup(df)
    df = with_posting_time(df, zones, spool)
    df = with_rejects(df)
    return with_refs(df)


def mbox_messages(mbox_records: DataFrame, zones: DataFrame) -> DataFrame:
    return header_messages(read_mbox_messages(mbox_records), zones, spool=False)


def spool_messages(spool_files: DataFrame, zones: DataFrame) -> DataFrame:
    return header_messages(read_spool_articles(spool_files), zones)


def mbox_and_spool_messages(mbox_records: DataFrame, spool_files: DataFrame, zones: DataFrame) -> DataFrame:
    raw = read_mbox_messages(mbox_records).unionByName(read_spool_articles(spool_files))
    return header_messages(raw, zones)


def overview_source_bytes() -> Column:
    """The raw overview record (tab-joined fields in overview order) that stands for a feed message's
    bytes when a synthetic id is needed. An empty field reads as a NUL, a missing one as nothing, so two
    records that differ only in that stay two."""
    parts = [F.col(c).cast("string") for c in ["position", "subject", "sender", "date", "msg_id", "references", "bytes", "lines", "xref"]]
    return F.encode(F.concat_ws("\t", *[F.when(p == "", "\0").otherwise(F.coalesce(p, F.lit(""))) for p in parts]), "UTF-8")


def feed_messages(overview_rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Overview records as messages: values decoded and cleaned as for mbox, charset 'utf-8', no
    MIME content type, posting time from the overview date."""
    df = read_overview_records(overview_rows)
    df = df.select(
        "source_kind",
        "source_name",
        "position",
        "newsgroup",
        F.col("subject").alias("raw_subject"),
        F.col("sender").alias("raw_sender"),
        F.col("date").alias("raw_date"),
        F.col("msg_id").alias("raw_msg_id"),
        F.col("references").alias("raw_references"),
        "bytes",
        "lines",
        "xref",
        overview_source_bytes().alias("id_source"),
        F.lit("utf-8").alias("charset"),
        F.lit(None).cast("string").alias("content_type"),
    )
    df = with_decoded(df, bytes_view=False)
    df = with_clean_values(df)
    df = df.withColumn("rep_date", dates.repair_date(F.col("raw_date")))
    df = dates.parse_dates(df, {"rep_date": "d_date"}, zones)
    df = df.withColumns(
        {
            "posted_at": F.col("d_date_ts"),
            "date_from": F.when(F.col("d_date_ts").isNotNull(), F.lit("date")),
            "reject_reason": F.when(F.col("d_date_ts").isNull(), F.lit("no_date")),
        }
    )
    df = df.withColumn("accepted", F.col("reject_reason").isNull())
    return with_refs(df)
