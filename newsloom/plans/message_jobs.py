"""Parsing and cleaning steps as jobs over whole input tables, one row per message or field.

Each function takes a session and the folder of landed tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import groups, text
from newsloom.plans import archive_load, messages
from newsloom.plans.inputs import Inputs
from newsloom.sources.mbox import read_mbox_messages
from newsloom.sources.spool import read_spool_articles


def mbox_message_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw mbox records as message rows: source, ordinal and content without the envelope line."""
    return read_mbox_messages(Inputs(spark, root).table("mbox_records"))


def spool_article_rows(spark: SparkSession, root: str) -> DataFrame:
    """Spool files as message rows, permission files skipped."""
    return read_spool_articles(Inputs(spark, root).table("spool_files"))


def _raw_mbox_and_spool(inputs: Inputs) -> DataFrame:
    return read_mbox_messages(inputs.table("mbox_records")).unionByName(read_spool_articles(inputs.table("spool_files")))


def header_field_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per header field of every mbox and spool message, in header order."""
    parsed = messages.with_fields(_raw_mbox_and_spool(Inputs(spark, root)))
    return parsed.select("source_name", "position", F.inline("fields")).select(
        "source_name", "position", "header_pos", "name", "value"
    )


def core_header_values(spark: SparkSession, root: str) -> DataFrame:
    """The raw core header values per mbox and spool message, the last occurrence winning."""
    df = messages.with_core_headers(messages.with_fields(_raw_mbox_and_spool(Inputs(spark, root))))
    names = ["date", "posting_date", "references", "subject", "msg_id", "sender", "newsgroups", "posted"]
    return df.select("source_name", "position", *[F.col(f"raw_{n}").alias(n) for n in names])


def content_meta(spark: SparkSession, root: str) -> DataFrame:
    """Stored charset and content-type labels per mbox and spool message."""
    df = messages.with_content_meta(messages.with_fields(_raw_mbox_and_spool(Inputs(spark, root))))
    return df.select("source_name", "position", "charset", "content_type")


def message_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Decoded plain-text body of every mbox and spool message (NULL without a text/plain part)."""
    df = messages.with_fields(_raw_mbox_and_spool(Inputs(spark, root)))
    body = archive_load.mime.body_text(F.col("content"), F.col("_text"), F.col("_hdr_end"), F.col("fields"))
    return df.select("source_name", "position", body.alias("body"))


def _decoded_mbox_and_feed(inputs: Inputs) -> DataFrame:
    mbox = messages.with_decoded(
        messages.with_content_meta(messages.with_core_headers(messages.with_fields(read_mbox_messages(inputs.table("mbox_records")))))
    )
    cols = ["source_name", "position"]
    picked = [F.col(f"dec_{n}")["text"].alias(n) for n in ("subject", "sender", "references", "msg_id")]
    feed = inputs.feed()
    return mbox.select(*cols, *picked).unionByName(feed.select(*cols, *picked))


def decoded_header_values(spark: SparkSession, root: str) -> DataFrame:
    """RFC 2047-decoded subject, sender, references and id of mbox and feed messages."""
    return _decoded_mbox_and_feed(Inputs(spark, root))


def _all_messages(inputs: Inputs, cols: list[str]) -> DataFrame:
    return inputs.mbox_and_spool().select(*cols).unionByName(inputs.feed().select(*cols))


def cleaned_message_ids(spark: SparkSession, root: str) -> DataFrame:
    """Storable Message-IDs of every message of the three sources, with stable synthetic ids."""
    return _all_messages(Inputs(spark, root), ["source_name", "position", "msg_id", "synthetic"])


def cleaned_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Store-ready subjects of mbox and feed messages (overlong ones cut at a leftover marker)."""
    inputs = Inputs(spark, root)
    cols = ["source_name", "position"]
    mbox = inputs.mbox().select(*cols, text.normalize_subject(F.col("dec_subject")["text"]).alias("subject"))
    feed = inputs.feed().select(*cols, text.normalize_subject(F.col("dec_subject")["text"]).alias("subject"))
    return mbox.unionByName(feed)


def cleaned_senders(spark: SparkSession, root: str) -> DataFrame:
    """Store-ready sender text of every message of the three sources."""
    return _all_messages(Inputs(spark, root), ["source_name", "position", "sender"])


def sanitized_text(spark: SparkSession, root: str) -> DataFrame:
    """Storable subject and body of every mbox and spool message."""
    df = archive_load.with_body(Inputs(spark, root).mbox_and_spool())
    return df.select("source_name", "position", "subject", "body")


def mbox_file_groups(spark: SparkSession, root: str) -> DataFrame:
    """The newsgroup named by each mbox file's name."""
    files = Inputs(spark, root).table("mbox_records").select("file_path").distinct()
    name = groups.file_name(F.col("file_path"))
    return files.select("file_path", name.alias("file_name"), groups.newsgroup_from_file_name(name).alias("newsgroup"))


def spool_primary_groups(spark: SparkSession, root: str) -> DataFrame:
    """The one newsgroup each spool article is filed under (NULL when none qualifies)."""
    df = messages.with_core_headers(messages.with_fields(read_spool_articles(Inputs(spark, root).table("spool_files"))))
    return df.select("source_name", groups.primary_newsgroup(F.col("raw_newsgroups")).alias("newsgroup"))


def repaired_date_strings(spark: SparkSession, root: str) -> DataFrame:
    """Each message's Date string before and after repair (comments and impossible offsets removed)."""
    inputs = Inputs(spark, root)
    cols = ["source_name", "position", F.col("raw_date").alias("raw"), F.col("rep_date").alias("repaired")]
    df = inputs.mbox_and_spool().select(*cols).unionByName(inputs.feed().select(*cols))
    return df.filter(F.col("raw").isNotNull())


def parsed_date_strings(spark: SparkSession, root: str) -> DataFrame:
    """Each repaired Date string parsed to a UTC timestamp (NULL when no layout fits)."""
    inputs = Inputs(spark, root)
    cols = ["source_name", "position", F.col("rep_date").alias("repaired"), F.col("d_date_ts").alias("ts"), "raw_date"]
    df = inputs.mbox_and_spool().select(*cols).unionByName(inputs.feed().select(*cols))
    return df.filter(F.col("raw_date").isNotNull()).drop("raw_date")


def posting_times(spark: SparkSession, root: str) -> DataFrame:
    """The chosen posting time of every message, per source kind's rule."""
    return _all_messages(Inputs(spark, root), ["source_name", "position", "posted_at"])


def routed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every incoming mbox and spool message labelled accepted or rejected with the first failing reason."""
    df = Inputs(spark, root).mbox_and_spool()
    return df.select("source_kind", "source_name", "position", "accepted", "reject_reason")


def reference_edges(spark: SparkSession, root: str) -> DataFrame:
    """Ordered reply edges of every message of the three sources to cleaned referenced ids."""
    df = _all_messages(Inputs(spark, root), ["source_name", "position", "msg_id", "refs"])
    return df.select("source_name", "position", "msg_id", F.posexplode("refs").alias("_pos", "ref_msg_id")).select(
        "source_name", "position", "msg_id", (F.col("_pos") + 1).cast("int").alias("ref_pos"), "ref_msg_id"
    )


# Reference SQL (DuckDB dialect) for the jobs that read raw rows without parsing them, over the input
# tables registered as views under their own names. Tests compare the jobs with them.

# The envelope line is cut on the hex form of the record: 'From ' is 46726F6D20, LF is 0A, and the
# alternation matches any byte pair other than 0A.
READ_MBOX_MESSAGES_SQL = """
SELECT 'mbox' AS source_kind, file_path AS source_name, position,
       from_hex(regexp_replace(hex(record), '^46726F6D20(?:[1-9A-F][0-9A-F]|0[0-9B-F])*(?:0A)?', '')) AS content
FROM mbox_records
"""

READ_SPOOL_ARTICLES_SQL = """
SELECT 'spool' AS source_kind, path AS source_name, 1::BIGINT AS position, content
FROM spool_files WHERE NOT contains(path, '.TARDIRPERMS_')
"""

NEWSGROUP_FROM_FILE_NAME_SQL = """
WITH f AS (SELECT DISTINCT file_path, regexp_extract(file_path, '[^/]*$') AS file_name FROM mbox_records)
SELECT file_path, file_name,
       regexp_replace(regexp_replace(regexp_replace(file_name, '\\.gz$', ''), '\\.mbox$', ''), '\\.[0-9]{8}$', '')
           AS newsgroup
FROM f
"""
