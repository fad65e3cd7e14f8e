"""The shared tail of every load: first copy wins, new ids only, dictionaries, ids, refs and bodies.

Input is the message model of ``plans.messages``. Output is one batch of the five archive tables
plus the rejects. Raw messages are parsed once: what a load needs of them is written, and every later step
reads that copy. Bodies are decoded only for messages that survive deduplication.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions import headers as header_fields
from newsloom.functions import mime, text
from newsloom.operators import dedupe, dictionaries
from newsloom.plans import messages as msgs
from newsloom.session import materialize

HEADER_COLUMNS = [
    "newsgroup",
    "id",
    "msg_id",
    "posted_at",
    "subject_id",
    "sender_id",
    "has_refs",
    "charset",
    "content_type",
    "processed_at",
]


@dataclass
class Batch:
    """One load batch: the five archive tables, the rejected messages, and the highest ids it gave out.

    ``stored`` has the stored messages with their ids, ``parsed`` every message that came in.
    """

    headers: DataFrame
    refs: DataFrame
    bodies: DataFrame
    subjects: DataFrame
    senders: DataFrame
    rejects: DataFrame
    stored: DataFrame
    marks: DataFrame
    parsed: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "headers": self.headers,
            "refs": self.refs,
            "bodies": self.bodies,
            "subjects": self.subjects,
            "senders": self.senders,
            "rejects": self.rejects,
            "marks": self.marks,
        }


def stored_messages(messages: DataFrame, stored_headers: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """Accepted messages that are new to their newsgroup, one per id (the first in arrival order).

    Only the columns the archive tables need are carried through the deduplicating shuffle. Copies are collapsed first, with map-side partial
    aggregation, so an id repeated millions of times never reaches one task whole; the stored ids
    are then removed from the unique survivors (an id is stored or not as a whole, so the order of
    the two steps does not change the result).
    """
    order = order_cols or ["source_name", "position"]
    accepted = messages.filter(F.col("accepted"))
    wanted = [c for c in KEPT_COLUMNS + order + CARRIED_COLUMNS if c != "copies"]
    accepted = accepted.select(*dict.fromkeys(c for c in wanted if c in accepted.columns))
    return dedupe.new_messages(dedupe.first_copies(accepted, order), stored_headers)


def with_body(messages: DataFrame) -> DataFrame:
    """Decode the plain-text body (mbox and spool messages) and make it storable.

    The header split is recomputed from ``content`` when the frame no longer carries it.
    """
    parsed = messages if "_text" in messages.columns else msgs.with_fields(messages)
    body = mime.body_text(F.col("content"), F.col("_text"), F.col("_hdr_end"), F.col("fields"))
    out = parsed.withColumn("body", text.sanitize(body))
    return out if "_text" in messages.columns else out.drop("_text", "_hdr_end", "fields")


def parse_once(messages: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """The columns of parsed ``messages`` that a load needs, to be written before they are used.

    ``_row`` numbers the rows. Of the header fields only those that tell how to decode the body are left.
    """
    order = order_cols or ["source_name", "position"]
    wanted = dict.fromkeys([*KEPT_COLUMNS, *order, *CARRIED_COLUMNS, *CONTENT_COLUMNS, "accepted", "reject_reason"])
    slim = messages.select(*[c for c in wanted if c in messages.columns], F.monotonically_increasing_id().alias("_row"))
    if "fields" not in slim.columns:
        return slim
    return slim.withColumn("fields", F.filter("fields", lambda f: F.lower(f["name"]).isin(*BODY_FIELDS)))


def with_content_body(kept: DataFrame, parsed: DataFrame) -> DataFrame:
    """``kept`` rows of ``parsed`` with their decoded ``body``; content is looked up by row, not shuffled before."""
    found = kept.join(parsed.select("_row", *CONTENT_COLUMNS), "_row")
    decoded = with_body(found.withColumn("_text", header_fields.latin1_text(F.col("content"))))
    return decoded.drop("_text", *CONTENT_COLUMNS)


KEPT_COLUMNS = [
    "newsgroup",
    "msg_id",
    "source_kind",
    "source_name",
    "position",
    "copies",
    "subject",
    "sender",
    "posted_at",
    "has_refs",
    "refs",
    "charset",
    "content_type",
]
MARKS = ["id", "subject_id", "sender_id"]
REJECT_COLUMNS = ["source_kind", "source_name", "position", "newsgroup", "msg_id", "reject_reason"]
REJECT_SCHEMA = (
    "source_kind string, source_name string, position long, newsgroup string, msg_id string, reject_reason string"
)
# Columns kept through deduplication besides the stored ones: an already fetched body, the overview id that
# fetched body lines are keyed by, whether the id was made up, and the number of the parsed row.
CARRIED_COLUMNS = ["body", "raw_msg_id", "synthetic", "_row"]
# What decoding a body takes, and the header fields that matter for it.
CONTENT_COLUMNS = ["content", "_hdr_end", "fields"]
BODY_FIELDS = ["content-type", "content-transfer-encoding"]


def build_batch(
    messages: DataFrame,
    stored_headers: DataFrame,
    processed_at: dt.datetime,
    order_cols: list[str] | None = None,
    deduplicated: bool = False,
    known: dict[str, DataFrame] | None = None,
    bases: DataFrame | None = None,
) -> Batch:
    """Form the archive rows of one load.

    Messages that already carry a ``body`` keep it; otherwise bodies are decoded from each stored message's
    content, after deduplication. The numbered messages are written once and every table, the two
    dictionaries included, derives from that copy. ``deduplicated`` says the messages are already the
    accepted, new first copies (as ``stored_messages`` gives them). ``known`` has the ``subjects`` and
    ``senders`` that earlier batches stored, whose texts keep their ids. ``bases`` has the highest ``id``,
    ``subject_id`` and ``sender_id`` of each newsgroup, by default those of ``stored_headers``.
    """
    order = order_cols or ["source_name", "position"]
    bases = highest_ids(stored_headers, from_batch=False) if bases is None else bases
    parsed = messages if deduplicated else materialize(parse_once(messages, order))
    kept = parsed
    if not deduplicated:
        kept = stored_messages(parsed, dedupe.stored_in_groups_of(stored_headers, parsed), order)
    kept = materialize(kept)
    # Only keys are sorted for numbering. Bodies are decoded once, in the pass that writes the rows that
    # every table below reads.
    key = ["newsgroup", "msg_id"]
    # Two messages can share a place in a feed; their ids tell them apart, the same on every run.
    numbered = dictionaries.assign_ids(kept.select(*dict.fromkeys(key + order)), bases, [*order, "msg_id"]).select(*key, "id")
    kept = kept.join(numbered.hint("shuffle_hash"), key)
    if "body" not in kept.columns:
        kept = with_content_body(kept, parsed)
    extra = [c for c in [*order, "synthetic"] if c in kept.columns and c not in KEPT_COLUMNS]
    with_ids = materialize(kept.select(*KEPT_COLUMNS, *extra, "id", "body"))

    def dictionary(value: str) -> tuple[DataFrame, DataFrame]:
        """New rows for the column ``value``, and all rows that its texts can have."""
        columns = ["newsgroup", f"{value}_id", value]
        stored = known[f"{value}s"].select(*columns) if known else None
        texts = stored.select("newsgroup", value) if known else None
        new = dictionaries.build_dictionary(with_ids, value, bases, f"{value}_id", f"{value}_id", order, texts)
        return new, new.unionByName(stored) if known else new

    (subjects, all_subjects), (senders, all_senders) = dictionary("subject"), dictionary("sender")
    joined = with_ids.join(all_subjects, on=["newsgroup", "subject"], how="left").join(
        all_senders, on=["newsgroup", "sender"], how="left"
    )
    headers = joined.select(
        "newsgroup",
        F.col("id").cast("long"),
        "msg_id",
        "posted_at",
        F.col("subject_id").cast("long"),
        F.col("sender_id").cast("long"),
        "has_refs",
        "charset",
        "content_type",
        F.lit(processed_at).cast("timestamp").alias("processed_at"),
    )
    refs = with_ids.select(
        "newsgroup", "id", F.posexplode("refs").alias("_pos", "ref_msg_id")
    ).select("newsgroup", "id", (F.col("_pos") + 1).cast("int").alias("ref_pos"), "ref_msg_id")
    body_rows = with_ids.select("newsgroup", "id", "body")
    if "accepted" in parsed.columns:
        rejects = parsed.filter(~F.col("accepted")).select(*REJECT_COLUMNS)
    else:
        rejects = messages.sparkSession.createDataFrame([], REJECT_SCHEMA)
    used = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [with_ids.select("newsgroup", "id"), subjects.drop("subject"), senders.drop("sender")],
    )
    marks = highest_ids(used, from_batch=True).unionByName(bases.filter(~F.col("from_batch")))
    return Batch(headers, refs, body_rows, subjects, senders, rejects, with_ids, marks, parsed)


def highest_ids(rows: DataFrame, from_batch: bool) -> DataFrame:
    """The highest ``id``, ``subject_id`` and ``sender_id`` of each newsgroup, and whether a batch gave them out.

    Each batch records its own, so that one that is written again can number anew, and passes on those that
    were in use before the first batch.
    """
    highest = rows.groupBy("newsgroup").agg(*[F.max(c).cast("long").alias(c) for c in MARKS])
    return highest.withColumn("from_batch", F.lit(from_batch))
