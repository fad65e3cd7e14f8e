"""Header-block parsing as column expressions: split, unfold, pick fields, MIME labels.

Content bytes are viewed as ISO-8859-1 text, so every byte maps to exactly one character and the
original bytes can be recovered. All of this runs inside whole-stage codegen; no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header names picked per message: output column -> header name (compared ignoring case).
CORE_HEADERS = {
    "date": "date",
    "posting_date": "nntp-posting-date",
    "references": "references",
    "subject": "subject",
    "msg_id": "message-id",
    "sender": "from",
    "newsgroups": "newsgroups",
    "posted": "posted",
    "article_creation_date": "x-article-creation-date",
    "received": "received",
}


def latin1_text(content: Column) -> Column:
    """Lossless one-character-per-byte view of binary content."""
    return F.decode(content, "ISO-8859-1")


def header_block_end(text: Column) -> Column:
    """1-based position of the LF that precedes the first empty line in ``concat('\\n', text)``; 0 if none."""
    return F.regexp_instr(F.concat(F.lit("\n"), text), F.lit("\n\r?\n"))


def header_block(text: Column, end: Column) -> Column:
    """The content before the first empty line (an empty line may carry a CR); all of it if none.

    ``end`` is ``header_block_end(text)``.
    """
    return F.when(end == 0, text).otherwise(F.substring(text, F.lit(1), end - 2))


def payload_offset(text: Column, end: Column) -> Column:
    """1-based start of the payload within ``text``; NULL when the message has no empty line."""
    blank_len = F.when(F.substring(text, end, F.lit(1)) == "\r", 3).otherwise(2)
    return F.when(end == 0, F.lit(None).cast("int")).otherwise(end + blank_len - 1)


def payload_bytes(content: Column, text: Column, end: Column) -> Column:
    """Payload bytes after the header block; empty when the message is all header."""
    offset = payload_offset(text, end)
    return F.when(offset.isNull(), F.lit(bytearray()).cast("binary")).otherwise(
        F.substring(content, offset, F.length(content))
    )


def split_header_fields(block: Column) -> Column:
    """Ordered ``array<struct<header_pos int, name string, value string>>`` of a header block.

    Continuation lines (leading space or tab) are joined to the previous field with the line break
    removed and the indent kept. Other lines split at the first colon: name trimmed, value without
    leading blanks and trailing CR. Lines without a colon are ignored.
    """
    # Lines that are neither a field nor a continuation go first, so nothing is joined to them.
    known = F.regexp_replace(block, r"(?dm)^[^ \t:\n][^:\n]*(?:\n|\z)", "")
    unfolded = F.regexp_replace(known, r"\r?\n([ \t])", "$1")
    lines = F.split(unfolded, "\n")
    fields = F.filter(lines, lambda line: (F.instr(line, ":") > 0) & ~line.rlike(r"^[ \t]"))

    def to_field(line: Column, index: Column) -> Column:
        colon = F.instr(line, ":")
        name = F.regexp_replace(F.substring_index(line, ":", 1), r"^[ \t]+|[ \t]+$", "")
        value = F.substring(line, colon + 1, F.length(line))
        value = F.regexp_replace(F.regexp_replace(value, r"^[ \t]+", ""), r"\r\z", "")
        return F.struct(
            (index + 1).cast("int").alias("header_pos"), name.alias("name"), value.alias("value")
        )

    return F.transform(fields, to_field)


def last_field(fields: Column, name: str) -> Column:
    """Value of the last field called ``name`` (ignoring case), NULL if absent."""
    matching = F.filter(fields, lambda f: F.lower(f["name"]) == F.lit(name.lower()))
    return F.try_element_at(matching, F.lit(-1))["value"]


def field_count(fields: Column, name: str) -> Column:
    return F.size(F.filter(fields, lambda f: F.lower(f["name"]) == F.lit(name.lower())))


def last_of_fields(fields: Column, names: list[str]) -> Column:
    """Value of whichever of ``names`` occurs last in the header."""
    lowered = [F.lit(n.lower()) for n in names]
    matching = F.filter(fields, lambda f: F.lower(f["name"]).isin(*lowered))
    return F.try_element_at(matching, F.lit(-1))["value"]


def blank_trim(c: Column) -> Column:
    """Trim spaces and tabs (Spark's ``trim`` leaves tabs)."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def content_type_label(fields: Column) -> Column:
    """Whole value of the last Content-Type or Content-Transfer-Encoding field, trimmed."""
    return blank_trim(last_of_fields(fields, ["content-type", "content-transfer-encoding"]))


def charset_param(content_type: Column) -> Column:
    """Lower-cased ``charset`` parameter of a Content-Type value, quotes removed; '' if absent."""
    return F.lower(F.regexp_extract(content_type, r"(?i);\s*charset\s*=\s*[\"']?([^\"';\s]*)", 1))


def charset_label(fields: Column) -> Column:
    """The stored charset label: the last Content-Type's charset, or 'ANSI' if none or x-user-defined."""
    param = charset_param(last_field(fields, "content-type"))
    return F.when(param.isNull() | (param == "") | (param == "x-user-defined"), F.lit("ANSI")).otherwise(param)
