"""Plain-text body extraction from MIME messages.

Single-part plain-text messages with no transfer encoding and UTF-8 or Latin-1 bytes are decoded
natively. Everything else (multipart, base64, quoted-printable, other charsets) goes through one Arrow
UDF over the standard ``email`` package; rows on the native path reach it as NULL.
"""

from __future__ import annotations

import email
import email.policy
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.functions.headers import charset_param, field_count, last_field, payload_bytes

_SURROGATE = re.compile("[\ud800-\udfff]")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_FIELD_LINE = re.compile(rb"^[^ \t][^:\n]*:")
_UTF8_NAMES = ["", "us-ascii", "ascii", "utf-8", "utf8", "x-user-defined", "unknown-8bit"]
_LATIN1_NAMES = ["iso-8859-1", "latin1", "latin-1", "iso8859-1"]

# Ship this module's helpers with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _decode_text(data: bytes, declared: str | None) -> str:
    for cs in (declared, "utf-8", "windows-1252"):
        if not cs:
            continue
        try:
            return data.decode(cs)
        except (ValueError, LookupError):  # bytes that don't fit, an unknown name, or one with a NUL
            continue
    return data.decode("iso-8859-1")


def _clean_header(content: bytes) -> bytes:
    """Rebuild the message with only well-formed header lines, split at the first empty line."""
    shifted = b"\n" + content
    match = _BLANK_LINE.search(shifted)
    if match is None:
        header, payload = content, b""
    else:
        header, payload = shifted[1 : match.start()], shifted[match.end() :]
    kept: list[bytes] = []
    for line in header.split(b"\n"):
        if line[:1] in (b" ", b"\t"):
            if kept:
                kept.append(line)
        elif _FIELD_LINE.match(line):
            kept.append(line)
    return b"\n".join(kept) + b"\n\n" + payload


def extract_body(content: bytes | None) -> str | None:
    """The last text/plain leaf, transfer encoding and charset undone; CRLF to LF; NUL removed.

    A part without Content-Type is text/plain. NULL when no text/plain leaf exists.
    """
    if content is None:
        return None
    message = email.message_from_bytes(_clean_header(content), policy=email.policy.compat32)
    body = None
    for part in message.walk():
        if part.is_multipart() or part.get_content_type() != "text/plain":
            continue
        data = part.get_payload(decode=True)
        if data is None:
            data = b""
        body = _decode_text(data, part.get_content_charset())
    if body is None:
        return None
    if _SURROGATE.search(body):
        # Half a surrogate pair is no text and can't be stored, so only plain ASCII is kept.
        body = "".join(ch for ch in body if ord(ch) < 128)
    return body.replace("\r\n", "\n").replace("\x00", "")


@F.pandas_udf(T.StringType())
def _body_udf(contents: pd.Series) -> pd.Series:
    return pd.Series([extract_body(c) if isinstance(c, (bytes, bytearray)) else None for c in contents])


def body_text(content: Column, text: Column, header_end: Column, fields: Column) -> Column:
    """Decoded plain-text body of a message.

    ``text`` is the byte view of ``content``, ``header_end`` its header-block boundary and ``fields``
    its split header fields.
    """
    ctype = last_field(fields, "content-type")
    cte = F.lower(F.regexp_replace(last_field(fields, "content-transfer-encoding"), r"^\s+|\s+$", ""))
    charset = F.coalesce(charset_param(ctype), F.lit(""))
    payload = payload_bytes(content, text, header_end)
    single = (field_count(fields, "content-type") <= 1) & (field_count(fields, "content-transfer-encoding") <= 1)
    plain_type = ctype.isNull() | F.lower(ctype).rlike(r"^\s*text/plain\s*(;|$)")
    identity = cte.isNull() | cte.isin("7bit", "8bit", "binary")
    simple = single & plain_type & identity
    utf8 = simple & charset.isin(*_UTF8_NAMES) & F.is_valid_utf8(payload.cast("string"))
    latin1 = simple & charset.isin(*_LATIN1_NAMES)
    native = F.when(utf8, F.decode(payload, "UTF-8")).when(latin1, F.decode(payload, "ISO-8859-1"))
    native_clean = F.regexp_replace(F.replace(native, F.lit("\r\n"), F.lit("\n")), "\u0000", "")
    python = _body_udf(F.when(~(utf8 | latin1), content))
    return F.when(utf8 | latin1, native_clean).otherwise(python)
