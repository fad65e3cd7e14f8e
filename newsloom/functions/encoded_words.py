"""RFC 2047 encoded-word decoding of header values.

Only values that contain ``=?`` or 8-bit characters need Python: every other value passes through
natively and reaches the Arrow UDF as NULL, so its bytes never leave the JVM.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An encoded word: charset, encoding and encoded text, all printable ASCII without '?' (RFC 2047).
_WORD = re.compile(r"=\?([\x21-\x3E\x40-\x7E]+)\?([QqBb])\?([\x21-\x3E\x40-\x7E]*)\?=")
_QP_ESCAPE = re.compile(rb"=([0-9A-Fa-f]{2})")
# Word charsets that name no real character set.
_NO_CHARSET = {"unknown-8bit", "x-user-defined", "ansi", ""}

DECODED_TYPE = T.StructType([T.StructField("text", T.StringType()), T.StructField("valid", T.BooleanType())])

# Ship this module's helpers with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _known(charset: str | None) -> str | None:
    if not charset:
        return None
    name = charset.split("*", 1)[0].strip().lower()
    if name in _NO_CHARSET:
        return None
    try:
        codecs.lookup(name)
    except (ValueError, LookupError):
        return None
    return name


def _decode_bytes(data: bytes, charsets: list[str | None]) -> str:
    for cs in charsets:
        if cs is None:
            continue
        try:
            return data.decode(cs)
        except (ValueError, LookupError):
            continue
    return data.decode("iso-8859-1")


def _word_bytes(encoding: str, text: str) -> bytes | None:
    raw = text.encode("ascii", "surrogateescape")
    if encoding in "Bb":
        padded = raw + b"=" * (-len(raw) % 4)
        try:
            return base64.b64decode(padded, validate=True)
        except (binascii.Error, ValueError):
            return None
    return _QP_ESCAPE.sub(lambda m: bytes([int(m.group(1), 16)]), raw.replace(b"_", b" "))


def _plain(segment: str, bytes_view: bool) -> tuple[str, bool]:
    """Text outside encoded words: 8-bit bytes read as UTF-8 when valid, else windows-1252."""
    if not bytes_view or segment.isascii():
        return segment, True
    try:
        data = segment.encode("iso-8859-1")
    except UnicodeEncodeError:
        return segment, True
    for cs in ("utf-8", "windows-1252"):
        try:
            return data.decode(cs), True
        except UnicodeDecodeError:
            continue
    # Not decodable: keep only what is certainly text.
    return "".join(ch for ch in segment if ord(ch) < 128), False


def decode_value(value: str | None, message_charset: str | None, bytes_view: bool = True) -> tuple[str | None, bool]:
    """Decode one header value once by RFC 2047.

    Well-formed Q and B words become text ('_' is a space in Q words); whitespace between adjacent
    words is dropped; surrounding plain text is kept; malformed words pass unchanged. A word's charset
    is tried first (unless it names none), then the message charset, UTF-8, windows-1252 and
    ISO-8859-1. ``bytes_view`` says the value is a one-character-per-byte view of raw header bytes.
    Returns ``(text, valid)``; an undecodable value comes back ASCII-only with ``valid`` false.
    """
    if value is None:
        return None, True
    message_cs = _known(message_charset)
    out: list[str] = []
    valid = True
    pos = 0
    previous_was_word = False
    for match in _WORD.finditer(value):
        data = _word_bytes(match.group(2), match.group(3))
        if data is None:
            continue
        gap = value[pos : match.start()]
        if not (previous_was_word and gap.strip(" \t\r\n") == ""):
            text, ok = _plain(gap, bytes_view)
            out.append(text)
            valid &= ok
        out.append(_decode_bytes(data, [_known(match.group(1)), message_cs, "utf-8", "windows-1252"]))
        pos = match.end()
        previous_was_word = True
    text, ok = _plain(value[pos:], bytes_view)
    out.append(text)
    valid &= ok
    decoded_text = "".join(out)
    if any("\ud800" <= ch <= "\udfff" for ch in decoded_text):
        # Half a surrogate pair is no text and can't be stored.
        return "".join(ch for ch in decoded_text if ord(ch) < 128), False
    return decoded_text, valid


def needs_decoding(value: Column, bytes_view: bool = True) -> Column:
    """True when a value holds an encoded-word marker or (for raw header views) an 8-bit character."""
    marker = F.instr(value, "=?") > 0
    if not bytes_view:
        return marker
    return marker | value.rlike(r"[^\x00-\x7F]")


@F.pandas_udf(DECODED_TYPE)
def _decode_udf(values: pd.Series, charsets: pd.Series, views: pd.Series) -> pd.DataFrame:
    texts = []
    flags = []
    for value, charset, view in zip(values, charsets, views):
        if value is None or (isinstance(value, float) and pd.isna(value)):
            texts.append(None)
            flags.append(None)
            continue
        text, ok = decode_value(value, charset if isinstance(charset, str) else None, bool(view))
        texts.append(text)
        flags.append(ok)
    return pd.DataFrame({"text": texts, "valid": flags})


def decoded(value: Column, message_charset: Column, bytes_view: bool = True) -> Column:
    """``struct<text, valid>`` of the decoded value; native pass-through unless decoding is needed."""
    route = needs_decoding(value, bytes_view)
    python = _decode_udf(F.when(route, value), F.when(route, message_charset), F.lit(bytes_view))
    native = F.struct(value.alias("text"), F.lit(True).alias("valid"))
    return F.when(value.isNull(), F.struct(F.lit(None).cast("string").alias("text"), F.lit(True).alias("valid"))).when(
        route, python
    ).otherwise(native)
