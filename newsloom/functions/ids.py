"""Message-ID cleaning and stable synthetic ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Storable id characters: code points 33..125 except the apostrophe (39).
_NOT_ID_CHAR = r"[^\x21-\x26\x28-\x7D]"


def clean_id(value: Column) -> Column:
    """Remove apostrophes, spaces and every character outside code points 33..125; keep case and brackets."""
    return F.regexp_replace(value, _NOT_ID_CHAR, "")


def synthetic_id(content: Column) -> Column:
    """First 16 lower-case hex digits of the SHA-256 of the raw message bytes; stable across runs."""
    return F.substring(F.sha2(content, 256), 1, 16)


def message_id(decoded: Column, content: Column) -> tuple[Column, Column]:
    """(msg_id, synthetic): the cleaned id, or the synthetic id when missing or empty after cleaning."""
    cleaned = clean_id(decoded)
    missing = cleaned.isNull() | (cleaned == "")
    return F.when(missing, synthetic_id(content)).otherwise(cleaned), missing
