"""Store-ready text: subjects, senders, NUL and invalid-text sanitising, addresses and topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBJECT_CUT_LENGTH = 250


def remove_nul(c: Column) -> Column:
    return F.regexp_replace(c, "\u0000", "")


def ascii_only(c: Column) -> Column:
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def sanitize(c: Column) -> Column:
    """Remove NUL; a value that is still not valid UTF-8 loses every character above code point 127."""
    no_nul = remove_nul(c)
    return F.when(F.is_valid_utf8(no_nul), no_nul).otherwise(ascii_only(no_nul))


def normalize_subject(decoded: Column) -> Column:
    """An overlong decoded subject (over 250 characters) is cut before its first '=?'; NUL removed.

    It is never cut to 250 characters, and 'Re:' prefixes, case and spacing are kept.
    """
    cut = F.when(F.length(decoded) > SUBJECT_CUT_LENGTH, F.substring_index(decoded, "=?", 1)).otherwise(decoded)
    return remove_nul(cut)


def normalize_sender(decoded: Column, decoded_valid: Column, raw: Column) -> Column:
    """The first non-empty storable candidate for the sender text.

    Candidates: the decoded From value (NUL removed, otherwise untouched) when it decoded to valid
    text; that value with non-ASCII removed; the raw header bytes with non-ASCII bytes removed; the
    text inside the first ``<...>``. NULL when From is missing or every candidate is empty.
    """
    whole = F.when(decoded_valid, remove_nul(decoded))
    ascii_decoded = remove_nul(ascii_only(decoded))
    ascii_raw = remove_nul(ascii_only(raw))
    bracketed = remove_nul(F.regexp_extract(raw, r"<([^>]*)>", 1))
    candidates = [whole, ascii_decoded, ascii_raw, bracketed]
    return F.coalesce(*[F.when(c != "", c) for c in candidates])


def sender_address(sender: Column) -> Column:
    """A sender's identity: text inside the last ``<...>``, else the first blank-free token with '@';
    lower-cased; NULL when neither exists or the brackets are empty."""
    bracketed = F.regexp_extract(sender, r"^.*<([^<>]*)>", 1)
    token = F.regexp_extract(sender, r"(?:^|\s)([^\s]*@[^\s]*)", 1)
    chosen = F.when(sender.rlike(r"<[^<>]*>"), bracketed).otherwise(token)
    return F.lower(F.when(chosen != "", chosen))


def subject_topic(subject: Column) -> Column:
    """Subject without any run of leading 'Re:' prefixes (any case, optional spaces), trimmed, lower-cased."""
    stripped = F.regexp_replace(subject, r"(?i)^(?:\s*re\s*:)+", "")
    topic = F.lower(F.regexp_replace(stripped, r"^\s+|\s+$", ""))
    return F.when(topic != "", topic)
