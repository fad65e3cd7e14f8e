"""Newsgroup names: from mbox file names, from spool Newsgroups headers, and table-safe keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def newsgroup_from_file_name(name: Column) -> Column:
    """Drop a trailing '.gz', then '.mbox', then a trailing '.' plus exactly eight digits."""
    no_gz = F.regexp_replace(name, r"\.gz$", "")
    no_mbox = F.regexp_replace(no_gz, r"\.mbox$", "")
    return F.regexp_replace(no_mbox, r"\.\d{8}$", "")


def file_date(name: Column) -> Column:
    """The eight-digit date before '.mbox.gz' as a date; NULL when absent or not a real date."""
    digits = F.regexp_extract(name, r"\.(\d{8})\.mbox\.gz$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def primary_newsgroup(newsgroups: Column) -> Column:
    """File a cross-posted article under one group.

    Split on commas, then on whitespace; the first non-empty token without '@' or '...' wins.
    """
    pieces = F.split(newsgroups, ",")
    tokens = F.flatten(F.transform(pieces, lambda p: F.split(F.regexp_replace(p, r"^\s+|\s+$", ""), r"\s+")))
    usable = F.filter(tokens, lambda t: (t != "") & ~t.contains("@") & ~t.contains("..."))
    return F.try_element_at(usable, F.lit(1))


def group_key(newsgroup: Column) -> Column:
    """Table-safe key: '.', '-', '+' become '_'; non-ASCII and 'c'+backspace removed; last 45
    characters; trailing spaces trimmed; lower case."""
    key = F.translate(newsgroup, ".-+", "___")
    key = F.regexp_replace(key, r"[^\x00-\x7F]", "")
    key = F.regexp_replace(key, "c\x08", "")
    key = F.when(F.length(key) > 45, F.substring(key, -45, 45)).otherwise(key)
    return F.lower(F.regexp_replace(key, r" +$", ""))


def hierarchy(newsgroup: Column) -> Column:
    """The newsgroup up to its first '.'."""
    return F.substring_index(newsgroup, ".", 1)
