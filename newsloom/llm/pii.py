"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.sources.tables import read_table

#: Kinds whose spans count whatever their score, in the order in which spans at one place are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that need a checksum or a telling word nearby.
SCORED_KINDS = ("iban", "national_id", "access_key")

_MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_ACCESS_KEY = re.compile(r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b")

#: Characters of an account number by country, for all countries of the IBAN registry.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27,
    "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28,
    "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23,
    "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21,
    "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22,
    "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25,
    "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}
#: Words that make a kind more likely where they stand shortly before a span.
TELLING_WORDS = {
    "email": ("mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "host", "address", "server"),
    "card": ("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "ruf"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social security", "national id", "tax id"),
    "access_key": ("key", "secret", "token", "credential"),
}
#: How likely a pattern alone makes each kind, and what a passed checksum and a telling word add.
PATTERN_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.4, "phone": 0.7, "iban": 0.3, "national_id": 0.3, "access_key": 0.8}
CHECKSUM_SCORE, WORD_SCORE, LEAST_SCORE = 0.4, 0.3, 0.5
WORD_REACH = 40


class Span(NamedTuple):
    """A place in a text in code points, the end excluded."""

    start: int
    end: int
    kind: str
    score: float


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others by the Luhn rule."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an account number without spaces leaves 1 modulo 97, letters read as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Walks from one @ to the next, so long runs of name characters are read only once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _MAIL_NAME:
            start -= 1
        host = _MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Takes each chain of dotted numbers four at a time."""
    for chain in _DOTTED.finditer(text):
        parts = chain[0].split(".")
        start = chain.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = start + len(".".join(four))
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in four):
                yield start, end
            start = end + 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Cuts a match to the length that its country has before the checksum is tried.

    A match may run on into the next number, so the search resumes at the end of an accepted number and
    just after the start of a rejected one.
    """
    match = _IBAN.search(text)
    while match:
        length, taken, resume = IBAN_LENGTHS.get(match[0][:2], 0), 0, match.start() + 1
        for end, char in enumerate(match[0], match.start() + 1):
            taken += char != " "
            if taken == length:
                if passes_mod_97(text[match.start() : end].replace(" ", "")):
                    yield match.start(), end
                    resume = end
                break
        match = _IBAN.search(text, resume)


def _proposed(text: str) -> Iterator[tuple[int, int, str, bool]]:
    """Start, end, kind and whether a checksum confirmed it; spans whose checks fail are left out."""
    for start, end in _emails(text):
        yield start, end, "email", False
    for start, end in _addresses(text):
        yield start, end, "ip", False
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield match.start(), match.end(), "card", True
    for match in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            yield match.start(), match.end(), "phone", False
    for start, end in _accounts(text):
        yield start, end, "iban", True
    for kind, pattern in (("national_id", _NATIONAL_ID), ("access_key", _ACCESS_KEY)):
        for match in pattern.finditer(text):
            yield match.start(), match.end(), kind, False


def find_spans(text: str) -> list[Span]:
    """All personal data in ``text`` by start, then kind. Spans of different kinds may overlap."""
    found = []
    for start, end, kind, checked in _proposed(text):
        nearby = text[max(0, start - WORD_REACH) : start].lower()
        told = any(word in nearby for word in TELLING_WORDS[kind])
        score = min(1.0, PATTERN_SCORE[kind] + CHECKSUM_SCORE * checked + WORD_SCORE * told)
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            found.append(Span(start, end, kind, round(score, 2)))
    order = BASE_KINDS + SCORED_KINDS
    return sorted(found, key=lambda s: (s.start, order.index(s.kind)))


def redact(text: str) -> str:
    """``text`` with each stretch of personal data replaced by the kind of its first span in brackets."""
    parts, done = [], 0
    for span in find_spans(text):
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``n_chars``, where there is one, counts anew.

    Null texts stay null. Rows, their other columns and the order of columns don't change.
    """

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda text: None if text is None else redact(text))

    out = docs.withColumn("text", clean(F.col("text").cast("string")))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many spans of each base kind, a digest of those spans, and all spans.

    A span reads ``kind:start:end``; they are joined by commas. A null text counts as empty.
    """

    def scan(batches):
        for batch in batches:
            found = [find_spans(text or "") for text in batch.column("text").to_pylist()]
            joined = [[f"{s.kind}:{s.start}:{s.end}" for s in spans] for spans in found]
            base = [",".join(x for x, s in zip(j, spans) if s.kind in BASE_KINDS) for j, spans in zip(joined, found)]
            counts = {f"n_{k}": pa.array([sum(s.kind == k for s in x) for x in found], pa.int64()) for k in BASE_KINDS}
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **counts,
                "base_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base], pa.string()),
                "spans": pa.array([",".join(x) for x in joined], pa.string()),
            })

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return read_table(spark, root, "documents").select("doc_id", "text").mapInArrow(scan, schema)
