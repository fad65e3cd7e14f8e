"""Licenses that a text names, grants or quotes, by an ordered set of signature rules.

Texts are compared as lower-case words with single spaces between them, so comment signs, line breaks and
punctuation don't matter: "Apache-2.0" reads "apache 2 0". Each license gives a rule for its identifier tag,
for a grant, for a link and for its plain name, and some sentences are known to come from one license text.

A rule is tried only if the text has all of its keywords. Of overlapping finds, one that lies within another
of the same or an earlier kind is dropped, so "GNU General Public License version 2" is not also reported as
the license without a version.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.sources.tables import read_table

# Every ASCII character but letters and digits parts words; capital ASCII letters become small.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

# Kinds of finds from the surest on, with how sure they make the label. Exact phrases stay beside any other find.
KINDS = {"tag": 1.0, "text": 0.95, "grant": 0.9, "link": 0.8, "name": 0.6, "phrase": 0.5}

# Exact phrases and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, keyword of the name, and the name. In names "L" stands for license or licence, and "V" for an optional "version" or "v".
LICENSES = """
agpl-3.0 | affero | (?:gnu )?affero general public L V3
agpl | affero | (?:gnu )?affero general public L
lgpl-2.0 | gnu | gnu library general public L V2
lgpl-2.1 | gnu | gnu lesser general public L V2 1
lgpl-3.0 | gnu | gnu lesser general public L V3
lgpl | gnu | gnu (?:lesser|library) general public L
gpl-1.0 | gnu | gnu general public L V1
gpl-2.0 | gnu | gnu general public L V2
gpl-3.0 | gnu | gnu general public L V3
gpl | gnu | gnu (?:general public L|gpl)
gfdl-1.1 | gnu | gnu free documentation L V1 1
gfdl-1.2 | gnu | gnu free documentation L V1 2
gfdl-1.3 | gnu | gnu free documentation L V1 3
gfdl | gnu | gnu free documentation L
apache-1.0 | apache | apache (?:software )?L V1 0
apache-1.1 | apache | apache (?:software )?L V1 1
apache-2.0 | apache | apache (?:software )?L V2(?: 0)?
apache | apache | apache (?:software )?L
mit-0 | mit | mit no attribution(?: L)?
mit | mit | mit(?: x11| expat)? L
x11 | x11 | x11 L
isc | isc | isc L
bsd-4-clause | bsd | (?:(?:4|four) clause bsd|original bsd|bsd (?:4|four) clause) L
bsd-3-clause | bsd | (?:(?:3|three) clause bsd|(?:new|modified|revised) bsd|bsd (?:3|three) clause) L
bsd-2-clause | bsd | (?:(?:2|two) clause bsd|simplified bsd|bsd (?:2|two) clause) L
0bsd | bsd | zero clause bsd L
bsd | bsd | (?:bsd|berkeley software distribution) L
mpl-1.0 | mozilla | mozilla public L V1 0
mpl-1.1 | mozilla | mozilla public L V1 1
mpl-2.0 | mozilla | mozilla public L V2(?: 0)?
mpl | mozilla | mozilla public L
npl-1.1 | netscape | netscape public L(?: V1 1)?
epl-1.0 | eclipse | eclipse public L V1 0
epl-2.0 | eclipse | eclipse public L V2(?: 0)?
epl | eclipse | eclipse public L
edl-1.0 | eclipse | eclipse distribution L(?: V1 0)?
cpl-1.0 | common | common public L(?: V1 0)?
ipl-1.0 | ibm | ibm public L(?: V1 0)?
cddl-1.0 | common | common development and distribution L V1 0
cddl-1.1 | common | common development and distribution L V1 1
cddl | common | common development and distribution L
eupl-1.1 | european | european union public L V1 1
eupl-1.2 | european | european union public L V1 2
eupl | european | european union public L
cecill-2.1 | cecill | cecill(?: free software)? L V2 1
cecill-b | cecill | cecill b(?: free software)?(?: L)?
cecill-c | cecill | cecill c(?: free software)?(?: L)?
cecill | cecill | cecill(?: free software)? L
artistic-1.0 | artistic | artistic L V1 0
artistic-2.0 | artistic | artistic L V2(?: 0)?
artistic | artistic | artistic L
clartistic | clarified | clarified artistic L
bsl-1.0 | boost | boost software L(?: V1 0)?
busl-1.1 | business | business source L(?: V1 1)?
sspl-1.0 | server | server side public L(?: V1(?: 0)?)?
elastic-2.0 | elastic | elastic L V2(?: 0)?
ms-pl | microsoft | microsoft public L
ms-rl | microsoft | microsoft reciprocal L
ofl-1.1 | sil | sil open font L(?: V1 1)?
psf-2.0 | python | python software foundation L(?: V2)?
python-2.0 | python | python L V2(?: 0)?
php-3.01 | php | php L(?: V3 01)?
ruby | ruby | ruby L
perl | perl | same terms as perl(?: itself)?
postgresql | postgresql | postgresql L
openssl | openssl | openssl L
ncsa | illinois | university of illinois(?: ncsa)? open source L
afl-3.0 | academic | academic free L(?: V3 0)?
osl-3.0 | open | open software L(?: V3 0)?
apsl-2.0 | apple | apple public source L(?: V2 0)?
sleepycat | sleepycat | sleepycat L
vim | vim | vim L
w3c | w3c | w3c software(?: notice and)? L
qpl-1.0 | q | q public L(?: V1 0)?
zpl-2.1 | zope | zope public L(?: V2 1)?
zlib | zlib | zlib(?: libpng)? L
libpng | libpng | libpng L
upl-1.0 | universal | universal permissive L(?: V1 0)?
lppl-1.3c | latex | latex project public L(?: V1 3c?)?
ncl | norwegian | norwegian licen[sc]e for open government data
odbl-1.0 | database | open (?:data commons open )?database L(?: V1 0)?
odc-by-1.0 | commons | open data commons attribution L(?: V1 0)?
pddl-1.0 | dedication | public domain dedication and L(?: V1 0)?
cdla-permissive-2.0 | community | community data L agreement permissive(?: V2 0)?
cdla-sharing-1.0 | community | community data L agreement sharing(?: V1 0)?
mulanpsl-2.0 | mulan | mulan (?:psl|permissive software L) V2
blueoak-1.0.0 | blue | blue oak model L(?: 1 0 0)?
wtfpl | public | do what the f\\w+ you want to public L
beerware | beerware | beerware L
unlicense | unlicense | the unlicense
hpnd | historical | historical permission notice and disclaimer
json | json | json L
openrail | openrail | (?:creativeml |bigcode )?open ?rail m?(?: L)?
commons-clause | clause | commons clause L condition
public-domain | domain | (?:dedicated|released|placed) (?:in|in ?to) the public domain
""".strip().splitlines()

# Parts that creative commons licenses are made of, in words and as in their short names.
CREATIVE_COMMONS = ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]
CREATIVE_COMMONS_WORDS = {"by": "attribution", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?", "nc": "non ?commercial"}
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

# Sentences that come from one license text, with a keyword.
TEXTS = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
gpl | redistribute | (?:you can redistribute it and or modify it|redistribute it and or modify it) under the terms of the gnu general public L
lgpl | redistribute | redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public L
agpl | redistribute | redistribute it and or modify it under the terms of the gnu affero general public L
apache-2.0 | compliance | you may not use this file except in compliance with the L
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public L v 2 0
unlicense | unencumbered | this is free and unencumbered software released into the public domain
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
cc0-1.0 | waived | (?:has|have) waived all copyright and related or neighboring rights
wtfpl | 0 | you just do what the f\\w+ you want to
beerware | beer | if we meet some day and you think this stuff is worth it you can buy me a beer
postgresql | agreement | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
all-rights-reserved | reserved | all rights reserved
""".strip().splitlines()

GRANT = "(?:licen[sc]ed|released|distributed|available|published|provided|offered|shared) under (?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?"
SITES = "(?:opensource org|spdx org|choosealicense com|gnu org) licen[sc]es? (?:html )?"


@dataclass(frozen=True)
class Rule:
    """One signature: ``pattern`` is searched in texts that have all ``keywords``. ``order`` ranks the rules."""

    order: int
    kind: str
    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]


def signature_table() -> list[tuple[str, str, str, str]]:
    """Kind, label, keywords and pattern of every rule, the surest kinds first."""
    names = [tuple(part.strip() for part in row.split("|", 2)) for row in LICENSES]
    names.append(("cc0-1.0", "cc0", "(?:creative commons )?cc0(?: V1 0)?(?: universal)?"))
    for parts in CREATIVE_COMMONS:
        words = " ".join(CREATIVE_COMMONS_WORDS[p] for p in parts.split("-"))
        for version in [*CREATIVE_COMMONS_VERSIONS, ""]:
            number = f" V{version.replace('.', ' ')}" if version else ""
            label = f"cc-{parts}-{version}".rstrip("-")
            area = "(?: international| unported| generic)?"
            names.append((label, "creative", f"creative commons {words}{area}{number}{area}(?: L)?"))
            names.append((label, "cc", f"cc {parts.replace('-', ' ')}{number}"))
    texts = [tuple(part.strip() for part in row.split("|", 2)) for row in TEXTS]
    tags = dict.fromkeys(label for label, _, _ in names)
    rows = []
    for label in tags:
        words = re.sub("[-.]", " ", label)
        rows.append(("tag", label, f"spdx {words.split()[0]}", f"spdx licen[sc]e identifier {words}(?: only| or later)?"))
    rows += [("text", *row) for row in texts]
    rows += [("grant", label, f"under {word}", GRANT + name) for label, word, name in names]
    for label in tags:
        words = re.sub("[-.]", " ", label)
        rows.append(("link", label, f"org {words.split()[0]}", SITES + words))
        if label.startswith("cc-"):
            rows.append(("link", label, "org creativecommons", f"creativecommons org licen[sc]es {words.removeprefix('cc ')}"))
    rows.append(("link", "apache-2.0", "org apache", "apache org licen[sc]es licen[sc]e 2 0"))
    rows += [("name", *row) for row in names]
    return rows + [("phrase", label, words, words) for words, label in PHRASES.items()]


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All signatures, compiled once per Python process."""
    made = []
    for order, (kind, label, keywords, pattern) in enumerate(signature_table()):
        whole = pattern if kind == "phrase" else re.sub(r"\bL\b", "licen[sc]e", re.sub(r"\bV(?=\d)", "(?:version |v )?", pattern))
        made.append(Rule(order, kind, label, frozenset(keywords.encode().split()), re.compile(f" {whole}(?= )".encode())))
    return made


@lru_cache(maxsize=1)
def keywords() -> frozenset[bytes]:
    return frozenset().union(*(rule.keywords for rule in rules()))


@lru_cache(maxsize=10_000)
def rules_for(found: frozenset[bytes]) -> list[Rule]:
    """The rules whose keywords are all among ``found``."""
    return [rule for rule in rules() if rule.keywords <= found]


def outermost(finds: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """``finds`` (first word, word after the last, rule) without those that lie within another find of the same
    or a surer kind. Of finds at one place and of one kind the rule that comes first stays."""
    kinds = list(KINDS)
    reached = [0] * len(kinds)
    kept = []
    for start, end, rule in sorted(finds, key=lambda f: (f[0], -f[1], f[2].order)):
        kind = kinds.index(rule.kind)
        # Earlier finds start no later, so one that reaches as far holds this one.
        if max(reached[: kind + 1]) < end:
            kept.append((start, end, rule))
        reached[kind] = max(reached[kind], end)
    return kept


def find_licenses(text: bytes) -> tuple[int, list[tuple[int, int, str, str]]]:
    """The number of words of a UTF-8 ``text``, and its finds: first word, word after the last, kind and label."""
    words = text.translate(FOLD).split()
    tried = rules_for(keywords().intersection(words))
    if not tried:
        return len(words), []
    spaced = b" %b " % b" ".join(words)
    matches = [(match.span(), rule) for rule in tried for match in rule.pattern.finditer(spaced)]
    if not matches:
        return len(words), []
    spaces = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32).tolist()
    finds = [(bisect_left(spaces, start), bisect_left(spaces, end), rule) for (start, end), rule in matches]
    phrases = [f for f in finds if f[2].kind == "phrase"]
    kept = outermost([f for f in finds if f[2].kind != "phrase"]) + phrases
    return len(words), [(start, end, rule.kind, rule.label) for start, end, rule in sorted(kept, key=lambda f: (*f[:2], f[2].order))]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``finds`` of every row of ``docs`` (``doc_id``, ``text``; null is empty).

    ``finds`` lists ``first_word`` (counted from 0), ``end_word`` (exclusive), ``kind`` and ``label`` in order.
    """
    find = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("kind", pa.string()), ("label", pa.string())])
    names = [field.name for field in find]

    def scan(batches):
        for batch in batches:
            found = [find_licenses(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([n for n, _ in found], pa.int64()),
                "finds": pa.array([[dict(zip(names, f)) for f in finds] for _, finds in found], pa.list_(find)),
            })

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    schema = "doc_id long, n_words long, finds array<struct<first_word long, end_word long, kind string, label string>>"
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(scan, schema)


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per document: how often exact phrases occur and where, the labels found, and how sure they are.

    ``score`` is that of the surest find, 0 without any.
    """
    exact = F.filter("finds", lambda f: f["kind"] == "phrase")
    sure = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])

    def joined(finds):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f["label"]))), ",")

    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda f: f["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda f: f["first_word"])).alias("last_word"),
        joined(exact).alias("base_labels"), joined(F.col("finds")).alias("labels"),
        F.coalesce(F.array_max(F.transform("finds", lambda f: sure[f["kind"]])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named, granted or quoted in each document."""
    return license_labels(read_table(spark, root, "documents"))
