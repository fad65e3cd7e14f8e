"""License finds against a plain search for phrases, and the order of overlapping finds."""

from __future__ import annotations

import random
import re

from newsloom.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PIECES = ["GNU ", "General", " public\n", "License", "license, ", "mit", " MIT License. ", "cc", " by", "-", " é", "Apache License ", "# ", "v2 ", "\0"]


def labels(text: str) -> list[str]:
    return [f[3] for f in licenses.find_licenses(text.encode())[1] if f[2] != "phrase"]


def test_there_are_hundreds_of_rules_and_each_finds_its_own_name():
    assert len(licenses.rules()) > 300
    assert labels("SPDX-License-Identifier: LGPL-2.1-or-later") == ["lgpl-2.1"]
    assert labels("// Licensed under the Apache License,\n// Version 2.0 (the License)") == ["apache-2.0"]
    assert labels("see https://creativecommons.org/licenses/by-sa/4.0/") == ["cc-by-sa-4.0"]
    assert labels("CC BY-NC 4.0 or Creative Commons Attribution-ShareAlike 3.0") == ["cc-by-nc-4.0", "cc-by-sa-3.0"]


def test_a_find_within_a_surer_or_equal_one_is_dropped():
    # The plain name lies within the versioned one, and both lie within the grant.
    assert labels("released under the GNU General Public License version 2") == ["gpl-2.0"]
    assert labels("the GNU General Public License, version 3, and the GNU General Public License") == ["gpl-3.0", "gpl"]
    assert labels("mit dem Zug, under public domain") == []


def test_rows_equal_a_plain_phrase_search(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(600)] + [None, "", "MIT License " * 3000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, "mit license", "x")], "doc_id long, text string, finds string")
    found = {r.doc_id: r for r in licenses.license_labels(docs).collect()}
    assert len(found) == len(texts) + 1 and found[None].n_base == 1
    for k, text in enumerate(texts):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts, names = [i for i, _ in places], sorted({label for _, label in places})
        row = found[k]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(names))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert set(names) <= set(row.labels.split(",")) and row.labels == ",".join(sorted(set(row.labels.split(","))))
        assert 0 <= row.score <= 1 and bool(row.labels) == (row.score > 0)
    assert licenses.license_labels(docs.limit(0)).count() == 0
