"""Personal data, fingerprints, quality counts and model scores against plain Python versions."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsloom.llm import fertility, log_bilinear, pii, simhash
from newsloom.session import materialize

# Made up for the test: pieces of addresses and numbers that form valid and broken personal data.
PIECES = [*"aB1234567890.....@@@--- +()%_x", "12", "255", "0003", "4111 1111 1111 1111 ", "a@b.co", " +1 555"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 12 <= sum(c.isdigit() for c in m[0]) <= 19 and pii.passes_luhn(re.sub("[ -]", "", m[0])):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return [(pii.BASE_KINDS[k], a, b) for a, k, b in sorted(found)]


def test_spans_equal_plain_patterns():
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 40)))
        assert [(s.kind, s.start, s.end) for s in pii.find_spans(text) if s.kind in pii.BASE_KINDS] == plain_spans(text)


def test_checksums_and_context_decide():
    assert pii.passes_luhn("4111111111111111") and not pii.passes_luhn("4111111111111112")
    # Made-up numbers in the published example formats.
    assert [s.kind for s in pii.find_spans("DE89 3704 0044 0532 0130 00 or DE88 3704 0044 0532 0130 00")] == ["iban"]
    assert not pii.find_spans("part 123-45-6789") and pii.find_spans("SSN 123-45-6789")[0].kind == "national_id"


def test_account_numbers_of_all_countries_are_found_side_by_side():
    # Made-up numbers in the published example formats.
    numbers = [
        "DE89370400440532013000", "GB29NWBK60161331926819", "UA213223130000026007233566001", "SA0380000000608010167519",
        "AE070331234567890123456", "IL620108000000099999999", "BR1800360305000010009795493C1", "RS35260005601001611379",
    ]
    text = " ".join(["DE88370400440532013000", *numbers])
    assert [text[s.start : s.end] for s in pii.find_spans(text) if s.kind == "iban"] == numbers


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "write a@b.co now", 16), (2, None, 0), (2, "", 0)], "doc_id long, text string, n_chars long")
    assert sorted(map(tuple, pii.redacted(docs).collect()), key=repr) == sorted([(1, "write [EMAIL] now", 17), (2, None, None), (2, "", 0)], key=repr)


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[str(rng.randrange(50)) for _ in range(60)] for _ in range(30)]
    rows = []
    for k in range(200):
        words = list(rng.choice(base))
        if k % 2:
            words[rng.randrange(60)] = "new"
        rows.append((k + 5, " ".join(words)))
    rows += [(500, None), (501, ""), (502, "  "), (503, "One two"), (504, "one\ntwo"), (None, "one two")]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    bits = {k: simhash.fingerprint(t or "") for k, t in rows if k is not None}
    parent = {k: k for k in bits}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.combinations(bits, 2):
        if (bits[a] ^ bits[b]).bit_count() <= 3:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert {k: found[k].component_id for k in bits} == {k: root(k) for k in bits}
    assert found[None].component_id == 503 and found[500].fingerprint == "0" * 16


def test_fingerprint_uses_the_hash_of_spark(spark):
    assert simhash.fingerprint("One") == int(spark.range(1).select(F.hex(F.xxhash64(F.lit("one")))).first()[0], 16)


@pytest.mark.parametrize("distance", [1, 3, 5, 7])
def test_anchors_miss_no_pair(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(100)}
    for value in list(values):
        for _ in range(5):
            for bit in rng.sample(range(64), rng.randint(1, distance)):
                value ^= 1 << bit
            values.add(value)
    nodes = dict(enumerate(values))
    frame = spark.createDataFrame([(k, int(np.uint64(v).astype(np.int64))) for k, v in nodes.items()], "node long, bits long")
    expected = {(a, b) for a, b in itertools.combinations(nodes, 2) if (nodes[a] ^ nodes[b]).bit_count() <= distance}
    assert {tuple(r) for r in simhash.near_pairs(frame, distance).collect()} == expected


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", 1), (1, "A b c d", 2), (7, "other words here now", 3), (7, "other words here now", 3), (None, "x", 4)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string, component_id long"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[1], rows[2], rows[4]], key=repr)


def test_an_id_on_two_texts_keeps_the_unique_one(spark):
    rows = [(2, "a b c d"), (5, "a b c d"), (5, "quite another text here"), (None, "A b c d"), (None, None), (None, "")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept if r.text} == {rows[0], rows[2]} and len(kept) == 3


def test_text_counts_equal_brute_force():
    rng = random.Random(4)
    for _ in range(500):
        text = "".join(rng.choices(["a ", "b ", "a b c d e ", "é\xa0", "\n", "x#\n", "\t", " "], k=rng.randint(0, 30)))
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(covered))
        assert fertility.text_counts(text.encode(), text.encode().split()) == expected


def test_bands_reject_junk_and_keep_prose(spark):
    rng = random.Random(5)
    syllables = ["the", "in", "er", "on", "and", "re", "sta", "ti"]
    prose = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(100)) for _ in range(300)]
    junk = " ".join("".join(rng.choices("#$%&*{}~^", k=9)) for _ in range(60))
    rows = [(k, t, "en") for k, t in enumerate(prose)] + [(900, junk, "en"), (901, None, None), (902, "too short", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in fertility.good_documents(docs).collect()}
    assert 901 not in kept and 902 not in kept and len(kept & set(range(300))) == 300
    assert fertility.good_documents(docs.limit(0)).count() == 0


def invented_prose(rng, n_words=100):
    syllables = ["the", "in", "er", "on", "and", "re", "sta", "ti"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words))


def kept_ids(spark, texts):
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    return {r.doc_id for r in fertility.good_documents(docs).collect()}


def test_copies_and_one_rare_character_reject_no_prose(spark):
    rng = random.Random(8)
    prose = [invented_prose(rng) for _ in range(150)]
    near_copies = [f"{prose[0]} {k}" for k in range(100, 400)]
    marked = [f"{invented_prose(rng)} \u260e", f"{invented_prose(rng)} \u0175"]
    texts = [*prose, *[prose[0]] * 400, *near_copies, *marked]
    assert kept_ids(spark, texts) == set(range(len(texts)))


def test_each_row_is_kept_by_its_own_verdict(spark):
    text = "The old house at the end of the street had been empty for years and nobody knew who owned it."
    rows = [(None, text, "en", 1), (5, text, "en", 2), (5, "too short", "en", 3), (None, None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    assert sorted(map(tuple, fertility.good_documents(docs).collect()), key=lambda r: r[3]) == rows[:2]


def test_junk_is_rejected_at_any_table_size(spark):
    rng = random.Random(9)
    # Junk made up for the test: random signs, digits, pictures, menus and doubled words.
    alphabets = ["#$%&*{}~^", "0123456789abcdef", [chr(c) for c in range(0x1F300, 0x1F600)]]
    junk = [" ".join("".join(rng.choices(signs, k=9)) for _ in range(60)) for signs in alphabets]
    words = invented_prose(rng).split()
    junk += [" | ".join(words), "*** ".join(words), " ".join(w for w in words for _ in range(2))]
    clean = [
        "The old house at the end of the street had been empty for years and nobody knew who owned it.",
        "Старый дом в конце улицы пустовал много лет, и никто в деревне не знал, кому он принадлежит.",
        "በመንገዱ መጨረሻ ያለው አሮጌ ቤት ለብዙ ዓመታት ባዶ ነበር እና በመንደሩ ውስጥ ማንም ባለቤቱን አያውቅም ነበር",
        "Ngôi nhà cũ ở cuối phố đã bỏ trống nhiều năm và không ai trong làng biết nó thuộc về ai",
    ]
    assert kept_ids(spark, [*junk, *clean]) == {6, 7, 8, 9}
    prose = [invented_prose(rng, 150) for _ in range(300)]
    assert kept_ids(spark, [*junk, *prose]) == set(range(6, 306))


def test_source_code_and_tables_are_kept(spark):
    rng = random.Random(10)
    # Made up for the test: a C function, a table of towns, and prose in several scripts.
    code = (
        "static int read_all(FILE *f, char *buf, size_t n) { size_t k = 0; while (k < n && !feof(f)) "
        "{ k += fread(buf + k, 1, n - k, f); } return k == n ? 0 : -1; }"
    )
    towns = [("London", 8982, "Thames"), ("Paris", 2161, "Seine"), ("Rome", 2873, "Tiber"), ("Vienna", 1897, "Danube"), ("Prague", 1309, "Vltava")]
    table = "town people river\n" + "\n".join(f"{town}   {people}   {river}" for town, people, river in towns)
    greek = "Το παλιό σπίτι στο τέλος του δρόμου ήταν άδειο για χρόνια και κανείς δεν ήξερε σε ποιον ανήκει"
    assert kept_ids(spark, [code, table, greek]) == {0, 1, 2}
    texts = [code, table, greek, *[invented_prose(rng, 150) for _ in range(200)]]
    assert {0, 1, 2} <= kept_ids(spark, texts)


def plainly_kept(rows):
    """The verdict on measured rows, one after another."""
    def passed(r):
        return r.n_words >= 10 and 100 * r.n_repeat_words <= 20 * r.n_words

    def group(r):
        return r.lang or "", 2 * r.n_other_script > r.word_chars

    def at(values, share):
        return sorted(values)[max(0, int(np.ceil(share * len(values))) - 1)]

    bands = {}
    for key in {group(r) for r in rows if passed(r)}:
        texts = list({r.text_hash: r for r in rows if passed(r) and group(r) == key}.values())
        for measure in fertility.MEASURES:
            middle = at([r[measure] for r in texts], 0.5)
            distances = [(r[measure] - middle) * r.n_tokens**0.5 for r in texts]
            bands[key, measure] = middle, (at(distances, 0.75) - at(distances, 0.25)) / 1.349, len(texts)
    verdicts = []
    for r in rows:
        kept, other, root = passed(r), group(r)[1], r.n_tokens**0.5
        if kept:
            limits = {
                "chars_per_token": (0.2 if other else (1.5 - 4 / root) * r.word_chars / r.word_bytes, np.inf),
                "byte_share": (0, 1 if other else 0.2 + 8 / r.n_tokens),
                "entropy": ((0.65 if other else 0.775) - 1 / root, 1),
            }
            for measure, (least, most) in limits.items():
                middle, deviation, n_texts = bands[group(r), measure]
                chance = {"chars_per_token": 0.9, "byte_share": 0, "entropy": 0.2}[measure]
                apart = {"chars_per_token": 0.25 * middle, "byte_share": 0.1 + 8 / r.n_tokens, "entropy": 0.02}[measure]
                reach = (3 * max(chance, deviation) / root + apart) * (1 + 20 / n_texts)
                kept = kept and max(least, middle - reach) <= r[measure] <= min(most, middle + reach)
        verdicts.append(kept)
    return verdicts


def test_verdicts_equal_plain_version(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(None, None, None), (-1, "", "en"), (-2, "я " * 30, None), (-2, "one two three four five six seven eight nine ten", None)], docs.schema)
    measured = materialize(fertility.measure_documents(docs.unionByName(odd)))
    rows = fertility.judge_documents(measured).collect()
    expected = plainly_kept(rows)
    assert [r.kept for r in rows] == expected and 0 < sum(expected) < sum(not r.base_failed for r in rows)


def test_entropy_is_the_mean_over_windows():
    ids = np.random.default_rng(3).integers(0, 40, 1000)
    shares = []
    for part in np.split(ids, np.flatnonzero(np.diff(np.arange(1000) * 16 // 1000)) + 1):
        p = np.array(list(Counter(part.tolist()).values())) / len(part)
        shares.append(-(p * np.log(p)).sum() / np.log(len(part)))
    assert fertility.token_measures(ids, 3000, np.zeros(40, bool)) == pytest.approx((3.0, 0.0, np.mean(shares)))


def test_scores_equal_counts_and_model_beats_them(spark, monkeypatch):
    rng = random.Random(6)
    rows = []
    for k in range(300):
        word, text = "a", []
        for _ in range(60):  # each word depends on the one before
            word = chr((ord(word) - 97 + rng.choice([1, 1, 1, 5])) % 20 + 97)
            text.append(word * 2)
        rows.append((k, " ".join([*text, f"rare{k % 50}"])))
    rows += [(300, None), (301, ""), (301, "")]
    monkeypatch.setattr(log_bilinear, "KNOWN_WORDS", 40)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = log_bilinear.score_documents(docs, F.col("doc_id") % 5 == 0).toPandas()
    counts = Counter(w for k, t in rows if k % 5 for w in log_bilinear.tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    texts = dict(rows)
    for r in found.itertuples():
        words = log_bilinear.tokens(texts[r.doc_id])
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
    held_out = found[found.held_out]
    assert len(found) == len(rows) and held_out.score.sum() > 0.8 * held_out.base_score.sum()
    assert log_bilinear.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_model_probabilities_sum_to_one():
    counts = np.random.default_rng(1).poisson(0.5, (log_bilinear.CLASSES**2, log_bilinear.CLASSES)).astype(float)
    assert np.allclose((10 ** log_bilinear.train(counts)).sum(axis=1), 1)
