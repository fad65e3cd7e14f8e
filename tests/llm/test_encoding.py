"""BPE encoding and record files against the tokenizers library, on texts that try its edges."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsloom.llm import bpe, records
from newsloom.session import scratch_path

# Made up for the test: white space, contractions, scripts and a special token in odd places.
PARTS = ["a", "b", "the", "'s", "'ll", "1", "23", " ", "  ", "\n", "\t", "é", "漢", "<|endoftext|>", ".", "!!", "\xa0", "\x1c", "😀", "\0"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ["", "x" * 3000, "ab" * 2000 + " " * 50] + ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(3000)]


def test_codec_equals_library(path, texts):
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    codec = bpe.BytePairCodec(path)
    assert [ids.tolist() for ids in codec.encode(texts)] == expected
    assert [codec.decode(ids) for ids in expected] == texts


def test_documents_survive_the_round_trip(spark, texts):
    rows = [(k, t, "other") for k, t in enumerate(texts[:200])] + [(None, "x", ""), (5, None, ""), (5, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = bpe.encode_documents(docs)
    back = Counter((r.doc_id, r.text) for r in bpe.decode_documents(encoded).collect())
    assert back == Counter((k, t or "") for k, t, _ in rows)
    assert bpe.encode_documents(docs.limit(0)).count() == 0


def test_records_hold_the_library_ids(spark, path, texts):
    rows = [(k * 3 % 101, t) for k, t in enumerate(texts[:101])] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = scratch_path(spark, "record-test")
    records.write_records(docs, f"{folder}/records", path, file_bytes=2000)
    index = records.write_index(spark, f"{folder}/records", f"{folder}/index")
    found = {r.doc_id: r for r in index.collect()}
    library, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, records.END_ID]
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert index.select("file").distinct().count() > 1
    picked = records.read_selected(spark, f"{folder}/records", index.filter("doc_id IN (3, 50)")).collect()
    assert {r.doc_id: len(r.token_ids) for r in picked} == {k: found[k].n_tokens for k in (3, 50)}


def test_library_encoder_equals_whole_texts(path, texts):
    rng = random.Random(4)
    words = ["Word", "word", "Größe", "naïve", "ſ", "don't", "x,", "x.,", "one!", "ŵ?", "a:b", "İ", "ª", "×", "Ж", "12", "<|endoftext|>"]
    sentences = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(2000)]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch([*texts, *sentences], add_special_tokens=False)]
    assert [ids.tolist() for ids in records.LibraryEncoder(path).encode([*texts, *sentences])] == expected


def test_files_follow_by_part_number(spark):
    names = ["part-99999-a.txt", "part-100000-a.txt", "part-00002-a.txt", "part-100001-a.txt", "part-10001-a.txt"]
    rows = spark.createDataFrame([(name, offset, 1 + k) for k, name in enumerate(names) for offset in (0, 50)], "file string, offset long, n_tokens long")
    starts = {(r.file, r.offset): r.start for r in records.with_starts(rows).collect()}
    expected, start = {}, 0
    for k in (2, 4, 0, 1, 3):
        for offset in (0, 50):
            expected[names[k], offset] = start
            start += 1 + k
    assert starts == expected


def test_damaged_record_is_noticed():
    data = bytearray(records.frame(7, np.array([1, 2, 3]), 2))
    assert records.unframe(bytes(data))[0] == 7
    data[25] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        records.unframe(bytes(data))
