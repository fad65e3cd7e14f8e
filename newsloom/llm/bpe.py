"""Byte-level BPE encoding and decoding with a published vocabulary.

Merging works on a segment tree over the ranks of adjacent token pairs: the root holds the leftmost
pair of lowest rank, and a merge changes three leaves, so each one costs a number of steps logarithmic
in the word's length. The trees of many words stand side by side in one array and advance together.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsloom.llm.pieces import PieceMemory, blocks, cut_at_spaces
from newsloom.llm.vocabularies import BYTE_BPE, vocabulary_file
from newsloom.sources.tables import read_table

# How byte-level vocabularies of this family split text before merging; white space is spelt out because
# regular-expression engines disagree on it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# Leaves of the trees that are merged side by side.
TREE_CELLS = 1 << 20


def letters_of_bytes() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable ones for themselves, the
    others take letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes and decodes text with the vocabulary and merge list of a tokenizer file."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = letters_of_bytes()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, number in vocab.items():
            self.token_bytes[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([(vocab[a] << 20) | vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._pieces = PieceMemory(self._encode_pieces)
        self._words = PieceMemory(lambda words: self.merge_words([w.encode() for w in words]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text. Strings of special tokens inside a text become those tokens."""
        found = self._pieces.encode([cut_at_spaces(text, self.special) for text in texts])
        return [np.frombuffer(ids, "<u4") for ids in found]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        found = self._words.encode(list(map(SPLIT.findall, pieces)))
        for at, piece in enumerate(pieces):
            if any(token in piece for token in self.special):
                found[at] = self._encode_with_special(piece)
        return found

    def _encode_with_special(self, text: str) -> bytes:
        sections = self._special_split.split(text)
        words = self._words.encode([[] if s in self.special else SPLIT.findall(s) for s in sections])
        return b"".join(np.uint32(self.special[s]).tobytes() if s in self.special else w for s, w in zip(sections, words))

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Apply the merges to each word on its own; ids as little-endian unsigned 32-bit bytes."""
        found = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for at, word in enumerate(words):
            by_width.setdefault(max(2, 1 << (len(word) - 1).bit_length()), []).append(at)
        for width, places in by_width.items():
            step = max(1, TREE_CELLS // width)
            for start in range(0, len(places), step):
                chosen = places[start : start + step]
                for at, ids in zip(chosen, self._merge_trees([words[i] for i in chosen], width)):
                    found[at] = ids
        return found

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or the number of merges where there is none."""
        pair = (left << 20) | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.rank_order[at], len(self.keys))

    def _merge_trees(self, words: list[bytes], width: int) -> Iterator[bytes]:
        count, none = len(words), len(self.keys) * width
        lengths = np.fromiter(map(len, words), np.int64, count)
        places = np.arange(width)
        # One column more than there are places: the end of every word, which pairs with nothing.
        tokens = np.full((count, width + 1), -1, np.int64)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(count, width)
        tokens[:, :width] = np.where(places < lengths[:, None], self.byte_ids[raw], -1)
        after = np.tile(np.arange(1, width + 2), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))
        tree = np.full((count, 2 * width), none, np.int64)
        tree[:, width:] = self._ranks(tokens[:, :-1], tokens[:, 1:]) * width + places
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        rows = np.arange(count)
        while True:
            best = tree[rows, 1]
            rows, best = rows[best < none], best[best < none]
            if not len(rows):
                break
            rank, left = np.divmod(best, width)
            right = after[rows, left]
            end = after[rows, right]
            tokens[rows, left], tokens[rows, right] = self.merged[rank], -1
            after[rows, left], before[rows, end] = end, left
            first = before[rows, left]
            tree[rows, right + width] = none
            tree[rows, left + width] = self._ranks(tokens[rows, left], tokens[rows, end]) * width + left
            inner = first >= 0
            tree[rows[inner], first[inner] + width] = (
                self._ranks(tokens[rows[inner], first[inner]], tokens[rows[inner], left[inner]]) * width + first[inner]
            )
            touched, node = np.concatenate([rows, rows, rows[inner]]), np.concatenate([right, left, first[inner]]) + width
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[touched, node] = np.minimum(tree[touched, 2 * node], tree[touched, 2 * node + 1])
        kept = tokens[:, :width] >= 0
        ids = tokens[:, :width][kept].astype("<u4").tobytes()
        ends = (4 * kept.sum(axis=1).cumsum()).tolist()
        return (ids[a:b] for a, b in zip([0, *ends], ends))


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, loaded once per Python process."""
    return BytePairCodec(path)


def encode_documents(docs: DataFrame, path: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty and has no tokens; repeated rows and null ids give a row each; an empty
    table gives an empty table. Columns named in ``keep`` follow; others are not read. ``path`` names the vocabulary
    file, by default the one in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_file(path, BYTE_BPE)

    def encode(batches):
        for batch in batches:
            numbers, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
            start = 0
            for block in blocks(texts):
                ids = codec(path).encode(block)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(numbers[start : start + len(block)], pa.int64()),
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "token_ids": pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())),
                    **{name: batch.column(name).slice(start, len(block)) for name in keep},
                })
                start += len(block)

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep)
    schema = StructType.fromDDL("doc_id long, n_tokens long, token_ids array<int>")
    return chosen.mapInArrow(encode, StructType([*schema.fields, *[docs.schema[name] for name in keep]]))


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of rows of token ids (``doc_id``, ``token_ids``); null ids give an empty text."""
    path = vocabulary_file(path, BYTE_BPE)

    def decode(batches):
        for batch in batches:
            texts = [codec(path).decode(ids or []) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select(F.col("doc_id").cast("long"), "token_ids").mapInArrow(decode, "doc_id long, text string")


def encoding_digests(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Encode and decode every document, and sum up both results.

    Per document: the number of tokens, the SHA-256 of its ids in decimal joined by commas, and that of
    the decoded text, so two encoders or two runs can be compared without moving the tokens.
    """
    path = vocabulary_file(path, BYTE_BPE)

    def digest(batches):
        coder = codec(path)
        decimal = [str(i) for i in range(len(coder.token_bytes))]
        for batch in batches:
            numbers, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
            counts, of_ids, of_texts = [], [], []
            for block in blocks(texts):
                for found in coder.encode(block):
                    ids = found.tolist()
                    counts.append(len(ids))
                    of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                    of_texts.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(numbers, pa.int64()), "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(of_ids, pa.string()), "decoded_sha256": pa.array(of_texts, pa.string()),
            })

    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
