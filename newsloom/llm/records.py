"""Token ids as binary record files with an offset index.

A record is the length of its payload (8 bytes), a masked checksum of that length (4), the payload, a
masked checksum of the payload (4) and a line end, all integers little-endian. The payload is one byte
that holds the width of an id in bytes (plus 128 where the document has no id), the document id (8) and
the token ids. Spark's own writer commits the files, so a lost executor leaves no half-written ones.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.llm.bpe import letters_of_bytes
from newsloom.llm.pieces import PieceMemory, blocks, cut_at_spaces
from newsloom.llm.vocabularies import BYTE_BPE, vocabulary_file
from newsloom.session import scratch_path
from newsloom.sources.tables import read_table

# Appended to every document.
END_ID = 2
# Text bytes that go into one file; its ids take about as many bytes again.
FILE_BYTES = 32 << 20
NO_DOCUMENT_ID = 128
# A line end, a word in Latin letters with the space before it, and marks (no apostrophe); byte-level
# vocabularies join none of the three.
PLAIN_WORD = re.compile(r"(\n?)( ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+)([!-&(-/:-@\[-`{-~]*)")
INDEX_SCHEMA = "file string, offset long, n_bytes long, doc_id long, n_tokens long, ids_crc32 long"


def masked_checksum(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant, so that a checksum of checksums stays useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record."""
    head = struct.pack("<Bq", width + NO_DOCUMENT_ID * (doc_id is None), doc_id or 0)
    payload = head + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_checksum(length)) + payload + struct.pack("<I", masked_checksum(payload))


def unframe(data: bytes, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """The document id and token ids of the record at ``offset``, and where the next record begins.

    Raises ValueError where a checksum differs.
    """
    length = data[offset : offset + 8]
    end = offset + 12 + int.from_bytes(length, "little")
    if struct.unpack_from("<I", data, offset + 8)[0] != masked_checksum(length):
        raise ValueError(f"damaged record length at byte {offset}")
    payload = data[offset + 12 : end]
    if struct.unpack_from("<I", data, end)[0] != masked_checksum(payload):
        raise ValueError(f"damaged record at byte {offset}")
    kind, doc_id = struct.unpack_from("<Bq", payload)
    ids = np.frombuffer(payload, f"<u{kind % NO_DOCUMENT_ID}", offset=9).astype("<u4")
    return None if kind >= NO_DOCUMENT_ID else doc_id, ids, end + 5


class LibraryEncoder:
    """The tokenizers library, called once for each distinct piece of text.

    Plain words go straight to the library's merging model, as there is nothing to split, which takes half
    the time. All other pieces take the library's whole way.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.model = self.tokenizer.model
        # The vocabulary writes each byte as a letter, most letters of ASCII as themselves.
        self.letters = {byte: letter for letter, byte in letters_of_bytes().items()}
        self._pieces = PieceMemory(self._encode_pieces)

    def _merge(self, word: str) -> bytes:
        if word.isascii() and word != "\n":
            written = word.replace(" ", self.letters[32])
        else:
            written = word.encode().decode("latin-1").translate(self.letters)
        found = self.model.tokenize(written)
        return struct.pack(f"<{len(found)}I", *[token.id for token in found])

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        known, words = self._pieces.known, {}
        found, others = [b""] * len(pieces), []
        for at, piece in enumerate(pieces):
            plain = PLAIN_WORD.fullmatch(piece)
            if plain is None or piece in self.special:
                others.append(at)
                continue
            for part in plain.groups():
                if part:
                    ids = known.get(part) or words.get(part)
                    if ids is None:
                        ids = words[part] = self._merge(part)
                    found[at] += ids
        for at, x in zip(others, self.tokenizer.encode_batch_fast([pieces[at] for at in others], add_special_tokens=False)):
            found[at] = struct.pack(f"<{len(x)}I", *x.ids)
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self._pieces.encode([cut_at_spaces(text, self.special) for text in texts])
        return [np.frombuffer(ids, "<u4") for ids in found]


@lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder:
    """The encoder of a vocabulary file, loaded once per Python process."""
    return LibraryEncoder(path)


def write_records(docs: DataFrame, folder: str, path: str | None = None, file_bytes: int = FILE_BYTES) -> None:
    """Write the token ids of every row of ``docs`` (``doc_id``, ``text``) to record files in ``folder``.

    The files follow each other in ascending ``doc_id`` order (null ids first, repeated ids by a hash of
    their text), and so do the records of a file. A null text is written as an empty one: the end id
    alone. An empty table writes files without records. ``folder`` must not exist yet.
    """
    path = vocabulary_file(path, BYTE_BPE)
    chosen = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["doc_id", F.xxhash64("text")]

    def encode(batches):
        encoder = library_encoder(path)
        for batch in batches:
            numbers = iter(batch.column("doc_id").to_pylist())
            for block in blocks(batch.column("text").to_pylist()):
                framed = [frame(next(numbers), np.append(ids, END_ID), encoder.width) for ids in encoder.encode(block)]
                yield pa.RecordBatch.from_pydict({"record": pa.array(framed, pa.binary())})

    ranged = chosen.repartitionByRange(max(1, -(-size // file_bytes)), *order).sortWithinPartitions(*order)
    # The text writer passes on the bytes of a string as they are and ends each with a line end.
    ranged.mapInArrow(encode, "record binary").select(F.col("record").cast("string")).write.text(folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """Name and content of every record file; a file holds a bounded number of bytes."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record file, check the records and return where each lies and what it holds."""

    def scan(batches):
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                rows, offset, data = [], 0, memoryview(content.as_buffer())
                while offset < len(data):
                    doc_id, ids, end = unframe(data, offset)
                    rows.append((name, offset, end - offset, doc_id, len(ids), zlib.crc32(ids.tobytes())))
                    offset = end
                columns = zip(*rows) if rows else [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string() if k == 0 else pa.int64()) for k, c in enumerate(columns)],
                    ["file", "offset", "n_bytes", "doc_id", "n_tokens", "ids_crc32"],
                )

    return _files(spark, folder).mapInArrow(scan, INDEX_SCHEMA)


def with_starts(records: DataFrame) -> DataFrame:
    """``records`` (``file``, ``offset``, ``n_tokens``) with ``start``, the number of token ids in all records before.

    Files follow each other by their part number, which has more digits from the 100,000th file on. Only one
    small row per file is ordered in one task.
    """
    part = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(part, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = records.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    index = records.withColumn("within", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(files, "file")
    return index.withColumn("start", F.col("before") + F.col("within")).drop("before", "within")


def write_index(spark: SparkSession, folder: str, index_folder: str) -> DataFrame:
    """Scan the record files of ``folder`` once and write their offset index as Parquet.

    Beside the place and content of a record the index has its ``start`` (see :func:`with_starts`).
    """
    scratch = scratch_path(spark, "record-scan")
    scan_records(spark, folder).write.parquet(scratch)
    with_starts(spark.read.parquet(scratch)).write.parquet(index_folder)
    return spark.read.parquet(index_folder)


def read_selected(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``token_ids`` of the records that ``wanted`` (rows of the index) points at.

    For shuffled reads: a file is fetched once, and only the wanted records are unpacked.
    """
    places = wanted.groupBy("file").agg(F.collect_list("offset").alias("offsets"))

    def pick(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, offsets in zip(batch.column("content"), batch.column("offsets").to_pylist()):
                found = [unframe(memoryview(content.as_buffer()), at)[:2] for at in offsets]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([doc_id for doc_id, _ in found], pa.int64()),
                    "token_ids": pa.array([ids.astype(np.int32) for _, ids in found], pa.list_(pa.int32())),
                })

    joined = _files(spark, folder).join(places, "file").select("content", "offsets")
    return joined.mapInArrow(pick, "doc_id long, token_ids array<int>")


def document_records(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write all documents as record files with their index and report each document as read back.

    ``start`` is the number of token ids before the document, ``n_tokens`` counts its end id, and
    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    folder = scratch_path(spark, "token-records")
    write_records(read_table(spark, root, "documents"), f"{folder}/records", path)
    index = write_index(spark, f"{folder}/records", f"{folder}/index")
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "n_bytes")
