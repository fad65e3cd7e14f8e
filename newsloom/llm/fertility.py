"""Document quality by how a public vocabulary splits the text.

Junk breaks into more and rarer tokens than prose of its language, or into the same few again and again.
Characters per token, the share of byte tokens and the entropy of the tokens are compared with stated
limits for any text, and with narrower bands that the corpus sets for each language and script.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from newsloom.llm.pieces import PieceMemory, blocks
from newsloom.llm.vocabularies import PIECE_BPE, vocabulary_file
from newsloom.session import materialize
from newsloom.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
REPEAT_WINDOW = 5
# Plain rules: a text of fewer words, or with a larger percentage of repeated words, fails at once.
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
# Tokens over which entropy is taken, so that it doesn't depend on the length of a text.
ENTROPY_TOKENS = 64
# Half the width of a band in standard deviations, and the number of texts at which it is twice as wide as
# the texts alone would make it.
BAND_WIDTH, DOUBLE_WIDTH_TEXTS = 3.0, 20
GROUP = ["band_lang", "other_script"]
GROUP_PARTS = 64
# First bytes of UTF-8 letters from Greek on. Vocabularies have few pieces for many of these scripts.
OTHER_SCRIPTS = bytes([*range(0xCE, 0xE2), *range(0xE3, 0xEE)])

MEASURES = ("chars_per_token", "byte_share", "entropy")
MEASURE_SCHEMA = (
    "doc_id long, lang string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " word_bytes long, n_other_script long, n_tokens long, chars_per_token double, byte_share double, entropy double"
)


class Vocabulary:
    """A public sentence-piece vocabulary, asked once for each distinct word."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(self.processor.get_piece_size())])
        self._words = PieceMemory(self._encode_words)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        found = self.processor.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
        return [np.array(ids, "<u4").tobytes() for ids in found]

    def encode(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Token ids of texts given as words; every word is encoded on its own."""
        return [np.frombuffer(ids, "<u4") for ids in self._words.encode(texts)]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """A vocabulary file, loaded once per Python process."""
    return Vocabulary(path)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in windows of ``window`` words that the text holds twice or more."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(starts, np.uint64)
    for k in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + starts]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    # Equal hashes only name the candidates; the words themselves decide.
    likely = np.unique(np.concatenate([order[1:][same], order[:-1][same]])).tolist()
    found = Counter(tuple(words[i : i + window]) for i in likely)
    covered = np.zeros(len(words) + 1, np.int64)
    for i in likely:
        if found[tuple(words[i : i + window])] > 1:
            covered[i] += 1
            covered[i + window if i + window < len(covered) else -1] -= 1
    return int((covered[:-1].cumsum() > 0).sum())


def text_counts(data: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a UTF-8 text."""
    visible = data.translate(None, WHITE_SPACE)
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(visible.decode("utf-8", "replace")),
        len(visible) - len(visible.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def token_measures(ids: np.ndarray, n_chars: int, is_byte: np.ndarray) -> tuple[float, float, float] | tuple[None, None, None]:
    """Characters per token, share of byte tokens, and token entropy from 0 (all alike) to 1 (all
    different), the mean over even windows of about ENTROPY_TOKENS tokens; nulls for fewer than two tokens."""
    n = len(ids)
    if n < 2:
        return None, None, None
    windows = max(1, round(n / ENTROPY_TOKENS))
    window = np.arange(n) * windows // n
    sizes = np.bincount(window)
    found, counts = np.unique(window * len(is_byte) + ids, return_counts=True)
    repeats = np.bincount(found // len(is_byte), counts * np.log(counts)) / sizes
    return n_chars / n, float(is_byte[ids].mean()), float((1 - repeats / np.log(sizes)).mean())


def measure_documents(docs: DataFrame, path: str | None = None, carry: bool = False) -> DataFrame:
    """Counts and token measures of every row of ``docs`` (``doc_id``, ``text``, ``lang``); a null text
    counts as empty. With ``carry`` the column ``document`` holds the whole row."""
    path = vocabulary_file(path, PIECE_BPE)
    schema = StructType.fromDDL(MEASURE_SCHEMA)
    names = schema.fieldNames()
    carried = ["document"] if carry else []

    def measure(batches):
        vocab = vocabulary(path)
        for batch in batches:
            rows = []
            for block in blocks([text or "" for text in batch.column("text").to_pylist()]):
                data = [text.encode() for text in block]
                words = [d.split() for d in data]
                for d, w, ids in zip(data, words, vocab.encode(words)):
                    counts = text_counts(d, w)
                    other = len(d) - len(d.translate(None, OTHER_SCRIPTS))
                    rows.append((*counts, sum(map(len, w)), other, len(ids), *token_measures(ids, counts[1], vocab.is_byte)))
            columns = [pa.array(c, pa.int64() if k < 8 else pa.float64()) for k, c in enumerate(zip(*rows))]
            if rows:
                columns = [*map(batch.column, names[:3]), *columns, *map(batch.column, carried)]
                yield pa.RecordBatch.from_arrays(columns, names + carried)

    text = F.col("text").cast("string")
    chosen = [F.col("doc_id").cast("long"), text.alias("text"), F.col("lang").cast("string"), F.xxhash64(text).alias("text_hash")]
    if carry:
        chosen.append(F.struct(*docs.columns).alias("document"))
        schema = StructType([*schema.fields, StructField("document", docs.schema)])
    return docs.select(*chosen).mapInArrow(measure, schema)


def stated_limits() -> dict[str, tuple[Column, Column]]:
    """Least and greatest value of each measure in clean text of any language, wider for short texts.

    Prose in Latin letters has more than 1.5 bytes to a token, numbers and random characters have fewer. In
    other scripts a letter may take a token for each of its bytes, of which the first ones repeat.
    """
    n = F.greatest("n_tokens", F.lit(1))
    latin_least = (1.5 - 4 / F.sqrt(n)) * F.col("word_chars") / F.greatest("word_bytes", F.lit(1))
    return {
        "chars_per_token": (F.when(F.col("other_script"), 0.2).otherwise(latin_least), F.lit(float("inf"))),
        "byte_share": (F.lit(0.0), F.when(F.col("other_script"), 1.0).otherwise(0.2 + 8 / n)),
        "entropy": (F.when(F.col("other_script"), 0.65).otherwise(0.775) - 1 / F.sqrt(n), F.lit(1.0)),
    }


def least_reach() -> dict[str, tuple[float, Column]]:
    """For each measure the least deviation of a single token, which chance alone causes, and how far clean
    texts of one language lie apart whatever their length, as their subjects and styles differ."""
    return {
        "chars_per_token": (0.9, 0.25 * F.col("chars_per_token_middle")),
        "byte_share": (0.0, 0.1 + 8 / F.greatest("n_tokens", F.lit(1))),
        "entropy": (0.2, F.lit(0.02)),
    }


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the columns of their group. Most texts may be of one group, so each is dealt out in parts."""
    part = F.pmod(F.xxhash64("text_hash", "n_tokens", "doc_id"), F.lit(GROUP_PARTS)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))).alias("band_part")
    joined = rows.withColumn("band_part", part).join(groups.select("*", copies), [*GROUP, "band_part"], "left")
    return joined.drop("band_part")


def judge_documents(measured: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or repeat themselves. Any other document is kept if each
    token measure lies within the stated limits and within the band of its language and script.

    A band lies around the median. The mean over n tokens varies by the deviation of one token over the root
    of n, so quartiles of the distance times that root give a deviation for texts of every length. A band
    reaches BAND_WIDTH of them to both sides, and further the fewer texts it rests on. Copies of a text
    count once. Documents without a language are a language of their own.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumns({
        "base_failed": failed,
        "band_lang": F.coalesce("lang", F.lit("")),
        "other_script": 2 * F.col("n_other_script") > F.col("word_chars"),
    })
    texts = judged.filter(~F.col("base_failed")).dropDuplicates([*GROUP, "text_hash"])
    texts = materialize(texts.select(*GROUP, "text_hash", "n_tokens", "doc_id", *MEASURES))
    middles = [F.percentile_approx(m, 0.5).alias(f"{m}_middle") for m in MEASURES]
    groups = materialize(texts.groupBy(*GROUP).agg(F.count("*").alias("n_texts"), *middles))
    distances = [F.percentile_approx((F.col(m) - F.col(f"{m}_middle")) * F.sqrt("n_tokens"), [0.25, 0.75]).alias(f"{m}_quartiles") for m in MEASURES]
    spreads = _with_group(texts, groups).groupBy(*GROUP).agg(*distances)
    joined = _with_group(judged, groups.join(spreads, GROUP))
    outside, limits, reaches = F.lit(False), stated_limits(), least_reach()
    for measure in MEASURES:
        least_deviation, apart = reaches[measure]
        quartiles, middle = F.col(f"{measure}_quartiles"), F.col(f"{measure}_middle")
        # The quartiles of a normal distribution are 1.349 standard deviations apart.
        deviation = F.greatest(F.lit(least_deviation), (quartiles[1] - quartiles[0]) / 1.349)
        reach = (BAND_WIDTH * deviation / F.sqrt(F.greatest("n_tokens", F.lit(1))) + apart) * (1 + DOUBLE_WIDTH_TEXTS / F.col("n_texts"))
        for least, most in (limits[measure], (middle - reach, middle + reach)):
            outside = outside | F.coalesce(~F.col(measure).between(least, most), F.lit(False))
    return joined.select(*measured.columns, "base_failed", (~F.col("base_failed") & ~outside).alias("kept"))


def document_quality(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Counts, token measures and verdict for every document."""
    measured = materialize(measure_documents(read_table(spark, root, "documents"), path))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge_documents(measured).select(*columns, "lang", "n_tokens", *MEASURES)


def good_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The rows of ``docs`` that are kept, each by its own verdict, whatever ids it has or shares."""
    return judge_documents(materialize(measure_documents(docs, path, carry=True))).filter("kept").select("document.*")
