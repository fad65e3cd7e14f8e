"""Drawing documents that read like a target: importance weights over hashed runs of words.

A run of one to three words falls into one of a fixed number of buckets. A bucket that the target fills more
than the corpus raises the weight of a document, and chance added to the weights makes the highest scores
a weighted sample without replacement.

Line ends part words, so texts are cut into lines. Lines repeat in a corpus (menus, notices, signatures), so
the runs inside equal lines of a block of texts are hashed once and multiplied by their occurrences; only the
runs that cross a line end are added text by text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from newsloom.llm.pieces import blocks, cycle_search_paused
from newsloom.operators.sequence import number_within_groups
from newsloom.session import materialize
from newsloom.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
CHANCE_SEED = 42
# Every ASCII character but letters and digits parts words; capital ASCII letters become small.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

SCORE_SCHEMA = "doc_id long, n_words long, n_features long, weight long"


def run_buckets(words: list[bytes], owner: np.ndarray, text: np.ndarray, inside: bool) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of ``words``, and the position of each run's first word.

    ``owner`` numbers the line of each word and ``text`` its text. With ``inside`` only runs within one line
    are taken, otherwise only those that cross a line end of their text.
    """
    following = [b" " + word for word in words]
    hashes = list(map(crc32, words))
    buckets, firsts = [], []
    for extra in range(LONGEST_RUN):
        if extra:
            # The checksum of a longer run goes on from that of the run without its last word.
            hashes = list(map(crc32, following[extra:], hashes))
        n = max(len(words) - extra, 0)
        same_line = owner[:n] == owner[extra:]
        taken = same_line if inside else ~same_line & (text[:n] == text[extra:])
        buckets.append(np.array(hashes, np.int64)[taken] % BUCKETS)
        firsts.append(np.flatnonzero(taken))
    return np.concatenate(buckets), np.concatenate(firsts)


@dataclass
class Runs:
    """The runs of some texts: those inside distinct lines, which line stands in which text, and the rest."""

    n_words: np.ndarray
    line_buckets: np.ndarray
    line_of_bucket: np.ndarray
    line: np.ndarray
    text_of_line: np.ndarray
    seam_buckets: np.ndarray
    text_of_seam: np.ndarray

    def bucket_counts(self) -> np.ndarray:
        """How many runs of all texts fall into each bucket."""
        occurrences = np.bincount(self.line)
        inside = np.bincount(self.line_buckets, occurrences[self.line_of_bucket], BUCKETS)
        return (inside + np.bincount(self.seam_buckets, minlength=BUCKETS)).astype(np.int64)

    def weights(self, gains: np.ndarray) -> np.ndarray:
        """The sum of ``gains`` over the runs of each text. Sums stay exact below 2**53."""
        n = len(self.n_words)
        of_line = np.bincount(self.line_of_bucket, gains[self.line_buckets], self.line.max(initial=-1) + 1)
        inside = np.bincount(self.text_of_line, of_line[self.line], n)
        return (inside + np.bincount(self.text_of_seam, gains[self.seam_buckets], n)).astype(np.int64)


def find_runs(texts: list[bytes]) -> Runs:
    """All runs of words of UTF-8 ``texts``."""
    lines = [text.split(b"\n") for text in texts]
    numbers: dict[bytes, int] = {}
    line = np.array([numbers.setdefault(each, len(numbers)) for each in chain.from_iterable(lines)], np.int64)
    text_of_line = np.repeat(np.arange(len(texts)), list(map(len, lines)))
    split = [each.translate(FOLD).split() for each in numbers]
    size = np.array(list(map(len, split)), np.int64)
    words = list(chain.from_iterable(split))
    owner = np.repeat(np.arange(len(split)), size)
    line_buckets, firsts = run_buckets(words, owner, np.zeros(len(words)), inside=True)

    # A run that crosses a line end has words from the first or last two of its lines only.
    reach = LONGEST_RUN - 1
    near = np.minimum(size[line], 2 * reach)
    place = np.repeat(np.arange(len(line)), near)
    offset = np.arange(len(place)) - np.repeat(near.cumsum() - near, near)
    start = (size.cumsum() - size)[line][place]
    from_end = start + size[line][place] - near[place] + offset
    chosen = np.where(offset < reach, start + offset, from_end)
    text_of_word = text_of_line[place]
    seam_words = [words[i] for i in chosen.tolist()]
    seam_buckets, seam_firsts = run_buckets(seam_words, place, text_of_word, inside=False)
    n_words = np.bincount(text_of_line, size[line], len(texts)).astype(np.int64)
    return Runs(n_words, line_buckets, owner[firsts], line, text_of_line, seam_buckets, text_of_word[seam_firsts])


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many runs of all rows of ``texts`` (``text``) fall into each bucket.

    Every task sends one number per bucket at most, so no text is shuffled.
    """

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text").to_pylist()):
                with cycle_search_paused():
                    total += find_runs(block).bucket_counts()
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

    counted = texts.select(text_bytes()).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():
        total[row.bucket] = row.n
    return total


def text_bytes() -> Column:
    """The column ``text`` as UTF-8; a null text is empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket how much likelier it is in the target than in the corpus, in thousandths of a nat."""
    ratio = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio))


def weigh_documents(docs: DataFrame, gains: np.ndarray, carry: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs) and ``weight`` (summed gains) of every row of ``docs``.
    With ``carry`` the column ``document`` holds the whole row."""
    schema = StructType.fromDDL(SCORE_SCHEMA)
    carried = ["document"] if carry else []

    def weigh(batches):
        for batch in batches:
            sizes, weights = [], []
            for block in blocks(batch.column("text").to_pylist()):
                with cycle_search_paused():
                    runs = find_runs(block)
                sizes.append(runs.n_words)
                weights.append(runs.weights(gains))
            if sizes:
                n = np.concatenate(sizes)
                features = sum(np.maximum(n - extra, 0) for extra in range(LONGEST_RUN))
                columns = [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in (n, features, np.concatenate(weights))]]
                yield pa.RecordBatch.from_arrays([*columns, *map(batch.column, carried)], [*schema.fieldNames()[:4], *carried])

    chosen = [F.col("doc_id").cast("long"), text_bytes()]
    if carry:
        chosen.append(F.struct(*docs.columns).alias("document"))
        schema = StructType([*schema.fields, StructField("document", docs.schema)])
    return docs.select(*chosen).mapInArrow(weigh, schema)


def chance() -> Column:
    """A Gumbel value in thousandths that depends on ``doc_id`` alone (a missing id counts as an empty one)."""
    named = F.concat(F.lit(f"{CHANCE_SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def score_documents(docs: DataFrame, target: DataFrame, carry: bool = False) -> DataFrame:
    """``weigh_documents`` with ``score``, by which to draw documents that read like ``target`` (``text``)."""
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    return weigh_documents(docs, gains, carry).withColumn("score", F.col("weight") + chance())


def rank_drawn(scored: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the drawn documents from the highest score on, else null.

    Of the documents with LEAST_WORDS words or more, ``percent`` in a hundred are drawn (rounded down). Equal
    scores go by the smaller id, repeated ids by the number of words.
    """
    entered = scored.filter(F.col("n_words") >= LEAST_WORDS).withColumn("_below", -F.col("score"))
    drawn = entered.count() * percent // 100
    ranked = number_within_groups(entered, [], ["_below", "doc_id", "n_words"], "rank").drop("_below")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long"))
    others = scored.filter(F.col("n_words") < LEAST_WORDS).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others)


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """The rows of ``docs`` that are drawn. Rows that repeat the last drawn id and score are drawn with it."""
    scored = materialize(score_documents(docs, target, carry=True))
    ranked = rank_drawn(scored.drop("document"), percent)
    last = ranked.filter(F.col("rank").isNotNull()).agg(F.max_by(F.struct("score", "doc_id"), "rank").alias("last")).first()[0]
    if last is None:
        return docs.limit(0)
    score, doc_id = F.lit(last.score), F.lit(last.doc_id).cast("long")
    # Missing ids come first among equal scores.
    tied = (F.col("score") == score) & F.coalesce(F.col("doc_id") <= doc_id, F.col("doc_id").isNull())
    return scored.filter((F.col("n_words") >= LEAST_WORDS) & ((F.col("score") > score) | tied)).select("document.*")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Weight, score and rank of every document, drawn to read like the benchmark texts."""
    scored = materialize(score_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")))
    return rank_drawn(scored).select("doc_id", "n_features", "weight", "score", "rank")
