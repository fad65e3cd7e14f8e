"""Scoring text with a log-bilinear language model.

The model predicts the next word's class from the two classes before it: each context class has a vector
per position, their sum is compared with a vector per target class, and a softmax gives normalised
probabilities. Frequent words are classes of their own; the others share classes by their last letters,
and inside a class a word counts by its frequency. Counts come from the whole training text, so training
needs no sample of it: noise-contrastive estimation runs on the counts, with exact expectations.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.pieces import blocks
from newsloom.session import materialize
from newsloom.sources.tables import read_table

# The end of a text as a token; no word is empty.
END = b""
CLASSES = 64
SHARED_CLASSES = 16
# Most frequent words whose counts every worker holds; the others are looked up by a join.
KNOWN_WORDS = 200_000
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
DIMENSIONS, STEPS, NOISE_RATIO, STEP_SIZE = 16, 300, 8, 0.05


def tokens(text: str | None) -> list[bytes]:
    """The words of ``text``, parted by ASCII white space and with A-Z in lower case, and one end."""
    return [*(text or "").encode().lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each token occurs in the column ``text``."""

    def count(batches):
        counts: Counter[bytes] = Counter()

        def flush():
            rows = pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})
            counts.clear()
            return rows

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(tokens(text))
                if len(counts) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    return texts.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """At most ``most`` of the words in ``counts``, by descending frequency: all those above a threshold.

    The threshold is chosen first, so no more than the result comes to the driver.
    """
    thresholds = sorted({math.ceil(1.1**k) for k in range(420)})
    reached = counts.agg(*[F.count_if(F.col("n") >= t).alias(str(t)) for t in thresholds]).first()
    least = next(t for t, words in zip(thresholds, reached) if words <= most)
    return counts.filter(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])


def shared_class(word: bytes) -> int:
    """The class, counted from 0, of a word that has none of its own."""
    return zlib.crc32(word[-2:]) % SHARED_CLASSES


class Lexicon(dict):
    """Number of each known word by descending frequency. Other words get ``len(self)`` plus their shared class."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + shared_class(word)


@dataclass
class ClassModel:
    """The known words with their counts, and log10 probabilities of a class after two others.

    Classes are SHARED_CLASSES shared ones first, then one for each of the most frequent tokens.
    """

    words: list[bytes]
    counts: np.ndarray
    table: np.ndarray | None = None

    def __post_init__(self):
        self.lexicon = Lexicon({word: k for k, word in enumerate(self.words)})
        own = CLASSES - SHARED_CLASSES
        of_known = [SHARED_CLASSES + k if k < own else shared_class(word) for k, word in enumerate(self.words)]
        self.class_of = np.array([*of_known, *range(SHARED_CLASSES)], np.int64)
        self.end_class = int(self.class_of[self.lexicon[END]])

    def __reduce__(self):
        return ClassModel, (self.words, self.counts, self.table)

    def numbers(self, text_tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.lexicon.__getitem__, text_tokens), np.int64, len(text_tokens))

    def cells(self, numbers: np.ndarray) -> np.ndarray:
        """Where the class table has each token of a text, which begins as if after two ends."""
        classes = np.concatenate([[self.end_class] * 2, self.class_of[numbers]])
        return (classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:]


def class_counts(texts: DataFrame, model: ClassModel) -> np.ndarray:
    """How often each class follows each two others in the column ``text``, as contexts x classes.

    Every task sums its texts up first, and the result has a fixed size.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def count(batches):
        found = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for block in blocks([text or "" for text in batch.column("text").to_pylist()]):
                cells = [shared.value.cells(shared.value.numbers(tokens(text))) for text in block]
                found += np.bincount(np.concatenate(cells), minlength=len(found))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(used, pa.int64()), "n": pa.array(found[used], pa.int64())})

    cells = texts.select(F.col("text").cast("string")).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    rows = cells.toPandas()
    table = np.zeros(CLASSES**3)
    table[rows["cell"].to_numpy(np.int64)] = rows["n"]
    return table.reshape(-1, CLASSES)


def train(counts: np.ndarray, seed: int = 7) -> np.ndarray:
    """Fit the log-bilinear model to ``counts`` (contexts x classes) and return log10 probabilities.

    Noise-contrastive estimation: the model learns to tell each observed class from NOISE_RATIO drawn from
    the overall distribution. Both expectations are taken exactly over the counts. Without any counts all
    classes are equally likely.
    """
    classes = counts.shape[1]
    total = counts.sum()
    if not total:
        return np.full(counts.shape, -np.log10(classes))
    random = np.random.default_rng(seed)
    noise = (counts.sum(axis=0) + 1) / (total + classes)
    seen = counts / total
    contrast = NOISE_RATIO * seen.sum(axis=1, keepdims=True) * noise
    first, second = np.divmod(np.arange(classes * classes), classes)
    older, newer, target = (random.normal(0, 0.1, (classes, DIMENSIONS)) for _ in range(3))
    weights = [older, newer, target, np.log(noise)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        context = weights[0][first] + weights[1][second]
        scores = context @ weights[2].T + weights[3]
        real = 1 / (1 + np.exp(np.log(NOISE_RATIO * noise) - scores))
        error = contrast * real - seen * (1 - real)
        of_context = (error @ weights[2]).reshape(classes, classes, DIMENSIONS)
        slopes = [of_context.sum(axis=1), of_context.sum(axis=0), error.T @ context, error.sum(axis=0)]
        for k, slope in enumerate(slopes):
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope**2
            scale = np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8
            weights[k] = weights[k] - STEP_SIZE * means[k] / (1 - 0.9**step) / scale
    scores = (weights[0][first] + weights[1][second]) @ weights[2].T + weights[3]
    peak = scores.max(axis=1, keepdims=True)
    return (scores - peak - np.log(np.exp(scores - peak).sum(axis=1, keepdims=True))) / np.log(10)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Unigram and model scores of every row of ``docs`` (``doc_id``, ``text``), learnt from those for which
    ``held_out`` is false.

    ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens, with c a token's count, N all tokens
    and V the distinct ones of the training texts. ``score`` is the model's log10 probability of the text.
    Null and empty texts are one end token; rows without an id are scored like others; a null ``held_out``
    counts as false. Without training texts both scores still are probabilities.
    """
    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = chosen.filter(~F.col("held_out")).select("text")
    counts = materialize(word_counts(training))
    n_tokens, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = most_frequent(counts, KNOWN_WORDS)
    model = ClassModel([bytes(w) for w in known["word"]], known["n"].to_numpy(np.int64))
    model.table = train(class_counts(training, model)).ravel()

    # In a shared class a word has its count plus one of the class's total; one place is for unseen words.
    own = [bytes(w) for w in model.words[: CLASSES - SHARED_CLASSES]]
    rare = counts.filter(~F.col("word").isin(own)) if own else counts
    last_letters = F.expr("substring(word, greatest(length(word) - 1, 1), 2)")
    totals = rare.groupBy((F.crc32(last_letters) % SHARED_CLASSES).alias("class")).agg(F.sum(F.col("n") + 1).alias("n"))
    class_size = np.ones(SHARED_CLASSES)
    for row in totals.collect():
        class_size[row["class"]] += row["n"]
    shared = docs.sparkSession.sparkContext.broadcast((model, np.log10(class_size)))

    def score(batches):
        model, log_size = shared.value
        size, log_count = len(model.words), np.log10(np.append(model.counts, np.zeros(SHARED_CLASSES)) + 1)
        within = np.where(model.class_of < SHARED_CLASSES, log_count - log_size[np.minimum(model.class_of, SHARED_CLASSES - 1)], 0)
        for batch in batches:
            rows, rare_words = [], []
            for text in batch.column("text").to_pylist():
                found = tokens(text)
                numbers = model.numbers(found)
                unknown = np.flatnonzero(numbers >= size)
                rare_words.append([found[i] for i in unknown.tolist()])
                by_model = model.table[model.cells(numbers)].sum() + within[numbers].sum()
                rows.append((len(found), len(found) - len(unknown), log_count[numbers].sum(), by_model))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "n_tokens": pa.array(columns[0], pa.int64()), "n_known": pa.array(columns[1], pa.int64()),
                "log_counts": pa.array(columns[2], pa.float64()), "by_model": pa.array(columns[3], pa.float64()),
                "rare_words": pa.array(rare_words, pa.list_(pa.binary())),
            })

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, by_model double, rare_words array<binary>"
    # The row number is written with the rows, so it names the same row in both uses.
    scored = materialize(chosen.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    rare_counts = scored.select("row", F.explode("rare_words").alias("word")).join(counts, "word")
    rare_sums = rare_counts.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * float(np.log10(n_tokens + n_distinct + 1))).alias("base_score"),
        (F.col("by_model") + more).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document; a seventh of them, chosen by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, root, "documents"), held_out)
