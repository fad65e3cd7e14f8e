"""From raw documents to token ids: the stages that make a training corpus, each on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm import bpe, fertility, mixing, pii, simhash
from newsloom.session import scratch_path
from newsloom.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or split into tokens unlike their language."""
    return fertility.good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in three bits or fewer."""
    return simhash.one_of_each(docs, shingle_words=3, max_distance=3)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in place of each piece of it."""
    return pii.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to two passes, so that the largest weighs less, and place them in blocks."""
    return mixing.placed_documents(docs)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with its block and place in the training order, and written in that order.
    Files need not be read back as they were written; the two columns restore it."""
    return bpe.encode_documents(mixing.in_training_order(docs), keep=mixing.PLACES)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_copies),
    ("personal data", remove_personal_data),
    ("source mixing", mix_sources),
    ("token encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Each result is written, so a lost executor costs one stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = scratch_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
