"""Spelling variants: words one edit apart, each led to the far more frequent word that it misspells.

A word's letters, without their order, form a multiset. One replaced letter changes two of its entries, one
added or missing letter changes one. The alphabet is dealt into parts, so two near words agree in all
parts but two, or but one. What is left of the letters after leaving out each choice of parts is an exact
signature: near words share at least one. Words meet in an equi-join on signatures and are then compared.

Tables of words grow with the corpus, and one of signatures has many rows for each word of a small file. Joins
of them have the hint ``merge``, so that none is collected by the driver to be broadcast.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.session import materialize
from newsloom.sources.tables import read_table

WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT = 6, 5
# A word stands for a near one if it occurs at least so many times as often.
FORM_RATIO = 5
PARTS = 6
# Letters by falling frequency in western languages, dealt out in turn so that parts weigh about the same.
FREQUENT_FIRST = "etaoinshrdlucmfwygpbvkxqjz"
ALPHABET = FREQUENT_FIRST + "".join(map(chr, range(0xC0, 0x100)))
LETTERS_OF_PART = [ALPHABET[k::PARTS] for k in range(PARTS)]


def word_occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``, one row for every run of letters of ``docs``, A to Z in lower case. A null
    text has none."""
    words = F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), F.lit(0))
    found = docs.select("doc_id", F.explode(words).alias("word"))
    return found.select("doc_id", F.translate("word", CAPITALS, SMALL).alias("word"))


def count_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of the distinct rows of ``words`` that are long and frequent enough."""
    counted = words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.filter(F.col("n") >= least_count)


def signatures(length: Column, left_out: int) -> Column:
    """A hash of ``length`` and of the sorted ``letters`` without those of each choice of ``left_out`` parts."""
    choices = enumerate(combinations(LETTERS_OF_PART, left_out))
    return F.array(*[F.xxhash64(length, F.lit(k), F.translate("letters", "".join(parts), "")) for k, parts in choices])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: every two words of ``vocabulary`` (``word``, ``n``; distinct) that differ
    by one added, missing or replaced character, in both directions."""
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    size = F.length("word")
    # One replaced letter leaves the first or the second half of a word as it was.
    half = F.floor(size / 2).cast("int")
    parts = vocabulary.select(
        "word", "n", letters.alias("letters"), size.alias("size"),
        F.hash(F.left("word", half)).alias("head"), F.hash(F.right("word", size - half)).alias("tail"),
    )
    even = parts.select("word", "n", "head", "tail", F.explode(signatures(F.col("size"), 2)).alias("signature"))
    short = parts.select("word", "n", F.explode(signatures(F.col("size"), 1)).alias("signature"))
    long = parts.select("word", "n", F.explode(signatures(F.col("size") - 1, 1)).alias("signature"))
    met = F.col("a.signature") == F.col("b.signature")
    one_edit = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    half_alike = (F.col("a.head") == F.col("b.head")) | (F.col("a.tail") == F.col("b.tail"))
    chosen = [F.struct("a.word", "a.n").alias("a"), F.struct("b.word", "b.n").alias("b")]
    replaced = even.alias("a").join(even.alias("b").hint("merge"), met & (F.col("a.word") < F.col("b.word")) & half_alike & one_edit)
    added = short.alias("a").join(long.alias("b").hint("merge"), met & one_edit)
    pairs = replaced.select(*chosen).unionByName(added.select(*chosen)).distinct()
    both = F.explode(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")
    return pairs.select(both).select("p.a.word", F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each round doubles the steps taken; frequencies rise
    with every step, so there are no circles and few rounds."""
    ends = materialize(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(ends.join(onward.hint("merge"), "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        if step.filter("moved").isEmpty():
            return ends
        ends = step.drop("moved")


def group_spellings(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """The distinct words of ``words`` (``word``, one row per occurrence; nulls don't count) with their spellings.

    ``form`` is the most frequent word one edit away (of equal ones the first in code-point order) if it occurs
    ``ratio`` times as often or more, else null. ``root`` follows forms to the last. ``n`` counts the word,
    ``n_near`` all words one edit away, ``form_n`` the form.
    """
    vocabulary = materialize(count_words(words, least_length, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("below"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.below") >= ratio * F.col("n")
    forms = vocabulary.join(near.hint("merge"), "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.below")).alias("form_n"),
    )
    forms = materialize(forms)
    return forms.join(follow_forms(forms).hint("merge"), "word").select("word", "form", "root", "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The spelling groups of all words of the documents."""
    return group_spellings(word_occurrences(read_table(spark, root, "documents")))
