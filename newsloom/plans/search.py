"""Full-text search over the whole archive: an index of words that is written once, and ranked matches from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.operators.lookup import broadcast_if_small
from newsloom.operators.topk import top_k_per_group
from newsloom.plans.inputs import Inputs
from newsloom.plans.people_jobs import message_texts, words_of
from newsloom.plans.threads import NODE
from newsloom.session import materialize, scratch_path

# Folders that postings are dealt into by their word. A search opens only those of its words.
BUCKETS = 64
# How fast repeated words stop to count, and how much a long message is marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
MATCHES = 10
# Searches are sent to all tasks up to this number of words.
MOST_SENT_WORDS = 1_000_000
# Words shared by a search and a message that one task adds up, on average.
SHARED_WORDS_A_TASK = 1_000_000
# Marks the ids of records without a usable one. It is the last character there is, so they sort last.
NO_ID = "\U0010ffff"


def bucket_of(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int").alias("bucket")


def write_index(messages: DataFrame, folder: str) -> None:
    """Index the words of ``messages`` (``newsgroup, msg_id, text``; ids are unique in a newsgroup) under ``folder``.

    ``messages`` gives each message a number. ``postings`` has a row per word and message number with the word's
    count ``f`` and the message's ``length`` in words, sorted by word within its bucket. ``words`` has how many
    messages use each word, and ``size`` the number of messages and their mean length.
    """
    sorted_words = F.array_sort(words_of(F.coalesce("text", F.lit("")))).alias("words")
    counted = materialize(messages.select(F.monotonically_increasing_id().alias("message"), *NODE, sorted_words))
    counted.select("message", *NODE).write.parquet(f"{folder}/messages")
    length = F.size("words").cast("long")
    counted.agg(F.count(F.lit(1)).alias("messages"), F.avg(length).alias("mean_length")).write.parquet(f"{folder}/size")
    # Equal words of a message stand together, so they are counted from where each begins, without a shuffle.
    begins = F.transform("words", lambda word, at: F.when(F.coalesce(word != F.get("words", at - 1), F.lit(True)), at))
    begun = counted.select("message", length.alias("length"), "words", F.array_compact(begins).alias("begins"))
    uses = F.transform("begins", lambda at, k: F.struct(
        F.get("words", at).alias("word"), (F.coalesce(F.get("begins", k + 1), F.size("words")) - at).cast("long").alias("f")
    ))
    postings = begun.select("message", "length", F.inline(uses))
    dealt = postings.select(bucket_of("word"), "word", "message", "f", "length").hint("rebalance", "bucket").sortWithinPartitions("bucket", "word")
    dealt.write.partitionBy("bucket").parquet(f"{folder}/postings")
    written = messages.sparkSession.read.schema(dealt.schema).parquet(f"{folder}/postings")
    written.groupBy("word").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/words")


def find_messages(searches: DataFrame, folder: str, matches: int = MATCHES) -> DataFrame:
    """``search, rank, newsgroup, msg_id, score``: the best messages for each of ``searches`` (``search, text``).

    A message scores for each distinct word that it shares with the search: more for rare words, less and
    less for repeats, and less in long messages. Equal scores go by newsgroup and id.

    The searched words of a message meet in one task, which scores it for all searches and passes on the best
    of its messages only: most messages share some word with most searches.
    """
    spark = searches.sparkSession
    wanted = searches.select("search", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
    known = wanted.join(spark.read.parquet(f"{folder}/words"), "word")
    terms = materialize(known.select("search", "word", "n", bucket_of("word")))
    blocks = 1 + (terms.agg(F.sum("n")).first()[0] or 0) // SHARED_WORDS_A_TASK
    terms = broadcast_if_small(terms, MOST_SENT_WORDS)
    size = spark.read.parquet(f"{folder}/size").first()
    rarity = F.log(1 + (size.messages - F.col("n") + 0.5) / (F.col("n") + 0.5))
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(size.mean_length))
    found = spark.read.schema("word string, message long, f long, length long, bucket int").parquet(f"{folder}/postings")
    searched = found.join(terms, ["bucket", "word"], "left_semi").select(
        F.pmod(F.xxhash64("message"), F.lit(blocks)).alias("block"), "message", "word", "f", "length"
    )
    scored = searched.repartition(blocks, "block").join(terms.drop("bucket"), "word").groupBy("search", "block", "message").agg(
        F.round(F.sum(rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + norm)), 6).alias("score")
    )
    # Equal scores all stay until their messages have names to go by.
    in_block = F.rank().over(Window.partitionBy("search", "block").orderBy(F.desc("score")))
    best = scored.withColumn("_place", in_block).filter(F.col("_place") <= matches)
    named = best.join(spark.read.parquet(f"{folder}/messages").hint("merge"), "message")
    ranked = top_k_per_group(named, ["search"], [F.desc("score"), F.asc("newsgroup"), F.asc("msg_id")], matches, salt_col="msg_id")
    return ranked.select("search", F.col("rank").cast("int").alias("rank"), *NODE, "score")


def search_archive(spark: SparkSession, root: str) -> DataFrame:
    """For each newsgroup description of the catalog the ten messages of all sources that match it best."""
    inputs, folder = Inputs(spark, root), scratch_path(spark, "word-index")
    made_up = F.coalesce("synthetic", F.lit(False)) & (F.col("source_kind") == "feed")
    msg_id = F.when(made_up, F.concat(F.lit(NO_ID), "msg_id")).otherwise(F.col("msg_id")).alias("msg_id")
    text = F.concat_ws("\n", "subject", "body").alias("text")
    write_index(message_texts(inputs, ["subject", "synthetic", "source_kind"]).select("newsgroup", msg_id, text), folder)
    catalog = inputs.table("group_catalog").select(F.col("newsgroup").alias("search"), F.col("description").alias("text"))
    found = find_messages(catalog, folder)
    msg_id = F.when(~F.col("msg_id").startswith(NO_ID), F.col("msg_id")).alias("msg_id")
    return found.select(F.col("search").alias("catalog_group"), "rank", "newsgroup", msg_id, "score")
