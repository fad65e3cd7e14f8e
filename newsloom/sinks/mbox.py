"""Messages written as gzipped mbox files, one per newsgroup and year, that mail programs and the mbox load can read."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE = "From archive Thu Jan  1 00:00:00 1970\n"


def header(name: str, value: Column) -> Column:
    """A header line, nothing for a NULL value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\n")), F.lit(""))


def base64_text(value: Column) -> Column:
    """The UTF-8 bytes of a text in base64, without line ends."""
    return F.regexp_replace(F.base64(F.encode(value, "UTF-8")), r"\s", "")


def encoded(value: Column) -> Column:
    """Text as one encoded word, which keeps every character and outer spaces; an empty text stays empty."""
    return F.when(value == "", value).otherwise(F.concat(F.lit("=?utf-8?B?"), base64_text(value), F.lit("?=")))


def mbox_text(messages: DataFrame) -> Column:
    """Each message as it stands in an mbox file. Bodies are in base64, so no line of them can look like an envelope."""
    references = F.when(F.size("ref_ids") > 0, F.array_join("ref_ids", " "))
    body = base64_text(F.coalesce("body", F.lit("")))
    return F.concat(
        F.lit(ENVELOPE),
        header("Message-ID", F.col("msg_id")),
        header("Date", F.date_format("posted_at", "d MMM yyyy HH:mm:ss '+0000'")),
        header("From", encoded(F.col("sender"))),
        header("Subject", encoded(F.col("subject"))),
        header("References", references),
        F.lit("MIME-Version: 1.0\nContent-Type: text/plain; charset=utf-8\nContent-Transfer-Encoding: base64\n\n"),
        F.regexp_replace(body, "(.{76})", "$1\n"),
        F.lit("\n"),
    )


def write_mbox_files(messages: DataFrame, folder: str) -> None:
    """Write ``messages`` to ``<newsgroup>.<year>0101.mbox.gz`` files in the new ``folder``, in order of time.

    ``messages`` has ``newsgroup, msg_id, posted_at, subject, sender, ref_ids, body``; a message without an id is
    written without one. Spark names the files it writes itself, so they are written to a folder of their own
    and moved to their names, one rename for each; that folder is removed again. A gzip file is written by
    one task, so the largest newsgroup's busiest year sets the time that this takes.
    """
    spark = messages.sparkSession
    file = F.concat(F.col("newsgroup"), F.lit("."), F.date_format("posted_at", "yyyy"), F.lit("0101.mbox.gz"))
    rows = messages.select(file.alias("file"), "posted_at", "msg_id", mbox_text(messages).alias("value"))
    ordered = rows.repartition("file").sortWithinPartitions("file", "posted_at", "msg_id").select("file", "value")
    parts = f"{folder}/_parts"
    ordered.write.partitionBy("file").option("compression", "gzip").text(parts)
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(parts).getFileSystem(spark._jsc.hadoopConfiguration())
    for found in store.globStatus(path(f"{parts}/file=*/part-*")):
        name = unquote(found.getPath().getParent().getName().removeprefix("file="))
        if not store.rename(found.getPath(), path(folder, name)):
            raise OSError(f"could not name {folder}/{name}")
    store.delete(path(parts), True)
