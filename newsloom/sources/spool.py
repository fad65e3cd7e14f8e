"""Spool sources: one old news article per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PERMISSION_MARKER = ".TARDIRPERMS_"


def read_spool_articles(spool_files: DataFrame) -> DataFrame:
    """Spool rows as messages, skipping tar permission files; spool arrival order is by path.

    Every article gets position 1, and its path is the source name. Unparseable binary files are kept
    here and rejected later.
    """
    return spool_files.filter(~F.col("path").contains(PERMISSION_MARKER)).select(
        F.lit("spool").alias("source_kind"),
        F.col("path").alias("source_name"),
        F.lit(1).cast("long").alias("position"),
        F.col("content"),
    )


def read_spool_tree(spark: SparkSession, root: str) -> DataFrame:
    """Landed spool rows ``(path, content)`` from a directory tree with one article per file.

    Paths are relative to ``root``. The binary file source lists the tree on the executors' file
    system; note it skips names that start with ``_`` or ``.`` and empty files.
    """
    prefix = root.rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    relative = F.regexp_replace(F.col("path"), r"^file:", "")
    return files.select(
        F.substring_index(relative, prefix.replace("file:", ""), -1).alias("path"),
        F.col("content"),
    )
