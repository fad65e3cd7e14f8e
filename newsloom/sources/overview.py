"""Feed sources: landed news-server overview records, group lists and catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OVERVIEW_COLUMNS = [
    "newsgroup",
    "position",
    "subject",
    "sender",
    "date",
    "msg_id",
    "references",
    "bytes",
    "lines",
    "xref",
]

OVERVIEW_FILE_SCHEMA = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("msg_id", T.StringType()),
        T.StructField("references", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("xref", T.StringType()),
    ]
)

CATALOG_FILE_SCHEMA = T.StructType(
    [T.StructField("newsgroup", T.StringType()), T.StructField("description", T.StringType())]
)


def read_overview_records(overview_rows: DataFrame) -> DataFrame:
    """Overview rows as feed messages; rows landed twice (equal in every column) collapse to one.

    Values are copied unchanged, NULLs included. A group's articles are one feed source.
    """
    distinct = overview_rows.select(*OVERVIEW_COLUMNS).dropDuplicates()
    return distinct.select(
        F.lit("feed").alias("source_kind"),
        F.col("newsgroup").alias("source_name"),
        *OVERVIEW_COLUMNS,
    )


def read_overview_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Landed overview rows from ``<root>/<group>/*.tsv`` dumps (tab separated, no quoting)."""
    rows = (
        spark.read.schema(OVERVIEW_FILE_SCHEMA)
        .option("sep", "\t")
        .option("quote", "")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.tsv")
        .csv(root)
    )
    group = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return rows.select(group.alias("newsgroup"), *[c for c in OVERVIEW_COLUMNS if c != "newsgroup"])


def read_group_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """A group-to-description catalog file: ``newsgroup<TAB>description`` per line."""
    return spark.read.schema(CATALOG_FILE_SCHEMA).option("sep", "\t").option("quote", "").csv(path)
