"""Small frames built inside tests: raw records, zone tables and state rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ZONES = [("EST", -5 * 3600), ("EDT", -4 * 3600), ("CEST", 2 * 3600), ("PST", -8 * 3600), ("IST", 19800), ("GMT", 0)]


def zones(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ZONES, "abbr string, offset_seconds int")


def mbox_records(spark: SparkSession, rows: list[tuple[str, int, bytes]]) -> DataFrame:
    return spark.createDataFrame(rows, "file_path string, position long, record binary")


def spool_files(spark: SparkSession, rows: list[tuple[str, bytes]]) -> DataFrame:
    return spark.createDataFrame(rows, "path string, content binary")


def by_key(df: DataFrame, key: str = "position") -> dict:
    return {row[key]: row for row in df.collect()}
