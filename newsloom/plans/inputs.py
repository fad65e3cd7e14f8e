"""Named input tables of a landed archive folder, read lazily."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from newsloom.plans import messages
from newsloom.session import ensure_utc
from newsloom.sources.tables import read_table

# The load time stamped on rows written by a load, unless the caller gives another.
DEFAULT_PROCESSED_AT = dt.datetime(2026, 3, 4, 0, 0, 0)


class Inputs:
    """The tables under one folder: raw inputs, state and metric tables, and the stored archive.

    ``tables`` gives frames that take the place of the files of that name.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.root = root
        self.tables = tables or {}

    def table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.root, name)

    @cached_property
    def zones(self) -> DataFrame:
        return self.table("tz_abbrevs")

    def mbox(self) -> DataFrame:
        """mbox messages, parsed and cleaned."""
        return messages.mbox_messages(self.table("mbox_records"), self.zones)

    def spool(self) -> DataFrame:
        return messages.spool_messages(self.table("spool_files"), self.zones)

    def mbox_and_spool(self) -> DataFrame:
        return messages.mbox_and_spool_messages(self.table("mbox_records"), self.table("spool_files"), self.zones)

    def feed(self) -> DataFrame:
        return messages.feed_messages(self.table("overview_rows"), self.zones)
