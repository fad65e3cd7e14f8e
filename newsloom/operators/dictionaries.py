"""Per-newsgroup dictionaries (subjects, senders) and header ids that continue stored numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.sequence import number_within_groups


def group_bases(stored_headers: DataFrame, id_col: str, out_col: str = "_base") -> DataFrame:
    """Highest stored value of ``id_col`` per newsgroup (one small row per group)."""
    return stored_headers.groupBy("newsgroup").agg(F.max(id_col).alias(out_col))


def with_base(df: DataFrame, bases: DataFrame, out_col: str = "_base") -> DataFrame:
    return df.join(bases, on="newsgroup", how="left").withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0)))


def build_dictionary(
    messages: DataFrame,
    value_col: str,
    stored_headers: DataFrame,
    stored_id_col: str,
    id_col: str,
    order_cols: list[str] | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """New dictionary rows ``(newsgroup, <id_col>, <value_col>)`` for exact, case-sensitive values.

    Ids continue after the group's highest stored id, ranked by the arrival of each value's first
    message. NULL values get no row, nor do those that ``known`` (``newsgroup``, ``<value_col>``) holds.
    """
    order = order_cols or ["source_name", "position"]
    if known is not None:
        messages = messages.join(known, ["newsgroup", value_col], "left_anti")
    firsts = (
        messages.filter(F.col(value_col).isNotNull())
        .groupBy("newsgroup", value_col)
        .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
        .select("newsgroup", value_col, *[F.col(f"_first.{c}").alias(f"_first_{c}") for c in order])
    )
    ranked = number_within_groups(firsts, ["newsgroup"], [*[f"_first_{c}" for c in order], value_col], "_rank")
    based = with_base(ranked, group_bases(stored_headers, stored_id_col))
    return based.select("newsgroup", (F.col("_base") + F.col("_rank")).alias(id_col), value_col)


def assign_ids(
    messages: DataFrame,
    stored_headers: DataFrame,
    order_cols: list[str] | None = None,
    id_col: str = "id",
) -> DataFrame:
    """Add ``id``: dense per newsgroup in arrival order, after the group's highest stored id."""
    order = order_cols or ["source_name", "position"]
    ranked = number_within_groups(messages, ["newsgroup"], order, "_rank")
    based = with_base(ranked, group_bases(stored_headers, "id"))
    return based.withColumn(id_col, F.col("_base") + F.col("_rank")).drop("_base", "_rank")


def attach_ids(messages: DataFrame, dictionary: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Replace text by its dictionary id (same newsgroup, exact text); NULL text gives NULL."""
    return messages.join(dictionary, on=["newsgroup", value_col], how="left")
