"""Top-k rows per group without sending a large group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_col: str,
    rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), with ``rank_col`` 1..k.

    First each ``(group, hash(salt_col) % salt_buckets)`` slice keeps its own top ``k``; a row outside
    its slice's top ``k`` cannot be in the group's. The final ranking then sees at most
    ``k * salt_buckets`` rows per group, however large the group is.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)
