"""Dense numbering within groups that does not put a large group into one task.

A ``row_number()`` window partitioned by newsgroup sends a whole group to a single task, and one
newsgroup may hold a third of all messages. Instead the keys are range-partitioned on
``(group, order...)`` so a large group spans many partitions, each partition numbers its rows locally
in sorted order, and a small per-(group, partition) count table supplies each block's offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.session import materialize


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each group following ``order_cols`` (unique per group).

    The range-partitioned, sorted rows are written once with a reliable checkpoint before their row
    ids are used twice (block counts and the final rows): range bounds come from sampling, so two
    separate evaluations of the exchange could place rows differently. The block table has at most
    one row per (group, partition) and is joined back by key, broadcast by AQE when it is small.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group_cols + order_cols
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_row"), 33)
    )
    ranged = materialize(ranged)
    blocks = ranged.groupBy(*group_cols, "_part").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    b = blocks.alias("_b")
    r = ranged.alias("_r")
    cond = reduce(
        lambda acc, c: acc & F.col(f"_r.{c}").eqNullSafe(F.col(f"_b.{c}")),
        group_cols,
        F.col("_r._part") == F.col("_b._part"),
    )
    joined = r.join(b, cond, "inner")
    numbered = joined.select(
        *[F.col(f"_r.{c}") for c in df.columns],
        (F.col("_r._row") - F.col("_b._first") + 1 + F.col("_b._before")).alias(out_col),
    )
    return numbered


def prefix_max_before(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    block_size: int = 4096,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows of the same group whose integer
    ``order_col`` is strictly smaller (NULL when there is none).

    A window over a whole group would put a hot group into one task. Rows are cut into blocks of
    ``block_size`` consecutive order values: a window over ``(group, block)`` covers earlier rows of
    the same block, and a running maximum over the small per-block table covers earlier blocks.
    """
    block = F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    blocked = df.withColumn("_blk", block)
    per_block = blocked.groupBy(*group_cols, "_blk").agg(F.max(value_col).alias("_blk_max"))
    earlier = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(*group_cols, "_blk", F.max("_blk_max").over(earlier).alias("_before_blk"))
    inside = (
        Window.partitionBy(*group_cols, "_blk")
        .orderBy(F.col(order_col))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    blocked = blocked.withColumn("_in_blk", F.max(value_col).over(inside))
    joined = blocked.join(per_block, on=[*group_cols, "_blk"], how="left")
    return joined.withColumn(out_col, F.greatest(F.col("_in_blk"), F.col("_before_blk"))).drop(
        "_blk", "_in_blk", "_before_blk"
    )


def running_sum_before(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    tie_cols: list[str],
    value_col: str,
    out_col: str,
    block_size: int = 4096,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the rows that come before each row within its
    group, in ``(order_col, *tie_cols)`` order (0 for the first row).

    Blocks of ``block_size`` consecutive integer ``order_col`` values bound every window partition: an
    in-block running sum plus the total of all earlier blocks, taken from a small per-block table.
    """
    block = F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    blocked = df.withColumn("_blk", block)
    per_block = blocked.groupBy(*group_cols, "_blk").agg(F.sum(value_col).alias("_blk_sum"))
    earlier = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(
        *group_cols, "_blk", F.coalesce(F.sum("_blk_sum").over(earlier), F.lit(0)).alias("_before_blk")
    )
    inside = (
        Window.partitionBy(*group_cols, "_blk")
        .orderBy(F.col(order_col), *[F.col(c) for c in tie_cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocked = blocked.withColumn("_in_blk", F.coalesce(F.sum(value_col).over(inside), F.lit(0)))
    joined = blocked.join(per_block, on=[*group_cols, "_blk"], how="left")
    return joined.withColumn(out_col, (F.col("_in_blk") + F.col("_before_blk")).cast("long")).drop(
        "_blk", "_in_blk", "_before_blk"
    )


def next_in_order(df: DataFrame, group_cols: list[str], order_col: str, out_col: str, block_size: int = 4096) -> DataFrame:
    """Add ``out_col``: the next larger ``order_col`` value in the same group (NULL for the last).

    ``df`` must hold distinct ``(group, order_col)`` values. Within a block the next value comes from
    ``lead``; the last row of a block takes the smallest value of the next non-empty block.
    """
    block = F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    blocked = df.withColumn("_blk", block)
    per_block = blocked.groupBy(*group_cols, "_blk").agg(F.min(order_col).alias("_blk_min"))
    following = Window.partitionBy(*group_cols).orderBy("_blk")
    per_block = per_block.select(*group_cols, "_blk", F.lead("_blk_min").over(following).alias("_next_blk_min"))
    inside = Window.partitionBy(*group_cols, "_blk").orderBy(order_col)
    blocked = blocked.withColumn("_lead", F.lead(order_col).over(inside))
    joined = blocked.join(per_block, on=[*group_cols, "_blk"], how="left")
    return joined.withColumn(out_col, F.coalesce("_lead", "_next_blk_min")).drop("_blk", "_lead", "_next_blk_min")
