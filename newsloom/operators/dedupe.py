"""Per-newsgroup set operations on messages: new ids only, first copy wins, groups not yet stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ID = ["newsgroup", "msg_id"]
# A load that touches at most so many newsgroups names them when it reads what is stored.
MOST_NAMED_GROUPS = 1000


def new_messages(messages: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Messages whose ``(newsgroup, msg_id)`` is not stored yet; the same id in another group is kept.

    A left anti join on the compound key (well spread even when one group is huge).
    """
    stored = stored_headers.select(*GROUP_ID)
    return messages.join(stored, on=GROUP_ID, how="left_anti")


def stored_in_groups_of(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """The rows of ``stored`` in the newsgroups of ``messages`` (written already, as they are looked through).

    Stored tables are partitioned by newsgroup, so a load of a few files or groups opens only their
    partitions. A load of very many newsgroups gets ``stored`` whole.
    """
    names = [row.newsgroup for row in messages.select("newsgroup").distinct().limit(MOST_NAMED_GROUPS + 1).collect()]
    if len(names) > MOST_NAMED_GROUPS:
        return stored
    return stored.filter(F.col("newsgroup").isin([name for name in names if name is not None]))


def arrival(*cols: str) -> F.Column:
    """Struct of arrival-order columns; struct ordering compares field by field."""
    return F.struct(*[F.col(c) for c in cols])


def dedupe_keys(messages: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """One row per ``(newsgroup, msg_id)``: the earliest message's keys and the number of copies.

    Aggregates keys only, with map-side partial aggregation, so a heavily repeated id is combined
    before the shuffle. Arrival order defaults to ``(source_name, position)``.
    """
    order = order_cols or ["source_name", "position"]
    first = F.min(arrival(*order)).alias("_first")
    out = messages.groupBy(*GROUP_ID).agg(first, F.count(F.lit(1)).alias("copies"))
    return out.select(*GROUP_ID, *[F.col(f"_first.{c}").alias(c) for c in order], "copies")


def first_copies(messages: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """The winning message rows (all columns) with their ``copies`` count.

    One aggregation per ``(newsgroup, msg_id)`` whose value is the row with the smallest arrival
    order, carried as a struct led by the order columns. Map-side partial aggregation keeps one row
    per key and task before the shuffle, so even an id repeated millions of times stays cheap, and the
    input is evaluated once (no join back to the parsed messages). Project the input to the columns
    needed downstream first: every carried column travels through the shuffle.
    """
    order = order_cols or ["source_name", "position"]
    carried = [c for c in messages.columns if c not in GROUP_ID and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + carried])).alias("_first")
    out = messages.groupBy(*GROUP_ID).agg(first, F.count(F.lit(1)).alias("copies"))
    return out.select(*GROUP_ID, *[F.col(f"_first.{c}").alias(c) for c in order + carried], "copies")


def new_groups(messages: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Newsgroups of ``messages`` with nothing stored yet, and their message counts."""
    counts = messages.groupBy("newsgroup").agg(F.count(F.lit(1)).alias("incoming"))
    stored = stored_headers.select("newsgroup").distinct()
    return counts.join(stored, on="newsgroup", how="left_anti")
