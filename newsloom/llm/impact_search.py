"""Exact search for the largest inner products over an impact-ordered index.

A block of vectors has a posting list per dimension and sign, ordered by descending quantised impact. A
query adds up segments of all lists from the highest impact down. What is still open bounds every score,
so the search stops once that proves which vectors can be members, and only those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.topk import top_k_per_group
from newsloom.sources.tables import read_table

SCALE = 1024
BLOCK_VECTORS = 1 << 14
# Queries that go to all workers at a time; this bounds what the driver holds and sends.
BLOCK_QUERIES = 2048
LEVELS = 256
# Impacts down to these parts of the highest one are added before the bound is looked at again.
ROUNDS = (0.5, 0.3, 0.2, 0.1, 0.05, 0.0)


class ImpactIndex:
    """Posting lists of a block of vectors (rows of ``values``, whole numbers as doubles) with their ids.

    Sums of impacts may be rounded, so bounds allow for that; the scores of possible members are exact.
    """

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        # Lists for the values come first, then those for their negatives, so impacts are never negative.
        both = np.concatenate([values.T, -values.T])
        self.low = both.min(axis=1, keepdims=True)
        self.step = np.maximum(1, np.ceil((both.max(axis=1, keepdims=True) - self.low + 1) / LEVELS))
        levels = np.minimum((both - self.low) // self.step, LEVELS - 1).astype(np.int64)
        self.largest = np.abs(values).max(axis=0)
        self.rows = np.argsort(-levels, axis=1, kind="stable")
        self.levels = np.take_along_axis(levels, self.rows, axis=1)
        #: For each list and level, how many postings have at least that level.
        self.at_least = np.stack([np.searchsorted(-row, -np.arange(LEVELS + 1), side="right") for row in self.levels])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than ``query_id``, ties to the smaller id."""
        lists = np.flatnonzero(np.concatenate([query, -query]) > 0)
        weights = np.concatenate([query, -query])[lists]
        unit = weights * self.step[lists, 0]
        sums = np.where(self.ids == query_id, -np.inf, 0.0)
        possible = np.flatnonzero(sums == 0)
        done = np.zeros(len(lists), np.int64)
        rounding = unit.sum() * LEVELS * (len(lists) + 4) * 2.0**-50
        highest = (unit * self.levels[lists, 0]).max(initial=0)
        for part in ROUNDS:
            if len(possible) <= k:
                break
            least = np.minimum(np.ceil(part * highest / unit), LEVELS).astype(np.int64) if len(lists) else done
            until = np.maximum(done, self.at_least[lists, least])
            for one, a, b, size in zip(lists.tolist(), done.tolist(), until.tolist(), unit.tolist()):
                if a < b:
                    sums[self.rows[one, a:b]] += size * self.levels[one, a:b]
            done = until
            # A posting that was added can be short of its value by less than a step, an open one by all
            # levels below those added.
            missing = np.where(done < len(self.ids), least, 1) * unit
            proven = np.partition(sums[possible], -k)[-k]
            possible = possible[sums[possible] + missing.sum() + rounding >= proven]
        scores = self._scores(possible, query)
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][best], scores[best]

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products. Those that no 64-bit integer holds become the nearest one that does."""
        if self.largest @ np.abs(query) < 2.0**62:
            return self.values[rows].astype(np.int64) @ query.astype(np.int64)
        whole = [int(x) for x in query.tolist()]
        exact = [sum(int(x) * y for x, y in zip(row, whole)) for row in self.values[rows].tolist()]
        return np.array([min(max(score, -(1 << 63)), (1 << 63) - 1) for score in exact], np.int64)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scaled vectors of a batch, for each length of vector."""
    ids, vectors = batch.column("vec_id").to_numpy(zero_copy_only=False), batch.column("vector")
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        chosen = np.flatnonzero(lengths == length)
        values = vectors.take(pa.array(chosen)).flatten().to_numpy(zero_copy_only=False)
        yield ids[chosen], np.floor(values * SCALE).reshape(len(chosen), length)


def _blocks(batches, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors of equal length from all batches, ``size`` at a time."""
    waiting: dict[int, list] = {}
    for batch in batches:
        for ids, vectors in _by_length(batch) if batch.num_rows else ():
            parts = waiting.setdefault(vectors.shape[1], [])
            parts.append((ids, vectors))
            if sum(len(x) for x, _ in parts) >= size:
                yield tuple(map(np.concatenate, zip(*waiting.pop(vectors.shape[1]))))
    for parts in waiting.values():
        yield tuple(map(np.concatenate, zip(*parts)))


def best_matches(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: for each row of ``vectors`` (``vec_id``,
    ``embedding``) that ``is_query`` selects, the ``k`` other rows of highest inner product.

    Components x count as floor(1024 * x). Vectors that are null or empty, or have a component that is
    null or not finite (also after scaling), and rows without an id take no part; vectors are
    compared with those of their own length. Ties go to the smaller id. A score that no 64-bit
    integer holds is given as the nearest one, and the order among those is open. Rows that repeat an id are all
    candidates of other queries, and each repeated query row counts once.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x * SCALE) < float("inf"), F.lit(False)))
    usable = vectors.filter(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0))
    chosen = usable.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    queries = usable.filter(is_query).select(F.col("vec_id").cast("long"), vector.alias("vector")).distinct()

    def search_all(block: list):
        shared = vectors.sparkSession.sparkContext.broadcast(block)

        def search(batches):
            for ids, values in _blocks(batches, BLOCK_VECTORS):
                index, found = ImpactIndex(ids, values), []
                for query_id, query in shared.value:
                    if len(query) == values.shape[1]:
                        near, scores = index.search(query_id, np.floor(np.array(query) * SCALE), k)
                        found.append((np.full(len(near), query_id), near, scores))
                if found:
                    columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

        return chosen.mapInArrow(search, "query_id long, vec_id long, score long")

    found, block = [], []
    for row in queries.toLocalIterator():
        block.append((row["vec_id"], row["vector"]))
        if len(block) == BLOCK_QUERIES:
            found.append(search_all(block))
            block = []
    found.append(search_all(block))
    ranked = top_k_per_group(reduce(DataFrame.unionByName, found), ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "vec_id")
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return best_matches(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
