"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree hashes a vector to a string of 63 bits, the sides of random planes,
and keeps the strings in a sorted array. A query descends to the strings that
share its longest prefix in each tree; then all trees ascend together, one bit
at a time, until enough candidates share the remaining prefix. The candidates
are ranked by their exact inner product.

Rows are dealt at random into blocks of bounded size, each with a forest of its
own, so copies of one vector never gather in one task. Queries, in blocks too,
visit every block; the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BITS = 63


class PrefixForest:
    """The sorted hash strings of the rows of ``vectors`` in each of ``trees`` trees."""

    def __init__(self, vectors: np.ndarray, trees: int):
        self._planes = np.random.default_rng(42).standard_normal((trees, vectors.shape[1], _BITS))
        codes = self._codes(vectors)
        self._order = np.argsort(codes, axis=1, kind="stable")
        self._sorted = np.take_along_axis(codes, self._order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        places = 1 << np.arange(_BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([(vectors @ planes > 0) @ places for planes in self._planes])

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query, the row numbers found when at least ``enough`` entries share its prefixes."""
        codes = self._codes(queries)
        low = np.zeros_like(codes)
        high = np.full_like(codes, self._sorted.shape[1])
        climbing = np.ones(len(queries), bool)
        for free_bits in range(_BITS + 1):
            rest = np.int64((1 << free_bits) - 1)
            for tree, listed in enumerate(self._sorted):
                first = codes[tree, climbing] & ~rest
                low[tree, climbing] = np.searchsorted(listed, first)
                high[tree, climbing] = np.searchsorted(listed, first | rest, side="right")
            climbing &= (high - low).sum(axis=0) < enough
            if not climbing.any():
                break
        for q in range(len(queries)):
            found = np.zeros(self._sorted.shape[1], bool)
            for tree, order in enumerate(self._order):
                found[order[low[tree, q] : high[tree, q]]] = True
            yield np.flatnonzero(found)


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    trees: int = 12,
    share: float = 1.0,
    block_rows: int = 16_384,
) -> DataFrame:
    """``query_id, rank, <id>, score``: the ``k`` nearest found among ``rows``
    for each query, by largest inner product, ties to the smaller id.

    A query's own id is never its neighbour. Vectors that are null, empty or
    zero, or that hold null or non-finite components, take no part, nor do rows
    without an id; vectors only meet those of their own length. A repeated query
    id is searched once. The forest ascends until the entries found in all
    trees together number ``share`` times the block's rows: more means better
    recall and more work.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col(id_column).alias("id"), vector.alias("v")).where(
            F.col("id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)
        )

    asked, held = usable(queries).groupBy("id").agg(F.min("v").alias("v")), usable(rows)
    query_blocks, row_blocks = (-(-df.count() // block_rows) or 1 for df in (asked, held))

    def block(n: int, by: str):
        return F.pmod(F.xxhash64(by), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = asked.select("id", "v", F.size("v").alias("length"), block(query_blocks, "id").alias("query_block"), every(row_blocks).alias("row_block"))
    held = held.select("id", "v", F.size("v").alias("length"), block(row_blocks, "id").alias("row_block"), every(query_blocks).alias("query_block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            ids, vectors, wanted = held["id"].to_numpy(), np.stack(held["v"]), np.stack(asked["v"])
            forest = PrefixForest(vectors, trees)
            for own, query, near in zip(asked["id"], wanted, forest.candidates(wanted, max(50 * k, int(share * len(ids)))), strict=True):
                near = near[ids[near] != own]
                score = (vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                found.append(pd.DataFrame({"query_id": own, "id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["length", "query_block", "row_block"]
    found = asked.groupBy(keys).cogroup(held.groupBy(keys)).applyInPandas(search, "query_id long, id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )
