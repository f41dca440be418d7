"""Near-duplicate vectors by cross-polytope hashing.

A table rotates every vector at random (three rounds of sign flips and a fast
Hadamard transform) and lists it under the corners of the cross-polytope that
lie nearest to it: the nearest one, and further ones as probes. Vectors at a
small angle share a list almost surely. Within each list the cosines are computed
exactly, so no pair below the threshold ever links.

Copies of one vector are compared once. A list that very many vectors share is
cut into chunks, and each pair of chunks is a task of its own. A pair that meets
in several lists counts in the first of them, so links are summed and never
gathered; each list reports one row per vector, not its pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.sources.workspace import checkpointed

_CHUNK = 2048
_LIST_ROWS = 512  # vectors that a list holds on average, probes apart


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        half *= 2
    return x


@lru_cache(maxsize=64)
def _signs(length: int, table: int, turn: int) -> np.ndarray:
    return np.random.default_rng([42, length, table, turn]).choice([-1.0, 1.0], (3, length))


def corners_per_turn(rows: int, length: int) -> tuple[int, ...]:
    """How many coordinates each of a table's rotations uses, so that lists hold some hundred vectors at any size."""
    size, turns, wanted = 1 << max(length - 1, 0).bit_length(), [], -(-rows // _LIST_ROWS)
    while wanted > 1 or not turns:
        turns.append(min(size, 1 << max(-(-wanted // 2) - 1, 0).bit_length()))
        wanted = -(-wanted // (2 * turns[-1]))
    return tuple(turns)


def lists_of(vectors: np.ndarray, turns: tuple[int, ...], tables: int, probes: int) -> np.ndarray:
    """The lists of each unit vector: ``probes`` numbers for each table, all of a table's below those of the next.
    Where fewer corners exist, numbers repeat."""
    length = vectors.shape[1]
    padded = np.zeros((len(vectors), 1 << max(length - 1, 0).bit_length()))
    padded[:, :length] = vectors
    buckets = int(np.prod([2 * t for t in turns], dtype=object))
    found = []
    for table in range(tables):
        best, cost = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
        for turn, corners in enumerate(turns):
            x = padded
            for signs in _signs(padded.shape[1], table, turn):
                x = _hadamard(x * signs) / np.sqrt(padded.shape[1])
            x = x[:, :corners]
            height = np.concatenate([x, -x], axis=1)
            near = np.argsort(-height, axis=1, kind="stable")[:, :probes]
            missed = height[np.arange(len(x))[:, None], near]
            missed = (missed[:, :1] - missed) ** 2
            best = (best[:, :, None] * 2 * corners + near[:, None, :]).reshape(len(x), -1)
            cost = (cost[:, :, None] + missed[:, None, :]).reshape(len(x), -1)
            order = np.argsort(cost, axis=1, kind="stable")[:, :probes]
            best, cost = np.take_along_axis(best, order, 1), np.take_along_axis(cost, order, 1)
        if best.shape[1] < probes:
            best = np.concatenate([best, np.repeat(best[:, :1], probes - best.shape[1], axis=1)], axis=1)
        found.append(table * buckets + best)
    return np.concatenate(found, axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as unit rows in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links_in_list(members: pa.Table, turns: dict[int, tuple[int, ...]], tables: int, probes: int, least: float) -> pa.Table:
    """One row for each member with links: how many there are, and a member that the same links reach."""
    members = members.combine_chunks()
    unit, here = _matrix(members["vector"].combine_chunks()), members["list"][0].as_py()
    low, high, chunk = members["low"][0].as_py(), members["high"][0].as_py(), members["chunk"].to_numpy()
    left, right = np.flatnonzero(chunk == low), np.flatnonzero(chunk == high)
    a, b = np.nonzero(unit[left] @ unit[right].T >= least)
    a, b = left[a], right[b]
    if low == high:
        a, b = a[a < b], b[a < b]
    lists = lists_of(unit, turns[unit.shape[1]], tables, probes)
    first = np.empty(len(a), bool)
    for i in range(0, len(a), 1 << 16):
        one, other = lists[a[i : i + (1 << 16)]], lists[b[i : i + (1 << 16)]]
        shared = (one[:, :, None] == other[:, None, :]).any(axis=2)
        first[i : i + (1 << 16)] = np.where(shared, one, np.iinfo(np.int64).max).min(axis=1) == here
    a, b = a[first], b[first]
    copies, key = members["copies"].to_numpy(), members["key"].to_numpy()
    links = np.bincount(a, copies[b], len(key)) + np.bincount(b, copies[a], len(key))
    reached, before = np.arange(len(key)), None
    while before is None or (reached != before).any():
        before = reached.copy()
        np.minimum.at(reached, a, reached[b])
        np.minimum.at(reached, b, reached[a])
    linked = np.flatnonzero(links)
    return pa.table({"key": key[linked], "links": links[linked].astype(np.int64), "reached": key[reached[linked]]})


def near_duplicates(
    vectors: DataFrame, least_cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding", tables: int = 4, probes: int = 3
) -> DataFrame:
    """``<id>, n_links, component_id, kept``: one row per row of ``vectors``, with
    the number of other rows at a cosine of ``least_cosine`` or more and the
    smallest id that such links reach. ``kept`` marks the rows that stand for their component.

    Vectors that are null, empty or zero, or that hold null or non-finite
    components, link with nothing, nor do vectors of different length. Repeated
    rows are copies of each other. A null id never names a component that has
    another, and its row is kept only where no id is known. Other columns are not
    read. More ``tables`` or ``probes`` find more of the pairs near the threshold.
    """
    vector = F.col(vector_column)
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.when(number, vector).alias("vector"))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    distinct = checkpointed(distinct.withColumn("key", F.monotonically_increasing_id()))
    sizes = {r.length: r["count"] for r in distinct.groupBy(F.size("vector").alias("length")).count().collect()}  # one row per length in use
    turns = {length: corners_per_turn(n, length) for length, n in sizes.items()}

    @F.arrow_udf("array<long>")
    def lists(found: pa.Array) -> pa.Array:
        lengths, out = found.value_lengths().to_numpy(), np.empty((len(found), tables * probes), np.int64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            out[own] = lists_of(_matrix(found.take(pa.array(own))), turns[int(length)], tables, probes)
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, tables * probes, dtype=np.int32), out.ravel())

    listed = distinct.select("key", "copies", "vector", F.size("vector").alias("length"), F.explode(F.array_distinct(lists("vector"))).alias("list"))
    chunks = listed.groupBy("length", "list").agg(F.ceil(F.count("*") / _CHUNK).cast("int").alias("chunks")).where("chunks > 1")
    listed = listed.join(chunks, ["length", "list"], "left").withColumn("chunk", F.coalesce(F.pmod(F.xxhash64("key"), "chunks"), F.lit(0)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1))
    tasks = listed.select("*", other.alias("other")).select("length", "list", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "key", "copies", "vector")
    found = tasks.groupBy("length", "list", "low", "high").applyInArrow(
        lambda members: _links_in_list(members, turns, tables, probes, least_cosine), "key long, links long, reached long"
    )
    found = checkpointed(found)

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("key").alias("a"), F.col("reached").alias("b"))).select(F.col("node").alias("key"), "root")
    linked = distinct.join(links, "key", "left").join(groups, "key", "left").withColumn("root", F.coalesce("root", "key"))
    first = linked.groupBy("root").agg(F.min("first").alias("component"))
    known = linked.join(first, "root").select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component")
    component = F.coalesce("component", "id")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )
