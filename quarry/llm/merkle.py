"""A Merkle manifest of a dataset: one digest that vouches for every row, and for
each row a short witness that proves its place under that digest.

Rows are appended to binary trees, one per group, in order. While a tree grows,
each open subtree keeps a partial witness for its rows; whenever a sibling
completes, both sides' witnesses grow by the other's digest. No tree is built
twice and no row's witness is looked up later.

A group of any size is appended in aligned blocks, each by a task of its own.
The blocks' roots are then appended to the next tree in the same way, and the
groups' roots to the last one, so every task sees a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from quarry.operators.synth import dense_ids
from quarry.sources.workspace import checkpointed


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (lower-case hex) of a row's values: ``-`` for a null, else the
    value's length in UTF-8 bytes, a colon and the value, so no two rows share a text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class WitnessTree:
    """A binary tree over appended digests, with a witness for each.

    A witness has a step for every level: ``<digest`` for a sibling on the left,
    ``>digest`` for one on the right, and an empty text where a node is hashed alone.
    """

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self._open: list[tuple[int, str, int]] = []  # height, digest and first row of each complete subtree

    def append(self, digest: str) -> None:
        self._open.append((0, digest, len(self.witnesses)))
        self.witnesses.append([])
        while len(self._open) > 1 and self._open[-2][0] == self._open[-1][0]:
            self._join()

    def close(self, height: int = 0) -> str | None:
        """Completes the tree, at least ``height`` levels high, and returns its root."""
        while len(self._open) > 1 or self._open and self._open[0][0] < height:
            if len(self._open) > 1 and self._open[-2][0] == self._open[-1][0]:
                self._join()
            else:
                level, digest, first = self._open.pop()
                for witness in self.witnesses[first:]:
                    witness.append("")
                self._open.append((level + 1, sha256(digest.encode()).hexdigest(), first))
        return self._open[0][1] if self._open else None

    def _join(self) -> None:
        _, right, middle = self._open.pop()
        level, left, first = self._open.pop()
        for witness in self.witnesses[first:middle]:
            witness.append(f">{right}")
        for witness in self.witnesses[middle:]:
            witness.append(f"<{left}")
        self._open.append((level + 1, sha256((left + right).encode()).hexdigest(), first))


def _append_block(block: pa.Table, height: int) -> pa.Table:
    block = block.sort_by("place")
    tree = WitnessTree()
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    root = tree.close(height if block["size"][0].as_py() > 1 << height else 0)
    return block.append_column("witness", pa.array(tree.witnesses, pa.list_(pa.string()))).append_column("root", pa.array([root] * len(block), pa.string()))


def _grown(nodes: DataFrame, height: int) -> DataFrame:
    """``nodes`` (``tree``, its ``size``, ``place`` from 0, ``digest`` and others) with ``witness`` and ``root``."""
    rows = 1 << height
    blocks = nodes.withColumn("block", F.expr(f"place div {rows}"))
    schema = StructType([*blocks.schema, StructField("witness", ArrayType(StringType())), StructField("root", StringType())])
    grown = checkpointed(blocks.groupBy("tree", "block").applyInArrow(lambda block: _append_block(block, height), schema))
    if (nodes.agg(F.max("size")).first()[0] or 0) > rows:
        roots = grown.where(f"place % {rows} = 0").select(
            "tree", F.expr(f"(size + {rows - 1}) div {rows}").alias("size"), F.col("block").alias("place"), F.col("root").alias("digest")
        )
        above = _grown(roots, height).select("tree", F.col("place").alias("block"), F.col("witness").alias("above"), F.col("root").alias("top"))
        grown = grown.join(above, ["tree", "block"]).withColumns({"witness": F.concat("witness", "above"), "root": F.col("top")}).drop("above", "top")
    return grown.drop("block")


def with_witnesses(rows: DataFrame, digest: str, order: str, group: str, height: int = 12) -> DataFrame:
    """``rows``, each with the root of its group's tree (``subroot``), the root of
    all groups' trees (``root``) and its ``witness`` up to that root.

    Rows of a group are appended by ``order``, then by ``digest``; groups by
    name, in byte order. A null group or order comes first. Repeated rows are
    separate leaves. No rows give no rows. Columns of ``rows`` that have one of
    the three new names are replaced. A task appends at most ``2 ** height`` rows.
    """
    named = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"))
    placed = dense_ids(named, ["group", "order", "digest"], "overall")
    trees = placed.groupBy(F.col("group").alias("name")).agg(F.count("*").alias("size"), F.min("overall").alias("first"))
    trees = checkpointed(dense_ids(trees, ["name"], "tree"))
    leaves = placed.join(trees, F.col("group").eqNullSafe(F.col("name"))).select(
        "row", "tree", "size", (F.col("overall") - F.col("first")).alias("place"), "digest"
    )
    grown = _grown(leaves, height)
    tops = grown.where("place = 0").select(F.lit(0).alias("tree"), F.lit(trees.count()).alias("size"), F.col("tree").alias("place"), F.col("root").alias("digest"))
    tops = _grown(tops, height).select(F.col("place").alias("tree"), F.col("witness").alias("above"), F.col("root").alias("top"))
    added = {"subroot": F.col("root"), "root": F.col("top"), "witness": F.concat("witness", "above")}
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in added]
    return grown.join(tops, "tree").select(*kept, *[value.alias(name) for name, value in added.items()])


def siblings(witness: Column) -> Column:
    """``array<string>``: the digests of a witness from leaf to root."""
    return F.transform(F.filter(witness, lambda step: step != ""), lambda step: F.substring(step, 2, 64))


def folded_root(digest: Column, witness: Column) -> Column:
    """The root that follows from a row's digest and its witness; it equals the
    manifest's root only if the row is unchanged."""

    def step(node: Column, beside: Column) -> Column:
        other = F.substring(beside, 2, 64)
        return F.sha2(F.when(beside.startswith("<"), F.concat(other, node)).when(beside.startswith(">"), F.concat(node, other)).otherwise(node), 256)

    return F.aggregate(witness, digest, step)
