"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when it is set in more than half the
hashes of a text's shingles. Two fingerprints link when they differ in few
bits. Links are found with an inverted index over byte positions: fingerprints
that differ in at most ``k`` bits share at least ``8 - k`` of their 8 bytes in
place, hence ``7 - k`` of the first 7. So each fingerprint is listed under
every choice of that many positional bytes, and only fingerprints in one list
are compared: their shared bytes are tallied, pairs below the guaranteed count
are passed over, and the rest are verified bit by bit.

Equal fingerprints are compared once, however many documents have them, and a
list yields a spanning tree of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.sources.workspace import checkpointed, with_row_keys


def simhash(text: bytes, words_per_shingle: int) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit integer: ASCII
    letters lower-cased, words between ASCII white space, shingles hashed with
    XXH64 and seed 42. A text of fewer words is one shingle; one without words
    has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(words_per_shingle))) if len(words) >= words_per_shingle else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, shingles)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.uint32) > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """``bigint`` fingerprint of each text; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or b"", words_per_shingle) for t in texts.cast(pa.binary())], pa.int64())

    return fingerprints(text)


def _spanning_links(found: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links among the distinct fingerprints ``found`` that connect all that their full links connect."""
    while len(found) > 1:
        reached, found = [found[0]], found[1:]
        while reached and len(found):
            here = reached.pop()
            differing = found ^ here
            shared_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (shared_bytes >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
            yield from ((int(here), int(x)) for x in found[near])
            reached.extend(found[near])
            found = found[~near]


def _links_of_lists(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each list; ``batches`` hold rows (choice, bytes, fingerprint) in order of the list."""

    def links(rows: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        edges = np.concatenate([[0], starts, [len(rows)]])
        several = np.flatnonzero(np.diff(edges) > 1)
        found = [x for i in several for x in _spanning_links(rows[edges[i] : edges[i + 1], 2].copy().view(np.uint64), max_bits)]
        ends = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    open_list = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate([open_list, np.column_stack([c.to_numpy() for c in batch.columns])])
        if len(rows):
            last = np.flatnonzero((rows[:, :2] == rows[-1, :2]).all(axis=1))[0]
            yield links(rows[:last])
            open_list = rows[last:]
    yield links(open_list)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a, b``: links that connect whatever distinct values of column
    ``fingerprint`` differ in at most ``max_bits`` (at most 6) bits."""
    byte = [0xFF << 8 * i for i in range(7)]
    masks = [sum(choice) for choice in combinations(byte, 7 - max_bits)]
    lists = fingerprints.select(
        F.posexplode(F.array([F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "bytes"),
        "fingerprint",
    )
    return (
        lists.select(F.col("choice").cast("bigint"), "bytes", "fingerprint")
        .repartition("choice", "bytes")
        .sortWithinPartitions("choice", "bytes")
        .mapInArrow(partial(_links_of_lists, max_bits=max_bits), "a bigint, b bigint")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``<id>, fingerprint, component_id``: one row per row of ``docs``, with
    the smallest id among the documents that links can reach from it.

    Texts without words share fingerprint 0 and so one component. A null id
    never becomes a component's id, unless the component has no other. Repeated
    rows stay repeated. Other columns are not read.
    """
    prints = checkpointed(
        docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), words_per_shingle).alias("fingerprint"))
    )
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    roots = components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = checkpointed(distinct.join(roots, "fingerprint"))
    firsts = linked.groupBy("root").agg(F.min("first").alias("component"))
    component = linked.join(firsts, "root").select("fingerprint", "component")
    components_of = (
        distinct.join(component, "fingerprint", "left")
        .select("fingerprint", F.coalesce("component", "first").alias("component"))
    )
    return prints.join(components_of, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the
    smallest id, or any if none has an id. Rows that share an id but not their
    text are in different groups, and all stay."""
    keyed, key = with_row_keys(docs)
    order = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.col(key).alias("row"))
    groups = near_duplicates(keyed.select(order.alias("place"), F.col(text_column).alias("text")), "place", "text", **options)
    first = groups.where("place.row = component_id.row").select(F.col("place.row").alias(key))
    return keyed.join(first, key, "left_semi").select(docs.columns)
