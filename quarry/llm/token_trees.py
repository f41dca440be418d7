"""Token counts that follow edits without encoding a text again.

Each document has a segment tree over its pre-tokens, with the number of
characters and of tokens below every node. An edit splits and encodes only the
text around it, from the last pre-token it can't have changed to the first old
border where the new split falls in step again. The sums above those leaves are
then updated. Trees are plain columns, so a corpus can store them and apply
later edits to them.

A null text counts like an empty one, which has an empty tree. Edits may come in
any order. Of overlapping edits, the one that starts first (then the shorter)
holds; edits with a null or reversed place, or beyond the text's end, are left
out, and a null replacement deletes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.bpe import BytePairCodec, codec, pre_tokens

#: Sums in heap order: node i has the children 2i and 2i + 1, and the root is 1.
TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITS = "array<struct<start: int, end: int, replacement: string>>"

_FIRST_REACH = 64


def _pieces(own: BytePairCodec, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tokens of each pre-token of ``text``; special tokens are pieces of their own."""
    chars, id_bytes = [], []
    for i, part in enumerate(own.parts(text)):
        pieces = [part] if i % 2 else pre_tokens(part)
        chars += map(len, pieces)
        id_bytes += [4] if i % 2 else map(len, map(own.packed.__getitem__, pieces))
    return np.array(chars, np.int32), np.array(id_bytes, np.int32) // 4


class TokenTree:
    """Character and token sums over the pre-tokens of one text."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums  # rows: characters, tokens
        self.leaves = sums.shape[1] // 2

    @classmethod
    def of(cls, own: BytePairCodec, text: str) -> TokenTree:
        pieces = np.stack(_pieces(own, text))
        size = 1 << max(pieces.shape[1] - 1, 0).bit_length()
        sums = np.zeros((2, 2 * size), np.int32)
        sums[:, size : size + pieces.shape[1]] = pieces
        while size > 1:
            size //= 2
            sums[:, size : 2 * size] = sums[:, 2 * size : 4 * size : 2] + sums[:, 2 * size + 1 : 4 * size : 2]
        return cls(sums)

    @property
    def n_chars(self) -> int:
        return int(self.sums[0, 1])

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where it starts."""
        chars, node, start = self.sums[0], 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + chars[node]:
                start += int(chars[node])
                node += 1
        return node, start

    def replace(self, first: int, stop: int, chars: int, tokens: int) -> None:
        """Puts the sums of a newly encoded region into leaf ``first`` and empties the others before ``stop``."""
        self.sums[:, first:stop] = 0
        self.sums[:, first] = chars, tokens
        low, high = first // 2, (stop - 1) // 2
        while low:
            nodes = np.arange(low, high + 1)
            self.sums[:, nodes] = self.sums[:, 2 * nodes] + self.sums[:, 2 * nodes + 1]
            low, high = low // 2, high // 2


def _in_order(edits: Sequence[dict] | None, length: int) -> list[tuple[int, int, str]]:
    known = [e for e in edits or () if e and e["start"] is not None and e["end"] is not None]
    kept: list[tuple[int, int, str]] = []
    for start, end, new in sorted((e["start"], e["end"], e["replacement"] or "") for e in known):
        if (kept[-1][1] if kept else 0) <= start <= end <= length:
            kept.append((start, end, new))
    return kept


def apply_edits(own: BytePairCodec, tree: TokenTree, text: str, edits: Sequence[dict] | None) -> tuple[str, int]:
    """Updates the tree of ``text`` and returns the edited text and how many of its characters were encoded."""
    parts, changed, at, moved = [], [], 0, 0
    for start, end, new in _in_order(edits, len(text)):
        parts += [text[at:start], new]
        grown = len(new) - (end - start)
        changed.append((start + moved, start + moved + len(new), grown))
        at, moved = end, moved + grown
    text = "".join([*parts, text[at:]])

    encoded, i = 0, 0
    margin = own.longest_special + 1  # how far the end of a pre-token depends on what follows
    while i < len(changed):
        if not tree.n_chars:
            tree.sums = TokenTree.of(own, text).sums
            tree.leaves = tree.sums.shape[1] // 2
            return text, encoded + len(text)
        first, start = tree.leaf_at(min(max(changed[i][0] - margin, 0), tree.n_chars - 1))
        reach = changed[i][1] - start + margin + _FIRST_REACH
        while True:
            whole = start + reach >= len(text)
            chars, tokens = _pieces(own, text[start : start + reach])
            encoded += int(chars.sum())
            ends, stop, j, grown = start + np.cumsum(chars), None, i, changed[i][2]
            for k, end in enumerate(ends.tolist()):
                if not whole and end > start + reach - margin:
                    break
                while j + 1 < len(changed) and changed[j + 1][0] - margin < end:
                    j += 1
                    grown += changed[j][2]
                if end >= changed[j][1]:
                    old = end - grown
                    leaf, border = (2 * tree.leaves, old) if old == tree.n_chars else tree.leaf_at(old)
                    if border == old and leaf > first:  # the region needs a leaf of its own
                        stop = leaf
                        break
            if stop is not None:
                tree.replace(first, stop, int(ends[k]) - start, int(tokens[: k + 1].sum()))
                break
            if whole:  # all text from here on was deleted
                tree.replace(first, 2 * tree.leaves, 0, 0)
                j = len(changed) - 1
                break
            reach *= 2
        i = j + 1
    return text, encoded


def _trees(trees: list[TokenTree]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([t.sums.shape[1] for t in trees])]).astype(np.int32)
    sums = np.concatenate([t.sums for t in trees], axis=1) if trees else np.zeros((2, 0), np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, row) for row in sums], ["chars", "tokens"])


def token_tree(text: Column, spec: str) -> Column:
    """The segment tree of each text, as ``TREE``; ``spec`` is a tokenizer's JSON text."""

    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        own = codec(spec)
        return _trees([TokenTree.of(own, t.as_py() or "") for t in texts])

    return build(text)


def token_count(tree: Column) -> Column:
    """``bigint``: the number of tokens below a tree's root."""
    return F.get(tree["tokens"], F.lit(1)).cast("bigint")


def edited(text: Column, tree: Column, edits: Column, spec: str) -> Column:
    """``struct<text, tree, encoded>``: each text after its ``EDITS`` (places in
    code points, end exclusive), its updated tree, and how many characters had to be encoded."""

    @F.arrow_udf(f"text string, tree {TREE}, encoded bigint")
    def apply(texts: pa.Array, trees: pa.Array, edit_lists: pa.Array) -> pa.Array:
        own = codec(spec)
        new_texts, new_trees, encoded = [], [], []
        for text, tree, edits in zip(texts, trees, edit_lists):
            own_tree = TokenTree(np.stack([tree[name].values.to_numpy(zero_copy_only=False) for name in ("chars", "tokens")]))
            new, n = apply_edits(own, own_tree, text.as_py() or "", edits.as_py())
            new_texts.append(new)
            new_trees.append(own_tree)
            encoded.append(n)
        return pa.StructArray.from_arrays([pa.array(new_texts, pa.string()), _trees(new_trees), pa.array(encoded, pa.int64())], ["text", "tree", "encoded"])

    return apply(text, tree, edits)


def counts_after_edits(text: Column, edits_of: Callable[[str], Sequence[tuple[int, int, str]]], spec: str) -> Column:
    """``struct<n_tokens, n_edits, n_tokens_edited, encoded>``: each text's token
    count before and after the ``(start, end, replacement)`` edits that
    ``edits_of`` finds in it, their number, and how many characters had to be
    encoded for the second count. Trees are built and edited in one step, so only numbers leave it."""
    fields = ("n_tokens", "n_edits", "n_tokens_edited", "encoded")

    @F.arrow_udf(", ".join(f"{name} bigint" for name in fields))
    def count(texts: pa.Array) -> pa.Array:
        own, rows = codec(spec), np.empty((len(texts), len(fields)), np.int64)
        for row, text in zip(rows, texts):
            text = text.as_py() or ""
            tree, edits = TokenTree.of(own, text), edits_of(text)
            before = tree.n_tokens
            encoded = apply_edits(own, tree, text, [dict(zip(("start", "end", "replacement"), e)) for e in edits])[1] if edits else 0
            row[:] = before, len(edits), tree.n_tokens, encoded
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], list(fields))

    return count(text)
