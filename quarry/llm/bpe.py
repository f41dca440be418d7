"""Byte-pair encoding and decoding of whole texts.

The encoder walks each pre-token once from left to right. An Aho-Corasick
automaton gives the longest vocabulary token at every position; a token is
taken when merging in rank order would leave it and its left neighbour as two
tokens, and otherwise the walk tries the next shorter token or steps back one.
That yields exactly the merges of rank-order BPE in time linear in the text.
The decoder copies token bytes out of one buffer through an offset table.

Texts may be null (encoded like an empty text), empty or very long; repeated
rows are encoded alike. Only the given column is read, so other columns of the
table don't matter.
"""

from __future__ import annotations

import functools
import json
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Letters and numbers that entered Unicode after version 16, which the vocabulary's split rule
#: treats as symbols; hexadecimal code points and ranges.
NEWER_LETTERS = """
558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf 10940-10959
10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f 12550-12686 16ea0-16eb8 16ebb-16ed3
16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6
1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4
1e6fe-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f
"""
#: The byte-level split rule: contractions, words, numbers, symbols, white space.
SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NEVER = 1 << 60
_MEMO_PIECES = 500_000
_MEMO_LENGTH = 64


def tokenizer_file(path: str | None = None) -> str:
    """The JSON text of a byte-level BPE tokenizer, read where the job starts
    and sent to the tasks. ``path`` defaults to ``byte_bpe_50k.json`` in the
    folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@functools.cache
def _newer_letters() -> re.Pattern:
    spans = (span.partition("-")[::2] for span in NEWER_LETTERS.split())
    return re.compile("[" + "".join(f"{chr(int(a, 16))}-{chr(int(b or a, 16))}" for a, b in spans) + "]")


_split = regex.compile(SPLIT_RULE).findall
_may_be_newer = re.compile("[՘-\U0010ffff]").search


def pre_tokens(text: str) -> list[str]:
    """``text`` cut into the pieces that merges never cross."""
    if text.isascii() or not _may_be_newer(text) or not _newer_letters().search(text):
        return _split(text)
    pieces, at = [], 0
    for piece in _split(_newer_letters().sub("‡", text)):
        pieces.append(text[at : at + len(piece)])
        at += len(piece)
    return pieces


class _Memo(dict):
    """Token ids of pre-tokens as packed 32-bit integers, encoded on first use."""

    def __init__(self, encode):
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._encode(piece.encode("utf-8", "replace")), dtype=np.int32).tobytes()
        if len(piece) <= _MEMO_LENGTH:
            if len(self) >= _MEMO_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder for one vocabulary. Byte strings are handled as
    Latin-1 text, one character per byte."""

    def __init__(self, spec: str):
        loaded = json.loads(spec)
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = sorted(set(range(256)) - set(shown))
        byte_of = {chr(b): chr(b) for b in shown} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}
        to_bytes = str.maketrans(byte_of)
        self._ids = {token.translate(to_bytes): i for token, i in loaded["model"]["vocab"].items()}
        specials = {t["content"]: t["id"] for t in loaded.get("added_tokens", ())}
        text_of = {i: t for t, i in self._ids.items()} | {
            i: t.encode().decode("latin-1") for t, i in specials.items()
        }
        self._length = [len(text_of.get(i, "")) for i in range(max(text_of) + 1)]
        self._offsets = np.concatenate([[0], np.cumsum(self._length)])
        self._bytes = np.frombuffer(
            "".join(text_of.get(i, "") for i in range(len(self._length))).encode("latin-1"), dtype=np.uint8
        )
        self._specials = specials
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")")

        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank = [-1] * len(self._length)
        self._fits: dict[tuple[int, int], bool] = {}
        automaton = ahocorasick.Automaton()
        for token, i in self._ids.items():
            if len(token) == 1:
                automaton.add_word(token, i)
        for rank, merge in enumerate(loaded["model"]["merges"]):
            left, right = (self._ids[part.translate(to_bytes)] for part in (merge if isinstance(merge, list) else merge.split(" ")))
            merged = self._ids[text_of[left] + text_of[right]]
            apart = self._stay_apart(left, right)
            self._rank_of_pair[left, right] = rank
            if merged not in self._parts:
                self._parts[merged], self._rank[merged] = (left, right), rank
                if apart:  # otherwise merging in rank order never builds this token
                    automaton.add_word(text_of[merged], merged)
        automaton.make_automaton()
        self._automaton = automaton
        self._shorter = [-1] * len(self._length)
        for token, i in self._ids.items():
            if token in automaton:
                self._shorter[i] = next((self._ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in automaton), -1)
        self.packed = _Memo(self._encode_piece)

    def _edge(self, token: int, side: int) -> list[int]:
        """The tokens that stand at one edge of ``token`` while it is built, first to last."""
        edge = [token]
        while edge[-1] in self._parts:
            edge.append(self._parts[edge[-1]][side])
        return edge[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging ``left`` and ``right``'s bytes in rank order never joins across their border."""
        a, b, rank = self._edge(left, 1), self._edge(right, 0), self._rank
        i = j = 0
        while True:
            grow_a = rank[a[i + 1]] if i + 1 < len(a) else _NEVER
            grow_b = rank[b[j + 1]] if j + 1 < len(b) else _NEVER
            across = self._rank_of_pair.get((a[i], b[j]), _NEVER)
            if across < grow_a and across <= grow_b and across != _NEVER:
                return False
            if grow_a == grow_b == _NEVER:
                return True
            if grow_a <= grow_b:
                i += 1
            else:
                j += 1

    def _compatible(self, left: int, right: int) -> bool:
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) >= 2 * _MEMO_PIECES:
                self._fits.clear()
            known = self._fits[left, right] = self._stay_apart(left, right)
        return known

    def _encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode("latin-1")
        tokens = [token for _, token in self._automaton.iter_long(text)]
        if all(map(self._compatible, tokens, tokens[1:])):
            return tokens
        length, longest = self._length, [-1] * len(text)
        for last, token in self._automaton.iter(text):
            longest[last - length[token] + 1] = token  # a later end means a longer token
        tokens = []
        closed = bytearray(len(text) + 1)
        at, token = 0, longest[0]
        while at < len(text):
            while token >= 0 and (closed[at + length[token]] or tokens and not self._compatible(tokens[-1], token)):
                token = self._shorter[token]
            if token >= 0:
                tokens.append(token)
                at += length[token]
                token = longest[at] if at < len(text) else -1
            else:
                closed[at] = 1
                token = tokens.pop()
                at -= length[token]
        return tokens

    @property
    def longest_special(self) -> int:
        """Characters of the longest special token."""
        return max(map(len, self._specials), default=1)

    def parts(self, text: str) -> list[str]:
        """``text`` cut at special tokens, which stand at the odd places."""
        return self._special.split(text) if self._specials else [text]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; strings of special tokens become those tokens."""
        parts = self.parts(text)
        ids = [
            np.int32(self._specials[part]).tobytes() if i % 2 else b"".join(map(self.packed.__getitem__, pre_tokens(part)))
            for i, part in enumerate(parts)
        ]
        return np.frombuffer(b"".join(ids), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``. Ids outside the vocabulary are left out; bytes that aren't UTF-8 become U+FFFD."""
        ids = ids[(ids >= 0) & (ids < len(self._length))]
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self._bytes[places].tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(spec: str) -> BytePairCodec:
    """The codec of a tokenizer's JSON text, built once per Python worker."""
    return BytePairCodec(spec)


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids) if ids else np.empty(0, np.int32))


def encode_text(text: Column, spec: str) -> Column:
    """``array<int>``: the token ids of each text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(spec)
        return _id_lists([own.encode(t.as_py() or "") for t in texts])

    return encode(text)


def decode_ids(ids: Column, spec: str) -> Column:
    """``string``: the text of each list of token ids; null for a null list."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        own = codec(spec)
        known = ([i for i in x.as_py() if i is not None] if x.is_valid else None for x in lists)
        return pa.array([None if x is None else own.decode(np.array(x, dtype=np.int64)) for x in known], pa.string())

    return decode(ids)


def round_trip(text: Column, spec: str) -> Column:
    """``struct<ids: array<int>, decoded: string>``: each text encoded, and its
    ids decoded again, in one pass over the texts."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        own = codec(spec)
        ids = [own.encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([_id_lists(ids), pa.array([own.decode(x) for x in ids], pa.string())], ["ids", "decoded"])

    return both(text)
