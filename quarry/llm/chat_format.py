"""Chat formatting with the least repair of turn roles.

A chat is legal when an optional system turn is followed by user and assistant
turns in alternation, ending with the assistant. Dynamic programming over that
automaton finds the cheapest way to make a chat legal: merge a turn into the one
before, give it another role, or insert an empty turn.

Long chats are cut into blocks by turn number, and where numbers repeat or are
missing, by the turns' places in order. A block is summed up by its cheapest cost
between any two states, so blocks combine without their turns, and no task ever
holds a whole chat that grows without bound.

Turns without a number come last in their chat. Turns with equal numbers keep
the order of their roles and texts, so repeated rows stand side by side and
merge; in more than one block of them, texts are in order of their beginnings. A null or unknown role always costs a new label. Null texts render as
empty ones. Turns without a chat id form one chat.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.synth import dense_ids
from quarry.sources.workspace import fresh_folder

ROLES = ("system", "user", "assistant")
MERGE, INSERT, RELABEL = 1, 2, 3

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NAMES = ("", *ROLES)
_NO_WAY = 1 << 40
#: Turns to insert between two turns that may not follow each other.
_BETWEEN = {
    (_START, _SYSTEM): (),
    (_START, _USER): (),
    (_SYSTEM, _USER): (),
    (_USER, _ASSISTANT): (),
    (_ASSISTANT, _USER): (),
    (_START, _ASSISTANT): (_USER,),
    (_SYSTEM, _ASSISTANT): (_USER,),
    (_USER, _USER): (_ASSISTANT,),
    (_ASSISTANT, _ASSISTANT): (_USER,),
}
#: Turns to insert after the last one.
_CLOSING = {_SYSTEM: (_USER, _ASSISTANT), _USER: (_ASSISTANT,), _ASSISTANT: ()}


@functools.cache
def _step(role: str | None, before: int, after: int) -> tuple[int, bool]:
    """The cost of a turn that takes the chat from one state to another, and whether it merges."""
    cost = 0 if role == _NAMES[after] else RELABEL
    ways = [(cost + MERGE, True)] if before == after != _START else []
    if (before, after) in _BETWEEN:
        ways.append((cost + INSERT * len(_BETWEEN[before, after]), False))
    return min(ways, default=(_NO_WAY, False))


@functools.lru_cache(maxsize=10_000)
def _paths(roles: tuple[str | None, ...], start: int) -> tuple[list[int], list[list[int]]]:
    """The cheapest cost of ending in each state, and for each turn the best state before it."""
    costs = [0 if s == start else _NO_WAY for s in range(4)]
    back = []
    for role in roles:
        ways = [min((costs[a] + _step(role, a, b)[0], a) for a in range(4)) for b in range(4)]
        costs = [min(cost, _NO_WAY) for cost, _ in ways]
        back.append([a for _, a in ways])
    return costs, back


def _states(back: list[list[int]], end: int) -> list[int]:
    states = [end]
    for best in reversed(back):
        states.append(best[states[-1]])
    return states[::-1]


def _opened(role: int) -> str:
    return f"<|im_start|>{_NAMES[role]}\n"


_END = "<|im_end|>\n"


def _repaired(roles: tuple[str | None, ...], start: int, end: int, last: bool) -> list[dict]:
    """For each turn its role, whether it merges, and the markup around its text."""
    states = _states(_paths(roles, start)[1], end)
    turns = []
    for role, a, b in zip(roles, states, states[1:]):
        merged = _step(role, a, b)[1]
        added = () if merged else _BETWEEN[a, b]
        markup = "\n" if merged else (_END if a else "") + "".join(_opened(r) + _END for r in added) + _opened(b)
        turns.append({"role": _NAMES[b], "merged": merged, "inserted": len(added), "before": markup, "after": ""})
    if last:
        turns[-1]["after"] = _END + "".join(_opened(r) + _END for r in _CLOSING[end])
        turns[-1]["inserted"] += len(_CLOSING[end])
    return turns


def _block_costs(roles: pa.Array) -> pa.Array:
    """Per block, the cheapest cost from each state to each other one."""
    costs = [[_paths(tuple(r), start)[0] for start in range(4)] for r in roles.to_pylist()]
    return pa.array(costs, pa.list_(pa.list_(pa.int64())))


def _block_borders(blocks: pa.Array) -> pa.Array:
    """The states between the blocks of each chat on its cheapest way."""
    out = []
    for chat in blocks.to_pylist():
        costs, back = [0, _NO_WAY, _NO_WAY, _NO_WAY], []
        for block in chat:
            ways = [min((costs[a] + block[a][b], a) for a in range(4)) for b in range(4)]
            costs = [cost for cost, _ in ways]
            back.append([a for _, a in ways])
        end = min(_CLOSING, key=lambda s: (costs[s] + INSERT * len(_CLOSING[s]), s))
        states = _states(back, end)
        out.append([{"start": a, "end": b, "last": i == len(chat)} for i, (a, b) in enumerate(zip(states, states[1:]), 1)])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())])))


def _repairs(roles: pa.Array, borders: pa.Array) -> pa.Array:
    repaired = [_repaired(tuple(r), b["start"], b["end"], b["last"]) for r, b in zip(roles.to_pylist(), borders.to_pylist())]
    kinds = [("role", pa.string()), ("merged", pa.bool_()), ("inserted", pa.int32()), ("before", pa.string()), ("after", pa.string())]
    return pa.array(repaired, pa.list_(pa.struct(kinds)))


def _cut_crowded(rows: DataFrame, block: int) -> DataFrame:
    """``rows`` with every part of more than ``block`` rows cut into slices of at most that many."""
    # Saved, so that its true size is known: a few parts are broadcast, and many are joined by a shuffle that splits large ones.
    folder = fresh_folder(rows.sparkSession, "crowded-parts")
    rows.groupBy("part").count().where(F.col("count") > block).select("part").write.parquet(folder)
    crowded = rows.sparkSession.read.parquet(folder)
    if crowded.isEmpty():
        return rows
    # The last sort key tells equal rows apart, so they spread over tasks.
    keyed = rows.join(crowded, "part", "left_semi").withColumn("row", F.monotonically_increasing_id())
    placed = dense_ids(keyed, ["part", "turn", "role", "hash", "row"], "place")
    part = F.struct("part.chat", "part.block", F.floor(F.col("place") / block).alias("slice"))
    return rows.join(crowded, "part", "left_anti").unionByName(placed.select(part.alias("part"), "turn", "role", "hash", "text"))


def formatted_chats(
    turns: DataFrame,
    chat_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    block: int = 1_000,
) -> DataFrame:
    """One row per turn: chat id, turn number, ``role`` as given,
    ``repaired_role``, ``merged`` (into the turn before), ``n_inserted`` (empty
    turns added next to it) and ``rendered``. A chat's ``rendered`` strings, in
    order of ``position``, join to the formatted chat.

    Turns with equal numbers are ordered by role, then by a hash of their text.
    ``block`` is how many turns of a chat are held at a time; it changes no result.
    """
    number = F.col(turn_column)
    rows = turns.select(
        F.struct(
            F.col(chat_column).alias("chat"),
            F.coalesce(F.floor(number / block), F.lit((1 << 62))).alias("block"),
            F.lit(0).cast("bigint").alias("slice"),
        ).alias("part"),
        number.alias("turn"),
        F.col(role_column).alias("role"),
        F.xxhash64(text_column).alias("hash"),
        F.col(text_column).alias("text"),
    )
    rows = _cut_crowded(rows, block)

    block_costs = F.arrow_udf(_block_costs, "array<array<bigint>>")
    block_borders = F.arrow_udf(_block_borders, "array<struct<start: int, end: int, last: boolean>>")
    repairs = F.arrow_udf(_repairs, "array<struct<role: string, merged: boolean, inserted: int, before: string, after: string>>")

    def blocks(*columns: str) -> DataFrame:
        return rows.groupBy("part").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("turns"))

    costs = blocks("turn", "role").select("part", block_costs("turns.role").alias("costs"))
    chats = costs.groupBy("part.chat").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("blocks"))
    borders = chats.select(F.explode(F.arrays_zip(F.col("blocks.part").alias("part"), block_borders("blocks.costs").alias("border"))).alias("b"))
    planned = blocks("turn", "role", "hash", "text").join(borders.select("b.part", "b.border"), "part")
    repaired = planned.select("part", "turns", repairs("turns.role", "border").alias("repairs"))
    each = repaired.select("part", F.posexplode(F.arrays_zip("turns", "repairs")).alias("at", "t"))

    def rendered() -> Column:
        return F.concat("t.repairs.before", F.coalesce("t.turns.text", F.lit("")), "t.repairs.after")

    return each.select(
        F.col("part.chat").alias(chat_column),
        F.col("t.turns.turn").alias(turn_column),
        F.struct("part.block", "part.slice", "at").alias("position"),
        F.col("t.turns.role").alias("role"),
        F.col("t.repairs.role").alias("repaired_role"),
        F.col("t.repairs.merged").alias("merged"),
        F.col("t.repairs.inserted").alias("n_inserted"),
        rendered().alias("rendered"),
    )
