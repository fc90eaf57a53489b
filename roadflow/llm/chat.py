"""Chat formatting with minimum-cost role repair.

A chat is legal if it may open with a system turn, goes on with user and
assistant in turn, beginning with the user, and ends with the assistant.  For
any other sequence of roles, dynamic programming over this automaton finds the
cheapest repair made of merged turns, relabelled turns and inserted empty turns.
The repaired chat is written in the ChatML form.

Long chats are split into parts of `PART_TURNS` turn numbers.  The costs of a
part from each state of the automaton to each other form a small matrix, and
these matrices settle where every part begins and ends.  So the parts of a chat
of any length are repaired side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.tables import written

ROLES = ["system", "user", "assistant"]  # states 1 to 3; 0 is the start
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
START, LAST = 0, 3
MERGE, RELABEL, INSERT, NAME_UNKNOWN = 1.0, 2.0, 3.0, 0.5
PART_TURNS = 4096
STATES = range(4)


def _insertions() -> dict[tuple[int, int], tuple[int, ...]]:
    """The shortest run of turns that leads from each state to each other one."""
    paths: dict[tuple[int, int], tuple[int, ...]] = {(s, s): () for s in STATES}
    for _ in STATES:
        for (a, b), path in list(paths.items()):
            for c in NEXT[b]:
                if len(paths.get((a, c), range(9))) > len(path) + 1:
                    paths[a, c] = (*path, c)
    return paths


INSERTIONS = _insertions()


def _moves(role: str | None) -> list[tuple[float, int, int, str, tuple[int, ...]]]:
    """Every way to take a turn: cost, state before, state after, action and the turns inserted before it."""
    known = ROLES.index(role) + 1 if role in ROLES else None
    name = lambda state: 0.0 if state == known else NAME_UNKNOWN if known is None else RELABEL
    moves = [(MERGE + name(s), s, s, "merge", ()) for s in STATES if s != START]
    for (a, b), path in INSERTIONS.items():
        for after in NEXT[b]:
            moves.append((INSERT * len(path) + name(after), a, after, "keep" if after == known else "relabel", path))
    return sorted(moves)


_MOVES = {role: _moves(role) for role in [None, *ROLES]}


def costs(roles: list[str | None]) -> np.ndarray:
    """Least cost of these turns from each state to each other one."""
    total = np.where(np.eye(4) > 0, 0.0, np.inf)
    for role in roles:
        step = np.full((4, 4), np.inf)
        for cost, a, b, _, _ in _MOVES.get(role, _MOVES[None]):
            step[a, b] = min(step[a, b], cost)
        total = (total[:, :, None] + step[None]).min(axis=1)
    return total


def repair(roles: list[str | None], first: int = START, last: int = LAST) -> list[tuple[str, int, tuple[int, ...]]]:
    """The cheapest way through these turns from state `first` to `last`: action, role and inserted turns for each."""
    best, back = [0.0 if s == first else np.inf for s in STATES], []
    for role in roles:
        new, how = [np.inf] * 4, [None] * 4
        for move in _MOVES.get(role, _MOVES[None]):
            cost = best[move[1]] + move[0]
            if cost < new[move[2]]:
                new[move[2]], how[move[2]] = cost, move
        best = new
        back.append(how)
    out, state = [], last
    for how in reversed(back):
        _, before, after, action, inserted = how[state]
        out.append((action, after, inserted))
        state = before
    return out[::-1]


def _groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, list[dict]]]:
    """Runs of rows with equal keys, across record batches."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, group in groupby(rows, key=lambda r: tuple(r[k] for k in keys)):
        yield key, list(group)


def _opened(state: int, text: str) -> str:
    return f"<|im_start|>{ROLES[state - 1]}\n{text}"


CLOSED = "<|im_end|>\n"


def _part_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (conv, part), rows in _groups(batches, "conv_id", "part"):
        yield pa.RecordBatch.from_pylist([{"conv_id": conv, "part": part, "costs": costs([r["role"] for r in rows]).ravel().tolist()}],
                                         schema=pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("costs", pa.list_(pa.float64()))]))


def _part_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state before and after each part on the cheapest way through the whole chat."""
    for (conv,), parts in _groups(batches, "conv_id"):
        best, back = np.where(np.arange(4) == START, 0.0, np.inf), []
        for p in parts:
            ways = best[:, None] + np.array(p["costs"]).reshape(4, 4)
            best = ways.min(axis=0)
            back.append(ways.argmin(axis=0))
        state = min((s for s in STATES if s != START), key=lambda s: (best[s] + INSERT * len(INSERTIONS[s, LAST]), s))
        found, is_last = [], True
        for p, how in zip(reversed(parts), reversed(back)):
            found.append({"chat": conv, "chat_part": p["part"], "first": int(how[state]), "last": state, "is_last": is_last})
            state, is_last = int(how[state]), False
        yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("chat", pa.int64()), ("chat_part", pa.int64()), ("first", pa.int32()),
                                                                  ("last", pa.int32()), ("is_last", pa.bool_())]))


CHATS = "conv_id long, part long, n_turns int, merged int, relabelled int, inserted int, cost double, text string"


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (conv, part), rows in _groups(batches, "conv_id", "part"):
        first, last, is_last = rows[0]["first"], rows[0]["last"], rows[0]["is_last"]
        state, pieces, count = first, [], {"merge": 0, "relabel": 0, "keep": 0, "insert": 0}

        def turn(after: int, text: str) -> None:
            nonlocal state
            pieces.append((CLOSED if state != START else "") + _opened(after, text))
            state = after

        cost = 0.0
        for row, (action, after, inserted) in zip(rows, repair([r["role"] for r in rows], first, last)):
            for s in inserted:
                turn(s, "")
            count[action] += 1
            count["insert"] += len(inserted)
            cost += MERGE * (action == "merge") + INSERT * len(inserted)
            if row["role"] not in ROLES:
                cost += NAME_UNKNOWN
            elif row["role"] != ROLES[after - 1]:
                cost += RELABEL
            if action == "merge":
                pieces.append("\n" + (row["text"] or ""))
            else:
                turn(after, row["text"] or "")
        if is_last:
            ending = INSERTIONS[last, LAST]
            for s in ending:
                turn(s, "")
            count["insert"] += len(ending)
            cost += INSERT * len(ending)
            pieces.append(CLOSED)
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in ((conv, pa.int64()), (part, pa.int64()), (len(rows), pa.int32()), (count["merge"], pa.int32()),
                                           (count["relabel"], pa.int32()), (count["insert"], pa.int32()), (cost, pa.float64()), ("".join(pieces), pa.string()))],
            ["conv_id", "part", "n_turns", "merged", "relabelled", "inserted", "cost", "text"])


def format_chats(turns: DataFrame) -> DataFrame:
    """Repaired chats in ChatML: conv_id, part, n_turns, merged, relabelled, inserted, cost, text.

    A chat has one row for every PART_TURNS turn numbers, nearly always one in
    all; its texts in the order of `part`, put together, are the whole chat.

    Turns go by their number, those without one last, equal numbers by role and
    text.  A role that is null or unknown gets the name that fits best.  A null
    text is empty.  Rows equal in every one of these columns count once.  Rows
    without a conv_id form one chat.  An empty table gives an empty result.
    Other columns are not read.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    turns = turns.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(2**62)))
    order = ["conv_id", "part", F.col("turn").asc_nulls_last(), "role", "text"]
    turns = written(turns, "chat_turns")
    parts = turns.repartition("conv_id", "part").sortWithinPartitions(*order).select("conv_id", "part", "role") \
        .mapInArrow(_part_costs, "conv_id long, part long, costs array<double>")
    states = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part") \
        .mapInArrow(_part_states, "chat long, chat_part long, first int, last int, is_last boolean")
    ready = turns.join(states, F.col("conv_id").eqNullSafe(F.col("chat")) & (F.col("part") == F.col("chat_part")))
    return ready.repartition("conv_id", "part").sortWithinPartitions(*order) \
        .select("conv_id", "part", "role", "text", "first", "last", "is_last").mapInArrow(_render, CHATS) \
        .withColumn("part", F.row_number().over(Window.partitionBy("conv_id").orderBy("part")) - 1)


def conversation_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, repaired and written out for training."""
    return format_chats(spark.read.parquet(f"{folder}/conversations.parquet"))
