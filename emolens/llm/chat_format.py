"""Conversations repaired at minimum cost and rendered as chat text.

A model is trained on one optional system turn, then user and assistant in turn, ending with the
assistant.  Where the stored turns break that order, a turn can be merged with the one before it, be
given another role, or be preceded by an empty turn; two turns of the same role can be kept apart by one.  Each repair has a cost, and dynamic programming over
the roles that may follow each other finds the cheapest repair of the whole conversation.

A conversation of any length is worked on in chunks.  What a chunk costs from each role before it to each
role at its end is a small table; joining these tables gives the roles between the chunks, after which
the chunks are repaired apart from each other.  The result has one piece of text per stored turn, and the
pieces of a conversation, one after another, are its rendered form.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.workspace import group_bounds, stored, whole_groups
from emolens.sources.tables import table_path

#: States of the automaton: the role of the turn before, or the start of the conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: A chunk holds up to two to this power of turns.
CHUNK_BITS = 12


@dataclass(frozen=True)
class Costs:
    """What each repair costs."""

    merge: float = 2
    relabel: float = 4
    insert: float = 3

    def label(self, role: str | None, label: int) -> float:
        """Give a turn a role; to name one that has no known role costs a quarter."""
        if role == ROLES[label]:
            return 0
        return self.relabel if role in ROLES[1:] else self.relabel / 4

    def merges(self, before: int, label: int) -> bool:
        """Whether a turn is merged with the one before it: if they share a role, and it costs no more than an empty turn."""
        return before == label and (label == SYSTEM or self.merge <= self.insert)

    def step(self, before: int, label: int) -> float:
        """Let a turn follow another one, merging it or putting empty turns between them."""
        if self.merges(before, label):
            return self.merge
        if label == SYSTEM and before != START:
            return math.inf
        return self.insert * len(between(before, label))


def between(before: int, label: int) -> tuple[int, ...]:
    """The empty turns that make ``label`` legal after ``before``."""
    if before == label:
        return (ASSISTANT,) if label == USER else (USER,)
    return (USER,) if label == ASSISTANT and before in (START, SYSTEM) else ()


def closing(last: int) -> tuple[int, ...]:
    """The empty turns that end a conversation with the assistant."""
    return {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,)}.get(last, ())


Table = Sequence[Sequence[float]]


def turn_table(role: str | None, costs: Costs) -> Table:
    """Cost of one turn from each state before it to each state after it."""
    return [
        [math.inf if after == START else costs.label(role, after) + costs.step(before, after) for after in range(4)]
        for before in range(4)
    ]


def cheapest(tables: Sequence[Table], entry: int, last: Sequence[float]) -> tuple[list[int], float]:
    """States after each table on the cheapest way from ``entry``, where ending in state s adds ``last[s]``.

    Among equally cheap ways, the one with the earlier roles wins.
    """
    cost, came = [0 if s == entry else math.inf for s in range(4)], []
    for table in tables:
        best = [min((cost[b] + table[b][a], b) for b in range(4)) for a in range(4)]
        cost = [c for c, _ in best]
        came.append([b for _, b in best])
    total, state = min((c + x, s) for s, (c, x) in enumerate(zip(cost, last, strict=True)))
    states = []
    for origins in reversed(came):
        states.append(state)
        state = origins[state]
    return states[::-1], total


def _only(state: int) -> list[float]:
    return [0 if s == state else math.inf for s in range(4)]


def _chunk_costs(costs: Costs):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "chunk"):
            convs, chunks, roles = (table[k].to_pylist() for k in ("conv_id", "chunk", "role"))
            found = []
            for start, end in group_bounds(table["chunk"].to_numpy()):
                turns = [turn_table(r, costs) for r in roles[start:end]]
                whole = [cheapest(turns, before, _only(after))[1] for before in range(4) for after in range(4)]
                found.append((convs[start], chunks[start], table["place"][start].as_py(), whole))
            names = ["conv_id", "chunk", "place", "costs"]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names)

    return rows


def _chunk_ends(costs: Costs):
    last = [math.inf, *(costs.insert * len(closing(s)) for s in range(1, 4))]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conv_id"):
            chunks, wholes = table["chunk"].to_pylist(), table["costs"].to_pylist()
            found = []
            for start, end in group_bounds(table["conv_id"].to_numpy()):
                tables = [[w[4 * b : 4 * b + 4] for b in range(4)] for w in wholes[start:end]]
                states, _ = cheapest(tables, START, last)
                ends = [False] * (end - start - 1) + [True]
                found += zip(chunks[start:end], [START, *states[:-1]], states, ends, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["chunk", "entry", "exit", "ends"])

    return rows


def rendered(before: int, state: int, merged: bool, text: str | None, ends: bool) -> str:
    """The piece of text that a turn adds: it ends the turn before, unless it is merged with it."""
    text = (text or "").replace("<|", "< |")
    opened = "" if before == START else "<|im_end|>\n"
    piece = "\n" + text if merged else opened + "".join(
        f"<|im_start|>{ROLES[s]}\n<|im_end|>\n" for s in between(before, state)
    ) + f"<|im_start|>{ROLES[state]}\n{text}"
    if ends:
        piece += "<|im_end|>\n" + "".join(f"<|im_start|>{ROLES[s]}\n<|im_end|>\n" for s in closing(state))
    return piece


def _repaired(costs: Costs):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "chunk"):
            roles, texts, entries, exits, ends = (table[k].to_pylist() for k in ("role", "text", "entry", "exit", "ends"))
            labels, merged, pieces = [], [], []
            for start, end in group_bounds(table["chunk"].to_numpy()):
                states, _ = cheapest([turn_table(r, costs) for r in roles[start:end]], entries[start], _only(exits[start]))
                for k, (before, state) in enumerate(zip([entries[start], *states[:-1]], states, strict=True), start):
                    labels.append(ROLES[state])
                    merged.append(costs.merges(before, state))
                    pieces.append(rendered(before, state, merged[-1], texts[k], ends[start] and k == end - 1))
            yield from pa.table(
                [table["conv_id"], table["place"], table["turn"], table["role"], labels, merged, pieces],
                ["conv_id", "place", "turn", "role", "new_role", "merged", "rendered"],
            ).to_batches()

    return rows


def repaired_turns(turns: DataFrame, costs: Costs = Costs(), chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Repair conversations and render them.

    ``turns`` needs ``conv_id`` (integer), ``turn``, ``role`` and ``text``; other columns are ignored, and so are
    rows with a null ``conv_id``.  Turns are ordered by ``turn``, nulls first, then by role and text; repeated
    rows are turns of their own.  A null text is empty; a null or unknown role is to be named.  Chat markers
    within a text are broken up, so that a text cannot end its own turn.

    Returns one row per stored turn: ``conv_id, place`` (ascending within a conversation, with gaps), ``turn, role,
    new_role, merged`` (with the turn before), ``rendered``.
    """
    order = ["conv_id", "turn", "role", "text"]
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").where("conv_id is not null")
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, "turns").withColumn("chunk", F.xxhash64("conv_id", F.shiftright("place", chunk_bits)))
    in_chunks = placed.select("conv_id", "place", "role", "chunk").repartition("chunk").sortWithinPartitions("chunk", "place")
    ends = (
        in_chunks.mapInArrow(_chunk_costs(costs), "conv_id long, chunk long, place long, costs array<double>")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(_chunk_ends(costs), "chunk long, entry long, exit long, ends boolean")
    )
    return (
        placed.join(ends, "chunk")
        .repartition("chunk")
        .sortWithinPartitions("chunk", "place")
        .mapInArrow(
            _repaired(costs),
            f"conv_id long, place long, turn {dict(turns.dtypes)['turn']}, role string, new_role string, merged boolean, rendered string",
        )
    )


def chat_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored conversations, repaired and rendered turn by turn."""
    return repaired_turns(spark.read.parquet(table_path(data_dir, "conversations")))
