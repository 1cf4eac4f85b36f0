"""The trie of conversation prefixes: what would be shared if common beginnings were processed once.

A node is a distinct sequence of first turns.  It is known by a 128-bit digest, which grows from turn to turn, and
named by its smallest conversation.  Conversations are dealt out to shards.  Each shard numbers the digests it has
seen without gaps by a minimal perfect hash and keeps its part of the trie in flat arrays over these numbers: counts,
and the number of the parent.  Sums over subtrees then take one step per depth, from the deepest up.  A node counts
in the shard of its smallest conversation only, so the sums of all shards add up to those of the whole trie, and no
shard has to hold a popular beginning as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emolens.llm.text_arrays import mixed
from emolens.llm.workspace import stored, whole_groups

#: Turns that a shard holds, about.
SHARD_TURNS = 200_000
#: Conversations of more turns are cut into stretches, which may lie in different shards.
STRETCH = 100_000


class SlotTable:
    """Minimal perfect hash of distinct 128-bit digests, given as two arrays of 64-bit integers.

    Each level hashes the digests that are left to twice as many bits.  Those that have a bit to themselves are
    settled, and the rank of that bit is their slot; the others go on to the next level.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = np.arange(len(high)), 0
        while len(left):
            bits = self._bits(high[left], low[left], len(self.levels), 2 * len(left))
            alone = np.bincount(bits, minlength=2 * len(left)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            left = left[~alone[bits]]
        self.high, self.low = np.zeros_like(high), np.zeros_like(low)
        slots = self._found(high, low)
        self.high[slots], self.low[slots] = high, low

    @staticmethod
    def _bits(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        salted = mixed(high.view(np.uint64) + np.uint64(level + 1)) ^ low.view(np.uint64)
        return (mixed(salted) % np.uint64(size)).astype(np.int64)

    def _found(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(high), -1), np.arange(len(high))
        for level, (alone, ranks) in enumerate(self.levels):
            bits = self._bits(high[left], low[left], level, len(alone))
            settled = alone[bits]
            slots[left[settled]] = ranks[bits[settled]]
            left = left[~settled]
        return slots

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 for one that the table does not hold."""
        slots = self._found(high, low)
        if len(self.high):
            slots[(self.high[slots] != high) | (self.low[slots] != low)] = -1
        return slots


_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = ("high", "low", "depth", "up_high", "up_low")


def _shard_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "stretch", SHARD_TURNS):
        row = {name: table[name].to_numpy().copy() for name in table.column_names}
        # A turn that a conversation is the first to have is a child of the turn before it.
        follows = (row["conv_id"][1:] == row["conv_id"][:-1]) & (row["starts"][1:] == 0)
        row["n_children"][:-1] += row["owned"][1:] * follows
        order = np.lexsort((row["low"], row["high"]))
        high, low = row["high"][order], row["low"][order]
        new = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        nodes = SlotTable(high[new], low[new])
        slot, size = nodes.slots(row["high"], row["low"]), int(new.sum())

        depth, up_high, up_low = (np.zeros(size, np.int64) for _ in range(3))
        depth[slot], up_high[slot], up_low[slot] = row["depth"], row["up_high"], row["up_low"]
        starts = np.zeros(size, bool)
        starts[slot] = row["starts"] != 0
        parent = np.where(starts, -1, nodes.slots(up_high, up_low))
        conv_id = np.full(size, np.iinfo(np.int64).max)
        np.minimum.at(conv_id, slot, row["conv_id"])
        sums = {name: np.zeros(size, np.int64) for name in _COUNTS}
        for name in _COUNTS:
            np.add.at(sums[name], slot, row[name])

        deepest_first = np.argsort(-depth, kind="stable")
        for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
            level = level[parent[level] >= 0]
            for name in ("n_leaves", "saved_tokens"):
                np.add.at(sums[name], parent[level], sums[name][level])
        columns = [nodes.high, nodes.low, depth, up_high, up_low, conv_id, *sums.values()]
        yield from pa.table([pa.array(c) for c in columns], [*_NODE, "conv_id", *_COUNTS]).to_batches(10_000)


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """The digest of the conversation up to each turn.

    ``turns`` needs ``conv_id`` (integer), ``turn``, ``role`` and ``text``; other columns are ignored, and so are rows with a null
    ``conv_id``.  Turns are ordered by ``turn``, nulls first; those of equal ``turn`` by a hash, which puts the same ones in the
    same order everywhere.  Null roles and texts are empty; repeated rows are turns of their own.

    Returns ``conv_id, depth`` (from 1), ``high, low`` (the digest), ``up_high, up_low`` (that before the turn, 0 at the first),
    ``length`` (code points of the text) and ``last``.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, F.lit(1), role).alias("b"),
        F.length(text).cast("long").alias("length"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        placed.withColumn("high", F.bit_xor(F.xxhash64("depth", "a", "b")).over(so_far))
        .withColumn("low", F.bit_xor(F.xxhash64("b", "a", "depth")).over(so_far))
        .select(
            "conv_id", "depth", "high", "low", "length",
            *(F.coalesce(F.lag(c).over(order), F.lit(0)).alias(f"up_{c}") for c in ("high", "low")),
            F.lead("depth").over(order).isNull().alias("last"),
        )
    )


def _with_later_stretches(steps: DataFrame, stretch: int) -> DataFrame:
    """Add what the later stretches of a conversation hold to the last turn of each stretch before them."""
    later = (
        steps.where("number > 0")
        .groupBy("conv_id", "number")
        .agg(F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"), F.min_by("owned", "depth").alias("child"))
    )
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("number")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = later.select(
        "conv_id",
        (F.col("number") * stretch).alias("depth"),
        F.sum("leaves").over(onwards).alias("leaves"),
        F.sum("saved").over(onwards).alias("saved"),
        "child",
    )
    pairs = {"n_leaves": "leaves", "saved_tokens": "saved", "n_children": "child"}
    return steps.join(added, ["conv_id", "depth"], "left").withColumns(
        {count: F.col(count) + F.coalesce(more, F.lit(0)) for count, more in pairs.items()}
    )


def prefix_nodes(prefixes: DataFrame, conversations: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The nodes of the trie that ``prefixes``, a stored result of :func:`conversation_prefixes`, make up.

    ``conversations`` has the ``conv_id`` of every conversation once, those without turns included.  Without conversations there
    is no node, not even the root.

    Returns per node: ``high, low`` (its digest, 0 for the root), ``depth``, ``conv_id`` (its smallest conversation),
    ``parent_conv_id`` (null for the root), ``n_convs`` that begin with it, ``n_children``, ``n_leaves`` among itself and the nodes
    below, and ``saved_tokens``: over it and the nodes below, the length of its last text for every conversation but one.
    """
    owners = prefixes.groupBy("high", "low", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("shared"), F.bool_and("last").alias("leaf")
    )
    owned = F.col("shared").isNotNull()
    number = F.floor((F.col("depth") - 1) / stretch)
    steps = prefixes.join(owners.drop("high", "low"), ["conv_id", "depth"], "left").select(
        *_NODE,
        "conv_id",
        number.alias("number"),
        F.xxhash64("conv_id", number).alias("stretch"),
        (F.col("depth") - 1 == number * stretch).cast("int").alias("starts"),
        owned.cast("long").alias("owned"),
        F.lit(1).cast("long").alias("n_convs"),
        F.lit(0).cast("long").alias("n_children"),
        F.when(owned & F.col("leaf"), 1).otherwise(0).cast("long").alias("n_leaves"),
        F.when(owned, (F.col("shared") - 1) * F.col("length")).otherwise(0).cast("long").alias("saved_tokens"),
    )
    if (prefixes.agg(F.max("depth")).first()[0] or 0) > stretch:
        steps = _with_later_stretches(stored(steps, "long-conversations"), stretch)
    columns = [*_NODE, "conv_id", "stretch", "starts", "owned", *_COUNTS]
    nodes = stored(
        steps.select(columns)
        .repartition("stretch")
        .sortWithinPartitions("stretch", "conv_id", "depth")
        .mapInArrow(_shard_sums, ", ".join(f"{c} long" for c in (*_NODE, "conv_id", *_COUNTS)))
        .groupBy(*_NODE)
        .agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _COUNTS)),
        "prefix-nodes",
    )

    top = nodes.where("depth = 1").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS[2:]), F.count("*").alias("n_children"))
    everything = conversations.agg(F.count("conv_id").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    first = everything.select("conv_id").scalar()
    root = top.select(
        *(F.lit(0).cast("long").alias(c) for c in _NODE[:3]),
        first.alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        everything.select("n_convs").scalar().alias("n_convs"),
        "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        "saved_tokens",
    ).where("n_convs > 0")
    parents = nodes.where("n_children > 0").select(
        F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("parent_conv_id")
    )
    below = nodes.where("depth > 1").join(parents, ["up_high", "up_low"])
    return root.unionByName(nodes.where("depth = 1").withColumn("parent_conv_id", first).select(root.columns)).unionByName(
        below.select(root.columns)
    )


def _listed_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, listed = None, None
    for batch in batches:
        done = []
        for high, low, conv_id in zip(*(batch.column(c).to_pylist() for c in ("high", "low", "conv_id")), strict=True):
            if (high, low) == node:
                listed.update(b",%d" % conv_id)
                continue
            if node is not None:
                done.append((*node, listed.hexdigest()))
            node, listed = (high, low), hashlib.sha256(b"%d" % conv_id)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["high", "low", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, listed.hexdigest())], ["high", "low", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of all conversations, each node with a digest of those that end there.

    For ``turns`` see :func:`conversation_prefixes`; ``conversations`` names the conversations by ``conv_id``, so that those
    without turns count as well; null and repeated ids in it count for nothing.

    Returns the columns of :func:`prefix_nodes` and ``ends_sha256``, the SHA-256 of the ids of the conversations that end at the node,
    ascending and joined with commas.  The ids are read in order and never held together, however many end at one node.
    """
    prefixes = stored(conversation_prefixes(turns), "conversation-prefixes")
    conversations = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")
    conversations = stored(conversations.union(prefixes.where("depth = 1").select("conv_id")).distinct(), "conversations")
    silent = conversations.join(prefixes.where("depth = 1"), "conv_id", "left_anti")
    ends = (
        prefixes.where("last")
        .select("high", "low", "conv_id")
        .union(silent.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id"))
        .repartition("high", "low")
        .sortWithinPartitions("high", "low", "conv_id")
        .mapInArrow(_listed_digests, "high long, low long, ends_sha256 string")
    )
    return prefix_nodes(prefixes, conversations).join(ends, ["high", "low"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )
