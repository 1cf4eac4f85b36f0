"""Near-duplicate documents by fast similarity sketches of their word shingles.

1. Each text becomes its set of word shingles.  Equal sets are collapsed into one class.
2. A sketch of each class is cut into bands; classes that agree on a whole band fall into one
   coarse group.  Number and height of the bands follow from the lowest similarity that counts:
   a pair that has just that shares no band with a probability of 1 in 20,000 at most.
3. Within its group a class is compared on full sets with those that share a band with it, and only
   confirmed links count.

A coarse group that is too large for one task is cut into parts, and each pair of parts becomes a
task of its own.  Tasks return at most one link per class, however many links they confirm.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.components import connected_components
from emolens.llm.text_arrays import mixed, shingle_sets
from emolens.llm.workspace import discard, documents, group_bounds, stored, whole_groups

#: Greatest probability that a pair at the lowest similarity shares no band.
MISSED = 1 / 20_000
#: Most values of a band, and of a sketch if lower bands can do with fewer.
BAND_ROWS, SKETCH_VALUES = 6, 256
#: Shingles of one part of a group; a task holds two parts at most.
PART_SHINGLES = 4_000_000
_EMPTY = np.uint64(2**64 - 1)


def band_shape(percent: int) -> tuple[int, int]:
    """Number and height of the bands for pairs of a similarity of ``percent`` / 100 or more."""
    for rows in range(BAND_ROWS, 0, -1):
        differs = 1 - (percent / 100) ** rows
        bands = math.ceil(math.log(MISSED) / math.log(differs)) if differs > 0 else 1
        if bands * rows <= SKETCH_VALUES:
            break
    return bands, rows


def similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Fast similarity sketches of ``size`` values, one row per set.

    In each of the first ``size`` rounds every element is thrown into a hashed bin and the smallest
    hash of a bin stays; earlier rounds win over later ones.  Round ``size + b`` throws all elements
    into bin ``b``, so no bin stays empty.  Sets whose bins are full take no part in later rounds.
    """
    table = np.full(len(sets) * size, _EMPTY)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for step in range(2 * size):
        if not len(elements):
            break
        hashes = mixed(elements + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        bins = (hashes >> np.uint64(40)) % np.uint64(size) if step < size else np.uint64(step - size)
        values = (np.uint64(step) << np.uint64(40)) | (hashes & np.uint64(2**40 - 1))
        np.minimum.at(table, owner * size + bins.astype(np.int64), values)
        wanting = (table.reshape(-1, size) == _EMPTY).any(axis=1)[owner]
        elements, owner = elements[wanting], owner[wanting]
    return table.reshape(-1, size)


def _sketched(width: int, bands: int, band_rows: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets = batch.column("doc_id"), shingle_sets(batch.column("text"), width)
            for start in range(0, batch.num_rows, 500):
                part = [s for _, s in zip(range(start, min(start + 500, batch.num_rows)), sets)]
                sketch = similarity_sketches(part, bands * band_rows).reshape(len(part), bands, band_rows)
                band = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(part), bands))
                for k in range(band_rows):
                    band = mixed(band * np.uint64(0xD6E8FEB86659FD93) + sketch[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(start, len(part)),
                        pa.array([len(s) for s in part], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in part], pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, len(part) * bands + 1, bands), pa.int32()),
                            pa.array(band.reshape(-1).view(np.int64)),
                        ),
                    ],
                    ["doc_id", "n_shingles", "set_digest", "bands"],
                )

    return rows


def _with_sets(width: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), width)], pa.large_binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "bands", "blocks")), sets.cast(pa.binary())], ["doc_id", "bands", "blocks", "shingles"]
            )

    return rows


class _SharedShingles:
    """Tells which sets of a block share enough elements with one of them."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.sets = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(self.sizes)[:-1])
        self.marked = np.zeros(1 + max(int(s.max()) for s in self.sets), bool)

    def __call__(self, item: int, others: np.ndarray) -> np.ndarray:
        own, sizes = self.sets[item], self.sizes[others]
        self.marked[own] = True
        held = np.concatenate([self.sets[i] for i in others.tolist()])
        shared = np.add.reduceat(self.marked[held], np.cumsum(sizes) - sizes, dtype=np.int64)
        self.marked[own] = False
        return 100 * shared >= self.percent * (self.sizes[item] + sizes - shared)


def linked_in_block(sets: list[np.ndarray], bands: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a block the number of the first one that it is linked with, directly or through others.

    ``bands`` has a row per set.  Only sets that agree on a band are compared, and those that have been reached drop out, so
    that a group of copies is used up after a few comparisons and a chain of loosely related sets takes few in all.
    """
    buckets = np.unique(bands, return_inverse=True)[1].reshape(bands.shape)
    order = np.argsort(buckets, axis=None, kind="stable")
    waiting = np.split(order // bands.shape[1], np.cumsum(np.bincount(buckets.reshape(-1)))[:-1])
    enough, component, reached = _SharedShingles(sets, percent), np.arange(len(sets)), np.zeros(len(sets), bool)
    for first in range(len(sets)):
        if reached[first]:
            continue
        reached[first], queue = True, [first]
        while queue:
            item, near = queue.pop(), []
            for bucket in buckets[item].tolist():
                waiting[bucket] = waiting[bucket][~reached[waiting[bucket]]]
                near.append(waiting[bucket])
            others = np.unique(np.concatenate(near))
            if len(others):
                found = others[enough(item, others)]
                component[found], reached[found] = first, True
                queue += found.tolist()
    return component


def _confirmed(percent: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            keys, ids = table["block"].to_numpy(), table["doc_id"].to_numpy()
            for start, end in group_bounds(keys):
                if end - start < 2:
                    continue
                sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"].slice(start, end - start)]
                bands = table["bands"].slice(start, end - start).combine_chunks().flatten().to_numpy()
                component = linked_in_block(sets, bands.reshape(len(sets), -1), percent)
                linked = np.flatnonzero(component != np.arange(len(sets)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start:end][linked]), pa.array(ids[start:end][component[linked]])], ["a", "b"]
                )

    return rows


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, part_shingles: int = PART_SHINGLES
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.  A text with fewer
    than ``width`` words has its whole sequence as its one shingle.  Null texts and texts without
    words have no shingles and link with nothing.  Rows with a null ``doc_id`` are left out; rows
    that repeat a ``doc_id`` are returned as often as they occur.

    Returns ``doc_id, n_shingles, component_id, kept``: the smallest doc_id reachable over links,
    and whether the document is that one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketches = stored(
        docs.mapInArrow(_sketched(width, *band_shape(percent)), "doc_id long, n_shingles long, set_digest binary, bands array<long>"), "sketches"
    )
    classes = sketches.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("doc_id"))
    first = sketches.join(classes.select("doc_id"), "doc_id", "left_semi")

    bands = first.select("doc_id", F.explode("bands").alias("band"))
    lowest = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # Read from a table and not from its aggregation, the join can split a band that very many share.
    shared = stored(lowest, "shared-bands")
    coarse = connected_components(
        bands.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("low").alias("b")).where("a != b")
    )
    discard(shared)

    members = coarse.join(first.select(F.col("doc_id").alias("node"), "n_shingles", "bands").dropDuplicates(["node"]), "node")
    parts = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / F.lit(part_shingles)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.sequence(F.lit(0), F.col("parts") - 1)
    blocks = F.when(F.col("parts") == 1, F.array(F.xxhash64("component"))).otherwise(
        F.transform(
            F.filter(other, lambda x: x != F.col("part")),
            lambda x: F.xxhash64("component", F.least(x, "part"), F.greatest(x, "part")),
        )
    )
    placed = members.join(parts, "component").withColumn("part", part).select(
        F.col("node").alias("doc_id"), "bands", blocks.alias("blocks")
    )
    links = (
        docs.join(placed, "doc_id")
        .mapInArrow(_with_sets(width), "doc_id long, bands array<long>, blocks array<long>, shingles binary")
        .select("doc_id", "bands", F.explode("blocks").alias("block"), "shingles")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_confirmed(percent), "a long, b long")
    )
    reached = connected_components(links).withColumnRenamed("node", "doc_id")
    of_class = classes.join(reached, "doc_id", "left").select(
        "set_digest", F.coalesce("component", "doc_id").alias("component_id")
    )
    return (
        sketches.select("doc_id", "n_shingles", "set_digest")
        .join(of_class, "set_digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(documents(spark, data_dir), width=3, percent=85)
