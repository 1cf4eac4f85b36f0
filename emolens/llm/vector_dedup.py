"""Near-duplicate embeddings through an inverted multi-index.

Vectors are cut into halves, and each half has a codebook of its own.  A pair of codewords is a cell of
the product grid, and every vector lies in the cell of its nearest codewords.  A vector then looks
for partners in the cells nearest to it, in the order of their summed distance.  How far it goes is
worked out beforehand: far enough that the wanted share of partners at the lowest similarity is met.
Since either vector of a pair may find the other, fewer pairs are missed than that.  Every pair found is
verified by its cosine in double precision.

Vectors of different lengths are never compared: each length has an index and cells of its own.

Large cells are split, and so are their visitors: a task compares a bounded number of both.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.components import connected_components
from emolens.llm.workspace import group_bounds, stored, whole_groups
from emolens.sources.tables import table_path

#: Vectors that the codebooks are fitted to at most, taken in the order of a hash of their id.
SAMPLE = 20_000
#: Wanted vectors per cell, and the most that one task holds of a cell and of its visitors.
CELL, HELD, VISITING = 1_000, 4_000, 20_000


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of a list column in double precision, scaled to length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    table = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    table = table / np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _squared_distances(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.square(table).sum(axis=1)[:, None] - 2 * table @ words.T + np.square(words).sum(axis=1)


def codebook(table: np.ndarray, size: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """``size`` codewords for the rows of a table, by Lloyd's iterations."""
    words = table[random.choice(len(table), size, replace=False)]
    for _ in range(rounds):
        nearest = _squared_distances(table, words).argmin(axis=1)
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, table)
        count = np.bincount(nearest, minlength=size)
        words = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], words)
    return words


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and how much farther than the nearest a visited cell may be."""

    first: np.ndarray
    second: np.ndarray
    reach: float = 0.0

    def distances(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row and codeword of a half: squared distance beyond that of the nearest one."""
        half = self.first.shape[1]
        pair = _squared_distances(table[:, :half], self.first), _squared_distances(table[:, half:], self.second)
        return pair[0] - pair[0].min(axis=1, keepdims=True), pair[1] - pair[1].min(axis=1, keepdims=True)

    def cells(self, table: np.ndarray) -> np.ndarray:
        """The cell of each row."""
        a, b = self.distances(table)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)

    def visits(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cells within reach, as pairs of row and cell.

        Goes through both codebooks from near to far at the same time: the farther the first codeword,
        the fewer second ones are left.
        """
        a, b = self.distances(table)
        order = a.argsort(axis=1)
        rows, cells = [], []
        for rank in range(len(self.first)):
            word = order[:, rank]
            spent = a[np.arange(len(a)), word]
            if not (spent <= self.reach).any():
                break
            row, other = np.nonzero(b <= (self.reach - spent)[:, None])
            rows.append(row)
            cells.append(word[row] * len(self.second) + other)
        return np.concatenate(rows), np.concatenate(cells)


def fitted_index(sample: np.ndarray, size: int, least: float, recall: float) -> MultiIndex:
    """Fit codebooks, and a reach at which ``recall`` of partners of cosine ``least`` are visited.

    The partners are made from the sample by turning each vector in a random direction.
    """
    random, half = np.random.default_rng(11), sample.shape[1] // 2
    index = MultiIndex(codebook(sample[:, :half], size, random), codebook(sample[:, half:], size, random))
    aside = random.standard_normal(sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    cells = index.cells(least * sample + math.sqrt(max(0.0, 1 - least * least)) * aside)
    a, b = index.distances(sample)
    row = np.arange(len(sample))
    beyond = a[row, cells // size] + b[row, cells % size]
    return MultiIndex(index.first, index.second, float(np.quantile(beyond, recall)) + 1e-9)


def _placed(indexes: dict[int, tuple[int, MultiIndex]]):
    """Place vectors by the index of their length, whose cells are numbered from a first one on."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                mixed = batch.slice(start, 2000)
                lengths = mixed.column("embedding").value_lengths().to_numpy()
                for length in np.unique(lengths).tolist():
                    part = mixed.filter(pa.array(lengths == length))
                    first, index = indexes[length]
                    table = unit_rows(part.column("embedding"))
                    row, cell = index.visits(table)
                    order = np.lexsort((cell, row))
                    ends = np.searchsorted(row[order], np.arange(len(table) + 1))
                    visits = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(first + cell[order], pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(first + index.cells(table), pa.int32()), visits],
                        [*part.schema.names, "cell", "visits"],
                    )

    return rows


def _compared(least: float):
    """Compare the vectors of a cell with its visitors; each pair counts in one place only."""

    def links(held: pa.Table, visitors: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, weights, cells = (held[k].to_numpy() for k in ("vec_id", "copies", "cell"))
        table = unit_rows(held["embedding"])
        back = held["visits"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), back.value_lengths().to_numpy())
        returned = np.unique(owner * (1 << 31) + back.flatten().to_numpy())
        for start in range(0, visitors.num_rows, 2000):
            part = visitors.slice(start, 2000)
            other_ids, other_weights, other_cells = (part[k].to_numpy() for k in ("vec_id", "copies", "cell"))
            i, j = np.nonzero(unit_rows(part["embedding"]) @ table.T >= least)
            key = j * (1 << 31) + other_cells[i]
            mutual = returned[np.minimum(np.searchsorted(returned, key), len(returned) - 1)] == key
            same = other_cells[i] == cells[j]
            counts = np.where(same, other_ids[i] < ids[j], ~mutual | (cells[j] < other_cells[i]))
            i, j = i[counts], j[counts]
            if not len(i):
                continue
            lowest, other_lowest = ids.copy(), other_ids.copy()
            while True:
                before = lowest.sum(), other_lowest.sum()
                np.minimum.at(lowest, j, other_lowest[i])
                np.minimum.at(other_lowest, i, lowest[j])
                if before == (lowest.sum(), other_lowest.sum()):
                    break
            found = np.bincount(j, other_weights[i], len(ids)).astype(np.int64)
            other_found = np.bincount(i, weights[j], len(other_ids)).astype(np.int64)
            for who, n, low in ((ids, found, lowest), (other_ids, other_found, other_lowest)):
                some = n > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(who[some]), pa.array(n[some]), pa.array(low[some])], ["vec_id", "links", "low"]
                )

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            visiting = table["visiting"].to_numpy()
            for start, end in group_bounds(table["task"].to_numpy()):
                middle = start + int((~visiting[start:end]).sum())
                if start < middle < end:
                    yield from links(table.slice(start, middle - start), table.slice(middle, end - middle))

    return rows


def _each(count: str) -> F.Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def linked_vectors(vectors: DataFrame, least: float = 0.9, recall: float = 0.95, sample: int = SAMPLE) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more.

    ``vectors`` needs ``vec_id`` (integer) and ``embedding`` (array of numbers); other columns are ignored,
    and so are rows with a null ``vec_id``.  Vectors that are null, zero or empty, or that hold a null or
    non-finite number link with nothing, and others only with vectors of their length.  Repeated rows
    count as vectors of their own.

    Returns ``vec_id, n_links, component_id, kept``: how many others it links with, the smallest vec_id that
    links lead to, and whether that is its own.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    sound = vectors.where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    classes = stored(sound.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    # One row per length of vectors.
    lengths = classes.groupBy(F.size("embedding").alias("n")).agg(F.count("*").alias("vectors")).orderBy("n").collect()
    if not lengths:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    indexes, cells = {}, 0
    for length, count in lengths:
        size = min(2 ** max(0, round(math.log2(count / CELL) / 2)), max(1, min(count, sample) // 20))
        if size == 1:  # a single cell, whatever its codewords
            index = MultiIndex(np.zeros((1, length // 2)), np.zeros((1, length - length // 2)))
        else:
            chosen = classes.where(F.size("embedding") == length).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample)
            index = fitted_index(unit_rows(chosen.select("embedding").toArrow()["embedding"]), size, least, recall)
        indexes[length] = cells, index
        cells += size * size

    placed = stored(
        classes.mapInArrow(
            _placed(indexes), f"embedding {dict(classes.dtypes)['embedding']}, vec_id long, copies long, cell int, visits array<int>"
        ),
        "placed-vectors",
    )
    visits = placed.select("vec_id", F.explode("visits").alias("at"))
    tasks = (
        placed.groupBy(F.col("cell").alias("at"))
        .agg(F.ceil(F.count("*") / HELD).alias("parts"))
        .join(visits.groupBy("at").agg(F.ceil(F.count("*") / VISITING).alias("shares")), "at")
    )
    part, share = F.pmod(F.xxhash64("vec_id"), "parts"), F.pmod(F.xxhash64("vec_id", F.lit(1)), "shares")
    columns = ["vec_id", "copies", "cell", "embedding"]
    held = (
        placed.withColumn("at", F.col("cell"))
        .join(tasks, "at")
        .select("at", part.alias("part"), _each("shares").alias("share"), F.lit(False).alias("visiting"), *columns, "visits")
    )
    visitors = (
        placed.select(*columns, F.explode("visits").alias("at"))
        .join(tasks, "at")
        .select("at", _each("parts").alias("part"), share.alias("share"), F.lit(True).alias("visiting"), *columns)
        .withColumn("visits", F.lit(None).cast("array<int>"))
    )
    found = stored(
        held.unionByName(visitors)
        .withColumn("task", F.xxhash64("at", "part", "share"))
        .drop("at", "part", "share")
        .repartition("task")
        .sortWithinPartitions("task", "visiting")
        .mapInArrow(_compared(least), "vec_id long, links long, low long"),
        "vector-links",
    )
    reached = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    of_class = (
        classes.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    return (
        vectors.join(of_class, "embedding", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: cosine 0.9 or more."""
    return linked_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
