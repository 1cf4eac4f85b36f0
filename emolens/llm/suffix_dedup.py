"""Removal of long byte strings that occur more than once in a collection of texts.

A string of ``length`` bytes is repeated if it also starts anywhere else, in the same text or in
another one.  Suffix order over a whole collection would need the collection in one place, so the
texts are first cut into short fragments that can be compared apart from each other:

1. Every string of ``length`` bytes has an anchor, the 64-byte piece in it with the smallest hash.
   Equal strings have equal anchors at equal places.  Neighbouring strings mostly share an anchor;
   together they form a fragment of less than twice ``length`` bytes.
2. An anchor that occurs once proves its strings unique.  Fragments that are equal as a whole prove
   theirs repeated; where they follow each other, as in a text of few repeated words, they stay one row.
   Only different fragments around equal anchors are left.
3. These are lined up at their anchors and sorted column by column from the right: each round
   inserts one byte per fragment, which updates the order of all suffixes that begin in this column
   and the lengths of their common prefixes.  A suffix that shares ``length`` bytes with a neighbour
   in that order is repeated.  The columns lie in a temporary file that is read once, in sequence.

An anchor with more different fragments than one task should hold is settled by counting the
digests of its single strings instead, which any number of tasks can share.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.text_arrays import mixed, slices, utf8
from emolens.llm.workspace import documents, stored, whole_groups

#: Different fragments of one anchor that one task sorts.
ANCHOR_FRAGMENTS = 50_000
#: Fragments that a task sorts at once, if their anchors have fewer.
SORTED_TOGETHER = 20_000
#: A text is searched in stretches of so many bytes, so that places fit 24 bits.
STRETCH = 1 << 23

#: ``times`` equal fragments follow each other, with ``covered`` strings in all.
_ANCHORS = "doc_id long, start long, strings int, before int, anchor long, digest long, times long, covered long"
_PLACE_BITS = np.uint64(24)
_BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def anchored_fragments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Fragments of texts that lie one after another in ``data``.

    Returns for each fragment where its first string starts, how many strings it has, where its
    anchor lies, and the anchor's hash.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    width = 1 << int(np.log2(max(2, length // 3)))
    piece, base, span = _BYTE_VALUE[data], 0x9E3779B97F4A7C17, 1
    while span < width:  # hashes of pieces of twice the length
        piece = piece[:-span] * np.uint64(base) + piece[span:]
        base, span = base * base % 2**64, 2 * span
    piece = mixed(piece)
    lowest = (piece >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(piece), dtype=np.uint64)
    pieces, span = length - width + 1, 1
    while 2 * span <= pieces:  # the smallest of twice as many pieces
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if pieces > span:
        lowest = np.minimum(lowest[: span - pieces], lowest[pieces - span :])
    inside = np.repeat(offsets[1:], np.diff(offsets))[: len(lowest)] - np.arange(len(lowest)) >= length
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none, none, none, none
    anchors = (lowest[starts] & np.uint64(2**24 - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    return starts[first], np.diff(first, append=len(starts)), anchors[first], piece[anchors[first]].view(np.int64)


def _stretches(column: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Slices of texts; a very long text comes in stretches that overlap by ``length - 1`` bytes."""
    for first, _, data, offsets in slices(column):
        if len(data) <= 2 * STRETCH:
            yield first, data, offsets, 0
            continue
        for start in range(0, len(data), STRETCH):
            part = data[start : start + STRETCH + length - 1]
            yield first, part, np.array([0, len(part)]), start


def _anchors(length: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, data, offsets, skipped in _stretches(batch.column("text"), length):
                starts, counts, anchors, keys = anchored_fragments(data, offsets, length)
                owner = np.searchsorted(offsets, starts, "right") - 1
                held = memoryview(np.ascontiguousarray(data))
                digests = np.fromiter(
                    (
                        xxhash.xxh3_64_intdigest(held[a:b], seed)
                        for a, b, seed in zip(
                            starts.tolist(), (starts + counts + length - 1).tolist(), (anchors - starts).tolist(), strict=True
                        )
                    ),
                    np.uint64,
                    len(starts),
                )
                fresh = np.ones(len(starts), bool)
                fresh[1:] = (digests[1:] != digests[:-1]) | (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
                first = np.flatnonzero(fresh)
                covered = np.add.reduceat(counts, first) if len(first) else counts
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[row + owner[first]]),
                        pa.array((starts - offsets[owner])[first] + skipped),
                        pa.array(counts[first], pa.int32()),
                        pa.array((anchors - starts)[first], pa.int32()),
                        pa.array(keys[first]),
                        pa.array(digests.view(np.int64)[first]),
                        pa.array(np.diff(first, append=len(starts))),
                        pa.array(covered),
                    ],
                    ["doc_id", "start", "strings", "before", "anchor", "digest", "times", "covered"],
                )

    return rows


def _cut_out(length: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            held = memoryview(np.ascontiguousarray(data))
            places = batch.column("fragments")
            owner = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
            fields = places.flatten()
            begin = offsets[owner] + fields.field("start").to_numpy()
            end = np.minimum(begin + fields.field("strings").to_numpy() + length - 1, offsets[owner + 1])
            for a in range(0, len(begin), 50_000):
                part = slice(a, a + 50_000)
                yield pa.RecordBatch.from_arrays(
                    [fields.field(name)[part] for name in ("anchor", "digest", "copies", "before")]
                    + [pa.array([bytes(held[x:y]) for x, y in zip(begin[part].tolist(), end[part].tolist(), strict=True)], pa.binary())],
                    ["anchor", "digest", "copies", "before", "piece"],
                )

    return rows


def repeated_in_columns(
    groups: np.ndarray, before: np.ndarray, pieces: list[bytes], length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Sort the fragments of each group column by column and find strings that two of them share.

    ``groups`` is ascending; ``before`` is the number of bytes before the anchor.  Yields columns
    from right to left: the place before the anchor, and the fragments whose string there is shared.
    """
    count, sizes = len(pieces), np.array([len(p) for p in pieces])
    most = int(before.max())
    width = most + int((sizes - before).max())
    with tempfile.TemporaryFile() as file:
        columns = np.memmap(file, np.uint8, "w+", shape=(width, count))  # 0: no byte here
        for a in range(0, count, 5000):
            part = sizes[a : a + 5000]
            row = np.repeat(np.arange(a, a + len(part)), part)
            column = np.arange(len(row)) - np.repeat(np.cumsum(part) - part - most + before[a : a + 5000], part)
            columns[column, row] = np.frombuffer(b"".join(pieces[a : a + 5000]), np.uint8) + 1
        order, common = np.arange(count), np.zeros(count + 1, np.int32)
        for place in range(width - 1, -1, -1):
            byte = np.asarray(columns[place])[order]
            symbol = groups[order] * 256 + byte
            moved = np.argsort(symbol, kind="stable")
            # The common prefix of new neighbours is one byte and the least of all that lay between them.
            left, right = moved[:-1], moved[1:]
            same = np.flatnonzero((symbol[left] == symbol[right]) & (byte[left] > 0))
            updated = np.zeros(count + 1, np.int32)
            if len(same):
                same = same[np.argsort(left[same], kind="stable")]
                between = np.stack([left[same] + 1, right[same] + 1], axis=1).reshape(-1)
                updated[same + 1] = np.minimum(np.minimum.reduceat(common, between)[::2] + 1, length)
            order, common = order[moved], updated
            shared = (common[:-1] >= length) | (common[1:] >= length)
            if place <= most and shared.any():
                yield most - place, order[shared]


def _sorted_columns(length: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", SORTED_TOGETHER):
            anchors, before = table["anchor"].to_numpy(), table["before"].to_numpy()
            groups = np.cumsum(np.append(0, anchors[1:] != anchors[:-1]))
            found, places = [], []
            single = table["copies"].to_numpy() == 1  # all strings of the others are repeated anyway
            for place, items in repeated_in_columns(groups, before, table["piece"].to_pylist(), length):
                items = items[single[items]]
                found.append(items)
                places.append(before[items] - place)
            if not sum(map(len, found)):
                continue
            found, places = np.concatenate(found), np.concatenate(places)
            ranked = np.lexsort((places, found))
            found, places = found[ranked], places[ranked]
            first = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (places[1:] != places[:-1] + 1)))
            last = np.append(first[1:], len(found)) - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors[found[first]]),
                    pa.array(table["digest"].to_numpy()[found[first]]),
                    pa.array(places[first], pa.int32()),
                    pa.array(places[last], pa.int32()),
                ],
                ["anchor", "digest", "first", "last"],
            )

    return rows


def _single_strings(length: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, piece in enumerate(batch.column("piece").to_pylist()):
                count = len(piece) - length + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(count, batch.column("anchor")[row].as_py())),
                        pa.array(np.full(count, batch.column("digest")[row].as_py())),
                        pa.array(np.arange(count), pa.int32()),
                        pa.array([xxhash.xxh3_128_digest(piece[k : k + length]) for k in range(count)], pa.binary()),
                    ],
                    ["anchor", "digest", "first", "string"],
                )

    return rows


def repeated_strings(docs: DataFrame, length: int = 200, anchor_fragments: int = ANCHOR_FRAGMENTS) -> DataFrame:
    """Where strings of ``length`` bytes start that also start somewhere else.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored, and so are rows with a
    null ``doc_id``.  Null and short texts have no such strings.  A row that occurs twice repeats all
    of its strings.

    Returns ``doc_id, first, last``: every string that starts from ``first`` to ``last`` is repeated.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    anchors = stored(
        docs.mapInArrow(_anchors(length), _ANCHORS), "anchors"
    )
    again = (
        anchors.groupBy("anchor")
        .agg(F.sum("times").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where("n > 1")
        .select("anchor", (F.col("low") != F.col("high")).alias("differ"))
    )
    # Read from a table and not from its aggregation, the join can split an anchor with very many rows.
    again = stored(anchors.join(stored(again, "anchors-again"), "anchor"), "repeated-anchors")

    different = again.where("differ").groupBy("anchor", "digest").agg(
        F.sum("times").alias("copies"), F.min(F.struct("doc_id", "start", "strings", "before")).alias("at")
    )
    different = stored(different.select("anchor", "digest", "copies", "at.*"), "different-fragments")
    crowded = different.groupBy("anchor").count().where(F.col("count") > anchor_fragments).select("anchor")
    pieces = stored(
        docs.join(
            different.groupBy("doc_id").agg(
                F.collect_list(F.struct("anchor", "digest", "copies", "start", "strings", "before")).alias("fragments")
            ),
            "doc_id",
        ).mapInArrow(_cut_out(length), "anchor long, digest long, copies long, before int, piece binary"),
        "fragments",
    )
    in_columns = (
        pieces.join(crowded, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_sorted_columns(length), "anchor long, digest long, first int, last int")
    )
    single = pieces.join(crowded, "anchor", "left_semi").mapInArrow(
        _single_strings(length), "anchor long, digest long, first int, string binary"
    )
    repeated = single.groupBy("string").count().where("count > 1").select("string")
    one_by_one = single.join(repeated, "string").select("anchor", "digest", "first", F.col("first").alias("last"))
    whole = different.where("copies > 1").select("anchor", "digest", F.lit(0).alias("first"), F.expr("strings - 1").alias("last"))
    settled = whole.union(in_columns).union(one_by_one)
    return (
        again.where("not differ or times > 1")
        .select("doc_id", F.col("start").alias("first"), F.expr("start + covered - 1").alias("last"))
        .union(
            again.where("differ and times = 1")
            .join(settled, ["anchor", "digest"])
            .select("doc_id", F.expr("start + first"), F.expr("start + last"))
        )
    )


def _removed(length: int, whole_characters: bool):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            found, kept, spans, ends = batch.column("found"), [], [], [0]
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                text, runs = data[a:b], np.zeros((0, 2), np.int64)
                if found[row].is_valid and len(found[row]):
                    strings = found[row].values
                    first = strings.field("first").to_numpy()
                    ranked = np.argsort(first, kind="stable")
                    first = first[ranked]
                    last = np.maximum.accumulate(strings.field("last").to_numpy()[ranked]) + length
                    begins = np.flatnonzero(np.append(True, first[1:] > last[:-1]))
                    runs = np.stack([first[begins], np.append(last[begins[1:] - 1], last[-1])], axis=1)
                    runs = np.minimum(runs, len(text))
                    if whole_characters:
                        inner = np.append((text & 0xC0) == 0x80, False)
                        for run in runs:
                            while inner[run[0]]:
                                run[0] += 1
                            while inner[run[1]]:
                                run[1] -= 1
                rest = np.ones(len(text), bool)
                for x, y in runs.tolist():
                    rest[x:y] = False
                kept.append(text[rest].tobytes() if len(runs) else text.tobytes())
                spans.append(runs)
                ends.append(ends[-1] + len(runs))
            flat = np.concatenate(spans) if spans else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()),
                        pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["first", "end"]),
                    ),
                    pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    return rows


def without_repeats(docs: DataFrame, length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers, its first place included.

    See :func:`repeated_strings` for the input and its odd rows.  With ``whole_characters`` a character
    that is covered in part stays, so that what is kept is valid text.

    Returns ``doc_id, n_bytes, removed, kept``: the size of the text, the removed runs as byte offsets
    (``end`` exclusive), and the remaining bytes.  A null text counts as empty.
    """
    found = repeated_strings(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .where("doc_id is not null")
        .join(found, "doc_id", "left")
        .mapInArrow(
            _removed(length, whole_characters),
            "doc_id long, n_bytes long, removed array<struct<first:long,end:long>>, kept binary",
        )
    )


def document_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
