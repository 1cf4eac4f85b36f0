"""Packing of tokenized documents into training sequences by minimum bin slack.

Each sequence takes the longest piece that is left and, of all others, those that fill it best.  Only
the number of pieces of each length matters for that, and there are no more lengths than tokens in a
sequence, so the plan is made from these counts alone: a filling is chosen once and used as often as
its pieces last.  Pieces then find their place by their number among those of equal length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emolens.llm.token_ids import encoded
from emolens.llm.workspace import documents, stored

#: Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 1_000_000


def _pieces(path: str, end_id: int, size: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "piece", "start", "length", "ids"]
        for batch in batches:
            held: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded(batch.column("text"), path, end_id), strict=True):
                count, end, piece = len(ids) // 4, 0, 0
                while end < count:
                    start, end = end, end + size if piece else (count - 1) % size + 1
                    held.append((doc_id, piece, start, end - start, ids[4 * start : 4 * end]))
                    piece += 1
                if len(held) >= 5000:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*held, strict=True)], names)
                    held = []
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*held, strict=True)], names)

    return rows


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Encode documents and cut those of more than ``size`` tokens; only the first piece may be shorter.

    ``docs`` needs ``doc_id`` (integer, not null) and ``text``; a null text is the end token alone.
    Returns ``doc_id, piece, start, length, ids`` with the ids as little-endian 32-bit integers.
    """
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .where("doc_id is not null")
        .mapInArrow(_pieces(tokenizer, end_id, size), "doc_id long, piece long, start long, length long, ids binary")
    )


def fullest_filling(counts: Counter, room: int) -> Counter:
    """The pieces that together come nearest to ``room``, long ones first among equals.

    Bit ``n`` of a set tells whether some choice of the pieces looked at so far has ``n`` tokens.
    """
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... pieces of this length give any number of them
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & mask
            left, times = left - times, 2 * times
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return chosen


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length in sequences of ``size`` tokens.

    Returns ``length, number, times, sequence, offset``: the pieces of this length from ``number`` on
    take ``offset`` in ``times`` consecutive sequences from ``sequence`` on.
    """
    left, used, places, sequence = Counter({k: n for k, n in counts.items() if n}), Counter(), [], 0
    while left:
        longest = max(left)
        others = left - Counter({longest: 1})
        filling = fullest_filling(others, size - longest) + Counter({longest: 1})
        times = min(left[length] // n for length, n in filling.items())
        offset = 0
        for length in sorted(filling.elements(), reverse=True):
            places.append((length, used[length], times, sequence, offset))
            used[length] += times
            offset += length
        left -= Counter({length: n * times for length, n in filling.items()})
        sequence += times
    return places


def packed(pieces: DataFrame, size: int, numbered_together: int = NUMBERED_TOGETHER) -> DataFrame:
    """Give each piece a sequence and its offset there.

    ``pieces`` has ``doc_id, piece`` as its key and ``length`` from 1 to ``size``; other columns stay, whatever their
    names.  It is read twice and must give the same rows each time.  An empty table stays empty.

    Adds ``sequence_id`` and ``offset``, in place of columns of these names; sequences have no gaps.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    parts = 1 + max(counts.values(), default=0) // numbered_together
    plan = spark.createDataFrame(
        packing_plan(counts, size), "length long, number long, times long, sequence long, place long"
    )

    own = F.struct(*(c for c in pieces.columns if c not in ("sequence_id", "offset"))).alias("own")
    pieces = pieces.select(own, "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).alias("part"))
    before = pieces.groupBy("length", "part").count()
    before = before.select(
        "length",
        "part",
        (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"),
    )
    numbered = pieces.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("own.doc_id", "own.piece")) - 1
    ).join(before, ["length", "part"])
    # The plan depends on the sequence size alone, not on the number of pieces.
    places = F.broadcast(plan.withColumnRenamed("length", "planned"))
    rank = F.col("before") + F.col("rank")
    inside = (rank >= F.col("number")) & (rank < F.col("number") + F.col("times"))
    return numbered.join(places, (F.col("length") == F.col("planned")) & inside).select(
        "own.*", (F.col("sequence") + rank - F.col("number")).alias("sequence_id"), F.col("place").alias("offset")
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; id 2 ends each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(documents(spark, data_dir), tokenizer, end_id=2, size=1024)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed(stored(pieces, "pieces"), 1024).withColumn("piece", F.col("piece").cast("int"))
