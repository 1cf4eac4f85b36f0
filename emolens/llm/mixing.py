"""Mixing sources to target weights by Sainte-Laguë apportionment.

The documents of a source are laid end to end in a seeded order and cut into blocks of equally many
words.  Blocks are seats: each goes to the source, then to the shard within it, with the highest
quotient of its target and an odd number.  A shard that gets more seats than it has blocks is taken
whole that often; a seeded choice of its blocks makes up the rest.  A source that is smaller than a block,
or whose target is, has smaller blocks of its own, so that it stays in the mix.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emolens.llm.workspace import stored
from emolens.sources.tables import table_path

#: Words of a source whose order one task works out.
SHARD_WORDS = 10_000_000
#: A word, with the white space before it.
_SPACED_WORD = r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"


def apportioned(votes: Sequence[float], seats: int) -> list[int]:
    """Sainte-Laguë: ``seats`` go one by one to the highest quotient ``votes / (2 * own seats + 1)``.

    Starts from the seats that an even price gives and corrects them by highest quotients, so that the
    work depends on the number of parties and not on the number of seats.
    """
    total = math.fsum(votes)
    if total <= 0:
        return [0] * len(votes)
    own = [math.floor(v * seats / total + 0.5) for v in votes]
    missing = seats - sum(own)
    if missing > 0:
        queue = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, own, strict=True)) if v]
    else:
        queue = [(v / (2 * n - 1), -i) for i, (v, n) in enumerate(zip(votes, own, strict=True)) if n]
    heapq.heapify(queue)
    for _ in range(abs(missing)):
        i = abs(queue[0][1])
        own[i] += 1 if missing > 0 else -1
        if missing > 0:
            heapq.heapreplace(queue, (-votes[i] / (2 * own[i] + 1), i))
        elif own[i]:
            heapq.heapreplace(queue, (votes[i] / (2 * own[i] - 1), -i))
        else:
            heapq.heappop(queue)
    return own


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``most`` times a size is shared again among the others."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        weight = math.fsum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        if not over:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in over:
            targets[i] = float(most * sizes[i])
        left -= math.fsum(targets[i] for i in over)
        open_ -= over
    return targets


def dealt_blocks(sizes: Sequence[int], targets: Sequence[float], block: int) -> list[tuple[int, int]]:
    """Words of a block, and number of blocks taken, of each source."""
    blocks = [max(1, min(block, n, math.floor(t))) for n, t in zip(sizes, targets, strict=True)]
    votes = [t if b == block else 0.0 for t, b in zip(targets, blocks, strict=True)]
    seats = apportioned(votes, round(math.fsum(votes) / block))
    return [
        (b, own if b == block else math.floor(t / b + 0.5)) for t, b, own in zip(targets, blocks, seats, strict=True)
    ]


def _choice(source: str | None, shard: int, words: int, seats: int, block: int, most: int, seed: int) -> tuple:
    """How a shard uses its seats: times taken whole, blocks taken once more, and their seeded order."""
    blocks = max(1, -(-words // block))
    times, more = divmod(min(seats, most * blocks), blocks)
    drawn = random.Random(f"{seed}/{source is None}/{source}/{shard}")
    step = drawn.randrange(1, blocks + 1)
    while math.gcd(step, blocks) > 1:
        step += 1
    return source, shard, times, more, block, blocks, step, drawn.randrange(blocks)


def mixed_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    block: int = 64,
    seed: int = 17,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Choose how much of each document a mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Sources in ascending
    order, null last, have the ``weights`` in turn and share ``share`` times all words; no source is taken
    more than ``most`` times.  A null or blank text has no words and is not taken.  Repeated rows count each
    on their own; the order among equal rows does not matter.  The same rows and seed give the same mix.

    Returns ``doc_id, source, size, source_size, target, times, again``: a document is taken ``times``
    times whole, and the word ranges ``again`` (``end`` exclusive) once more.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    # One row per source, then one per shard of many million words.
    sources = [(r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    sources.sort(key=lambda s: (s[0] is None, (s[0] or "").encode()))
    sizes = [n for _, n in sources]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    dealt = dealt_blocks(sizes, targets, block)

    shares = spark.createDataFrame(
        [(s, n, t, 1 + n // shard_words) for (s, n), t in zip(sources, targets, strict=True)],
        "of string, source_size long, target double, shards long",
    )
    sized = sized.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards"))
    )
    shards: dict = {}
    for r in sized.groupBy("source", "shard").agg(F.sum("size").alias("size")).orderBy("source", "shard").collect():
        shards.setdefault(r["source"], []).append((r["shard"], r["size"]))
    choices = [
        _choice(source, shard, words, n, words_each, most, seed)
        for (source, _), (words_each, own) in zip(sources, dealt, strict=True)
        for (shard, words), n in zip(shards[source], apportioned([w for _, w in shards[source]], own), strict=True)
    ]
    plan = spark.createDataFrame(
        choices, "of string, shard long, times long, more long, block long, blocks long, step long, first long"
    ).withColumnRenamed("shard", "of_shard")

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = sized.drop("of", "shards").withColumn("end", end).withColumn("begin", F.col("end") - F.col("size"))
    placed = placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("of_shard")))
    again = F.expr(
        """transform(
              filter(sequence(begin div block, (end - 1) div block), b -> (b * step + first) % blocks < more),
              b -> struct(greatest(b * block - begin, 0L) as first, least((b + 1) * block - begin, size) as end))"""
    )
    nothing = F.expr("cast(array() as array<struct<first:bigint,end:bigint>>)")
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", "times", F.when(F.col("size") > 0, again).otherwise(nothing).alias("again")
    )


def taken_words() -> F.Column:
    """Words that the mix takes of a document, repeats counted."""
    return F.col("times") * F.col("size") + F.expr("aggregate(again, 0L, (n, r) -> n + r.end - r.first)")


def taken_text() -> F.Column:
    """What the mix takes of a document's text: the whole text as often as it is taken, then the ranges."""
    words = F.regexp_extract_all("text", F.lit(_SPACED_WORD))
    ranges = F.transform(
        "again", lambda r: F.array_join(F.slice(words, (r["first"] + 1).cast("int"), (r["end"] - r["first"]).cast("int")), "")
    )
    whole = F.array_repeat("text", F.col("times").cast("int"))
    return (
        F.when((F.size("again") == 1) & (F.expr("get(again, 0).end - get(again, 0).first") == F.col("size")), F.array_repeat("text", (F.col("times") + 1).cast("int")))
        .when(F.size("again") == 0, whole)
        .otherwise(F.concat(whole, F.array(F.array_join(ranges, ""))))
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes, with sources weighing 3, 1, 2 in turn."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mixed_sources(docs).select("doc_id", "size", "source_size", "target", taken_words().alias("taken"))
