"""Emoji totals that are kept per load and merged, so that texts are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emolens.functions import text as T
from emolens.functions.emoji_set import HAN_CLASS
from emolens.operators import corpus as C
from emolens.operators import reports as R
from emolens.operators import sentiment as S
from emolens.operators.incremental import BATCH_LOAD, STORED_IN, Warehouse
from emolens.sources.schemas import COMMENTS, POSTS
from emolens.sources.tables import LOAD_COL, SEED, read_table

#: Per load and emoji: texts with it, how many of them are scored, the sum of their scores, and the most repeats.  A row
#: without emoji marks a load as counted.
EMOJI_LOADS = (
    StructType().add("emoji", "string").add("texts", "long").add("scored", "long").add("score", "double").add("max_repeat", "long")
)
_TABLE = "emoji_loads"


def _texts_of_loads(wh: Warehouse, loads: DataFrame) -> DataFrame:
    tables = [(wh.posts_table, POSTS, "posts", "caption"), (wh.comments_table, COMMENTS, "comments", "text")]
    texts = [wh.loaded(table, schema).select(LOAD_COL, STORED_IN, F.col(text).alias("text")) for table, schema, _, text in tables]
    if wh.base_dir() is not None:
        seed = [F.lit(SEED).alias(c) for c in (LOAD_COL, STORED_IN)]
        texts += [read_table(wh.spark, wh.base_dir(), name, [text]).select(*seed, F.col(text).alias("text")) for _, _, name, text in tables]
    whole = texts[0]
    for more in texts[1:]:
        whole = whole.unionByName(more)
    return whole.join(F.broadcast(loads), [LOAD_COL, STORED_IN], "left_semi")


def count_new_loads(wh: Warehouse, model: DataFrame) -> None:
    """Count the emoji of all finished loads that are not counted yet, the seed included.

    They are written as one partition, named after the first of them, which a repeated attempt replaces.
    """
    done = wh.loaded(_TABLE, EMOJI_LOADS).where("emoji is null").select(LOAD_COL)
    # A few rows per scheduled run.
    new = wh.finished_loads().join(done, LOAD_COL, "left_anti").checkpoint(eager=True)
    first = new.agg(F.min(LOAD_COL)).first()[0]
    if first is None:
        return
    texts = C.emoji_texts(_texts_of_loads(wh, new)).select(
        LOAD_COL, T.emoji_array("text").alias("emoji_arr"), T.han_only("text").alias("han"), F.col("text").rlike(HAN_CLASS).alias("scorable")
    )
    scored = S.score_column(texts, model, "han").withColumn("score", F.when(F.col("scorable"), F.col("sentiment_score")))
    counts = (
        R.emoji_term_counts(scored, [LOAD_COL, "score"])
        .groupBy(LOAD_COL, "emoji")
        .agg(F.count("*").alias("texts"), F.count("score").alias("scored"), F.sum("score").alias("score"), F.max("n").alias("max_repeat"))
    )
    rows = counts.unionByName(new.select(LOAD_COL), allowMissingColumns=True)
    wh.store.write_load(rows.withColumnRenamed(LOAD_COL, BATCH_LOAD), _TABLE, first)


def counted_loads(wh: Warehouse) -> DataFrame:
    """The stored counts with the ``batch_id`` of their load, null for the seed."""
    rows = wh.loaded(_TABLE, EMOJI_LOADS).where("emoji is not null")
    return rows.withColumn("batch_id", F.get(F.split(LOAD_COL, "-"), 1).cast("long"))


def _totals(over=lambda total: total) -> dict:
    scored = over(F.sum("scored"))
    return {
        "texts": over(F.sum("texts")),
        "text_count": scored,
        "mean_score": F.when(scored > 0, over(F.sum("score")) / scored),
        "max_repeat": over(F.max("max_repeat")),
    }


def merged_totals(groups: GroupedData) -> DataFrame:
    """Totals of groups of stored counts: ``texts, text_count, mean_score, max_repeat``."""
    return groups.agg(*(total.alias(name) for name, total in _totals().items()))


def totals_by_batch(counted: DataFrame) -> DataFrame:
    """Per batch and emoji in its texts: ``new_texts``, and the totals over everything stored once the batch was loaded."""
    per_batch = counted.groupBy("batch_id", "emoji").agg(
        F.sum("texts").alias("texts"), F.sum("scored").alias("scored"), F.sum("score").alias("score"), F.max("max_repeat").alias("max_repeat")
    )
    so_far = Window.partitionBy("emoji").orderBy(F.col("batch_id").asc_nulls_first())
    totals = [total.alias(name) for name, total in _totals(lambda total: total.over(so_far)).items()]
    return per_batch.select("batch_id", "emoji", F.col("texts").alias("new_texts"), *totals).where("batch_id is not null")
