"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as a table with the columns of ``documents``, and is
written to Parquet before the next one starts.  ``run`` does that in the shared folder of the session::

    sequences = corpus_pipeline.run(spark, "/data/corpus")

Rows with a null ``doc_id`` pass every stage but the last unchanged, since decisions are matched by
``doc_id``; rows that repeat a ``doc_id`` share its decision.  An empty table stays empty.  Columns
other than those of ``documents`` are left behind.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.minhash_dedup import near_duplicates
from emolens.llm.mixing import mixed_sources, taken_text
from emolens.llm.packing import packed, token_pieces
from emolens.llm.quality import quality_scores
from emolens.llm.suffix_dedup import without_repeats
from emolens.llm.workspace import stored
from emolens.sources.tables import table_path


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be good, judged by the labels in ``data_dir``."""
    docs = docs.select(COLUMNS)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return docs.join(quality_scores(docs, labels).where("score < 0.3").select("doc_id"), "doc_id", "left_anti")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of equal rows of it."""
    docs = docs.select(COLUMNS)
    decided = near_duplicates(docs).groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("rows"))
    decided = stored(decided, "kept-documents")
    kept = docs.join(decided.where("not kept"), "doc_id", "left_anti")
    # Only texts of repeated ids are compared, so that the others need not be shuffled.
    repeated = decided.where("kept and rows > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur more than once; drop what is then blank."""
    docs = docs.select(COLUMNS)
    cut = without_repeats(docs, whole_characters=True).where(F.size("removed") > 0)
    cut = cut.groupBy("doc_id").agg(F.decode(F.min("kept"), "UTF-8").alias("rest"))
    text = F.coalesce("rest", "text")
    return (
        docs.join(cut, "doc_id", "left")
        .where("rest is null or trim(rest) != ''")
        .withColumns({"text": text, "n_chars": F.when(F.col("rest").isNull(), F.col("n_chars")).otherwise(F.length("rest"))})
        .select(COLUMNS)
    )


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source in its share of the mix; repeats follow on a new line."""
    docs = docs.select(COLUMNS)
    mix = mixed_sources(docs).select("doc_id", "size", "times", "again").dropDuplicates(["doc_id"])
    text = F.when(F.col("times").isNull(), F.col("text")).otherwise(F.array_join(taken_text(), "\n"))
    return (
        docs.join(mix, "doc_id", "left")
        .where("times is null or times > 0 or size(again) > 0")
        .withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(COLUMNS)
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of each document in sequences of 1,024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, tokenizer, end_id=2, size=1024)
    return packed(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"), 1024)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
