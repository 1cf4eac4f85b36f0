"""How the filters of a corpus overlap.

A document that fails several filters is removed by the first of them that is applied, so what a filter seems to
remove depends on its place.  The audit finds the combination of failures of every document once and works out
from the few different combinations what each filter would remove at each step of every possible order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.workspace import stored
from emolens.sources.tables import table_path

#: Conditions in SQL under which a document fails, by the name of the filter; ``words`` are those of its ``text``.
TEXT_FILTERS: Mapping[str, str] = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 3 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
#: Name of the filter that removes copies.
COPIES = "E"


def _whole_text() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def copied_documents(docs: DataFrame) -> DataFrame:
    """Ids of the documents whose whole text a document with a smaller id has as well; null texts are empty.

    Only texts whose hash occurs more than once are compared, each with the smallest id of an equal text, so
    a large group of copies meets a single row.
    """
    texts = docs.select("doc_id", _whole_text()).withColumn("hash", F.xxhash64("text"))
    shared = stored(texts.groupBy("hash").count().where("count > 1").select("hash"), "shared-hashes")
    texts = texts.join(shared, "hash", "left_semi")
    first = texts.groupBy("text").agg(F.min("doc_id").alias("first")).withColumn("hash", F.xxhash64("text"))
    first = stored(first, "first-copies").alias("earlier")
    same = (F.col("own.hash") == F.col("earlier.hash")) & (F.col("own.text") == F.col("earlier.text"))
    return texts.alias("own").join(first, same & (F.col("earlier.first") < F.col("own.doc_id")), "left_semi").select("doc_id")


def failure_combinations(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str] = TEXT_FILTERS) -> DataFrame:
    """Count documents by ``part`` (their ``lang``, null as empty) and the set of filters that they fail.

    ``docs`` needs ``doc_id, text, lang``, ``labels`` needs ``doc_id, quality, toxic``; other columns are ignored, whatever
    their names.  A document without an id cannot be matched with others, so such rows are left out.  Rows that repeat an
    id are one document, which fails what any of them fails.

    Returns ``part, failed`` (array of names), ``documents, good, toxic``.
    """
    docs = docs.select("doc_id", "text", "lang").where("doc_id is not null")
    names = [*filters, COPIES]
    bits = [F.when(F.expr(failed), 1 << n).otherwise(0) for n, failed in enumerate(filters.values())]
    of_texts = (
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), _whole_text())
        .withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
        .select("doc_id", "part", sum(bits, F.lit(0)).alias("failures"))
    )
    of_copies = copied_documents(docs).select("doc_id", F.lit(1 << len(filters)).alias("failures"))
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    documents = (
        of_texts.unionByName(of_copies, allowMissingColumns=True)
        .unionByName(marks, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("part").alias("part"), F.bit_or("failures").alias("failures"), F.bool_or("good").alias("good"),
             F.bool_or("toxic").alias("toxic"))
        .where("part is not null")
    )
    failed = F.array_compact(F.array(*(F.when(F.col("failures").bitwiseAND(1 << n) != 0, name) for n, name in enumerate(names))))
    return (
        documents.groupBy("part", "failures")
        .agg(F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
        .select("part", failed.alias("failed"), "documents", "good", "toxic")
    )


def filter_interactions(combinations: DataFrame, names: list[str]) -> DataFrame:
    """What each filter removes at each step of every order, from the counts of :func:`failure_combinations`.

    Returns one row per ``part, filter_order, step``: the documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what its filter removes summed over all orders.
    """
    orders = F.array(*(F.lit(list(order)) for order in permutations(names)))
    steps = (
        combinations.withColumn("order", F.explode(orders))
        .select("*", F.posexplode("order").alias("before", "filter"))
        .withColumn("gone", F.arrays_overlap(F.slice("order", F.lit(1), F.col("before")), "failed"))
        .withColumn("fails", F.array_contains("failed", F.col("filter")))
    )

    def total(condition: str, of: str = "documents") -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.expr(of))), F.lit(0)).cast("long")

    return steps.groupBy("part", F.array_join("order", "").alias("filter_order"), (F.col("before") + 1).alias("step")).agg(
        total("not gone and not fails").alias("kept"),
        total("not gone and fails").alias("removed"),
        total("gone and fails").alias("redundant"),
        total("fails and size(failed) = 1").alias("unique_fails"),
        total("not gone and fails", "good").alias("good_lost"),
        total("not gone and fails", "toxic").alias("toxic_lost"),
        # Each of the failed filters comes first in the same number of orders.
        total("fails", f"documents * ({math.factorial(len(names))} div size(failed))").alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit length, variety, capitals, symbols and copies over all documents, by language."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return filter_interactions(stored(failure_combinations(docs, labels), "failure-combinations"), [*TEXT_FILTERS, COPIES])
