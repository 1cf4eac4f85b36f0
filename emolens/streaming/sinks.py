"""A retry-safe changelog sink for streaming aggregates.

In ``update`` output mode each micro-batch emits the keys whose aggregate changed.  The sink
writes them to the partition ``_epoch=<id>`` of a Parquet table with dynamic partition
overwrite, so a retried micro-batch replaces its own rows.  The current result is the latest
row per key.  Only changed keys are written per trigger, unlike ``complete`` mode, which would
rewrite every key every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

EPOCH_COL = "_epoch"


def changelog_writer(path: str):
    """A ``foreachBatch`` function appending each micro-batch's updated rows at ``path``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn(EPOCH_COL, F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH_COL)
            .parquet(path)
        )

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """The latest row per key of a changelog table (an arg-max that combines map-side).

    With the ``schema`` of its rows, a table that has none yet reads as empty.  Rows that consist of keys only are a set."""
    r = spark.read
    if schema is not None:
        r = r.schema(StructType([*schema.fields, StructField(EPOCH_COL, LongType())]))
    df = r.parquet(path)
    values = [c for c in df.columns if c not in keys and c != EPOCH_COL]
    if not values:
        return df.select(*keys).distinct()
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH_COL)).alias("__v"))
    return best.select(*keys, "__v.*")
