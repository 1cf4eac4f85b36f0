"""Table I/O.

Inputs are Parquet tables in a data folder, one ``<name>.parquet`` per table.  Outputs go to a
:class:`TableStore`: a folder of Parquet tables addressed by name.  Tables that loads append to
are partitioned by ``load_id``; each load writes only its own partition with dynamic partition
overwrite, so a retried or re-run load replaces its own rows instead of duplicating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emolens.sources.schemas import SCHEMAS

#: Column holding the load that wrote a row in appendable tables.
LOAD_COL = "load_id"
#: The load of rows that a table was created with.
SEED = "seed"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a named input table, whole or projected (the projection reaches the scan)."""
    df = spark.read.parquet(table_path(data_dir, name))
    if name in SCHEMAS:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
    return df.select(*columns) if columns else df


class TableStore:
    """A folder of Parquet tables, addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored table; a missing table reads as empty when its schema is given."""
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        df = r.parquet(self.path(name))
        return df if schema is not None and LOAD_COL in schema.names else df.drop(LOAD_COL)

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Create or replace a table, then return it read back from storage.

        Its rows are the load ``seed``, so that later loads can be appended with :meth:`write_load`.
        """
        seeded = df.withColumn(LOAD_COL, F.lit(SEED))
        seeded.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(LOAD_COL).parquet(self.path(name))
        return self.read(name, df.drop(LOAD_COL).schema)

    def write_partitions(self, df: DataFrame, name: str, partition_cols: list[str], rebalance: bool = True) -> None:
        """Replace exactly the partitions present in ``df``; other partitions stay untouched.

        With ``rebalance`` the rows are first rebalanced on the partition columns, so each
        partition gets few files instead of one per task; adaptive execution still splits a
        partition that holds a large share of the rows over several tasks.
        """
        if rebalance:
            df = df.hint("rebalance", *partition_cols)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(self.path(name))
        )

    def write_load(self, df: DataFrame, name: str, load_id: str) -> None:
        """Write the rows of one load as that load's partition (retry-safe)."""
        # One partition value: every task writes one file already, no rebalancing needed.
        self.write_partitions(df.withColumn(LOAD_COL, F.lit(load_id)), name, [LOAD_COL], rebalance=False)

    def read_loaded(self, name: str, schema: StructType, exclude_load: str | None = None) -> DataFrame:
        """Rows of an appendable table, optionally without one load's partition."""
        full = StructType(list(schema.fields)).add(LOAD_COL, "string")
        df = self.read(name, full)
        if exclude_load is not None:
            df = df.where(F.col(LOAD_COL) != exclude_load)
        return df

    def read_load(self, name: str, schema: StructType, load_id: str) -> DataFrame:
        full = StructType(list(schema.fields)).add(LOAD_COL, "string")
        return self.read(name, full).where(F.col(LOAD_COL) == load_id)


class ResultTables:
    """Result tables of a recurring job that are replaced as a set.

    There are two sets.  A run writes the one that is not in use and then publishes it with a single row, so readers see
    either all old tables or all new ones, and those that are reading keep their files until the run after the next.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def _version(self) -> int:
        return self.store.read("published_results", StructType().add("version", "long")).agg({"version": "max"}).first()[0] or 0

    def _set(self, version: int) -> TableStore:
        return TableStore(self.store.spark, self.store.path(f"results_{version % 2}"))

    def new(self) -> TableStore:
        """Where the next set is to be written."""
        return self._set(self._version() + 1)

    def publish(self) -> TableStore:
        """Make the set that was written the current one and return it."""
        version = self._version() + 1
        self.store.write_load(self.store.spark.range(version, version + 1).toDF("version"), "published_results", f"{version:012d}")
        return self._set(version)

    def current(self) -> TableStore:
        """The tables that were published last."""
        return self._set(self._version())


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's default parallelism when it has fewer partitions.

    Used before CPU-heavy row work (JSON validation, HTML parsing, regex over texts) that runs
    ahead of the first shuffle: a small or unsplittable input file would otherwise be worked
    through by one task.  Inputs that already span the cluster are returned unchanged, so
    large scans pay no extra shuffle.  Streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df
