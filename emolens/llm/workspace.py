"""Input tables and intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from emolens.session import new_run_dir
from emolens.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier and text of every document of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result that is used more than once to the shared folder and read it back.

    A lost executor then costs the tasks it was running, not the steps before them.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


#: Where the tables that this process stored lie.
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(table: DataFrame) -> None:
    """Delete a table that :func:`stored` wrote and that nothing reads any more."""
    jvm, path = table.sparkSession._jvm, _PATHS.pop(table)
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 1) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut.

    Each table holds complete groups and, but for the last, at least ``rows`` rows.
    """
    ready: list[pa.RecordBatch] = []
    tail: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if tail and keys[0] != last:
            ready, tail = ready + tail, []
        last = keys[-1]
        others = np.flatnonzero(keys != last)
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut:
            ready, tail = ready + tail + [batch.slice(0, cut)], []
        tail.append(batch.slice(cut))
        if sum(b.num_rows for b in ready) >= rows:
            yield pa.Table.from_batches(ready)
            ready = []
    if ready or tail:
        yield pa.Table.from_batches(ready + tail)


def group_bounds(keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True))
