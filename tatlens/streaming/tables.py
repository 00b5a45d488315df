"""Epoch-partitioned result tables written from ``foreachBatch``.

Each micro-batch writes a folder of its own, so a reader can ask for everything
written before a given batch. Keyed tables also get a snapshot with one row per key
after every `SNAPSHOT_EVERY` batches; readers start from the newest one. Folders that
a snapshot covers are no longer read and can be removed by the store's retention rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tatlens.sources.readers import file_status

SNAPSHOT_EVERY = 50


def epoch_path(table: str, epoch_id: int, kind: str = "e") -> str:
    return f"{table}/{kind}{int(epoch_id):012d}"


def write_epoch(batch: DataFrame, table: str, epoch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same epoch replaces them."""
    batch.write.mode("overwrite").parquet(epoch_path(table, epoch_id))


def write_keyed_epoch(batch: DataFrame, table: str, epoch_id: int, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Write one micro-batch of a keyed table; ``fold`` reduces rows to one per key for the snapshots."""
    write_epoch(batch, table, epoch_id)
    if (epoch_id + 1) % SNAPSHOT_EVERY == 0:
        rows = read_epochs(batch.sparkSession, table, batch.schema, before=epoch_id + 1)
        fold(rows).select(*batch.columns).write.mode("overwrite").parquet(epoch_path(table, epoch_id, "s"))


def epoch_folders(spark: SparkSession, table: str, before: int | None) -> list[str]:
    """The newest complete snapshot, if there is one, and the folders of the micro-batches after it."""
    found = file_status(spark, table)
    if found is None:
        return []
    fs = found.getPath().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(found.getPath())]
    ids = {kind: sorted(int(n[1:]) for n in names if n[0] == kind and n[1:].isdigit() and (before is None or int(n[1:]) < before))
           for kind in "es"}
    whole = [i for i in ids["s"] if file_status(spark, f"{epoch_path(table, i, 's')}/_SUCCESS") is not None]
    start = [epoch_path(table, whole[-1], "s")] if whole else []
    return start + [epoch_path(table, i) for i in ids["e"] if not whole or i > whole[-1]]


def read_epochs(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows written so far, optionally only by micro-batches before ``before``."""
    folders = epoch_folders(spark, table, before)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_epoch(spark: SparkSession, table: str, schema: T.StructType, epoch_id: int) -> DataFrame:
    """Rows of one micro-batch; none if it wrote nothing."""
    folder = epoch_path(table, epoch_id)
    found = epoch_id >= 0 and file_status(spark, folder) is not None
    return spark.read.schema(schema).parquet(folder) if found else spark.createDataFrame([], schema)
