"""Writing results: staging tables, partition-scoped overwrites and compacted files.

* ``stage_table`` replaces a staging table or folder with the new run.
* ``overwrite_partitions`` replaces only the ``dt`` partitions present in the
  new rows (dynamic partition overwrite).  Spark writes into a hidden staging
  folder and swaps each partition in at commit, so an interrupted run leaves
  the old partitions in place and a rerun leaves exactly one copy.
* ``compact_write`` asks adaptive execution to rebalance rows by partition
  value into shuffle blocks of about ``target_bytes``, so each output
  partition gets few large files and a small partition gets one.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ADVISORY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block and restore it afterwards."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _is_path(target: str) -> bool:
    return "/" in target or "://" in target


def stage_table(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Replace staging table or folder ``target`` with ``df``."""
    w = df.write.mode("overwrite").format(fmt)
    if _is_path(target):
        w.save(target)
    else:
        w.saveAsTable(target)


def overwrite_partitions(df: DataFrame, target: str, partition_by: tuple[str, ...] = ("dt",),
                         fmt: str = "parquet") -> None:
    """Replace only the partitions of ``target`` that ``df`` has rows for."""
    spark = df.sparkSession
    if _is_path(target):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).format(fmt).save(target))
        return
    with session_setting(spark, OVERWRITE_MODE, "dynamic"):
        if spark.catalog.tableExists(target):
            df.write.insertInto(target, overwrite=True)
        else:
            df.write.mode("overwrite").partitionBy(*partition_by).format(fmt).saveAsTable(target)


def overwrite_table(df: DataFrame, target: str, partition_by: tuple[str, ...] | None = None,
                    dynamic: bool = False, fmt: str = "parquet") -> None:
    """Replace the whole target (default) or, with ``dynamic``, only the partitions present."""
    if dynamic:
        overwrite_partitions(df, target, partition_by or ("dt",), fmt)
        return
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(target) if _is_path(target) else w.saveAsTable(target)


def compact_write(df: DataFrame, target: str, partition_by: str = "dt", target_bytes: int = 128_000_000,
                  fmt: str = "parquet", dynamic: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_by`` as files of about ``target_bytes``.

    The size is measured on shuffle blocks, which are larger than the
    compressed files, so files come out somewhat smaller than the target.
    """
    spark = df.sparkSession
    with session_setting(spark, ADVISORY, str(int(target_bytes))):
        balanced = df.hint("rebalance", partition_by)
        overwrite_table(balanced, target, (partition_by,), dynamic, fmt)


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed snapshot numbers below ``table_dir`` (folders ``v=<n>`` holding ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def read_snapshot(spark: SparkSession, table_dir: str, schema, fmt: str = "parquet"):
    """The latest committed snapshot of a keyed table, or None if there is none."""
    v = _versions(spark, table_dir)
    if not v:
        return None
    return spark.read.schema(schema).format(fmt).load(f"{table_dir.rstrip('/')}/v={v[-1]}")


def write_snapshot(df: DataFrame, table_dir: str, fmt: str = "parquet") -> int:
    """Write ``df`` as the next snapshot of a keyed table; earlier snapshots stay readable.

    A snapshot counts only once Spark's commit has written ``_SUCCESS``, so a
    failed write is ignored by readers and the next run writes over it.
    """
    spark = df.sparkSession
    v = _versions(spark, table_dir)
    nxt = (v[-1] + 1) if v else 0
    df.write.mode("overwrite").format(fmt).save(f"{table_dir.rstrip('/')}/v={nxt}")
    return nxt
