"""Reading document tables and keeping a job's intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatlens.streaming.paths import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table of the folder, by any path that Spark can open."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def without(df: DataFrame, *names: str) -> list[Column]:
    """All columns but the named ones, so that results can take those names."""
    return [df[f"`{c}`"] for c in df.columns if c not in names]


def unused(df: DataFrame, name: str) -> str:
    """The name, made longer until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def schema_with(df: DataFrame, **added: T.DataType) -> T.StructType:
    """The table's schema with further columns; a column of the same name makes way."""
    kept = [f for f in df.schema.fields if f.name not in added]
    return T.StructType([*kept, *(T.StructField(k, v) for k, v in added.items())])


def remainder(column: Column, divisor: int) -> Column:
    """crc32 of an id written as text, modulo the divisor: a fixed split into parts; a null id counts as empty text."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit(""))) % divisor


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of this package as bytes; executors open it with `pickle.loads`."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


#: Documents may be long, so Python workers get them in smaller batches than Spark's default of 10,000 rows.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


#: Whether Spark deletes a query's shuffle files when it ends, or only once the JVM collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to 1,000 rows; a smaller setting stays."""
    if int(spark.conf.get(BATCH_ROWS, "10000")) > 1000:
        spark.conf.set(BATCH_ROWS, "1000")


class Workspace:
    """Intermediate tables of one job, below the folder that ``spark.checkpoint.dir`` names.

    A written table cuts the lineage: when an executor is lost, work restarts
    from it. Results stay lazy and read these tables, so the folder is left in
    place; ``drop`` removes a table that nothing later reads.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.folder = spark, new_run_dir(spark, job)
        small_batches(spark)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store a table and return it as read back; the shuffle files behind it are deleted, as nothing needs them again."""
        path, before = f"{self.folder}/{name}", self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote."""
        self._written.remove(name)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
