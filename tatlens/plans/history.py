"""Status history of orders with validity dates, kept in a stored table and extended load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatlens.sources.sinks import read_snapshot, write_snapshot

HISTORY = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("order_status", T.StringType()), T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()), T.StructField("is_current", T.IntegerType()),
])


def load_statuses(order_facts: DataFrame) -> DataFrame:
    """One status per order and load date: the greatest text, NULL only if there is no other."""
    return order_facts.groupBy("order_id", F.col("dt").alias("valid_from")).agg(F.max("order_status").alias("order_status"))


def periods(statuses: DataFrame) -> DataFrame:
    """Statuses (order_id, valid_from, order_status) as periods; equal statuses that follow each other are one."""
    by_date = Window.partitionBy("order_id").orderBy("valid_from")
    last, first = F.lag("order_status").over(by_date), F.row_number().over(by_date) == 1
    starts = statuses.withColumn("__new", first | ~last.eqNullSafe(F.col("order_status"))).where("__new")
    ended = starts.withColumn("valid_to", F.lead("valid_from").over(by_date))
    return ended.select("order_id", "order_status", "valid_from", "valid_to", F.when(F.col("valid_to").isNull(), 1).otherwise(0).alias("is_current"))


def merged_history(history: DataFrame | None, order_facts: DataFrame) -> DataFrame:
    """The history extended by loads that are not older than its last one.

    Only orders that were loaded again are worked out anew. A load that is already in the history falls into a period with its
    own status, so merging it again changes nothing.
    """
    loads = load_statuses(order_facts)
    if history is None:
        return periods(loads)
    touched = loads.select("order_id").distinct()
    again = history.join(touched, "order_id", "left_semi").select("order_id", "valid_from", "order_status")
    known = again.select("order_id", "valid_from")
    fresh = loads.join(known, ["order_id", "valid_from"], "left_anti").select("order_id", "valid_from", "order_status")
    return history.join(touched, "order_id", "left_anti").unionByName(periods(again.unionByName(fresh)))


def merge_loads(spark: SparkSession, order_facts: DataFrame, table: str) -> DataFrame:
    """Merge loads into the stored history below the folder `table`, and return the new history.

    Merge load dates in rising order, one at a time or several at once; readers keep the last finished version meanwhile.
    """
    write_snapshot(merged_history(read_snapshot(spark, table, HISTORY), order_facts), table)
    return read_snapshot(spark, table, HISTORY)
