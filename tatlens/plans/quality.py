"""Data-quality jobs over the raw sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatlens.config import RunConfig
from tatlens.functions import parse_text_time

# Sources with a load date, in report order.
DATED_SOURCES = ("order_facts", "shipments", "trip_task_logs", "first_mile_logs", "warehouse_orders", "notes",
                 "note_logs", "legacy_orders", "child_orders", "wallet_txns")
ROW_COUNT_SOURCES = ("order_facts", "shipments", "trip_tasks", "trip_task_logs", "first_mile_logs",
                     "warehouse_orders", "notes", "note_logs", "legacy_orders", "child_orders", "wallet_txns")
# (source, key column, text time column) scanned for unparsable times.
TEXT_TIME_COLUMNS = (("trip_tasks", "task_id", "created_on"), ("trip_task_logs", "id", "created_on"),
                     ("first_mile_logs", "id", "created_on"), ("notes", "id", "create_time"))
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def lookback_boundary_check(src, run: RunConfig, names=DATED_SOURCES) -> DataFrame:
    """Per source: rows before the cutoff, inside the window, after the run date and undated."""
    def one(name: str) -> DataFrame:
        d = F.col("dt")
        return src[name].select("dt").agg(
            F.sum(F.when(d < F.lit(run.cutoff), 1).otherwise(0)).cast("long").alias("before"),
            F.sum(F.when((d >= F.lit(run.cutoff)) & (d <= F.lit(run.run_date)), 1).otherwise(0)).cast("long")
            .alias("inside"),
            F.sum(F.when(d > F.lit(run.run_date), 1).otherwise(0)).cast("long").alias("after"),
            F.sum(F.when(d.isNull(), 1).otherwise(0)).cast("long").alias("undated"),
        ).select(F.lit(name).alias("source_table"), "before", "inside", "after", "undated")
    return reduce(DataFrame.unionByName, [one(n) for n in names])


def row_hash(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes that together stand for a whole row.

    Spark's hash skips NULLs, so each column's NULL flag is hashed too, and nested columns are hashed as JSON.
    """
    exact = {"timestampFormat": MICROSECONDS, "timestampNTZFormat": MICROSECONDS, "ignoreNullFields": "false"}
    parts = []
    for field in df.schema.fields:
        column = df[f"`{field.name}`"]
        nested = isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))
        parts += [column.isNull(), F.to_json(column, exact) if nested else column]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"__h{seed}") for seed in (1, 2)]


def source_row_counts(src, names=ROW_COUNT_SOURCES) -> DataFrame:
    """Per source and load date: rows, distinct whole rows and rows with a NULL first column.

    Rows are counted per 128-bit hash first (one shuffle of hashes per source, not of rows), then summed per date.
    """
    def one(name: str) -> DataFrame:
        df = src[name]
        per_row = df.select("dt", df[f"`{df.columns[0]}`"].isNull().alias("__null"), *row_hash(df)).groupBy(
            "dt", "__null", "__h1", "__h2").agg(F.count(F.lit(1)).alias("__c"))
        return per_row.groupBy("dt").agg(
            F.sum("__c").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(F.col("__null"), F.col("__c")).otherwise(0)).cast("long").alias("null_first"),
        ).select(F.lit(name).alias("source_table"), "dt", "rows", "distinct_rows", "null_first")
    return reduce(DataFrame.unionByName, [one(n) for n in names])


def unparsable_time_quarantine(src, columns=TEXT_TIME_COLUMNS) -> DataFrame:
    """Rows whose text time is present but cannot be read, with their source, key and raw text."""
    def one(name: str, key: str, col: str) -> DataFrame:
        df = src[name]
        bad = F.col(col).isNotNull() & parse_text_time(col).isNull()
        return df.where(bad).select(F.lit(name).alias("source_table"), F.col(key).cast("long").alias("row_key"),
                                    F.col(col).alias("raw_value"))
    return reduce(DataFrame.unionByName, [one(*c) for c in columns])


def clean_text_time_rows(df: DataFrame, col: str) -> DataFrame:
    """The complement of the quarantine: rows whose text time parses or is missing."""
    return df.where(F.col(col).isNull() | parse_text_time(col).isNotNull())
