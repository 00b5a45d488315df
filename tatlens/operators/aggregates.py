"""Aggregations written so that hot keys stay cheap.

Distinct counts are done in two steps: first group by (key, item), which
spreads a hot key over many tasks by its items and removes repeats, then
count per key with map-side partial aggregation.  This avoids the row
duplication of Spark's ``Expand`` plan for several distinct aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def conditional_min(df: DataFrame, key, value: Column, conditions: dict[str, Column]) -> DataFrame:
    """Per key, the smallest ``value`` among rows meeting each condition (NULL if none)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[F.min(F.when(c, value)).alias(n) for n, c in conditions.items()])


def conditional_count_distinct(df: DataFrame, key, item: str, flags: dict[str, Column],
                               total: str | None = None) -> DataFrame:
    """Per key: distinct non-NULL ``item`` overall (as ``total``) and among rows meeting each flag.

    Keys whose items are all NULL keep a row with zero counts.
    """
    keys = [key] if isinstance(key, str) else list(key)
    per_item = df.groupBy(*keys, item).agg(
        *[F.max(F.when(c, F.lit(1)).otherwise(F.lit(0))).alias(f"__{n}") for n, c in flags.items()]
    )
    present = F.col(item).isNotNull()
    aggs = [F.sum(F.when(present & (F.col(f"__{n}") == 1), 1).otherwise(0)).cast("long").alias(n)
            for n in flags]
    if total:
        aggs.insert(0, F.sum(F.when(present, 1).otherwise(0)).cast("long").alias(total))
    return per_item.groupBy(*keys).agg(*aggs)


def count_distinct(df: DataFrame, key, item: str, name: str) -> DataFrame:
    """Per key, number of distinct non-NULL ``item``."""
    return conditional_count_distinct(df, key, item, {}, total=name)


def nearest_rank_percentile(df: DataFrame, keys: list[str], value: str, pct: int,
                            name: str, count_name: str | None = None) -> DataFrame:
    """Exact nearest-rank percentile: the ceil(pct/100 * n)-th smallest ``value`` per key.

    Values are first counted per (key, value), so a hot key only carries its
    distinct values into the ranking window, never its rows.
    """
    v = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = (v.withColumn("__cum", F.sum("__c").over(w))
              .withColumn("__n", F.sum("__c").over(whole))
              .withColumn("__k", F.expr(f"(__n * {int(pct)} + 99) div 100")))
    out = ranked.where(F.col("__cum") >= F.col("__k")).groupBy(*keys).agg(
        F.min(value).alias(name), F.first("__n").alias("__n"))
    cols = [*keys]
    if count_name:
        cols.append(F.col("__n").cast("long").alias(count_name))
    return out.select(*cols, name)


def exact_medians(df: DataFrame, key: str, value: str, name: str, low_bits: int = 12) -> DataFrame:
    """Exact median of whole numbers per key, as twice the median so that it stays whole.

    Equal values are counted first.  A coarse count by the values' high bits then finds the one or two ranges that hold the
    middle, and only their values are ranked: no task ever holds all values of a key.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, F.col(value).cast("long").alias("__v")).agg(
        F.count(F.lit(1)).alias("__c")).withColumn("__r", F.shiftright("__v", low_bits))
    up_to = Window.partitionBy(key).orderBy("__r").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = counts.groupBy(key, "__r").agg(F.sum("__c").alias("__rows")).withColumn("__to", F.sum("__rows").over(up_to)).withColumn(
        "__n", F.sum("__rows").over(Window.partitionBy(key)))
    low, high = F.expr("(__n + 1) div 2"), F.expr("__n div 2 + 1")
    before = F.col("__to") - F.col("__rows")
    middle = ranges.where(((before < low) & (F.col("__to") >= low)) | ((before < high) & (F.col("__to") >= high))).select(
        F.col(key).alias("__k"), F.col("__r").alias("__q"), before.alias("__before"), "__n")
    within = Window.partitionBy(key, "__r").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(middle, F.col(key).eqNullSafe(F.col("__k")) & (F.col("__r") == F.col("__q"))).withColumn(
        "__to", F.col("__before") + F.sum("__c").over(within))
    return ranked.groupBy(key).agg((F.min(F.when(F.col("__to") >= low, F.col("__v"))) + F.min(
        F.when(F.col("__to") >= high, F.col("__v")))).alias(name))
