"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of buckets over which rows with a NULL join key are spread.
NULL_KEY_SPREAD = 64


def left_join_spread_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                           spread_by: list[str] | None = None) -> DataFrame:
    """Left join on ``left_key = right_key`` that does not pile NULL keys into one task.

    A NULL key never matches, but a hash shuffle still sends every such row
    to the same partition.  Here the join also matches on a small salt that
    is 0 for real keys and a hash bucket of ``spread_by`` for NULL keys, so
    those rows spread over ``NULL_KEY_SPREAD`` partitions and pass through
    unmatched.  The right side's key column is dropped from the result.
    """
    salt_src = [F.col(c) for c in (spread_by or left.columns)]
    lsalt = F.when(F.col(left_key).isNull(), F.pmod(F.xxhash64(*salt_src), F.lit(NULL_KEY_SPREAD))).otherwise(F.lit(0))
    l2 = left.withColumn("__salt", lsalt.cast("int"))
    r2 = right.withColumnRenamed(right_key, "__rkey").withColumn("__rsalt", F.lit(0))
    cond = (F.col(left_key) == F.col("__rkey")) & (F.col("__salt") == F.col("__rsalt"))
    return l2.join(r2, cond, "left").drop("__salt", "__rsalt", "__rkey")


def match_flag_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, flag: str) -> DataFrame:
    """Left rows, once per matching right row, plus a 0/1 column telling whether there was one.

    Only the number of matches matters, so right rows are counted per key
    before the shuffle and each left row is repeated afterwards: both sides
    are read once, and a key with very many right rows costs one row.
    """
    matches = right.groupBy(F.col(right_key).alias("__rkey")).agg(F.count(F.lit(1)).alias("__matches"))
    out = left.join(matches, F.col(left_key) == F.col("__rkey"), "left")
    copies = F.array_repeat(F.lit(0), F.coalesce(F.col("__matches"), F.lit(1)).cast("int"))
    return out.withColumn(flag, F.when(F.col("__matches").isNotNull(), 1).otherwise(0)).withColumn(
        "__copy", F.explode(copies)).drop("__rkey", "__matches", "__copy")


def left_join_skew_safe(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                        right_keys: DataFrame | None = None) -> DataFrame:
    """Left join on ``left_key = right_key`` that stays balanced when either side has a hot key.

    Written as inner join plus the unmatched left rows.  Adaptive execution
    can split a skewed key on either side of an inner join (for a left outer
    join only the left side); the unmatched rows come from an anti join
    against the right side's distinct keys, where a hot right key collapses
    in map-side aggregation.  Both joins read the same NULL-free left side,
    so Spark shuffles it once and reuses the exchange; rows with a NULL key
    cannot match and bypass the shuffle.
    The right side's key column is dropped, as in ``left_join_spread_nulls``.
    When the right side is an expensive plan, pass ``right_keys`` (a frame of
    its keys from a cheap source, key column named ``right_key``) so the plan
    is not evaluated twice.
    """
    r = right.withColumnRenamed(right_key, "__rkey")
    known = left.where(F.col(left_key).isNotNull())
    matched = known.join(r, F.col(left_key) == F.col("__rkey"), "inner").drop("__rkey")
    key_src = r if right_keys is None else right_keys.withColumnRenamed(right_key, "__rkey")
    keys = key_src.select(F.col("__rkey")).where(F.col("__rkey").isNotNull()).distinct()
    missing = known.join(keys, F.col(left_key) == F.col("__rkey"), "left_anti")
    missing = missing.unionByName(left.where(F.col(left_key).isNull()))
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in r.schema.fields if f.name != "__rkey"]
    return matched.unionByName(missing.select("*", *empty))
