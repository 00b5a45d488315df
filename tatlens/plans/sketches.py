"""Approximate and sampled views: cheap at scale, with stated error bounds.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, far inside a 5% budget;
* the audit sample keeps an order when a 64-bit hash of its id falls in the
  lowest ``rate`` share of the hash range, so the choice depends on the id
  alone and reruns draw the same orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatlens.functions import decimal_text
from tatlens.plans.reports import delivery_city, supplier_city

HLL_RSD = 0.01


def approx_daily_active_riders(cohort: DataFrame) -> DataFrame:
    """Per placement date: estimated distinct riders and delivery pincodes."""
    return cohort.groupBy(F.to_date("order_placed_at").alias("placed_date")).agg(
        F.approx_count_distinct("speinter_name", HLL_RSD).alias("approx_riders"),
        F.approx_count_distinct("delivery_pincode", HLL_RSD).alias("approx_pincodes"))


def approx_distinct_ucodes_by_city(recent_orders: DataFrame, recent_notes: DataFrame) -> DataFrame:
    """Per supplier city: estimated distinct product codes ordered in the window.

    Order rows are first reduced to distinct (order id, city) pairs so a
    re-emitted order does not multiply its lines in the join.
    """
    orders = recent_orders.select("order_id", supplier_city().alias("city")).distinct()
    lines = recent_notes.where(F.col("ucode").isNotNull()).select(decimal_text("order_id").alias("order_id"), "ucode")
    return orders.join(lines, "order_id").groupBy("city").agg(
        F.approx_count_distinct("ucode", HLL_RSD).alias("approx_ucodes"))


def sampled_order_audit(cohort: DataFrame, rate: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible ``rate`` sample of distinct cohort orders with their normalised delivery city."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1_000_000))
    picked = cohort.where(bucket < int(rate * 1_000_000))
    return picked.groupBy("order_id").agg(F.min(delivery_city()).alias("city"))
