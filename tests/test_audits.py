"""Audits and availability reports on small rows, worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from tatlens.config import RunConfig
from tatlens.functions import decimal_text
from tatlens.plans import staging
from tatlens.plans.orders import child_item_availability, guarantee_payouts, wallet_credits
from tatlens.plans.quality import source_row_counts
from tatlens.plans.reports import (duplicate_guarantee_credits, fact_row_reconciliation,
                                   item_availability_all_systems, ucode_availability_rate)
from tests.frames import d, frame, ts
from tests.test_availability import checks

RUN = RunConfig(run_date=d("2024-03-01"))
DAY = d("2024-02-01")


def test_counts_of_both_systems(spark):
    child = frame(spark, "child_orders", [{"external_id": "C1", "items": [(1, "IN_STOCK"), (1, "IN_STOCK")]},
                                          {"external_id": "C2", "items": [(1, "IN_STOCK"), (2, "JIT")]}, {"external_id": "C3"}])
    rows = item_availability_all_systems(staging.legacy_item_availability(*checks(spark), RUN), child_item_availability(child)).collect()
    assert sorted((r.order_id, r.system, r.total_count, r.green_count, r.all_green) for r in rows) == [
        ("7", "legacy", 2, 1, 0), ("8", "legacy", 1, 1, 1), ("C1", "child", 1, 1, 1), ("C2", "child", 2, 1, 0), ("C3", "child", None, None, 0)]


def test_availability_of_products(spark):
    """A has three checks in two orders, two of them positive; B has one negative check."""
    rows = ucode_availability_rate(staging.matched_availability_checks(*checks(spark), RUN)).collect()
    assert sorted((r.ucode, r.orders, r.checks, r.available, round(r.available_share, 4), r.ever_green) for r in rows) == [
        ("A", 2, 3, 2, 0.6667, 1), ("B", 1, 1, 0, 0.0, 0)]


def test_multiplied_orders(spark):
    """Order 1 has one cohort row and three fact rows; orders 2 and NULL keep their rows; order 3 is missing from the fact."""
    day, placed = d("2024-02-02"), ts("2024-02-02 10:00:00")
    cohort = spark.createDataFrame([("1", placed), ("2", placed), ("2", placed), (None, placed), ("3", placed)], "order_id string, order_placed_at timestamp_ntz")
    fact = spark.createDataFrame([("1", day)] * 3 + [("2", day)] * 2 + [(None, day)], "order_id string, dt date")
    rows = fact_row_reconciliation(cohort, fact).collect()
    assert [tuple(r) for r in rows] == [(day, 5, 4, 6, 1, 1.2)]


def payouts(spark):
    text = "Priority Delivery Guarantee against order C{}"
    rows = [(1, 1, 3, 10.5, "2024-02-01 10:00:00"), (1, 1, 3, 10.5, "2024-02-01 10:00:00"), (2, 1, 3, 4.0, "2024-02-03 09:00:00"),
            (3, 2, 3, 5.0, "2024-02-01 08:00:00"), (4, 2, 4, 5.0, "2024-02-01 08:00:00")]
    return frame(spark, "wallet_txns", [{"id": i, "reason_info": text.format(c), "reason": r, "is_credit": 1, "amount": a, "created_at": ts(t), "dt": DAY}
                                        for i, c, r, a, t in rows])


def test_orders_paid_twice(spark):
    """A transaction loaded twice counts twice, not four times; C2's second payment has another reason."""
    rows = duplicate_guarantee_credits(guarantee_payouts(payouts(spark), RUN)).collect()
    assert [tuple(r) for r in rows] == [("C1", 3, 25.0, ts("2024-02-01 10:00:00"), ts("2024-02-03 09:00:00"))]
    assert wallet_credits(payouts(spark), RUN).columns == ["txn_id", "parent_order_id", "child_order_id"]


def test_distinct_rows_tell_nulls_and_nested_values_apart(spark):
    rows = [{"external_id": "C1", "items": [(1, None)]}, {"external_id": "C1", "items": [(None, "1")]}, {"external_id": "C1", "items": []},
            {"external_id": "C1"}, {"external_id": "C1"}, {}]
    child = frame(spark, "child_orders", [{**r, "dt": DAY} for r in rows])
    pairs = spark.createDataFrame([("x", None, DAY), (None, "x", DAY), (None, None, None)], "a string, b string, dt date")
    got = {(r.source_table, r.dt): (r.rows, r.distinct_rows) for r in source_row_counts({"child": child, "pairs": pairs}, ("child", "pairs")).collect()}
    assert got == {("child", DAY): (6, 5), ("pairs", DAY): (2, 2), ("pairs", None): (1, 1)}


def test_text_of_ids_is_cut(spark):
    row = spark.range(1).select(decimal_text(F.lit("9" * 120)).alias("a"), decimal_text(F.lit(7)).alias("b"), decimal_text(F.lit(None)).alias("c")).first()
    assert tuple(row) == ("9" * 100, "7", None)
