"""Reports on small rows made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from tatlens.config import RunConfig
from tatlens.plans import reports as R


def test_overdue_minutes_count_fractions_of_a_second(spark):
    """Half a second short of ten minutes is nine whole minutes."""
    rows = spark.createDataFrame(
        [("C1", dt.datetime(2024, 2, 29, 23, 50, 0, 500000)), ("C2", dt.datetime(2024, 2, 29, 23, 50))],
        "order_id string, end_edd_time timestamp_ntz").selectExpr(
        "*", "cast(null as timestamp_ntz) done_time", "cast(null as timestamp_ntz) min_cancelled_time",
        "cast(null as timestamp_ntz) shipment_cancellation_time")
    got = R.open_overdue_orders(rows, RunConfig(run_date=dt.date(2024, 3, 1))).collect()
    assert {r.order_id: r.overdue_minutes for r in got} == {"C1": 9, "C2": 10}


def test_customer_segment_mix_by_hand(spark):
    done = dt.datetime(2024, 2, 1)
    rows = spark.createDataFrame(
        [("C1", "New User", 1, "core-app", done, 1), ("C1", "New User", 1, "core-app", done, 0),
         ("C2", "New User", 1, "core-app", None, 0), ("C3", None, None, None, None, 0)],
        "order_id string, user_type_monthly string, loyalty_order int, tenant string, done_time timestamp_ntz, edt_adherence_flag int")
    assert sorted(map(tuple, R.customer_segment_mix(rows).collect()), key=str) == [
        ("New User", 1, "core-app", 3, 2, 2, 1, 0.5), (None, None, None, 1, 1, 0, 0, None)]
