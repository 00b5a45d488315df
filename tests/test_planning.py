"""Status history, stage breakdown, stock gaps and order forecast on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
from pyspark.sql import functions as F

from tatlens import jobs
from tatlens.config import RunConfig
from tatlens.operators.aggregates import exact_medians
from tatlens.plans.history import merge_loads
from tatlens.plans.staging import priority_order_cohort
from tests.frames import d, frame

RUN = RunConfig(run_date=d("2024-03-01"))


def test_history_is_the_same_load_by_load_and_at_once(spark, scratch_dir):
    loads = [("a", "NEW", 1), ("a", "NEW", 1), ("a", "NEW", 2), ("a", "SENT", 3), ("a", "OPEN", 3), ("a", "NEW", 5), ("a", "NEW", 6),
             ("b", None, 1), ("b", None, 2), ("b", "NEW", 4), ("c", None, 6), ("c", "X", 6)]
    rows = frame(spark, "order_facts", [{"order_id": o, "order_status": s, "dt": dt.date(2024, 1, n)} for o, s, n in loads])
    day = lambda n: n and dt.date(2024, 1, n)
    expected = sorted((o, str(s), day(a), str(day(b)), int(b is None)) for o, s, a, b in [
        ("a", "NEW", 1, 3), ("a", "SENT", 3, 5), ("a", "NEW", 5, None), ("b", None, 1, 4), ("b", "NEW", 4, None), ("c", "X", 6, None)])

    def table(df):
        return sorted((r.order_id, str(r.order_status), r.valid_from, str(r.valid_to), r.is_current) for r in df.collect())

    assert table(merge_loads(spark, rows, f"{scratch_dir}/once")) == expected
    for n in (1, 2, 3, 3, 4, 5, 6, 6):
        stepwise = merge_loads(spark, rows.where(F.dayofmonth("dt") == n), f"{scratch_dir}/stepwise")
    assert table(stepwise) == expected
    assert table(merge_loads(spark, rows, f"{scratch_dir}/stepwise")) == expected


def test_medians_are_exact(spark):
    """Odd and even counts, ties, negative values, a missing key, NULLs and middles that lie in different ranges."""
    draw = np.random.default_rng(2)
    values = {"odd": draw.integers(-9000, 9000, 301).tolist(), "even": draw.integers(0, 50, 200).tolist(), "one": [7], "apart": [-100000, 100001],
              None: [3, 3, 3, 8], "ties": [5] * 30}
    rows = [(k, v) for k, own in values.items() for v in own] + [("one", None), ("none", None)]
    found = exact_medians(spark.createDataFrame(rows, "key string, value long"), "key", "value", "twice").collect()
    assert {r.key: r.twice for r in found} == {k: 2 * statistics.median(v) for k, v in values.items()}


def test_forecast_beats_last_week(spark, sf001):
    orders = priority_order_cohort(spark.read.parquet(f"{sf001}/order_facts.parquet"), RUN)
    actual = {}
    for r in orders.select(F.lower(F.trim("delivery_city_name")).alias("c"), F.to_date("order_placed_at").alias("d"), "order_id").distinct().collect():
        actual[r.c, r.d] = actual.get((r.c, r.d), 0) + 1
    errors = [(r.predicted_orders - actual.get((r.city, r.placed_date), 0), actual.get((r.city, r.placed_date - dt.timedelta(days=7)), 0)
               - actual.get((r.city, r.placed_date), 0)) for r in jobs.priority_order_forecast(spark, sf001).collect()]
    assert errors and sum(a * a for a, _ in errors) < sum(b * b for _, b in errors)
