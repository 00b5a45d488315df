"""Approximate and sampled views against exact counts on the sample tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tatlens import jobs
from tatlens.plans.reports import delivery_city


def _within(approx, exact, rel=0.05, small=40, slack=2):
    return abs(approx - exact) <= (slack if exact < small else rel * exact)


def test_daily_active_riders_within_bounds(spark, sf001):
    cohort = jobs.priority_order_cohort(spark, sf001)
    exact = {r[0]: (r[1], r[2]) for r in cohort.groupBy(F.to_date("order_placed_at")).agg(
        F.count_distinct("speinter_name"), F.count_distinct("delivery_pincode")).collect()}
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_daily_active_riders(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k][0], exact[k][0]) and _within(got[k][1], exact[k][1]) for k in exact)


def test_distinct_ucodes_within_bounds(spark, sf001):
    from tests.compare import duck_connection
    con = duck_connection(sf001)
    exact = dict(con.sql("""
        SELECT NULLIF(lower(regexp_replace(coalesce(o.thea_city_name, o.supplier_city_name),
                      '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')), '') AS city, COUNT(DISTINCT n.ucode)
        FROM (SELECT DISTINCT order_id, thea_city_name, supplier_city_name FROM order_facts
              WHERE dt >= DATE '2024-01-01') o
        JOIN notes n ON CAST(n.order_id AS VARCHAR) = o.order_id
        WHERE n.dt >= DATE '2024-01-01' AND n.ucode IS NOT NULL GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in jobs.approx_distinct_ucodes_by_city(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[c], exact[c]) for c in exact)


def test_tat_quantiles_rank_bounds(spark, sf001):
    rows = jobs._rows_with_tat(spark, sf001).where(F.col("done_time").isNotNull()).select(
        delivery_city().alias("city"), "tat_placed_delivered")
    values = {}
    for r in rows.collect():
        values.setdefault(r.city, []).append(r.tat_placed_delivered)
    for r in jobs.approx_tat_quantiles(spark, sf001).collect():
        xs = sorted(values[r.city])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = {tuple(r) for r in jobs.sampled_order_audit(spark, sf001).collect()}
    b = {tuple(r) for r in jobs.sampled_order_audit(spark, sf001).collect()}
    assert a == b
    cohort = jobs.priority_order_cohort(spark, sf001)
    per_city = {r[0]: r[1] for r in cohort.groupBy(delivery_city()).agg(F.count_distinct("order_id")).collect()}
    for city, n in per_city.items():
        k = sum(1 for _, c in a if c == city)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_heavy_hitters_bounds(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/trip_task_logs.parquet")
    n = logs.count()
    exact = {r[0]: r[1] for r in logs.groupBy("task_id").count().collect()}
    got = {r[0]: r[1] for r in jobs.heavy_hitter_tasks(spark, sf001).collect()}
    assert all(t in got for t, c in exact.items() if c > 0.01 * n)
    assert all(exact[t] >= 0.005 * n and abs(c - exact[t]) <= 0.001 * n for t, c in got.items())
