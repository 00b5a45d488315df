"""Physical plans: filters reach the scan, columns are pruned, no Python or cartesian operators."""

from __future__ import annotations

import pytest

from tatlens import jobs


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", ["priority_delivery_fact", "promise_adherence", "daily_sla_summary",
                                  "delivery_milestones", "order_journey", "shipment_status_sequence"])
def test_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_lookback_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.priority_order_cohort(spark, sf001))
    assert "GreaterThanOrEqual(dt,2024-01-01)" in plan and "PushedFilters" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.current_trip_task(spark, sf001))
    line = [seg for seg in plan.split("\n") if seg.startswith("ReadSchema")][0]
    assert "created_on" not in line and line.startswith("ReadSchema: struct<task_id:bigint,shipment_id:bigint,trip_id:bigint,")


def test_partitioned_source_prunes_partitions(spark, sf001, scratch_dir):
    ships = spark.read.parquet(f"{sf001}/shipments.parquet")
    ships.write.partitionBy("dt").parquet(f"{scratch_dir}/shipments")
    plan = _plan(jobs.recent_shipments(spark, scratch_dir))
    line = [seg for seg in plan.split("\n") if seg.startswith("PartitionFilters")][0]
    assert "isnotnull(dt" in line and ">= 2024-01-01" in line


def test_skew_safe_join_shuffles_the_left_side_once(spark, sf001):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    old = [spark.conf.get(k) for k in keys]
    spark.conf.set(keys[0], "-1")
    spark.conf.set(keys[1], "false")
    try:
        plan = _plan(jobs.promise_adherence(spark, sf001))
    finally:
        for k, v in zip(keys, old):
            spark.conf.set(k, v)
    assert "LeftAnti" in plan and "ReusedExchange" in plan


def test_fact_order_keyed_sides_share_one_exchange(spark, sf001):
    import re
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    old = [spark.conf.get(k) for k in keys]
    spark.conf.set(keys[0], "-1")
    spark.conf.set(keys[1], "false")
    try:
        df = jobs.priority_delivery_fact(spark, sf001)
        jvm = spark.sparkContext._jvm
        plan = df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    finally:
        for k, v in zip(keys, old):
            spark.conf.set(k, v)
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+,", plan)) == 1
    assert len(re.findall(r"SortMergeJoin \[order_id#\d+\]", plan)) >= 5


@pytest.mark.parametrize("name, source", [("breach_cashback", "child_orders"), ("breach_cashback", "wallet_txns"),
                                          ("stage_turnaround", "warehouse_orders")])
def test_source_is_scanned_once(spark, sf001, name, source):
    lines = _plan(getattr(jobs, name)(spark, sf001)).split("\n")
    assert sum(line.startswith("Location") and f"/{source}.parquet" in line for line in lines) == 1
