"""Writers: staging replace, partition-scoped overwrite, compaction and format round trips."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from tatlens import jobs
from tatlens.config import RUN_DATE_CONF
from tatlens.sources import sinks
from tests.compare import bag


def _rows(spark, dates):
    return spark.createDataFrame([(f"o{i}", dt.date.fromisoformat(day)) for i, day in enumerate(dates)],
                                 "order_id string, dt date")


def test_stage_table_replaces_previous_run(spark, scratch_dir):
    target = os.path.join(scratch_dir, "stage")
    sinks.stage_table(_rows(spark, ["2024-01-01"] * 3), target)
    sinks.stage_table(_rows(spark, ["2024-01-02"]), target)
    assert spark.read.parquet(target).count() == 1


def test_dynamic_overwrite_keeps_other_partitions_and_reruns_once(spark, scratch_dir):
    for fmt in ("parquet", "orc"):
        target = os.path.join(scratch_dir, fmt)
        sinks.overwrite_partitions(_rows(spark, ["2024-01-01", "2024-01-02"]), target, fmt=fmt)
        new = _rows(spark, ["2024-01-02", "2024-01-02"])
        sinks.overwrite_partitions(new, target, fmt=fmt)
        sinks.overwrite_partitions(new, target, fmt=fmt)
        back = spark.read.format(fmt).load(target)
        assert sorted((r.order_id, str(r.dt)) for r in back.collect()) == [
            ("o0", "2024-01-01"), ("o0", "2024-01-02"), ("o1", "2024-01-02")]


def test_full_overwrite_replaces_everything(spark, scratch_dir):
    target = os.path.join(scratch_dir, "full")
    sinks.overwrite_table(_rows(spark, ["2024-01-01", "2024-01-02"]), target, ("dt",))
    sinks.overwrite_table(_rows(spark, ["2024-01-02"]), target, ("dt",))
    assert [str(r.dt) for r in spark.read.parquet(target).collect()] == ["2024-01-02"]


def test_compact_write_gives_one_file_per_small_partition(spark, sf001, scratch_dir):
    ships = jobs.recent_shipments(spark, sf001).repartition(16)
    target = os.path.join(scratch_dir, "compact")
    sinks.compact_write(ships, target, "dt")
    parts = glob.glob(os.path.join(target, "dt=*"))
    assert parts and all(len(glob.glob(os.path.join(p, "*.parquet"))) == 1 for p in parts)
    back = spark.read.parquet(target).select(*ships.columns)
    assert bag(back.collect()) == bag(ships.collect())


def test_compact_write_restores_session_setting(spark, scratch_dir):
    before = spark.conf.get(sinks.ADVISORY, None)
    sinks.compact_write(_rows(spark, ["2024-01-01"]), os.path.join(scratch_dir, "c2"), "dt", target_bytes=1000)
    assert spark.conf.get(sinks.ADVISORY, None) == before


def test_refresh_rebuilds_touched_dates_like_a_full_build(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "fact")
    jobs.publish_fact(spark, sf001, target)
    full = bag(spark.read.parquet(target).collect())
    jobs.refresh_fact_partitions(spark, sf001, target)
    again = spark.read.parquet(target)
    assert bag(again.collect()) == full
    touched = jobs.fact_late_row_refresh(spark, sf001)
    dates = [r[0] for r in touched.select("dt").distinct().collect()]
    assert dates
    expected = jobs.priority_delivery_fact(spark, sf001).where(F.col("dt").isin(dates))
    assert bag(touched.collect()) == bag(expected.collect())


def test_dashboard_reports_from_staged_rows_equal_direct_reports(spark, sf001, scratch_dir):
    written = jobs.run_dashboard(spark, sf001, scratch_dir)
    for name in ("daily_sla_summary", "carrier_scorecard", "promise_buffer_p95"):
        assert name in written
        staged = spark.read.parquet(os.path.join(scratch_dir, name))
        direct = getattr(jobs, name)(spark, sf001)
        assert bag(staged.select(*direct.columns).collect()) == bag(direct.collect())


def test_clean_task_logs_rerun_gives_same_table(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "clean_logs")
    jobs.write_clean_task_logs(spark, sf001, target)
    first = bag(spark.read.parquet(target).collect())
    jobs.write_clean_task_logs(spark, sf001, target)
    assert bag(spark.read.parquet(target).collect()) == first
    assert spark.read.parquet(target).select("id").distinct().count() == len(first)


def test_quarantine_and_clean_rows_split_the_source(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "quarantine")
    jobs.write_quarantine(spark, sf001, target)
    q = spark.read.parquet(target).where(F.col("source_table") == "trip_tasks").count()
    clean = jobs.clean_source(spark, sf001, "trip_tasks").count()
    assert q + clean == spark.read.parquet(f"{sf001}/trip_tasks.parquet").count()


def test_current_orders_upsert_in_any_order_and_idempotent(spark, sf001, scratch_dir):
    orders = spark.read.parquet(f"{sf001}/order_facts.parquet")
    dates = sorted({r[0] for r in orders.select("dt").distinct().collect() if r[0] is not None}, reverse=True)
    table = os.path.join(scratch_dir, "current")
    for day in dates[:5]:
        jobs.upsert_current_orders(spark, orders.where(F.col("dt") == day), table)
    jobs.upsert_current_orders(spark, orders, table)
    jobs.upsert_current_orders(spark, orders, table)
    got = sinks.read_snapshot(spark, table, jobs.order_facts_current(spark, sf001).schema)
    assert bag(got.collect()) == bag(jobs.order_facts_current(spark, sf001).collect())


def test_run_staging_writes_and_replaces_the_four_tables(spark, sf001, scratch_dir):
    jobs.run_staging(spark, sf001, scratch_dir)
    jobs.run_staging(spark, sf001, scratch_dir)
    for name in ("delivery_milestones", "legacy_item_availability", "priority_order_cohort", "recent_shipments"):
        staged = spark.read.parquet(os.path.join(scratch_dir, name))
        direct = getattr(jobs, name)(spark, sf001)
        assert bag(staged.select(*direct.columns).collect()) == bag(direct.collect())


def test_fact_reads_sources_by_url(spark, sf0001):
    assert jobs.priority_delivery_fact(spark, f"file://{sf0001}").count() == jobs.priority_delivery_fact(spark, sf0001).count()


def test_dynamic_publish_keeps_published_orders(spark, sf001, scratch_dir):
    """A later run replaces dates at the edge of its window by whole dates, not by late rows alone."""
    target = os.path.join(scratch_dir, "fact")
    sample_date = spark.conf.get(RUN_DATE_CONF)
    try:
        spark.conf.set(RUN_DATE_CONF, "2024-02-10")
        jobs.publish_fact(spark, sf001, target)
        before = {(r.order_id, r.dt) for r in spark.read.parquet(target).select("order_id", "dt").collect()}
        spark.conf.set(RUN_DATE_CONF, "2024-03-01")
        jobs.publish_fact(spark, sf001, target, dynamic=True)
    finally:
        spark.conf.set(RUN_DATE_CONF, sample_date)
    after = {(r.order_id, r.dt) for r in spark.read.parquet(target).select("order_id", "dt").collect()}
    assert before and before <= after


def test_dynamic_publish_equals_a_full_one(spark, sf0001, scratch_dir):
    """Orders placed before the window, one of them with a wrong date in 1970, change neither the rows nor the reach of a dynamic run."""
    source = os.path.join(scratch_dir, "sources")
    os.mkdir(source)
    for name in set(os.listdir(sf0001)) - {"order_facts.parquet"}:
        os.symlink(f"{sf0001}/{name}", f"{source}/{name}")
    orders = spark.read.parquet(f"{sf0001}/order_facts.parquet")
    early = orders.where("dt >= '2024-02-01'").limit(40).withColumn("order_placed_at", F.expr(
        "CASE WHEN hash(order_id) % 2 = 0 THEN TIMESTAMP_NTZ '1970-01-01 08:00:00' ELSE TIMESTAMP_NTZ '2023-12-30 08:00:00' END"))
    early = early.withColumn("flash_priority_delivery_flag", F.lit(1)).withColumn("mercury_client", F.lit("MP")).withColumn("order_category", F.lit("B2C"))
    orders.unionByName(early).write.parquet(f"{source}/order_facts.parquet")
    for name, dynamic in (("full", False), ("dynamic", True)):
        jobs.publish_fact(spark, source, f"{scratch_dir}/{name}", dynamic=dynamic)
    full, dynamic = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("full", "dynamic"))
    assert full.where("dt < '2024-01-01'").count() >= 40 and dynamic.where("dt < '2024-01-01'").count() == 0
    assert bag(full.where("dt >= '2024-01-01'").collect()) == bag(dynamic.select(*full.columns).collect())


def test_compact_write_creates_a_table(spark):
    sinks.compact_write(_rows(spark, ["2024-01-01", "2024-01-02"]), "compacted_orders")
    assert spark.table("compacted_orders").count() == 2
