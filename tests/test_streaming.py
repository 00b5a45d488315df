"""Streaming jobs: after the whole stream they equal the batch statement, and a stop-and-resume
over files arriving in parts neither loses nor double-counts rows."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from tatlens.config import run_config
from tatlens.plans import expected_sql
from tatlens.sources import SourceTables
from tatlens import jobs
from tatlens.streaming import jobs as SJ
from tatlens.streaming import tables
from tatlens.streaming.sources import stream_source
from tests.compare import assert_same, duck_connection
from tests.frames import Tables

CASES = {
    "streaming_delivery_milestones_run": "delivery_milestones",
    "streaming_first_mile_latest_run": "first_mile_pickup",
    "streaming_guarantee_credits_run": "wallet_credits",
    "streaming_hourly_completions_run": "hourly_completions",
    "streaming_order_upsert_run": "order_facts_current",
    "streaming_breach_alerts_run": "breach_alerts",
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("job", sorted(CASES))
def test_stream_equals_batch(job, spark, sf001, duck):
    assert_same(getattr(SJ, job)(spark, sf001), duck, expected_sql(CASES[job]))


def test_item_availability_stream_equals_batch(spark, sf001):
    streamed = sorted(map(tuple, SJ.streaming_item_availability_run(spark, sf001).collect()), key=str)
    assert streamed == sorted(map(tuple, jobs.legacy_item_availability(spark, sf001).collect()), key=str)


def _split(table_path: str, out_dir: str, parts: int, replay_first: bool) -> list[str]:
    """Cut a table into row slices written as separate files (optionally replaying slice 0 at the end)."""
    t = pq.read_table(table_path)
    step = (t.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        files.append(p)
    if replay_first:
        p = os.path.join(out_dir, f"part-{parts:03d}.parquet")
        pq.write_table(t.slice(0, step), p)
        files.append(p)
    return files


def test_milestones_resume_after_stop(spark, sf001, duck, scratch_dir):
    """Half the log files, stop, the rest plus a replayed file, resume: same as batch."""
    staged = os.path.join(scratch_dir, "staged")
    incoming = os.path.join(scratch_dir, "incoming", "trip_task_logs")
    os.makedirs(staged)
    os.makedirs(incoming)
    files = _split(os.path.join(sf001, "trip_task_logs.parquet"), staged, 4, replay_first=True)
    src, run = SourceTables(spark, path=sf001), run_config(spark)
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    for batch in (files[:2], files[2:]):
        for f in batch:
            shutil.copy(f, incoming)
        stream = stream_source(spark, os.path.dirname(incoming), "trip_task_logs", max_files_per_trigger=1)
        q = SJ.start_delivery_milestones(stream, run, table, ck)
        q.awaitTermination()
    got = SJ.read_delivery_milestones(spark, table, src["trip_tasks"], run)
    assert_same(got, duck, expected_sql("delivery_milestones"))


def test_snapshots_keep_one_row_per_order(spark, sf001, duck, scratch_dir, monkeypatch):
    """With a snapshot after every second micro-batch, readers take it and the batches after it."""
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    incoming = os.path.join(scratch_dir, "src", "order_facts")
    os.makedirs(incoming)
    _split(os.path.join(sf001, "order_facts.parquet"), incoming, 3, replay_first=False)
    table = os.path.join(scratch_dir, "table")
    SJ.start_order_upsert(stream_source(spark, os.path.dirname(incoming), "order_facts", 1), table,
                          os.path.join(scratch_dir, "ck")).awaitTermination()
    assert [os.path.basename(f)[0] for f in tables.epoch_folders(spark, table, None)] == ["s", "e"]
    snapshot = spark.read.parquet(tables.epoch_path(table, 1, "s"))
    assert snapshot.count() == snapshot.select("order_id").distinct().count()
    assert_same(SJ.read_order_upsert(spark, table), duck, expected_sql("order_facts_current"))


def test_logs_that_arrive_before_their_tasks(spark, sf001, duck, scratch_dir):
    """Nearly all logs come while no task is known yet; milestones and alerts end up as in one pass."""
    incoming = os.path.join(scratch_dir, "incoming", "trip_task_logs")
    os.makedirs(incoming)
    logs = pq.read_table(os.path.join(sf001, "trip_task_logs.parquet"))
    full, run = SourceTables(spark, path=sf001), run_config(spark)
    src = Tables({name: full[name] for name in ("order_facts", "shipments")})
    for part, tasks in ((logs.slice(10), full["trip_tasks"].limit(0)), (logs.slice(0, 10), full["trip_tasks"])):
        pq.write_table(part, os.path.join(incoming, f"{part.num_rows}.parquet"))
        src["trip_tasks"] = tasks
        stream = stream_source(spark, os.path.dirname(incoming), "trip_task_logs")
        SJ.start_breach_alerts(spark, stream, src, run, scratch_dir).awaitTermination()
    assert_same(SJ.read_delivery_milestones(spark, f"{scratch_dir}/milestones", src["trip_tasks"], run), duck,
                expected_sql("delivery_milestones"))
    assert_same(SJ.read_breach_alerts(spark, src, run, scratch_dir), duck, expected_sql("breach_alerts"))


def test_order_upsert_older_load_does_not_replace(spark, sf001, duck, scratch_dir):
    """Loads arriving newest first still leave the newest row per order."""
    t = pq.read_table(os.path.join(sf001, "order_facts.parquet")).sort_by([("dt", "descending")])
    incoming = os.path.join(scratch_dir, "src", "order_facts")
    os.makedirs(incoming)
    step = (t.num_rows + 2) // 3
    for i in range(3):
        pq.write_table(t.slice(i * step, step), os.path.join(incoming, f"p{i}.parquet"))
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    q = SJ.start_order_upsert(stream_source(spark, os.path.dirname(incoming), "order_facts", 1), table, ck)
    q.awaitTermination()
    assert_same(SJ.read_order_upsert(spark, table), duck, expected_sql("order_facts_current"))


def test_breach_alerts_resume_in_parts(spark, sf001, duck, scratch_dir):
    """Logs arriving in three parts plus a replay give the alerts, times included, of one pass over all logs."""
    staged = os.path.join(scratch_dir, "staged")
    incoming = os.path.join(scratch_dir, "incoming", "trip_task_logs")
    os.makedirs(staged)
    os.makedirs(incoming)
    t = pq.read_table(os.path.join(sf001, "trip_task_logs.parquet")).sort_by([("created_on", "ascending")])
    step = (t.num_rows + 2) // 3
    for i in range(3):
        pq.write_table(t.slice(i * step, step), os.path.join(staged, f"p{i}.parquet"))
    pq.write_table(t.slice(0, step), os.path.join(staged, "p3.parquet"))
    src, run = SourceTables(spark, path=sf001), run_config(spark)
    run_dir = os.path.join(scratch_dir, "alerts")
    for names in (["p0.parquet"], ["p1.parquet", "p2.parquet", "p3.parquet"]):
        for n in names:
            shutil.copy(os.path.join(staged, n), incoming)
        stream = stream_source(spark, os.path.dirname(incoming), "trip_task_logs", max_files_per_trigger=1)
        SJ.start_breach_alerts(spark, stream, src, run, run_dir).awaitTermination()
    assert_same(SJ.read_breach_alerts(spark, src, run, run_dir), duck, expected_sql("breach_alerts"))


def test_stream_reads_table_folders(spark, sf0001, scratch_dir):
    """A source stored as a folder ``<name>.parquet/`` streams the same rows as one file, also by URL."""
    table = spark.read.parquet(f"{sf0001}/wallet_txns.parquet")
    table.repartition(3).write.parquet(f"{scratch_dir}/wallet_txns.parquet")
    want = SJ.streaming_guarantee_credits_run(spark, sf0001).count()
    assert want > 0
    for folder in (scratch_dir, f"file://{scratch_dir}"):
        assert SJ.streaming_guarantee_credits_run(spark, folder).count() == want
