"""Streaming jobs and the readers of their result tables.

``start_*`` functions start a query on a streaming DataFrame and return the
``StreamingQuery``; ``read_*`` functions return the current result as a
batch DataFrame.  The ``*_run`` functions take (spark, source folder), run
the stream over everything available with a fresh checkpoint and return the
result; production runs call ``start_*`` with a fixed checkpoint instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tatlens.config import RunConfig, run_config
from tatlens.functions import parse_text_time, promise_deadline, shift_minutes
from tatlens.operators import conditional_min, latest_per_key, partition_lookback
from tatlens.plans import orders as O
from tatlens.plans import staging as G
from tatlens.plans.logistics import attach_shipments, shipment_side
from tatlens.plans.sla import done_time
from tatlens.sources import SourceTables
from tatlens.streaming.paths import new_run_dir
from tatlens.streaming.sources import stream_source
from tatlens.streaming.tables import read_epoch, read_epochs, write_epoch, write_keyed_epoch

_TS, _L, _S, _I, _DT = T.TimestampNTZType(), T.LongType(), T.StringType(), T.IntegerType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def _start(df: DataFrame, table: str, checkpoint: str, mode: str = "update", available_now: bool = True,
           handler=None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.foreachBatch(handler or (lambda batch, epoch: write_epoch(batch, table, epoch)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------- delivery milestones

MILESTONE_UPDATES = _schema(("task_id", _L), ("first_attempt_utc", _TS), ("delivered_utc", _TS))


def task_milestone_updates(log_stream: DataFrame, run: RunConfig) -> DataFrame:
    """Streaming per-task earliest attempt and completion (UTC) of kept logs.

    Logs are reduced in the stream and meet their tasks in the reader, so a log may arrive before its task.
    """
    return conditional_min(G.recent_task_logs(log_stream, run), "task_id", F.col("event_time_utc"),
                           G.milestone_conditions(run))


def earliest_milestones(updates: DataFrame) -> DataFrame:
    """One row per task: later updates only ever move a milestone to an earlier time."""
    return updates.groupBy("task_id").agg(F.min("first_attempt_utc").alias("first_attempt_utc"),
                                          F.min("delivered_utc").alias("delivered_utc"))


def start_delivery_milestones(log_stream: DataFrame, run: RunConfig, table: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    return _start(task_milestone_updates(log_stream, run), table, checkpoint, available_now=available_now,
                  handler=lambda batch, epoch: write_keyed_epoch(batch, table, epoch, earliest_milestones))


def read_delivery_milestones(spark: SparkSession, table: str, trip_tasks: DataFrame, run: RunConfig,
                             before: int | None = None) -> DataFrame:
    """Per shipment of kept tasks: earliest attempt and completion, local time (NULL without logs)."""
    return G.shipment_milestones(trip_tasks, earliest_milestones(read_epochs(spark, table, MILESTONE_UPDATES, before)), run)


# ---------------------------------------------------------------- first-mile latest scan

FIRST_MILE_UPDATES = _schema(("lbn", _S), ("created_on", _S), ("fm_aggregator_id", _L))


def first_mile_updates(scan_stream: DataFrame, run: RunConfig) -> DataFrame:
    best = F.max(F.struct("created_on", "fm_aggregator_id")).alias("b")
    return partition_lookback(scan_stream, run.cutoff).groupBy("lbn").agg(best).select(
        "lbn", "b.created_on", "b.fm_aggregator_id")


def start_first_mile_latest(scan_stream: DataFrame, run: RunConfig, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    return _start(first_mile_updates(scan_stream, run), table, checkpoint, available_now=available_now)


def read_first_mile_latest(spark: SparkSession, table: str, run: RunConfig) -> DataFrame:
    latest = latest_per_key(read_epochs(spark, table, FIRST_MILE_UPDATES), "lbn",
                            ["created_on", "fm_aggregator_id"], ["created_on", "fm_aggregator_id"])
    t = shift_minutes(parse_text_time("created_on"), run.local_offset_minutes)
    return latest.select("lbn", "fm_aggregator_id", t.alias("fm_created_on")).withColumn(
        "fm_pickup", F.when(F.col("fm_created_on").isNotNull(), 1).otherwise(0))


# ---------------------------------------------------------------- guarantee credits

CREDITS = _schema(("txn_id", _L), ("parent_order_id", _S), ("child_order_id", _S))


def start_guarantee_credits(txn_stream: DataFrame, run: RunConfig, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append each guarantee payout once; the file sink's log makes the append exactly-once."""
    credits = O.wallet_credits(txn_stream, run).dropDuplicates(["txn_id"])
    w = credits.writeStream.outputMode("append").format("parquet").option("path", table).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_guarantee_credits(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(CREDITS).parquet(table)


# ---------------------------------------------------------------- hourly completions

COMPLETIONS = _schema(("window_start", _TS), ("id", _L), ("task_id", _L))


def completion_rows(log_stream: DataFrame, run: RunConfig) -> DataFrame:
    """Completed logs with parseable times, keyed by their local one-hour window."""
    local = shift_minutes(parse_text_time("created_on"), run.local_offset_minutes)
    start = F.to_date(local).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(local))
    return log_stream.where((F.col("status") == F.lit(run.completed_status)) & local.isNotNull()).select(
        start.alias("window_start"), "id", "task_id")


def start_hourly_completions(log_stream: DataFrame, run: RunConfig, table: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's distinct completions; the reader removes repeats between them, so no state is kept."""
    return _start(completion_rows(log_stream, run), table, checkpoint, mode="append", available_now=available_now,
                  handler=lambda batch, epoch: write_epoch(batch.distinct(), table, epoch))


def read_hourly_completions(spark: SparkSession, table: str) -> DataFrame:
    rows = read_epochs(spark, table, COMPLETIONS).distinct()
    per_id = rows.groupBy("window_start").agg(F.count_distinct("id").alias("completions"))
    per_task = rows.select("window_start", "task_id").distinct().groupBy(F.col("window_start").alias("__w")).agg(
        F.count(F.lit(1)).alias("tasks"))
    j = per_id.join(per_task, per_id["window_start"] == per_task["__w"])
    return j.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "completions", "tasks")


# ---------------------------------------------------------------- current order row

ORDER_UPDATES = _schema(("order_id", _S), ("dt", _DT), ("order_status", _S))


def order_updates(order_stream: DataFrame) -> DataFrame:
    best = F.max(F.struct("dt", "order_status")).alias("b")
    return order_stream.groupBy("order_id").agg(best).select("order_id", "b.dt", "b.order_status")


def start_order_upsert(order_stream: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    return _start(order_updates(order_stream), table, checkpoint, available_now=available_now,
                  handler=lambda batch, epoch: write_keyed_epoch(batch, table, epoch, latest_orders))


def latest_orders(updates: DataFrame) -> DataFrame:
    """One row per order: the one loaded last."""
    return latest_per_key(updates, "order_id", ["dt", "order_status"], ["order_status", "dt"])


def read_order_upsert(spark: SparkSession, table: str) -> DataFrame:
    return latest_orders(read_epochs(spark, table, ORDER_UPDATES))


# ---------------------------------------------------------------- item availability

AVAILABILITY_UPDATES = _schema(("order_id", _L), ("ucode", _S), ("green", _I))


def availability_updates(check_stream: DataFrame, notes: DataFrame, run: RunConfig) -> DataFrame:
    checks = partition_lookback(check_stream, run.cutoff).select(
        F.col("medicine_notes_id").alias("note_id"), "availability")
    lines = partition_lookback(notes, run.cutoff).select(F.col("id").alias("note_id"), "order_id", "ucode")
    return checks.join(lines, "note_id").groupBy("order_id", "ucode").agg(
        F.max(F.when(F.col("availability") == 1, 1).otherwise(0)).alias("green"))


def start_item_availability(check_stream: DataFrame, notes: DataFrame, run: RunConfig, table: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(availability_updates(check_stream, notes, run), table, checkpoint, available_now=available_now)


def read_item_availability(spark: SparkSession, table: str) -> DataFrame:
    per = read_epochs(spark, table, AVAILABILITY_UPDATES).groupBy("order_id", "ucode").agg(F.max("green").alias("g"))
    known = F.col("ucode").isNotNull()
    return per.groupBy("order_id").agg(
        F.sum(F.when(known, 1).otherwise(0)).cast("long").alias("total_ucodes"),
        F.sum(F.when(known & (F.col("g") == 1), 1).otherwise(0)).cast("long").alias("green_ucodes"))


# ---------------------------------------------------------------- breach alerts

ALERTS = _schema(("order_id", _S), ("shipment_id", _L), ("end_edd_time", _TS), ("done_time", _TS))
WAITING = _schema(("task_id", _L))


def breach_candidates(spine: DataFrame, recent_shipments: DataFrame, milestones: DataFrame) -> DataFrame:
    """Distinct (order, shipment) pairs whose current done time is after the promise deadline."""
    rows = attach_shipments(spine, shipment_side(recent_shipments, milestones))
    rows = rows.select("order_id", "shipment_id",
                       promise_deadline("committed_expected_delivery_date").alias("end_edd_time"),
                       done_time().alias("done_time"))
    return rows.where(F.col("end_edd_time") < F.col("done_time")).dropDuplicates(["order_id", "shipment_id"])


def start_breach_alerts(spark: SparkSession, log_stream: DataFrame, src, run: RunConfig, run_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per-task milestones current and append each newly breached pair once.

    A pair's breach can only change when its shipment's logs change, so each
    micro-batch re-evaluates just the shipments whose tasks it updated; the
    first one evaluates every shipment once, covering deliveries known only
    from the shipment table.  A task that has logs but no row yet waits: every
    micro-batch looks again for the tasks that the one before it did not find.
    Alerts already written by earlier micro-batches are not repeated, and a
    replayed micro-batch rewrites only its own epoch.  Alerts use what is
    known when the micro-batch runs; ``read_breach_alerts`` takes times from
    the current milestones and leaves out pairs that an earlier completion,
    arriving later, has cleared.
    """
    ms_table, alert_table, wait_table = f"{run_dir}/milestones", f"{run_dir}/alerts", f"{run_dir}/waiting"

    def handle(batch: DataFrame, epoch: int) -> None:
        write_keyed_epoch(batch, ms_table, epoch, earliest_milestones)
        tasks, ships = src["trip_tasks"], G.recent_shipments(src["shipments"], run)
        touched = read_epoch(spark, ms_table, MILESTONE_UPDATES, epoch).select("task_id").union(
            read_epoch(spark, wait_table, WAITING, epoch - 1)).distinct()
        write_epoch(touched.join(tasks, "task_id", "left_anti"), wait_table, epoch)
        if epoch > 0:
            changed = tasks.join(touched, "task_id", "left_semi").select("shipment_id").distinct()
            tasks, ships = (t.join(changed, "shipment_id", "left_semi") for t in (tasks, ships))
        milestones = read_delivery_milestones(spark, ms_table, tasks, run, before=epoch + 1)
        seen = read_epochs(spark, alert_table, ALERTS, before=epoch).select("order_id", "shipment_id")
        new = breach_candidates(G.priority_order_cohort(src["order_facts"], run), ships, milestones)
        write_epoch(new.join(seen, ["order_id", "shipment_id"], "left_anti"), alert_table, epoch)

    return _start(task_milestone_updates(log_stream, run), ms_table, f"{run_dir}/checkpoint", available_now=available_now,
                  handler=handle)


def read_breach_alerts(spark: SparkSession, src, run: RunConfig, run_dir: str) -> DataFrame:
    """Alerted pairs that are breached by all logs so far, with their current times."""
    alerted = read_epochs(spark, f"{run_dir}/alerts", ALERTS).select("order_id", "shipment_id")
    milestones = read_delivery_milestones(spark, f"{run_dir}/milestones", src["trip_tasks"], run)
    now = breach_candidates(G.priority_order_cohort(src["order_facts"], run), G.recent_shipments(src["shipments"], run), milestones)
    return now.join(alerted, ["order_id", "shipment_id"], "left_semi")


# ---------------------------------------------------------------- one-shot runs over a source folder

def _run(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def streaming_delivery_milestones_run(spark: SparkSession, source_dir: str) -> DataFrame:
    src, run, d = SourceTables(spark, path=source_dir), run_config(spark), new_run_dir(spark, "milestones")
    _run(start_delivery_milestones(stream_source(spark, source_dir, "trip_task_logs"), run, f"{d}/table", f"{d}/checkpoint"))
    return read_delivery_milestones(spark, f"{d}/table", src["trip_tasks"], run)


def streaming_first_mile_latest_run(spark: SparkSession, source_dir: str) -> DataFrame:
    run, d = run_config(spark), new_run_dir(spark, "first_mile")
    _run(start_first_mile_latest(stream_source(spark, source_dir, "first_mile_logs"), run, f"{d}/table",
                                 f"{d}/checkpoint"))
    return read_first_mile_latest(spark, f"{d}/table", run)


def streaming_guarantee_credits_run(spark: SparkSession, source_dir: str) -> DataFrame:
    run, d = run_config(spark), new_run_dir(spark, "credits")
    _run(start_guarantee_credits(stream_source(spark, source_dir, "wallet_txns"), run, f"{d}/table",
                                 f"{d}/checkpoint"))
    return read_guarantee_credits(spark, f"{d}/table")


def streaming_hourly_completions_run(spark: SparkSession, source_dir: str) -> DataFrame:
    run, d = run_config(spark), new_run_dir(spark, "completions")
    _run(start_hourly_completions(stream_source(spark, source_dir, "trip_task_logs"), run, f"{d}/table",
                                  f"{d}/checkpoint"))
    return read_hourly_completions(spark, f"{d}/table")


def streaming_order_upsert_run(spark: SparkSession, source_dir: str) -> DataFrame:
    d = new_run_dir(spark, "orders")
    _run(start_order_upsert(stream_source(spark, source_dir, "order_facts"), f"{d}/table", f"{d}/checkpoint"))
    return read_order_upsert(spark, f"{d}/table")


def streaming_item_availability_run(spark: SparkSession, source_dir: str) -> DataFrame:
    src, run, d = SourceTables(spark, path=source_dir), run_config(spark), new_run_dir(spark, "availability")
    _run(start_item_availability(stream_source(spark, source_dir, "note_logs"), src["notes"], run, f"{d}/table",
                                 f"{d}/checkpoint"))
    return read_item_availability(spark, f"{d}/table")


def streaming_breach_alerts_run(spark: SparkSession, source_dir: str) -> DataFrame:
    src, run, d = SourceTables(spark, path=source_dir), run_config(spark), new_run_dir(spark, "alerts")
    _run(start_breach_alerts(spark, stream_source(spark, source_dir, "trip_task_logs"), src, run, d))
    return read_breach_alerts(spark, src, run, d)
