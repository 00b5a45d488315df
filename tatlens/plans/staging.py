"""Staging jobs: the rolling-window inputs every later job reads.

* ``delivery_milestones`` - per shipment, first last-mile attempt and first
  completion in local time, from tasks and their status logs.
* ``legacy_item_availability`` - per legacy order, distinct products with an
  availability check and those found available at least once.
* ``priority_order_cohort`` - recent priority orders of the allowed clients.
* ``recent_shipments`` - shipments loaded inside the window.
* ``current_trip_task`` - the current trip and task of each shipment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatlens.config import RunConfig
from tatlens.functions import exclude_keep_null, parse_text_time, shift_minutes
from tatlens.operators import conditional_count_distinct, conditional_min, event_time_lookback, partition_lookback


def recent_task_logs(trip_task_logs: DataFrame, run: RunConfig) -> DataFrame:
    """Task logs loaded and timed inside the window; ``event_time_utc`` is the parsed text time."""
    logs = partition_lookback(trip_task_logs, run.cutoff).withColumn(
        "event_time_utc", parse_text_time("created_on"))
    return event_time_lookback(logs, "event_time_utc", run.cutoff)


def recent_tasks(trip_tasks: DataFrame, run: RunConfig) -> DataFrame:
    """Tasks whose own text creation time is inside the window."""
    return event_time_lookback(trip_tasks, parse_text_time("created_on"), run.cutoff)


def milestone_conditions(run: RunConfig) -> dict:
    """Log statuses that count as an attempt and as a completion (exact text)."""
    return {
        "first_attempt_utc": F.col("status").isin(list(run.attempt_statuses)),
        "delivered_utc": F.col("status") == F.lit(run.completed_status),
    }


def delivery_milestones(trip_tasks: DataFrame, trip_task_logs: DataFrame, run: RunConfig) -> DataFrame:
    """Per shipment of recent tasks: first attempt and first completion, in local time.

    Logs are reduced to one row per task before they meet the tasks.  The
    partial aggregation runs inside every scan task, so a task that spams
    its log (one task can hold a large share of all rows) costs one row per
    scan task in the shuffle instead of all its rows in one reducer.
    """
    per_task = conditional_min(recent_task_logs(trip_task_logs, run), "task_id", F.col("event_time_utc"),
                               milestone_conditions(run))
    return shipment_milestones(trip_tasks, per_task, run)


def shipment_milestones(trip_tasks: DataFrame, per_task: DataFrame, run: RunConfig) -> DataFrame:
    """Milestones per task (UTC) as the earliest per shipment of recent tasks, in local time."""
    tasks = recent_tasks(trip_tasks, run).select("task_id", "shipment_id")
    per_ship = tasks.join(per_task, "task_id", "left").groupBy("shipment_id").agg(
        F.min("first_attempt_utc").alias("first_attempt_utc"),
        F.min("delivered_utc").alias("delivered_utc"),
    )
    off = run.local_offset_minutes
    return per_ship.select(
        "shipment_id",
        shift_minutes("first_attempt_utc", off).alias("last_mile_first_attempt_time"),
        shift_minutes("delivered_utc", off).alias("actual_delivered_time"),
    )


def matched_availability_checks(notes: DataFrame, note_logs: DataFrame, run: RunConfig) -> DataFrame:
    """Recent order lines joined to their recent availability checks (inner match)."""
    lines = partition_lookback(notes, run.cutoff).select(
        F.col("id").alias("note_id"), "order_id", "ucode")
    checks = partition_lookback(note_logs, run.cutoff).select(
        F.col("id").alias("log_id"), F.col("medicine_notes_id").alias("note_id"), "availability")
    return lines.join(checks, "note_id", "inner")


def legacy_item_availability(notes: DataFrame, note_logs: DataFrame, run: RunConfig) -> DataFrame:
    """Per legacy order: distinct products checked, and those available in any check."""
    lines = partition_lookback(notes, run.cutoff).select(
        F.col("id").alias("note_id"), "order_id", "ucode")
    per_line = partition_lookback(note_logs, run.cutoff).groupBy(
        F.col("medicine_notes_id").alias("note_id")).agg(
        F.max(F.when(F.col("availability") == 1, 1).otherwise(0)).alias("green"))
    matched = lines.join(per_line, "note_id", "inner")
    return conditional_count_distinct(
        matched, "order_id", "ucode", {"green_ucodes": F.col("green") == 1}, total="total_ucodes")


def cohort_filter(order_facts: DataFrame, run: RunConfig) -> DataFrame:
    """Priority orders of the allowed clients, outside the B2B categories (no date filter)."""
    return order_facts.where(
        F.col("mercury_client").isin(list(run.allowed_clients))
        & (F.col("flash_priority_delivery_flag") == 1)
        & exclude_keep_null("order_category", run.excluded_categories)
    )


def priority_order_cohort(order_facts: DataFrame, run: RunConfig) -> DataFrame:
    """Recent priority orders, every column, repeated rows kept."""
    return cohort_filter(partition_lookback(order_facts, run.cutoff), run)


def recent_orders(order_facts: DataFrame, run: RunConfig) -> DataFrame:
    """Every order row loaded inside the window, repeated rows kept."""
    return partition_lookback(order_facts, run.cutoff)


def recent_shipments(shipments: DataFrame, run: RunConfig) -> DataFrame:
    """Shipments loaded inside the window, every column."""
    return partition_lookback(shipments, run.cutoff)


def current_trip_task(trip_tasks: DataFrame, run: RunConfig) -> DataFrame:
    """Recent tasks flagged as their shipment's current task."""
    return partition_lookback(trip_tasks, run.cutoff).where(F.col("latest_task_flag") == 1).select(
        "task_id", "shipment_id", "trip_id")

