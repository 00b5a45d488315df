"""Last-mile task-log jobs: clean copy, attempt counts, status sequences, stuck tasks, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tatlens.config import RunConfig
from tatlens.functions import parse_text_time, shift_minutes
from tatlens.operators import conditional_count_distinct
from tatlens.plans.staging import recent_task_logs, recent_tasks


def task_log_dedup(trip_task_logs: DataFrame, run: RunConfig) -> DataFrame:
    """One row per log id with UTC and local parsed times; status kept exactly as written.

    Copies of a log share the id and all values, so keeping any one per id
    is deterministic in content.
    """
    t = parse_text_time("created_on")
    return trip_task_logs.dropDuplicates(["id"]).select(
        "id", "task_id", "shipment_id", "status",
        t.alias("event_time_utc"), shift_minutes(t, run.local_offset_minutes).alias("event_time_local"), "dt")


def delivery_attempt_counts(trip_tasks: DataFrame, trip_task_logs: DataFrame, milestones: DataFrame,
                            run: RunConfig) -> DataFrame:
    """Per shipment of recent tasks: attempts, failed attempts before the first completion, completed.

    Tasks take their shipment's delivery time first, so attempt logs are joined
    once, by task.  The count that follows has its own shuffle by (shipment,
    log id): adaptive execution can split the join at a task that spams its
    log, and that task's rows are counted in many places.
    """
    attempt = F.col("status").isin(list(run.attempt_statuses))
    logs = recent_task_logs(trip_task_logs, run).where(attempt).select(
        "task_id", F.col("id").alias("log_id"),
        (F.col("status") != F.lit(run.completed_status)).alias("failed"),
        shift_minutes("event_time_utc", run.local_offset_minutes).alias("t"))
    tasks = recent_tasks(trip_tasks, run).select("task_id", "shipment_id").join(
        milestones.select("shipment_id", "actual_delivered_time"), "shipment_id")
    rows = logs.join(tasks, "task_id")
    before = F.col("failed") & (F.col("actual_delivered_time").isNull() | (F.col("t") < F.col("actual_delivered_time")))
    counts = conditional_count_distinct(rows, "shipment_id", "log_id", {"failed_before_completion": before},
                                        total="attempts")
    ships = milestones.select("shipment_id", F.when(F.col("actual_delivered_time").isNotNull(), 1).otherwise(0)
                              .alias("completed"))
    out = ships.join(counts, "shipment_id", "left")
    return out.select("shipment_id", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                      F.coalesce("failed_before_completion", F.lit(0)).alias("failed_before_completion"),
                      "completed")


def shipment_status_sequence(trip_tasks: DataFrame, clean_logs: DataFrame) -> DataFrame:
    """Per shipment: last-mile statuses in time order (then id), consecutive repeats collapsed.

    Repeats are collapsed inside (shipment, day) chunks first, so a shipment
    with a huge retry history is split across many tasks; only each chunk's
    first row then needs the last status of the shipment's previous chunk,
    which comes from a small per-chunk summary.
    """
    tasks = trip_tasks.select("task_id", F.col("shipment_id").alias("ship"))
    rows = clean_logs.where(F.col("event_time_utc").isNotNull()).select(
        "task_id", "id", "status", "event_time_utc").join(tasks, "task_id")
    rows = rows.withColumn("chunk", F.to_date("event_time_utc"))
    w = Window.partitionBy("ship", "chunk").orderBy("event_time_utc", "id")
    rows = rows.withColumn("prev", F.lag("status").over(w)).withColumn("pos", F.row_number().over(w))
    chunks = rows.groupBy("ship", "chunk").agg(
        F.max_by("status", F.struct("event_time_utc", "id")).alias("last_status"))
    cw = Window.partitionBy("ship").orderBy("chunk")
    chunks = chunks.select("ship", "chunk", F.lag("last_status").over(cw).alias("chunk_prev"))
    rows = rows.join(chunks, ["ship", "chunk"], "left")
    prev = F.when(F.col("pos") == 1, F.col("chunk_prev")).otherwise(F.col("prev"))
    kept = rows.where(prev.isNull() | (F.col("status") != prev))
    seq = kept.groupBy(F.col("ship").alias("shipment_id")).agg(
        F.array_sort(F.collect_list(F.struct("event_time_utc", "id", "status"))).alias("__s"))
    seq = seq.select("shipment_id", F.transform("__s", lambda x: x["status"]).alias("sequence"))
    return seq.withColumn("steps", F.size("sequence").cast("int"))


def stuck_tasks(trip_task_logs: DataFrame, min_logs: int = 200) -> DataFrame:
    """Tasks with more than ``min_logs`` distinct logs, their first and last time and status count."""
    t = parse_text_time("created_on")
    per_log = trip_task_logs.groupBy("task_id", "id").agg(F.min(t).alias("t"))
    logs = per_log.groupBy("task_id").agg(F.count(F.lit(1)).alias("logs"), F.min("t").alias("first_log"),
                                          F.max("t").alias("last_log")).where(F.col("logs") > min_logs)
    statuses = trip_task_logs.select("task_id", "status").distinct().groupBy(F.col("task_id").alias("__t")).agg(
        F.count("status").alias("statuses"))
    return logs.join(statuses, logs["task_id"] == statuses["__t"], "left").select(
        "task_id", "logs", "first_log", "last_log", F.coalesce("statuses", F.lit(0)).alias("statuses"))


def late_log_arrivals(trip_task_logs: DataFrame) -> DataFrame:
    """Per load date: rows, parsed rows, rows loaded after their own UTC date, and the greatest lag."""
    t = parse_text_time("created_on")
    lag = F.datediff(F.col("dt"), F.to_date(t))
    late = t.isNotNull() & (lag > 0)
    return trip_task_logs.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(t.isNotNull(), 1).otherwise(0)).cast("long").alias("parsed"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
    )


def heavy_hitter_tasks(trip_task_logs: DataFrame, share: float = 0.0075) -> DataFrame:
    """Tasks holding more than ``share`` of all log rows, with their row counts.

    One scan: per-task counts are partially aggregated in every scan task,
    and the total is the sum of those counts, attached as a one-row side.
    """
    counts = trip_task_logs.groupBy("task_id").agg(F.count(F.lit(1)).alias("approx_logs"))
    total = counts.agg(F.sum("approx_logs").alias("__n")).withColumn("__one", F.lit(1))
    j = counts.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
    return j.where(F.col("approx_logs") > F.col("__n") * F.lit(share)).select("task_id", "approx_logs")
