"""Promise and turnaround measures.

``done`` is the first completion seen in the task logs, else the shipment's
own delivered time.  ``minutes(a, b)`` is whole seconds of ``b`` minus whole
seconds of ``a``, over 60.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatlens.config import RunConfig
from tatlens.functions import minutes_between, promise_deadline
from tatlens.plans.logistics import attach_shipments, shipment_side


def done_time() -> Column:
    return F.coalesce(F.col("actual_delivered_time"), F.col("delivered_time"))


def sla_flag_columns(deadline: Column, done: Column) -> list[Column]:
    """Adherence (deadline >= done) and breach (deadline < done); both 0 if either is NULL."""
    return [
        F.when(deadline >= done, 1).otherwise(0).alias("edt_adherence_flag"),
        F.when(deadline < done, 1).otherwise(0).alias("breached_flag"),
    ]


def working_minutes(placed: Column, done: Column, m: Column, overnight: int) -> Column:
    """``m - overnight`` when delivered on a later date and ``m > overnight``; else ``m`` if positive; else NULL."""
    later_day = F.datediff(F.to_date(done), F.to_date(placed)) >= 1
    return (F.when(later_day & (m > overnight), m - F.lit(float(overnight)))
            .when(m > 0, m))


def adherence_rows(spine: DataFrame, recent_shipments: DataFrame, milestones: DataFrame) -> DataFrame:
    """Spine rows times their shipment matches, with deadline, ``done_time`` and both flags.

    Every spine column is kept; shipment columns are added (the shipment's
    rerouted flag as ``shipment_rerouted_flag``) with the milestones.
    """
    rows = attach_shipments(spine, shipment_side(recent_shipments, milestones), recent_shipments)
    rows = rows.withColumn("end_edd_time", promise_deadline("committed_expected_delivery_date"))
    rows = rows.withColumn("done_time", done_time())
    return rows.select("*", *sla_flag_columns(F.col("end_edd_time"), F.col("done_time")))


def promise_adherence(spine: DataFrame, recent_shipments: DataFrame, milestones: DataFrame) -> DataFrame:
    rows = adherence_rows(spine, recent_shipments, milestones)
    return rows.select("order_id", "shipment_id", "end_edd_time", "done_time",
                       "edt_adherence_flag", "breached_flag")


def promise_deadlines(spine: DataFrame) -> DataFrame:
    return spine.select("order_id", "committed_expected_delivery_date",
                        promise_deadline("committed_expected_delivery_date").alias("end_edd_time"))


def sla_flags(spine: DataFrame, recent_shipments: DataFrame, milestones: DataFrame) -> DataFrame:
    rows = adherence_rows(spine, recent_shipments, milestones)
    return rows.select("order_id", "shipment_id", "edt_adherence_flag", "breached_flag")


def turnaround_columns(run: RunConfig) -> list[Column]:
    """Plain and working placement-to-delivery minutes of an adherence row."""
    m = minutes_between(F.col("order_placed_at"), F.col("done_time"))
    return [
        m.alias("tat_placed_delivered"),
        working_minutes(F.col("order_placed_at"), F.col("done_time"), m, run.overnight_minutes)
        .alias("tat_placed_delivered_working_hrs"),
    ]


def working_turnaround(spine: DataFrame, recent_shipments: DataFrame, milestones: DataFrame,
                       run: RunConfig) -> DataFrame:
    rows = adherence_rows(spine, recent_shipments, milestones)
    return rows.select("order_id", "shipment_id", *turnaround_columns(run))


def stage_columns() -> list[Column]:
    """Stage durations in minutes of a row carrying warehouse, spine and shipment times."""
    return [
        minutes_between(F.col("min_task_created_time"), F.col("min_task_assigned_time")).alias("picker_wait_time"),
        minutes_between(F.col("min_task_created_time"),
                        F.coalesce(F.col("max_rfd_time"), F.col("first_mile_out_time_forward")))
        .alias("tat_picker_task_rfd"),
        minutes_between(F.col("min_task_assigned_time"), F.col("min_store_invoice_generated_time"))
        .alias("tat_picker_task_assigned_wh_billing"),
        minutes_between(F.col("wh_rfd_time"), F.col("done_time")).alias("tat_rfd_delivered"),
    ]
