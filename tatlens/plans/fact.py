"""The priority-delivery fact: one wide row per recent priority order and enrichment match.

Join order is chosen for the shuffle, not copied from a script: shipments
are enriched on their own keys (milestones, current task, first-mile pickup)
and joined to the cohort once, with a join that stays balanced when one
reference carries many shipments; then all sides keyed by ``order_id`` are
attached in a row, sharing one partitioning; fixed-size dimensions are left
to Spark's size-checked broadcast.  Left joins on
independent spine keys commute, so the rows are the same in any order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatlens.config import RunConfig
from tatlens.functions import minutes_between, promise_deadline
from tatlens.plans import logistics as L
from tatlens.plans import orders as O
from tatlens.plans import sla as S
from tatlens.plans import staging as G

FACT_COLUMNS = [
    "order_id", "wh_order_id", "delivered_order_id", "mercury_client", "order_status",
    "supplier_city_name", "delivery_city_name", "asset_name", "destination_pincode", "sprinter_name",
    "trip_id", "task_id", "order_placed_date", "order_placed_time", "order_placed_hour",
    "cancellation_time", "end_edd_time", "delivered_time", "picker_task_creation_time",
    "picker_task_assigned_time", "wh_billing_time", "min_ready_for_billing_time", "cx_billing_time",
    "retailer_dispatch_time", "warehouse_dispatch_time", "first_ofd_time", "latest_ofd_time",
    "flash_cancellation_time", "cancelled_after_ofd_flag", "last_mile_first_attempt_time",
    "edt_adherence_flag", "breached_flag", "is_doctor_program", "is_cc_skip", "cx_delay_flag",
    "jit_flag", "sidelined_flag", "wrong_pincode_flag", "cc_tat", "tat_placed_delivered",
    "tat_placed_delivered_working_hrs", "picker_wait_time", "tat_picker_prioritization",
    "tat_rfd_delivered", "tat_picker_task_rfd", "tat_picker_task_assigned_wh_billing",
    "delivery_charges_collected", "priority_fee_collected", "loyalty_program_order_flag", "gmv",
    "new_old_user_flag", "chronic_flag", "priority_delivery_cashback", "cashback_credited_flag",
    "marketplace_flag", "rfd_time", "refrigerated_flag", "rerouted_flag", "is_partially_delivered",
    "user_type_monthly", "tenant", "retailer_type", "delivery_type", "fm_pickup", "order_source",
    "lbn", "partner_name", "logistic_partner", "total_ucodes", "green_ucodes", "green_to_jit_flag", "dt",
]


def _keyed(df: DataFrame, key: str, *cols) -> DataFrame:
    return df.select(F.col(key).alias("__k"), *cols)


def enriched_shipments(src, run: RunConfig) -> DataFrame:
    """Recent shipments with milestones, current trip task and first-mile pickup attached.

    All recent shipments are enriched: narrowing them to the cohort first
    would cost a full shuffle of shipments and tasks to save work only after
    the task logs, the largest input, are already reduced per task.
    """
    recent = G.recent_shipments(src["shipments"], run)
    tasks = src["trip_tasks"]
    ships = L.shipment_side(recent, G.delivery_milestones(tasks, src["trip_task_logs"], run))
    task = G.current_trip_task(tasks, run).select(
        F.col("shipment_id").alias("__sid"), "trip_id", "task_id")
    ships = ships.join(task, ships["shipment_id"] == task["__sid"], "left").drop("__sid")
    fm = L.first_mile_pickup(src["first_mile_logs"], run).select(
        F.col("lbn").alias("__lbn"), F.col("fm_pickup").alias("__fm_pickup"))
    ships = ships.join(fm.where(F.col("__lbn").isNotNull()), ships["lbn"] == fm["__lbn"], "left").drop("__lbn")
    return ships.withColumn("fm_pickup", F.coalesce(F.col("__fm_pickup"), F.lit(0))).drop("__fm_pickup")


def fact_rows(src, run: RunConfig, placed_on: list[_dt.date] | None = None) -> DataFrame:
    """The cohort with every enrichment attached, before projection to the fact columns.

    ``placed_on`` narrows the cohort to some placement dates before anything is joined.
    """
    spine = G.priority_order_cohort(src["order_facts"], run)
    if placed_on is not None:
        spine = spine.where(F.to_date("order_placed_at").isin(placed_on))

    # Shipments first: the skew-safe join reads its left side twice, which
    # is cheapest while that side is still the plain cohort scan.
    rows = L.attach_shipments(spine, enriched_shipments(src, run), G.recent_shipments(src["shipments"], run))

    # Sides keyed by order id: one partitioning of the rows serves all five.
    attrs = O.order_attributes(src["legacy_orders"], src["child_orders"], run)
    fees = O.priority_fees(src["legacy_orders"], src["child_orders"], run)
    cash = O.breach_cashback(src["legacy_orders"], src["child_orders"], src["wallet_txns"], run)
    for side in (
        _keyed(attrs, "order_id", F.col("is_cc_skip").alias("po_is_cc_skip"),
               F.col("is_doctor_program").alias("po_is_doctor_program"), "cc_tat"),
        _keyed(fees, "order_id", "priority_delivery_charge"),
        _keyed(cash, "order_id", F.col("cashback_credited_flag").alias("pdc_flag"),
               F.col("priority_delivery_cashback").alias("pdc_amount")),
    ):
        rows = rows.join(side, rows["order_id"] == side["__k"], "left").drop("__k")
    rows = O.green_to_jit(rows, G.legacy_item_availability(src["notes"], src["note_logs"], run),
                          O.child_item_availability(src["child_orders"]))

    rows = L.attach_warehouse(rows, src["warehouse_orders"], run)
    rows = O.customer_segment(rows, src.optional("order_customers"), run)
    rows = O.retailer_type(rows, src["partners"])
    rows = rows.withColumn("end_edd_time", promise_deadline("committed_expected_delivery_date"))
    rows = rows.withColumn("done_time", S.done_time())
    return rows


def priority_delivery_fact(src, run: RunConfig, placed_on: list[_dt.date] | None = None) -> DataFrame:
    """Project the enriched cohort to the 72 published columns, partition column ``dt`` last."""
    r = fact_rows(src, run, placed_on)
    c = F.col
    tat = minutes_between(c("order_placed_at"), c("done_time"))
    picker_wait = minutes_between(c("min_task_created_time"), c("min_task_assigned_time"))
    adherence, breach = S.sla_flag_columns(c("end_edd_time"), c("done_time"))
    exc = L.exception_columns()
    out = r.select(
        c("order_id"),
        c("external_order_id").alias("wh_order_id"),
        exc["delivered_order_id"],
        c("mercury_client"), c("order_status"),
        F.coalesce(c("thea_city_name"), c("supplier_city_name")).alias("supplier_city_name"),
        c("delivery_city_name"),
        c("flash_asset_name").alias("asset_name"),
        c("delivery_pincode").alias("destination_pincode"),
        c("speinter_name").alias("sprinter_name"),
        c("trip_id"), c("task_id"), c("order_placed_date"),
        c("order_placed_at").alias("order_placed_time"),
        F.hour("order_placed_at").alias("order_placed_hour"),
        c("min_cancelled_time").alias("cancellation_time"),
        c("end_edd_time"), c("delivered_time"),
        c("min_task_created_time").alias("picker_task_creation_time"),
        c("min_task_assigned_time").alias("picker_task_assigned_time"),
        c("wh_billing_time"), c("min_ready_for_billing_time"),
        c("min_customer_invoice_generated_time").alias("cx_billing_time"),
        c("mid_mile_out_time_forward").alias("retailer_dispatch_time"),
        c("first_mile_out_time_forward").alias("warehouse_dispatch_time"),
        c("first_ofd_time"), c("latest_ofd_time"),
        c("shipment_cancellation_time").alias("flash_cancellation_time"),
        exc["cancelled_after_ofd_flag"],
        c("last_mile_first_attempt_time"),
        adherence, breach,
        F.when(c("po_is_doctor_program") == 1, 1).otherwise(0).alias("is_doctor_program"),
        F.when(c("po_is_cc_skip") == 1, 1).otherwise(0).alias("is_cc_skip"),
        exc["cx_delay_flag"],
        F.when(c("is_jit") == 1, 1).otherwise(0).alias("jit_flag"),
        c("sidelined_flag"),
        exc["wrong_pincode_flag"],
        c("cc_tat"),
        tat.alias("tat_placed_delivered"),
        S.working_minutes(c("order_placed_at"), c("done_time"), tat, run.overnight_minutes)
        .alias("tat_placed_delivered_working_hrs"),
        picker_wait.alias("picker_wait_time"),
        picker_wait.alias("tat_picker_prioritization"),
        minutes_between(c("wh_rfd_time"), c("done_time")).alias("tat_rfd_delivered"),
        minutes_between(c("min_task_created_time"),
                        F.coalesce(c("max_rfd_time"), c("first_mile_out_time_forward"))).alias("tat_picker_task_rfd"),
        minutes_between(c("min_task_assigned_time"), c("min_store_invoice_generated_time"))
        .alias("tat_picker_task_assigned_wh_billing"),
        c("delivery_charge").alias("delivery_charges_collected"),
        c("priority_delivery_charge").alias("priority_fee_collected"),
        c("loyalty_order").alias("loyalty_program_order_flag"),
        c("gmv"),
        c("new_old_user_flag"), c("chronic_flag"),
        F.coalesce(c("pdc_amount").cast("int"), F.when(c("pdc_flag").isNull(), F.lit(0)))
        .alias("priority_delivery_cashback"),
        F.coalesce(c("pdc_flag"), F.lit(0)).alias("cashback_credited_flag"),
        c("marketplace_flag"),
        c("max_rfd_time").alias("rfd_time"),
        c("refrigeration_flag").alias("refrigerated_flag"),
        c("rerouted_flag"), c("is_partially_delivered"),
        c("user_type_monthly"), c("tenant"), c("retailer_type"), c("delivery_type"),
        F.coalesce(c("fm_pickup"), F.lit(0)).alias("fm_pickup"),
        c("order_source"), c("lbn"), c("partner_name"),
        c("partner").alias("logistic_partner"),
        c("total_ucodes"), c("green_ucodes"), c("green_to_jit_flag"),
        F.to_date("order_placed_at").alias("dt"),
    )
    return out.select(*FACT_COLUMNS)
