"""Logistics jobs: first-mile pickups, warehouse milestones and shipment exceptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatlens import config as C
from tatlens.config import RunConfig
from tatlens.functions import exclude_keep_null, parse_text_time, shift_minutes
from tatlens.operators import latest_per_key, left_join_spread_nulls, partition_lookback
from tatlens.operators.joins import left_join_skew_safe


def first_mile_pickup(first_mile_logs: DataFrame, run: RunConfig) -> DataFrame:
    """Latest pickup scan per tracking key (greatest raw text time, NULL last), in local time.

    The raw text decides which scan is latest, so junk text can outrank a
    real time and then yields no pickup time.
    """
    latest = latest_per_key(partition_lookback(first_mile_logs, run.cutoff), "lbn",
                            ["created_on", "fm_aggregator_id"], ["created_on", "fm_aggregator_id"])
    t = shift_minutes(parse_text_time("created_on"), run.local_offset_minutes)
    return latest.select("lbn", "fm_aggregator_id", t.alias("fm_created_on")).withColumn(
        "fm_pickup", F.when(F.col("fm_created_on").isNotNull(), 1).otherwise(0))


WAREHOUSE_COLUMNS = [
    "min_task_created_time", "min_task_assigned_time", "min_ready_for_billing_time",
    "min_store_invoice_generated_time", "min_customer_invoice_generated_time",
]


def recent_warehouse_orders(warehouse_orders: DataFrame, run: RunConfig) -> DataFrame:
    """Recent non-B2B warehouse orders, keyed by ``external_order_id``."""
    return partition_lookback(warehouse_orders, run.cutoff).where(
        exclude_keep_null("order_category", run.excluded_categories)).select(
        "external_order_id", *WAREHOUSE_COLUMNS, F.col("max_rfd_time").alias("wh_rfd_time"),
        "delivery_charge", F.col("total_amount").alias("gmv"))


def attach_warehouse(spine: DataFrame, warehouse_orders: DataFrame, run: RunConfig) -> DataFrame:
    """Left-join recent warehouse orders on ``external_order_id`` and derive the billing time.

    Billing time is the ready-for-billing time when the store invoice is at
    or after the order's ready-for-dispatch time, else the store invoice time.
    """
    wh = recent_warehouse_orders(warehouse_orders, run)
    rows = left_join_spread_nulls(spine, wh, "external_order_id", "external_order_id",
                                  spread_by=["order_id", "order_placed_at"])
    billing = F.when(F.col("min_store_invoice_generated_time") >= F.col("max_rfd_time"),
                     F.col("min_ready_for_billing_time")).otherwise(F.col("min_store_invoice_generated_time"))
    return rows.withColumn("wh_billing_time", billing)


def warehouse_milestones(spine: DataFrame, warehouse_orders: DataFrame, run: RunConfig) -> DataFrame:
    """Picking, billing and readiness times, delivery charge and order value per order match."""
    rows = attach_warehouse(spine, warehouse_orders, run)
    return rows.select(
        "order_id",
        F.col("min_task_created_time").alias("picker_task_creation_time"),
        F.col("min_task_assigned_time").alias("picker_task_assigned_time"),
        "wh_billing_time",
        F.col("min_customer_invoice_generated_time").alias("cx_billing_time"),
        "wh_rfd_time", "delivery_charge", "gmv",
    )


SHIPMENT_COLUMNS = [
    "shipment_id", "reference_id", "lbn", "partner_name", "partner", "shipment_status", "delivered_time",
    "first_mile_out_time_forward", "mid_mile_out_time_forward", "first_ofd_time", "latest_ofd_time",
    "shipment_cancellation_time", "is_cust_logistics_delay",
]


def shipment_side(recent_shipments: DataFrame, milestones: DataFrame | None = None) -> DataFrame:
    """Shipment columns for the spine join, with the delivery milestones attached by shipment.

    ``rerouted_flag`` is renamed ``shipment_rerouted_flag`` because the
    spine has its own.  Milestones are unique per shipment, so this join
    never multiplies shipments.
    """
    s = recent_shipments.select(*SHIPMENT_COLUMNS, F.col("rerouted_flag").alias("shipment_rerouted_flag"))
    if milestones is not None:
        s = s.join(milestones, "shipment_id", "left")
    return s


def attach_shipments(spine: DataFrame, shipments: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """Each spine row times its shipments matched on ``reference_id`` (unmatched: one row of NULLs).

    A reference can carry many shipments, so the join is the skew-safe form.
    ``references`` (the plain shipment rows) supplies the keys cheaply when
    ``shipments`` carries expensive enrichments.
    """
    return left_join_skew_safe(spine, shipments, "reference_id", "reference_id", references)


def exception_columns() -> dict:
    """Delivered order id, cancelled-after-OFD, customer delay and wrong-pincode markers, by name."""
    return {
        "delivered_order_id":
            F.when(F.col("delivered_time").isNotNull(), F.col("order_id")).alias("delivered_order_id"),
        "cancelled_after_ofd_flag":
            F.when(F.col("shipment_cancellation_time").isNotNull()
                   & (F.col("shipment_cancellation_time") >= F.col("latest_ofd_time")), 1).otherwise(0)
            .alias("cancelled_after_ofd_flag"),
        "cx_delay_flag": F.col("is_cust_logistics_delay").alias("cx_delay_flag"),
        "wrong_pincode_flag":
            F.when((F.col("shipment_status") == F.lit(C.VERIFY_STATUS)) | (F.col("shipment_rerouted_flag") == 1), 1)
            .otherwise(0).alias("wrong_pincode_flag"),
    }


def shipment_exception_flags(spine: DataFrame, recent_shipments: DataFrame) -> DataFrame:
    """Exception markers per spine row and shipment match."""
    rows = attach_shipments(spine.select("order_id", "reference_id", "order_placed_at"),
                            shipment_side(recent_shipments), recent_shipments)
    return rows.select("order_id", "shipment_id", *exception_columns().values())
