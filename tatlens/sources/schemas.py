"""Declared schemas of the source tables.

Reading with a declared schema keeps types stable across loads, lets the
Parquet/ORC reader prune columns and push filters, and fails early when a
source changes shape.  Timestamps are wall-clock times without a zone, so
they are read as ``timestamp_ntz`` and never shift with the session zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS, _DT = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_FACTS = _struct(
    ("order_id", _S), ("parent_order_id", _S), ("external_order_id", _S), ("reference_id", _S),
    ("mercury_client", _S), ("order_status", _S), ("order_category", _S), ("order_source", _S),
    ("delivery_type", _S), ("thea_city_name", _S), ("supplier_city_name", _S),
    ("delivery_city_name", _S), ("flash_asset_name", _S), ("delivery_pincode", _S),
    ("speinter_name", _S), ("partner_id", _L), ("order_placed_at", _TS),
    ("order_placed_date", _DT), ("min_cancelled_time", _TS),
    ("committed_expected_delivery_date", _TS), ("original_order_edd", _TS), ("max_rfd_time", _TS),
    ("flash_priority_delivery_flag", _I), ("is_jit", _I), ("sidelined_flag", _I),
    ("marketplace_flag", _I), ("refrigeration_flag", _I), ("rerouted_flag", _I),
    ("is_partially_delivered", _I), ("dt", _DT),
)

SHIPMENTS = _struct(
    ("shipment_id", _L), ("reference_id", _S), ("lbn", _S), ("partner_name", _S), ("partner", _S),
    ("shipment_status", _S), ("delivered_time", _TS), ("first_mile_out_time_forward", _TS),
    ("mid_mile_out_time_forward", _TS), ("first_ofd_time", _TS), ("latest_ofd_time", _TS),
    ("shipment_cancellation_time", _TS), ("is_cust_logistics_delay", _I), ("rerouted_flag", _I),
    ("committed_expected_delivery_date", _TS), ("dt", _DT),
)

TRIP_TASKS = _struct(
    ("task_id", _L), ("shipment_id", _L), ("trip_id", _L), ("created_on", _S),
    ("latest_task_flag", _I), ("dt", _DT),
)

TRIP_TASK_LOGS = _struct(
    ("id", _L), ("task_id", _L), ("shipment_id", _L), ("status", _S), ("created_on", _S), ("dt", _DT),
)

FIRST_MILE_LOGS = _struct(
    ("id", _L), ("lbn", _S), ("fm_aggregator_id", _L), ("scan_status", _S), ("created_on", _S),
    ("dt", _DT),
)

WAREHOUSE_ORDERS = _struct(
    ("external_order_id", _S), ("order_category", _S), ("min_task_created_time", _TS),
    ("min_task_assigned_time", _TS), ("min_ready_for_billing_time", _TS),
    ("min_store_invoice_generated_time", _TS), ("min_customer_invoice_generated_time", _TS),
    ("max_rfd_time", _TS), ("delivery_charge", _D), ("total_amount", _D), ("dt", _DT),
)

PARTNERS = _struct(
    ("partner_id", _L), ("partner_name", _S), ("is_retailer_franchise_fofo", _I),
    ("is_retailer_franchise_coco", _I), ("is_retailer_inclinincpharmacy", _I),
    ("onboarded_on", _DT),
)

NOTES = _struct(
    ("id", _L), ("order_id", _L), ("ucode", _S), ("quantity", _I), ("create_time", _S), ("dt", _DT),
)

NOTE_LOGS = _struct(("id", _L), ("medicine_notes_id", _L), ("availability", _I), ("dt", _DT))

LEGACY_ORDERS = _struct(
    ("order_id", _L), ("is_priority_delivery", _I), ("is_cc_skip", _B), ("is_doctor_program", _B),
    ("cc_tat", _D), ("priority_delivery_charge", _D), ("charge_created_at", _TS),
    ("is_credited", _I), ("priority_delivery_cashback", _S), ("dt", _DT),
)

CHARGE = _struct(("charges_type", _S), ("charges_applicablevalue", _D))
GRATIFICATION = _struct(("gratificationdetail_type", _S), ("gratificationdetail_amount", _D))
ITEM = _struct(("item_id", _L), ("productfulfilability", _S))

CHILD_ORDERS = _struct(
    ("id", _L), ("link_id", _L), ("external_id", _S), ("oms_flag", _S), ("is_draft_order", _I),
    ("is_teleconsult_order", _I), ("cc_tat_overall", _D),
    ("charges", T.ArrayType(CHARGE, True)),
    ("gratification_details", T.ArrayType(GRATIFICATION, True)),
    ("items", T.ArrayType(ITEM, True)), ("dt", _DT),
)

WALLET_TXNS = _struct(
    ("id", _L), ("vendor_order_id", _S), ("reason", _I), ("is_credit", _I), ("reason_info", _S),
    ("amount", _D), ("created_at", _TS), ("dt", _DT),
)

# Customer segment per parent order.  Not every deployment has this source;
# jobs treat it as optional and fall back to the documented labels.
ORDER_CUSTOMERS = _struct(
    ("order_id", _S), ("loyalty_order", _I), ("user_type_monthly", _S), ("chronic_flag", _I),
    ("tenant", _S), ("dt", _DT),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_facts": ORDER_FACTS,
    "shipments": SHIPMENTS,
    "trip_tasks": TRIP_TASKS,
    "trip_task_logs": TRIP_TASK_LOGS,
    "first_mile_logs": FIRST_MILE_LOGS,
    "warehouse_orders": WAREHOUSE_ORDERS,
    "partners": PARTNERS,
    "notes": NOTES,
    "note_logs": NOTE_LOGS,
    "legacy_orders": LEGACY_ORDERS,
    "child_orders": CHILD_ORDERS,
    "wallet_txns": WALLET_TXNS,
    "order_customers": ORDER_CUSTOMERS,
}

# Sources every fact build needs; ``order_customers`` is optional.
REQUIRED_SOURCES = tuple(n for n in SOURCE_SCHEMAS if n != "order_customers")
