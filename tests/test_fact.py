"""The wide fact on a tiny made-up order set, and properties on the sample tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tatlens import jobs
from tatlens.config import RunConfig
from tatlens.plans.fact import FACT_COLUMNS, priority_delivery_fact
from tatlens.sources.schemas import REQUIRED_SOURCES
from tests.frames import Tables, d, frame, ts

RUN = RunConfig(run_date=date(2024, 3, 1))
DAY = d("2024-02-01")


def _sources(spark, **rows):
    return Tables({name: frame(spark, name, rows.get(name, [])) for name in REQUIRED_SOURCES})


def _order(order_id, **kw):
    base = {"order_id": order_id, "parent_order_id": "P" + order_id, "external_order_id": "W" + order_id,
            "reference_id": "R" + order_id, "mercury_client": "MP", "flash_priority_delivery_flag": 1,
            "order_placed_at": ts("2024-02-01 20:00:00"), "order_placed_date": DAY, "dt": DAY,
            "committed_expected_delivery_date": ts("2024-02-02 12:00:00"), "partner_id": 99, "is_jit": 1}
    return {**base, **kw}


def test_fact_rules_on_small_orders(spark):
    txt = "Priority Delivery Guarantee against order C7"
    src = _sources(
        spark,
        order_facts=[_order("C7", order_source="PRODUCT_OMS"), _order("007", max_rfd_time=ts("2024-02-01 21:00:00")),
                     _order("8", reference_id=None, external_order_id=None)],
        shipments=[{"shipment_id": 1, "reference_id": "RC7", "lbn": "L1", "partner": "X", "partner_name": "X",
                    "shipment_status": "DELIVERED", "delivered_time": ts("2024-02-02 11:00:00"), "dt": DAY},
                   {"shipment_id": 2, "reference_id": "RC7", "lbn": None, "partner": "Y", "partner_name": "Y",
                    "shipment_status": "VERIFY", "dt": DAY},
                   {"shipment_id": 3, "reference_id": "R007", "lbn": "L3", "partner": "X", "partner_name": "X",
                    "shipment_status": "IN_TRANSIT", "dt": DAY}],
        trip_tasks=[{"task_id": 30, "shipment_id": 3, "trip_id": 9, "created_on": "2024-02-01 21:00:00",
                     "latest_task_flag": 1, "dt": DAY}],
        trip_task_logs=[{"id": 1, "task_id": 30, "status": "COMPLETED", "created_on": "2024-02-02 08:00:00", "dt": DAY}],
        legacy_orders=[{"order_id": 7, "is_priority_delivery": 1, "is_cc_skip": True, "is_doctor_program": None,
                        "priority_delivery_charge": 25.0, "charge_created_at": ts("2024-02-01 20:00:00"),
                        "is_credited": 1, "priority_delivery_cashback": "49.90", "dt": DAY}],
        child_orders=[{"id": 70, "link_id": 70, "external_id": "C7", "oms_flag": "New_OMS", "is_draft_order": 1,
                       "is_teleconsult_order": 0, "charges": [("EXPRESS_CHARGE", 30.0)],
                       "gratification_details": [("PRIORITY_DELIVERY_BREACH", 49.9)],
                       "items": [(1, "IN_STOCK")], "dt": DAY}],
        wallet_txns=[{"id": i, "vendor_order_id": "PC7", "reason": 3, "is_credit": 1, "reason_info": txt,
                      "amount": 49.9, "dt": DAY} for i in (1, 2)],
        warehouse_orders=[{"external_order_id": "W007", "min_task_created_time": ts("2024-02-01 20:05:00"),
                           "min_task_assigned_time": ts("2024-02-01 20:15:00"),
                           "min_ready_for_billing_time": ts("2024-02-01 20:30:00"),
                           "min_store_invoice_generated_time": ts("2024-02-01 21:00:00"),
                           "max_rfd_time": ts("2024-02-01 22:00:00"), "dt": DAY}],
    )
    fact = priority_delivery_fact(src, RUN)
    assert fact.columns == FACT_COLUMNS
    rows = fact.collect()
    c7 = [r for r in rows if r.order_id == "C7"]
    # two shipments times two wallet credits
    assert len(c7) == 4
    assert {r.priority_delivery_cashback for r in c7} == {49} and {r.cashback_credited_flag for r in c7} == {1}
    assert {r.is_cc_skip for r in c7} == {1} and {r.priority_fee_collected for r in c7} == {30.0}
    verify = [r for r in c7 if r.logistic_partner == "Y"]
    assert {r.wrong_pincode_flag for r in verify} == {1} and {r.delivered_order_id for r in verify} == {None}
    delivered = [r for r in c7 if r.logistic_partner == "X"][0]
    assert delivered.delivered_order_id == "C7" and delivered.edt_adherence_flag == 1 and delivered.breached_flag == 0
    assert delivered.green_to_jit_flag == 1 and delivered.total_ucodes is None
    # '007' is not the legacy order 7: its legacy flags, fee and cashback stay empty
    o7 = [r for r in rows if r.order_id == "007"][0]
    assert (o7.is_cc_skip, o7.priority_fee_collected, o7.cashback_credited_flag, o7.priority_delivery_cashback) == (0, None, 0, 0)
    # delivered only in the task log: flags and durations set, shipment delivery columns empty
    assert o7.delivered_time is None and o7.delivered_order_id is None
    # the log's 08:00 UTC is 13:30 local, after the 12:00 promise
    assert (o7.edt_adherence_flag, o7.breached_flag, o7.tat_placed_delivered) == (0, 1, 1050.0)
    assert o7.tat_placed_delivered_working_hrs == 450.0 and o7.trip_id == 9 and o7.task_id == 30
    # warehouse: billing uses ready-for-billing when the store invoice is at or after the order's RFD time
    assert o7.wh_billing_time == ts("2024-02-01 20:30:00") and o7.rfd_time == ts("2024-02-01 21:00:00")
    assert o7.tat_rfd_delivered == (ts("2024-02-02 13:30:00") - ts("2024-02-01 22:00:00")).total_seconds() / 60
    # no customer or partner rows: labelled, not dropped
    o8 = [r for r in rows if r.order_id == "8"][0]
    assert (o8.new_old_user_flag, o8.retailer_type, o8.fm_pickup, o8.dt) == ("Old User", "Others", 0, DAY)
    assert len(rows) == 6


def test_fact_adherence_and_breach_never_both(spark, sf001):
    fact = jobs.priority_delivery_fact(spark, sf001)
    assert fact.where((F.col("edt_adherence_flag") + F.col("breached_flag")) > 1).count() == 0
    assert fact.where(F.col("green_ucodes") > F.col("total_ucodes")).count() == 0
    w = F.col("tat_placed_delivered_working_hrs")
    assert fact.where(w.isNotNull() & ((w <= 0) | (w > F.col("tat_placed_delivered")))).count() == 0


def test_fact_rows_cover_cohort(spark, sf001):
    fact = jobs.priority_delivery_fact(spark, sf001)
    cohort = jobs.priority_order_cohort(spark, sf001)
    assert fact.select("order_id").distinct().count() == cohort.select("order_id").distinct().count()
    assert fact.count() >= cohort.count()


def test_first_attempt_not_after_delivery(spark, sf001):
    ms = jobs.delivery_milestones(spark, sf001)
    assert ms.where(F.col("last_mile_first_attempt_time") > F.col("actual_delivered_time")).count() == 0
