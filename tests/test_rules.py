"""Business rules pinned on tiny hand-built inputs (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tatlens.config import RunConfig
from tatlens.functions import minutes_between, parse_text_time, promise_deadline
from tatlens.plans import logistics as L
from tatlens.plans import orders as O
from tatlens.plans import sla as S
from tatlens.plans import staging as G
from tests.frames import d, frame, ts

RUN = RunConfig(run_date=dt.date(2024, 3, 1))


def test_text_times_parse_only_the_declared_layout(spark):
    rows = [("2024-01-05 10:00:00",), ("2024-01-05 10:00:00.123",), ("N/A",), ("",), ("0000-00-00 00:00:00",),
            ("2024-02-30 10:00:00",), ("2024-01-05",), (None,), ("2024-01-05T10:00:00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_text_time("s")).collect()]
    assert got == [ts("2024-01-05 10:00:00"), ts("2024-01-05 10:00:00.123"), None, None, None, None, None, None, None]


def test_promise_deadline_moves_hour_zero_to_end_of_day(spark):
    rows = [(ts("2024-02-10 00:00:00"),), (ts("2024-02-10 00:45:00"),), (ts("2024-02-10 14:00:00.5"),), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "p timestamp_ntz").select(promise_deadline("p")).collect()]
    assert got == [ts("2024-02-10 23:59:59"), ts("2024-02-10 23:59:59"), ts("2024-02-10 14:00:00.5"), None]


def test_flags_tie_is_on_time_and_missing_gives_zero(spark):
    dl = ts("2024-02-10 14:00:00")
    rows = [(dl, ts("2024-02-10 14:00:00")), (dl, ts("2024-02-10 14:00:01")), (dl, None), (None, dl),
            (ts("2024-02-10 23:59:59"), ts("2024-02-10 23:59:59.5"))]
    df = spark.createDataFrame(rows, "e timestamp_ntz, done timestamp_ntz")
    got = [tuple(r) for r in df.select(*S.sla_flag_columns(F.col("e"), F.col("done"))).collect()]
    assert got == [(1, 0), (0, 1), (0, 0), (0, 0), (0, 1)]


def test_minutes_count_whole_seconds(spark):
    df = spark.createDataFrame([(ts("2024-01-01 10:00:00.9"), ts("2024-01-01 10:00:01.1"))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minutes_between(F.col("a"), F.col("b"))).first()[0] == 1 / 60


def test_working_minutes_remove_one_overnight_break(spark):
    placed = ts("2024-02-01 20:00:00")
    cases = [(placed, ts("2024-02-02 06:00:00"), 600.0), (placed, ts("2024-02-02 06:01:00"), 1.0),
             (placed, ts("2024-02-02 09:00:00"), 180.0), (placed, ts("2024-02-04 20:00:00"), 3720.0),
             (ts("2024-02-01 08:00:00"), ts("2024-02-01 20:00:00"), 720.0),
             (ts("2024-02-01 08:00:00"), ts("2024-02-01 08:00:00"), None),
             (ts("2024-02-01 08:00:00"), ts("2024-02-01 07:00:00"), None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "p timestamp_ntz, done timestamp_ntz")
    m = minutes_between(F.col("p"), F.col("done"))
    got = [r[0] for r in df.select(S.working_minutes(F.col("p"), F.col("done"), m, 600)).collect()]
    assert got == [c for _, _, c in cases]


def test_delivery_milestones_rules(spark):
    tasks = frame(spark, "trip_tasks", [
        {"task_id": 1, "shipment_id": 10, "trip_id": 5, "created_on": "2024-02-01 00:00:00", "dt": d("2024-02-01")},
        {"task_id": 2, "shipment_id": 20, "trip_id": 5, "created_on": "2024-02-01 00:00:00", "dt": d("2024-02-01")},
        {"task_id": 3, "shipment_id": 30, "trip_id": 5, "created_on": "2024-01-01 00:00:00", "dt": d("2024-01-01")},
        {"task_id": 4, "shipment_id": 40, "trip_id": 5, "created_on": "N/A", "dt": d("2024-02-01")},
    ])
    log = lambda i, t, s, c, day="2024-02-01": {"id": i, "task_id": t, "status": s, "created_on": c, "dt": d(day)}
    logs = frame(spark, "trip_task_logs", [
        log(1, 1, "ASSIGNED", "2024-02-01 01:00:00"), log(2, 1, "POSTPONED", "2024-02-01 04:00:00"),
        log(3, 1, "COMPLETED", "2024-02-01 20:00:00"), log(3, 1, "COMPLETED", "2024-02-01 20:00:00"),
        log(4, 1, "completed", "2024-02-01 02:00:00"), log(5, 1, "COMPLETED ", "2024-02-01 02:30:00"),
        log(6, 3, "COMPLETED", "2023-12-31 20:00:00", "2024-01-01"),
    ])
    got = {r[0]: (r[1], r[2]) for r in G.delivery_milestones(tasks, logs, RUN).collect()}
    assert got == {10: (ts("2024-02-01 09:30:00"), ts("2024-02-02 01:30:00")), 20: (None, None), 30: (None, None)}


def test_legacy_availability_any_check_counts(spark):
    notes = frame(spark, "notes", [
        {"id": 1, "order_id": 7, "ucode": "A", "quantity": 1, "dt": d("2024-02-01")},
        {"id": 2, "order_id": 7, "ucode": "B", "quantity": 1, "dt": d("2024-02-01")},
        {"id": 3, "order_id": 7, "ucode": "C", "quantity": 1, "dt": d("2024-02-01")},
        {"id": 4, "order_id": 8, "ucode": None, "quantity": 1, "dt": d("2024-02-01")},
    ])
    logs = frame(spark, "note_logs", [
        {"id": 1, "medicine_notes_id": 1, "availability": 1, "dt": d("2024-02-01")},
        {"id": 2, "medicine_notes_id": 1, "availability": 0, "dt": d("2024-02-02")},
        {"id": 3, "medicine_notes_id": 2, "availability": 0, "dt": d("2024-02-01")},
        {"id": 4, "medicine_notes_id": 4, "availability": 1, "dt": d("2024-02-01")},
    ])
    got = {r[0]: (r[1], r[2]) for r in G.legacy_item_availability(notes, logs, RUN).collect()}
    assert got == {7: (2, 1), 8: (0, 0)}


def _child(spark, rows):
    return frame(spark, "child_orders", [{"link_id": r.get("id"), "gratification_details": [], "dt": d("2024-02-01"), **r}
                                         for r in rows])


def test_child_items_all_green(spark):
    co = _child(spark, [
        {"id": 1, "external_id": "C1", "items": None},
        {"id": 2, "external_id": "C2", "items": []},
        {"id": 3, "external_id": "C3", "items": [(None, "OUT_OF_STOCK")]},
        {"id": 4, "external_id": "C4", "items": [(5, "JIT"), (5, "IN_STOCK")]},
        {"id": 5, "external_id": "C5", "items": [(5, "IN_STOCK"), (6, "JIT")]},
    ])
    got = {r[0]: (r[1], r[2], r[3]) for r in O.child_item_availability(co).collect()}
    assert got == {"C1": (None, None, 0), "C2": (None, None, 0), "C3": (0, 0, 1), "C4": (1, 1, 1), "C5": (2, 1, 0)}


def test_wallet_credit_names_the_last_token(spark):
    txt = "Priority Delivery Guarantee against order "
    txn = lambda i, info, reason=3, credit=1: {"id": i, "vendor_order_id": "P1", "reason": reason, "is_credit": credit,
                                               "reason_info": info, "amount": 1.0, "dt": d("2024-02-01")}
    w = frame(spark, "wallet_txns", [txn(1, txt + "C7"), txn(2, txt + "C7."), txn(3, txt + "C7 "),
                                     txn(4, txt.lower() + "C7"), txn(5, txt + "C7", reason=2),
                                     txn(6, txt + "C7", credit=0), txn(7, "note: " + txt + "C8")])
    got = sorted((r[0], r[2]) for r in O.wallet_credits(w, RUN).collect())
    assert got == [(1, "C7"), (2, "C7."), (3, ""), (7, "C8")]


def test_cashback_truncates_and_keeps_missing_amounts(spark):
    legacy = frame(spark, "legacy_orders", [
        {"order_id": 1, "is_credited": 1, "priority_delivery_cashback": "49.90", "dt": d("2024-02-01")},
        {"order_id": 2, "is_credited": 1, "priority_delivery_cashback": None, "dt": d("2024-02-01")},
        {"order_id": 3, "is_credited": 0, "priority_delivery_cashback": "100", "dt": d("2024-02-01")},
        {"order_id": 4, "is_credited": None, "priority_delivery_cashback": "100", "dt": d("2024-02-01")},
        {"order_id": 5, "is_credited": 1, "priority_delivery_cashback": "NA", "dt": d("2024-02-01")},
        {"order_id": 6, "is_credited": 1, "priority_delivery_cashback": " 49", "dt": d("2024-02-01")},
    ])
    child = _child(spark, [
        {"id": 7, "external_id": "C7", "gratification_details": [("PRIORITY_DELIVERY_BREACH", 100.0), ("LATE_REFUND", 5.0)]},
        {"id": 8, "external_id": "C8", "gratification_details": [("PRIORITY_DELIVERY_BREACH", 49.9)]},
    ])
    txt = "Priority Delivery Guarantee against order C7"
    w = frame(spark, "wallet_txns", [{"id": i, "vendor_order_id": "P", "reason": 3, "is_credit": 1, "reason_info": txt,
                                      "amount": 1.0, "dt": d("2024-02-01")} for i in (1, 2)])
    got = sorted(tuple(r) for r in O.breach_cashback(legacy, child, w, RUN).collect())
    assert got == sorted([("1", 1, 49), ("2", 1, None), ("3", 0, 0), ("5", 1, None), ("6", 1, 49),
                          ("C7", 1, 100), ("C7", 1, 100), ("C8", 0, 0)])


def test_cohort_filter_rules(spark):
    base = {"order_placed_at": ts("2024-02-01 10:00:00"), "order_placed_date": d("2024-02-01"),
            "flash_priority_delivery_flag": 1, "mercury_client": "PE"}
    rows = [dict(base, order_id="1", dt=d("2023-12-31")), dict(base, order_id="2", dt=d("2024-01-01")),
            dict(base, order_id="3", dt=d("2024-03-05")), dict(base, order_id="4", dt=None),
            dict(base, order_id="5", dt=d("2024-02-01"), order_category="B2B_CD"),
            dict(base, order_id="6", dt=d("2024-02-01"), order_category="B2C"),
            dict(base, order_id="7", dt=d("2024-02-01"), mercury_client="pe"),
            dict(base, order_id="8", dt=d("2024-02-01"), flash_priority_delivery_flag=None),
            dict(base, order_id="2", dt=d("2024-01-01"))]
    got = sorted(r[0] for r in G.priority_order_cohort(frame(spark, "order_facts", rows), RUN).collect())
    assert got == ["2", "2", "3", "6"]


def test_first_mile_latest_raw_text_wins(spark):
    log = lambda i, lbn, c, agg=1: {"id": i, "lbn": lbn, "fm_aggregator_id": agg, "scan_status": "X", "created_on": c,
                                    "dt": d("2024-02-01")}
    df = frame(spark, "first_mile_logs", [log(1, "L1", None), log(2, "L1", "2024-02-01 10:00:00"),
                                          log(3, "L2", None), log(4, "L3", "2024-02-01 10:00:00"),
                                          log(5, "L3", "N/A", 9), log(6, None, "2024-02-01 01:00:00")])
    got = {r[0]: (r[1], r[2], r[3]) for r in L.first_mile_pickup(df, RUN).collect()}
    assert got == {"L1": (1, ts("2024-02-01 15:30:00"), 1), "L2": (1, None, 0), "L3": (9, None, 0),
                   None: (1, ts("2024-02-01 06:30:00"), 1)}


def test_retailer_type_labels(spark):
    partners = frame(spark, "partners", [
        {"partner_id": 1, "is_retailer_franchise_fofo": 1, "is_retailer_inclinincpharmacy": 1},
        {"partner_id": 2, "is_retailer_franchise_coco": 0, "is_retailer_inclinincpharmacy": 1},
        {"partner_id": 3}])
    orders = frame(spark, "order_facts", [{"order_id": str(i), "partner_id": p} for i, p in enumerate([1, 2, 3, 4, None])])
    got = [r["retailer_type"] for r in O.retailer_type(orders, partners).orderBy("order_id").collect()]
    assert got == ["Franchise Retailer", "InClinic Pharmacy", "Others", "Others", "Others"]


def test_customer_segment_labels_and_missing_source(spark):
    orders = frame(spark, "order_facts", [{"order_id": str(i), "parent_order_id": f"P{i}"} for i in range(4)])
    customers = spark.createDataFrame(
        [("P0", 1, "New User", 0, "T1", d("2024-02-01")), ("P1", 0, "Placed_but_not_fulfilled", 1, "T1", d("2024-02-01")),
         ("P2", 0, "Repeat", 0, "T2", d("2024-02-01")), ("P3", 1, "New User", 0, "T1", d("2023-12-01"))],
        "order_id string, loyalty_order int, user_type_monthly string, chronic_flag int, tenant string, dt date")
    got = {r.order_id: r.new_old_user_flag for r in O.customer_segment(orders, customers, RUN).collect()}
    assert got == {"0": "New User", "1": "New User", "2": "Old User", "3": "Old User"}
    none = O.customer_segment(orders, None, RUN)
    assert {r.new_old_user_flag for r in none.collect()} == {"Old User"}
    assert {r.user_type_monthly for r in none.collect()} == {None}
