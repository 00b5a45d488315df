"""Joins of numeric legacy ids to text order ids, and the stocked just-in-time flag, worked out by hand."""

from __future__ import annotations

from tatlens.config import RunConfig
from tatlens.plans import staging
from tatlens.plans.orders import child_item_availability, green_to_jit
from tatlens.plans.reports import jit_green_share_by_city
from tests.frames import d, frame

RUN = RunConfig(run_date=d("2024-03-01"))
DAY = d("2024-02-01")


def checks(spark):
    """Order 7: A found, B not. Order 8: A found in the second check of two. Line 4 has no check, and check 5 no line."""
    notes = frame(spark, "notes", [{"id": i, "order_id": o, "ucode": u, "dt": DAY} for i, o, u in [(1, 7, "A"), (2, 7, "B"), (3, 8, "A"), (4, 8, "C")]])
    found = [(1, 1), (2, 0), (3, 0), (3, 1), (99, 1)]
    return notes, frame(spark, "note_logs", [{"id": i, "medicine_notes_id": n, "availability": a, "dt": DAY} for i, (n, a) in enumerate(found)])


def test_lines_meet_their_checks(spark):
    rows = staging.matched_availability_checks(*checks(spark), RUN).collect()
    assert sorted((r.order_id, r.ucode, r.availability) for r in rows) == [(7, "A", 1), (7, "B", 0), (8, "A", 0), (8, "A", 1)]


def test_stocked_orders_of_both_systems(spark):
    """'007' is not legacy order 7; an order without checks, or not procured just in time, is never flagged."""
    orders = [("7", "LEGACY", 1), ("8", "LEGACY", 1), ("8", None, 0), ("007", "LEGACY", 1), ("C1", "PRODUCT_OMS", 1), ("C2", "PRODUCT_OMS", 1)]
    spine = frame(spark, "order_facts", [{"order_id": o, "order_source": s, "is_jit": j, "supplier_city_name": " Pune"} for o, s, j in orders])
    child = frame(spark, "child_orders", [{"external_id": "C1", "items": [(1, "IN_STOCK")]}, {"external_id": "C2", "items": [(1, "IN_STOCK"), (2, "JIT")]}])
    rows = green_to_jit(spine, staging.legacy_item_availability(*checks(spark), RUN), child_item_availability(child))
    got = sorted((r.order_id, r.is_jit, r.total_ucodes, r.green_ucodes, r.green_to_jit_flag) for r in rows.collect())
    assert got == sorted([("7", 1, 2, 1, 0), ("8", 1, 1, 1, 1), ("8", 0, 1, 1, 0), ("007", 1, None, None, 0), ("C1", 1, None, None, 1), ("C2", 1, None, None, 0)])
    share = jit_green_share_by_city(rows).collect()[0].asDict()
    assert share["city"] == "pune" and 2 in share.values() and 5 in share.values() and 0.4 in share.values()
