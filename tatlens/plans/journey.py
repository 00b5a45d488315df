"""Order timeline and current-state jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatlens.operators import latest_per_key

# Milestone name and the adherence-row column holding its time.
JOURNEY_MILESTONES = (
    ("placed", "order_placed_at"),
    ("picker_created", "min_task_created_time"),
    ("picker_assigned", "min_task_assigned_time"),
    ("ready", "max_rfd_time"),
    ("dispatched", "first_mile_out_time_forward"),
    ("ofd", "first_ofd_time"),
    ("first_attempt", "last_mile_first_attempt_time"),
    ("delivered", "done_time"),
)


def order_journey(rows: DataFrame) -> DataFrame:
    """Per order: its distinct (milestone, time) pairs sorted by time, then milestone name.

    ``rows`` carry the spine, warehouse and shipment times of every match.
    Pairs are de-duplicated by a shuffle on (order, milestone, time) before
    the per-order list is built, so the list holds only distinct pairs.
    """
    pairs = ", ".join(f"'{n}', `{c}`" for n, c in JOURNEY_MILESTONES)
    long = rows.select("order_id", F.expr(f"stack({len(JOURNEY_MILESTONES)}, {pairs}) AS (milestone, at)"))
    distinct = long.where(F.col("at").isNotNull()).distinct()
    per_order = distinct.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("at", "milestone"))).alias("__j"))
    journey = F.transform("__j", lambda x: F.struct(x["milestone"].alias("milestone"), x["at"].alias("at")))
    return per_order.select("order_id", journey.alias("journey"))


def order_facts_current(order_facts: DataFrame) -> DataFrame:
    """One row per order: the one from the latest load date (undated rows lose)."""
    return latest_per_key(order_facts, "order_id", ["dt", "order_status"], ["order_status", "dt"])


def merge_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a current-row table keyed by ``order_id``; newer ``dt`` wins.

    The merge is a max per key, so loads can arrive in any order or twice.
    """
    cols = ["order_id", "order_status", "dt"]
    both = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    return order_facts_current(both)
