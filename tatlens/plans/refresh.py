"""Incremental fact refresh: rebuild only the placement dates that newly loaded rows touch.

A source row loaded on or after ``since`` can change the fact rows of the
order it belongs to.  Each source is traced to the spine key it enriches
(order id, shipment reference or warehouse order id); the cohort rows
matching any traced key give the placement dates to rebuild.  All tracing
is semi-joins on keys, so only key columns of the new rows are shuffled.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatlens.config import RunConfig
from tatlens.functions import decimal_text
from tatlens.plans import orders as O
from tatlens.plans import staging as G
from tatlens.plans.fact import priority_delivery_fact


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames).where(F.col("k").isNotNull()).distinct()


def touched_keys(src, since: _dt.date, run: RunConfig) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(order ids, shipment references, warehouse order ids) affected by rows loaded since ``since``."""
    def new(name: str) -> DataFrame:
        return src[name].where(F.col("dt") >= F.lit(since))

    shipments = src["shipments"].select("shipment_id", "reference_id", "lbn")
    tasks = src["trip_tasks"].select("task_id", "shipment_id")
    ships = _union([
        new("trip_task_logs").select("task_id").join(tasks, "task_id").select(F.col("shipment_id").alias("k")),
        new("trip_tasks").select(F.col("shipment_id").alias("k")),
        new("first_mile_logs").select("lbn").join(shipments.where(F.col("lbn").isNotNull()), "lbn")
        .select(F.col("shipment_id").alias("k")),
    ])
    refs = _union([
        new("shipments").select(F.col("reference_id").alias("k")),
        ships.join(shipments, ships["k"] == shipments["shipment_id"]).select(F.col("reference_id").alias("k")),
    ])
    notes = src["notes"].select("id", "order_id")
    orders = _union([
        new("order_facts").select(F.col("order_id").alias("k")),
        new("legacy_orders").select(decimal_text("order_id").alias("k")),
        new("notes").select(decimal_text("order_id").alias("k")),
        new("note_logs").select(F.col("medicine_notes_id").alias("id")).join(notes, "id")
        .select(decimal_text("order_id").alias("k")),
        new("child_orders").select(F.col("external_id").alias("k")),
        O.wallet_credits(new("wallet_txns"), run).select(F.col("child_order_id").alias("k")),
    ])
    warehouse = _union([new("warehouse_orders").select(F.col("external_order_id").alias("k"))])
    return orders, refs, warehouse


def touched_dates(src, run: RunConfig, since: _dt.date) -> DataFrame:
    """Placement dates of cohort rows affected by rows loaded since ``since``."""
    cohort = G.priority_order_cohort(src["order_facts"], run).select(
        "order_id", "reference_id", "external_order_id", F.to_date("order_placed_at").alias("dt"))
    orders, refs, warehouse = touched_keys(src, since, run)
    hit = [cohort.join(orders, cohort["order_id"] == orders["k"], "left_semi"),
           cohort.join(refs, cohort["reference_id"] == refs["k"], "left_semi"),
           cohort.join(warehouse, cohort["external_order_id"] == warehouse["k"], "left_semi")]
    return reduce(DataFrame.unionByName, [h.select("dt") for h in hit]).distinct()


def from_cutoff(fact: DataFrame, run: RunConfig) -> DataFrame:
    """Fact rows whose placement date can be replaced as a whole, and those without one.

    An order is never loaded before it is placed, so all orders placed inside the window were loaded inside it. Of earlier
    dates the window holds only late rows; replacing them would lose the orders published before.
    """
    return fact.where(F.col("dt").isNull() | (F.col("dt") >= F.lit(run.cutoff)))


def refreshed_partitions(src, run: RunConfig, since: _dt.date | None = None) -> DataFrame:
    """Fact rows of the placement dates touched since ``since`` (default: the run date's load).

    The touched dates are read first (at most one row per calendar day), so
    that only their orders enter the fact's joins.
    """
    dates = touched_dates(src, run, since or run.run_date).where(F.col("dt").isNotNull())
    return priority_delivery_fact(src, run, [r.dt for r in dates.collect()])
