"""Runnable jobs: each takes a Spark session and the source tables, and returns the job's
result as a lazy DataFrame.  The sources are a folder (or path prefix), or a
``SourceTables`` over a catalog database.

The run date comes from the session setting ``spark.tatlens.runDate`` when
set (see ``tatlens.config``).  Nothing here collects data to the driver;
writing the result is left to the caller or to ``tatlens.sources.sinks``.
The ``run_*``, ``publish_*``, ``write_*`` and ``upsert_*`` jobs write their
results; ``stage_table``, ``overwrite_table`` and ``compact_publish`` write a
table and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatlens.config import run_config
from tatlens.plans import fact as FT
from tatlens.plans import graph, history, models, planning, refresh
from tatlens.plans import journey as J
from tatlens.plans import logistics as L
from tatlens.plans import orders as O
from tatlens.plans import quality as Q
from tatlens.plans import reports as R
from tatlens.plans import sketches as SK
from tatlens.plans import sla as S
from tatlens.plans import staging as G
from tatlens.plans import tasklogs as TL
from tatlens.sources import SourceTables, sinks
from tatlens.sources.schemas import SOURCE_SCHEMAS
from tatlens.streaming.paths import new_run_dir


def _open(spark: SparkSession, source_dir: str | SourceTables):
    src = source_dir if isinstance(source_dir, SourceTables) else SourceTables(spark, path=source_dir)
    return src, run_config(spark)


# ---------------------------------------------------------------- staging

def delivery_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipment: first last-mile attempt and first completion, local time."""
    src, run = _open(spark, source_dir)
    return G.delivery_milestones(src["trip_tasks"], src["trip_task_logs"], run)


def legacy_item_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per legacy order: distinct checked products and those ever found available."""
    src, run = _open(spark, source_dir)
    return G.legacy_item_availability(src["notes"], src["note_logs"], run)


def priority_order_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent priority orders of the allowed clients, all columns."""
    src, run = _open(spark, source_dir)
    return G.priority_order_cohort(src["order_facts"], run)


def recent_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments loaded in the window, all columns."""
    src, run = _open(spark, source_dir)
    return G.recent_shipments(src["shipments"], run)


def current_trip_task(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current trip and task of each shipment."""
    src, run = _open(spark, source_dir)
    return G.current_trip_task(src["trip_tasks"], run)


# ---------------------------------------------------------------- order systems

def order_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart-check skip, doctor programme and cart-check turnaround of both systems."""
    src, run = _open(spark, source_dir)
    return O.order_attributes(src["legacy_orders"], src["child_orders"], run)


def priority_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priority-delivery fee per order from both systems."""
    src, run = _open(spark, source_dir)
    return O.priority_fees(src["legacy_orders"], src["child_orders"], run)


def wallet_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guarantee payouts and the child order each one names."""
    src, run = _open(spark, source_dir)
    return O.wallet_credits(src["wallet_txns"], run)


def breach_cashback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credited flag and whole-unit breach cashback per order, both systems."""
    src, run = _open(spark, source_dir)
    return O.breach_cashback(src["legacy_orders"], src["child_orders"], src["wallet_txns"], run)


def child_item_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per child order: distinct items, in-stock items and the all-green flag."""
    src, _ = _open(spark, source_dir)
    return O.child_item_availability(src["child_orders"])


def green_to_jit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priority JIT orders whose products were all available, per order system."""
    src, run = _open(spark, source_dir)
    rows = O.green_to_jit(G.priority_order_cohort(src["order_facts"], run),
                          G.legacy_item_availability(src["notes"], src["note_logs"], run),
                          O.child_item_availability(src["child_orders"]))
    return rows.select("order_id", "total_ucodes", "green_ucodes", "green_to_jit_flag")


def retailer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retail partner type of every recent order row."""
    src, run = _open(spark, source_dir)
    rows = O.retailer_type(G.recent_orders(src["order_facts"], run), src["partners"])
    return rows.select("order_id", "partner_id", "retailer_type")


def customer_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loyalty, monthly user type, chronic flag and tenant of every recent order row."""
    src, run = _open(spark, source_dir)
    rows = O.customer_segment(G.recent_orders(src["order_facts"], run), src.optional("order_customers"), run)
    return rows.select("order_id", "parent_order_id", F.col("loyalty_order").alias("loyalty_program_order_flag"),
                       "user_type_monthly", "new_old_user_flag", "chronic_flag", "tenant")


# ---------------------------------------------------------------- logistics and SLA

def first_mile_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest first-mile scan per tracking key, local time, and the pickup flag."""
    src, run = _open(spark, source_dir)
    return L.first_mile_pickup(src["first_mile_logs"], run)


def warehouse_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse picking, billing and readiness times per recent order match."""
    src, run = _open(spark, source_dir)
    return L.warehouse_milestones(G.recent_orders(src["order_facts"], run), src["warehouse_orders"], run)


def shipment_exception_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exception markers per recent order and shipment match."""
    src, run = _open(spark, source_dir)
    return L.shipment_exception_flags(G.recent_orders(src["order_facts"], run),
                                      G.recent_shipments(src["shipments"], run))


def _adherence(src, run, spine: DataFrame) -> DataFrame:
    """Spine rows times shipment matches, with milestones, deadline, done time and flags."""
    return S.adherence_rows(spine, G.recent_shipments(src["shipments"], run),
                            G.delivery_milestones(src["trip_tasks"], src["trip_task_logs"], run))


def cohort_adherence_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort rows times shipment matches with every spine and shipment column, deadline, done time and flags."""
    src, run = _open(spark, source_dir)
    return _adherence(src, run, G.priority_order_cohort(src["order_facts"], run))


def promise_adherence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort order and shipment: deadline, done time, met and breached flags."""
    return cohort_adherence_rows(spark, source_dir).select(
        "order_id", "shipment_id", "end_edd_time", "done_time", "edt_adherence_flag", "breached_flag")


def promise_deadline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deadline of each recent order's promise."""
    src, run = _open(spark, source_dir)
    return S.promise_deadlines(G.recent_orders(src["order_facts"], run))


def sla_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Met and breached flags for every recent order and shipment match."""
    src, run = _open(spark, source_dir)
    return _adherence(src, run, G.recent_orders(src["order_facts"], run)).select(
        "order_id", "shipment_id", "edt_adherence_flag", "breached_flag")


def working_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plain and working placement-to-delivery minutes of recent orders."""
    src, run = _open(spark, source_dir)
    rows = _adherence(src, run, G.recent_orders(src["order_facts"], run))
    return rows.select("order_id", "shipment_id", *S.turnaround_columns(run))


def stage_turnaround_rows(src, run) -> DataFrame:
    """Recent orders with shipments, then warehouse orders; the shipment join reads its left side twice, so it goes first."""
    rows = _adherence(src, run, G.recent_orders(src["order_facts"], run))
    return L.attach_warehouse(rows, src["warehouse_orders"], run).select("*", *S.stage_columns())


def stage_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes per fulfilment stage of recent orders, per warehouse and shipment match."""
    src, run = _open(spark, source_dir)
    return stage_turnaround_rows(src, run).select(
        "order_id", "shipment_id", "picker_wait_time", "tat_picker_task_rfd",
        "tat_picker_task_assigned_wh_billing", "tat_rfd_delivered")


# ---------------------------------------------------------------- the fact

def priority_delivery_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 72-column priority-delivery fact, partition column ``dt`` last."""
    src, run = _open(spark, source_dir)
    return FT.priority_delivery_fact(src, run)


# ---------------------------------------------------------------- SLA reports

def _cohort_rows(spark: SparkSession, source_dir: str):
    src, run = _open(spark, source_dir)
    return src, run, _adherence(src, run, G.priority_order_cohort(src["order_facts"], run))


def daily_sla_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard tile per placement date: orders, delivered, on time, breached, on-time share."""
    return R.daily_sla_summary(_cohort_rows(spark, source_dir)[2])


def city_sla_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promise adherence per normalised delivery city."""
    return R.city_sla_summary(_cohort_rows(spark, source_dir)[2])


def hourly_placement_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breach share by hour of placement."""
    return R.hourly_placement_sla(_cohort_rows(spark, source_dir)[2])


def customer_segment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort size and on-time share per monthly user type, loyalty and tenant."""
    src, run, rows = _cohort_rows(spark, source_dir)
    return R.customer_segment_mix(O.customer_segment(rows, src.optional("order_customers"), run))


def retailer_type_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promise adherence per retail partner type."""
    src, run, rows = _cohort_rows(spark, source_dir)
    return R.retailer_type_sla(O.retailer_type(rows, src["partners"]))


def rider_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries and breaches per rider."""
    return R.rider_performance(_cohort_rows(spark, source_dir)[2])


def rolling_city_adherence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day trailing on-time share per delivery city and placement date."""
    return R.rolling_city_adherence(_cohort_rows(spark, source_dir)[2])


def carrier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per logistics partner: shipments, deliveries, breaches, late cancellations, mean turnaround."""
    return R.carrier_scorecard(_cohort_rows(spark, source_dir)[2])


def carrier_breach_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier-days with a breach share far above the carrier's usual level."""
    return R.carrier_breach_anomalies(_cohort_rows(spark, source_dir)[2])


def parent_order_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer view per parent order: on time only if all its orders were."""
    return R.parent_order_sla(_cohort_rows(spark, source_dir)[2])


def open_overdue_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders past their deadline at the run date, undelivered and not cancelled."""
    _, run, rows = _cohort_rows(spark, source_dir)
    return R.open_overdue_orders(rows, run)


def cashback_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child orders whose breach and cashback disagree."""
    src, run, rows = _cohort_rows(spark, source_dir)
    cash = O.breach_cashback(src["legacy_orders"], src["child_orders"], src["wallet_txns"], run)
    return R.cashback_reconciliation(rows, cash)


def _rows_with_tat(spark: SparkSession, source_dir: str) -> DataFrame:
    _, run, rows = _cohort_rows(spark, source_dir)
    return rows.select("*", *S.turnaround_columns(run))


def promise_buffer_p95(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery city, the promise length 95% of delivered priority orders met."""
    return R.promise_buffer_p95(_rows_with_tat(spark, source_dir))


def promise_slot_recommendation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and placement hour, the promise length 90% of orders met."""
    return R.promise_slot_recommendation(_rows_with_tat(spark, source_dir))


def approx_tat_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of placement-to-delivery minutes per city."""
    return R.approx_tat_quantiles(_rows_with_tat(spark, source_dir))


def fees_and_cashback_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priority fees collected and guarantee cashback paid per placement date."""
    src, run = _open(spark, source_dir)
    cohort = G.priority_order_cohort(src["order_facts"], run)
    fees = O.priority_fees(src["legacy_orders"], src["child_orders"], run)
    cash = O.breach_cashback(src["legacy_orders"], src["child_orders"], src["wallet_txns"], run)
    return R.fees_and_cashback_daily(cohort, fees, cash)


def jit_green_share_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of JIT priority orders fully in stock, per supplier city."""
    src, run = _open(spark, source_dir)
    rows = O.green_to_jit(G.priority_order_cohort(src["order_facts"], run),
                          G.legacy_item_availability(src["notes"], src["note_logs"], run),
                          O.child_item_availability(src["child_orders"]))
    return R.jit_green_share_by_city(rows)


def stage_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, min and max of each stage duration per supplier city."""
    src, run = _open(spark, source_dir)
    return R.stage_duration_stats(stage_turnaround_rows(src, run))


def picker_wait_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Picker wait minutes in fixed buckets per supplier city."""
    src, run = _open(spark, source_dir)
    rows = L.attach_warehouse(G.recent_orders(src["order_facts"], run), src["warehouse_orders"], run)
    return R.picker_wait_histogram(rows)


def cohort_client_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort size per load date, client, category and order system."""
    src, run = _open(spark, source_dir)
    return R.cohort_client_mix(G.priority_order_cohort(src["order_facts"], run))


def orders_without_shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent priority orders without any recent shipment."""
    src, run = _open(spark, source_dir)
    return R.orders_without_shipment(G.priority_order_cohort(src["order_facts"], run),
                                     G.recent_shipments(src["shipments"], run))


def multi_shipment_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders matching two or more recent shipments."""
    src, run = _open(spark, source_dir)
    return R.multi_shipment_orders(G.recent_orders(src["order_facts"], run), G.recent_shipments(src["shipments"], run))


def wrong_pincode_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 destination pincodes by shipments flagged for a wrong pincode."""
    src, run = _open(spark, source_dir)
    spine = G.recent_orders(src["order_facts"], run).select("order_id", "reference_id", "order_placed_at",
                                                            "delivery_pincode")
    rows = L.attach_shipments(spine, L.shipment_side(G.recent_shipments(src["shipments"], run)))
    rows = rows.select("delivery_pincode", "shipment_id", L.exception_columns()["wrong_pincode_flag"])
    return R.wrong_pincode_hotspots(rows)


def express_charge_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child priority orders without an express-charge entry."""
    src, run = _open(spark, source_dir)
    return R.express_charge_missing(G.priority_order_cohort(src["order_facts"], run), src["child_orders"])


def spine_legacy_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy priority orders on the spine that the legacy order system does not know."""
    src, run = _open(spark, source_dir)
    return R.spine_legacy_coverage(G.priority_order_cohort(src["order_facts"], run), src["legacy_orders"])


def item_availability_all_systems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy product counts and child item counts in one table."""
    src, run = _open(spark, source_dir)
    return R.item_availability_all_systems(G.legacy_item_availability(src["notes"], src["note_logs"], run),
                                           O.child_item_availability(src["child_orders"]))


def ucode_availability_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product code: how often availability checks found it available."""
    src, run = _open(spark, source_dir)
    return R.ucode_availability_rate(G.matched_availability_checks(src["notes"], src["note_logs"], run))


def duplicate_guarantee_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child orders paid the priority guarantee more than once."""
    src, run = _open(spark, source_dir)
    return R.duplicate_guarantee_credits(O.guarantee_payouts(src["wallet_txns"], run))


def cancellation_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled shipments per carrier: before dispatch, before OFD, after OFD."""
    src, run = _open(spark, source_dir)
    return R.cancellation_timing(G.recent_shipments(src["shipments"], run))


def ofd_reattempt_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier: shipments sent out for delivery more than once."""
    src, run = _open(spark, source_dir)
    return R.ofd_reattempt_report(G.recent_shipments(src["shipments"], run))


def first_attempt_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of completed shipments per carrier delivered on the first attempt."""
    src, run = _open(spark, source_dir)
    ms = G.delivery_milestones(src["trip_tasks"], src["trip_task_logs"], run)
    return R.first_attempt_success(ms, src["shipments"])


def client_code_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client codes the cohort drops only because of case or blanks."""
    src, run = _open(spark, source_dir)
    return R.client_code_anomalies(src["order_facts"], run)


# ---------------------------------------------------------------- task logs and quality

def task_log_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean task logs: one row per log id, times parsed, status as written."""
    src, run = _open(spark, source_dir)
    return TL.task_log_dedup(src["trip_task_logs"], run)


def delivery_attempt_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipment: attempts and failed attempts before the first completion."""
    src, run = _open(spark, source_dir)
    ms = G.delivery_milestones(src["trip_tasks"], src["trip_task_logs"], run)
    return TL.delivery_attempt_counts(src["trip_tasks"], src["trip_task_logs"], ms, run)


def shipment_status_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipment: its last-mile status sequence with consecutive repeats collapsed."""
    src, run = _open(spark, source_dir)
    return TL.shipment_status_sequence(src["trip_tasks"], TL.task_log_dedup(src["trip_task_logs"], run))


def stuck_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tasks with more than 200 status logs, with their span and status count."""
    src, _ = _open(spark, source_dir)
    return TL.stuck_tasks(src["trip_task_logs"])


def heavy_hitter_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tasks producing an outsized share of status logs, with their counts."""
    src, _ = _open(spark, source_dir)
    return TL.heavy_hitter_tasks(src["trip_task_logs"])


def late_log_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load date: task logs that landed after the date of their own time."""
    src, _ = _open(spark, source_dir)
    return TL.late_log_arrivals(src["trip_task_logs"])


def lookback_boundary_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: rows before, inside and after the window, and undated rows."""
    src, run = _open(spark, source_dir)
    return Q.lookback_boundary_check(src, run)


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and load date: rows, distinct rows and NULL first keys."""
    src, _ = _open(spark, source_dir)
    return Q.source_row_counts(src)


def unparsable_time_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose text time is present but unreadable."""
    src, _ = _open(spark, source_dir)
    return Q.unparsable_time_quarantine(src)


def order_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort order: its milestone timeline in time order."""
    src, run = _open(spark, source_dir)
    spine = L.attach_warehouse(G.priority_order_cohort(src["order_facts"], run), src["warehouse_orders"], run)
    return J.order_journey(_adherence(src, run, spine))


def order_facts_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per order, from its latest load."""
    src, _ = _open(spark, source_dir)
    return J.order_facts_current(src["order_facts"])


# ---------------------------------------------------------------- approximate and sampled views

def approx_daily_active_riders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct riders and delivery pincodes per placement date."""
    src, run = _open(spark, source_dir)
    return SK.approx_daily_active_riders(G.priority_order_cohort(src["order_facts"], run))


def approx_distinct_ucodes_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct products ordered per supplier city in the window."""
    src, run = _open(spark, source_dir)
    return SK.approx_distinct_ucodes_by_city(G.recent_orders(src["order_facts"], run),
                                             R.recent(src["notes"], run))


def sampled_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reproducible 1% sample of recent priority orders with their delivery city."""
    src, run = _open(spark, source_dir)
    return SK.sampled_order_audit(G.priority_order_cohort(src["order_facts"], run))


# ---------------------------------------------------------------- publishing

def run_staging(spark: SparkSession, source_dir: str, staging_dir: str, fmt: str = "parquet") -> None:
    """Rebuild the four staging tables below ``staging_dir``, replacing the previous run."""
    for name, job in (("delivery_milestones", delivery_milestones),
                      ("legacy_item_availability", legacy_item_availability),
                      ("priority_order_cohort", priority_order_cohort),
                      ("recent_shipments", recent_shipments)):
        sinks.stage_table(job(spark, source_dir), f"{staging_dir.rstrip('/')}/{name}", fmt)


def publish_fact(spark: SparkSession, source_dir: str, target: str, fmt: str = "parquet",
                 dynamic: bool = False) -> None:
    """Build the fact and publish it by placement date in large files.

    ``dynamic`` replaces only placement dates inside the window, with the same
    rows as a full publish; the default replaces the target.
    """
    src, run = _open(spark, source_dir)
    fact = FT.priority_delivery_fact(src, run)
    sinks.compact_write(refresh.from_cutoff(fact, run) if dynamic else fact, target, "dt", fmt=fmt, dynamic=dynamic)


def cohort_placements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort rows' order id and placement time, partitioned by placement date."""
    src, run = _open(spark, source_dir)
    return G.priority_order_cohort(src["order_facts"], run).select(
        "order_id", "order_placed_at", F.to_date("order_placed_at").alias("dt"))


def publish_cohort_partitions(spark: SparkSession, source_dir: str, target: str, fmt: str = "parquet") -> None:
    """Publish cohort placements into ``target``, replacing only the placement dates present."""
    sinks.overwrite_partitions(cohort_placements(spark, source_dir), target, ("dt",), fmt)


def read_published(spark: SparkSession, target: str, schema, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(target)


def compact_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write recent shipments as large files per load date into a fresh folder and read them back."""
    src, run = _open(spark, source_dir)
    target = new_run_dir(spark, "compact_publish")
    sinks.compact_write(G.recent_shipments(src["shipments"], run), target, "dt")
    back = read_published(spark, target, SOURCE_SCHEMAS["shipments"])
    return back.select("shipment_id", "reference_id", "lbn", "delivered_time", "dt")


# ---------------------------------------------------------------- order families

def order_family_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders grouped into families through shared parents and rollup keys."""
    src, _ = _open(spark, source_dir)
    return graph.order_family_groups(src["order_facts"], src["child_orders"])


# ---------------------------------------------------------------- models and attribution

# Orders placed this long before the run date or later are scored; earlier ones train the models.
SCORED = dt.timedelta(days=15)


def breach_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breach probability of later priority orders from a model trained on earlier ones."""
    _, run, rows = _cohort_rows(spark, source_dir)
    return models.breach_risk_model(rows, run.run_date - SCORED)


def delivery_minutes_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted placement-to-delivery minutes of later delivered priority orders."""
    src, run, rows = _cohort_rows(spark, source_dir)
    return models.delivery_minutes_model(rows, L.recent_warehouse_orders(src["warehouse_orders"], run),
                                         run.run_date - SCORED)


def delivery_zone_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery pincodes clustered into zones by delivery-time profile."""
    return models.delivery_zone_clusters(_rows_with_tat(spark, source_dir))


def breach_driver_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """For breached priority orders, the stage that overran its usual length the most."""
    src, run = _open(spark, source_dir)
    spine = L.attach_warehouse(G.priority_order_cohort(src["order_facts"], run), src["warehouse_orders"], run)
    return R.breach_driver_attribution(_adherence(src, run, spine).select("*", *S.stage_columns()))


# ---------------------------------------------------------------- incremental refresh

def fact_late_row_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of the placement dates touched by rows loaded on or after the run date."""
    src, run = _open(spark, source_dir)
    return refresh.refreshed_partitions(src, run)


def refresh_fact_partitions(spark: SparkSession, source_dir: str, target: str, since=None,
                            fmt: str = "parquet") -> None:
    """Rebuild and replace only the fact partitions touched by rows loaded since ``since``."""
    src, run = _open(spark, source_dir)
    fact = refresh.from_cutoff(refresh.refreshed_partitions(src, run, since), run)
    sinks.compact_write(fact, target, "dt", fmt=fmt, dynamic=True)


# ---------------------------------------------------------------- further reports

def fee_coverage_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of priority orders per placement date and order system with a priority fee recorded."""
    src, run = _open(spark, source_dir)
    return R.fee_coverage_daily(G.priority_order_cohort(src["order_facts"], run),
                                O.priority_fees(src["legacy_orders"], src["child_orders"], run))


def pickup_to_delivery_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier: minutes from the latest first-mile pickup scan to delivery."""
    src, run = _open(spark, source_dir)
    ships = L.shipment_side(G.recent_shipments(src["shipments"], run),
                            G.delivery_milestones(src["trip_tasks"], src["trip_task_logs"], run))
    fm = L.first_mile_pickup(src["first_mile_logs"], run).select(F.col("lbn").alias("__lbn"), "fm_created_on")
    rows = ships.join(fm, ships["lbn"] == fm["__lbn"], "left").withColumn("done_time", S.done_time())
    return R.pickup_to_delivery_by_carrier(rows)


# ---------------------------------------------------------------- dashboard batch

DASHBOARD_REPORTS = {
    "daily_sla_summary": R.daily_sla_summary,
    "city_sla_summary": R.city_sla_summary,
    "hourly_placement_sla": R.hourly_placement_sla,
    "rider_performance": R.rider_performance,
    "rolling_city_adherence": R.rolling_city_adherence,
    "carrier_scorecard": R.carrier_scorecard,
    "carrier_breach_anomalies": R.carrier_breach_anomalies,
    "parent_order_sla": R.parent_order_sla,
    "promise_buffer_p95": R.promise_buffer_p95,
    "promise_slot_recommendation": R.promise_slot_recommendation,
    "delivery_funnel_daily": R.delivery_funnel_daily,
}


def run_dashboard(spark: SparkSession, source_dir: str, target_dir: str, fmt: str = "parquet") -> list[str]:
    """Write the cohort adherence rows once, then every dashboard report from that table.

    The adherence rows (cohort times shipments, with milestones from the
    largest source, the task logs) are the common input of all reports;
    writing them once replaces one recomputation per report with one scan of
    a table that is also the restart point if the job is interrupted.
    """
    _, run, rows = _cohort_rows(spark, source_dir)
    base = f"{target_dir.rstrip('/')}/adherence_rows"
    sinks.stage_table(rows.select("*", *S.turnaround_columns(run)), base, fmt)
    staged = spark.read.format(fmt).load(base)
    written = []
    for name, report in DASHBOARD_REPORTS.items():
        sinks.stage_table(report(staged), f"{target_dir.rstrip('/')}/{name}", fmt)
        written.append(name)
    return written


# ---------------------------------------------------------------- building blocks as queries

def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order-spine row, read with the declared schema."""
    src, _ = _open(spark, source_dir)
    return src["order_facts"]


def partition_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Availability checks loaded inside the window (inclusive cutoff, open end)."""
    src, run = _open(spark, source_dir)
    return R.recent(src["note_logs"], run)


def event_time_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Task logs loaded and timed inside the window, with their parsed UTC time."""
    src, run = _open(spark, source_dir)
    return G.recent_task_logs(src["trip_task_logs"], run).select("id", "task_id", "status", "event_time_utc")


def stage_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery milestones written twice as a staging table (the rerun replaces the first) and read back."""
    target = new_run_dir(spark, "staging") + "/delivery_milestones"
    for _ in range(2):
        sinks.stage_table(delivery_milestones(spark, source_dir), target)
    return spark.read.schema(delivery_milestones(spark, source_dir).schema).parquet(target)


def overwrite_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort placements published twice with a full replace, partitioned by placement date, read back."""
    rows = cohort_placements(spark, source_dir)
    target = new_run_dir(spark, "overwrite")
    for _ in range(2):
        sinks.overwrite_table(rows, target, ("dt",))
    return spark.read.schema(rows.schema).parquet(target)


def project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-level columns of the fact for every recent order row: renamed, derived, placement date."""
    src, run = _open(spark, source_dir)
    o = G.recent_orders(src["order_facts"], run)
    return o.select(
        "order_id", F.col("external_order_id").alias("wh_order_id"), "mercury_client", "order_status",
        F.coalesce("thea_city_name", "supplier_city_name").alias("supplier_city_name"),
        F.col("flash_asset_name").alias("asset_name"), F.col("delivery_pincode").alias("destination_pincode"),
        F.col("speinter_name").alias("sprinter_name"), F.hour("order_placed_at").alias("order_placed_hour"),
        F.when(F.col("is_jit") == 1, 1).otherwise(0).alias("jit_flag"), F.to_date("order_placed_at").alias("dt"))


def exclude_keep_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent warehouse orders outside the B2B categories; orders without a category are kept."""
    src, run = _open(spark, source_dir)
    return L.recent_warehouse_orders(src["warehouse_orders"], run)


def inner_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent order lines matched to their recent availability checks."""
    src, run = _open(spark, source_dir)
    return G.matched_availability_checks(src["notes"], src["note_logs"], run).select(
        "order_id", "note_id", "ucode", "log_id", "availability")


# ---------------------------------------------------------------- maintained tables

CURRENT_ORDER_COLUMNS = ["order_id", "order_status", "dt"]


def write_clean_task_logs(spark: SparkSession, source_dir: str, target: str, fmt: str = "parquet") -> None:
    """Write the de-duplicated task logs partitioned by load date; a rerun replaces the same dates."""
    sinks.overwrite_partitions(task_log_dedup(spark, source_dir), target, ("dt",), fmt)


def write_quarantine(spark: SparkSession, source_dir: str, target: str, fmt: str = "parquet") -> None:
    """Write the rows with unreadable text times to their own table."""
    sinks.stage_table(unparsable_time_quarantine(spark, source_dir), target, fmt)


def clean_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source without its quarantined rows: text times parse or are missing."""
    src, _ = _open(spark, source_dir)
    column = {t: c for t, _, c in Q.TEXT_TIME_COLUMNS}[name]
    return Q.clean_text_time_rows(src[name], column)


def upsert_current_orders(spark: SparkSession, updates: DataFrame, table_dir: str) -> int:
    """Merge order loads into the current-row table keyed by order id; newer ``dt`` wins.

    The merge is a max per key, so it is idempotent and order-free; the
    result becomes the table's next snapshot.
    """
    schema = SOURCE_SCHEMAS["order_facts"]
    current = sinks.read_snapshot(spark, table_dir, T.StructType([schema[c] for c in CURRENT_ORDER_COLUMNS]))
    return sinks.write_snapshot(J.merge_current(current, updates), table_dir)


def breach_lateness_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breached priority deliveries per carrier by how many minutes late they were."""
    return R.breach_lateness_histogram(_cohort_rows(spark, source_dir)[2])


def delivery_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per placement date: priority orders with a shipment, dispatched, out for delivery, delivered, on time."""
    return R.delivery_funnel_daily(_cohort_rows(spark, source_dir)[2])


def fact_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per placement date: fact rows against cohort rows, and orders multiplied by enrichment matches."""
    src, run = _open(spark, source_dir)
    return R.fact_row_reconciliation(G.priority_order_cohort(src["order_facts"], run),
                                     FT.priority_delivery_fact(src, run))


# ---------------------------------------------------------------- tables written and read back

def _written(spark: SparkSession, source_dir: str, job) -> DataFrame:
    """A job's result staged in a fresh folder and read back."""
    rows, target = job(spark, source_dir), f"{new_run_dir(spark, 'staging')}/{job.__name__}"
    sinks.stage_table(rows, target)
    return spark.read.schema(rows.schema).parquet(target)


def staged_delivery_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging table of delivery milestones."""
    return _written(spark, source_dir, delivery_milestones)


def staged_item_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging table of legacy item availability."""
    return _written(spark, source_dir, legacy_item_availability)


def staged_order_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging table of the priority order cohort."""
    return _written(spark, source_dir, priority_order_cohort)


def staged_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging table of recent shipments."""
    return _written(spark, source_dir, recent_shipments)


def quarantined_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine table of unreadable text times."""
    return _written(spark, source_dir, unparsable_time_quarantine)


def clean_task_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of de-duplicated task logs, partitioned by load date."""
    target = new_run_dir(spark, "clean_task_logs")
    write_clean_task_logs(spark, source_dir, target)
    schema = task_log_dedup(spark, source_dir).schema
    return read_published(spark, target, schema).select(*schema.names)


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of current order rows after merging every load into it."""
    src, _ = _open(spark, source_dir)
    target = new_run_dir(spark, "current_orders")
    upsert_current_orders(spark, src["order_facts"], target)
    return sinks.read_snapshot(spark, target, order_facts_current(spark, source_dir).schema)


# ---------------------------------------------------------------- planning and history

def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status periods of every order: loads before the window are merged into the stored table first, then the window's."""
    src, run = _open(spark, source_dir)
    facts, table = src["order_facts"].select("order_id", "order_status", "dt"), new_run_dir(spark, "order_status_history")
    recent = F.col("dt") >= F.lit(run.cutoff)
    history.merge_loads(spark, facts.where(~recent), table)
    return history.merge_loads(spark, facts.where(recent), table)


def stage_sla_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time share per carrier, supplier city and the stage that overran most."""
    src, run, rows = _cohort_rows(spark, source_dir)
    seconds = planning.stage_seconds(L.attach_warehouse(rows, src["warehouse_orders"], run))
    target = new_run_dir(spark, "stage_sla_breakdown")
    sinks.stage_table(seconds, target)
    return planning.stage_sla_breakdown(spark.read.schema(seconds.schema).parquet(target))


def jit_stock_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose stocking would have spared most priority orders their just-in-time procurement."""
    src, run = _open(spark, source_dir)
    return planning.jit_stock_gaps(planning.missing_products(
        G.priority_order_cohort(src["order_facts"], run), src["notes"], src["note_logs"], src["child_orders"], run))


def priority_order_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected priority orders per delivery city for each day of a week."""
    src, run = _open(spark, source_dir)
    return planning.priority_order_forecast(G.priority_order_cohort(src["order_facts"], run), run)
