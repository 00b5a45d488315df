"""Dashboard and operations reports on top of the adherence rows.

The adherence rows are the cohort times its shipment matches, with the
deadline, ``done_time`` and both flags (``sla.adherence_rows``).  Reports
aggregate them with map-side partial aggregation; distinct counts group by
(key, item) first so a hot key is spread by its items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tatlens.config import RunConfig
from tatlens.functions import minutes_between, normalised_text, wall_clock
from tatlens.functions.predicates import trimmed_upper
from tatlens.operators import nearest_rank_percentile, partition_lookback


def _delivered() -> Column:
    return F.col("done_time").isNotNull()


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def exact_mean_minutes(seconds_sum: str, n: str) -> Column:
    """Mean minutes from an integer sum of whole seconds: one rounding, whatever the row order."""
    return F.when(F.col(n) > 0, F.col(seconds_sum) / F.col(n) / F.lit(60.0))


def _share(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def delivery_city() -> Column:
    """Delivery city trimmed and lower-cased so spelling variants fall together."""
    return normalised_text("delivery_city_name")


def supplier_city() -> Column:
    """Supplier city (the fulfilment city if set), trimmed and lower-cased."""
    return normalised_text(F.coalesce(F.col("thea_city_name"), F.col("supplier_city_name")))


def daily_sla_summary(rows: DataFrame) -> DataFrame:
    """Per placement date: rows, orders, delivered, on time, breached and on-time share."""
    out = rows.groupBy(F.to_date("order_placed_at").alias("placed_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        _count_if(_delivered()).alias("delivered"),
        F.sum("edt_adherence_flag").cast("long").alias("on_time"),
        F.sum("breached_flag").cast("long").alias("breached"),
    )
    return out.withColumn("on_time_share", _share("on_time", "delivered"))


def city_sla_summary(rows: DataFrame) -> DataFrame:
    """Promise adherence per normalised delivery city."""
    out = rows.groupBy(delivery_city().alias("city")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(_delivered()).alias("delivered"),
        F.sum("edt_adherence_flag").cast("long").alias("on_time"),
        F.sum("breached_flag").cast("long").alias("breached"),
    )
    return out.withColumn("breach_share", _share("breached", "delivered"))


def hourly_placement_sla(rows: DataFrame) -> DataFrame:
    """Breach share by hour of placement."""
    out = rows.groupBy(F.hour("order_placed_at").alias("order_placed_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(_delivered()).alias("delivered"),
        F.sum("breached_flag").cast("long").alias("breached"),
    )
    return out.withColumn("breach_share", _share("breached", "delivered"))


def retailer_type_sla(rows_with_type: DataFrame) -> DataFrame:
    """Promise adherence per retail partner type."""
    out = rows_with_type.groupBy("retailer_type").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(_delivered()).alias("delivered"),
        F.sum("edt_adherence_flag").cast("long").alias("on_time"),
        F.sum("breached_flag").cast("long").alias("breached"),
    )
    return out.withColumn("on_time_share", _share("on_time", "delivered"))


def rider_performance(rows: DataFrame) -> DataFrame:
    """Per rider: delivered priority orders, rows and breaches."""
    out = rows.where(_delivered() & F.col("speinter_name").isNotNull()).groupBy("speinter_name").agg(
        F.count_distinct("order_id").alias("deliveries"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("breached_flag").cast("long").alias("breached"),
    )
    return out.withColumn("breach_share", F.col("breached") / F.col("rows"))


def rolling_city_adherence(rows: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day delivered and on-time counts per city and placement date.

    Rows are first reduced to one row per (city, date); the window then runs
    over at most one row per day of each city.
    """
    daily = rows.groupBy(delivery_city().alias("city"), F.to_date("order_placed_at").alias("placed_date")).agg(
        _count_if(_delivered()).alias("d"),
        F.sum(F.when(_delivered(), F.col("edt_adherence_flag")).otherwise(0)).cast("long").alias("o"),
    ).withColumn("__day", F.datediff(F.col("placed_date"), F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy("city").orderBy("__day").rangeBetween(-(days - 1), 0)
    out = daily.select("city", "placed_date",
                       F.sum("d").over(w).cast("long").alias("delivered_7d"),
                       F.sum("o").over(w).cast("long").alias("on_time_7d"))
    return out.withColumn("share_7d", _share("on_time_7d", "delivered_7d"))


def carrier_scorecard(rows: DataFrame) -> DataFrame:
    """Per carrier: shipments, deliveries, breaches, cancellations after OFD, mean turnaround."""
    r = rows.where(F.col("shipment_id").isNotNull())
    secs = F.unix_timestamp("done_time") - F.unix_timestamp("order_placed_at")
    cancelled = F.col("shipment_cancellation_time").isNotNull() & (
        F.col("shipment_cancellation_time") >= F.col("latest_ofd_time"))
    return r.groupBy("partner").agg(
        F.count_distinct("shipment_id").alias("shipments"),
        _count_if(_delivered()).alias("delivered"),
        F.sum("breached_flag").cast("long").alias("breached"),
        _count_if(cancelled).alias("cancelled_after_ofd"),
        F.sum(F.when(_delivered(), secs)).alias("__s"),
    ).withColumn("mean_tat_minutes", exact_mean_minutes("__s", "delivered")).drop("__s")


def carrier_breach_anomalies(rows: DataFrame, min_delivered: int = 20, z_limit: float = 3.0) -> DataFrame:
    """Carrier-days whose breach share is more than ``z_limit`` deviations above the carrier's mean."""
    daily = rows.where(_delivered() & F.col("shipment_id").isNotNull()).groupBy(
        "partner", F.to_date("order_placed_at").alias("placed_date")).agg(
        F.count(F.lit(1)).alias("delivered"), F.sum("breached_flag").cast("long").alias("breached"),
    ).withColumn("share", F.col("breached") / F.col("delivered")).where(F.col("delivered") >= min_delivered)
    stats = daily.groupBy(F.col("partner").alias("__p")).agg(
        F.avg("share").alias("__mean"), F.stddev_pop("share").alias("__sd"))
    j = daily.join(stats, daily["partner"].eqNullSafe(stats["__p"]), "inner")
    j = j.where(F.col("__sd") > 0).withColumn("z", (F.col("share") - F.col("__mean")) / F.col("__sd"))
    return j.where(F.col("z") > z_limit).select("partner", "placed_date", "delivered", "breached", "share", "z")


def parent_order_sla(rows: DataFrame) -> DataFrame:
    """A parent order is on time only if every one of its orders has an on-time row."""
    per_order = rows.where(F.col("parent_order_id").isNotNull()).groupBy("parent_order_id", "order_id").agg(
        F.max(F.when(_delivered(), 1).otherwise(0)).alias("d"),
        F.max("edt_adherence_flag").alias("ok"),
        F.max("breached_flag").alias("b"),
    )
    return per_order.groupBy("parent_order_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("d").cast("long").alias("delivered_orders"),
        F.min("ok").cast("int").alias("all_on_time"),
        F.max("b").cast("int").alias("any_breach"),
    )


def open_overdue_orders(rows: DataFrame, run: RunConfig) -> DataFrame:
    """Orders past their deadline at the run date with no delivery and no cancellation."""
    as_of = wall_clock(run.run_ts)
    per_order = rows.groupBy("order_id").agg(
        F.max(F.when(_delivered(), 1).otherwise(0)).alias("__done"),
        F.min(F.when(F.col("end_edd_time").isNotNull() & (F.col("end_edd_time") < as_of), 1).otherwise(0)).alias("__all_due"),
        F.max(F.when(F.col("min_cancelled_time").isNotNull() | F.col("shipment_cancellation_time").isNotNull(), 1)
              .otherwise(0)).alias("__cancelled"),
        F.min("end_edd_time").alias("end_edd_time"),
    )
    keep = per_order.where((F.col("__done") == 0) & (F.col("__all_due") == 1) & (F.col("__cancelled") == 0))
    minutes = F.timestamp_diff("MINUTE", F.col("end_edd_time"), as_of)
    return keep.select("order_id", "end_edd_time", minutes.alias("overdue_minutes"))


def cashback_reconciliation(rows: DataFrame, cashback: DataFrame) -> DataFrame:
    """Child orders breached but not credited ('owed') or credited without a breach ('unearned')."""
    breached = rows.where(F.col("order_id").startswith("C")).groupBy("order_id").agg(
        F.max("breached_flag").cast("int").alias("breached"))
    credited = cashback.groupBy(F.col("order_id").alias("__o")).agg(
        F.max(F.when(F.col("cashback_credited_flag") == 1, 1).otherwise(0)).alias("__c"))
    j = breached.join(credited, breached["order_id"] == credited["__o"], "left").select(
        "order_id", "breached", F.coalesce(F.col("__c"), F.lit(0)).cast("int").alias("credited"))
    status = (F.when((F.col("breached") == 1) & (F.col("credited") == 0), F.lit("owed"))
              .when((F.col("breached") == 0) & (F.col("credited") == 1), F.lit("unearned")))
    return j.withColumn("status", status).where(F.col("status").isNotNull())


def promise_buffer_p95(rows_with_tat: DataFrame) -> DataFrame:
    """Per delivery city, the nearest-rank 95th percentile of placement-to-delivery minutes."""
    r = rows_with_tat.where(_delivered()).select(delivery_city().alias("city"), "tat_placed_delivered")
    return nearest_rank_percentile(r, ["city"], "tat_placed_delivered", 95, "p95_minutes", count_name="n")


def promise_slot_recommendation(rows_with_tat: DataFrame, pct: int = 90, min_rows: int = 30) -> DataFrame:
    """Per city and placement hour with enough rows: the ``pct`` nearest-rank promise length."""
    r = rows_with_tat.where(_delivered()).select(
        delivery_city().alias("city"), F.hour("order_placed_at").alias("order_placed_hour"),
        "tat_placed_delivered", "edt_adherence_flag")
    share = r.groupBy("city", "order_placed_hour").agg(
        F.count(F.lit(1)).alias("n"), F.avg("edt_adherence_flag").alias("current_on_time_share"))
    pctl = nearest_rank_percentile(r, ["city", "order_placed_hour"], "tat_placed_delivered", pct,
                                   "recommended_minutes")
    j = share.where(F.col("n") >= min_rows).join(pctl, [share["city"].eqNullSafe(pctl["city"]),
                                                       share["order_placed_hour"] == pctl["order_placed_hour"]])
    return j.select(share["city"], share["order_placed_hour"], "n", "recommended_minutes", "current_on_time_share")


def approx_tat_quantiles(rows_with_tat: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of placement-to-delivery minutes per city."""
    r = rows_with_tat.where(_delivered()).select(delivery_city().alias("city"), "tat_placed_delivered")
    q = F.percentile_approx("tat_placed_delivered", [0.5, 0.9], accuracy)
    return r.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "city", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def fees_and_cashback_daily(cohort: DataFrame, fees: DataFrame, cashback: DataFrame) -> DataFrame:
    """Per placement date: rows, fees collected, cashback paid and credited orders."""
    f = fees.select(F.col("order_id").alias("__f"), "priority_delivery_charge")
    c = cashback.select(F.col("order_id").alias("__c"), "cashback_credited_flag", "priority_delivery_cashback",
                        F.lit(1).alias("__cm"))
    r = cohort.select("order_id", "order_placed_at")
    r = r.join(f, r["order_id"] == f["__f"], "left").join(c, r["order_id"] == c["__c"], "left")
    cash = F.when(F.col("__cm").isNull(), F.lit(0)).otherwise(F.col("priority_delivery_cashback"))
    return r.groupBy(F.to_date("order_placed_at").alias("placed_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("priority_delivery_charge").alias("fee_total"),
        F.sum(cash).cast("long").alias("cashback_total"),
        F.count_distinct(F.when(F.col("cashback_credited_flag") == 1, F.col("order_id"))).alias("credited_orders"),
    )


def jit_green_share_by_city(green_rows: DataFrame) -> DataFrame:
    """Among JIT cohort orders: share fully in stock, per supplier city."""
    r = green_rows.where(F.col("is_jit") == 1).select(supplier_city().alias("city"), "order_id", "green_to_jit_flag")
    per_order = r.groupBy("city", "order_id").agg(F.max("green_to_jit_flag").alias("g"))
    out = per_order.groupBy("city").agg(F.count(F.lit(1)).alias("jit_orders"),
                                        _count_if(F.col("g") == 1).alias("green"))
    return out.withColumn("green_share", F.col("green") / F.col("jit_orders"))


STAGES = ["picker_wait_time", "tat_picker_task_rfd", "tat_picker_task_assigned_wh_billing", "tat_rfd_delivered"]


def stage_duration_stats(stage_rows: DataFrame) -> DataFrame:
    """Per supplier city and stage: count, mean, min and max of the stage minutes.

    Stages are summed as whole seconds, so the mean does not depend on row order.
    """
    secs = {
        "picker_wait_time": ("min_task_created_time", "min_task_assigned_time"),
        "tat_picker_task_rfd": ("min_task_created_time", F.coalesce(F.col("max_rfd_time"),
                                                                    F.col("first_mile_out_time_forward"))),
        "tat_picker_task_assigned_wh_billing": ("min_task_assigned_time", "min_store_invoice_generated_time"),
        "tat_rfd_delivered": ("wh_rfd_time", "done_time"),
    }
    cols = [(F.unix_timestamp(F.col(b) if isinstance(b, str) else b) - F.unix_timestamp(a)).alias(s)
            for s, (a, b) in secs.items()]
    pairs = ", ".join(f"'{s}', `{s}`" for s in STAGES)
    long = stage_rows.select(supplier_city().alias("city"), *cols).select(
        "city", F.expr(f"stack({len(STAGES)}, {pairs}) AS (stage, seconds)"))
    out = long.groupBy("city", "stage").agg(
        F.count("seconds").alias("n"), F.sum("seconds").alias("__s"),
        F.min("seconds").alias("__min"), F.max("seconds").alias("__max"))
    return out.select("city", "stage", "n", exact_mean_minutes("__s", "n").alias("mean_minutes"),
                      (F.col("__min") / F.lit(60.0)).alias("min_minutes"),
                      (F.col("__max") / F.lit(60.0)).alias("max_minutes"))


def picker_wait_histogram(warehouse_rows: DataFrame) -> DataFrame:
    """Picker wait minutes in fixed buckets per supplier city."""
    w = minutes_between(F.col("min_task_created_time"), F.col("min_task_assigned_time"))
    bucket = (F.when(w.isNull(), "null").when(w < 0, "negative").when(w < 5, "0-5").when(w < 15, "5-15")
              .when(w < 30, "15-30").when(w < 60, "30-60").otherwise("60+"))
    return warehouse_rows.groupBy(supplier_city().alias("city"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"))


def cohort_client_mix(cohort: DataFrame) -> DataFrame:
    """Cohort size per load date, client, category and order system."""
    system = F.when(F.col("order_id").startswith("C"), "child").otherwise("legacy")
    return cohort.groupBy("dt", "mercury_client", "order_category", system.alias("system")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"))


def orders_without_shipment(cohort: DataFrame, recent_shipments: DataFrame) -> DataFrame:
    """Cohort orders whose reference matches no recent shipment."""
    refs = recent_shipments.select("reference_id").where(F.col("reference_id").isNotNull()).distinct()
    lonely = cohort.join(refs, "reference_id", "left_anti")
    return lonely.groupBy("order_id").agg(F.min("reference_id").alias("reference_id"),
                                          F.min("order_placed_at").alias("order_placed_at"))


def multi_shipment_orders(recent_orders: DataFrame, recent_shipments: DataFrame) -> DataFrame:
    """Orders matched to two or more distinct recent shipments."""
    o = recent_orders.select("order_id", "reference_id").where(F.col("reference_id").isNotNull()).distinct()
    s = recent_shipments.select("reference_id", "shipment_id")
    pairs = o.join(s, "reference_id").select("order_id", "shipment_id").distinct()
    out = pairs.groupBy("order_id").agg(F.count(F.lit(1)).alias("shipments"),
                                        F.min("shipment_id").alias("first_shipment_id"),
                                        F.max("shipment_id").alias("last_shipment_id"))
    return out.where(F.col("shipments") >= 2)


def wrong_pincode_hotspots(exception_rows: DataFrame, top: int = 20) -> DataFrame:
    """Top pincodes by distinct shipments flagged for a wrong pincode (ties by smaller pincode)."""
    pin = F.regexp_replace("delivery_pincode", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    r = exception_rows.where(F.col("wrong_pincode_flag") == 1).select(pin.alias("pincode"), "shipment_id")
    r = r.where(F.col("pincode").isNotNull() & (F.col("pincode") != ""))
    counts = r.groupBy("pincode").agg(F.count_distinct("shipment_id").alias("flagged"))
    ranked = counts.orderBy(F.col("flagged").desc(), F.col("pincode").asc()).limit(top)
    w = Window.orderBy(F.col("flagged").desc(), F.col("pincode").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "pincode", "flagged")


def express_charge_missing(cohort: DataFrame, child_orders: DataFrame) -> DataFrame:
    """Child cohort orders whose child order has no express-charge entry with a value."""
    has_fee = F.exists(F.coalesce(F.col("charges"), F.array()),
                       lambda e: (e["charges_type"] == F.lit("EXPRESS_CHARGE")) & e["charges_applicablevalue"].isNotNull())
    missing = child_orders.where(~has_fee).select(F.col("external_id").alias("__x"), F.col("id").alias("child_id"))
    c = cohort.where(F.col("order_source") == F.lit("PRODUCT_OMS")).select("order_id").distinct()
    return c.join(missing, c["order_id"] == missing["__x"]).groupBy("order_id").agg(F.min("child_id").alias("child_id"))


def spine_legacy_coverage(cohort: DataFrame, legacy_orders: DataFrame) -> DataFrame:
    """Legacy cohort orders unknown to the legacy order system, with their row counts."""
    known = legacy_orders.select(F.col("order_id").cast("string").alias("order_id")).distinct()
    legacy = cohort.where(~F.col("order_id").startswith("C")).select("order_id")
    return legacy.join(known, "order_id", "left_anti").groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"))


def item_availability_all_systems(legacy_availability: DataFrame, child_availability: DataFrame) -> DataFrame:
    """Legacy product counts and child item counts stacked, with an all-green flag."""
    a = legacy_availability.select(F.col("order_id").cast("string").alias("order_id"), F.lit("legacy").alias("system"),
                                   F.col("total_ucodes").alias("total_count"), F.col("green_ucodes").alias("green_count"))
    b = child_availability.select(F.col("child_order_id").alias("order_id"), F.lit("child").alias("system"),
                                  F.col("total_items").alias("total_count"), F.col("green_items").alias("green_count"))
    u = a.unionByName(b)
    return u.withColumn("all_green", F.when(F.col("total_count") == F.col("green_count"), 1).otherwise(0))


def ucode_availability_rate(matched_checks: DataFrame) -> DataFrame:
    """Per product code: orders, distinct checks, available checks and share."""
    m = matched_checks.where(F.col("ucode").isNotNull())
    per_check = m.groupBy("ucode", "log_id").agg(F.max(F.when(F.col("availability") == 1, 1).otherwise(0)).alias("a"))
    checks = per_check.groupBy("ucode").agg(F.count(F.lit(1)).alias("checks"), F.sum("a").cast("long").alias("available"))
    orders = m.select("ucode", "order_id").distinct().groupBy(F.col("ucode").alias("__u")).agg(
        F.count(F.lit(1)).alias("orders"))
    j = checks.join(orders, checks["ucode"] == orders["__u"]).select("ucode", "orders", "checks", "available")
    return j.withColumn("available_share", F.col("available") / F.col("checks")).withColumn(
        "ever_green", F.when(F.col("available") > 0, 1).otherwise(0))


def duplicate_guarantee_credits(payouts: DataFrame) -> DataFrame:
    """Child orders paid the guarantee more than once."""
    out = payouts.groupBy("child_order_id").agg(
        F.count(F.lit(1)).alias("credits"), F.sum(F.col("amount").cast("decimal(38,6)")).cast("double").alias("total_amount"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    return out.where(F.col("credits") >= 2)


def cancellation_timing(recent_shipments: DataFrame) -> DataFrame:
    """Cancelled shipments per carrier by stage: before dispatch, before OFD, after OFD."""
    c = F.col("shipment_cancellation_time")
    stage = (F.when(F.col("latest_ofd_time").isNotNull() & (c >= F.col("latest_ofd_time")), "after_ofd")
             .when(F.col("first_mile_out_time_forward").isNotNull() & (c >= F.col("first_mile_out_time_forward")),
                   "before_ofd").otherwise("before_dispatch"))
    return recent_shipments.where(c.isNotNull()).groupBy("partner", stage.alias("stage")).agg(
        F.count(F.lit(1)).alias("rows"))


def ofd_reattempt_report(recent_shipments: DataFrame) -> DataFrame:
    """Per carrier: shipments out for delivery, those sent out again, and those delivered anyway."""
    re = F.col("latest_ofd_time") > F.col("first_ofd_time")
    out = recent_shipments.groupBy("partner").agg(
        _count_if(F.col("first_ofd_time").isNotNull()).alias("with_ofd"),
        _count_if(re).alias("reattempted"),
        _count_if(re & F.col("delivered_time").isNotNull()).alias("reattempted_delivered"),
    )
    return out.withColumn("reattempt_share", _share("reattempted", "with_ofd"))


def first_attempt_success(milestones: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per carrier: completed shipments and the share completed on the first attempt."""
    m = milestones.where(F.col("actual_delivered_time").isNotNull())
    s = shipments.select(F.col("shipment_id").alias("__s"), "partner")
    j = m.join(s, m["shipment_id"] == s["__s"])
    out = j.groupBy("partner").agg(
        F.count(F.lit(1)).alias("completed"),
        _count_if(F.col("last_mile_first_attempt_time") == F.col("actual_delivered_time")).alias("first_try"))
    return out.withColumn("first_try_share", F.col("first_try") / F.col("completed"))


def client_code_anomalies(order_facts: DataFrame, run: RunConfig) -> DataFrame:
    """Raw client codes that only match an allowed code after trimming and upper-casing."""
    allowed = list(run.allowed_clients)
    norm = trimmed_upper("mercury_client")
    r = order_facts.where(norm.isin(allowed) & ~F.col("mercury_client").isin(allowed))
    return r.groupBy(F.col("mercury_client").alias("raw_client")).agg(
        F.first(norm).alias("normalised_client"), F.count(F.lit(1)).alias("rows"))


def recent(df: DataFrame, run: RunConfig) -> DataFrame:
    return partition_lookback(df, run.cutoff)


def breach_driver_attribution(stage_rows: DataFrame) -> DataFrame:
    """For breached rows: the stage that ran longest beyond its usual (median) length, NULL if none did.

    Usual lengths are approximate medians over all delivered rows, computed
    in one aggregation and attached as a one-row side.
    """
    delivered = stage_rows.where(F.col("done_time").isNotNull())
    med = delivered.agg(*[F.percentile_approx(s, 0.5, 10000).alias(f"__m_{s}") for s in STAGES]).withColumn(
        "__one", F.lit(1))
    breached = stage_rows.where(F.col("breached_flag") == 1).withColumn("__one", F.lit(1))
    j = breached.join(F.broadcast(med), "__one")
    excess = F.array(*[F.struct((F.col(s) - F.col(f"__m_{s}")).alias("excess"), F.lit(s).alias("stage"))
                       for s in STAGES])
    top = F.array_max(F.filter(excess, lambda e: e["excess"] > 0))
    out = j.select("order_id", "shipment_id", *STAGES, top.alias("__top"))
    return out.select("order_id", "shipment_id", F.col("__top.stage").alias("driver_stage"),
                      F.col("__top.excess").alias("excess_minutes"), *STAGES)


def fee_coverage_daily(cohort: DataFrame, fees: DataFrame) -> DataFrame:
    """Per placement date and order system: cohort orders, orders with a fee recorded, coverage share."""
    system = F.when(F.col("order_id").startswith("C"), "child").otherwise("legacy")
    f = fees.where(F.col("priority_delivery_charge").isNotNull()).select(F.col("order_id").alias("__f")).distinct()
    per_order = cohort.select(F.to_date("order_placed_at").alias("placed_date"), system.alias("system"),
                              "order_id").distinct()
    j = per_order.join(f, per_order["order_id"] == f["__f"], "left")
    out = j.groupBy("placed_date", "system").agg(
        F.count(F.lit(1)).alias("orders"), _count_if(F.col("__f").isNotNull()).alias("with_fee"))
    return out.withColumn("fee_coverage", F.col("with_fee") / F.col("orders"))


def pickup_to_delivery_by_carrier(shipments_with_pickup: DataFrame) -> DataFrame:
    """Per carrier: shipments with both a first-mile pickup and a delivery, and mean minutes between them."""
    r = shipments_with_pickup.where(F.col("fm_created_on").isNotNull() & F.col("done_time").isNotNull())
    secs = F.unix_timestamp("done_time") - F.unix_timestamp("fm_created_on")
    out = r.groupBy("partner").agg(F.count(F.lit(1)).alias("shipments"), F.sum(secs).alias("__s"),
                                   F.min(secs).alias("__min"), F.max(secs).alias("__max"))
    return out.select("partner", "shipments", exact_mean_minutes("__s", "shipments").alias("mean_minutes"),
                      (F.col("__min") / F.lit(60.0)).alias("min_minutes"),
                      (F.col("__max") / F.lit(60.0)).alias("max_minutes"))


LATENESS_BUCKETS = ((15, "0-15"), (30, "15-30"), (60, "30-60"), (120, "60-120"), (240, "120-240"))


def breach_lateness_histogram(rows: DataFrame) -> DataFrame:
    """How late breached deliveries were, in fixed minute buckets per carrier.

    Minutes late are whole seconds from the deadline to the delivery, over 60;
    buckets include their lower bound.
    """
    late = minutes_between(F.col("end_edd_time"), F.col("done_time"))
    bucket = F.lit("240+")
    for upper, label in reversed(LATENESS_BUCKETS):
        bucket = F.when(late < upper, F.lit(label)).otherwise(bucket)
    r = rows.where((F.col("breached_flag") == 1) & F.col("shipment_id").isNotNull())
    return r.groupBy("partner", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def delivery_funnel_daily(rows: DataFrame) -> DataFrame:
    """Per placement date: distinct orders reaching each step of the delivery funnel.

    An order counts at a step when any of its shipment matches reached it.
    """
    steps = {
        "with_shipment": F.col("shipment_id").isNotNull(),
        "dispatched": F.col("first_mile_out_time_forward").isNotNull(),
        "out_for_delivery": F.col("first_ofd_time").isNotNull(),
        "delivered": _delivered(),
        "on_time": F.col("edt_adherence_flag") == 1,
    }
    per_order = rows.groupBy(F.to_date("order_placed_at").alias("placed_date"), "order_id").agg(
        *[F.max(F.when(c, 1).otherwise(0)).alias(n) for n, c in steps.items()])
    return per_order.groupBy("placed_date").agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(n).cast("long").alias(n) for n in steps])


def fact_row_reconciliation(cohort: DataFrame, fact: DataFrame) -> DataFrame:
    """Per placement date: cohort rows and orders, fact rows, and how many orders the enrichment multiplied.

    An order is multiplied when it has more fact rows than cohort rows, i.e.
    some side (shipments, fees, cashback, warehouse) matched it more than once.
    """
    every = cohort.select(F.to_date("order_placed_at").alias("dt"), "order_id", F.lit(1).alias("c"), F.lit(0).alias("f")).unionByName(
        fact.select("dt", "order_id", F.lit(0).alias("c"), F.lit(1).alias("f")))
    j = every.groupBy("dt", "order_id").agg(F.sum("c").alias("c"), F.sum("f").alias("f")).where(F.col("c") > 0)
    out = j.groupBy(F.col("dt").alias("placed_date")).agg(
        F.sum("c").cast("long").alias("cohort_rows"), F.count(F.lit(1)).alias("cohort_orders"),
        F.sum("f").cast("long").alias("fact_rows"), _count_if(F.col("f") > F.col("c")).alias("multiplied_orders"))
    return out.withColumn("fanout", F.col("fact_rows") / F.col("cohort_rows"))


def customer_segment_mix(rows: DataFrame) -> DataFrame:
    """Rows, orders and on-time share per monthly user type, loyalty and tenant (NULL is a group of its own)."""
    segment = ["user_type_monthly", "loyalty_program_order_flag", "tenant"]
    per_order = rows.withColumnRenamed("loyalty_order", "loyalty_program_order_flag").groupBy(*segment, "order_id").agg(
        F.count(F.lit(1)).alias("r"), F.count("done_time").alias("d"), F.sum("edt_adherence_flag").alias("t"))
    return per_order.groupBy(*segment).agg(
        F.sum("r").alias("rows"), F.count(F.lit(1)).alias("orders"), F.sum("d").alias("delivered"),
        F.sum("t").alias("on_time")).withColumn(
        "on_time_share", F.when(F.col("delivered") > 0, F.col("on_time") / F.col("delivered")))
