"""Order-system jobs: the two order systems unified per order.

Legacy orders carry numeric ids; child orders carry ``C<digits>`` ids and
hold their charges, compensation entries and items as nested lists.  Each
job returns rows keyed by ``order_id`` as text so both systems join the
spine the same way.  Nested lists are handled with array functions inside
the row (no shuffle) or exploded where each entry is a result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatlens import config as C
from tatlens.config import RunConfig
from tatlens.functions import decimal_text, int_flag, truncate_to_int, wall_clock
from tatlens.operators import partition_lookback, union_all
from tatlens.operators.joins import match_flag_join

ORDER_ATTRIBUTES = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("is_cc_skip", T.IntegerType()),
    T.StructField("is_doctor_program", T.IntegerType()), T.StructField("cc_tat", T.DoubleType()),
])
PRIORITY_FEES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("priority_delivery_charge", T.DoubleType()),
])
CASHBACK_RECORDS = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("is_credited", T.IntegerType()),
    T.StructField("cashback_amount_text", T.StringType()),
])


def order_attributes(legacy_orders: DataFrame, child_orders: DataFrame, run: RunConfig) -> DataFrame:
    """Cart-check skip, doctor-programme flag and cart-check turnaround of both systems."""
    legacy = partition_lookback(legacy_orders, run.cutoff).where(F.col("is_priority_delivery") == 1).select(
        decimal_text("order_id").alias("order_id"),
        int_flag("is_cc_skip").alias("is_cc_skip"),
        int_flag("is_doctor_program").alias("is_doctor_program"),
        F.col("cc_tat"),
    )
    new_oms = F.col("oms_flag") == F.lit(C.NEW_OMS_FLAG)
    child = partition_lookback(child_orders, run.cutoff).select(
        F.col("external_id").alias("order_id"),
        F.when(new_oms, F.col("is_draft_order")).alias("is_cc_skip"),
        F.when(new_oms, F.col("is_teleconsult_order")).alias("is_doctor_program"),
        F.col("cc_tat_overall").alias("cc_tat"),
    )
    return union_all(legacy, child, ORDER_ATTRIBUTES)


def priority_fees(legacy_orders: DataFrame, child_orders: DataFrame, run: RunConfig) -> DataFrame:
    """Priority fee per order: legacy charge records, and each child express-charge entry."""
    legacy = legacy_orders.where(
        F.col("charge_created_at") >= wall_clock(run.cutoff_ts)).select(
        decimal_text("order_id").alias("order_id"), "priority_delivery_charge")
    express = F.filter("charges", lambda e: e["charges_type"] == F.lit(C.EXPRESS_CHARGE))
    child = partition_lookback(child_orders, run.cutoff).select(
        F.col("external_id").alias("order_id"), F.explode_outer(express).alias("e")).select(
        "order_id", F.col("e.charges_applicablevalue").alias("priority_delivery_charge"))
    return union_all(legacy, child, PRIORITY_FEES)


def guarantee_payouts(wallet_txns: DataFrame, run: RunConfig) -> DataFrame:
    """Wallet transactions that pay the guarantee, with the child order each names (text after the last blank)."""
    return partition_lookback(wallet_txns, run.cutoff).where(
        (F.col("reason") == C.GUARANTEE_REASON) & (F.col("is_credit") == 1)
        & F.col("reason_info").contains(C.GUARANTEE_PHRASE)
    ).withColumn("child_order_id", F.substring_index("reason_info", " ", -1))


def wallet_credits(wallet_txns: DataFrame, run: RunConfig) -> DataFrame:
    """Guarantee payouts and the orders they belong to."""
    return guarantee_payouts(wallet_txns, run).select(
        F.col("id").alias("txn_id"), F.col("vendor_order_id").alias("parent_order_id"), "child_order_id")


def cashback_records(legacy_orders: DataFrame, child_orders: DataFrame, credits: DataFrame,
                     run: RunConfig) -> DataFrame:
    """Cashback rows of both systems with the credited flag and the promised amount as text.

    A child order yields one row per breach-compensation entry (or one row
    without an amount) times each wallet credit naming it (or one row,
    not credited).
    """
    legacy = partition_lookback(legacy_orders, run.cutoff).where(F.col("is_credited").isNotNull()).select(
        decimal_text("order_id").alias("order_id"),
        F.col("is_credited"),
        F.col("priority_delivery_cashback").alias("cashback_amount_text"),
    )
    breach = F.filter("gratification_details",
                      lambda e: e["gratificationdetail_type"] == F.lit(C.BREACH_COMPENSATION))
    entries = partition_lookback(child_orders, run.cutoff).select(
        "external_id", F.explode_outer(breach).alias("g")).select(
        "external_id", decimal_text("g.gratificationdetail_amount").alias("cashback_amount_text"))
    paid = credits.select(F.col("child_order_id").alias("external_id"))
    child = match_flag_join(entries, paid, "external_id", "external_id", "is_credited").select(
        F.col("external_id").alias("order_id"), "is_credited", "cashback_amount_text")
    return union_all(legacy, child, CASHBACK_RECORDS)


def breach_cashback(legacy_orders: DataFrame, child_orders: DataFrame, wallet_txns: DataFrame,
                    run: RunConfig) -> DataFrame:
    """Per order and match: credited flag and the whole-unit cashback reported."""
    rec = cashback_records(legacy_orders, child_orders, wallet_credits(wallet_txns, run), run)
    return rec.select("order_id", *cashback_columns(F.col("is_credited"), F.col("cashback_amount_text")))


def cashback_columns(is_credited, amount_text):
    """Credited flag (NULL as 0) and amount truncated to an int when credited, else 0."""
    return [
        F.coalesce(is_credited, F.lit(0)).cast("int").alias("cashback_credited_flag"),
        F.when(is_credited == 1, truncate_to_int(amount_text)).otherwise(F.lit(0))
        .cast("int").alias("priority_delivery_cashback"),
    ]


def child_item_availability(child_orders: DataFrame) -> DataFrame:
    """Per child order (all dates): distinct items, distinct in-stock items, all-green flag.

    Items live in the order's own row, so the counts are array expressions
    evaluated in place, without a shuffle.
    """
    known = F.filter("items", lambda i: i["item_id"].isNotNull())
    green = F.filter(known, lambda i: i["productfulfilability"] == F.lit(C.IN_STOCK))
    has_items = F.coalesce(F.size("items"), F.lit(-1)) > 0
    total = F.when(has_items, F.size(F.array_distinct(F.transform(known, lambda i: i["item_id"]))))
    greens = F.when(has_items, F.size(F.array_distinct(F.transform(green, lambda i: i["item_id"]))))
    return child_orders.select(
        F.col("external_id").alias("child_order_id"),
        total.cast("long").alias("total_items"),
        greens.cast("long").alias("green_items"),
    ).withColumn("all_green_flag", F.when(F.col("green_items") == F.col("total_items"), 1).otherwise(0))


def green_to_jit(spine: DataFrame, legacy_availability: DataFrame, child_availability: DataFrame) -> DataFrame:
    """Attach legacy counts and the child all-green flag, then flag fully stocked JIT orders.

    Adds ``total_ucodes``, ``green_ucodes``, ``all_green_flag`` and ``green_to_jit_flag``.
    """
    legacy = legacy_availability.select(
        decimal_text("order_id").alias("__lk"), "total_ucodes", "green_ucodes")
    child = child_availability.select(F.col("child_order_id").alias("__ck"), "all_green_flag")
    rows = spine.join(legacy, spine["order_id"] == legacy["__lk"], "left").drop("__lk")
    rows = rows.join(child, rows["order_id"] == child["__ck"], "left").drop("__ck")
    jit = F.col("is_jit") == 1
    flag = F.when(F.col("order_source") == F.lit(C.CHILD_ORDER_SOURCE),
                  F.when((F.col("all_green_flag") == 1) & jit, 1).otherwise(0)).otherwise(
        F.when((F.col("total_ucodes") == F.col("green_ucodes")) & jit, 1).otherwise(0))
    return rows.withColumn("green_to_jit_flag", flag)


def retailer_type_column(fofo, coco, inclinic):
    return (F.when((fofo == 1) | (coco == 1), F.lit(C.FRANCHISE_RETAILER))
            .when(inclinic == 1, F.lit(C.INCLINIC_PHARMACY))
            .otherwise(F.lit(C.OTHER_RETAILER)))


def retailer_type(spine: DataFrame, partners: DataFrame) -> DataFrame:
    """Attach ``retailer_type`` from the partner table (missing partner: ``Others``).

    The partner table is a fixed-size dimension; Spark broadcasts it when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    falls back to a shuffled join otherwise.
    """
    p = partners.select(
        F.col("partner_id").alias("__pid"),
        retailer_type_column(F.col("is_retailer_franchise_fofo"), F.col("is_retailer_franchise_coco"),
                             F.col("is_retailer_inclinincpharmacy")).alias("__rt"))
    out = spine.join(p, spine["partner_id"] == p["__pid"], "left")
    return out.withColumn("retailer_type", F.coalesce(F.col("__rt"), F.lit(C.OTHER_RETAILER))).drop("__pid", "__rt")


def customer_segment(spine: DataFrame, order_customers: DataFrame | None, run: RunConfig) -> DataFrame:
    """Attach loyalty, chronic, tenant and monthly user type by parent order.

    Without a customer table the segment columns are NULL and every order
    is reported as an old user, as for an order with no customer row.
    """
    if order_customers is None:
        out = spine.select("*", F.lit(None).cast("int").alias("loyalty_order"),
                           F.lit(None).cast("string").alias("user_type_monthly"),
                           F.lit(None).cast("int").alias("chronic_flag"),
                           F.lit(None).cast("string").alias("tenant"))
    else:
        c = partition_lookback(order_customers, run.cutoff).select(
            F.col("order_id").alias("__poid"), "loyalty_order", "user_type_monthly", "chronic_flag", "tenant")
        out = spine.join(c, spine["parent_order_id"] == c["__poid"], "left").drop("__poid")
    return out.withColumn("new_old_user_flag", F.when(
        F.col("user_type_monthly").isin(list(C.NEW_USER_TYPES)), F.lit("New User")).otherwise(F.lit("Old User")))
