"""Predictive jobs on Spark ML: breach risk, delivery minutes and delivery zones.

Features use only what is known at placement (or, for delivery minutes,
before dispatch).  Training and scoring are distributed Spark ML stages;
nothing is collected to the driver except the fitted model's parameters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatlens.functions import minutes_between
from tatlens.plans.reports import delivery_city
from tatlens.streaming.paths import checkpoint_root

# Stand-in for a missing time; trees split it away from every real value.
MISSING = -100000.0

CATEGORICAL = ["f_client", "f_category", "f_city"]
PLACEMENT_NUMERIC = ["f_hour", "f_weekday", "f_promise_minutes", "f_is_jit", "f_refrigerated", "f_partner"]
WAREHOUSE_NUMERIC = ["f_picker_created_after", "f_picker_assigned_after", "f_billing_after", "f_store_invoice_after",
                     "f_wh_ready_after"]


def placement_features(rows: DataFrame) -> DataFrame:
    """Attributes of a cohort row known when the order is placed."""
    return rows.select(
        "*",
        F.hour("order_placed_at").cast("double").alias("f_hour"),
        F.dayofweek("order_placed_at").cast("double").alias("f_weekday"),
        F.coalesce(minutes_between(F.col("order_placed_at"), F.col("end_edd_time")), F.lit(MISSING))
        .alias("f_promise_minutes"),
        F.coalesce(F.col("mercury_client"), F.lit("NA")).alias("f_client"),
        F.coalesce(F.col("order_category"), F.lit("NA")).alias("f_category"),
        F.coalesce(delivery_city(), F.lit("NA")).alias("f_city"),
        F.coalesce(F.col("is_jit"), F.lit(0)).cast("double").alias("f_is_jit"),
        F.coalesce(F.col("refrigeration_flag"), F.lit(0)).cast("double").alias("f_refrigerated"),
        F.coalesce(F.col("partner_id"), F.lit(-1)).cast("double").alias("f_partner"),
    )


def _pipeline(numeric: list[str], model, target: str) -> Pipeline:
    """Features and model; a category counts by its mean label, so there may be any number of them."""
    indexed, encoded = [f"{c}_ix" for c in CATEGORICAL], [f"{c}_mean" for c in CATEGORICAL]
    index = StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep")
    encode = TargetEncoder(inputCols=indexed, outputCols=encoded, labelCol=model.getLabelCol(), targetType=target,
                           smoothing=20.0, handleInvalid="keep")
    # The encoder's columns still carry the index's category names; a computed copy is plainly numeric.
    plain = SQLTransformer(statement="SELECT *, " + ", ".join(f"{c} + 0D AS {c}_value" for c in encoded) + " FROM __THIS__")
    vec = VectorAssembler(inputCols=numeric + [f"{c}_value" for c in encoded], outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[index, encode, plain, vec, model])


def _split(df: DataFrame, split: _dt.date) -> tuple[DataFrame, DataFrame]:
    placed = F.to_date("order_placed_at")
    return df.where(placed < F.lit(split)), df.where(placed >= F.lit(split))


def breach_risk_model(adherence_rows: DataFrame, split: _dt.date, seed: int = 7) -> DataFrame:
    """Train on earlier labelled rows; return the breach probability of every later labelled row."""
    labelled = placement_features(adherence_rows.where(
        F.col("done_time").isNotNull() & F.col("end_edd_time").isNotNull())).withColumn(
        "label", F.col("breached_flag").cast("double"))
    train, score = _split(labelled, split)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=seed)
    model = _pipeline(PLACEMENT_NUMERIC, gbt, "binary").fit(train)
    scored = model.transform(score)
    return scored.select("order_id", "shipment_id",
                         vector_to_array("probability")[1].alias("breach_probability"))


def warehouse_features(rows: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Warehouse stage times as minutes after placement, from the first warehouse match per order."""
    w = warehouse.groupBy(F.col("external_order_id").alias("__x")).agg(
        F.min("min_task_created_time").alias("__c"), F.min("min_task_assigned_time").alias("__a"),
        F.min("min_ready_for_billing_time").alias("__b"), F.min("min_store_invoice_generated_time").alias("__s"),
        F.min("wh_rfd_time").alias("__r"))
    j = rows.join(w, rows["external_order_id"] == w["__x"], "left")
    p = F.col("order_placed_at")
    return j.select("*", *[F.coalesce(minutes_between(p, F.col(c)), F.lit(MISSING)).alias(n) for c, n in
                           zip(["__c", "__a", "__b", "__s", "__r"], WAREHOUSE_NUMERIC)]).drop(
        "__x", "__c", "__a", "__b", "__s", "__r")


def _mae(df: DataFrame, pred) -> float:
    return df.agg(F.avg(F.abs(pred - F.col("label")))).first()[0]


def _median(df: DataFrame) -> float:
    return df.agg(F.percentile_approx("label", 0.5, 100000)).first()[0]


def delivery_minutes_model(adherence_rows: DataFrame, warehouse: DataFrame, split: _dt.date,
                           validation_days: int = 14, seed: int = 7) -> DataFrame:
    """Predict placement-to-delivery minutes of later delivered rows.

    Two candidates compete on the last ``validation_days`` of the training
    period: a random forest on log minutes (robust to the long tail) and the
    constant training median.  The winner is refitted on the whole training
    period and predicts the later rows, so the model never does worse on
    validation than the plain median.
    """
    rows = adherence_rows.where(F.col("done_time").isNotNull()).withColumn(
        "label", minutes_between(F.col("order_placed_at"), F.col("done_time")))
    feats = warehouse_features(placement_features(rows), warehouse).withColumn(
        "y", F.log1p(F.greatest(F.col("label"), F.lit(0.0))))
    train, score = _split(feats, split)
    fit_part, valid = _split(train, split - _dt.timedelta(days=validation_days))
    forest = RandomForestRegressor(featuresCol="features", labelCol="y", numTrees=60, maxDepth=6,
                                   minInstancesPerNode=10, seed=seed)
    numeric = PLACEMENT_NUMERIC + WAREHOUSE_NUMERIC
    use_forest = False
    if fit_part.limit(1).count() and valid.limit(1).count():
        trial = _pipeline(numeric, forest, "continuous").fit(fit_part).transform(valid)
        use_forest = _mae(trial, F.expm1("prediction")) < _mae(valid, F.lit(_median(fit_part)))
    if use_forest:
        pred = _pipeline(numeric, forest, "continuous").fit(train).transform(score).select(
            "order_id", "shipment_id", F.expm1("prediction").alias("predicted_minutes"))
    else:
        pred = score.select("order_id", "shipment_id", F.lit(_median(train)).cast("double").alias("predicted_minutes"))
    return pred


def delivery_zone_clusters(rows_with_tat: DataFrame, zones: int = 5, city_rows: int = 3, seed: int = 7) -> DataFrame:
    """Cluster delivery pincodes by their delivery-time profile into ``zones`` groups.

    Every pincode with a timed delivery gets a zone.  For clustering, its
    profile is averaged with that of its city, which counts as ``city_rows``
    deliveries, so a pincode with few of them is placed near its city.
    """
    pin = F.regexp_replace("delivery_pincode", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    d = rows_with_tat.where(F.col("tat_placed_delivered").isNotNull()).select(
        pin.alias("pincode"), F.coalesce(delivery_city(), F.lit("")).alias("city"), "tat_placed_delivered", "breached_flag",
        (F.datediff(F.to_date("done_time"), F.to_date("order_placed_at")) >= 1).cast("int").alias("next_day"))
    measures = {
        "mean_tat": F.avg("tat_placed_delivered"),
        "p90_tat": F.percentile_approx("tat_placed_delivered", 0.9, 1000),
        "breach_share": F.avg("breached_flag"),
        "next_day_share": F.avg("next_day"),
    }
    cities = d.groupBy("city").agg(*[m.alias(f"city_{c}") for c, m in measures.items()])
    prof = d.where(F.col("pincode").isNotNull() & (F.col("pincode") != "")).groupBy("pincode").agg(
        F.count(F.lit(1)).alias("n"), F.max("city").alias("city"), *[m.alias(c) for c, m in measures.items()])
    prof = prof.join(cities, "city").select("pincode", "n", *measures, *[
        ((F.col(c) * F.col("n") + F.col(f"city_{c}") * city_rows) / (F.col("n") + city_rows)).alias(f"near_{c}") for c in measures])
    checkpoint_root(prof.sparkSession)
    prof = prof.checkpoint()
    k = min(zones, prof.count())
    if k < 2:
        return prof.select("pincode", F.lit(0).alias("zone"), "n", *measures)
    vec = VectorAssembler(inputCols=[f"near_{c}" for c in measures], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone")
    model = Pipeline(stages=[vec, scale, km]).fit(prof)
    return model.transform(prof).select("pincode", "zone", "n", *measures)
