"""Model quality on held-out later orders, and the lateness attribution's choice of stage."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tatlens import jobs
from tatlens.functions import minutes_between
from tatlens.plans.models import breach_risk_model
from tatlens.plans.reports import STAGES


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return jobs.cohort_adherence_rows(spark, sf001)


def test_breach_risk_auc(spark, sf001, rows):
    scored = jobs.breach_risk_model(spark, sf001)
    truth = rows.where(F.col("done_time").isNotNull() & F.col("end_edd_time").isNotNull()
                       & (F.to_date("order_placed_at") >= F.lit("2024-02-15").cast("date")))
    assert scored.count() == truth.count()
    assert scored.where((F.col("breach_probability") < 0) | (F.col("breach_probability") > 1)).count() == 0
    labelled = scored.join(truth.select("order_id", "shipment_id", F.col("breached_flag").cast("double").alias("label"))
                           .dropDuplicates(["order_id", "shipment_id"]), ["order_id", "shipment_id"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="breach_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.75, auc


def test_delivery_minutes_beats_training_median(spark, sf001, rows):
    pred = jobs.delivery_minutes_model(spark, sf001)
    delivered = rows.where(F.col("done_time").isNotNull()).withColumn(
        "actual", minutes_between(F.col("order_placed_at"), F.col("done_time")))
    train = delivered.where(F.to_date("order_placed_at") < F.lit("2024-02-15").cast("date"))
    median = train.agg(F.percentile_approx("actual", 0.5, 100000)).first()[0]
    test = delivered.where(F.to_date("order_placed_at") >= F.lit("2024-02-15").cast("date")).select(
        "order_id", "shipment_id", "actual").dropDuplicates(["order_id", "shipment_id"])
    j = pred.dropDuplicates(["order_id", "shipment_id"]).join(test, ["order_id", "shipment_id"])
    mae, base = j.agg(F.avg(F.abs(F.col("predicted_minutes") - F.col("actual"))),
                      F.avg(F.abs(F.lit(median) - F.col("actual")))).first()
    assert mae <= base, (mae, base)


def test_attribution_matches_brute_force(spark, sf001):
    from tatlens.plans import logistics as L
    from tatlens.plans import sla as S
    from tatlens.plans import staging as G
    from tatlens.sources import SourceTables
    from tatlens.config import run_config
    src, run = SourceTables(spark, path=sf001), run_config(spark)
    spine = L.attach_warehouse(G.priority_order_cohort(src["order_facts"], run), src["warehouse_orders"], run)
    rows = jobs._adherence(src, run, spine).select("*", *S.stage_columns()).collect()
    medians = {}
    for s in STAGES:
        xs = sorted(r[s] for r in rows if r.done_time is not None and r[s] is not None)
        medians[s] = xs[math.ceil(0.5 * len(xs)) - 1]
    want = []
    for r in rows:
        if r.breached_flag != 1:
            continue
        cands = [(r[s] - medians[s], s) for s in STAGES if r[s] is not None and r[s] > medians[s]]
        best = max(cands) if cands else (None, None)
        want.append((r.order_id, r.shipment_id, best[1], None if best[0] is None else round(best[0], 6)))
    got = [(r.order_id, r.shipment_id, r.driver_stage, None if r.excess_minutes is None else round(r.excess_minutes, 6))
           for r in jobs.breach_driver_attribution(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_zone_profiles_match_brute_force(spark, sf001):
    z = {r.pincode: r for r in jobs.delivery_zone_clusters(spark, sf001).collect()}
    rows = jobs._rows_with_tat(spark, sf001).where(F.col("done_time").isNotNull()).collect()
    per = {}
    for r in rows:
        pin = (r.delivery_pincode or "").strip()
        if pin:
            per.setdefault(pin, []).append(r)
    assert set(z) == set(per)
    for p, rs in per.items():
        assert z[p].n == len(rs)
        assert abs(z[p].mean_tat - sum(r.tat_placed_delivered for r in rs) / len(rs)) < 1e-6
        assert abs(z[p].breach_share - sum(r.breached_flag for r in rs) / len(rs)) < 1e-9
    assert len({r.zone for r in z.values()}) <= 5


def test_breach_risk_takes_any_number_of_cities(spark, rows):
    """Cities are renamed to 300 made-up ones."""
    many = rows.withColumn("delivery_city_name", F.concat(F.lit("city "), F.abs(F.hash("order_id")) % 300))
    assert breach_risk_model(many, dt.date(2024, 2, 15)).count() > 0
