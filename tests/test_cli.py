"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

import os

from tatlens import jobs
from tatlens.__main__ import job_names, main
from tatlens.sources.schemas import SOURCE_SCHEMAS
from tests.compare import bag


def test_reads_a_catalog_database(spark, sf0001, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS source_tables")
    for name in SOURCE_SCHEMAS:
        if os.path.exists(f"{sf0001}/{name}.parquet"):
            spark.read.parquet(f"{sf0001}/{name}.parquet").createOrReplaceTempView("rows")
            spark.sql(f"CREATE TABLE IF NOT EXISTS source_tables.{name} USING parquet AS SELECT * FROM rows")
    target = os.path.join(scratch_dir, "out")
    main(["priority_delivery_fact", "--database", "source_tables", "--target", target])
    want = jobs.priority_delivery_fact(spark, sf0001).collect()
    assert want and bag(spark.read.parquet(target).collect()) == bag(want)


def test_lists_jobs():
    names = job_names()
    assert "priority_delivery_fact" in names and "daily_sla_summary" in names


def test_runs_a_job_into_a_partitioned_target(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "out")
    main(["daily_sla_summary", "--sources", sf001, "--target", target])
    back = spark.read.parquet(target)
    assert bag(back.collect()) == bag(jobs.daily_sla_summary(spark, sf001).collect())
    target2 = os.path.join(scratch_dir, "out2")
    main(["cohort_client_mix", "--sources", sf001, "--target", target2, "--partition-by", "dt", "--dynamic"])
    assert spark.read.parquet(target2).count() == jobs.cohort_client_mix(spark, sf001).count()
