"""Run one job from the command line and write its result.

    python -m tatlens priority_delivery_fact --sources s3://bucket/src --target s3://bucket/out \\
        --run-date 2024-03-01 [--partition-by dt] [--dynamic] [--format parquet]

``--database`` names a catalog database to read instead of a folder.
``--list`` prints the job names.  Jobs that publish by themselves
(``publish_fact``, ``run_staging``, ``run_dashboard``) take ``--target`` as
their destination.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tatlens import jobs
from tatlens.config import RUN_DATE_CONF
from tatlens.sources import SourceTables, sinks

WRITERS = {"publish_fact", "run_staging", "run_dashboard", "write_clean_task_logs", "write_quarantine",
           "publish_cohort_partitions", "refresh_fact_partitions"}


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] != ["spark", "source_dir"]:
            continue
        required_extra = [p for p in params[2:] if p.default is inspect.Parameter.empty]
        if name in WRITERS or not required_extra:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tatlens")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--sources")
    parser.add_argument("--database")
    parser.add_argument("--target")
    parser.add_argument("--run-date")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--partition-by")
    parser.add_argument("--dynamic", action="store_true")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or bool(args.sources) == bool(args.database) or not args.target:
        parser.error("give a job from --list, either --sources or --database, and --target")
    fn, options = getattr(jobs, args.job), {"fmt": args.format}
    if args.job in WRITERS:
        if args.partition_by:
            parser.error(f"{args.job} chooses its own partitions")
        if args.dynamic and "dynamic" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} has no --dynamic")
        if args.dynamic:
            options["dynamic"] = True
    spark = SparkSession.builder.appName(f"tatlens-{args.job}").getOrCreate()
    if args.run_date:
        spark.conf.set(RUN_DATE_CONF, args.run_date)
    sources = args.sources or SourceTables(spark, database=args.database)
    if args.job in WRITERS:
        fn(spark, sources, args.target, **options)
        return
    df = fn(spark, sources)
    if args.partition_by:
        sinks.overwrite_table(df, args.target, (args.partition_by,), dynamic=args.dynamic, fmt=args.format)
    else:
        sinks.stage_table(df, args.target, args.format)


if __name__ == "__main__":
    main()
