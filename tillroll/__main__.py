"""Command line: run the daily job or one named job over a folder of exports.

    python -m tillroll daily-run --input /data/exports --output /data/retail
    python -m tillroll job revenue_by_city --input /data/exports --output /data/reports/revenue_by_city

``daily-run`` writes every output of :func:`tillroll.plans.pipeline.retail_etl_run`;
``job`` writes one job's result as Parquet. Spark settings come from
``spark-submit`` or the environment; ``spark.checkpoint.dir`` should name
shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import importlib

from tillroll.plans.pipeline import retail_etl_run
from tillroll.session import build_session

# Modules holding jobs of the form job(spark, folder) -> DataFrame.
JOB_MODULES = [
    "tillroll.plans.cleaning_jobs",
    "tillroll.plans.kpi_jobs",
    "tillroll.plans.star_jobs",
    "tillroll.plans.quality_jobs",
    "tillroll.plans.dashboard_jobs",
    "tillroll.plans.audit_jobs",
    "tillroll.plans.insight_jobs",
    "tillroll.plans.workbook_jobs",
    "tillroll.plans.pipeline",
]


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(importlib.import_module(module), name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-run", help="clean, build the fact and write every report")
    daily.add_argument("--input", required=True)
    daily.add_argument("--output", required=True)
    one = sub.add_parser("job", help="run one job and write its result as Parquet")
    one.add_argument("name")
    one.add_argument("--input", required=True)
    one.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = build_session("tillroll")
    if args.command == "daily-run":
        retail_etl_run(spark, args.input, out_dir=args.output)
    else:
        find_job(args.name)(spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
