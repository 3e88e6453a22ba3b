"""Run one named job from the command line.

    python -m ordergrid JOB DATA_DIR [--out PATH] [--format parquet|csv] [--show N]
    python -m ordergrid --list

Without ``--out`` the first rows are printed; with it the whole result is
written to PATH, which must not exist yet. The exit code is 1 if the result is
a report of checks and one of them failed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ordergrid.plans import jobs
from ordergrid.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordergrid", description="Run an order-line analytics job on Spark.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding order_export.parquet and the parameter tables")
    parser.add_argument("--out", help="write the result to this new folder instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; leave unset under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.data_dir:
        parser.error("a job name and a data folder are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    started_here = SparkSession.getActiveSession() is None
    spark = build_session(args.master, app_name=f"ordergrid {args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    is_report = "passed" in result.columns
    if is_report:
        result = result.cache()
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    failed = is_report and not result.where("NOT passed").isEmpty()
    if started_here:
        spark.stop()
    return int(failed)


if __name__ == "__main__":
    sys.exit(main())
