"""Command line: ``python -m tillroll JOB SOURCE_DIR [--out PATH] [--show N]``.

Runs one job of :mod:`tillroll.plans.jobs` over a folder of raw source tables and either writes
its result as Parquet to ``--out`` or prints its first rows.
"""

from __future__ import annotations

import argparse

from tillroll.plans import jobs
from tillroll.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="tillroll")
    parser.add_argument("job", help="job name, for example sales_by_month or build_warehouse")
    parser.add_argument("source_dir", help="folder with one Parquet table per raw source")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args()
    job = getattr(jobs, args.job, None)
    if job is None or not callable(job):
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(master=args.master)
    result = job(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
