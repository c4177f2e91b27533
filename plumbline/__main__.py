"""Run one landing-zone job from the command line.

    python -m plumbline JOB ROOT [--show N] [--output PATH]
    python -m plumbline --profile FILE --run-id ID --output ROOT

ROOT is the folder holding the landing-zone tables.  ``--output`` writes the
result as Parquet; otherwise the first rows are printed.  The second form profiles one
CSV file and stores its report under ``ROOT/metrics/run_id=ID/``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from plumbline.plans.catalog import JOBS
from plumbline.plans.landed_files import LandedFile, write_file_report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m plumbline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the landing-zone tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--profile", metavar="FILE", help="profile this CSV file instead of running a job")
    parser.add_argument("--run-id", help="name of the stored report")
    args = parser.parse_args(argv)
    if args.profile:
        if not args.run_id or not args.output:
            parser.error("--profile needs --run-id and --output")
        spark = SparkSession.builder.appName("plumbline-profile").getOrCreate()
        write_file_report(spark, LandedFile(args.profile, None, args.run_id), args.output)
        return 0
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in JOBS or not args.root:
        parser.error("give a job name from --list and the tables folder")
    spark = SparkSession.builder.appName(f"plumbline-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
