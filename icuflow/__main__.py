"""Command line: run one job over a raw-table folder.

    python -m icuflow JOB DATA_DIR [--out ROOT] [--master local[8]] [--show N]

JOB is a function name of :mod:`icuflow.plans.jobs` (``build_sepsis_candidates``,
``refresh_star_schema``, ``first_day_sepsis``, ``stream_alerts``, ...). Builds
write under ROOT (default: the warehouse folder); other jobs print rows.
"""

from __future__ import annotations

import argparse

from icuflow.plans import jobs
from icuflow.session import build_session
from icuflow.sources.store import OUTPUT_DIR_KEY


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="icuflow", description="Run a sepsis analytics job.")
    parser.add_argument("job", help="job name, e.g. build_sepsis_candidates")
    parser.add_argument("data_dir", help="folder with one <table>.parquet per raw table")
    parser.add_argument("--out", help="root folder of the written layers")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    conf = {OUTPUT_DIR_KEY: args.out} if args.out else {}
    spark = build_session(master=args.master, conf=conf)
    job(spark, args.data_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
