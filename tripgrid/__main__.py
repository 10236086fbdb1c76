"""Run one tripgrid job from the command line.

    python -m tripgrid MODULE.JOB FOLDER [--output PATH] [--show N] [--master URL]

``MODULE`` is one of the modules in :mod:`tripgrid.plans` (``stored_reports``,
``landed_lines``, ``ingestion``, ``insights``); ``JOB`` a function in it taking
``(spark, folder)``.  The result is written as Parquet to ``--output`` or a
few rows are printed.  Under ``spark-submit`` the master comes from the
submission.
"""

from __future__ import annotations

import argparse
import importlib

from tripgrid.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m tripgrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="MODULE.JOB, for example stored_reports.weekly_average_by_region")
    parser.add_argument("folder", help="folder holding the trip tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate tables, unless Spark's settings name one")
    args = parser.parse_args(argv)

    module_name, _, job_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"tripgrid.plans.{module_name}"), job_name)
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
