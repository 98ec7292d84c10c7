"""Command line: run the study or any single job and print or save its result.

    spark-submit catchment/cli.py run --data-dir /data/tables --mode remote
    spark-submit catchment/cli.py job study_correlations --data-dir /data/tables --output /out/correlations

``run`` builds (remote) or loads (local) the snapshots, stores the four study tables and prints the
correlations. ``job`` runs one ``*_job`` function of the plans and either shows the first rows or writes
the whole result as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans and streams, by name without the ``_job`` suffix."""
    from catchment.plans import (cleaning_jobs, hotspot_jobs, inference_jobs, name_jobs, page_jobs, response_jobs, run,
                                 stored_jobs, study_jobs, surroundings_jobs, trace_jobs)
    from catchment.streaming import jobs as stream_jobs
    found = {}
    for module in (cleaning_jobs, study_jobs, response_jobs, page_jobs, name_jobs, stored_jobs,
                   surroundings_jobs, inference_jobs, hotspot_jobs, trace_jobs, run, stream_jobs):
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                found[name[:-len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="catchment", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run_cmd = sub.add_parser("run", help="run the study and print the correlations")
    run_cmd.add_argument("--data-dir", required=True)
    run_cmd.add_argument("--mode", choices=["local", "remote"], default="remote")
    run_cmd.add_argument("--run-dir", default=None, help="folder of the run's snapshots (resumable)")
    job_cmd = sub.add_parser("job", help="run one job")
    job_cmd.add_argument("name", choices=sorted(available_jobs()))
    job_cmd.add_argument("--data-dir", required=True)
    job_cmd.add_argument("--output", default=None, help="write the result as Parquet here")
    job_cmd.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    from catchment.session import build_session
    spark = build_session(app_name=f"catchment-{args.command}")
    if args.command == "run":
        from catchment.plans.run import run_study
        run_study(spark, args.data_dir, mode=args.mode, run_dir=args.run_dir).show(truncate=False)
        return 0
    result = available_jobs()[args.name](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
