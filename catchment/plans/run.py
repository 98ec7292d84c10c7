"""Entry point of the study: build or load the snapshots, store the four tables, return the correlations.

``remote`` mode builds each snapshot that the run folder does not hold completely for the input files as they
are now, and saves it. A rerun after a stop therefore resumes from every snapshot that was fully written, and one
after the input has changed builds both anew.
``local`` mode only loads; when a snapshot is missing it reports which and returns no rows. A shop snapshot
is named after the college snapshot version it was searched for, so the two always belong together.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from catchment.plans import study as S
from catchment.plans.study_jobs import DEFAULT_DATABASE, raw_tables, store_star_schema
from catchment.session import work_root
from catchment.sources.storage import complete_snapshots, input_state, latest_snapshot_path, save_snapshot

log = logging.getLogger(__name__)

INPUTS = ("wiki_rows", "directory_rows", "place_aliases", "gazetteer", "businesses")
RESULT_SCHEMA = "analysis string, x_column string, y_column string, n bigint, r double, r_squared double"


def default_run_dir(spark: SparkSession, data_dir: str) -> str:
    """A run folder tied to the input folder, below the shared work folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/study-runs/{digest}"


def shop_snapshot_name(college_path: str) -> str:
    """Name of the shop snapshot built from one college snapshot version, so a rerun never pairs a college
    snapshot with shops searched for another one."""
    return f"shop_snapshot-{college_path.rstrip('/').rsplit('/', 1)[-1]}"


def run_study(spark: SparkSession, data_dir: str, mode: str = "remote", run_dir: str | None = None,
              database: str = DEFAULT_DATABASE) -> DataFrame:
    """Run the study in ``local`` or ``remote`` mode; returns the eight correlations."""
    if mode not in ("local", "remote"):
        raise ValueError(f"mode must be 'local' or 'remote', not {mode!r}")
    run_dir = run_dir or default_run_dir(spark, data_dir)
    if mode == "local":
        saved = [p for name, p in complete_snapshots(spark, run_dir).items() if name.startswith("college_snapshot")]
        college_path = max(saved, key=lambda p: p.rsplit("/", 1)[-1], default=None)
    else:
        state = input_state(spark, (f"{data_dir.rstrip('/')}/{name}.parquet" for name in INPUTS))
        college_path = latest_snapshot_path(spark, run_dir, f"college_snapshot-{state}")
    shop_path = latest_snapshot_path(spark, run_dir, shop_snapshot_name(college_path)) if college_path else None
    if mode == "local":
        missing = [name for name, path in (("college_snapshot", college_path), ("shop_snapshot", shop_path))
                   if path is None]
        if missing:
            log.warning("missing snapshot(s) in %s: %s", run_dir, ", ".join(missing))
            return spark.createDataFrame([], RESULT_SCHEMA)
    else:
        t = raw_tables(spark, data_dir)
        if college_path is None:
            built = S.college_snapshot(t.wiki, t.directory, t.aliases, t.gazetteer)
            college_path = save_snapshot(built, run_dir, f"college_snapshot-{state}")
        if shop_path is None:
            colleges = spark.read.parquet(college_path)
            shop_path = save_snapshot(S.shop_snapshot(colleges, t.businesses), run_dir,
                                      shop_snapshot_name(college_path))
    colleges, shops = spark.read.parquet(college_path), spark.read.parquet(shop_path)
    store_star_schema(spark, S.star_schema(colleges, shops), database)
    return S.study_correlations(spark.table(f"`{database}`.`colleges`"), spark.table(f"`{database}`.`facts`"))


def study_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study in remote mode, resuming from complete snapshots of an earlier run on the same input."""
    return run_study(spark, data_dir, mode="remote")
