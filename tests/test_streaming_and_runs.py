"""Streams and the study run: restart at any point and replay give the same final tables."""
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from catchment.operators.responses import request_outcomes
from catchment.plans import study_jobs as SJ
from catchment.plans.run import INPUTS, run_study, shop_snapshot_name
from catchment.sources.storage import input_state, new_stage_path, save_snapshot


def canonical(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def put(pdf, path):
    """Write rows as one Parquet file with microsecond timestamps, as Spark reads them."""
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us",
                   allow_truncated_timestamps=True)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def staged_source(tmp_path_factory, name):
    base = tmp_path_factory.mktemp(name)
    return str(base / "incoming"), str(base / "state")


def test_study_run_local_remote_and_resume(spark, folder):
    expected = canonical(SJ.study_correlations_job(spark, folder))
    run_dir = new_stage_path(spark, "test-run")
    assert run_study(spark, folder, mode="local", run_dir=run_dir).count() == 0
    assert canonical(run_study(spark, folder, mode="remote", run_dir=run_dir)) == expected
    assert canonical(run_study(spark, folder, mode="local", run_dir=run_dir)) == expected
    with pytest.raises(ValueError):
        run_study(spark, folder, mode="elsewhere", run_dir=run_dir)


def test_study_run_resumes_from_complete_snapshots_only(spark, folder):
    expected = canonical(SJ.study_correlations_job(spark, folder))
    run_dir = new_stage_path(spark, "test-resume")
    # As if a run stopped after saving the college snapshot, midway through writing the shop snapshot.
    name = f"college_snapshot-{input_state(spark, (f'{folder}/{t}.parquet' for t in INPUTS))}"
    college_path = save_snapshot(SJ.college_snapshot(spark, folder), run_dir, name)
    partial = os.path.join(run_dir.replace("file:", ""), shop_snapshot_name(college_path), "v9999999999999-partial")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.parquet"), "w") as f:
        f.write("not a finished file")
    assert canonical(run_study(spark, folder, mode="remote", run_dir=run_dir)) == expected
    college_versions = os.listdir(os.path.join(run_dir.replace("file:", ""), name))
    assert len(college_versions) == 1


def test_study_run_follows_changed_input(spark, folder, tmp_path_factory):
    changed, run_dir = str(tmp_path_factory.mktemp("changed")), new_stage_path(spark, "test-changed")
    for table in INPUTS:
        shutil.copyfile(f"{folder}/{table}.parquet", f"{changed}/{table}.parquet")
    first = canonical(run_study(spark, changed, mode="remote", run_dir=run_dir))
    rows = spark.read.parquet(f"{folder}/wiki_rows.parquet").where("row_ord % 3 = 0").toPandas()
    put(rows, f"{changed}/wiki_rows.parquet")
    spark.catalog.refreshByPath(changed)
    second = canonical(run_study(spark, changed, mode="remote", run_dir=run_dir))
    assert second == canonical(SJ.study_correlations_job(spark, changed)) != first
