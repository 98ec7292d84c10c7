"""Reading the raw tables, staging CSV, saving snapshots and storing catalog tables.

Snapshots are written to a new version folder each time and count as saved only once Spark's job commit
has written the ``_SUCCESS`` marker, so a reader never sees a partly written snapshot and nothing is ever
deleted to make room for a new one. CSV staging keeps every value exact: quotes are escaped by doubling,
white space is not trimmed and an empty field reads back as null.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from catchment.session import work_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# CSV ------------------------------------------------------------------------------------------------------

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a CSV folder with a header row, replacing the folder's previous content; with
    ``partition_by``, one sub-folder per value of those columns."""
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


# Null marker for reading: no real text is a lone NUL, so an unquoted empty field (how nulls are written)
# reads as null while a quoted empty field ("") reads back as the empty string.
_READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` by header, with the given schema or, without one, with
    column types inferred from the data (an extra pass over the files)."""
    reader = (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
              .option("nullValue", _READ_NULL))
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.option("enforceSchema", "false").schema(schema).csv(path)


# Snapshots ------------------------------------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def save_snapshot(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new complete version of snapshot ``name`` below ``root``; returns its folder."""
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}/{version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_snapshot_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest completely written version of a snapshot, or None."""
    pattern, fs = _fs(spark, f"{root.rstrip('/')}/{name}/*/_SUCCESS")
    statuses = fs.globStatus(pattern) or []
    folders = sorted(str(s.getPath().getParent().toString()) for s in statuses)
    return folders[-1] if folders else None


def load_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest complete version of a snapshot, or None when none was saved."""
    path = latest_snapshot_path(spark, root, name)
    return spark.read.parquet(path) if path else None


def open_tables(spark: SparkSession, place: str) -> list[str]:
    """Make the newest complete version of every table saved below ``place`` available to SQL under its own name, in
    any later session; returns the names."""
    saved = complete_snapshots(spark, place)
    for name, path in saved.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return sorted(saved)


def new_stage_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared work folder for staged files of this run."""
    return f"{work_root(spark)}/stage/{purpose}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def input_state(spark: SparkSession, paths: Iterable[str]) -> str:
    """A short digest of the files below the paths: their names, sizes and times of change."""
    seen = []
    for path in paths:
        p, fs = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:12]


# Catalog tables -------------------------------------------------------------------------------------------

def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database if needed, placed below this application's checkpoint folder."""
    if spark.catalog.databaseExists(database):
        return
    from catchment.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    location = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def recreate_tables(spark: SparkSession, database: str, ddl: Mapping[str, str]) -> None:
    """Drop and create each table from its column list, stored as Parquet."""
    ensure_database(spark, database)
    for table, columns in ddl.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        spark.sql(f"CREATE TABLE `{database}`.`{table}` ({columns}) USING parquet")


def append_table(df: DataFrame, database: str, table: str) -> None:
    """Append rows, matching columns by name."""
    df.write.mode("append").saveAsTable(f"`{database}`.`{table}`")


def replace_table(df: DataFrame, database: str, table: str) -> None:
    """Replace both rows and schema of a table."""
    df.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{table}`")


def table_or_none(spark: SparkSession, database: str, table: str) -> DataFrame | None:
    """The stored table, or None when it does not exist yet."""
    name = f"`{database}`.`{table}`"
    return spark.table(name) if spark.catalog.tableExists(f"{database}.{table}") else None


def create_partitioned_table(df: DataFrame, database: str, table: str, partition_col: str) -> DataFrame:
    """Create a Parquet table partitioned by one column from the rows, gathered so that a partition has few files."""
    ensure_database(df.sparkSession, database)
    df.hint("rebalance", partition_col).write.mode("errorifexists").format("parquet").partitionBy(partition_col) \
        .saveAsTable(f"`{database}`.`{table}`")
    return df.sparkSession.table(f"`{database}`.`{table}`")


def overwrite_partitions(df: DataFrame, database: str, table: str) -> DataFrame:
    """Replace only the partitions present in the rows (columns in table order), which may be computed
    from the table itself: the rows are checkpointed first, so the write no longer reads what it replaces."""
    from catchment.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    spark = df.sparkSession
    rows = df.checkpoint(eager=True)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        rows.write.insertInto(f"`{database}`.`{table}`", overwrite=True)
    finally:
        spark.conf.set(key, previous)
    return spark.table(f"`{database}`.`{table}`")


def complete_snapshots(spark: SparkSession, root: str) -> dict[str, str]:
    """Every snapshot name below ``root`` that has a completely written version, with its newest one."""
    pattern, fs = _fs(spark, f"{root.rstrip('/')}/*/*/_SUCCESS")
    newest: dict[str, str] = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath().getParent()
        name = folder.getParent().getName()
        path = str(folder.toString())
        if name not in newest or path > newest[name]:
            newest[name] = path
    return newest
