"""Table writes: atomic replace with a verified row count, appends, provenance rows."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROVENANCE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("code_version", T.StringType()),
    T.StructField("uncommitted_changes", T.BooleanType()),
    T.StructField("notes", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_verified(df: DataFrame, path: str, expected_rows: int | None = None,
                   partition_by: list[str] | None = None, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> int:
    """Write ``df`` into a fresh version folder below ``path`` and make it current
    once the written row count is confirmed.

    The row count is read back from the written version, so it confirms what
    reached storage; for parquet that count reads only the file footers, not
    the data. (An Observation on the write would leave the session unable to
    serialise closures that capture it, which breaks later MLlib fits.) Making a version current appends its name to the ``_CURRENT``
    marker folder; version names start with their UTC write time, so the
    greatest name is the current one. Nothing is deleted or overwritten: a
    failed or short write never replaces the previous version, and readers
    use ``read_current``.
    """
    spark = df.sparkSession
    version = f"v={dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:6]}"
    target = f"{path.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.options(**(options or {})).format(fmt).save(target)
    rows = spark.read.options(**(options or {})).format(fmt).load(target).count()
    if expected_rows is not None and rows != expected_rows:
        raise RuntimeError(f"wrote {rows} rows, expected {expected_rows}; {path} keeps its previous version")
    marker = spark.createDataFrame([(version,)], "value string")
    marker.coalesce(1).write.mode("append").text(f"{path.rstrip('/')}/_CURRENT")
    return rows


def current_version(spark: SparkSession, path: str) -> str | None:
    """Name of the current version folder of ``path``, or None before the first write."""
    marker = f"{path.rstrip('/')}/_CURRENT"
    if not path_exists(spark, marker):
        return None
    return spark.read.text(marker).agg(F.max("value")).first()[0]


def read_current(spark: SparkSession, path: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """The version of a table written by ``write_verified`` that is current."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"{path} has no written version")
    return spark.read.options(**(options or {})).format(fmt).load(f"{path.rstrip('/')}/{version}")


def export_csv(df: DataFrame, path: str) -> int:
    """Export a result table as a CSV folder with a header line, as a new verified version."""
    return write_verified(df, path, fmt="csv", options={"header": "true"})


MANIFEST_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("columns", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
])


def append_manifest(spark: SparkSession, path: str, entries: list[tuple]) -> None:
    """Append ETL manifest rows (job, component, source, target, rows, columns), one write time for all."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(*e, now) for e in entries]
    append_rows(spark.createDataFrame(rows, MANIFEST_SCHEMA), path)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def code_version(repo_dir: str | None = None) -> tuple[str, bool]:
    """Commit id of the code and whether it has uncommitted changes (read once, on the driver)."""
    where = repo_dir or os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    try:
        commit = subprocess.run(["git", "-C", where, "rev-parse", "HEAD"], capture_output=True, text=True,
                                timeout=10).stdout.strip() or "unknown"
        dirty = bool(subprocess.run(["git", "-C", where, "status", "--porcelain"], capture_output=True, text=True,
                                    timeout=10).stdout.strip())
    except (OSError, subprocess.SubprocessError):
        return "unknown", False
    return commit, dirty


def provenance_row(spark: SparkSession, job: str, source: str, target: str, rows: int, notes: str = "") -> DataFrame:
    """One provenance row for a job run."""
    commit, dirty = code_version()
    return spark.createDataFrame(
        [(uuid.uuid4().hex, job, source, target, int(rows), commit, dirty, notes,
          dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], PROVENANCE_SCHEMA)


def log_provenance(spark: SparkSession, path: str, job: str, source: str, target: str, rows: int,
                   notes: str = "") -> DataFrame:
    """Append a provenance row to the audit table at ``path`` and return it."""
    row = provenance_row(spark, job, source, target, rows, notes)
    append_rows(row, path)
    return row
