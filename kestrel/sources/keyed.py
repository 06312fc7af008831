"""Tables split by a hash of their key, so that a batch rewrites only the parts it touches.

A merge writes the touched parts below a folder of its own and then appends one
small file to ``_COMMITS`` that names the new folder of each of them, together with
the batch's id. That file is the commit: readers follow it, a merge that stops
before it changes nothing, and a batch that is already named there is skipped.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.sinks import path_exists

PARTS = 64
_COMMIT = "version string, batch_id string, part int, parts int"


def part_of(key: str | Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    log = f"{path.rstrip('/')}/_COMMITS"
    return spark.read.schema(_COMMIT).json(log) if path_exists(spark, log) else None


def part_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The current folder of each part that holds rows; at most as many as the table has parts."""
    log = _commits(spark, path)
    rows = [] if log is None else log.groupBy("part").agg(F.max("version").alias("version")).collect()
    return {r["part"]: f"{path.rstrip('/')}/{r['version']}/part={r['part']}" for r in rows}


def read_keyed(spark: SparkSession, path: str, key: Column | None = None) -> DataFrame | None:
    """The current rows of a table, or of the one part that can hold ``key``; None where there are none.

    ``key`` is a literal of the key column's type.
    """
    folders = part_folders(spark, path)
    if key is not None and folders:
        parts = _commits(spark, path).first()["parts"]
        part = spark.range(1).select(part_of(key, parts)).first()[0]
        folders = {p: f for p, f in folders.items() if p == part}
    return spark.read.parquet(*folders.values()) if folders else None


def merge_keyed(batch: DataFrame, path: str, key: str, batch_id: str,
                merge: Callable[[DataFrame | None, DataFrame], DataFrame], parts: int = PARTS) -> int:
    """Merge a batch into the table at ``path``; returns the number of parts rewritten.

    ``merge`` gets the current rows of the touched parts (None if they are empty)
    and the batch, and returns those parts' new rows. ``parts`` counts for a new
    table only.
    """
    spark, log = batch.sparkSession, _commits(batch.sparkSession, path)
    if log is not None:
        if log.where(F.col("batch_id") == batch_id).limit(1).count():
            return 0
        parts = log.first()["parts"]
    touched = {r["part"] for r in batch.select(part_of(key, parts).alias("part")).distinct().collect()}
    if not touched:
        return 0
    current = [folder for part, folder in part_folders(spark, path).items() if part in touched]
    merged = merge(spark.read.parquet(*current) if current else None, batch)
    version = f"v={dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:6]}"
    merged.withColumn("part", part_of(key, parts)).repartition(len(touched), "part") \
        .write.partitionBy("part").parquet(f"{path.rstrip('/')}/{version}")
    spark.createDataFrame([(version, batch_id, part, parts) for part in sorted(touched)], _COMMIT) \
        .coalesce(1).write.mode("append").json(f"{path.rstrip('/')}/_COMMITS")
    return len(touched)
