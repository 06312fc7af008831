"""The package ships itself to the Python workers."""

from __future__ import annotations

import os
import zipfile

import kestrel
from kestrel.session import ship_package


def test_shipped_archive_holds_every_module(spark):
    from pyspark import SparkFiles

    ship_package(spark)
    archive = os.path.join(SparkFiles.getRootDirectory(), f"kestrel-code-{spark.sparkContext.applicationId}",
                           "kestrel.zip")
    names = set(zipfile.ZipFile(archive).namelist())
    root = os.path.dirname(os.path.dirname(os.path.abspath(kestrel.__file__)))
    for dirpath, dirnames, filenames in os.walk(os.path.dirname(os.path.abspath(kestrel.__file__))):
        dirnames[:] = [d for d in dirnames if d != "__pycache__"]
        for f in filenames:
            if f.endswith(".py"):
                assert os.path.relpath(os.path.join(dirpath, f), root) in names


def test_workers_import_the_package(spark):
    from pyspark.sql import functions as F

    @F.udf("string")
    def where(_):
        import kestrel.operators.forest as forest

        return forest.__name__

    assert spark.range(4).select(where("id").alias("m")).distinct().first()["m"] == "kestrel.operators.forest"
