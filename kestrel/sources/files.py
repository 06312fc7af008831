"""Delivered application files: read with the declared schema, quarantine what does not fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import checkpoint_dir
from kestrel.sources.tables import APPLICATION_COLUMNS, APPLICATION_SCHEMA

CORRUPT = "_corrupt_record"
# Text forms shared by the file writer and reader, so a file round-trips exactly.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_application_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of a delivered CSV file with a header.

    Types are never inferred: each line is parsed against the declared schema
    in permissive mode. A line that does not fit (wrong field count, a value of
    the wrong type) goes to the quarantine with its raw text and a reason; the
    load itself never fails on a bad line. Only a line that names the declared
    columns is taken for a header, so a part without one loses nothing.
    """
    schema = T.StructType(APPLICATION_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS).option("header", "false").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    # The parse is materialised once (reliable checkpoint), so good rows and the
    # quarantine come from the same pass and the corrupt column can be filtered on.
    checkpoint_dir(spark)
    raw = raw.withColumn("source_file", F.input_file_name()).checkpoint(eager=True)
    good = raw.where(F.col(CORRUPT).isNull()).select(*APPLICATION_COLUMNS)
    fields = F.size(F.split(F.col(CORRUPT), ","))
    reason = F.when(fields < len(APPLICATION_COLUMNS), F.lit("too few fields for the declared schema")) \
        .otherwise(F.lit("a value does not parse as its declared type"))
    header = F.replace(CORRUPT, F.lit('"'), F.lit("")) == ",".join(APPLICATION_COLUMNS)
    bad = raw.where(F.col(CORRUPT).isNotNull() & ~header).select(F.col(CORRUPT).alias("raw_line"), reason.alias("reason"),
                                                      "source_file")
    return good, bad


def write_application_csv(df: DataFrame, path: str) -> None:
    """Deliver a table as a CSV folder with header (the export format of result tables)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
