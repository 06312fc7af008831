"""Reading the raw tables by name from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import ship_package

# Declared schema of a raw application line (the raw table's 30 columns).
APPLICATION_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("applied_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("velocity_6h", T.DoubleType()),
    T.StructField("velocity_24h", T.DoubleType()),
    T.StructField("velocity_4w", T.DoubleType()),
    T.StructField("device_distinct_emails_8w", T.IntegerType()),
    T.StructField("device_fraud_count", T.IntegerType()),
    T.StructField("prev_address_months_count", T.IntegerType()),
    T.StructField("current_address_months_count", T.IntegerType()),
    T.StructField("bank_months_count", T.IntegerType()),
    T.StructField("session_length_in_minutes", T.DoubleType()),
    T.StructField("name_email_similarity", T.DoubleType()),
    T.StructField("phone_home_valid", T.IntegerType()),
    T.StructField("phone_mobile_valid", T.IntegerType()),
    T.StructField("foreign_request", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("credit_risk_score", T.DoubleType()),
    T.StructField("proposed_credit_limit", T.DoubleType()),
    T.StructField("customer_age", T.IntegerType()),
    T.StructField("employment_status", T.StringType()),
    T.StructField("housing_status", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("email_is_free", T.IntegerType()),
    T.StructField("device_os", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("fraud_bool", T.IntegerType()),
])

APPLICATION_COLUMNS = [f.name for f in APPLICATION_SCHEMA.fields]

# Broker record envelope shared by the onboarding and biometric topics.
EVENT_SCHEMA = T.StructType([
    T.StructField("offset_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("produced_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_status(spark: SparkSession, path: str) -> str | None:
    """'file', 'folder' or None when nothing is there.

    The lookup goes through the file system the session reads from, so a path
    without a scheme means the same place here as in ``spark.read``.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return "folder" if fs.getFileStatus(hpath).isDirectory() else "file"


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """True when the table is present; a missing table is a normal state."""
    return path_status(spark, table_path(folder, name)) is not None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The table, or None when it is absent."""
    return read_table(spark, folder, name) if table_exists(spark, folder, name) else None


def applications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "applications")
