"""Data-quality gates computed in one aggregate pass per table.

Every statistic of a gate (null counts, below/above counts for each column)
comes from a single ``agg`` over the table; the result is one small row that
is unpivoted into report rows. No per-column job loop, no row on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES) and not isinstance(dtype, T.BooleanType)


def _missing(c: str, dtype: T.DataType) -> Column:
    col = F.col(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def profile(df: DataFrame, null_columns: Sequence[str], bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """One row: row count, missing count per column, below/above count per bounded column.

    Null and NaN values are never counted below or above; +inf is above.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in null_columns:
        aggs.append(F.sum(F.when(_missing(c, types[c]), 1).otherwise(0)).cast("long").alias(f"_null_{c}"))
    for c, (lo, hi) in bounds.items():
        v = F.col(c).cast("double")
        valid = v.isNotNull() & ~F.isnan(v)
        aggs.append(F.sum(F.when(valid & (v < lo), 1).otherwise(0)).cast("long").alias(f"_below_{c}"))
        aggs.append(F.sum(F.when(valid & (v > hi), 1).otherwise(0)).cast("long").alias(f"_above_{c}"))
    return df.agg(*aggs)


def rows_from_structs(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Unpivot a one-row statistics frame into report rows."""
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def status(pass_cond: Column, fail: str = "FAIL") -> Column:
    return F.when(pass_cond, F.lit("PASS")).otherwise(F.lit(fail))
