"""Current-row merge and content deduplication of raw application lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.sources.tables import APPLICATION_COLUMNS

# The ten critical fields whose content identifies a repeated application line.
CRITICAL_COLUMNS = [
    "velocity_6h",
    "velocity_24h",
    "velocity_4w",
    "device_distinct_emails_8w",
    "device_fraud_count",
    "current_address_months_count",
    "name_email_similarity",
    "credit_risk_score",
    "proposed_credit_limit",
    "income",
]


def _content_struct(columns: Sequence[str]) -> Column:
    """Struct of the columns; struct ordering treats null = null and NaN = NaN."""
    return F.struct(*[F.col(c) for c in columns])


def latest_lines(lines: DataFrame, key: str = "row_id", order: str = "ingested_at") -> DataFrame:
    """One current row per key: the line with the greatest ``order``.

    Adds line_count and is_corrected (lines of the key differ in some column
    other than ``order``). One partial-aggregating shuffle on the key; a key
    repeated many times is combined map-side before the shuffle.
    """
    others = [c for c in lines.columns if c not in (order,)]
    content = _content_struct(others)
    agg = lines.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in lines.columns]), _latest_order(order, others)).alias("_row"),
        F.count(F.lit(1)).alias("line_count"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    return agg.select(
        *[F.col(f"_row.{c}").alias(c) for c in lines.columns],
        "line_count",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("is_corrected"),
    )


def merge_current(current: DataFrame, batch: DataFrame, key: str = "row_id",
                  order: str = "ingested_at") -> DataFrame:
    """Merge a batch of raw lines into a current table made by ``latest_lines``.

    The result equals ``latest_lines`` over all lines seen so far, whatever
    the batch split, because every batch keeps one representative line per key
    and the correction flag is carried: lines differ overall iff some batch
    already differed or the representatives differ.
    """
    cols = [c for c in current.columns if c not in ("line_count", "is_corrected")]
    fresh = latest_lines(batch.select(*cols), key, order)
    both = current.unionByName(fresh)
    others = [c for c in cols if c != order]
    content = _content_struct(others)
    agg = both.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), _latest_order(order, others)).alias("_row"),
        F.sum("line_count").alias("line_count"),
        F.max(F.col("is_corrected").cast("int")).alias("_was"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    return agg.select(
        *[F.col(f"_row.{c}").alias(c) for c in cols],
        F.col("line_count").cast("long").alias("line_count"),
        ((F.col("_was") == 1) | ~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("is_corrected"),
    )


def merge_lines(current: DataFrame | None, lines: DataFrame) -> DataFrame:
    """The current table after a batch of raw lines; None is an empty table."""
    return latest_lines(lines) if current is None else merge_current(current, lines)


def _latest_order(order: str, others: Sequence[str]) -> Column:
    """Greatest ``order`` wins; equal times fall back to the greatest content.

    Re-sent lines can share a timestamp while one copy lost a field; content
    ordering puts null below any value, so the fuller copy wins and the
    choice never depends on partitioning.
    """
    return F.struct(F.col(order), _content_struct(others).alias("content"))


def current_applications(lines: DataFrame) -> DataFrame:
    """Per row_id the line with the greatest ingested_at, the 30 source columns."""
    cols = [c for c in APPLICATION_COLUMNS if c in lines.columns]
    others = [c for c in cols if c != "ingested_at"]
    # The order holds every column, so the greatest order is the line itself.
    agg = lines.groupBy("row_id").agg(F.max(_latest_order("ingested_at", others)).alias("_row"))
    return agg.select(*[F.col("_row.ingested_at" if c == "ingested_at" else f"_row.content.{c}").alias(c) for c in cols])


def content_hash(columns: Sequence[str], floating: Sequence[str] = ()) -> Column:
    """Lower-case hex SHA-256 of the values, separated and null-marked.

    Each value is written as its text; null is a marker that no text value
    can take, and a separator keeps values from merging across columns.
    Floating columns add 0.0 first so that -0.0 and 0.0 hash alike; NaN
    writes as 'NaN', so NaN equals NaN.
    """
    parts = []
    for c in columns:
        value = F.col(c) + F.lit(0.0) if c in floating else F.col(c)
        text = value.cast("string")
        parts.append(F.when(F.col(c).isNull(), F.lit("\u0000")).otherwise(F.concat(F.lit("v"), text)))
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def dedupe_by_content(lines: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS,
                      order: Sequence[str] = ("ingested_at", "row_id")) -> DataFrame:
    """One row per distinct content: the first line by ``order``, its hash and group size.

    The group key is the content hash, so a hot content group is combined
    map-side (partial min_by, count) before the shuffle.
    """
    floating = [f.name for f in lines.schema.fields
                if f.dataType.typeName() in ("double", "float")]
    keyed = lines.withColumn("content_hash", content_hash(columns, floating))
    agg = keyed.groupBy("content_hash").agg(
        F.min_by(F.struct(*[F.col(c) for c in lines.columns]),
                 F.struct(*[F.col(c) for c in order])).alias("_row"),
        F.count(F.lit(1)).alias("group_size"))
    return agg.select(*[F.col(f"_row.{c}").alias(c) for c in lines.columns], "content_hash", "group_size")


def duplicate_report(deduped: DataFrame) -> DataFrame:
    """Input lines, kept lines, duplicates dropped and their percent of input."""
    return deduped.agg(
        F.sum("group_size").alias("input_lines"),
        F.count(F.lit(1)).alias("kept_lines"),
    ).select("input_lines", "kept_lines",
             (F.col("input_lines") - F.col("kept_lines")).alias("duplicates_dropped"),
             F.coalesce(F.try_divide(100.0 * (F.col("input_lines") - F.col("kept_lines")),
                                     F.col("input_lines")), F.lit(0.0)).alias("duplicate_pct"))
