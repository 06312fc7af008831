"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares of a label that are ranked apart before their best are ranked together.
_SHARES = 64


def share_of(id_col: Column, parts: int) -> Column:
    """The part (0 .. parts - 1) a document falls into, by CRC-32 of its id as text."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % parts, F.lit(0))


def per_label(docs: DataFrame, at_most: int, labels: DataFrame | None = None, label_col: str = "label",
              text_col: str = "text", id_col: str = "doc_id") -> pd.DataFrame:
    """(label, text) of at most ``at_most`` documents per label, in a fixed random order.

    Labels are a column of ``docs``, or of ``labels`` by id. Drawn by a hash of the
    text, so copies of a text count once. Only ids and hashes are shuffled and
    ranked, within shares of a label first; whole texts are read for the drawn
    documents alone.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("draw"),
                *([] if labels is not None else [F.col(label_col).alias("label")]))
    hashed = texts.drop("text")
    if labels is not None:
        hashed = hashed.join(labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")), "id")
    ranked = hashed.where("label is not null").groupBy("label", "draw").agg(F.min("id").alias("id")) \
        .withColumn("share", F.pmod(F.hash("draw"), F.lit(_SHARES)))
    for within in ("label, share", "label"):
        ranked = ranked.withColumn("place", F.expr(f"row_number() over (partition by {within} order by draw)")) \
            .where(F.col("place") <= at_most)
    drawn = ranked.select("id", "draw", F.col("label").alias("drawn_label"), "place")
    chosen = F.broadcast(spark.createDataFrame(drawn.collect(), drawn.schema))
    return texts.join(chosen, ["id", "draw"]).dropDuplicates(["drawn_label", "draw"]).orderBy("place", "drawn_label") \
        .select(F.col("drawn_label").alias("label"), "text").toPandas()
