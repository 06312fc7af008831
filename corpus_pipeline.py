"""From raw documents to packed training sequences, stage by stage.

Every stage reads what its predecessor kept and is stored before the next one
starts, so a lost executor never sets the run back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import jobs
from kestrel.session import materialize
from kestrel.sources.tables import read_table

STAGES = [
    ("language", jobs.keep_languages),
    ("exact copies", jobs.drop_copies),
    ("near copies", jobs.drop_near_copies),
    ("source mix", jobs.mix_sources),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus: the place of every piece of every document that stays."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
