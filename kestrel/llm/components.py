"""Comparing all members of a group in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """Every row once for each pair of blocks its own block is in.

    ``blocks`` says into how many blocks the row's group is dealt, by a hash of
    ``id``. Grouping the result by group, i and j brings any two members of a
    group together, two blocks at a time. Adds i, j (i <= j) and block.
    """
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return rows.withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))) \
        .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other")


def component_blocks(members: DataFrame, size: str, at_most: int) -> DataFrame:
    """The block pairs of each component, with blocks of about ``at_most`` in size.

    ``members`` holds id, component and a ``size``. Only sizes are summed per
    component, so none of its members have to meet before they are dealt out.
    """
    many = members.groupBy("component").agg(F.ceil(F.sum(size) / at_most).alias("blocks")).where("blocks > 1")
    dealt = members.join(many, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return pair_blocks(dealt, F.col("blocks")).drop("blocks")


class Groups:
    """Groups of 0 .. n - 1; a group is named after its smallest member."""

    def __init__(self, n: int):
        self.names = np.arange(n)

    def join(self, members: np.ndarray) -> None:
        """Put everything that shares a group with one of ``members`` into one group."""
        names = np.unique(self.names[members])
        if len(names) > 1:
            self.names[np.isin(self.names, names)] = names[0]
