"""Fingerprints of documents that tell how much two versions of a text share.

A text is cut into paragraphs: lines, long ones after every ``PARAGRAPH_CHARS``
characters. Its fingerprint is an invertible Bloom lookup table
of the distinct paragraph digests: each digest is added to one cell in each of three
rows, and a cell holds the number of its digests, their exclusive or, and that of
their check sums. Subtracting the cells of two versions cancels what they share.
Peeling recovers the rest: a cell left with a single digest gives it away, and
taking that digest out of its other cells opens up more of them.

If too many paragraphs differ for a table, peeling stops early, and the comparison
is retried with a table ``GROWTH`` times as large, built for those pairs alone.

Cells are rows of a DataFrame, and only cells in use exist. All cells of a text lie in
one partition, so only digests are shuffled, once for each size of table.

Defined results: a null text is empty; empty texts are alike (1), an empty text and
another share nothing (0); repeated paragraphs count once; keys must be unique and not
null; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import materialize

PARAGRAPH_CHARS = 120
#: Cells in each of a fingerprint's three rows.
ROW_CELLS = 8
GROWTH = 64
_PARAGRAPHS = rf"[^\n]{{1,{PARAGRAPH_CHARS}}}"
_ROWS = 3
#: Each pass over a table takes what one of its rows gives away.
_PASSES = 5


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs."""
    parts = F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(_PARAGRAPHS), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(F.trim(p))))


def _place(digest: Column, row: Column, row_cells: int) -> Column:
    """The cell of a digest in one row of a table; rows are numbered on."""
    return F.pmod(F.xxhash64(digest, row), F.lit(row_cells)) + row * row_cells


def _add_up(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and cell; cells in which everything cancels are left out."""
    return cells.groupBy(*keys, "cell").agg(F.sum("n").alias("n"), F.bit_xor("digests").alias("digests"), F.bit_xor("checks").alias("checks")) \
        .where("n <> 0 or digests <> 0")


def lookup_cells(digests: DataFrame, keys: Sequence[str], row_cells: int = ROW_CELLS) -> DataFrame:
    """keys, cell, n, digests, checks of the tables that hold each key's ``digest``, with sign ``n``."""
    places = F.array(*[_place(F.col("digest"), F.lit(row), row_cells) for row in range(_ROWS)])
    return _add_up(digests.select(*keys, "n", F.col("digest").alias("digests"), F.hash("digest").alias("checks"),
                                  F.explode(places).alias("cell")), keys)


def fingerprints(texts: DataFrame, key: str, digests: str) -> DataFrame:
    """key and fingerprint: of each cell in use its number, digests, exclusive or and check sum, in hexadecimal digits."""
    one = F.lit(1).cast("long").alias("n")
    cells = lookup_cells(texts.repartition(key).select(key, F.explode_outer(digests).alias("digest"), one), [key])
    text = F.concat_ws(":", F.hex("cell"), F.hex("n"), F.hex("digests"), F.hex(F.col("checks").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))))
    written = F.sort_array(F.collect_list(F.when(F.col("digests").isNotNull(), F.struct("cell", text.alias("text")))))
    return cells.groupBy(key).agg(F.array_join(F.transform(written, lambda c: c["text"]), " ").alias("fingerprint"))


def _peel(cells: DataFrame, keys: Sequence[str], row_cells: int) -> DataFrame:
    """The cells that are left, and every digest found as a row of its own, whose cell number is negative.

    A digest found in one row of the table leaves it and is taken out of the other two.
    """
    for turn in range(_PASSES):
        row = turn % _ROWS
        alone = F.col("cell").between(row * row_cells, (row + 1) * row_cells - 1) & (F.abs("n") == 1) & (F.hash("digests") == F.col("checks"))
        kept = F.lit(_ROWS)
        spread = cells.withColumn("at", F.explode(F.when(alone, F.array(*[F.lit(r) for r in range(_ROWS)])).otherwise(F.array(kept))))
        found, stays = F.col("at") == row, F.col("at") == kept
        cells = _add_up(spread.select(
            *keys, "digests", "checks", F.when(found | stays, F.col("n")).otherwise(-F.col("n")).alias("n"),
            F.when(stays, F.col("cell")).when(found, -1 - F.shiftrightunsigned("digests", 1))
            .otherwise(_place(F.col("digests"), F.col("at"), row_cells)).alias("cell")), keys)
    return cells


def _signed(digests: Column, n: int) -> Column:
    return F.transform(digests, lambda d: F.struct(d.alias("digest"), F.lit(n).cast("long").alias("n")))


def _compare(texts: DataFrame, key: str, own: str, versions: Sequence[str], summary: Sequence[Column]) -> DataFrame:
    """key, version and a ``summary`` of the peeled rows of each pair that differs.

    A version's cells are subtracted by adding its digests with the opposite sign.
    """
    keys, row_cells, done = [key, "version"], ROW_CELLS, []
    pairs = texts.repartition(key).withColumn("version", F.explode(F.array(*[F.lit(v) for v in versions])))
    while True:
        other = F.coalesce(*[F.when(F.col("version") == v, F.col(v)) for v in versions])
        signed = pairs.select(*keys, F.inline(F.concat(_signed(F.col(own), 1), _signed(other, -1))))
        peeled = _peel(lookup_cells(signed, keys, row_cells), keys, row_cells)
        compared = materialize(peeled.groupBy(*keys).agg(F.min(F.col("cell") < 0).alias("complete"), *summary))
        done.append(compared.where("complete").drop("complete"))
        failed = compared.where("not complete").select(*keys)
        if failed.isEmpty():
            return reduce(DataFrame.unionByName, done)
        row_cells *= GROWTH
        # A merge join leaves every text in one partition, as peeling needs it.
        pairs = texts.join(failed.hint("merge"), key)


def differing_digests(texts: DataFrame, key: str, own: str, versions: Sequence[str]) -> DataFrame:
    """key, version, only_own, only_version: digests of the paragraphs that one of two texts has and the other lacks.

    ``own`` and ``versions`` name columns of paragraph digests. Pairs that share
    everything have no row.
    """
    return _compare(texts, key, own, versions, [
        F.collect_list(F.when((F.col("cell") < 0) & (F.col("n") == n), F.col("digests"))).alias(name)
        for name, n in (("only_own", 1), ("only_version", -1))])


def likeness(texts: DataFrame, key: str, own: str, versions: Sequence[str]) -> DataFrame:
    """key and, named as its version, the share of all distinct paragraphs of two texts that both have."""
    differ = _compare(texts, key, own, versions, [F.count(F.lit(1)).alias("differ")]) \
        .groupBy(key).agg(*[F.sum(F.when(F.col("version") == v, F.col("differ"))).alias(f"differ_{v}") for v in versions])
    sizes = texts.select(key, *[(F.size(own) + F.size(v)).alias(v) for v in versions]).join(differ, key, "left")

    def share(version: str) -> Column:
        both = (F.col(version) - F.coalesce(f"differ_{version}", F.lit(0))) / 2
        return F.when(F.col(version) == 0, 1.0).otherwise(both / (F.col(version) - both)).alias(version)

    return sizes.select(key, *[share(v) for v in versions])
