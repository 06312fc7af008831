"""Labelled-field parsing and gestalt similarity."""

from __future__ import annotations

import difflib

import pytest
from pyspark.sql import functions as F

from kestrel.functions.text import gestalt_ratio, labelled_field, name_similarity


def test_last_labelled_line_wins_and_is_trimmed(spark):
    texts = ["Name: Old Name\nID Number: X1\n  name :  Ana Lúcia  \njunk", None, "no labels here",
             "ID NUMBER:ZZ9\nNAME:Bo"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    rows = df.select("i", labelled_field(F.col("t"), "name").alias("n"),
                     labelled_field(F.col("t"), "id number").alias("d")).orderBy("i").collect()
    assert [(r.n, r.d) for r in rows] == [("Ana Lúcia", "X1"), ("", ""), ("", ""), ("Bo", "ZZ9")]


@pytest.mark.parametrize("a,b", [("Maria", "maria"), ("Jon Smith", "John Smyth"), ("", ""), ("abc", ""),
                                 ("Kespia Halkesør", "Kespia Halkesor")])
def test_gestalt_ratio_matches_difflib(a, b):
    want = 1.0 if not a and not b else difflib.SequenceMatcher(None, a.lower(), b.lower(), autojunk=False).ratio()
    assert gestalt_ratio(a, b) == pytest.approx(want)


def test_name_similarity_udf_reads_null_as_empty(spark):
    df = spark.createDataFrame([("Ana", None), ("Ana", "ana"), (None, None)], "a string, b string")
    got = [r.s for r in df.select(name_similarity("a", "b").alias("s")).collect()]
    assert got == [0.0, 1.0, 1.0]
