"""Fingerprints: what they recover equals the difference of the texts' paragraph sets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kestrel.llm.fingerprints import differing_digests, fingerprints, likeness, paragraph_digests


def digests(spark, texts: list[tuple]):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(texts)], "id long, a string, b string")
    return rows.select("id", paragraph_digests(F.col("a")).alias("a"), paragraph_digests(F.col("b")).alias("b"))


def test_recovers_what_differs_at_every_size(spark):
    draw = random.Random(3)
    lines = [f"line {i}" for i in range(9000)]
    texts = []
    for size, changes in ((3, 1), (40, 2), (40, 30), (400, 300), (4000, 4000)):
        kept = draw.sample(lines, size)
        texts.append(("\n".join(kept), "\n".join(kept[changes:] + [f"new {i}" for i in range(changes)])))
    texts += [("", None), ("", "a"), ("a\n\nb\nb", "b\na"), ("é" * 5000, "é" * 5000 + "!")]
    rows = digests(spark, texts)
    sets = {r["id"]: (set(r["a"]), set(r["b"])) for r in rows.collect()}
    found = {r["id"]: (set(r["only_own"]), set(r["only_version"])) for r in differing_digests(rows, "id", "a", ["b"]).collect()}
    assert found == {i: (a - b, b - a) for i, (a, b) in sets.items() if a != b}
    near = likeness(rows, "id", "a", ["a", "b"]).collect()
    assert {r["a"] for r in near} == {1.0}
    assert {r["id"]: r["b"] for r in near} == {i: len(a & b) / len(a | b) if a | b else 1.0 for i, (a, b) in sets.items()}


def test_equal_texts_have_equal_fingerprints(spark):
    rows = digests(spark, [("one\ntwo", ""), ("one\ntwo", ""), ("one\nthree", ""), (None, "")])
    text = {r["id"]: r["fingerprint"] for r in fingerprints(rows, "id", "a").collect()}
    assert text[0] == text[1] != text[2] and text[3] == ""


def test_empty_table(spark):
    rows = digests(spark, [("a", "b")]).where("false")
    assert likeness(rows, "id", "a", ["b"]).count() == fingerprints(rows, "id", "a").count() == 0
