"""Hard negatives against a search that scores every pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm.hard_negatives import SortedLists, Window, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, positive_id string"


def expected(rows: list[tuple], every: int) -> set[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(np.float64)).astype(np.int64)
    found = set()
    for a in np.flatnonzero(ids % every == 0):
        score = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(fits[:3], 1)}
    return {tuple(int(v) for v in row) for row in found}


def test_equals_a_full_search(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in (centres[i % 6] + rng.normal(size=8) * 0.7).round(1)], i % 4, "x") for i in range(600)]
    rows += [(600 + i, rows[0][1], i % 4, "x") for i in range(40)]  # a group of equal vectors: ties
    odd = [(900, None, 1, "x"), (910, [1.0, None] * 4, 1, "x"), (920, [float("nan")] * 8, 1, "x"),
           (930, [float("inf")] * 8, 2, "x"), (940, [1.0] * 8, None, "x"), (950, [], 1, "x"), (960, [1.0], 1, "x"), (None, [1.0] * 8, 1, "x")]
    table = spark.createDataFrame(rows + rows[:3] + odd, SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_components=1000)
    assert {tuple(r) for r in found.collect()} == expected(rows, 10)


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_search_stops_before_it_has_seen_all():
    """The best candidates are on top of the lists, so the lists are never read to their ends."""
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.uniform(-9, 9, size=(4000, 3)))
    vectors[7] = vectors[11] = 50
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    lists = SortedLists(np.arange(4000), vectors)
    lists.vectors = lists.vectors.view(Counted)
    (ids, scores), = lists.search(np.array([1.0, 2.0, 1.0]), np.ones(4000, bool), [Window(-np.inf, np.inf, 2)])
    assert list(ids) == [7, 11] and list(scores) == [200, 200]
    assert sum(scored) < 1000
