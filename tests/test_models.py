"""Isolation forest laws, Shapley local accuracy and the rule-model counterfactual."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.operators.explain import shapley_values
from kestrel.operators.forest import (
    ForestSpec, _picked_cells, _tree_nodes, collect_models, compile_nodes, fit_forests, fit_nodes, long_scores, raw_scores, score_columns,
)
from kestrel.plans import models as models_plan
from kestrel.plans.models import search_specs

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    normal = rng.normal(0.5, 0.05, size=(3000, 3))
    outliers = rng.uniform(0.0, 1.0, size=(30, 3))
    outliers[:, 0] = rng.choice([0.0, 1.0], 30)
    rows = [(i, *map(float, x), 0) for i, x in enumerate(normal)]
    rows += [(3000 + i, *map(float, x), 1) for i, x in enumerate(outliers)]
    return spark.createDataFrame(rows, "row_id long, a double, b double, c double, planted int")


@pytest.fixture(scope="module")
def nodes(planted):
    spec = ForestSpec("m", n_trees=50, subsample=128, contamination=0.01, features=FEATURES)
    return fit_forests(planted, [spec]).toPandas()


def test_node_sizes_are_consistent(nodes):
    for _, tree in nodes.groupby("tree_id"):
        by_id = tree.set_index("node_id")
        leaves = tree[tree["feature"].isna()]
        assert leaves["size"].sum() == 128
        for nid, row in by_id[by_id["feature"].notna()].iterrows():
            assert by_id.loc[2 * nid + 1, "size"] + by_id.loc[2 * nid + 2, "size"] == row["size"]


def test_same_seed_same_nodes_under_any_partitioning(planted, nodes):
    spec = ForestSpec("m", n_trees=50, subsample=128, contamination=0.01, features=FEATURES)
    again = fit_forests(planted.repartition(7), [spec]).toPandas()
    key = ["tree_id", "node_id"]
    a = nodes.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert a[["tree_id", "node_id", "feature", "size"]].equals(b[["tree_id", "node_id", "feature", "size"]])
    assert np.allclose(a["threshold"].fillna(0), b["threshold"].fillna(0))
    assert np.allclose(a["offset"], b["offset"])


def test_a_model_is_the_same_alone_and_beside_others(planted, nodes):
    specs = [ForestSpec("other", n_trees=30, subsample=256, contamination=0.02, features=FEATURES[:2]),
             ForestSpec("m", n_trees=50, subsample=128, contamination=0.01, features=FEATURES)]
    key = ["tree_id", "node_id"]
    together = fit_nodes(planted, specs).where("model_id = 'm'").toPandas().sort_values(key, ignore_index=True)
    alone = nodes.sort_values(key, ignore_index=True)
    assert together[[*key, "feature", "size"]].equals(alone[[*key, "feature", "size"]])
    assert np.allclose(together["threshold"].fillna(0), alone["threshold"].fillna(0))


def test_searched_trees_take_their_share_of_the_whole_table(planted):
    specs = [replace(s, n_trees=5, features=FEATURES) for s in search_specs(3, n_rows=3030)]
    assert all(0.2 * 3030 <= s.subsample <= 3030 for s in specs)
    key = ["model_id", "tree_id", "node_id"]
    found = fit_nodes(planted, specs).toPandas().sort_values(key, ignore_index=True)
    roots = found[found["node_id"] == 0]
    assert len(roots) == 15 and roots["size"].tolist() == [s.subsample for s in specs for _ in range(5)]
    leaves = found[found["feature"].isna()].groupby(["model_id", "tree_id"])["size"].sum()
    assert leaves.tolist() == roots["size"].tolist()
    again = fit_nodes(planted.repartition(7), specs[1:]).toPandas().sort_values(key, ignore_index=True)
    assert again.equals(found[found["model_id"] != specs[0].model_id].reset_index(drop=True))


def test_trees_grown_by_level_split_the_rows_that_reach_each_node(planted, monkeypatch):
    from kestrel.operators import forest as forests, level_trees

    # Blocks of 700 rows: node ranges are merged from several tasks.
    monkeypatch.setattr(level_trees, "BLOCK_ROWS", 700)
    spec = ForestSpec("m", n_trees=4, subsample=2000, feature_share=0.67, features=FEATURES, large_share=True)
    odd = planted.withColumn("b", F.when(F.col("row_id") % 50 == 0, F.lit(float("nan"))).otherwise(F.col("b")))
    found = fit_nodes(odd, [spec]).toPandas()
    rows = level_trees.numbered(odd, "row_id", FEATURES).toPandas().sort_values("number")
    assert rows["number"].tolist() == list(range(3030))
    x = rows[["x0", "x1", "x2"]].to_numpy()
    trees = level_trees.plant([spec], FEATURES, 3030, lambda s, t: [s.seed, forests.hash_text(s.model_id), t])
    for tree, nodes in found.groupby("tree_id"):
        by_id, seen = nodes.set_index("node_id"), 0
        assert by_id["feature"].dropna().nunique() <= 2
        stack = [(0, np.flatnonzero(trees.taken(tree, np.arange(3030))), 0)]
        while stack:
            node, reach, depth = stack.pop()
            row, seen = by_id.loc[node], seen + 1
            assert row["size"] == len(reach) > 0
            if isinstance(row["feature"], str):
                column = x[reach, FEATURES.index(row["feature"])]
                assert np.nanmin(column) <= row["threshold"] < np.nanmax(column)
                left = column <= row["threshold"]
                stack += [(2 * node + 1, reach[left], depth + 1), (2 * node + 2, reach[~left], depth + 1)]
            else:
                assert depth == 11 or len(reach) == 1
        assert seen == len(nodes) and nodes["node_id"].max() > 2 ** 9


def test_node_ranges_are_found_without_a_look_at_every_row():
    from kestrel.operators import level_trees

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            found = super().__getitem__(at)
            Counted.read += np.size(found)
            return found

    rng, n = np.random.default_rng(5), 100_003
    x = np.column_stack([rng.lognormal(size=n), rng.integers(0, 3, n), rng.random(n)])
    x[:, 2] += x[:, 0]
    x[::97, 2] = np.nan
    number = rng.permutation(n)
    trees = level_trees.plant([ForestSpec("m", n_trees=3, subsample=80_000, features=FEATURES)], FEATURES, n, lambda s, t: [t])
    rows = level_trees.IndexedRows(number, x)
    rows.x = x.view(Counted)
    for depth in range(7):
        grown = []
        for tree in range(3):
            reach = np.flatnonzero(trees.taken(tree, number))
            assert len(reach) == 80_000
            node = np.zeros(len(reach), np.int64)
            for _ in range(depth):
                inner = trees.feature[tree, node] >= 0
                reach, node = reach[inner], node[inner]
                node = 2 * node + 2 - (x[reach, trees.feature[tree, node]] <= trees.threshold[tree, node])
            found, sizes, ends = rows.node_ranges(trees, tree)
            assert sorted(found) == sorted(set(node))
            for one, size, end in zip(found, sizes, ends):
                own = pd.DataFrame(x[reach[node == one]])
                assert size == len(own)
                np.testing.assert_array_equal(end, [*own.min(), *own.max()])
                if varying := [i for i in range(3) if end[i + 3] > end[i]]:
                    i = rng.choice(varying)
                    grown.append((tree, one, i, rng.uniform(end[i], end[i + 3])))
        trees.add_level(*map(np.array, zip(*grown)))
    # Seven levels of three trees with 80,000 rows and three inputs each.
    assert 0 < Counted.read < 0.1 * 7 * 3 * 80_000 * 3


def test_trees_draw_their_rows_independently():
    spec, rows, cells = ForestSpec("m", subsample=256, features=FEATURES), 50_000, 1 << 16
    picks = []
    for tree in range(60):
        first, step, n = _picked_cells(spec, tree, rows, cells)
        picks.append({(first + i * step) % cells for i in range(n)})
        assert len(picks[-1]) == n
    shared = [len(a & b) for i, a in enumerate(picks) for b in picks[:i]]
    expected = len(picks[0]) ** 2 / cells
    assert abs(np.mean(shared) - expected) < 0.5 * expected


def test_planted_outliers_score_higher_and_flag_share_holds(spark, planted, nodes):
    forest = collect_models(spark.createDataFrame(nodes))["m"]
    scored = raw_scores(planted, forest, FEATURES).withColumn("flag", (F.col("s") > forest.offset).cast("int"))
    means = {r.planted: r.m for r in scored.groupBy("planted").agg(F.avg("s").alias("m")).collect()}
    assert means[1] > means[0] + 0.1
    share = scored.agg(F.avg("flag")).first()[0]
    assert abs(share - 0.01) <= 1.0 / 3030 + 1e-9


def test_shapley_values_sum_to_score_minus_base(spark, planted, nodes):
    forest = collect_models(spark.createDataFrame(nodes))["m"]
    x = np.array([[0.5, 0.5, 0.5], [0.0, 0.9, 0.1], [1.0, 0.2, 0.7]])
    phi, base, full = shapley_values(forest, x)
    direct = forest.score(x) - forest.offset
    assert np.allclose(full, direct)
    assert np.allclose(phi.sum(axis=1), full - base)


def test_rule_model_counterfactual_flips_at_first_grid_step(spark):
    # Rule model: a record is anomalous iff a > 0.7; a tree splitting on a at 0.7 expresses it.
    import pandas as pd

    from kestrel.operators.forest import compile_nodes
    from kestrel.plans import explain as ex

    rule = pd.DataFrame({"model_id": ["r"] * 3, "tree_id": [0] * 3, "node_id": [0, 1, 2],
                         "parent_id": [None, 0, 0], "feature": ["a", None, None], "threshold": [0.7, None, None],
                         "size": [4, 2, 2]})
    forest = compile_nodes(rule, offset=0.0)
    # Leaf depths are equal, so shift the right leaf's size to make it shorter: anomalous when a > 0.7.
    forest.size[0, 2] = 1
    forest.size[0, 1] = 8
    s_normal = forest.score(np.array([[0.3]]))[0]
    s_anom = forest.score(np.array([[0.9]]))[0]
    forest.offset = (s_normal + s_anom) / 2
    flagged = spark.createDataFrame([(1, 0, 0.1, 0.9, 0.5, 0.5)],
                                    "row_id long, fraud_bool int, anomaly_score double, a double, b double, c double")
    medians = {"a": 0.3, "b": 0.5, "c": 0.5}
    row = ex.counterfactuals(flagged, medians, forest, names=["a", "b", "c"]).first()
    assert row.full_vector_flip_fraction == pytest.approx(0.34)
    assert row.easiest_feature_1 == "a" and row.easiest_feature_1_shift == pytest.approx(0.34)
    assert row.flip_fraction_a == pytest.approx(0.34)
    assert row.flip_fraction_b is None and row.flip_fraction_c is None
    assert row.easiest_feature_2 is None


def test_counterfactual_scan_equals_step_by_step_search(spark, planted, nodes):
    from kestrel.operators.explain import counterfactual_shifts

    forest = collect_models(spark.createDataFrame(nodes))["m"]
    rng = np.random.default_rng(3)
    # Records far from the centre (most flagged), one at the centre and one with a NaN input.
    x = np.vstack([rng.uniform(0.0, 1.0, size=(40, 3)), [[0.5, 0.5, 0.5]], [[np.nan, 0.9, 0.1]]])
    med = np.array([0.5, 0.5, 0.5])
    full, single = counterfactual_shifts(forest, x, med, 50, chunk=7)
    for i, rec in enumerate(x):
        def first(move):
            for k in range(1, 51):
                t = k / 50
                if forest.score(move(t)[None, :])[0] - forest.offset <= 0:
                    return t
            return np.nan
        expect_full = first(lambda t: rec + t * (med - rec))
        assert np.array_equal([full[i]], [expect_full], equal_nan=True)
        for j in range(3):
            def alone(t, j=j):
                moved = rec.copy()
                moved[j] = rec[j] + t * (med[j] - rec[j])
                return moved
            assert np.array_equal([single[i, j]], [first(alone)], equal_nan=True)


def test_counterfactual_summary_matches_pandas_over_the_scan(spark, sf0001):
    from kestrel.plans import explain as ex
    from kestrel.plans.models import MODEL_INPUTS

    scan = ex.counterfactual_scan(spark, sf0001).toPandas()
    summary = ex.counterfactual_summary(spark, sf0001).toPandas().set_index("scope")
    cols = {"full_vector": "full_vector_flip_fraction", "easiest_single": "easiest_feature_1_shift"}
    cols.update({n: f"flip_fraction_{n}" for n in MODEL_INPUTS})
    assert list(summary.index) == list(cols)
    for scope, col in cols.items():
        shifts = scan[col].dropna()
        row = summary.loc[scope]
        assert row["records"] == len(scan)
        assert row["achievable"] == len(shifts)
        if len(shifts):
            assert row["mean_shift"] == pytest.approx(shifts.mean())
            assert row["median_shift"] == pytest.approx(shifts.median())
        else:
            assert np.isnan(row["median_shift"]) or row["median_shift"] is None


def test_long_scores_score_every_row_once(spark, planted, nodes):
    models = collect_models(spark.createDataFrame(nodes))
    long = long_scores(score_columns(planted.repartition(4), models, FEATURES), list(models), ["row_id"])
    assert long._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert long.count() == planted.count()


def test_attributions_of_many_records_need_little_memory():
    rng, names = np.random.default_rng(2), list("abcdefg")
    x = rng.random((8192, 7))
    spec = ForestSpec("m", features=names)
    forest = compile_nodes(pd.concat([_tree_nodes(pd.DataFrame(x[t * 256:][:256], columns=names), spec, t, 8) for t in range(4)]))
    tracemalloc.start()
    phi, base, full = shapley_values(forest, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(full, forest.score(x) - forest.offset) and np.allclose(phi.sum(axis=1), full - base)
    # The scores of all coalitions take 128 doubles a record; trees add next to nothing to them.
    assert peak < 6 * 128 * 8 * len(x)


def test_holdout_ranks_only_the_order_of_the_rows(spark, monkeypatch):
    ranked, sums = [], models_plan.running_sums
    monkeypatch.setattr(models_plan, "running_sums", lambda rows, *a, **k: ranked.append(rows.columns) or sums(rows, *a, **k))
    rows = spark.createDataFrame([(i, i % 3, "long text") for i in range(11)], "row_id long, applied_at int, note string")
    split = {r["row_id"]: r["split"] for r in models_plan.holdout_rows(rows).collect()}
    latest = sorted(range(11), key=lambda i: (i % 3, i))[8:]
    assert split == {i: "holdout" if i in latest else "train" for i in range(11)}
    assert "note" not in ranked[0]
    assert {r["split"] for r in models_plan.holdout_rows(rows.limit(1)).collect()} == {"holdout"}
