"""What analysts look up: the score search, explained case files and combined risks."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from kestrel.functions.scores import COMPOSITE
from kestrel.plans import explain, search
from kestrel.plans.features import behavioral_feature_build
from kestrel.sources.tables import read_table


@pytest.fixture(scope="module")
def stored(spark, sf0001, tmp_path_factory):
    feats = behavioral_feature_build(spark, sf0001).cache()
    path = f"{tmp_path_factory.mktemp('search')}/scores"
    search.store_scores(feats, path)
    return feats.toPandas(), path


def test_search_finds_all_matches_in_order(spark, stored):
    feats, path = stored
    limit = feats[COMPOSITE].quantile(0.9)
    low, high = feats[COMPOSITE].quantile(0.5), feats[COMPOSITE].quantile(0.97)
    for only in (False, True):
        want = feats[feats[COMPOSITE].between(low, high) & ((feats[COMPOSITE] > limit) | (not only))]
        want = want.sort_values([COMPOSITE, "row_id"], ascending=[False, True])["row_id"].tolist()
        assert [r["row_id"] for r in search.search_scores(spark, path, low, high, only).collect()] == want
    some = int(feats["row_id"][0])
    assert [r["row_id"] for r in search.search_scores(spark, path, row_id=some).collect()] == [some]
    assert search.search_scores(spark, path, row_id=-5).count() == 0
    assert search.search_scores(spark, path).count() == len(feats)


def test_search_by_score_reads_its_bands_only(spark, stored):
    _, path = stored
    found = search.search_scores(spark, path, 0.3, 0.32)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(band" in plan and "(band" in plan.split("PartitionFilters")[1][:200]


def test_case_files_hold_every_flagged_application_once(spark, sf0001):
    files = explain.explained_case_file(spark, sf0001).toPandas()
    assert len(files) and files["row_id"].is_unique and (files["anomaly_score"] > 0).all()
    values = files[[f"top_driver_{r}_value" for r in (1, 2, 3)]].abs()
    assert (values.diff(axis=1).iloc[:, 1:] <= 1e-12).all().all()
    claims = read_table(spark, sf0001, "identity_claims").groupBy("applicant_id").agg(F.max("case_id")).collect()
    latest = {r[0]: r[1] for r in claims}
    for row in files.itertuples():
        assert latest.get(f"AP-{row.row_id}", None) == (None if row.case_id != row.case_id else row.case_id)
    reviews = {r[0]: r[1] for r in read_table(spark, sf0001, "analyst_reviews").groupBy("row_id").count().collect()}
    assert files["n_reviews"].tolist() == [reviews.get(i, 0) for i in files["row_id"]]
