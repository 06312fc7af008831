"""The stored champion: scoring runs load it, fit nothing, and may be split or repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators.dedupe import merge_lines
from kestrel.plans import champion as C
from kestrel.sources.keyed import merge_keyed, part_folders, read_keyed
from kestrel.sources.tables import APPLICATION_COLUMNS, applications


@pytest.fixture(scope="module")
def delivery(spark, sf0001, tmp_path_factory):
    """Old lines' model and the lines delivered after them."""
    base = str(tmp_path_factory.mktemp("champion"))
    lines = applications(spark, sf0001).select(*APPLICATION_COLUMNS)
    old = F.col("ingested_at") < F.lit(C.DELIVERED_FROM).cast("timestamp")
    version = C.fit_version(merge_lines(None, lines.where(old)), f"{base}/models")
    with pytest.raises(FileNotFoundError):
        C.load_model(spark, f"{base}/models")
    C.promote(spark, f"{base}/models", version)
    return base, lines.where(old), lines.where(~old)


def test_split_and_repeated_deliveries_give_the_same_scores(spark, delivery, monkeypatch):
    base, old, new = delivery
    model = C.load_model(spark, f"{base}/models")
    monkeypatch.setattr(C, "fit_forests", None)  # a scoring run must not fit anything
    monkeypatch.setattr(C, "fitted_statistics", None)
    results = []
    for runs in (1, 3):
        current, scores = f"{base}/current{runs}", f"{base}/scores{runs}"
        merge_keyed(old, current, "row_id", "old", merge_lines)
        for i in range(runs):
            part = new.where(F.pmod(F.hash("ingested_at"), F.lit(runs)) == i)
            C.score_delivery(part, str(i), current, scores, model)
            assert C.score_delivery(part, str(i), current, scores, model) == 0
        results.append({r["row_id"]: tuple(r) for r in read_keyed(spark, scores).select("row_id", *sorted(
            c for c in read_keyed(spark, scores).columns if c != "row_id")).collect()})
    assert results[0] == results[1]
    assert set(results[0]) == {r["row_id"] for r in new.select("row_id").collect()}


def test_values_follow_the_stored_statistics(spark, delivery):
    base, _, new = delivery
    model = C.load_model(spark, f"{base}/models")
    stats = model.statistics.first().asDict()
    row = new.where("velocity_6h > 0 and velocity_24h > 0 and velocity_4w > 0").limit(1)
    line, scored = row.first(), C.score_applications(row, model).first()
    lo, hi = stats["_lo_session_velocity_score"], stats["_hi_session_velocity_score"]
    x = 0.5 * line["velocity_6h"] + 0.3 * line["velocity_24h"] + 0.2 * line["velocity_4w"]
    assert scored["session_velocity_score"] == pytest.approx(min(max((x - lo) / (hi - lo), 0), 1))
    assert scored["flagged_anomaly"] == int(scored["anomaly_score"] > 0)


def test_a_small_batch_rewrites_one_part(spark, tmp_path):
    table, rows = str(tmp_path / "keyed"), spark.range(500).selectExpr("id as row_id", "0 as v")
    merge_keyed(rows, table, "row_id", "all", C.replace_rows, parts=8)
    before = part_folders(spark, table)
    one = spark.createDataFrame([(7, 1)], "row_id long, v int")
    assert merge_keyed(one, table, "row_id", "one", C.replace_rows) == 1
    assert merge_keyed(one, table, "row_id", "one", C.replace_rows) == 0
    after = part_folders(spark, table)
    assert len(before) == 8 and sum(before[p] != after[p] for p in before) == 1
    assert read_keyed(spark, table).agg(F.count("v"), F.sum("v")).first() == (500, 1)
    found = read_keyed(spark, table, F.lit(7).cast("long"))
    assert found.count() < 200 and found.where("row_id = 7").first()["v"] == 1


def test_retraining_keeps_the_champion_and_stores_a_candidate(spark, sf0001, delivery):
    store = f"{delivery[0]}/models"
    champion = C.champion_version(spark, store)
    rows = {r["model"]: r for r in C.drift_triggered_retrain(spark, sf0001, store).collect()}
    assert set(rows) == {"champion", "candidate"} and C.champion_version(spark, store) == champion
    assert rows["candidate"]["auc_delta"] == pytest.approx(rows["candidate"]["auc"] - rows["champion"]["auc"])
