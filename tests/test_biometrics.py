"""Embedding pairs are bounded, balanced and built from usable vectors only."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from kestrel.plans.biometrics import PAIR_NEIGHBOURS, embedding_pairs, liveness_classifier
from kestrel.sources.tables import read_table


def test_pairs_skip_unusable_vectors_and_stay_balanced(spark, odd):
    emb = read_table(spark, odd, "embeddings")
    pairs = embedding_pairs(emb).cache()
    usable = emb.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).select("vec_id", "label")
    ids = pairs.select(F.col("vec_id_a").alias("vec_id")).union(pairs.select(F.col("vec_id_b").alias("vec_id")))
    assert ids.join(usable, "vec_id", "left_anti").count() == 0
    counts = {r["true_label"]: r["count"] for r in pairs.groupBy("true_label").count().collect()}
    assert counts[0] == counts[1] > 0
    # Every vector opens at most PAIR_NEIGHBOURS pairs per order: never all pairs of a label.
    per_vector = pairs.groupBy("vec_id_a").count().agg(F.max("count")).first()[0]
    assert per_vector <= 2 * PAIR_NEIGHBOURS
    labels = dict(usable.rdd.map(lambda r: (r["vec_id"], r["label"])).collect())
    for r in pairs.select("vec_id_a", "vec_id_b", "true_label").collect():
        assert (labels[r["vec_id_a"]] == labels[r["vec_id_b"]]) == (r["true_label"] == 1)


def test_liveness_classifier_trains_on_histograms_without_their_images(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # Noise made up for the test stands in for face images.
    images = spark.createDataFrame([(i, i % 2, rng.random(144).tolist(), 12) for i in range(40)],
                                   "image_index long, true_label int, pixels array<double>, side int")
    trained, fit = [], RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, rows: trained.append(rows.columns) or fit(self, rows))
    assert liveness_classifier(images).count() == 10
    assert len(trained) == 1 and "features" in trained[0] and "pixels" not in trained[0]
