"""Biometric model jobs: same-or-different pair verification on embeddings and a
texture-histogram liveness classifier, both trained with Spark MLlib."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.random import uniform
from kestrel.operators.ordered import auc_by, running_sums
from kestrel.plans.samples import stratified_rows
from kestrel.session import materialize
from kestrel.sources.tables import read_table

SEED = 42
MAX_COMPONENTS = 150
TRAIN_SHARE = 0.75
LBP_POINTS = 24
LBP_RADIUS = 3
FOREST_TREES = 200
PAIR_NEIGHBOURS = 4


def embedding_pairs(emb: DataFrame, seed: int = SEED, neighbours: int = PAIR_NEIGHBOURS) -> DataFrame:
    """Seeded pairs: 'same' within a label, 'different' across labels, in equal numbers.

    Vectors are ranked by a seeded hash within their label and, separately,
    over all rows; each vector is paired with the next ``neighbours`` vectors
    of each order (same pairs from the label order, different pairs from the
    global order when the labels differ). So every vector joins a bounded
    number of pairs, never all pairs of its label, and ranks come from
    range-partitioned running counts, so a label holding a third of all rows
    is still spread over many tasks.

    A vector without a label, without an embedding or with a missing
    component cannot form a labelled pair and is left out; pairs need
    embeddings of equal length.
    """
    usable = emb.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()
                       & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)))
    keyed = usable.select("vec_id", "label", "embedding", uniform(seed, 0, F.col("vec_id")).alias("_u"),
                       uniform(seed, 1, F.col("vec_id")).alias("_g"), F.lit(1).alias("_one"))
    steps = F.sequence(F.lit(1), F.lit(neighbours))

    def neighbour_pairs(ranked: DataFrame, keys: list[str]) -> DataFrame:
        a = ranked.select(*keys, "_r", F.explode(steps).alias("_d"), F.col("vec_id").alias("vec_id_a"),
                          F.col("label").alias("_la"), F.col("embedding").alias("_ea")) \
            .select(*keys, (F.col("_r") + F.col("_d")).alias("_rb"), "vec_id_a", "_la", "_ea")
        b = ranked.select(*keys, F.col("_r").alias("_rb"), F.col("vec_id").alias("vec_id_b"),
                          F.col("label").alias("_lb"), F.col("embedding").alias("_eb"))
        return a.join(b, [*keys, "_rb"], "inner")

    by_label = running_sums(keyed, ["label"], ["_u", "vec_id"], ["_one"]).withColumnRenamed("cum__one", "_r")
    same = neighbour_pairs(by_label, ["label"]).select("vec_id_a", "vec_id_b", "_ea", "_eb",
                                                       F.lit(1).alias("true_label"))
    glob = running_sums(keyed, [], ["_g", "vec_id"], ["_one"]).withColumnRenamed("cum__one", "_r")
    diff = neighbour_pairs(glob, []).where(~F.col("_la").eqNullSafe(F.col("_lb"))) \
        .select("vec_id_a", "vec_id_b", "_ea", "_eb", F.lit(0).alias("true_label"))
    pairs = same.unionByName(diff).where(F.size("_ea") == F.size("_eb")).withColumn(
        "_p", uniform(seed, 2, F.col("vec_id_a"), F.col("vec_id_b")))
    counts = pairs.groupBy("true_label").count().agg(F.min("count").alias("_m"))
    ranked = running_sums(pairs.withColumn("_one", F.lit(1)), ["true_label"], ["_p", "vec_id_a", "vec_id_b"],
                          ["_one"])
    balanced = ranked.crossJoin(F.broadcast(counts)).where(F.col("cum__one") <= F.col("_m"))
    return balanced.select("vec_id_a", "vec_id_b", "true_label",
                           F.zip_with("_ea", "_eb", lambda x, y: F.abs(x - y).cast("double")).alias("_diff"),
                           uniform(seed, 3, F.col("vec_id_a"), F.col("vec_id_b")).alias("_split"))


def pair_verification(emb: DataFrame, seed: int = SEED) -> DataFrame:
    """Train on 75 % of the pairs, score the 25 % holdout: |a-b| -> whitened PCA -> logistic model."""
    pairs = embedding_pairs(emb, seed).withColumn("features_raw", array_to_vector("_diff")) \
        .checkpoint(eager=True)
    dims = len(pairs.select("_diff").first()[0])
    k = min(MAX_COMPONENTS, dims)
    train = pairs.where(F.col("_split") < TRAIN_SHARE)
    holdout = pairs.where(F.col("_split") >= TRAIN_SHARE)
    model = Pipeline(stages=[
        PCA(k=k, inputCol="features_raw", outputCol="pcs"),
        StandardScaler(withMean=True, withStd=True, inputCol="pcs", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="true_label", maxIter=100, regParam=0.05),
    ]).fit(train)
    scored = model.transform(holdout)
    score = vector_to_array("probability").getItem(1)
    return scored.select("vec_id_a", "vec_id_b", F.col("true_label").cast("int"),
                         score.alias("predicted_match_score"),
                         (score >= 0.5).cast("int").alias("predicted_match"))


def pair_verification_model(spark: SparkSession, folder: str) -> DataFrame:
    """Same-or-different verifier on embedding pairs, holdout scores."""
    return pair_verification(read_table(spark, folder, "embeddings"))


def pair_verification_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact holdout AUC of the pair verifier."""
    scored = pair_verification_model(spark, folder)
    return auc_by(scored, [], "predicted_match_score", "true_label")


def lbp_histogram(image: np.ndarray, points: int = LBP_POINTS, radius: int = LBP_RADIUS) -> np.ndarray:
    """Normalised histogram of rotation-invariant uniform local binary patterns (points + 2 bins).

    Neighbours on the circle are sampled with bilinear interpolation; a
    pattern with at most two 0/1 transitions is labelled by its count of ones,
    every other pattern shares the last bin.
    """
    h, w = image.shape
    ys, xs = np.mgrid[radius:h - radius, radius:w - radius]
    centre = image[radius:h - radius, radius:w - radius]
    angles = 2 * np.pi * np.arange(points) / points
    bits = []
    for a in angles:
        y = ys - radius * np.sin(a)
        x = xs + radius * np.cos(a)
        y0, x0 = np.floor(y).astype(int), np.floor(x).astype(int)
        y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
        fy, fx = y - y0, x - x0
        v = (image[y0, x0] * (1 - fy) * (1 - fx) + image[y0, x1] * (1 - fy) * fx
             + image[y1, x0] * fy * (1 - fx) + image[y1, x1] * fy * fx)
        bits.append(v >= centre)
    bits = np.stack(bits, axis=0).astype(np.int8)
    transitions = np.abs(np.diff(np.concatenate([bits, bits[:1]], axis=0), axis=0)).sum(axis=0)
    ones = bits.sum(axis=0)
    labels = np.where(transitions <= 2, ones, points + 1)
    hist = np.bincount(labels.ravel(), minlength=points + 2).astype("float64")
    return hist / max(hist.sum(), 1.0)


def texture_features(images: DataFrame, size_col: str = "side") -> DataFrame:
    """Add ``features``: the LBP histogram of each image (pixels as a flat array), in Arrow batches."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def lbp(pixels: pd.Series, side: pd.Series) -> pd.Series:
        out = []
        for px, s in zip(pixels, side):
            img = np.asarray(px, dtype="float64").reshape(int(s), int(s))
            out.append(lbp_histogram(img).tolist())
        return pd.Series(out)

    return images.withColumn("features", array_to_vector(lbp(F.col("pixels"), F.col(size_col))))


def liveness_classifier(images: DataFrame, seed: int = SEED) -> DataFrame:
    """200-tree random forest on texture histograms; stratified 75/25 split; test-set scores."""
    # Stored without the pixels: the histograms are all that the model reads, and the stored size tells Spark how to join them.
    feats = materialize(texture_features(images).select("image_index", "true_label", "features"))
    split = stratified_rows(feats.select("image_index", "true_label"), "image_index", "true_label", seed=seed)
    # Trees draw rows by partition and place: a fixed order gives the same forest however the images are stored.
    order = ["true_label", uniform(seed, 1, F.col("image_index")), "image_index"]
    parts = int(images.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = feats.join(split.select("image_index", "split"), "image_index", "inner") \
        .repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = RandomForestClassifier(featuresCol="features", labelCol="true_label", numTrees=FOREST_TREES,
                                   seed=seed).fit(train.withColumn("true_label", F.col("true_label").cast("double")))
    scored = model.transform(test)
    score = vector_to_array("probability").getItem(1)
    return scored.select("image_index", F.col("true_label").cast("int"), score.alias("predicted_liveness_score"),
                         (score >= 0.5).cast("int").alias("predicted_real"))
