"""Near-duplicate embeddings by a forest of random projection trees.

Each tree halves the vectors again and again at the middle of a random
direction; those close to the border go to both sides, so that neighbours are
rarely parted, and hardly ever in all trees. Vectors that share a leaf are
compared exactly, a large leaf in pairs of blocks. Leaves pass on only who is
connected, not every pair, and the connected components of that are the groups.
Equal vectors pass through the trees as one that counts for all of them.

All links lie within components. So links are counted by comparing each
component's members once more, block against block: a group that holds a third
of all vectors is spread over many tasks and yields counts, never pairs.

The trees' directions come from a seed and their borders from a bounded sample;
every vector passes through every tree. The more alike all vectors are and the
deeper the trees, the more often a tree parts neighbours. So trees are added until
they bring together enough trial pairs, made from the sample with a cosine of just
the threshold; where that would cost more than comparing all vectors, all are compared.

Defined results: vectors that are null, zero or hold null or non-finite numbers
link with nothing; vectors of different lengths are not compared; rows repeated
with the same id count once; null ids are left out; an empty table gives no
rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import Groups, component_blocks, pair_blocks
from kestrel.operators.components import connected_components
from kestrel.session import materialize

#: The least number of trees.
TREES = 8
#: Share of pairs at the threshold that must meet in a leaf.
RECALL = 0.99
_TRIAL_PAIRS = 2000
LEAF_VECTORS = 1000
#: Vectors from which the borders are read.
SAMPLE_VECTORS = 20_000
#: Share of a node's vectors that goes to both sides.
SPILL = 0.1
_BLOCK_VECTORS = 2000
#: Vectors a leaf may hold on average before it is compared in blocks.
_LEAF_AT_MOST = 4000


class Tree:
    """Borders of one tree: a node sends a vector left up to ``high`` and right from ``low`` on."""

    def __init__(self, sample: np.ndarray, depth: int, spill: float, seed: int):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(2 ** depth, sample.shape[1])).astype(np.float32)
        self.low, self.high = np.zeros(2 ** depth), np.zeros(2 ** depth)
        self.depth = depth
        inside = {1: np.arange(len(sample))}
        for node in range(1, 2 ** depth):
            rows = inside.pop(node)
            at = sample[rows] @ self.directions[node]
            if len(at):
                self.low[node], self.high[node] = np.quantile(at, [0.5 - spill / 2, 0.5 + spill / 2])
            inside[2 * node], inside[2 * node + 1] = rows[at <= self.high[node]], rows[at >= self.low[node]]

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they are in; a row may be in several."""
        rows, nodes = np.arange(len(x)), np.ones(len(x), np.int64)
        for _ in range(self.depth):
            at = np.einsum("ij,ij->i", x[rows], self.directions[nodes])
            left, right = at <= self.high[nodes], at >= self.low[nodes]
            rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes


def _unit(vectors) -> np.ndarray:
    x = np.stack([np.frombuffer(v, np.float64) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def trial_pairs(sample: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the sample, each with one whose cosine is the threshold, moved towards another vector."""
    x = sample[:_TRIAL_PAIRS]
    aside = np.roll(x, 1, axis=0)
    aside = aside - (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    return x, threshold * x + np.sqrt(max(0.0, 1 - threshold ** 2)) * aside


def plant(sample: np.ndarray, n: int, leaf: int, threshold: float, seed: int, trees: int = TREES) -> list[Tree]:
    """Trees for ``n`` vectors that bring together ``RECALL`` of the pairs at the threshold; one without borders compares all."""
    depth = min(max(0, int(np.ceil(np.log2(n / leaf)))), int(np.log2(len(sample))))
    compared = n * (1 + SPILL) ** depth * ((1 + SPILL) / 2) ** depth  # by each vector in one tree
    planted, (x, y) = [], trial_pairs(sample, threshold)
    met = np.zeros(len(x), bool)
    while depth and (len(planted) < trees or met.mean() < RECALL):
        if (len(planted) + 1) * compared > 2 * n:  # pairs of blocks compare all vectors about twice
            depth = 0
            break
        planted.append(Tree(sample, depth, SPILL, seed + len(planted)))
        (rows, nodes), (others, their_nodes) = planted[-1].leaves(x), planted[-1].leaves(y)
        met[np.intersect1d(nodes * len(x) + rows, their_nodes * len(x) + others) % len(x)] = True
    return planted if depth else [Tree(sample, 0, SPILL, seed)]


def _connected(threshold: float):
    """Of vectors in a leaf, each linked one with the smallest it is connected to."""
    def connected(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("id", ignore_index=True)
        x, groups = _unit(leaf["vector"]), Groups(len(leaf))
        for start in range(0, len(x), _BLOCK_VECTORS):
            near = x[start:start + _BLOCK_VECTORS] @ x.T >= threshold
            for i in np.flatnonzero(near.sum(axis=1) > 1):
                groups.join(np.flatnonzero(near[i]))
        linked = groups.names != np.arange(len(x))
        ids = leaf["id"].to_numpy()
        return pd.DataFrame({"a": ids[linked], "b": ids[groups.names[linked]]})

    return connected


def _link_counts(threshold: float):
    """Links of each vector within a pair of blocks of its component."""
    def counted(pair: pd.DataFrame) -> pd.DataFrame:
        x, same = _unit(pair["vector"]), pair["i"].iloc[0] == pair["j"].iloc[0]
        block, copies, n = pair["block"].to_numpy(), pair["copies"].to_numpy(), np.zeros(len(pair), np.int64)
        for start in range(0, len(x), _BLOCK_VECTORS):
            near = x[start:start + _BLOCK_VECTORS] @ x.T >= threshold
            if not same:
                near &= block[start:start + _BLOCK_VECTORS, None] != block
            n[start:start + _BLOCK_VECTORS] = near @ copies
        return pd.DataFrame({"id": pair["id"], "n": n - same})

    return counted


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, trees: int = TREES, leaf: int = LEAF_VECTORS,
                           id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 11) -> DataFrame:
    """Per vector: vec_id, n_links, component_id, kept (cosine >= threshold)."""
    spark = vectors.sparkSession
    given = materialize(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("given"))
                        .where("id is not null").dropDuplicates(["id"]))
    usable = materialize(given.mapInArrow(_usable, "id long, vector binary, digest binary"))
    equal = materialize(usable.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    distinct = materialize(usable.join(equal, F.col("id") == F.col("first")).select("id", "vector", "copies"))
    links = None
    for length, n in distinct.groupBy(F.length("vector")).count().collect():
        same = distinct.where(F.length("vector") == length).select("id", "vector")
        sample = _unit(same.orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).toPandas()["vector"])
        forest = plant(sample, n, leaf, threshold, seed, trees)
        sent = spark.sparkContext.broadcast(forest)

        def planted(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _BLOCK_VECTORS):
                    part = batch.slice(start, _BLOCK_VECTORS)
                    x = _unit(part.column(1).to_pylist())
                    for number, tree in enumerate(sent.value):
                        rows, nodes = tree.leaves(x)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), number, np.int32)), pa.array(nodes),
                             *(c.take(pa.array(rows)) for c in part.columns)], names=["tree", "leaf", "id", "vector"])

        blocks = max(1, int(np.ceil(n * ((1 + SPILL) / 2) ** forest[0].depth / _LEAF_AT_MOST)))
        found = pair_blocks(same.mapInArrow(planted, "tree int, leaf long, id long, vector binary"), F.lit(blocks)) \
            .groupBy("tree", "leaf", "i", "j").applyInPandas(_connected(threshold), "a long, b long")
        links = found if links is None else links.unionByName(found)
    if links is None:
        return given.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    groups = materialize(connected_components(links))
    members = component_blocks(groups.withColumn("one", F.lit(1)), "one", _BLOCK_VECTORS).join(distinct, "id")
    counts = members.groupBy("component", "i", "j").applyInPandas(_link_counts(threshold), "id long, n long") \
        .groupBy("id").agg(F.sum("n").alias("n"))
    found = equal.withColumnRenamed("first", "id").join(groups, "id", "left").join(counts, "id", "left").select(
        "digest", F.coalesce("n", F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    of_vector = usable.select("id", "digest").join(found, "digest").drop("digest")
    component = F.coalesce("component", "id")
    return given.select("id").join(of_vector, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"))


def _usable(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors a cosine exists for, in double precision."""
    for batch in batches:
        kept = [(i, x.tobytes()) for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                if v and None not in v and np.isfinite(x := np.array(v, np.float64)).all() and x.any()]
        ids, data = [k[0] for k in kept], [k[1] for k in kept]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(data, pa.binary()), pa.array([md5(d).digest() for d in data], pa.binary())],
            names=["id", "vector", "digest"])
