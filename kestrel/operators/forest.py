"""Isolation forest stored and scored as a table of tree nodes.

Fit: every tree draws its subsample from (seed, model, tree) and row hashes
alone, so a model depends neither on partitioning nor on what else is fitted
in the same call. Rows are hashed into about as many cells as there are rows,
each tree picks cells of its own, and each (model, tree) group fits in pandas:
at most a few hundred rows per group, whatever the table size. Trees that each
take a large share of the table are grown level by level (``level_trees``); only
a table of at most one block of rows is sent whole to tasks that grow such trees.

Nodes are numbered heap-style (root 0, children 2i+1 and 2i+2; a value goes
left iff it is <= the threshold), so the node table alone defines the tree.

Score: the node table (trees x at most 2^(h+1)-1 rows) is collected, checked
for size and broadcast; rows are scored in Arrow batches by vectorised numpy
traversal. Scores use s(x) = 2^(-E[h(x)]/c(psi)) and an offset stored with
the model, so the flag is ``s - offset > 0``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.random import uniform
from kestrel.operators import level_trees
from kestrel.operators.ordered import percentiles

EULER_GAMMA = 0.5772156649
MAX_NODE_ROWS = 2_000_000
WIDE_LEVEL = 32  # splits of a level beyond which looking up each row's node is cheaper
SCORED_AT_ONCE = 100_000

NODE_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("parent_id", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("size", T.LongType()),
])


def c_factor(n):
    """Average path length of an unsuccessful search in a binary tree of n points."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


@dataclass
class ForestSpec:
    """Settings of one forest. ``subsample`` is psi before the min with the row count.

    ``large_share`` says that psi grows with the table.
    """
    model_id: str
    n_trees: int = 100
    subsample: int = 256
    contamination: float = 0.011
    feature_share: float = 1.0
    seed: int = 42
    features: list[str] = field(default_factory=list)
    large_share: bool = False


def _fit_tree(x: np.ndarray, names: list[str], rng: np.random.Generator, height: int):
    """Grow one isolation tree; returns node rows (node_id, parent_id, feature, threshold, size)."""
    rows = []
    stack = [(0, None, np.arange(len(x)), 0)]
    while stack:
        node, parent, idx, depth = stack.pop()
        size = len(idx)
        feature = None
        threshold = None
        if size > 1 and depth < height:
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
            if len(candidates):
                f = int(candidates[rng.integers(len(candidates))])
                t = float(rng.uniform(lo[f], hi[f]))
                if t >= hi[f]:
                    t = float(lo[f])
                feature, threshold = names[f], t
                left = idx[sub[:, f] <= t]
                right = idx[sub[:, f] > t]
                stack.append((2 * node + 2, node, right, depth + 1))
                stack.append((2 * node + 1, node, left, depth + 1))
        rows.append((node, parent, feature, threshold, size))
    return rows


def fit_nodes(df: DataFrame, specs: Sequence[ForestSpec], key: str = "row_id") -> DataFrame:
    """Node tables of one or more forests fitted on ``df`` in a single job.

    ``df`` holds ``key`` and every feature named by the specs. Returns rows of
    NODE_SCHEMA (without offsets).

    Every tree looks at the rows of enough random cells to hold psi rows with
    a margin of eight standard deviations and takes the psi of them with the
    smallest per-tree hash: a sample without replacement that is independent
    of every other tree's. Where the table is that small, it looks at all rows.
    """
    specs = list(specs)
    spark = df.sparkSession
    n_rows = df.count()
    if n_rows == 0:
        raise ValueError("cannot fit a forest on an empty table")
    all_features = sorted({f for s in specs for f in s.features})
    if large := [s for s in specs if s.large_share]:
        if n_rows <= level_trees.BLOCK_ROWS:
            nodes = _fit_in_one_block(df, large, key)
        else:
            nodes = level_trees.grow_by_level(df, large, key, n_rows, lambda s, t: [s.seed, hash_text(s.model_id), t]).select(NODE_SCHEMA.names)
        others = [s for s in specs if not s.large_share]
        return nodes.unionByName(fit_nodes(df, others, key)) if others else nodes
    cells = 1 << (n_rows - 1).bit_length()
    tree_rows = [(s.seed, s.model_id, t, *_picked_cells(s, t, n_rows, cells)) for s in specs for t in range(s.n_trees)]
    n_trees = len(tree_rows)
    # An odd step visits every cell once before it returns to the first.
    picked = spark.createDataFrame(tree_rows, "_seed long, model_id string, tree_id int, _start long, _step long, _n int") \
        .withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n") - 1))) \
        .select("_seed", "model_id", "tree_id", F.pmod(F.col("_start") + F.col("_i") * F.col("_step"), F.lit(cells)).alias("_cell"))
    rows = df.select(F.col(key).alias("_key"), *all_features, F.pmod(F.xxhash64(key), F.lit(cells)).alias("_cell"))
    configs = {s.model_id: s for s in specs}
    candidates = rows.join(picked, "_cell").withColumn("_u", F.xxhash64("_seed", "model_id", "tree_id", "_key"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        model_id = str(pdf["model_id"].iloc[0])
        tree_id = int(pdf["tree_id"].iloc[0])
        spec = configs[model_id]
        psi = min(spec.subsample, n_rows)
        chosen = pdf.sort_values(["_u", "_key"], kind="mergesort").head(psi)
        return _tree_nodes(chosen, spec, tree_id, int(math.ceil(math.log2(max(psi, 2)))))

    # One group per tree holds a few hundred rows, so the shuffle is small and
    # adaptive execution would fold it into one or two tasks, fitting every
    # tree in one Python worker. A repartition with an explicit count is kept
    # as it is, and groupBy reuses its hash partitioning without a new shuffle.
    parallel = max(spark.sparkContext.defaultParallelism,
                   int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = candidates.repartition(max(1, min(n_trees, parallel)), "model_id", "tree_id")
    return spread.groupBy("model_id", "tree_id").applyInPandas(fit, NODE_SCHEMA)


def _tree_nodes(chosen: pd.DataFrame, spec: ForestSpec, tree_id: int, height: int) -> pd.DataFrame:
    """Node rows of the tree grown on its chosen rows."""
    rng = np.random.default_rng([spec.seed, hash_text(spec.model_id), tree_id])
    names = list(spec.features)
    if spec.feature_share < 1.0:
        k_feat = max(1, int(round(spec.feature_share * len(names))))
        names = [names[i] for i in sorted(rng.choice(len(names), size=k_feat, replace=False))]
    rows = _fit_tree(chosen[names].to_numpy(dtype="float64"), names, rng, height)
    out = pd.DataFrame(rows, columns=["node_id", "parent_id", "feature", "threshold", "size"])
    out.insert(0, "tree_id", tree_id)
    out.insert(0, "model_id", spec.model_id)
    out["parent_id"] = out["parent_id"].astype("Int64")
    return out


def _fit_in_one_block(df: DataFrame, specs: list[ForestSpec], key: str) -> DataFrame:
    """Node tables of trees with large shares of a table that fits into every task."""
    trees = [(s, t) for s in specs for t in range(s.n_trees)]
    blocks = min(len(trees), 4 * df.sparkSession.sparkContext.defaultParallelism)
    features = sorted({f for s in specs for f in s.features})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        block, rows = int(rows["_block"].iloc[0]), rows.sort_values(["_key", *features], ignore_index=True)
        grown = []
        for spec, tree_id in trees[block::blocks]:
            psi = min(spec.subsample, len(rows))
            rng = np.random.default_rng([spec.seed, hash_text(spec.model_id), tree_id, 1])
            chosen = rows.iloc[rng.choice(len(rows), psi, replace=False)]
            grown.append(_tree_nodes(chosen, spec, tree_id, level_trees.tree_height(psi, spec.n_trees)))
        return pd.concat(grown, ignore_index=True)

    return df.select(F.col(key).alias("_key"), *features, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block")) \
        .repartitionByRange(blocks, "_block").groupBy("_block").applyInPandas(fit, NODE_SCHEMA)


def _picked_cells(spec: ForestSpec, tree_id: int, n_rows: int, cells: int) -> tuple[int, int, int]:
    """First cell, step and number of the cells a tree takes its rows from."""
    psi = min(spec.subsample, n_rows)
    wanted = psi + 8.0 * math.sqrt(psi) + 64.0
    rng = np.random.default_rng([spec.seed, hash_text(spec.model_id), tree_id, 1])
    return int(rng.integers(cells)), 2 * int(rng.integers(max(cells // 2, 1))) + 1, min(cells, math.ceil(wanted * cells / n_rows))


def hash_text(text: str) -> int:
    """Stable 32-bit hash of a text (Python's own string hash is salted per process)."""
    import zlib

    return zlib.crc32(text.encode("utf-8"))


def _below_upper_levels(columns: np.ndarray, feat: np.ndarray, threshold: np.ndarray, levels: int) -> np.ndarray:
    """Node at which each row leaves a tree's upper levels (8 at most), or its leaf there.

    Every split is compared with a whole column at once, which costs far less than
    looking up a node for each row as long as a level has few splits.
    """
    ends = []

    def end_below(node: int, level: int):
        """Place in ``ends`` of each row, were it to pass this node."""
        if level == levels or feat[node] < 0:
            ends.append(node)
            return np.uint8(len(ends) - 1)
        left, right = end_below(2 * node + 1, level + 1), end_below(2 * node + 2, level + 1)
        end = np.negative((columns[feat[node]] <= threshold[node]).view(np.uint8))  # all bits set where a row goes left
        end &= left ^ right
        end ^= right
        return end

    end = end_below(0, 0)
    return np.array(ends).take(np.broadcast_to(end, columns.shape[1]))


@dataclass
class CompiledForest:
    """Dense node arrays of one forest, indexed [tree, heap node]."""
    features: list[str]
    feat: np.ndarray
    thr: np.ndarray
    size: np.ndarray
    depth_limit: int
    psi: int
    offset: float

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        n, inputs = x.shape
        values, first, columns = np.ascontiguousarray(x).ravel(), np.arange(n) * inputs, np.ascontiguousarray(x.T)
        node = np.arange(self.feat.shape[1])
        depth = np.floor(np.log2(node + 1)).astype(np.int64)
        total = np.zeros(n)
        for feat, threshold, size in zip(self.feat, self.thr, self.size):
            inner = feat >= 0
            splits = np.bincount(depth[inner])
            wide = np.flatnonzero(splits > WIDE_LEVEL)
            upper = min(len(splits), 8, *wide[:1])
            idx = _below_upper_levels(columns, feat, threshold, upper)
            # A row that has reached its leaf stays there.
            left, split = np.where(inner, 2 * node + 1, node), np.where(inner, feat, 0)
            for _ in range(len(splits) - upper):
                right = ~(values.take(first + split.take(idx)) <= threshold.take(idx)) & inner.take(idx)
                idx = left.take(idx) + right
            total += (depth + c_factor(size)).take(idx)
        return total / len(self.feat)

    def score(self, x: np.ndarray) -> np.ndarray:
        """s(x) = 2^(-mean path length / c(psi))."""
        return np.power(2.0, -self.path_lengths(x) / c_factor([self.psi])[0])


def compile_nodes(nodes: pd.DataFrame, offset: float = 0.0) -> CompiledForest:
    """Dense arrays from the node rows of one model."""
    features = sorted(nodes["feature"].dropna().unique().tolist())
    index = {f: i for i, f in enumerate(features)}
    n_trees = int(nodes["tree_id"].max()) + 1
    width = int(nodes["node_id"].max()) + 1
    feat = np.full((n_trees, width), -1, dtype=np.int64)
    thr = np.zeros((n_trees, width))
    size = np.zeros((n_trees, width))
    t = nodes["tree_id"].to_numpy(dtype=np.int64)
    i = nodes["node_id"].to_numpy(dtype=np.int64)
    f = nodes["feature"].map(lambda v: index.get(v, -1) if isinstance(v, str) else -1).to_numpy(dtype=np.int64)
    feat[t, i] = f
    thr[t, i] = nodes["threshold"].fillna(0.0).to_numpy(dtype="float64")
    size[t, i] = nodes["size"].to_numpy(dtype="float64")
    psi = int(nodes.loc[nodes["node_id"] == 0, "size"].max())
    depth_limit = int(math.floor(math.log2(width))) if width > 1 else 0
    return CompiledForest(features, feat, thr, size, depth_limit, psi, offset)


def collect_models(nodes: DataFrame) -> dict[str, CompiledForest]:
    """Collect node tables (bounded by trees x nodes, checked per model) into compiled forests."""
    out, sizes = {}, nodes.groupBy("model_id").count().collect()
    # One model at a time: compiled forests are far smaller than their rows.
    for model_id, n in sorted((r["model_id"], r["count"]) for r in sizes):
        if n > MAX_NODE_ROWS:
            raise ValueError(f"node table of {n} rows is too large to broadcast")
        part = nodes.where(F.col("model_id") == model_id).drop("model_id", "parent_id").toPandas()
        offset = float(part["offset"].iloc[0]) if "offset" in part.columns and part["offset"].notna().any() else 0.0
        out[str(model_id)] = compile_nodes(part, offset)
    return out


def _joined_batches(batches: Iterable[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The batches' values, put together to about ``SCORED_AT_ONCE`` rows: scoring has a fixed cost per split."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(batch.to_numpy(dtype="float64"))
        if sum(map(len, held)) >= SCORED_AT_ONCE:
            yield np.concatenate(held)
            held = []
    if held:
        yield np.concatenate(held)


def score_columns(df: DataFrame, models: dict[str, CompiledForest], feature_cols: Sequence[str],
                  name: str = "_s") -> DataFrame:
    """Add ``name``: array of s(x) per model, in the order of ``models``."""
    spark = df.sparkSession
    order = list(models)
    bc = spark.sparkContext.broadcast({m: models[m] for m in order})
    cols = list(feature_cols)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        forests = [(bc.value[m], [cols.index(f) for f in bc.value[m].features]) for m in order]
        for x in _joined_batches(batches):
            per_model = [forest.score(x[:, at]) for forest, at in forests]
            yield pd.Series(list(np.stack(per_model, axis=1) if per_model else np.zeros((len(x), 0))))

    return df.withColumn(name, score(F.struct(*[F.col(c).cast("double").alias(c) for c in cols])))


def raw_scores(df: DataFrame, forest: CompiledForest, feature_cols: Sequence[str], name: str = "s") -> DataFrame:
    """Add the score s(x) of a single forest."""
    out = score_columns(df, {"m": forest}, feature_cols, "_s_arr")
    return out.withColumn(name, F.element_at("_s_arr", 1)).drop("_s_arr")


def offsets_for(scored_long: DataFrame, contamination: dict[str, float]) -> DataFrame:
    """Per model the (1 - contamination) quantile of s over the training rows, in one pass."""
    spark = scored_long.sparkSession
    wanted = {m: 1.0 - c for m, c in contamination.items()}
    q = percentiles(scored_long, ["model_id"], "s", sorted(set(wanted.values())))
    pick = spark.createDataFrame([(m, p) for m, p in wanted.items()], "model_id string, p double")
    return q.join(F.broadcast(pick), ["model_id", "p"], "inner").select(
        "model_id", F.col("pct_value").alias("offset"))


def long_scores(scored: DataFrame, model_ids: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Explode the per-model score array into (keep..., model_id, s)."""
    ids = F.array(*[F.lit(m) for m in model_ids])
    # A plain explode also filters on the array's size, and so scores every row a second time.
    return scored.select(*keep, F.posexplode_outer("_s").alias("_i", "s")).select(
        *keep, F.element_at(ids, F.col("_i") + 1).alias("model_id"), "s")


def fit_scored(df: DataFrame, specs: Sequence[ForestSpec], key: str = "row_id",
               keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Fit forests on ``df`` and score its rows once.

    Returns the node tables with each model's ``offset`` and the long scores
    (key, keep..., model_id, s, anomaly_score). The scores are stored once and
    serve both the offsets (the (1 - contamination) quantile of s over the
    training rows) and the caller's evaluation of the same rows, so the Python
    traversal runs over the rows a single time.
    """
    from kestrel.session import materialize

    keep = [c for c in dict.fromkeys(keep) if c != key]
    feature_cols = sorted({f for s in specs for f in s.features})
    nodes = fit_nodes(df.select(key, *feature_cols), specs, key).checkpoint(eager=True)
    models = collect_models(nodes)
    carried = [c for c in keep if c not in feature_cols]
    rows, cores = df.select(key, *carried, *feature_cols), df.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < 2 * cores:  # a small table in few files: scoring costs far more than moving it
        rows = rows.repartition(2 * cores)
    scored = score_columns(rows, models, feature_cols)
    long = materialize(long_scores(scored, list(models), [key, *keep]))
    offs = offsets_for(long, {s.model_id: s.contamination for s in specs})
    offs = materialize(offs)
    with_offset = long.join(F.broadcast(offs), "model_id", "inner").withColumn(
        "anomaly_score", F.col("s") - F.col("offset")).drop("offset")
    return nodes.join(F.broadcast(offs), "model_id", "left"), with_offset


def fit_forests(df: DataFrame, specs: Sequence[ForestSpec], key: str = "row_id") -> DataFrame:
    """Fit forests and attach each model's offset; returns the node tables with ``offset``."""
    return fit_scored(df, specs, key)[0]


def flag_column(anomaly: Column) -> Column:
    return F.when(anomaly > 0, 1).otherwise(0)
