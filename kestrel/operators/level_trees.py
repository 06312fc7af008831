"""Isolation trees that take a large share of the table each, grown level by level.

One pass over the rows grows all trees by one level: tasks report each open node's
size and the range of every input in it, Spark merges the reports of a node, and
the split is drawn from the merged range. A task keeps its block of rows under a
bitmap index, so a split costs a few operations on bitmaps instead of a look at
every row, and the ends of a large node are found from a few rows in sorted order.
Only node ranges are shuffled, and no task needs more than its own block of rows.
Where the rows make fewer blocks than there are cores, each block is stored several
times, for tasks that take different trees.

Trees end where every row is alone or alike, at log2 of their rows, or where a
forest would outgrow ``NODES_PER_FOREST``, which keeps it small enough to send to
the tasks that score rows. What lies below a node counts by its expected path
length. A value that is no number goes right at every split.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.random import uniform
from kestrel.operators.ordered import running_sums
from kestrel.session import materialize

NODES_PER_FOREST = 1 << 18
BLOCK_ROWS = 1_000_000
_MOST_TREE_BLOCKS = 64
_REPORTED_AT_ONCE = 50_000
_FIRST_LOOK = 256  # rows looked at from either end of a node before its end is searched for
_BITMAPS = 128  # stored for each input
_BIT = np.left_shift(1, np.arange(8)).astype(np.uint8)
_FEW_ROWS = 2048  # listed one by one instead of in a bitmap


@dataclass
class GrowingTrees:
    """The trees so far, with nodes numbered heap-style: what a task needs to place its rows."""

    rows: int
    share: np.ndarray  # rows each tree takes
    step: np.ndarray
    start: np.ndarray
    inputs: np.ndarray  # which inputs a tree may split on
    height: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    depth: int = 0

    def taken(self, tree: int, number: np.ndarray) -> np.ndarray:
        """Which of the rows numbered 0 .. rows - 1 a tree takes: exactly its share, without replacement."""
        step, start, share = int(self.step[tree]), int(self.start[tree]), int(self.share[tree])
        # number * step + start modulo the rows, put together from two short tables: a division for every row costs more.
        high = (np.arange((self.rows >> 12) + 1) * (4096 * step % self.rows) + start) % self.rows
        place = (high.take(number >> 12) + (np.arange(4096) * step % self.rows).take(number & 4095)).view(np.uint64)
        return np.minimum(place, place - np.uint64(self.rows)) < np.uint64(share)  # below 0, the difference is huge

    def add_level(self, tree: np.ndarray, node: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> None:
        self.depth += 1
        more = ((0, 0), (0, 2 ** self.depth))
        self.feature, self.threshold = np.pad(self.feature, more, constant_values=-1), np.pad(self.threshold, more)
        self.feature[tree, node], self.threshold[tree, node] = feature, threshold


class IndexedRows:
    """A block of rows with their order by every input, and bitmaps of the first rows in each order."""

    def __init__(self, number: np.ndarray, x: np.ndarray):
        self.number, self.x = number, x
        self.order = np.stack([np.argsort(column).astype(np.int32) for column in x.T])
        self.sorted = np.take_along_axis(x.T, self.order, axis=1)
        self.filled = len(x) - np.isnan(x).sum(axis=0)
        self.stride = math.ceil(len(x) / _BITMAPS)
        self.firsts = np.zeros((len(self.order), _BITMAPS + 1, 8 * math.ceil(len(x) / 64)), np.uint8)
        for order, bitmaps in zip(self.order, self.firsts):
            held = np.zeros(8 * bitmaps.shape[1], bool)
            for i in range(_BITMAPS):
                held[order[i * self.stride:(i + 1) * self.stride]] = True
                bitmaps[i + 1] = np.packbits(held, bitorder="little")

    def first_rows(self, column: int, n: int) -> np.ndarray:
        """Bitmap of the first ``n`` rows by an input: the nearest stored one, with the rows between switched."""
        nearest = round(n / self.stride)
        bitmap, ends = self.firsts[column, nearest].copy(), sorted((n, nearest * self.stride))
        row = self.order[column, ends[0]:ends[1]].astype(np.int64)
        (np.add if ends[1] == n else np.subtract).at(bitmap, row >> 3, _BIT.take(row & 7))
        return bitmap

    def node_ranges(self, trees: GrowingTrees, tree: int) -> tuple[np.ndarray, ...]:
        """Numbers, sizes and input ranges (lows, then highs) of a tree's nodes at the present depth, over these rows."""
        feature, threshold, found = trees.feature[tree], trees.threshold[tree], []
        leads = np.ones(len(feature), bool)  # to nodes at the present depth
        for depth in reversed(range(trees.depth)):
            level = slice(2 ** depth - 1, 2 ** (depth + 1) - 1)
            below = leads[2 ** (depth + 1) - 1:2 ** (depth + 2) - 1]
            leads[level] = (feature[level] >= 0) & (below[::2] | below[1::2])
        place = np.zeros(len(feature), np.int64)
        for i, (column, filled) in enumerate(zip(self.sorted, self.filled)):
            place[feature == i] = np.searchsorted(column[:filled], threshold[feature == i], "right")
        taken = np.zeros(8 * self.firsts.shape[2], bool)
        taken[:len(self.x)] = trees.taken(tree, self.number)
        # Nodes still to visit: number, depth, rows (a bitmap or a list) and where they begin and end in each order.
        todo = [(0, 0, np.packbits(taken, bitorder="little"), np.stack([np.zeros_like(self.filled), self.filled]))]
        while todo:
            node, depth, rows, span = todo.pop()
            if rows.dtype == np.uint8:
                size = int(np.bitwise_count(rows.view(np.uint64)).sum(dtype=np.int64))
                if size <= _FEW_ROWS:
                    rows = _listed(rows)
            if rows.dtype != np.uint8:
                size = len(rows)
            if not size or not leads[node]:
                continue
            if depth == trees.depth:
                few = rows.dtype != np.uint8
                ends = np.stack([end.reduce(self.x[rows], axis=0) for end in (np.fmin, np.fmax)]) if few else self._ends(rows, span, trees.inputs[tree])
                found.append((node, size, ends.ravel()))
                continue
            split = feature[node]
            if rows.dtype == np.uint8:
                left = rows & self.first_rows(split, int(place[node]))
                right, spans = rows ^ left, (span.copy(), span.copy())
                spans[0][1, split] = spans[1][0, split] = place[node]
            else:
                goes_left, spans = self.x[rows, split] <= threshold[node], (span, span)
                left, right = rows[goes_left], rows[~goes_left]
            todo += [(2 * node + 2, depth + 1, right, spans[1]), (2 * node + 1, depth + 1, left, spans[0])]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 2 * self.x.shape[1]))
        nodes, sizes, ends = map(np.array, zip(*found))
        ends[:, np.tile(~trees.inputs[tree], 2)] = np.nan
        return nodes, sizes, ends

    def _ends(self, rows: np.ndarray, span: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Lowest and highest value of the wanted inputs among the rows of a bitmap, looked for from both ends of their span."""
        inputs = span.shape[1]
        ends, column = np.full(2 * inputs, np.nan), np.tile(np.arange(inputs), 2)
        start, way, length = np.append(span[0], span[1] - 1), np.repeat([1, -1], inputs), np.tile(span[1] - span[0], 2)
        some = np.flatnonzero((length > 0) & np.tile(wanted, 2))
        place = start[some, None] + way[some, None] * np.minimum(np.arange(_FIRST_LOOK), length[some, None] - 1)
        held = _held(rows, self.order[column[some, None], place])
        nearest = held.argmax(axis=1)
        hit = held[np.arange(len(some)), nearest]
        ends[some[hit]] = self.sorted[column[some[hit]], place[hit, nearest[hit]]]
        for i in some[~hit]:
            ends[i] = self._end(rows, column[i], way[i], *span[:, column[i]])
        return ends

    def _end(self, rows: np.ndarray, column: int, way: int, begin: int, end: int) -> float:
        """First or last value of an input among the rows of a bitmap; the stored bitmaps narrow down where it is."""
        firsts = self.firsts[column].view(np.uint64)
        known = (rows & self.first_rows(column, end)).view(np.uint64)  # rows whose value is no number come last
        low, high = begin // self.stride, -(-end // self.stride)
        while high - low > 1:
            middle = (low + high) // 2
            there = (known & (firsts[middle] if way > 0 else ~firsts[middle])).any()
            if there == (way > 0):
                high = middle
            else:
                low = middle
        place = np.arange(max(begin, low * self.stride), min(end, high * self.stride))[::way]
        held = _held(rows, self.order[column, place])
        nearest = held.argmax() if len(held) else 0
        return self.sorted[column, place[nearest]] if held.any() else np.nan


def _held(bitmap: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which of the rows are in a bitmap."""
    return (bitmap.take(row >> 3) & _BIT.take(row & 7)) > 0


def _listed(bitmap: np.ndarray) -> np.ndarray:
    """Numbers of the rows in a bitmap."""
    words = np.flatnonzero(bitmap.view(np.uint64) != 0)
    at, bit = np.nonzero(np.unpackbits(bitmap.reshape(-1, 8)[words], axis=1, bitorder="little"))
    return 64 * words[at] + bit


def tree_height(psi: int, n_trees: int) -> int:
    """Depth at which a tree of ``psi`` rows ends: their log2, or what the forest's node budget allows."""
    return max(1, min(int(math.log2(NODES_PER_FOREST / n_trees + 1)) - 1, math.ceil(math.log2(max(psi, 2)))))


def plant(forests: list, features: list[str], rows: int, seed_of) -> GrowingTrees:
    """All trees of the forests before their first split; ``seed_of`` gives a (forest, tree) its random seed."""
    share, step, start, inputs, height = [], [], [], [], []
    for forest in forests:
        psi = min(forest.subsample, rows)
        own = [features.index(f) for f in forest.features]
        for tree in range(forest.n_trees):
            rng = np.random.default_rng(seed_of(forest, tree))
            stride = int(rng.integers(1, min(rows, 1 << 20) + 1))
            while math.gcd(stride, rows) > 1:
                stride += 1
            share.append(psi)
            step.append(stride)
            start.append(int(rng.integers(rows)))
            chosen = rng.choice(own, max(1, round(forest.feature_share * len(own))), replace=False)
            inputs.append(np.isin(np.arange(len(features)), chosen))
            height.append(tree_height(psi, forest.n_trees))
    return GrowingTrees(rows, np.array(share), np.array(step), np.array(start), np.array(inputs), np.array(height),
                        np.full((len(share), 1), -1, np.int8), np.zeros((len(share), 1)))


def numbered(df: DataFrame, key: str, features: list[str]) -> DataFrame:
    """The inputs with the rows numbered from 0 in an order that depends on their keys alone."""
    rows = df.select(F.xxhash64(key).alias("_hash"), F.col(key).alias("_key"), F.lit(1).alias("_one"),
                     *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)])
    return running_sums(rows, [], ["_hash", "_key"], ["_one"]).select(
        (F.col("cum__one") - 1).cast("long").alias("number"), *[f"x{i}" for i in range(len(features))])


def grow_by_level(df: DataFrame, forests: list, key: str, rows: int, seed_of) -> DataFrame:
    """Node rows (model_id, tree_id, node_id, parent_id, feature, threshold, size) of forests with large shares."""
    spark, features = df.sparkSession, sorted({f for s in forests for f in s.features})
    growing = plant(forests, features, rows, seed_of)
    row_blocks = math.ceil(rows / BLOCK_ROWS)
    tree_blocks = min(_MOST_TREE_BLOCKS, len(growing.share), math.ceil(spark.sparkContext.defaultParallelism / row_blocks))
    block = F.explode(F.sequence(F.lit(0), F.lit(tree_blocks - 1))).alias("block")
    dealt = materialize(numbered(df, key, features).select(block, "*").repartitionByRange(
        row_blocks * tree_blocks, *["block", "number"][:1 if row_blocks == 1 else 2]))
    names = [(s.model_id, t) for s in forests for t in range(s.n_trees)]
    draws = [int(np.random.default_rng([*seed_of(s, t), 1]).integers(1 << 62)) for s in forests for t in range(s.n_trees)]
    trees = spark.createDataFrame([(i, *name, draw, int(h)) for i, (name, draw, h) in enumerate(zip(names, draws, growing.height))],
                                  "tree int, model_id string, tree_id int, draw long, height int")
    levels = []
    while growing.depth <= growing.height.max():
        level = materialize(_splits(_merged_ranges(dealt, growing, tree_blocks, len(features)), trees, growing.depth, len(features)))
        levels.append(level)
        split = level.where("split is not null").select("tree", "node", "split", "threshold").toArrow()
        if not split.num_rows:
            break
        growing.add_level(*[split[c].to_numpy() for c in ("tree", "node", "split", "threshold")])
    return reduce(DataFrame.unionAll, levels).select(
        "model_id", "tree_id", F.col("node").cast("int").alias("node_id"),
        F.when(F.col("node") > 0, F.floor((F.col("node") - 1) / 2)).cast("int").alias("parent_id"),
        F.when(F.col("split").isNotNull(), F.get(F.array(*map(F.lit, features)), F.col("split"))).alias("feature"), "threshold", "size")


def _merged_ranges(dealt: DataFrame, growing: GrowingTrees, tree_blocks: int, inputs: int) -> DataFrame:
    """Size and input ranges of all nodes at the present depth."""
    sent = dealt.sparkSession.sparkContext.broadcast(growing)
    ends = [f"{end}{i}" for end in ("lo", "hi") for i in range(inputs)]

    def report(found: dict[int, tuple[np.ndarray, ...]]) -> pd.DataFrame:
        node, size, ranges = map(np.concatenate, zip(*found.values()))
        nodes = pd.DataFrame({"tree": np.repeat(list(found), [len(f[0]) for f in found.values()]), "node": node, "size": size})
        return pd.concat([nodes, pd.DataFrame(ranges, columns=ends)], axis=1)

    def reported(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, number, x in _row_blocks(batches):
            rows, found = IndexedRows(number, x), {}
            for tree in range(block, len(sent.value.share), tree_blocks):
                found[tree] = rows.node_ranges(sent.value, tree)
                if sum(len(f[0]) for f in found.values()) > _REPORTED_AT_ONCE:
                    yield report(found)
                    found = {}
            if found:
                yield report(found)

    ranges = dealt.mapInPandas(reported, "tree int, node long, size long, " + ", ".join(f"{e} double" for e in ends))
    return ranges.groupBy("tree", "node").agg(
        F.sum("size").alias("size"), *[(F.min if e.startswith("lo") else F.max)(e).alias(e) for e in ends])


def _row_blocks(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(tree block, row numbers, inputs) of up to ``BLOCK_ROWS`` rows; a task may hold several tree blocks in turn."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for _, part in batch.groupby("block", sort=False):
            if held and (held[0]["block"].iloc[0] != part["block"].iloc[0] or sum(map(len, held)) >= BLOCK_ROWS):
                yield _block(held)
                held = []
            held.append(part)
    if held:
        yield _block(held)


def _block(held: list[pd.DataFrame]) -> tuple[int, np.ndarray, np.ndarray]:
    rows = pd.concat(held)
    return int(rows["block"].iloc[0]), rows["number"].to_numpy(), np.ascontiguousarray(rows.iloc[:, 2:].to_numpy(np.float64))


def _splits(ranges: DataFrame, trees: DataFrame, depth: int, inputs: int) -> DataFrame:
    """Draw each node's split: an input that varies in it and a threshold within its range; null where the tree ends."""
    varying = F.filter(F.array(*[F.struct(F.lit(i).alias("split"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"))
                                 for i in range(inputs)]), lambda r: r["hi"] > r["lo"])
    draw = [uniform(0, stream, F.col("draw"), F.col("node")) for stream in (0, 1)]
    chosen = F.when((F.size("varying") > 0) & (F.col("height") > depth),
                    F.get("varying", F.floor(draw[0] * F.size("varying")).cast("int")))
    at = F.col("chosen.lo") + draw[1] * (F.col("chosen.hi") - F.col("chosen.lo"))
    return ranges.join(F.broadcast(trees), "tree").withColumn("varying", varying).withColumn("chosen", chosen).select(
        "model_id", "tree_id", "tree", "node", "size", "chosen.split",
        F.when(at < F.col("chosen.hi"), at).otherwise(F.col("chosen.lo")).alias("threshold"))
