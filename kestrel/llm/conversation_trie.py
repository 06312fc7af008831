"""A trie of conversations: every distinct sequence of first turns is a node.

Conversations that begin alike share the nodes of their common turns, so the
trie tells how often a beginning occurs, where conversations part and how much
text a prefix cache would save.

Every turn gets a hash of its depth, role and text, and a prefix is known by the
running sums of these hashes. Conversations are dealt over shards in segments of
bounded length. A shard enumerates its distinct prefixes and gives each a slot by
a minimal perfect hash; slots hold the whole digest, which every look-up
compares. Counts are scattered into flat arrays by slot and passed on from each
slot to its parent's, deepest first. Subtree sums of one node from several shards
add up, because every node's own share is counted in one conversation only: that
of its smallest member.

Defined results: null roles and texts are empty; turns with a null number come
first; ties go by role, then text; repeated rows are turns of their own;
conversations without turns belong to the root; rows with a null id take no part;
an empty table gives no nodes; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.exact_dedup import find_slots, perfect_hash
from kestrel.session import materialize

SEGMENT_TURNS = 4096
SHARD_TURNS = 32768
_LANES = ["lane0", "lane1", "lane2", "lane3"]


def running_totals(rows: DataFrame, key: str, order: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Replace each column of ``sums`` by its running sum within ``key``, in ``order``.

    Rows are dealt out by ranges of (key, order), so a key that holds a third of
    all rows is summed in many tasks; what lies before a range is added after.
    """
    ranged = materialize(rows.repartitionByRange(key, order[0]).withColumn("part", F.spark_partition_id()))
    here = Window.partitionBy("part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    parts = ranged.groupBy("part", key).agg(*[F.sum(c).alias(c) for c in sums])
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select("part", key, *[F.sum(c).over(before).alias(f"before_{c}") for c in sums]) \
        .where(F.col(f"before_{sums[0]}").isNotNull())
    others = [c for c in rows.columns if c not in sums]
    local = ranged.select("part", *others, *[F.sum(c).over(here).alias(c) for c in sums])
    return local.join(earlier, ["part", key], "left") \
        .select(*others, *[(F.col(c) + F.coalesce(f"before_{c}", F.lit(0))).alias(c) for c in sums])


def number_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """(conv_id, depth, role, text) with each conversation's turns numbered from 1."""
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))],
        F.lit(1).cast("long").alias("depth"))
    return running_totals(rows, "conv_id", ["turn", "role", "text"], ["depth"]).select("conv_id", "depth", "role", "text")


def _digest(depth: Column, lanes: Sequence[Column]) -> Column:
    return F.unhex(F.sha2(F.concat_ws(",", depth, *lanes), 256))


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation and depth, the root's included: digest of the prefix, its parent's, length of its last text."""
    said = F.sha2(F.concat_ws(":", F.col("depth"), F.char_length("role"), "role", "text"), 256)
    hashed = turns.select("conv_id", "depth", F.char_length("text").cast("long").alias("chars"), said.alias("said"))
    lanes = [F.conv(F.substring("said", 8 * i + 1, 8), 16, 10).cast("long").alias(lane) for i, lane in enumerate(_LANES)]
    own = hashed.select("conv_id", "depth", "chars", *lanes, F.struct(*lanes).alias("own"))
    summed = running_totals(own, "conv_id", ["depth"], _LANES)
    below = summed.select(
        "conv_id", "depth", "chars", _digest(F.col("depth"), [F.col(c) for c in _LANES]).alias("node"),
        _digest(F.col("depth") - 1, [F.col(c) - F.col(f"own.{c}") for c in _LANES]).alias("parent"))
    zero = F.lit(0).cast("long")
    root = conversations.select("conv_id", zero.alias("depth"), zero.alias("chars"),
                                _digest(zero, [zero] * len(_LANES)).alias("node"), F.lit(None).cast("binary").alias("parent"))
    return below.unionByName(root)


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def subtree_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of saved and leaves over each node's subtree, as far as this shard's rows reach.

    ``rows`` holds node, parent (null at the root), depth, saved and leaves.
    """
    words = _words(rows["node"])
    distinct = np.unique(words, axis=0)
    levels, slots = perfect_hash(distinct)
    table = np.empty_like(distinct)
    table[slots] = distinct

    def verified(wanted: np.ndarray) -> np.ndarray:
        found = find_slots(levels, wanted)
        return np.where((found >= 0) & (table[found] == wanted).all(axis=1), found, -1)

    at = verified(words)
    n = len(table)
    depth, parent, sums = np.zeros(n, np.int64), np.full(n, -1), np.zeros((n, 2), np.int64)
    depth[at] = rows["depth"]
    has_parent = rows["parent"].notna().to_numpy()
    if has_parent.any():
        parent[at[has_parent]] = verified(_words(rows.loc[has_parent, "parent"]))
    np.add.at(sums, at, rows[["saved", "leaves"]].to_numpy(np.int64))
    deepest_first = np.argsort(-depth, kind="stable")
    borders = np.flatnonzero(np.diff(depth[deepest_first])) + 1
    for level in np.split(deepest_first, borders):
        inner = level[parent[level] >= 0]
        np.add.at(sums, parent[inner], sums[inner])
    return pd.DataFrame({"node": [row.tobytes() for row in table], "saved": sums[:, 0], "leaves": sums[:, 1]})


def _passed_up(rows: DataFrame) -> DataFrame:
    """What a conversation holds below each of its segments, placed at the segment's last depth."""
    segments = rows.groupBy("conv_id", "segment").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, -1)
    return segments.select("conv_id", ((F.col("segment") + 1) * SEGMENT_TURNS - 1).alias("depth"),
                           F.sum("saved").over(below).alias("saved_below"), F.sum("leaves").over(below).alias("leaves_below")) \
        .where("saved_below is not null")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` is as ``number_turns`` returns it. ``conversations`` holds the
    conv_id of every conversation, those without turns included. Nodes: node
    (digest), conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens, the code points that storing shared
    turns once saves in the node's subtree. Ends: node, conv_id.
    """
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    prefixes = materialize(_prefixes(turns, ids))
    ends = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("chars").alias("chars"), F.count(F.lit(1)).alias("n_convs"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))

    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                       (F.col("n_children") == 0).cast("long").alias("leaves"))
    rows = materialize(prefixes.join(own, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "node", F.when(F.col("depth") % SEGMENT_TURNS != 0, F.col("parent")).alias("parent"),
        F.floor(F.col("depth") / SEGMENT_TURNS).alias("segment"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("saved", "leaves")]))
    shards = rows.count() // SHARD_TURNS + 1
    dealt = rows.join(_passed_up(rows), ["conv_id", "depth"], "left").select(
        "node", "parent", "depth", *[(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in ("saved", "leaves")],
        F.pmod(F.xxhash64("conv_id", "segment"), F.lit(shards)).alias("shard"))
    sums = dealt.groupBy("shard").applyInPandas(subtree_sums, "node binary, saved long, leaves long") \
        .groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def member_digests(members: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's conv_ids, ascending and joined by commas.

    Ids are joined piece by piece where they are sorted, so the task that
    digests a node reads few rows of text as a stream, however many its members.
    """
    def join_ids(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids in batches:
            groups = ids.groupby("node", sort=False)["conv_id"]
            yield groups.agg(first="first", text=lambda g: ",".join(map(str, g))).reset_index()

    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for pieces in batches:
            done = []
            for at, text in zip(pieces["node"], pieces["text"]):
                if at != node:
                    if running:
                        done.append((node, running.hexdigest()))
                    node, running = at, hashlib.sha256(text.encode())
                else:
                    running.update(f",{text}".encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if running:
            yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])

    pieces = members.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id") \
        .mapInPandas(join_ids, "node binary, first long, text string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInPandas(digest, "node binary, ends_sha256 string")
