"""Exact deduplication against a stored history of text digests.

The history is an index: its distinct digests are dealt over shards, and each
shard holds a minimal perfect hash of its digests. The hash maps every known
digest to a slot of its own, and the slot holds the whole digest and the
locator of the document that stays. A lookup computes one slot and compares
all 32 bytes, so an unknown digest is never taken for a known one. Digests the
history lacks are grouped among themselves.

Texts are compared after replacing each run of ASCII white space by one space.
Only digests and ids move through shuffles, and copies are reduced to one row
per digest before they do, so a text held by a third of all rows is one row.

Defined results: a null text counts as empty; documents with a null id stay
only if their whole group has none; of rows repeated with the same id and text
one is kept; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SHARD_DIGESTS = 4096
_NO_ID = np.iinfo(np.int64).min
_BITS_PER_DIGEST = 2
_INDEX_SCHEMA = "shard int, levels array<binary>, digests binary, ids binary, rows binary, counts binary"
_GROUP_SCHEMA = "digest binary, id long, row long, n long"


def normalised_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text with white space runs made one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " "), 256))


def digest_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row per document: id, row (tells repeated rows apart), digest."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"),
                       normalised_digest(F.col(text_col)).alias("digest"))


def digest_groups(rows: DataFrame) -> DataFrame:
    """Per digest the first document (smallest id, nulls last) and the number of rows."""
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    return rows.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("n")) \
        .select("digest", "first.id", "first.row", "n")


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Pseudo-random position of each digest (n x 4 words) in a level's bit field."""
    h = np.full(len(words), np.uint64((level * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1)))
    for i in range(4):
        h = (h ^ words[:, i]) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(29)
    return (h % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Bit fields and the slot (0..n-1) of each of n distinct digests.

    On each level a digest that has its position to itself is placed there;
    those that collide go on to the next level. A digest's slot is the rank of
    its bit over all levels.
    """
    levels: list[bytes] = []
    slots = np.full(len(words), -1, np.int64)
    left, placed = np.arange(len(words)), 0
    while len(left):
        size = 8 * (len(left) * _BITS_PER_DIGEST // 8 + 1)
        at = _positions(words[left], len(levels), size)
        bits = np.bincount(at, minlength=size) == 1
        alone = bits[at]
        rank = np.cumsum(bits) - 1
        slots[left[alone]] = placed + rank[at[alone]]
        placed += int(bits.sum())
        levels.append(np.packbits(bits).tobytes())
        left = left[~alone]
    return levels, slots


def find_slots(levels: list[bytes], words: np.ndarray) -> np.ndarray:
    """The only slot each digest can have, -1 where no level has its bit."""
    slots = np.full(len(words), -1, np.int64)
    left, before = np.arange(len(words)), 0
    for level, field in enumerate(levels):
        if not len(left):
            break
        bits = np.unpackbits(np.frombuffer(field, np.uint8)).astype(bool)
        at = _positions(words[left], level, len(bits))
        hit = bits[at]
        slots[left[hit]] = before + (np.cumsum(bits) - 1)[at[hit]]
        before += int(bits.sum())
        left = left[~hit]
    return slots


def _words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _longs(values: pd.Series) -> np.ndarray:
    return values.fillna(_NO_ID).astype("int64").to_numpy()


def _index_shard(key: tuple, groups: pd.DataFrame) -> pd.DataFrame:
    words = _words(groups["digest"])
    levels, slots = perfect_hash(words)
    order = np.argsort(slots)
    return pd.DataFrame({
        "shard": [key[0]], "levels": [levels], "digests": [words[order].tobytes()],
        "ids": [_longs(groups["id"])[order].tobytes()], "rows": [_longs(groups["row"])[order].tobytes()],
        "counts": [_longs(groups["n"])[order].tobytes()]})


def _look_up(key: tuple, groups: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    """The batch's groups with the history's winner where the digest is known."""
    if groups.empty or shard.empty:
        return groups[["digest", "id", "row", "n"]]
    s, words = shard.iloc[0], _words(groups["digest"])
    known = np.frombuffer(s["digests"], np.uint64).reshape(-1, 4)
    slots = find_slots(s["levels"], words)
    member = slots >= 0
    member[member] = (known[slots[member]] == words[member]).all(axis=1)
    ids, rows = _longs(groups["id"]).copy(), _longs(groups["row"]).copy()
    ids[member] = np.frombuffer(s["ids"], np.int64)[slots[member]]
    rows[member] = np.frombuffer(s["rows"], np.int64)[slots[member]]
    return pd.DataFrame({"digest": groups["digest"], "id": pd.array(ids, "Int64").astype("Int64"),
                         "row": rows, "n": groups["n"]}).assign(id=lambda d: d["id"].mask(d["id"] == _NO_ID))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """The history's index: one row per shard, for groups as ``digest_groups`` gives them."""
    return groups.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(_index_shard, _INDEX_SCHEMA)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def look_up(groups: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Groups of new documents; those the history knows get its winner's id and row."""
    return groups.withColumn("shard", _shard(shards)).groupBy("shard") \
        .cogroup(index.groupBy("shard")).applyInPandas(_look_up, _GROUP_SCHEMA)


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shard_digests: int = SHARD_DIGESTS) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept, text_sha256.

    The lower half of the id range is the history, the rest the batch that is
    looked up in it, so the smallest id of each group is the one that stays.
    """
    rows = materialize(digest_rows(docs, id_col, text_col))
    span = rows.agg(F.min("id"), F.max("id"), F.count(F.lit(1))).first()
    middle, shards = ((span[0] or 0) + (span[1] or 0)) // 2, span[2] // shard_digests + 1
    early = F.coalesce(F.col("id") <= F.lit(middle), F.lit(False))
    history = digest_groups(rows.where(early))
    batch = look_up(digest_groups(rows.where(~early)), build_index(history, shards), shards)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    groups = history.unionByName(batch).groupBy("digest").agg(first.alias("first"), F.sum("n").alias("group_size"))
    return rows.join(groups, "digest").select(
        F.col("id").alias("doc_id"), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = exact_dedup(docs, id_col, text_col).where("kept") \
        .select(F.col("doc_id").alias("id"), F.unhex("text_sha256").alias("digest"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")) \
        .withColumn("id", F.col(f"doc.`{id_col}`").cast("long")) \
        .withColumn("digest", normalised_digest(F.col(f"doc.`{text_col}`")))
    same = rows["id"].eqNullSafe(kept["id"]) & (rows["digest"] == kept["digest"])
    return rows.join(kept, same, "left_semi").withColumn("copy", F.expr(
        "row_number() over (partition by id, digest order by id)")).where("copy = 1").select("doc.*")
