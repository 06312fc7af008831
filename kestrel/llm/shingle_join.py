"""Documents whose sets of word n-grams overlap by a given Jaccard share.

Shingles have one order for all documents: by a hash, those that many documents
hold last. Two similar enough sets must share one of their first shingles in
this order, so only these prefixes are looked up. The order works as a prefix
that adapts to cost: for each frequent shingle a document holds, its prefix
grows by one shingle and a partner must share one more, until a rare one is
certain to be among the shared; only the rare ones are then looked up. How
frequent a shingle is comes from counters over all shingles of all documents,
summed in Spark and sent to the tasks as one bit per counter.

Documents that share a looked-up shingle are compared by bit sketches, whose
difference never exceeds that of the sets, so no similar pair is lost. Who
remains is connected gives candidate groups; their members' whole sets are then
compared exactly, block against block. Documents with equal sets travel as one,
and no step passes on more links than documents.

Defined results: null texts and texts without words have no shingles and link
with nothing; fewer words than a shingle takes form one shingle together;
repeated rows share their component; documents with a null id are left out; an
empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kestrel.llm.components import Groups, component_blocks, pair_blocks
from kestrel.llm.tokens import text_groups
from kestrel.operators.components import connected_components
from kestrel.session import materialize

#: Shingles per counter on average, and the most counters there are (one bit each is sent to the tasks).
COUNTER_SHARE = 64
MOST_COUNTERS = 1 << 24
#: Documents beyond the average count at which a shingle is frequent.
FREQUENT = 64
_CHUNK = 1 << 16
_SKETCH_BITS = 1024
_BLOCK_SHINGLES = 1_000_000
#: Shingles whose sketches are compared with those of another block; a small set counts as half its sketch's bits.
_SKETCHED_SHINGLES = 4_000_000


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text."""
    split = [t.encode().lower().split() for t in texts]
    lengths = [len(s) for s in split]
    hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(split)), np.uint64, sum(lengths))
    # Mixed over all texts at once; what reaches into the next text is left out below.
    mixed = [np.zeros(len(hashes), np.uint64)]
    for k in range(words if len(hashes) else 0):
        step = mixed[-1].copy()
        step[:len(step) - k] ^= hashes[k:]
        step *= np.uint64(0x9E3779B97F4A7C15)
        mixed.append(step ^ (step >> np.uint64(32)))
    sets, at = [], 0
    for n in lengths:
        width = min(n, words)
        own = np.sort(mixed[width][at:at + n - width + 1]) if n else mixed[0][:0]
        sets.append(own[np.append(True, own[1:] != own[:-1])] if n else own)
        at += n
    return sets


def sketch(shingles: np.ndarray, at_least: int = _SKETCH_BITS) -> bytes:
    """A bit per place, set where an odd number of shingles fall; larger sets have more places."""
    bits = max(at_least, 1 << int(max(len(shingles) - 1, 1)).bit_length())
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def _folded(sketches: list[bytes]) -> np.ndarray:
    """The sketches at the size of the smallest: halves laid over each other cancel out in pairs."""
    size = min(map(len, sketches))
    rows = [np.frombuffer(s, np.uint8).reshape(-1, size) for s in sketches]
    return np.stack([np.bitwise_xor.reduce(r, axis=0) for r in rows]).view(np.uint64)


def maybe_similar(bits: np.ndarray, sizes: np.ndarray, i: int, others: slice, percent: int) -> np.ndarray:
    """Which of ``others`` can be similar enough to i, by their sizes and sketches."""
    both = sizes[i] + sizes[others]
    differ = np.bitwise_count(bits[i] ^ bits[others]).sum(axis=1)
    return (100 + percent) * differ.astype(np.int64) <= (100 - percent) * both


def _sets_of(docs: DataFrame, words: int):
    """Maps (id, text) rows to batches of ids and shingle sets."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
        for rows, texts in text_groups(batches):
            yield rows.column(0).to_pylist(), shingle_sets(texts, words)

    return sets


def _counter(shingles: np.ndarray, counters: int) -> np.ndarray:
    """The counter of each shingle; ``counters`` is a power of two."""
    return (shingles >> np.uint64(20)).astype(np.int64) & (counters - 1)


def _set_key(shingles: np.ndarray) -> int:
    return int(np.uint64(xxh64_intdigest(shingles.tobytes())).view(np.int64))


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names.split())


def describe(docs: DataFrame, words: int, counters: int) -> DataFrame:
    """Per document its set's key, size and sketch; between them, counts of all shingles in chunks."""
    sets = _sets_of(docs, words)

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint32)
        for ids, found in sets(batches):
            np.add.at(counts, _counter(np.concatenate(found), counters), np.uint32(1))
            yield _batch("id key n data chunk", pa.array(ids, pa.int64()), [_set_key(s) for s in found],
                         pa.array([len(s) for s in found], pa.int64()), [sketch(s) for s in found],
                         pa.nulls(len(ids), pa.int32()))
        parts = np.minimum(counts, 255).astype(np.uint8).reshape(-1, min(_CHUNK, counters))
        empty = pa.nulls(len(parts), pa.int64())
        yield _batch("id key n data chunk", empty, empty, empty, [p.tobytes() for p in parts],
                     pa.array(range(len(parts)), pa.int32()))

    return docs.mapInArrow(described, "id long, key long, n long, data binary, chunk int")


def frequent_counters(described: DataFrame, counters: int) -> np.ndarray:
    """One bit per counter: whether more documents than usual share it."""
    def summed(chunk: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(min(_CHUNK, counters), np.int64)
        for data in chunk["data"]:
            total += np.frombuffer(data, np.uint8)
        often = total > total.mean() + max(FREQUENT, 6 * np.sqrt(total.mean()))
        return pd.DataFrame({"chunk": chunk["chunk"].iloc[:1], "data": [np.packbits(often).tobytes()]})

    chunks = described.where("chunk is not null").select("chunk", "data").groupBy("chunk") \
        .applyInPandas(summed, "chunk int, data binary").orderBy("chunk").collect()
    return np.frombuffer(b"".join(c["data"] for c in chunks), np.uint8)


def prefixes(docs: DataFrame, words: int, percent: int, frequent: np.ndarray, counters: int) -> DataFrame:
    """(shingle, key, n, most) of the shingles each set is looked up by; equal sets once a task.

    n is the set's size. ``most`` is the largest partner for which this can be
    the first shared shingle: what follows it must suffice for the overlap.
    """
    sets, sent = _sets_of(docs, words), docs.sparkSession.sparkContext.broadcast(frequent)

    def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, seen = np.unpackbits(sent.value).astype(bool), set()
        for _, found in sets(batches):
            shingles, keys, sizes, most = [], [], [], []
            for s in found:
                if len(s) and (key := _set_key(s)) not in seen:
                    seen.add(key)
                    hot = often[_counter(s, counters)]
                    length = len(s) - (percent * len(s) + 99) // 100 + 1
                    rare = s[~hot][:length]
                    shingles += [rare, s[hot][:length - len(rare)]]
                    keys.append(np.full(length, key))
                    sizes.append(np.full(length, len(s), np.int32))
                    most.append(((len(s) - np.arange(length)) * (100 + percent) // percent - len(s)).astype(np.int32))
            if keys:
                yield _batch("shingle key n most", np.concatenate(shingles).view(np.int64), np.concatenate(keys),
                             np.concatenate(sizes), np.concatenate(most))

    return docs.mapInArrow(looked_up, "shingle long, key long, n int, most int")


def with_partners(looked_up: DataFrame, percent: int, at_most: int = _SKETCHED_SHINGLES) -> DataFrame:
    """(shingle, key) of rows for which another set of a possible size has the same shingle.

    Where the sets that share a shingle are too many for one task, each pair of
    blocks of them gets a name of its own in place of the shingle.
    """
    by_size = "over (partition by shingle order by n, key"
    sized = F.expr(f"sum(greatest(n, {_SKETCH_BITS // 2})) over (partition by shingle)")
    shared = looked_up \
        .withColumn("smaller", F.expr(f"lag(n) {by_size})")).withColumn("larger", F.expr(f"lead(n) {by_size})")) \
        .withColumn("smallest", F.expr(f"min(n) {by_size} rows between unbounded preceding and 1 preceding)")) \
        .withColumn("reach", F.expr(f"max(most) {by_size} rows between unbounded preceding and 1 preceding)")) \
        .withColumn("blocks", F.ceil(sized / at_most)) \
        .where(f"larger <= most or (100L * smaller >= {percent}L * n and smallest <= most and reach >= n)") \
        .select("shingle", F.col("key").alias("id"), "blocks")
    return pair_blocks(shared, F.col("blocks")).select(
        F.when(F.col("blocks") == 1, F.col("shingle")).otherwise(F.xxhash64("shingle", "i", "j")).alias("shingle"),
        F.col("id").alias("key"))


def _candidates(percent: int):
    """Within the documents that share a shingle, each with the smallest it may be linked to."""
    def connected(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        rows = rows.drop_duplicates(["shingle", "key"]).sort_values(["shingle", "n"], ignore_index=True)
        keys, sizes, sketches = rows["key"].to_numpy(), rows["n"].to_numpy(), rows["data"].tolist()
        # A new run where the shingle changes or the next set is too large for any before it.
        cut = (np.diff(rows["shingle"].to_numpy()) != 0) | (100 * sizes[:-1] < percent * sizes[1:])
        borders = np.flatnonzero(np.concatenate([[True], cut, [True]]))
        for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if end - start < 2:
                continue
            bits, groups = _folded(sketches[start:end]), Groups(end - start)
            for i in range(1, end - start):
                near = np.flatnonzero(maybe_similar(bits, sizes[start:end], i, slice(0, i), percent))
                if len(near):
                    groups.join(np.append(near, i))
            linked = groups.names != np.arange(end - start)
            a.append(keys[start:end][linked])
            b.append(keys[start:end][groups.names[linked]])
        none = [np.zeros(0, np.int64)]
        return pd.DataFrame({"a": np.concatenate(a or none), "b": np.concatenate(b or none)}).drop_duplicates()

    return connected


def _verified(percent: int):
    """Within two blocks of a candidate group, each set with the smallest it is linked to, by whole sets."""
    def connected(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id").sort_values("id", ignore_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes, bits = np.array([len(s) for s in sets]), _folded([sketch(s, 8 * _SKETCH_BITS) for s in sets])
        groups = Groups(len(sets))
        for i in range(1, len(sets)):
            near = np.flatnonzero(maybe_similar(bits, sizes, i, slice(0, i), percent))
            for j in near:
                if groups.names[i] != groups.names[j]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                        groups.join(np.array([i, j]))
        linked, ids = groups.names != np.arange(len(sets)), rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[linked], "b": ids[groups.names[linked]]})

    return connected


def jaccard_components(docs: DataFrame, words: int, percent: int, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (100 * shared >= percent * union links two)."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
        .where("id is not null")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    counters = 1 << min(max(int(chars // 6 // COUNTER_SHARE), 1).bit_length(), MOST_COUNTERS.bit_length() - 1)
    counters = max(counters, 1 << 12)
    described = materialize(describe(texts, words, counters))
    frequent = frequent_counters(described, counters)

    known = described.where("chunk is null")
    sets = known.where("n > 0").groupBy("key").agg(F.first("n").alias("n"), F.first("data").alias("data"))
    shared = with_partners(prefixes(texts, words, percent, frequent, counters), percent)
    looked_up = shared.join(sets, "key")
    bucket = F.pmod(F.xxhash64("shingle"), F.lit(max(1, chars // 2_000_000))).alias("bucket")
    links = looked_up.groupBy(bucket).applyInPandas(_candidates(percent), "a long, b long")
    candidates = materialize(connected_components(links))

    wanted = known.join(candidates, known["key"] == candidates["id"], "left_semi").groupBy("key").agg(F.min("id").alias("id"))
    chosen = _whole_sets(texts.join(wanted, "id").select("id", "text", "key"), words)
    sized = candidates.join(sets.select(F.col("key").alias("id"), "n"), "id")
    pairs = component_blocks(sized, "n", _BLOCK_SHINGLES).join(chosen, "id")
    verified = connected_components(
        pairs.groupBy("component", "i", "j").applyInPandas(_verified(percent), "a long, b long"))

    of_key = known.join(verified.withColumnRenamed("id", "key"), "key", "left") \
        .withColumn("group", F.coalesce("component", "key"))
    first = of_key.where("n > 0").groupBy("group").agg(F.min("id").alias("first"))
    return of_key.join(first, "group", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id"))


def _whole_sets(texts: DataFrame, words: int) -> DataFrame:
    """(id, shingles) where id is the set's key, for (id, text, key) rows."""
    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in text_groups(batches):
            yield _batch("id shingles", rows.column(2), [s.tobytes() for s in shingle_sets(found, words)])

    return texts.mapInArrow(whole, "id long, shingles binary")
