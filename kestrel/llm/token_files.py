"""A corpus as one long array of token ids with compact document boundaries.

Documents lie in ascending id order in blocks. A block holds the ids of its
documents end to end in 2 bytes each (4 for vocabularies beyond 65,536 ids) and
two Elias-Fano sequences: where each document ends, and the documents' ids. An
Elias-Fano sequence keeps the low bits of each value as they are and the high
bits in unary, about 2 + log2(range / length) bits a value; a small directory
of counts finds any document's offset without reading the others' .

Blocks are written and read by Spark as rows of a Parquet folder, so the files
live wherever the cluster's tables do, and a failed task is simply written
again. Only texts are shuffled, once, by ranges of the document id.

Defined results: null texts are empty and hold the end id alone; documents with
a null id come first; repeated rows follow each other; an empty table gives no
blocks; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tokens import shared_encoder, text_groups

BLOCK_IDS = 1 << 21
_EVERY = 512
_BLOCK_SCHEMA = ("part int, block int, before long, n_docs int, n_ids long, no_id int, first_id long, "
                 "id_bytes int, ends binary, doc_ids binary, ids binary")
_DOCUMENT_SCHEMA = "part int, doc_id long, start long, n_tokens long, ids_crc32 long"


class EliasFano:
    """A non-decreasing sequence of whole numbers from 0 on."""

    def __init__(self, data: bytes):
        self.n, self._low_bits, n_low, n_high = (int(x) for x in np.frombuffer(data, np.int64, 4))
        self._low = np.frombuffer(data, np.uint8, n_low, 32)
        self._high = np.frombuffer(data, np.uint8, n_high, 32 + n_low)
        self._ones = np.frombuffer(data, np.uint32, offset=32 + n_low + n_high)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values, n = np.asarray(values, np.int64), len(values)
        low_bits = max(0, int(np.log2((int(values[-1]) + 1) / n))) if n else 0
        low = ((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8)
        at = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        high[at] = 1
        ones = np.add.reduceat(high, np.arange(0, len(high), _EVERY)) if n else high
        packed = [np.packbits(x.ravel()).tobytes() for x in (low, high)]
        # The directory counts the ones before each stretch of _EVERY bits.
        before = (np.cumsum(ones, dtype=np.uint32) - ones).astype(np.uint32)
        packed[1] += bytes(-(len(packed[0]) + len(packed[1])) % 4)
        return np.array([n, low_bits, *map(len, packed)], np.int64).tobytes() + b"".join(packed) + before.tobytes()

    def __getitem__(self, i: int) -> int:
        """The i-th value; reads one stretch of the high bits."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        stretch = int(np.searchsorted(self._ones, i, "right")) - 1
        first = stretch * _EVERY
        bits = np.unpackbits(self._high[first // 8:(first + _EVERY) // 8])
        at = first + int(np.flatnonzero(bits)[i - int(self._ones[stretch])])
        return self._join(np.array([at - i]), i, i + 1)[0]

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self._high))
        return self._join(ones - np.arange(self.n), 0, self.n)

    def _join(self, high: np.ndarray, start: int, end: int) -> np.ndarray:
        first = start * self._low_bits
        bits = np.unpackbits(self._low[first // 8:-(-end * self._low_bits // 8)])[first % 8:]
        low = bits[:(end - start) * self._low_bits].reshape(end - start, self._low_bits).astype(np.int64)
        return (high << self._low_bits) + (low << np.arange(self._low_bits)).sum(axis=1)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, append ``end_id`` and write the blocks to a new folder."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(sent.value), TaskContext.get().partitionId()
        width = np.uint16 if max(encoder.size, end_id + 1) <= 1 << 16 else np.uint32
        ids, names, number, before = [], [], 0, 0

        def block() -> pa.RecordBatch:
            named = np.array([x for x in names if x is not None], np.int64)
            first = int(named[0]) if len(named) else 0
            ends, data = np.cumsum([len(x) for x in ids]), np.concatenate(ids)
            row = {"part": part, "block": number, "before": before, "n_docs": len(ids), "n_ids": len(data),
                   "no_id": len(names) - len(named), "first_id": first, "id_bytes": data.itemsize,
                   "ends": EliasFano.encode(ends), "doc_ids": EliasFano.encode(named - first), "ids": data.tobytes()}
            return pa.RecordBatch.from_pylist([row], _block_types())

        size = 0
        for rows, texts in text_groups(batches):
            for name, found in zip(rows.column(0).to_pylist(), encoder.encode(texts)):
                ids.append(np.append(found, end_id).astype(width))
                names.append(name)
                size += len(ids[-1])
                if size >= block_ids:
                    yield block()
                    number, before, size, ids, names = number + 1, before + size, 0, [], []
        if ids:
            yield block()

    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id").mapInArrow(blocks, _BLOCK_SCHEMA) \
        .write.option("compression", "zstd").parquet(path)


def _block_types() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _BLOCK_SCHEMA.split(", "))])


def block_documents(block: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, start within the block, ids) of each document of a block."""
    ids = np.frombuffer(block["ids"], {2: np.uint16, 4: np.uint32}[block["id_bytes"]])
    ends = EliasFano(block["ends"]).all()
    names = [None] * block["no_id"] + (EliasFano(block["doc_ids"]).all() + block["first_id"]).tolist()
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    for name, start, end in zip(names, starts, ends.tolist()):
        yield name, start, ids[start:end]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it in the whole corpus.
    """
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                rows = [(block["part"], name, block["before"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for name, start, ids in block_documents(block)]
                kinds = [pa.int32()] + [pa.int64()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.expr(
        "coalesce(sum(n) over (order by part rows between unbounded preceding and 1 preceding), 0)").alias("ahead"))
    return blocks.mapInArrow(documents, _DOCUMENT_SCHEMA).join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32")
