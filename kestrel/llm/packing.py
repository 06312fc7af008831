"""Packing documents into as few fixed-length training sequences as possible.

Only lengths matter for packing, and there are no more different lengths than a
sequence has tokens. So the documents are counted by length, the plan is made
from these counts, and each document finds its place from its rank among those
of its length: the plan costs the same for a thousand documents and for all.

The plan first fixes sets of pieces that some best solution holds for certain
(Martello and Toth's dominance rule), such as two pieces that fill a sequence
together or a piece no two others fit beside. Fixing them shrinks the instance;
the rest is packed longest first, each into the fullest sequence it fits.

Defined results: null or empty texts hold the end id alone; repeated rows are
packed each; documents with a null id are packed too; a text longer than a
sequence is cut into whole sequences, its first piece taking what is over; an
empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tokens import shared_encoder, text_groups
from kestrel.session import materialize

SEQUENCE_TOKENS = 2048
_PIECE_SCHEMA = "part int, rank long, doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
_PLACED_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, sequence_id long, offset long"


class Plan:
    """Where the pieces of each length go.

    A row of ``runs`` says: of length ``length``, the pieces ranked from
    ``rank`` on go ``each`` to a sequence, into the sequences from ``sequence``
    on, starting at ``offset``.
    """

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.sequences = size, 0
        self.left = np.zeros(size + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self._rank = np.zeros(size + 1, np.int64)
        self.runs: list[tuple[int, int, int, int, int]] = []
        while self._fix_dominating():
            pass
        self._best_fit()

    def _place(self, length: int, n: int, each: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self._rank[length]), each, sequence, offset))
        self._rank[length] += n
        self.left[length] -= n

    def _fix(self, lengths: list[int]) -> None:
        """Give this set sequences of its own, as often as the pieces allow."""
        times = min(int(self.left[x]) // lengths.count(x) for x in lengths)
        offset = 0
        for x in lengths:
            self._place(x, times, 1, self.sequences, offset)
            offset += x
        self.sequences += times

    def _fix_dominating(self) -> bool:
        """One pass over the lengths, longest first; whether anything was fixed."""
        before = self.sequences
        for j in range(self.size, 0, -1):
            while self.left[j] and (found := self._dominating(j)):
                self._fix(found)
        return self.sequences > before

    def _dominating(self, j: int) -> list[int] | None:
        """A set with ``j`` that some best solution holds, or None if that isn't certain."""
        self.left[j] -= 1
        try:
            others = np.flatnonzero(self.left[:self.size - j + 1])
            if not len(others):
                return [j]
            most = int(others[-1])
            fitting = np.repeat(others[:3], np.minimum(self.left[others[:3]], 3))[:3]
            if j + most == self.size or len(fitting) < 2 or j + fitting[:2].sum() > self.size:
                return [j, most]
            if len(fitting) == 3 and j + fitting.sum() <= self.size:
                return None
            # At most two others fit. They can be swapped for one piece that is as long as any such two.
            partner = np.searchsorted(others, self.size - j - others, "right") - 1
            pairs = others + others[partner]
            alone = (others == others[partner]) & (self.left[others] < 2)
            if pairs[(partner >= 0) & ~alone].max(initial=0) <= most and not alone.any():
                return [j, most]
            return None
        finally:
            self.left[j] += 1

    def _best_fit(self) -> None:
        """Longest pieces first, each into the open sequence with the least room that holds it."""
        room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, how many)
        for length in range(self.size, 0, -1):
            while n := int(self.left[length]):
                free = min((r for r in room if r >= length), default=None)
                if free is None:
                    free, first, many = self.size, self.sequences, -(-n // (self.size // length))
                    self.sequences += many
                else:
                    first, many = room[free].pop()
                    if not room[free]:
                        del room[free]
                each = free // length
                full = min(many, n // each)
                used = full
                if full:
                    self._place(length, full * each, each, first, self.size - free)
                    self._open(room, free - each * length, first, full)
                elif n < each:
                    self._place(length, n, n, first, self.size - free)
                    self._open(room, free - n * length, first, 1)
                    used = 1
                self._open(room, free, first + used, many - used)

    @staticmethod
    def _open(room: dict, free: int, first: int, many: int) -> None:
        if free and many:
            room.setdefault(free, []).append((first, many))

    def table(self) -> np.ndarray:
        """The runs ordered by length and rank."""
        runs = np.array(self.runs, np.int64).reshape(-1, 5)
        return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def place(runs: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and ranks."""
    wide = np.int64(1) << 40
    run = runs[np.searchsorted(runs[:, 0] * wide + runs[:, 1], lengths * wide + ranks, "right") - 1]
    nth = ranks - run[:, 1]
    return run[:, 3] + nth // run[:, 2], run[:, 4] + nth % run[:, 2] * lengths


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
               text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Every text as pieces of at most ``size`` tokens, ranked within its task and length."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(sent.value), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for rows, texts in text_groups(batches):
            out = []
            for name, ids in zip(rows.column(0).to_pylist(), encoder.encode(texts)):
                ids = np.append(ids, end_id).astype("<u4")
                start, end = 0, len(ids) % size or size
                for piece in range(-(-len(ids) // size)):
                    data = ids[start:end].tobytes()
                    out.append((part, seen[end - start], name, piece, start, end - start, zlib.crc32(data),
                                data if with_ids else None))
                    seen[end - start] += 1
                    start, end = end, end + size
            yield _batch(zip(*out), _PIECE_SCHEMA)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(pieces, _PIECE_SCHEMA)


def _batch(columns, schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    named = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[k]) for v, (_, k) in zip(columns, named)],
                                      names=[n for n, _ in named])


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, size: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Per piece its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset (and ids)."""
    pieces = materialize(cut_pieces(docs, vocabulary, end_id, size, id_col, text_col, with_ids))
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    sent = docs.sparkSession.sparkContext.broadcast(Plan(counts, size).table())
    ahead = by_part.select("part", "length", F.expr(
        "coalesce(sum(n) over (partition by length order by part rows between unbounded preceding and 1 preceding), 0)")
        .alias("ahead"))

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            t = pa.Table.from_batches([batch])
            ranks, lengths = (t[c].to_numpy() for c in ("rank", "length"))
            sequence, offset = place(sent.value, lengths, ranks)
            yield _batch([*(t[c].combine_chunks() for c in t.column_names if c != "rank"), sequence, offset], _PLACED_SCHEMA)

    ranked = pieces.join(ahead, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids", (F.col("rank") + F.col("ahead")).alias("rank"))
    out = ranked.mapInArrow(placed, _PLACED_SCHEMA)
    return out if with_ids else out.drop("ids")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences' token ids, from places made ``with_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), "")).alias("ids"))
