"""Scoring texts with a log-bilinear neural language model over word classes.

Frequent words are classes of their own; the others are grouped by how they
end. The model predicts a word's class from the vectors of the two words before
it and is trained with numpy by noise-contrastive estimation on how often each
three classes follow each other, counted over every training document. Within
its class a word has its smoothed relative frequency, so every word's
probability is normalised and rests on counts of the whole training corpus.

For scoring, matrix products over all pairs of preceding classes give one table
of normalised log-probabilities per worker. The counts of the most frequent
words are sent to the tasks, at most ``SENT_WORDS`` of them; those of all other
words are joined in Spark, so the vocabulary may grow without bound.

Defined results: null and empty texts are the end token alone; without training
documents all counts are 0 and both scores rest on smoothing; repeated rows get
equal scores; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tokens import text_groups
from kestrel.session import materialize

SENT_WORDS = 200_000
CLASSES = 128
WORD_CLASSES = 64
_PLAIN_ENDINGS, _MARKED_ENDINGS = 40, 12  # the rest of the classes: endings before a comma or full stop
_COUNTED_AT_ONCE = 300_000
_REMEMBERED_WORDS = 400_000
_END = b""  # no word is empty
_DOC_SCHEMA = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, counts double, gain double, rare array<binary>"


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end token."""
    return [*text.encode().lower().split(), _END]


def ending_class(word: bytes) -> int:
    """The class of a word that has none of its own, from its last letters and signs."""
    core = word.rstrip(b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~")
    ending = zlib.crc32(core[-3:])
    if core == word:
        return WORD_CLASSES + ending % _PLAIN_ENDINGS
    closing = word[len(core):].strip(b".,") == b""
    return WORD_CLASSES + _PLAIN_ENDINGS + (0 if closing else _MARKED_ENDINGS) + ending % _MARKED_ENDINGS


class Lexicon:
    """Numbers words and knows each one's class and, for the words sent along, its count."""

    def __init__(self, frequent: list[tuple[bytes, int]]):
        self.counts = dict(frequent)
        own = [_END, *(w for w, _ in frequent if w != _END)][:WORD_CLASSES]
        self.own_class = {w: i for i, w in enumerate(own)}
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self.classes, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def class_of(self, word: bytes) -> int:
        own = self.own_class.get(word)
        return ending_class(word) if own is None else own

    def numbers(self, texts: list[list[bytes]]) -> np.ndarray:
        if len(self._numbers) > _REMEMBERED_WORDS:
            self._forget()
        known = self._numbers
        new = [w for w in dict.fromkeys(chain.from_iterable(texts)) if w not in known]
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self.classes = np.append(self.classes, np.array([self.class_of(w) for w in new], np.int32))
            self.count = np.append(self.count, np.array([self.counts.get(w, -1) for w in new], np.int64))
        return np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))


def contexts(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of the two classes before each token; before a text stand end tokens (class 0)."""
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    one[starts], two[starts] = 0, 0
    two[starts[np.append(starts[1:], len(classes)) - starts > 1] + 1] = 0
    return two.astype(np.int64) * CLASSES + one


class LogBilinear:
    """Class vectors and the two matrices that turn preceding words into a prediction."""

    def __init__(self, frequency: np.ndarray, size: int = 24, seed: int = 3):
        rng = np.random.default_rng(seed)
        def normal(*shape):
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.noise = (frequency + 1) / (frequency + 1).sum()
        self.weights = [normal(CLASSES, size), normal(CLASSES, size), normal(size, size) + np.eye(size, dtype=np.float32),
                        normal(size, size), np.log(self.noise).astype(np.float32)]

    def fit(self, context: np.ndarray, word: np.ndarray, times: np.ndarray, steps: int = 1500, batch: int = 2048,
            noise: int = 64, seed: int = 3) -> None:
        """Noise-contrastive estimation: tell the class that followed from ones drawn by frequency."""
        if not len(times):
            return
        rng, upto = np.random.default_rng(seed), np.cumsum(times, dtype=np.float64)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        offset = np.log(noise * self.noise).astype(np.float32)
        for step in range(1, steps + 1):
            pick = np.searchsorted(upto, rng.random(batch) * upto[-1], "right").clip(0, len(upto) - 1)
            two, one = np.divmod(context[pick], CLASSES)
            drawn = rng.choice(CLASSES, noise, p=self.noise)
            rate = 0.01 * (1 - step / (steps + 1)) + 1e-4
            for w, g, m, v in zip(self.weights, self._gradients(two, one, word[pick], drawn, offset), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def _gradients(self, two, one, word, drawn, offset) -> list[np.ndarray]:
        before, after, near, far, bias = self.weights
        predicted = before[one] @ near + before[two] @ far
        true = (predicted * after[word]).sum(axis=1) + bias[word] - offset[word]
        false = predicted @ after[drawn].T + bias[drawn] - offset[drawn]
        d_true = (1 / (1 + np.exp(-true)) - 1) / len(word)
        d_false = 1 / (1 + np.exp(-false)) / len(word)
        d_predicted = d_true[:, None] * after[word] + d_false @ after[drawn]
        d_before, d_after, d_bias = np.zeros_like(before), np.zeros_like(after), np.zeros_like(bias)
        np.add.at(d_before, one, d_predicted @ near.T)
        np.add.at(d_before, two, d_predicted @ far.T)
        np.add.at(d_after, word, d_true[:, None] * predicted)
        np.add.at(d_after, drawn, d_false.T @ predicted)
        np.add.at(d_bias, word, d_true)
        np.add.at(d_bias, drawn, d_false.sum(axis=0))
        return [d_before, d_after, before[one].T @ d_predicted, before[two].T @ d_predicted, d_bias]

    def log10_table(self) -> np.ndarray:
        """log10 P(class | two classes before), normalised; a row per context."""
        before, after, near, far, bias = self.weights
        one, out = before @ near, np.empty((CLASSES, CLASSES, CLASSES), np.float32)
        for two, part in enumerate(before @ far):
            logits = (one + part) @ after.T + bias
            logits -= logits.max(axis=1, keepdims=True)
            out[two] = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return out.reshape(-1, CLASSES) / np.float32(np.log(10))


def count_words(training: DataFrame) -> DataFrame:
    """(word, n) over the whole texts of (id, text) rows."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for _, texts in text_groups(batches):
            for text in texts:
                counts.update(words_of(text))
            if len(counts) > _COUNTED_AT_ONCE:
                yield _pairs(counts)
                counts.clear()
        yield _pairs(counts)

    return training.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pairs(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                      names=["word", "n"])


def frequent_words(counts: DataFrame, at_most: int) -> list[tuple[bytes, int]]:
    """The most frequent words of (word, n) rows, in order; none of a band of counts that would exceed ``at_most``.

    Only the sizes of a few hundred bands and the words themselves are fetched.
    """
    band = F.floor(F.log2("n") * 16)
    lowest, left = None, at_most
    for row in counts.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("band")).collect():
        left -= row["words"]
        if left < 0:
            break
        lowest = row["band"]
    if lowest is None:
        return []
    found = counts.where(band >= lowest).select("word", "n").toArrow()
    return sorted(zip(found["word"].to_pylist(), found["n"].to_pylist()), key=lambda w: (-w[1], w[0]))


def count_classes(training: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """How often each class follows each two classes, over whole texts (classes x classes x classes).

    Tasks pass on one dense block per first class, so what is shuffled and what
    reaches the caller has a fixed size per task and in all.
    """
    sent = training.sparkSession.sparkContext.broadcast(lexicon)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, np.uint32)
        for _, texts in text_groups(batches):
            words = [words_of(t) for t in texts]
            numbers = sent.value.numbers(words)
            classes = sent.value.classes[numbers]
            np.add.at(total, contexts(classes, _starts(words)) * CLASSES + classes, np.uint32(1))
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()),
                                          pa.array([x.tobytes() for x in total.reshape(CLASSES, -1)])], names=["first", "n"])

    def summed(blocks: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CLASSES ** 2)
        for block in blocks["n"]:
            total += np.frombuffer(block, np.uint32)
        return pd.DataFrame({"first": blocks["first"].iloc[:1], "n": [total.astype(np.float32).tobytes()]})

    rows = training.mapInArrow(counted, "first int, n binary").groupBy("first") \
        .applyInPandas(summed, "first int, n binary").orderBy("first").collect()
    return np.frombuffer(b"".join(r["n"] for r in rows), np.float32)


def _starts(words: list[list[bytes]]) -> np.ndarray:
    return np.cumsum([0, *map(len, words[:-1])])


_TABLES: dict[int, np.ndarray] = {}


def _table(model: LogBilinear) -> np.ndarray:
    """This worker's table of the model."""
    key = zlib.crc32(model.weights[0].tobytes())
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = model.log10_table()
    return _TABLES[key]


def score_texts(docs: DataFrame, training: F.Column, id_col: str = "doc_id", text_col: str = "text",
                sent_words: int = SENT_WORDS) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score (log10).

    ``training`` marks the documents to learn from; the others are held out.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       (~F.coalesce(training, F.lit(False))).alias("held_out"))
    learnt = rows.where("not held_out").select("id", "text")
    counts = materialize(count_words(learnt))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    lexicon = Lexicon(frequent_words(counts, sent_words))

    @F.pandas_udf("int")
    def own(words: pd.Series) -> pd.Series:
        return words.map(lexicon.class_of)

    in_class = counts.groupBy(own("word").alias("class")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas()
    size, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    size[in_class["class"]], kinds[in_class["class"]] = in_class["n"], in_class["v"]
    model, times = LogBilinear(size), count_classes(learnt, lexicon)
    cells = np.flatnonzero(times)
    model.fit(*np.divmod(cells, CLASSES), times[cells])
    # What a class's frequency already explains; the model's prediction takes its place.
    explained = np.log10((size + 0.5 * (kinds + 1)) / (total + 0.5 * (distinct + 1))).astype(np.float32)
    sent = context.broadcast((lexicon, model, explained))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, model, explained = sent.value
        row = TaskContext.get().partitionId() << 33
        for given, texts in text_groups(batches):
            words = [words_of(t) for t in texts]
            numbers, starts = lexicon.numbers(words), _starts(words)
            classes, count = lexicon.classes[numbers], lexicon.count[numbers]
            gain = _table(model)[contexts(classes, starts), classes].astype(np.float64) - explained[classes]
            known = count >= 0
            rare = [[w for w, k in zip(ws, known[s:s + len(ws)].tolist()) if not k] for ws, s in zip(words, starts)]
            counts = np.where(known, np.log10(np.maximum(count, 0) + 0.5), 0.0)
            sums = [np.add.reduceat(v, starts) for v in (known.astype(np.int64), counts, gain)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(texts))), given.column(0), given.column(2),
                 pa.array([len(w) for w in words], pa.int64()), *map(pa.array, sums), pa.array(rare, pa.list_(pa.binary()))],
                names=[c.split()[0] for c in _DOC_SCHEMA.split(", ")])
            row += len(texts)

    scores = materialize(rows.mapInArrow(scored, _DOC_SCHEMA))
    rare = scores.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_counts"))
    mass = float(np.log10(total + 0.5 * (distinct + 1)))
    base = F.col("counts") + F.coalesce("more_counts", F.lit(0.0)) - F.col("n_tokens") * mass
    return scores.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
