"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read a window of UTF-8 bytes, one from either end;
both states together label every byte position, and a document's probabilities
are the mean over all its positions. The network is trained here with numpy by
back-propagation through time on a bounded sample of labelled documents, sent
to the tasks (a few kilobytes), and applied to whole texts in large batches.

Defined results: ``und`` with score 0 for texts that are null or hold no
letter, and for every text if no labelled document was given; repeated rows and
ties get the same answer (the first language in order); an empty table gives no
rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.samples import per_label
from kestrel.llm.tokens import text_groups

UNDETERMINED = "und"
#: Documents per language that the network is fitted on.
SAMPLE_PER_LANGUAGE = 600
WINDOW = 64
HIDDEN = 8
_STEPS = 200
_BATCH = 128
_ROWS = 1024
_LETTER = regex.compile(r"\p{L}")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def gru(x: np.ndarray, w: np.ndarray, u: np.ndarray, keep: bool = False):
    """States (time x units x windows) of a gated recurrent layer over bytes ``x`` (time x windows).

    ``w`` (3 units x 256) holds each byte's contribution to both gates and the
    candidate, ``u`` (3 units x units) the state's. With ``keep`` also what
    back-propagation needs.
    """
    size, h = u.shape[1], np.zeros((u.shape[1], x.shape[1]), np.float32)
    states, kept = np.empty((len(x), *h.shape), np.float32), []
    for t, byte in enumerate(x):
        a, b = np.take(w, byte, axis=1), u @ h
        gates = _sigmoid(a[:2 * size] + b[:2 * size])
        z, r = gates[:size], gates[size:]
        n = np.tanh(a[2 * size:] + r * b[2 * size:])
        if keep:
            kept.append((h, z, r, n, b[2 * size:]))
        h = n + z * (h - n)
        states[t] = h
    return (states, kept) if keep else states


def gru_gradients(x: np.ndarray, u: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``w`` and ``u`` from those of the states, backwards through time."""
    d_bytes, du = np.empty((len(u), *x.shape), np.float32), np.zeros_like(u)
    dh = np.zeros_like(d_states[0])
    for t in range(len(x) - 1, -1, -1):
        h, z, r, n, b = kept[t]
        dh = dh + d_states[t]
        dn = dh * (1 - z) * (1 - n * n)
        dz, dr = dh * (h - n) * z * (1 - z), dn * b * r * (1 - r)
        db = np.concatenate([dz, dr, dn * r])
        d_bytes[:, t] = np.concatenate([dz, dr, dn])
        du += db @ h.T
        dh = dh * z + u.T @ db
    dw = np.stack([np.bincount(x.ravel(), row.ravel(), 256) for row in d_bytes])
    return dw.astype(np.float32), du


class LanguageModel:
    """The fitted network; without languages it can't tell any text."""

    def __init__(self, languages: list[str], seed: int = 5, hidden: int = HIDDEN):
        rng = np.random.default_rng(seed)
        def normal(*shape):
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.languages = languages
        self.weights = [normal(3 * hidden, 256), normal(3 * hidden, hidden), normal(3 * hidden, 256),
                        normal(3 * hidden, hidden), normal(len(languages), 2 * hidden),
                        np.zeros((len(languages), 1), np.float32)]

    def label(self, x: np.ndarray) -> np.ndarray:
        """Probability of each language at each position (time x languages x windows)."""
        w1, u1, w2, u2, out, bias = self.weights
        both = np.concatenate([gru(x, w1, u1), gru(x[::-1], w2, u2)[::-1]], axis=1)
        return _softmax(out @ both + bias)

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = _STEPS, seed: int = 5) -> None:
        """Adam over random batches of windows ``x`` (windows x time) with language numbers ``y``."""
        rng = np.random.default_rng(seed)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        by_language = [np.flatnonzero(y == k) for k in range(len(self.languages))]
        for step in range(1, steps + 1):
            pick = np.concatenate([rng.choice(own, _BATCH // len(by_language) + 1) for own in by_language])
            rate = 0.02 * (1 - step / (steps + 1)) + 1e-4
            for w, g, m, v in zip(self.weights, self._gradients(x[pick].T, y[pick]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w1, u1, w2, u2, out, bias = self.weights
        h1, kept1 = gru(x, w1, u1, keep=True)
        h2, kept2 = gru(x[::-1], w2, u2, keep=True)
        both = np.concatenate([h1, h2[::-1]], axis=1)
        d = _softmax(out @ both + bias)
        d[:, y, np.arange(len(y))] -= 1
        d /= x.size
        d_both, size = out.T @ d, u1.shape[1]
        return [*gru_gradients(x, u1, kept1, d_both[:, :size]), *gru_gradients(x[::-1], u2, kept2, d_both[::-1, size:]),
                np.einsum("tcb,thb->ch", d, both), d.sum(axis=(0, 2))[:, None]]

    def pooled(self, texts: list[str]) -> np.ndarray:
        """Each text's probabilities: the mean over all its byte positions."""
        x, lengths = windows([t.encode() for t in texts])
        of_text = np.repeat(np.arange(len(texts)), -(-lengths // WINDOW))
        inside = np.minimum(np.repeat(lengths, -(-lengths // WINDOW)) - _starts(lengths), WINDOW)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(x), _ROWS):
            found = self.label(x[at:at + _ROWS].T)
            found *= (np.arange(WINDOW)[:, None] < inside[at:at + _ROWS])[:, None]
            np.add.at(total, of_text[at:at + _ROWS], found.sum(axis=0).T)
        return total / np.maximum(lengths, 1)[:, None]


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the middle axis."""
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _starts(lengths: np.ndarray) -> np.ndarray:
    """Where each window begins in its text."""
    many = -(-lengths // WINDOW)
    return (np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)) * WINDOW


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts as rows of WINDOW bytes, the last of each text filled up with zeros."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    joined = b"".join(t + bytes(-len(t) % WINDOW) for t in texts)
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), lengths


def fit_language_model(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    sample = per_label(labelled, per_language, label_col=lang_col, text_col=text_col)
    sample = sample[sample["text"].map(lambda t: bool(_LETTER.search(t))).astype(bool)]
    languages = sorted(sample["label"].unique())
    model = LanguageModel(languages)
    if languages:
        x, lengths = windows([t.encode() for t in sample["text"]])
        y = np.searchsorted(languages, sample["label"])
        model.fit(x, np.repeat(y, -(-lengths // WINDOW)))
    return model


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, lang_pred, score."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), *predict(sent.value, texts)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(labelled, "doc_id long, lang_pred string, score double")


def predict(model: LanguageModel, texts: list[str]) -> tuple[pa.Array, pa.Array]:
    """Language and score of each text."""
    told = np.array([bool(model.languages and _LETTER.search(t)) for t in texts])
    names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    if told.any():
        found = model.pooled([t for t, ok in zip(texts, told) if ok])
        names[told] = np.array(model.languages, object)[found.argmax(axis=1)]
        scores[told] = np.minimum(found.max(axis=1), 1.0)
    return pa.array(names, pa.string()), pa.array(scores, pa.float64())


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents whose language can be told, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def told(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches, at):
            names, _ = predict(sent.value, texts)
            yield rows.filter(pa.compute.not_equal(names, UNDETERMINED))

    return docs.mapInArrow(told, docs.schema)
