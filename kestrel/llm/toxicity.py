"""Toxicity scores from gradient-boosted trees over a dozen dense features.

Each distinct word is described once: how strongly it speaks for abuse, whether
it addresses the reader, how it is written. A text's features are densities of
these over its words, and how many abusive words stand near a second-person
word. Boosted trees turn them into a score, isotonic regression into a
probability.

The lexicon is a short list of English insults plus words and word beginnings
learnt from labelled texts: those in many toxic texts, in varied company (so
that one text's copies don't count as evidence) and in hardly any other text.
Lexicon, trees and calibration are fitted on separate parts of a bounded sample
per label, weighted back to the labels' true shares, and the small fitted model
is applied to whole texts.

Defined results: null and empty texts get the score of a text without words;
without labelled texts of both kinds every score is that of the lexicon alone;
repeated rows get equal scores; an empty table gives no rows; other columns are
ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.samples import per_label
from kestrel.llm.tokens import text_groups

THRESHOLD = 0.3
#: Documents per label that the model is fitted on.
SAMPLE_PER_LABEL = 3000
# English insults.
INSULTS = ("clown", "disgusting", "dumb", "filth", "fool", "garbage", "idiot", "imbecile", "jerk", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "ihr", "euch", "tu", "toi",
                           "te", "ton", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros"))
# Digits and signs written for letters.
_LOOKALIKES = str.maketrans("01345@$", "oieasas")
_NEAR = 3
_REMEMBERED_WORDS = 400_000
_FEATURES = 12


def plain(word: str) -> str:
    """Letters of a word in lower case, look-alike signs inside it read as letters."""
    word = word.lower()
    if word.isalpha():
        return word
    core = word.strip("!?.,;:#$%&*\"'()[]{}<>|-_~")
    if any(c.isalpha() for c in core):
        core = core.translate(_LOOKALIKES)
    return "".join(c for c in core if c.isalpha())


def beginnings(word: str) -> list[str]:
    """The word itself and its beginnings of 4 to 7 letters, marked by a star."""
    return [word, *(word[:n] + "*" for n in range(4, min(len(word), 8)))]


def learn_lexicon(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Entries that speak for abuse, with the logarithm of how much."""
    company: dict[str, set] = defaultdict(set)
    in_toxic, in_clean = Counter(), Counter()
    for text in toxic:
        words, seen = [plain(w) for w in text.split()], set()
        for before, word in zip(["", *words], words):
            for entry in beginnings(word) if word else ():
                company[entry].add(before)
                seen.add(entry)
        in_toxic.update(seen)
    for text in clean:
        in_clean.update({e for w in set(map(plain, text.split())) if w for e in beginnings(w) if e in company})
    lexicon = dict.fromkeys(INSULTS, 3.0)
    for entry, n in in_toxic.items():
        ratio = (n / max(len(toxic), 1)) / ((in_clean[entry] + 0.5) / max(len(clean), 1))
        if n >= 4 and len(company[entry]) >= 4 and ratio >= 12:
            lexicon[entry] = float(np.log(ratio))
    return lexicon


class Features:
    """Turns texts into rows of features; remembers each distinct word's share."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self._numbers: dict[str, int] = {}
        self._rows = np.zeros((0, 7), np.float32)

    def _describe(self, word: str) -> tuple[float, ...]:
        letters = sum(map(str.isalpha, word))
        core = plain(word)
        weight = max((self.lexicon.get(e, 0.0) for e in beginnings(core)), default=0.0) if core else 0.0
        inner = word.strip("!?.,;:#$%&*\"'()")
        return (weight, weight > 0, core in SECOND_PERSON, letters > 1 and word.isupper(), "!" in word,
                len(word) - letters, bool(inner) and not inner.isalpha() and letters > 0)

    def of(self, texts: list[str]) -> np.ndarray:
        split = [t.split() for t in texts]
        if len(self._numbers) > _REMEMBERED_WORDS:
            self._numbers, self._rows = {}, self._rows[:0]
        new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in self._numbers]
        if new:
            self._numbers.update(zip(new, range(len(self._numbers), len(self._numbers) + len(new))))
            self._rows = np.concatenate([self._rows, np.array([self._describe(w) for w in new], np.float32)])
        out = np.zeros((len(texts), _FEATURES), np.float32)
        for i, words in enumerate(split):
            if not words:
                continue
            rows = self._rows[np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))]
            sums, n = rows.sum(axis=0), len(words)
            hits = np.flatnonzero(rows[:, 1])
            upto = np.concatenate([[0], np.cumsum(rows[:, 2])])
            near = upto[np.minimum(hits + _NEAR + 1, n)] - upto[np.maximum(hits - _NEAR, 0)] > 0
            out[i] = (*(sums / n), sums[1], np.log1p(sums[1]), near.sum() / n, rows[:, 0].max(), np.log1p(n))
        return out


class BoostedTrees:
    """Logistic gradient boosting of shallow trees over binned features."""

    def __init__(self, rounds: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins
        self.base, self.trees = 0.0, []
        self.edges: list[np.ndarray] = []

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins)[:-1])) for c in x.T]
        b, share = self._binned(x), np.clip(np.average(y, weights=weight), 1e-6, 1 - 1e-6)
        self.base = float(np.log(share / (1 - share)))
        raw = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-raw))
            tree = self._grow(b, (y - p) * weight, np.maximum(p * (1 - p), 1e-6) * weight)
            self.trees.append(tree)
            raw += self._leaf_values(b, tree)
        return self

    def _grow(self, b: np.ndarray, g: np.ndarray, h: np.ndarray):
        """Splits (feature, bin) of every inner node by level, then the leaves' values."""
        node, splits = np.zeros(len(b), np.int64), []
        for level in range(self.depth):
            nodes, best = 1 << level, None
            for f in range(b.shape[1]):
                cell = node * self.bins + b[:, f]
                gs, hs = (np.bincount(cell, v, nodes * self.bins).reshape(nodes, -1).cumsum(axis=1) for v in (g, h))
                gain = gs**2 / (hs + 1) + (gs[:, -1:] - gs)**2 / (hs[:, -1:] - hs + 1)
                at = gain.argmax(axis=1)
                found = np.stack([gain[np.arange(nodes), at], np.full(nodes, f), at], axis=1)
                best = found if best is None else np.where(found[:, :1] > best[:, :1] + 1e-9, found, best)
            splits.append(best[:, 1:].astype(np.int64))
            node = self._descend(b, node, splits[-1])
        gs, hs = (np.bincount(node, v, 1 << self.depth) for v in (g, h))
        return splits, self.rate * gs / (hs + 1)

    @staticmethod
    def _descend(b, node, split):
        feature, border = split[node].T
        return 2 * node + (b[np.arange(len(b)), feature] > border)

    def _leaf_values(self, b: np.ndarray, tree) -> np.ndarray:
        node = np.zeros(len(b), np.int64)
        for split in tree[0]:
            node = self._descend(b, node, split)
        return tree[1][node]

    def raw(self, x: np.ndarray) -> np.ndarray:
        if not self.trees:
            return np.full(len(x), self.base)
        b = self._binned(x)
        return self.base + sum(self._leaf_values(b, tree) for tree in self.trees)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function nearest to ``y``: each step's middle and height."""
    values, at = np.unique(x, return_inverse=True)
    w, wy = np.bincount(at, weight), np.bincount(at, weight * y)
    blocks: list[list[float]] = []  # weight, weighted sum of y, of x
    for xi, wi, wyi in zip(values.tolist(), w.tolist(), wy.tolist()):
        blocks.append([wi, wyi, wi * xi])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    w, ys, xs = np.array(blocks).T
    return xs / w, ys / w


class ToxicityModel:
    """Lexicon, trees and calibration, fitted on (label, text) rows."""

    def __init__(self, sample: pd.DataFrame, toxic_share: float):
        y = sample["label"].to_numpy(float) if len(sample) else np.zeros(0)
        self.steps = (np.array([0.0, 1.0]), np.array([0.02, 0.9]))
        self.trees: BoostedTrees | None = None
        texts, part = sample["text"].to_numpy(object), np.arange(len(sample)) // 2 % 6
        def pick(rows):
            return texts[rows].tolist()

        self.features = Features(learn_lexicon(pick((y == 1) & (part < 3)), pick((y == 0) & (part < 3))))
        if min((y == 1).sum(), (y == 0).sum()) < 20:
            return
        weight = np.where(y == 1, toxic_share / (y == 1).mean(), (1 - toxic_share) / (y == 0).mean())
        x = self.features.of(texts.tolist())
        grow, check = part >= 3, part == 5
        self.trees = BoostedTrees().fit(x[grow & ~check], y[grow & ~check], weight[grow & ~check])
        self.steps = isotonic(self.trees.raw(x[check]), y[check], weight[check])

    def scores(self, texts: list[str]) -> np.ndarray:
        x = self.features.of(texts)
        return np.clip(np.interp(self.trees.raw(x) if self.trees else np.minimum(x[:, 7], 1), *self.steps), 0, 1)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", text_col: str = "text",
                       per_class: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """The model fitted on the documents that ``labels`` marks, by doc_id, as toxic (1) or not (0)."""
    known = labels.where(F.col(label_col).isin(0, 1))
    share = known.agg(F.avg(label_col)).first()[0] or 0.0
    return ToxicityModel(per_label(docs, per_class, known, label_col, text_col), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, score, predicted."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sent.value.scores(texts), pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(scored, "doc_id long, score double") \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
