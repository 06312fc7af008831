"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Vectors are made integer, so scores are exact and ties are real. Searches follow
Fagin's threshold algorithm: every block of candidates keeps one sorted list per
dimension; an anchor reads each list from the end that its own sign favours,
scores whatever turns up for the first time, and stops once no unseen candidate
can reach the last place of any of its windows. Where nearly all have turned up
before that, the rest are scored without the lists. Blocks of anchors meet blocks of
candidates, and the few best of each block are merged, so neither side has to fit
in one task.

Defined results: rows whose label or vector is null, or whose vector holds a null
or non-finite component, take no part; of rows with the same id the least
(label, vector) counts; vectors of different lengths are never compared;
components are bounded at a million after scaling, so scores fit 64 bits; an
empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import materialize

BLOCK_COMPONENTS = 2_000_000
LARGEST = 1_000_000.0
_FIRST_STEP = 16


@dataclass
class Window:
    """The ``places`` best candidates wanted with a score from ``low`` to ``high``."""

    low: float
    high: float
    places: int


class SortedLists:
    """Candidates of one block with a sorted list of their rows per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[Window]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of each window's best allowed candidates: higher scores first, ties by smaller id."""
        n, used = len(self.ids), np.flatnonzero(anchor)
        rows, unseen, scores = np.empty(0, np.int64), np.ones(n, bool), np.zeros(n)
        start, step = 0, _FIRST_STEP
        while 0 < step * len(used) < np.count_nonzero(unseen):
            depths = np.arange(start, start + step)[:, None]
            reached = self.lists[np.where(anchor[used] > 0, n - 1 - depths, depths), used]
            new = np.zeros(n, bool)
            new[reached] = True
            new = np.flatnonzero(new & unseen)
            unseen[new], scores[new] = False, self.vectors[new] @ anchor
            rows = np.concatenate([rows, new[allowed[new]]])
            bound = self.vectors[reached[-1], used] @ anchor[used]
            if all(self._settled(scores[rows], bound, w) for w in windows):
                break
            start, step = start + step, 2 * step
        else:  # fewer rows are left than the lists would be read for
            rows, scores = np.flatnonzero(allowed), self.vectors @ anchor
        return [self._best(rows, scores, w) for w in windows]

    @staticmethod
    def _settled(found: np.ndarray, bound: float, window: Window) -> bool:
        """Whether no unseen candidate, none of which scores above ``bound``, can change the window."""
        if bound < window.low:
            return True
        inside = found[(found >= window.low) & (found <= window.high)]
        return len(inside) >= window.places and bound < np.partition(inside, -window.places)[-window.places]

    def _best(self, rows: np.ndarray, scores: np.ndarray, window: Window) -> tuple[np.ndarray, np.ndarray]:
        inside = rows[(scores[rows] >= window.low) & (scores[rows] <= window.high)]
        best = inside[np.lexsort((self.ids[inside], -scores[inside]))[:window.places]]
        return self.ids[best], scores[best]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _positives(places: int):
    def search(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        labels = candidates.groupby("label")
        for label, same in anchors.groupby("label"):
            if label not in labels.groups:
                continue
            block = labels.get_group(label)
            lists = SortedLists(block["vec_id"].to_numpy(), _matrix(block["vector"]))
            for anchor_id, vector in zip(same["vec_id"], _matrix(same["vector"])):
                (ids, scores), = lists.search(vector, lists.ids != anchor_id, [Window(-np.inf, np.inf, places)])
                found.append(pd.DataFrame({"anchor_id": anchor_id, "positive_id": ids, "positive_score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score"])
    return search


def _negatives(places: int, percent: tuple[int, int]):
    def search(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(candidates):
            lists = SortedLists(candidates["vec_id"].to_numpy(), _matrix(candidates["vector"]))
            labels = candidates["label"].to_numpy()[lists.order]
            for a in anchors.itertuples():
                windows = [Window(-(-percent[0] * p["positive_score"] // 100), percent[1] * p["positive_score"] // 100, places)
                           for p in a.positives]
                best = lists.search(np.asarray(a.vector, np.float64), labels != a.label, windows)
                found += [pd.DataFrame({"anchor_id": a.vec_id, **p, "negative_id": ids, "negative_score": scores.astype(np.int64)})
                          for p, (ids, scores) in zip(a.positives, best)]
        columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)
    return search


def _best_of_blocks(rows: DataFrame, keys: str, id_col: str, score: str, places: int) -> DataFrame:
    """The ``places`` best rows per key of what every block found best, with their rank."""
    return rows.withColumn("rank", F.expr(f"row_number() over (partition by {keys} order by {score} desc, {id_col})")) \
        .where(F.col("rank") <= places)


def usable_vectors(rows: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(vec_id, label, vector) of rows that can be compared, with each component made floor(scale * x)."""
    vector = F.col(vector_col).cast("array<double>")
    whole = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    bounded = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("double"))
    return rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & whole) \
        .select(F.col(id_col).cast("long").alias("vec_id"), F.struct(F.col(label_col).cast("long").alias("label"),
                                                                     bounded.alias("vector")).alias("row")) \
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label",
                        block_components: int = BLOCK_COMPONENTS) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    For each anchor and each of its best ``positives`` rows of the same label, the
    best ``negatives`` rows of other labels that score between the two ``percent``
    of the positive's score. ``is_anchor`` picks the anchors by vec_id.
    """
    usable = materialize(usable_vectors(rows, scale, id_col, vector_col, label_col).withColumn("size", F.size("vector")))
    n, most = usable.agg(F.count(F.lit(1)), F.max("size")).first()
    blocks = n * max(most or 0, 1) // block_components + 1
    anchors = usable.where(is_anchor)
    anchor_blocks = anchors.count() * max(most or 0, 1) // block_components + 1

    def block(of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    candidates = usable.withColumn("j", block(blocks)).withColumn("i", every(anchor_blocks)).groupBy("size", "i", "j")

    def meet(asking: DataFrame, search, schema: str) -> DataFrame:
        dealt = asking.withColumn("i", block(anchor_blocks)).withColumn("j", every(blocks))
        return dealt.groupBy("size", "i", "j").cogroup(candidates).applyInPandas(search, schema)

    near = meet(anchors, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = _best_of_blocks(near, "anchor_id", "positive_id", "positive_score", positives) \
        .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = meet(materialize(anchors.join(near, "vec_id")), _negatives(negatives, percent),
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best_of_blocks(hard, "anchor_id, positive_id", "negative_id", "negative_score", negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
