"""Explanations of forest scores: exact Shapley attributions and counterfactual scans.

Shapley values use the path-dependent expectation over the stored node
sizes: for a coalition S, a split on a feature in S follows the record, a split
on any other feature averages both children weighted by their training sizes.
With seven inputs there are 128 coalitions, evaluated for a whole Arrow batch
of records at once per tree; attributions sum exactly to the record's score
minus the score of the empty coalition.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd

from kestrel.operators.forest import CompiledForest, c_factor

RECORDS_AT_ONCE = 1024


def coalition_masks(p: int) -> np.ndarray:
    """All 2^p coalitions as a (2^p, p) boolean array; row k has bit j set iff feature j is in it."""
    return np.array(list(product([False, True], repeat=p)), dtype=bool)[:, ::-1]


def _expected_lengths(forest: CompiledForest, x: np.ndarray) -> np.ndarray:
    """Mean over trees of the coalition-conditional expected path length, shape (n, 2^p).

    Arrays have one axis per feature (out of the coalition, in it) and one for the
    records. An axis has length 1 where nothing below a node depends on it, so the
    many small subtrees cost a few coalitions each instead of all of them.
    """
    n, p = x.shape
    columns = np.ascontiguousarray(x.T)
    total = np.zeros((2,) * p + (n,))
    width = forest.feat.shape[1]
    for feat, thr, size in zip(forest.feat, forest.thr, forest.size):
        lengths = np.floor(np.log2(np.arange(width) + 1)) + c_factor(size)

        def value(node: int) -> np.ndarray:
            f = feat[node]
            left, right = 2 * node + 1, 2 * node + 2
            if f < 0 or right >= width or size[left] + size[right] == 0:
                return np.full((1,) * (p + 1), lengths[node])
            vl, vr = value(left), value(right)
            out, within = [(slice(None),) * (p - 1 - f) + (at,) for at in (slice(0, 1), slice(-1, None))]
            follow = np.where(columns[f] <= thr[node], vl[within], vr[within])
            average = (size[left] * vl[out] + size[right] * vr[out]) / (size[left] + size[right])
            shape = np.broadcast_shapes(follow.shape, average.shape)
            both = np.empty(shape[:p - 1 - f] + (2,) + shape[p - f:])
            both[out], both[within] = average, follow
            return both

        total += value(0)
    return total.reshape(2 ** p, n).T / forest.feat.shape[0]


def shapley_values(forest: CompiledForest, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phi (n, p), base value (n,), full value (n,)) of anomaly score s(x) - offset.

    ``x`` columns follow ``forest.features``.
    """
    p = x.shape[1]
    masks = coalition_masks(p)
    lengths = np.concatenate([_expected_lengths(forest, x[i:i + RECORDS_AT_ONCE]) for i in range(0, max(len(x), 1), RECORDS_AT_ONCE)])
    value = np.power(2.0, -lengths / c_factor([forest.psi])[0]) - forest.offset
    sizes = masks.sum(axis=1)
    weights = np.array([math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p) for k in range(p)])
    index = {tuple(m): i for i, m in enumerate(masks)}
    phi = np.zeros((x.shape[0], p))
    for s_idx, m in enumerate(masks):
        k = sizes[s_idx]
        for j in range(p):
            if m[j]:
                continue
            with_j = m.copy()
            with_j[j] = True
            phi[:, j] += weights[k] * (value[:, index[tuple(with_j)]] - value[:, s_idx])
    empty = index[tuple([False] * p)]
    full = index[tuple([True] * p)]
    return phi, value[:, empty], value[:, full]


def attribution_frame(forest: CompiledForest, pdf: pd.DataFrame, keep: list[str]) -> pd.DataFrame:
    """Per record: kept columns, base value, one phi column per input and the top three drivers."""
    names = forest.features
    phi, base, full = shapley_values(forest, pdf[names].to_numpy(dtype="float64"))
    out = pdf[keep].copy()
    out["anomaly_score"] = full
    out["base_value"] = base
    for j, name in enumerate(names):
        out[f"phi_{name}"] = phi[:, j]
    order = np.argsort(-np.abs(phi), axis=1, kind="stable")
    for r in range(3):
        idx = order[:, r] if phi.shape[1] > r else np.zeros(len(pdf), dtype=int)
        out[f"top_driver_{r + 1}"] = [names[i] for i in idx]
        out[f"top_driver_{r + 1}_shap"] = phi[np.arange(len(pdf)), idx]
    return out


def first_flip(flips: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Step value of the first True along the last axis; NaN where there is none."""
    hit = flips.any(axis=-1)
    return np.where(hit, steps[np.argmax(flips, axis=-1)], np.nan)


def counterfactual_shifts(forest: CompiledForest, x: np.ndarray, medians: np.ndarray, n_steps: int,
                          chunk: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Smallest t in {1/n_steps, ..., 1} at which x + t (medians - x) is no longer flagged.

    ``x`` columns follow ``forest.features``. Returns (full (n,), single (n, p)):
    the move of all inputs together and of each input alone, NaN when no step
    un-flags. A record is flagged while s - offset > 0. Records are taken
    ``chunk`` at a time, so the step grid of a batch stays a few megabytes.
    """
    n, p = x.shape
    steps = np.arange(1, n_steps + 1) / n_steps
    full = np.full(n, np.nan)
    single = np.full((n, p), np.nan)
    for start in range(0, n, chunk):
        xb = x[start:start + chunk]
        b = xb.shape[0]
        delta = medians[None, :] - xb
        together = xb[:, None, :] + steps[None, :, None] * delta[:, None, :]
        alone = np.repeat(np.repeat(xb[:, None, None, :], p, axis=1), n_steps, axis=2)
        for j in range(p):
            alone[:, j, :, j] = xb[:, j, None] + steps[None, :] * delta[:, j, None]
        points = np.concatenate([together.reshape(-1, p), alone.reshape(-1, p)])
        cleared = forest.score(points) - forest.offset <= 0
        full[start:start + b] = first_flip(cleared[:b * n_steps].reshape(b, n_steps), steps)
        single[start:start + b] = first_flip(cleared[b * n_steps:].reshape(b, p, n_steps), steps)
    return full, single


def counterfactual_frame(forest: CompiledForest, pdf: pd.DataFrame, medians: dict[str, float],
                         names: list[str], keep: list[str], n_steps: int) -> pd.DataFrame:
    """Per record: kept columns, the full-vector flip fraction, one flip fraction per
    input in ``names`` and the three easiest inputs (smallest shift, ties in ``names`` order)."""
    order = forest.features
    x = pdf[order].to_numpy(dtype="float64")
    med = np.array([medians[f] for f in order], dtype="float64")
    full, single = counterfactual_shifts(forest, x, med, n_steps)
    by_name = {f: single[:, i] for i, f in enumerate(order)}
    out = pdf[keep].copy()
    out["full_vector_flip_fraction"] = full
    shifts = np.column_stack([by_name.get(nm, np.full(len(pdf), np.nan)) for nm in names]) \
        if names else np.zeros((len(pdf), 0))
    for i, nm in enumerate(names):
        out[f"flip_fraction_{nm}"] = shifts[:, i]
    # NaN sorts last; a stable sort keeps the names order among equal shifts.
    ranked = np.argsort(np.where(np.isnan(shifts), np.inf, shifts), axis=1, kind="stable")
    rows = np.arange(len(pdf))
    for r in range(3):
        if r < len(names):
            idx = ranked[:, r]
            value = shifts[rows, idx]
            out[f"easiest_feature_{r + 1}"] = [names[i] if not np.isnan(v) else None for i, v in zip(idx, value)]
            out[f"easiest_feature_{r + 1}_shift"] = value
        else:
            out[f"easiest_feature_{r + 1}"] = None
            out[f"easiest_feature_{r + 1}_shift"] = np.nan
    return out
