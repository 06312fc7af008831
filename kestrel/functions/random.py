"""Seeded, partition-independent random draws as Catalyst expressions.

Every draw is a hash of (seed, stream, key...), so the same seed and key give
the same value on any cluster, in any partitioning, on any retry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1
_SCALE = float(1 << 53)


def uniform(seed: int, stream: int, *keys: Column) -> Column:
    """Uniform draw on the open interval (0, 1)."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *keys)
    bits = F.shiftright(h, 11).bitwiseAND(F.lit(_MANTISSA))
    return (bits.cast("double") + 0.5) / _SCALE


def normal(seed: int, stream: int, *keys: Column, mean: float = 0.0, sd: float = 1.0) -> Column:
    """Normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, 2 * stream, *keys)
    u2 = uniform(seed, 2 * stream + 1, *keys)
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    return F.lit(mean) + F.lit(sd) * z


def beta_integer(seed: int, stream: int, a: int, b: int, *keys: Column) -> Column:
    """Beta(a, b) draw for integer shapes: the a-th smallest of a+b-1 uniforms."""
    n = a + b - 1
    draws = F.transform(F.sequence(F.lit(1), F.lit(n)),
                        lambda k: ((F.shiftright(F.xxhash64(F.lit(seed), F.lit(stream), *keys, k), 11)
                                    .bitwiseAND(F.lit(_MANTISSA)).cast("double") + 0.5) / _SCALE))
    return F.element_at(F.array_sort(draws), a)


def bernoulli(seed: int, stream: int, p: float, *keys: Column) -> Column:
    return uniform(seed, stream, *keys) < F.lit(p)


def integer_between(seed: int, stream: int, lo: int, hi: int, *keys: Column) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.lit(lo) + F.floor(uniform(seed, stream, *keys) * (hi - lo + 1))).cast("int")
