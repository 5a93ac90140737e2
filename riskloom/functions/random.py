"""Repeatable randomness as pure column expressions.

Every draw is a function of (seed, salt, key) through md5, so it does not depend on how the
rows are partitioned or in which order tasks run, and the same value can be recomputed in SQL.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def uniform(key: Column | str, salt: Column | str | int | None = None, seed: int = 42) -> Column:
    """U in (0, 1): (first 8 hex digits of md5('seed:salt:key') + 0.5) / 2^32.

    With ``salt=None`` the text hashed is 'seed:key'.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    parts = [F.lit(str(seed))]
    if salt is not None:
        parts.append(salt.cast("string") if isinstance(salt, Column) else F.lit(str(salt)))
    parts.append(key_col.cast("string"))
    digest = F.md5(F.concat_ws(":", *parts))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (as_int + F.lit(0.5)) / F.lit(_TWO_32)


def fast_uniform(*parts: Column, seed: int = 42) -> Column:
    """U in (0, 1) from Spark's xxhash64 of (seed, parts...): the top 53 bits, offset by half a
    step. Cheaper than ``uniform`` and equally independent of partitioning, for draws that do
    not need to be reproduced outside Spark."""
    h = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2**53))


def poisson_cuts(mean: float = 1.0) -> list[float]:
    """P(X <= k) for k = 0, 1, ... until the remaining tail is below the smallest step of ``uniform``."""
    cuts, cdf, term = [], 0.0, math.exp(-mean)
    while not cuts or (1.0 - cdf >= 1e-12 and len(cuts) < 202):
        cdf += term
        cuts.append(cdf)
        term = term * mean / len(cuts)
    return cuts


def poisson_inverse_cdf(u: Column, mean: float = 1.0) -> Column:
    """Smallest k with P(X <= k) >= u for X ~ Poisson(mean), as a when-chain of CDF cut-offs."""
    cuts = poisson_cuts(mean)
    expr = F.when(u <= F.lit(cuts[0]), F.lit(0))
    for k, cut in enumerate(cuts[1:], start=1):
        expr = expr.when(u <= F.lit(cut), F.lit(k))
    return expr.otherwise(F.lit(len(cuts))).cast("int")


_XX = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]


class PoissonDraws:
    """Poisson(1) draws of many rows at once inside a task: the same as ``poisson_inverse_cdf`` of
    ``fast_uniform(replicate, key)``, for 64-bit keys."""

    def __init__(self, keys: np.ndarray, seed: int = 42):
        self.keys = self._turned(keys.astype(np.int64).view(np.uint64) * _XX[1], 31) * _XX[0]
        self.start, self.cuts = self._small(np.array([42], np.uint64), seed), poisson_cuts()

    @staticmethod
    def _turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x ^= x >> np.uint64(33)
        x *= _XX[1]
        x ^= x >> np.uint64(29)
        x *= _XX[2]
        x ^= x >> np.uint64(32)
        return x

    def _small(self, state: np.ndarray, number: int) -> np.ndarray:
        """The XXH64 state after a 32-bit number."""
        x = (state + _XX[4] + np.uint64(4)) ^ (np.array([number & 0xFFFFFFFF], np.uint64) * _XX[0])
        return self._mixed(self._turned(x, 23) * _XX[1] + _XX[2])

    def weights(self, replicate: int) -> np.ndarray:
        x = self.keys ^ (self._small(self.start, replicate) + _XX[4] + np.uint64(8))
        x = self._turned(x, 27)
        x *= _XX[0]
        x += _XX[3]
        u = ((self._mixed(x) >> np.uint64(11)).astype(float) + 0.5) / 2.0**53
        drawn = (u > self.cuts[0]).view(np.uint8)
        for cut in self.cuts[1:]:
            more = u > cut
            if not more.any():
                break
            drawn += more.view(np.uint8)
        return drawn


def standard_normal(u1: Column, u2: Column) -> Column:
    """Box-Muller: one N(0, 1) draw from two independent uniforms in (0, 1)."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
