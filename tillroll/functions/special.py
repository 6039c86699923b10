"""Special functions as native column expressions (Spark has no log-gamma built-in).

Written with plain arithmetic so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
# Shift applied before the Stirling series; the truncation error is below 1e-12.
_SHIFT = 10


def log_gamma(z: Column) -> Column:
    """ln Γ(z) for z > 0: Γ(z) = Γ(z + 10) / (z (z+1) ... (z+9)), Stirling series at z + 10."""
    prod = z
    for k in range(1, _SHIFT):
        prod = prod * (z + F.lit(float(k)))
    w = z + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = inv * (F.lit(1 / 12) - inv2 * (F.lit(1 / 360) - inv2 * (F.lit(1 / 1260) - inv2 * F.lit(1 / 1680))))
    stirling = (w - F.lit(0.5)) * F.log(w) - w + F.lit(_HALF_LOG_2PI) + series
    return stirling - F.log(prod)


def hyp2f1(a: Column, b: Column, c: Column, z: Column, terms: Column) -> Column:
    """Gauss hypergeometric 2F1(a, b; c; z) for 0 <= z < 1 by its power series,
    summing ``terms`` terms (one per row, so rows needing more get more)."""
    init = F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s"))

    def step(acc, k):
        kd = k.cast("double")
        t = acc["t"] * (a + kd) * (b + kd) / ((c + kd) * (kd + F.lit(1.0))) * z
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))

    return F.aggregate(F.sequence(F.lit(0), terms - F.lit(1)), init, step, lambda acc: acc["s"])


def series_terms(first_ratio_scale: Column, z: Column) -> Column:
    """Number of series terms for relative accuracy ~1e-16: the terms fall like
    k^(scale) z^k, so take enough for z^k to beat 1e-17 after the polynomial rise.

    It grows without bound as z nears 1, where callers need another way.
    """
    neg_log_z = -F.log(F.greatest(z, F.lit(1e-300)))
    need = (F.lit(40.0) + F.greatest(first_ratio_scale, F.lit(0.0)) * F.lit(3.0)) / F.greatest(neg_log_z, F.lit(1e-12))
    return F.greatest(F.lit(8), F.ceil(F.least(need + first_ratio_scale, F.lit(1e9))).cast("int") + F.lit(8))


def np_log_gamma(z):
    """Vectorised ln Γ(z) for z > 0 (numpy twin of ``log_gamma`` for use inside tasks)."""
    import numpy as np

    z = np.asarray(z, dtype=float)
    prod = z.copy()
    for k in range(1, _SHIFT):
        prod = prod * (z + k)
    w = z + _SHIFT
    inv = 1.0 / w
    inv2 = inv * inv
    series = inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 * (1 / 1680))))
    return (w - 0.5) * np.log(w) - w + _HALF_LOG_2PI + series - np.log(prod)
