"""Frequency and confidence-bound expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# z for a one-sided 95% Wilson score bound, and its square, as doubles.
WILSON_Z = 1.64
WILSON_Z_SQUARED = 2.6896


def rolling_ratio(k, n) -> Column:
    """k / n as DOUBLE; NULL when n is 0 or NULL."""
    k = F.col(k) if isinstance(k, str) else k
    n = F.col(n) if isinstance(n, str) else n
    return F.try_divide(k.cast("double"), n.cast("double"))


def wilson_lower_bound(k, n, z: float = WILSON_Z, z_squared: float = WILSON_Z_SQUARED) -> Column:
    """Lower Wilson score bound of a binomial proportion k/n.

    (p + z^2/2n - z*sqrt(p(1-p)/n + z^2/4n^2)) / (1 + z^2/n), with the rules:
    NULL when n is 0, exactly 0 when k is 0 (the formula leaves rounding noise
    of ~1e-17 there), NULL when the square-root argument is negative (possible
    only when k > n).
    """
    k = F.col(k) if isinstance(k, str) else k
    n = F.col(n) if isinstance(n, str) else n
    nd = n.cast("double")
    p = rolling_ratio(k, n)
    z2 = F.lit(z_squared)
    radicand = p * (F.lit(1.0) - p) / nd + z2 / (F.lit(4.0) * nd * nd)
    bound = (p + z2 / (F.lit(2.0) * nd) - F.lit(z) * F.sqrt(radicand)) / (F.lit(1.0) + z2 / nd)
    return (F.when(n.isNull() | (n == 0), F.lit(None).cast("double"))
            .when(k == 0, F.lit(0.0))
            .when(radicand < 0, F.lit(None).cast("double"))
            .otherwise(bound))


def wilson_upper_bound(k, n, z: float = WILSON_Z, z_squared: float = WILSON_Z_SQUARED) -> Column:
    """Upper Wilson score bound of k/n; NULL where the lower bound is NULL."""
    p, nd = rolling_ratio(k, n), F.col(n).cast("double")
    radicand = F.try_divide(p * (1 - p), nd) + F.try_divide(F.lit(z_squared / 4), nd * nd)
    return F.when(radicand >= 0, (p + z_squared / 2 / nd + z * F.sqrt(radicand)) / (1 + z_squared / nd))
