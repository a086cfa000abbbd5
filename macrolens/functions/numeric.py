"""Rounding and significance expressions.

``round_even`` is the one display rounding used everywhere: scale by 10^k,
round to the nearest integer in double arithmetic with ties to even, scale
back, and turn ``-0.0`` into ``0.0``.

``slope_p_value`` is the two-sided p-value of a least-squares slope under
Student's t with ``n - 2`` degrees of freedom, written as a closed-form series
in R² (Abramowitz and Stegun 26.7.3-4).  Integer degrees of freedom make the
series finite, so it runs as a built-in ``aggregate`` over a ``sequence`` and
stays inside codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(x: Column | str, k: int) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    scale = F.lit(float(10**k))
    return F.rint(x * scale) / scale + F.lit(0.0)


def slope_p_value(n: Column, r_squared: Column) -> Column:
    """Two-sided p of the slope for ``n`` points and fit ``r_squared``.

    With nu = n - 2, r = sqrt(R²) and c = 1 - R², the t distribution gives
    even nu:  p = 1 - r * sum_{k < nu/2} a_k c^k,      a_0 = 1, a_k = a_(k-1) (2k-1)/(2k)
    odd nu:   p = 1 - 2/pi (asin r + r sqrt(c) sum_{k < (nu-1)/2} b_k c^k),
              b_0 = 1, b_k = b_(k-1) 2k/(2k+1)
    NULL for fewer than 3 points.
    """
    nu = n - F.lit(2)
    r2 = F.least(F.greatest(r_squared, F.lit(0.0)), F.lit(1.0))
    r = F.sqrt(r2)
    c = F.lit(1.0) - r2
    even = (nu % 2) == 0
    terms = F.when(even, F.floor(nu / 2)).otherwise(F.floor((nu - 1) / 2)).cast("int")

    def series(ratio) -> Column:
        start = F.struct(F.lit(1.0).alias("coef"), F.lit(1.0).alias("power"), F.lit(0.0).alias("total"))

        def step(acc, k):
            kk = k.cast("double") + F.lit(1.0)
            return F.struct(
                (acc["coef"] * ratio(kk)).alias("coef"),
                (acc["power"] * c).alias("power"),
                (acc["total"] + acc["coef"] * acc["power"]).alias("total"),
            )

        summed = F.aggregate(F.sequence(F.lit(0), terms - F.lit(1)), start, step)
        return F.when(terms > 0, summed["total"]).otherwise(F.lit(0.0))

    even_sum = series(lambda kk: (F.lit(2.0) * kk - F.lit(1.0)) / (F.lit(2.0) * kk))
    odd_sum = series(lambda kk: (F.lit(2.0) * kk) / (F.lit(2.0) * kk + F.lit(1.0)))
    p_even = F.lit(1.0) - r * even_sum
    p_odd = F.lit(1.0) - F.lit(2.0 / math.pi) * (F.asin(r) + r * F.sqrt(c) * odd_sum)
    p = F.when(even, p_even).otherwise(p_odd)
    return F.when(n >= 3, F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def _t_inside(t: float, nu: int) -> float:
    """Chance that Student's t with ``nu`` degrees of freedom lies within ``-t`` and ``t``."""
    angle = math.atan(t / math.sqrt(nu))
    cosine, term, total = math.cos(angle), 1.0, 0.0
    for k in range(nu // 2):
        total += term
        term *= cosine**2 * ((2 * k + 1) / (2 * k + 2) if nu % 2 == 0 else (2 * k + 2) / (2 * k + 3))
    if nu % 2 == 0:
        return math.sin(angle) * total
    return 2 / math.pi * (angle + math.sin(angle) * cosine * total)


def t_quantile(level: float, nu: Column, most: int) -> Column:
    """How far Student's t reaches to both sides with chance ``level``, for whole ``nu`` from 1 to ``most``.

    The quantiles are found once by bisection; the expression looks ``nu`` up among them.
    """
    found = []
    for degrees in range(1, most + 1):
        low, high = 0.0, 1.0
        while _t_inside(high, degrees) < level:
            low, high = high, high * 2
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if _t_inside(middle, degrees) < level else (low, middle)
        found.append(F.lit(high))
    return F.get(F.array(*found), nu.cast("int") - 1)


def _sum_parts(xs: Column) -> Column:
    start = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("c"))

    def step(acc, x):
        t = acc["s"] + x
        comp = F.when(F.abs(acc["s"]) >= F.abs(x), (acc["s"] - t) + x).otherwise((x - t) + acc["s"])
        return F.struct(t.alias("s"), (acc["c"] + comp).alias("c"))

    return F.aggregate(xs, start, step)


def compensated_mean(xs: Column) -> Column:
    """Mean of a double array, rounded once from the (nearly) exact sum.

    The sum is kept as two doubles (Neumaier); the quotient is then corrected
    with an error-free product (Veltkamp split, exact for counts below 2^26),
    so the result is the correctly rounded mean rather than a rounding of a
    rounded sum.  Ties at display precision then fall the same way as the
    exact value.
    """
    parts = _sum_parts(xs)
    n = F.size(xs).cast("double")
    s, c = parts["s"], parts["c"]
    q0 = (s + c) / n
    split = F.lit(134217729.0) * q0
    q_hi = split - (split - q0)
    q_lo = q0 - q_hi
    prod = q0 * n
    prod_err = (q_hi * n - prod) + q_lo * n
    residual = ((s - prod) - prod_err) + c
    return F.when(F.size(xs) > 0, q0 + residual / n)
