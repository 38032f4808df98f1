"""Null- and zero-safe arithmetic shared by every feature.

Spark runs with ANSI mode, where x/0 raises. Features follow one rule instead:
a null operand gives null, 0/0 gives null, and a non-zero value over 0 gives a
caller-chosen value (0 by default).
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

def null_double() -> Column:
    """A typed null double literal."""
    return F.lit(None).cast("double")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: Column | str | float, den: Column | str | float,
             over_zero: float | None = 0.0) -> Column:
    """num/den; null operands give null, 0/0 gives null, x/0 gives ``over_zero``."""
    n = num if isinstance(num, Column) else (F.lit(num) if not isinstance(num, str) else F.col(num))
    d = den if isinstance(den, Column) else (F.lit(den) if not isinstance(den, str) else F.col(den))
    zero_case = F.when(n == 0, null_double()).otherwise(
        F.lit(over_zero).cast("double") if over_zero is not None else null_double())
    return (
        F.when(n.isNull() | d.isNull(), null_double())
        .when(d == 0, zero_case)
        .otherwise(F.try_divide(n.cast("double"), d.cast("double")))
    )


def median_of_three(a: Column, b: Column, c: Column) -> Column:
    """Middle value by comparison (a tied value when two are equal)."""
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def bias_corrected_skew(n: Column, g1: Column) -> Column:
    """G1 = g1·sqrt(n(n-1))/(n-2), the sample skewness pandas reports."""
    return g1 * F.sqrt(n * (n - 1)) / (n - 2)


def bias_corrected_kurt(n: Column, g2: Column) -> Column:
    """G2 = ((n+1)·g2 + 6)(n-1)/((n-2)(n-3)), the sample excess kurtosis."""
    return ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))


def moments_from_central(n: Column, m2: Column, m3: Column, m4: Column) -> dict[str, Column]:
    """Sample variance, bias-corrected skew and kurtosis from population central moments.

    m2, m3, m4 are population central moments (sums over n). Too few values give
    null; a constant input gives 0 skew and kurtosis.
    """
    nd = n.cast("double")
    var = F.when(n >= 2, m2 * nd / (nd - 1))
    g1 = m3 / F.pow(m2, 1.5)
    g2 = m4 / (m2 * m2) - 3
    skew = F.when(n >= 3, F.when(m2 == 0, F.lit(0.0)).otherwise(bias_corrected_skew(nd, g1)))
    kurt = F.when(n >= 4, F.when(m2 == 0, F.lit(0.0)).otherwise(bias_corrected_kurt(nd, g2)))
    return {"var": var, "skew": skew, "kurt": kurt}


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile of p in (0, 1), Wichura's AS241 (PPND16), ~1e-16 accurate."""
    q = p - 0.5
    r_central = 0.180625 - q * q
    a = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
         13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
         33430.575583588128105, 2509.0809287301226727]
    b = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
         21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
         5226.495278852854561]
    c = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
         3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
         0.0227238449892691845833, 7.7454501427834140764e-4]
    d = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
         0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
         1.05075007164441684324e-9]
    e = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
         0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
         2.71155556874348757815e-5, 2.01033439929228813265e-7]
    f = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
         7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
         2.04426310338993978564e-15]

    def poly(coef, x):
        out = F.lit(coef[-1])
        for k in reversed(coef[:-1]):
            out = out * x + F.lit(k)
        return out

    central = q * poly(a, r_central) / poly(b, r_central)
    tail_p = F.least(p, 1 - p)
    r = F.sqrt(-F.log(tail_p))
    r1 = r - 1.6
    r2 = r - 5.0
    tail = F.when(r <= 5.0, poly(c, r1) / poly(d, r1)).otherwise(poly(e, r2) / poly(f, r2))
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(signed_tail)


def norm_ppf_scalar(p: float) -> float:
    """Driver-side standard normal quantile for a handful of fixed probabilities."""
    from statistics import NormalDist
    return NormalDist().inv_cdf(p)


def pairs(cols: list[str]):
    return list(itertools.combinations(cols, 2))


def triples(cols: list[str]):
    return list(itertools.combinations(cols, 3))


SQRT_2PI = math.sqrt(2 * math.pi)


def seeded_uniform(seed: int, *cols: Column | str, salt: int = 0) -> Column:
    """Uniform draw in [0, 1) from a seed and row-key columns.

    A hash of the key, not a generator state, so the draw does not depend on
    partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def draw_integer(lo: Column, hi: Column, u: Column) -> Column:
    """Whole number in [lo, hi] chosen by the uniform draw u; null when the range is empty."""
    return F.when(hi >= lo, lo + F.floor(u * (hi - lo + 1)))
