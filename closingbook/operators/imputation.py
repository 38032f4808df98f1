"""Imputation: regression fills, seeded jitter, chained equations, grids and cubic fills."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbook.functions.arith import null_double, draw_integer, seeded_uniform
from closingbook.operators.quantiles import medians
from closingbook.spec import AUCTION, PanelSpec

C = F.col


def fit_line(df: DataFrame, y: str, x: str) -> dict:
    """Least-squares y = a + b·x over rows where both are present."""
    row = df.agg(F.regr_intercept(y, x).alias("a"), F.regr_slope(y, x).alias("b"),
                 F.regr_avgx(y, x).alias("mx"), F.regr_count(y, x).alias("n")).first()
    return row.asDict()


def apply_line(fit: dict, y: str, x: str) -> tuple[Column, Column]:
    if not fit["n"] or fit["b"] is None:
        return C(y), F.lit(False)
    xv = F.coalesce(C(x), F.lit(fit["mx"]))
    filled = F.coalesce(C(y), F.lit(fit["a"]) + F.lit(fit["b"]) * xv)
    return filled, C(y).isNull() & filled.isNotNull()


def jitter_fill(df: DataFrame, cols: list[str], seed: int, key: list[str]) -> dict[str, Column]:
    """A null becomes k/u, k a whole number within one std of the median, u in [1.01, 1.98]."""
    middle = medians(df, cols)
    row = df.agg(*[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for i, c in enumerate(cols):
        m, s = middle[c], row[f"s_{c}"]
        if m is None:
            out[c], out[f"{c}_imputed"] = C(c), F.lit(False)
            continue
        s = s or 0.0
        k = draw_integer(F.ceil(F.lit(m - s)), F.floor(F.lit(m + s)), seeded_uniform(seed, *key, salt=2 * i + 1))
        u = 1.01 + 0.97 * seeded_uniform(seed, *key, salt=2 * i + 2)
        out[c] = F.coalesce(C(c), F.coalesce(k / u, F.lit(0.0)))
        out[f"{c}_imputed"] = C(c).isNull()
    return out


def chained_equations(df: DataFrame, cols: list[str], rounds: int = 10) -> dict[str, Column]:
    """Iterative imputation by ordinary least squares, fitted without revisiting the rows.

    Every imputed value is an affine function of its row's observed values, with
    coefficients fixed per missingness pattern. One pass collects, per pattern, the
    moment matrix of (observed values with zeros for gaps, 1); the rounds then run on
    those small matrices, and the result is applied as per-pattern expressions.
    """
    p = len(cols)
    pattern = sum((F.when(C(c).isNull(), F.lit(1 << j)).otherwise(F.lit(0)) for j, c in enumerate(cols)),
                  F.lit(0))
    z = [F.coalesce(C(c).cast("double"), F.lit(0.0)) for c in cols] + [F.lit(1.0)]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p + 1):
        for j in range(i, p + 1):
            aggs.append(F.sum(z[i] * z[j]).alias(f"s_{i}_{j}"))
    rows = df.groupBy(pattern.alias("pattern")).agg(*aggs).collect()
    moments = {}
    for r in rows:
        s = np.zeros((p + 1, p + 1))
        for i in range(p + 1):
            for j in range(i, p + 1):
                s[i, j] = s[j, i] = r[f"s_{i}_{j}"] or 0.0
        moments[r["pattern"]] = s
    def observed(pat, j):
        return not (pat >> j) & 1

    # Column means over observed values start every gap.
    total = sum(moments.values())
    counts = {j: sum(moments[pt][p, p] for pt in moments if observed(pt, j)) for j in range(p)}
    live = [j for j in range(p) if counts[j] > 0]
    means = {j: sum(moments[pt][j, p] for pt in moments if observed(pt, j)) / counts[j] for j in live}
    del total
    # maps[pattern]: (p+1)×(p+1) matrix M with current values v = M·z (last row keeps the 1).
    maps = {}
    for pt in moments:
        m = np.zeros((p + 1, p + 1))
        m[p, p] = 1.0
        for j in range(p):
            if observed(pt, j):
                m[j, j] = 1.0
            elif j in live:
                m[j, p] = means[j]
        maps[pt] = m
    for _ in range(rounds):
        for j in live:
            if all(observed(pt, j) for pt in moments):
                continue
            others = [k for k in live if k != j]
            design = others + [p]
            xtx = np.zeros((len(design), len(design)))
            xty = np.zeros(len(design))
            for pt, s in moments.items():
                if not observed(pt, j):
                    continue
                mx = maps[pt][design, :]
                xtx += mx @ s @ mx.T
                xty += mx @ s[:, j]
            beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
            for pt in moments:
                if not observed(pt, j):
                    maps[pt][j, :] = beta @ maps[pt][design, :]
    out = {}
    for j, c in enumerate(cols):
        if j not in live:
            out[c] = C(c)
            continue
        expr = C(c)
        cases = None
        for pt, m in maps.items():
            if observed(pt, j):
                continue
            val = F.lit(float(m[j, p]))
            for k in range(p):
                if m[j, k] != 0.0:
                    val = val + F.lit(float(m[j, k])) * z[k]
            cases = (F.when(pattern == pt, val) if cases is None else cases.when(pattern == pt, val))
        out[c] = F.coalesce(expr, cases) if cases is not None else expr
    return out


def minute_grid(rows: DataFrame, value_cols: list[str], step: int = 60,
                spec: PanelSpec = AUCTION) -> DataFrame:
    """Each session on a regular grid of ``step`` seconds over its span.

    The span runs from the first second rounded up to the last rounded down; a
    grid point takes the row at exactly that second, else a null row (present false).
    """
    t = C(spec.tick)
    spans = rows.groupBy(spec.entity, spec.session).agg(
        (F.ceil(F.min(t) / step) * step).cast("int").alias("_lo"),
        (F.floor(F.max(t) / step) * step).cast("int").alias("_hi"))
    grid = spans.filter(C("_lo") <= C("_hi")).select(
        spec.entity, spec.session,
        F.explode(F.sequence(C("_lo"), C("_hi"), F.lit(step))).alias(spec.tick))
    hits = rows.filter(t % step == 0).select(spec.entity, spec.session, spec.tick, *value_cols,
                                             F.lit(True).alias("present"))
    return grid.join(hits, spec.key, "left").select(
        *spec.key, *value_cols, F.coalesce(C("present"), F.lit(False)).alias("present"))


def solve_spd(a: list[list[Column]], b: list[Column]) -> list[Column]:
    """Solve a small symmetric positive-definite system A·x = b written as column expressions
    (Cholesky factorisation, then forward and back substitution). A singular system gives nulls."""
    n = len(b)
    low = [[None] * n for _ in range(n)]
    for i in range(n):
        for j in range(i + 1):
            acc = a[i][j]
            for k in range(j):
                acc = acc - low[i][k] * low[j][k]
            low[i][j] = F.sqrt(acc) if i == j else F.try_divide(acc, low[j][j])
    y = [None] * n
    for i in range(n):
        acc = b[i]
        for k in range(i):
            acc = acc - low[i][k] * y[k]
        y[i] = F.try_divide(acc, low[i][i])
    x = [None] * n
    for i in reversed(range(n)):
        acc = y[i]
        for k in range(i + 1, n):
            acc = acc - low[k][i] * x[k]
        x[i] = F.try_divide(acc, low[i][i])
    return x


def cubic_fill(rows: DataFrame, value: str = "wap", spec: PanelSpec = AUCTION,
               last_tick: int = 540, step: int = 10, centre: float = 270.0) -> DataFrame:
    """Each session's full tick grid, gaps filled by a least-squares cubic of its observed values.

    One aggregate per session collects the sums of the normal equations on centred,
    scaled time (well conditioned) and the session's observed values (at most one per
    tick); the 4×4 system is solved in column expressions and the grid is exploded
    from the same row, so the input is read once and never joined back.
    Sessions with fewer than four observed values get nulls.
    """
    seen = C(value).isNotNull()
    u = (C(spec.tick) - centre) / centre
    sums = rows.groupBy(spec.entity, spec.session).agg(
        F.count(value).alias("_n"),
        *[F.sum(F.when(seen, F.pow(u, k))).alias(f"_u{k}") for k in range(1, 7)],
        *[F.sum(F.when(seen, F.pow(u, k) * C(value))).alias(f"_y{k}") for k in range(4)],
        F.map_from_entries(F.collect_list(F.when(seen, F.struct(C(spec.tick), C(value))))).alias("_obs"))
    moment = [C("_n").cast("double")] + [C(f"_u{k}") for k in range(1, 7)]
    a = [[moment[i + j] for j in range(4)] for i in range(4)]
    coef = solve_spd(a, [C(f"_y{k}") for k in range(4)])
    fitted = sums.select(spec.entity, spec.session, "_n", "_obs", *[c.alias(f"_c{k}") for k, c in enumerate(coef)])
    grid = fitted.withColumn(spec.tick, F.explode(F.sequence(F.lit(0), F.lit(last_tick), F.lit(step))))
    ug = (C(spec.tick) - centre) / centre
    curve = C("_c0") + C("_c1") * ug + C("_c2") * ug * ug + C("_c3") * ug * ug * ug
    observed = F.element_at(C("_obs"), C(spec.tick))
    enough = C("_n") >= 4
    return grid.select(
        *spec.key,
        F.when(~enough, F.lit(None).cast("double")).otherwise(F.coalesce(observed, curve)).alias(value),
        F.when(~enough, F.lit(None).cast("string"))
        .when(observed.isNotNull(), F.lit("observed")).otherwise(F.lit("spline")).alias("source"))
