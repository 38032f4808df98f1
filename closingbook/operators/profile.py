"""Profiling aggregates: summaries, moments, quantiles, histograms, correlations.

Statistics are computed in one pass where possible: columns are unpivoted to a
long (column, value) table and aggregated per column, so partial aggregation
happens map-side and only per-column buffers reach the final stage.
"""

from __future__ import annotations

import itertools
import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbook.functions.arith import bias_corrected_kurt, bias_corrected_skew, norm_ppf_scalar
from closingbook.operators.quantiles import bounds, exact_quantiles

C = F.col


def long_values(df: DataFrame, cols: list[str], value_type: str = "double") -> DataFrame:
    """(column, value) pairs of the given columns, nulls included."""
    return df.select(*[C(c).cast(value_type).alias(c) for c in cols]).unpivot(
        [], cols, "column", "value")


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    The columns are passed over twice. They wait on disk meanwhile: that leaves memory to the tasks, and what ``df`` shuffles
    and sorts to make them is done once.
    """
    probs = [0.25, 0.5, 0.75]
    values = df.select(*cols).persist(StorageLevel.DISK_ONLY)
    stats = long_values(values, cols).groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        bounds("value", probs).alias("bounds"),
    ).collect()
    quartiles = exact_quantiles(values, cols, probs, {r["column"]: r["bounds"] for r in stats})
    values.unpersist()
    return df.sparkSession.createDataFrame(
        [(r["column"], r["count"], r["mean"], r["std"], r["min"], *(quartiles[r["column"]] or [None] * 3), r["max"]) for r in stats],
        "column string, count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double")


def moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """n, sample variance, bias-corrected skewness and excess kurtosis per column."""
    agg = long_values(df, cols).groupBy("column").agg(
        F.count("value").alias("n"),
        F.var_samp("value").alias("var"),
        F.var_pop("value").alias("_vp"),
        F.skewness("value").alias("_g1"),
        F.kurtosis("value").alias("_g2"),
    )
    n = C("n").cast("double")
    skew = F.when(C("n") >= 3, F.when(C("_vp") == 0, F.lit(0.0)).otherwise(bias_corrected_skew(n, C("_g1"))))
    kurt = F.when(C("n") >= 4, F.when(C("_vp") == 0, F.lit(0.0)).otherwise(bias_corrected_kurt(n, C("_g2"))))
    return agg.select("column", "n", F.when(C("n") >= 2, C("var")).alias("var"),
                      skew.alias("skew"), kurt.alias("kurt"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    counts = long_values(df, cols, "bigint").filter(C("value").isNotNull()) \
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column").orderBy(C("n").desc(), C("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def quantiles(df: DataFrame, col: str, probs: list[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles (position p·(n−1))."""
    found = exact_quantiles(df, [col], probs)[col] or []
    return df.sparkSession.createDataFrame(list(zip(map(float, probs), found)), "p double, value double")


def histogram_all(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max, [lo, hi) except the last, which holds max."""
    spark = df.sparkSession
    vals = df.select(C(col).alias("x")).filter(C("x").isNotNull())
    lo_hi = vals.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).first()
    mn, mx = lo_hi["mn"], lo_hi["mx"]
    if mn is None:
        return spark.createDataFrame([], "variant string, bin int, lo double, hi double, n bigint")
    if mn == mx:
        return vals.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("all").alias("variant"), F.lit(0).alias("bin"), F.lit(mn).alias("lo"),
            F.lit(mx).alias("hi"), "n")
    step = (mx - mn) / bins
    edges = [mn + i * step for i in range(bins)] + [mx]
    edge_arr = F.array(*[F.lit(float(e)) for e in edges])
    guess = F.least(F.greatest(F.floor((C("x") - mn) / step).cast("int"), F.lit(0)), F.lit(bins - 1))
    # Correct the arithmetic guess against the exact edges so every bin is [lo, hi).
    b = F.when(C("x") < F.element_at(edge_arr, guess + 1), guess - 1) \
        .when((C("x") >= F.element_at(edge_arr, guess + 2)) & (guess < bins - 1), guess + 1) \
        .otherwise(guess)
    counts = vals.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(C("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.lit("all").alias("variant"), "bin",
        F.element_at(edge_arr, C("bin") + 1).alias("lo"),
        F.element_at(edge_arr, C("bin") + 2).alias("hi"),
        F.coalesce(C("n"), F.lit(0)).cast("bigint").alias("n"))


def histogram_fixed(df: DataFrame, col: str, start: float, width: float, bins: int,
                    variant: str) -> DataFrame:
    """Fixed bins [start + i·width, start + (i+1)·width) over values inside the open range."""
    spark = df.sparkSession
    end = start + width * bins
    vals = df.select(C(col).alias("x")).filter((C("x") > start) & (C("x") < end))
    b = F.floor((C("x") - start) / width).cast("int")
    counts = vals.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(C("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.lit(variant).alias("variant"), "bin",
        (F.lit(start) + C("bin") * width).alias("lo"),
        (F.lit(start) + (C("bin") + 1) * width).alias("hi"),
        F.coalesce(C("n"), F.lit(0)).cast("bigint").alias("n"))


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a fixed grid with Scott's bandwidth s·n^(−1/5).

    The grid is known after one small aggregate, so the density of all grid points
    is one more pass: one sum per grid point, no pairing of rows with grid points.
    """
    spark = df.sparkSession
    vals = df.select(C(col).alias("x")).filter(C("x").isNotNull())
    st = vals.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"),
                  F.min("x").alias("mn"), F.max("x").alias("mx")).first()
    n, s = st["n"], st["s"]
    if not n or s is None or s == 0:
        return spark.createDataFrame([], "i int, g double, density double")
    h = s * n ** (-0.2)
    lo, hi = st["mn"] - 3 * h, st["mx"] + 3 * h
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    sums = vals.agg(*[F.sum(F.exp(-0.5 * F.pow((F.lit(g) - C("x")) / h, 2))).alias(f"d{i}")
                      for i, g in enumerate(grid)])
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return sums.select(F.posexplode(F.array(*[C(f"d{i}") for i in range(points)])).alias("i", "_d")) \
        .select(C("i").cast("int").alias("i"),
                F.element_at(F.array(*[F.lit(g) for g in grid]), C("i") + 1).alias("g"),
                (C("_d") * norm).alias("density"))


def normal_qq(df: DataFrame, col: str, points: int = 100) -> DataFrame:
    probs = [(i + 0.5) / points for i in range(points)]
    rows = quantiles(df, col, probs).join(
        df.sparkSession.createDataFrame([(p, norm_ppf_scalar(p)) for p in probs], "p double, theoretical double"), "p") \
        .withColumnRenamed("value", "sample")
    whole = Window.partitionBy()  # 100 summary rows, not the panel
    return rows.select("p", "theoretical", "sample",
                       F.regr_slope("sample", "theoretical").over(whole).alias("slope"),
                       F.regr_intercept("sample", "theoretical").over(whole).alias("intercept"))


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair on pairwise-complete rows, from one aggregate.

    Rows are grouped by which columns they have (a null pattern; few in practice),
    with sums, cross-products, minima and maxima of the columns centred on their
    means. A pair's statistics add up the patterns holding both columns, so every
    pair is pairwise-complete without revisiting the rows. Only these moment sums
    reach the driver.
    """
    spark = df.sparkSession
    k = len(cols)
    centres = df.agg(*[F.avg(C(c).cast("double")).alias(c) for c in cols]).first()
    x = [C(c).cast("double") - F.lit(centres[c] or 0.0) for c in cols]
    pattern = sum((F.when(C(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)), F.lit(0))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i]).alias(f"s{i}") for i in range(k)]
    aggs += [F.min(x[i]).alias(f"lo{i}") for i in range(k)] + [F.max(x[i]).alias(f"hi{i}") for i in range(k)]
    aggs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    groups = df.groupBy(pattern.alias("pattern")).agg(*aggs).collect()
    rows = []
    for i in range(k):
        for j in range(k):
            a, b = min(i, j), max(i, j)
            hit = [g for g in groups if (g["pattern"] >> i) & 1 and (g["pattern"] >> j) & 1]
            n = sum(g["n"] for g in hit)
            r = None
            if n >= 2:
                sa, sb = sum(g[f"s{i}"] for g in hit), sum(g[f"s{j}"] for g in hit)
                saa, sbb = sum(g[f"p{i}_{i}"] for g in hit), sum(g[f"p{j}_{j}"] for g in hit)
                sab = sum(g[f"p{a}_{b}"] for g in hit)
                const_a = min(g[f"lo{i}"] for g in hit) == max(g[f"hi{i}"] for g in hit)
                const_b = min(g[f"lo{j}"] for g in hit) == max(g[f"hi{j}"] for g in hit)
                if not (const_a or const_b):
                    va, vb = n * saa - sa * sa, n * sbb - sb * sb
                    if va > 0 and vb > 0:
                        r = 1.0 if i == j else max(-1.0, min(1.0, (n * sab - sa * sb) / math.sqrt(va * vb)))
            rows.append((cols[i], cols[j], n, r))
    return spark.createDataFrame(rows, "col_a string, col_b string, n bigint, r double")


def prune_correlated(pairs: DataFrame, cols: list[str], threshold: float = 0.99) -> DataFrame:
    """Drop column j when an earlier column i has r(i, j) ≥ threshold; ``by`` is the first such i."""
    spark = pairs.sparkSession
    pos = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, position int")
    hits = (pairs.join(pos.withColumnRenamed("column", "col_a").withColumnRenamed("position", "pa"), "col_a")
            .join(pos.withColumnRenamed("column", "col_b").withColumnRenamed("position", "pb"), "col_b")
            .filter((C("pa") < C("pb")) & (C("r") >= threshold))
            .groupBy("col_b").agg(F.min_by("col_a", "pa").alias("by")))
    return pos.join(hits.withColumnRenamed("col_b", "column"), "column", "left").select(
        "column", "position", C("by").isNull().alias("kept"), "by")
