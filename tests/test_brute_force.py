"""Jobs without reference SQL, checked against NumPy/pandas versions written from their definitions."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from closingbook.operators.quantiles import exact_quantiles
from closingbook.plans import imputation, profiling, scaling
from closingbook.plans.sql import HERE
from tests.compare import duck, spark_pdf

KEY = ["stock_id", "date_id", "seconds_in_bucket"]


@pytest.fixture(scope="module")
def panel_pdf(sf001):
    return duck(sf001, (HERE / "grid_panel.sql").read_text())


def by_key(df):
    return df.sort_values(KEY).reset_index(drop=True)


def fit_rows(p):
    return p[p["date_id"] <= math.floor(0.8 * p["date_id"].max())]


def test_exact_quantiles_match_numpy(spark, sf001, panel_pdf):
    from closingbook.plans.common import panel
    probs = [j / 999 for j in range(1000)]
    got = exact_quantiles(panel(spark, sf001), ["matched_size", "target"], probs)
    for c in ("matched_size", "target"):
        want = np.quantile(panel_pdf[c].dropna().to_numpy(), probs)
        assert np.allclose(got[c], want, rtol=1e-12, atol=1e-12)


def test_quantile_normal_matches_interpolation_both_ways(spark, sf001, panel_pdf):
    got = by_key(spark_pdf(scaling.scale_quantile_normal(spark, sf001)))
    p = by_key(panel_pdf)
    fit = fit_rows(p)
    refs = np.linspace(0, 1, 1000)
    lo, hi = NormalDist().inv_cdf(1e-7), NormalDist().inv_cdf(1 - 1e-7)
    for c in ("imbalance_size", "matched_size"):
        q = np.quantile(fit[c].dropna().to_numpy(), refs)
        x = p[c].to_numpy(dtype=float)
        u = 0.5 * (np.interp(x, q, refs) - np.interp(-x, -q[::-1], -refs[::-1]))
        u = np.where(x <= q[0], 0.0, np.where(x >= q[-1], 1.0, u))
        z = np.array([np.nan if np.isnan(v) else NormalDist().inv_cdf(min(max(v, 1e-7), 1 - 1e-7)) for v in u])
        want = np.clip(z, lo, hi)
        assert np.allclose(got[c].to_numpy(dtype=float), want, rtol=1e-7, atol=1e-7, equal_nan=True)


def yeo_johnson(x, lam):
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
    return out


def test_yeo_johnson_grid_choice(spark, sf001, panel_pdf):
    got = by_key(spark_pdf(scaling.scale_yeo_johnson(spark, sf001)))
    p = by_key(panel_pdf)
    fit = fit_rows(p)
    grid = [round(-2.0 + 0.1 * i, 1) for i in range(51)]
    for c in ("imbalance_size", "matched_size"):
        x = fit[c].dropna().to_numpy(dtype=float)
        ll = [-(len(x) / 2) * np.log(np.var(yeo_johnson(x, lam))) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))
              for lam in grid]
        best = grid[int(np.nanargmax(ll))]
        assert got[f"{c}_lambda"].iloc[0] == pytest.approx(best)
        t = yeo_johnson(x, best)
        m, s = t.mean(), t.std() or 1.0
        allx = p[c].to_numpy(dtype=float)
        want = np.full(len(allx), np.nan)
        ok = ~np.isnan(allx)
        want[ok] = (yeo_johnson(allx[ok], best) - m) / s
        assert np.allclose(got[c].to_numpy(dtype=float), want, rtol=1e-6, atol=1e-9, equal_nan=True)


def test_chained_imputation_matches_row_level_rounds(spark, sf001, panel_pdf):
    cols = ["reference_price", "bid_price", "ask_price", "wap", "near_price", "far_price"]
    got = by_key(spark_pdf(imputation.impute_iterative(spark, sf001)))
    p = by_key(panel_pdf)
    obs = p[cols].notna().to_numpy()
    cur = p[cols].to_numpy(dtype=float).copy()
    means = np.nanmean(cur, axis=0)
    for j in range(len(cols)):
        cur[~obs[:, j], j] = means[j]
    for _ in range(10):
        for j in range(len(cols)):
            if obs[:, j].all():
                continue
            others = [k for k in range(len(cols)) if k != j]
            design = np.column_stack([cur[:, others], np.ones(len(cur))])
            beta = np.linalg.lstsq(design[obs[:, j]], cur[obs[:, j], j], rcond=None)[0]
            cur[~obs[:, j], j] = design[~obs[:, j]] @ beta
    assert np.allclose(got[cols].to_numpy(dtype=float), cur, rtol=1e-6, atol=1e-6)


def test_cubic_fill_per_session(spark, sf001, panel_pdf):
    got = spark_pdf(imputation.interpolate_spline(spark, sf001)).set_index(KEY)
    for (s, d), g in panel_pdf.groupby(["stock_id", "date_id"]):
        obs = g.dropna(subset=["wap"])
        ticks = np.arange(0, 541, 10)
        rows = got.loc[(s, d)].sort_index()
        if len(obs) < 4:
            assert rows["wap"].isna().all()
            continue
        coef = np.polyfit(obs["seconds_in_bucket"].to_numpy(float), obs["wap"].to_numpy(float), 3)
        seen = dict(zip(obs["seconds_in_bucket"], obs["wap"]))
        want = [seen.get(t, np.polyval(coef, t)) for t in ticks]
        assert np.allclose(rows["wap"].to_numpy(float), want, rtol=1e-8, atol=1e-8)
        assert list(rows["source"]) == ["observed" if t in seen else "spline" for t in ticks]


def test_density_histogram_and_qq(spark, sf001, panel_pdf):
    x = panel_pdf["target"].dropna().to_numpy(float)
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    dens = spark_pdf(profiling.kernel_density(spark, sf001)).sort_values("i")
    g = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    want = np.exp(-0.5 * ((g[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose(dens["density"].to_numpy(), want, rtol=1e-9)
    assert abs(np.trapezoid(want, g) - 1) < 0.01
    hist = spark_pdf(profiling.histogram(spark, sf001))
    counts, edges = np.histogram(x, bins=50)
    allv = hist[hist["variant"] == "all"].sort_values("bin")
    assert list(allv["n"]) == list(counts)
    inner = hist[hist["variant"] == "inner"].sort_values("bin")
    inner_x = x[(x > -10) & (x < 10)]
    assert list(inner["n"]) == list(np.histogram(inner_x, bins=np.arange(-10, 10.25, 0.5))[0])
    qq = spark_pdf(profiling.normal_qq(spark, sf001)).sort_values("p")
    probs = (np.arange(100) + 0.5) / 100
    assert np.allclose(qq["sample"], np.quantile(x, probs))
    theo = np.array([NormalDist().inv_cdf(p) for p in probs])
    slope, intercept = np.polyfit(theo, np.quantile(x, probs), 1)
    assert qq["slope"].iloc[0] == pytest.approx(slope) and qq["intercept"].iloc[0] == pytest.approx(intercept)


def test_prune_correlated_against_pandas(spark, sf001, panel_pdf):
    cols = ["imbalance_size", "imbalance_buy_sell_flag", "reference_price", "matched_size", "far_price",
            "near_price", "bid_price", "bid_size", "ask_price", "ask_size", "wap", "target"]
    corr = panel_pdf[cols].astype(float).corr()
    got = spark_pdf(profiling.prune_correlated(spark, sf001)).set_index("column")
    for j, c in enumerate(cols):
        by = next((cols[i] for i in range(j) if corr.iloc[i, j] >= 0.99), None)
        assert got.loc[c, "kept"] == (by is None)
        assert (got.loc[c, "by"] if got.loc[c, "by"] is not None and not pd.isna(got.loc[c, "by"]) else None) == by


def test_seeded_draws_are_stable_and_bounded(spark, sf001):
    from closingbook.plans import splits
    a = spark_pdf(splits.split_random(spark, sf001)).sort_values(KEY).reset_index(drop=True)
    b = spark_pdf(splits.split_random(spark, sf001).repartition(3)).sort_values(KEY).reset_index(drop=True)
    assert (a["split"] == b["split"]).all()
    n = len(a)
    assert abs((a["split"] == "test").sum() - 0.2 * n) <= 0.01 * n + 10
    j = spark_pdf(imputation.impute_jitter(spark, sf001))
    assert j["imbalance_size"].notna().all() and j["matched_size"].notna().all()
