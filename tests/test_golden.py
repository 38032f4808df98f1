"""Small hand-computed cases for null, tie and boundary behaviour of the operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from closingbook.functions import rowwise
from closingbook.operators import profile
from closingbook.operators import windows as win
from closingbook.plans.features import add_row_moments

SCHEMA = "stock_id bigint, date_id int, seconds_in_bucket int, x double"


def series(spark, values, ticks=None):
    ticks = ticks or [10 * i for i in range(len(values))]
    return spark.createDataFrame([(1, 0, t, v) for t, v in zip(ticks, values)], SCHEMA)


def column(df, name):
    return [r[name] for r in df.orderBy("date_id", "seconds_in_bucket").collect()]


def approx(got, want, tol=1e-6):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None, (got, want)
        else:
            assert g is not None and math.isclose(g, w, abs_tol=tol), (got, want)


def test_lag_with_default_fills_history_and_lagged_nulls(spark):
    df = win.lag_values(series(spark, [1.0, None, 3.0]), ["x"], [1], default=9.0)
    approx(column(df, "x_lag_1"), [9, 1, 9])


def test_diff_sets_nulls_to_zero(spark):
    df = win.diff_filled(series(spark, [1.0, None, 3.0, 5.0]), ["x"], orders=1)
    approx(column(df, "x_diff"), [0, 0, 0, 2])


def test_rolling_mean_needs_full_window(spark):
    df = win.rolling_mean_full(series(spark, [1.0, None, 3.0, 5.0]), ["x"], [2])
    approx(column(df, "x_rolling_mean2"), [1, 1, 1, 4])


def test_expanding_mean_default(spark):
    df = win.expanding_mean(series(spark, [None, 2.0, None, 4.0]), ["x"])
    approx(column(df, "x_expanding_mean"), [1, 2, 2, 3])


def test_rolling_std_sample(spark):
    df = win.rolling_std(series(spark, [1.0, None, 3.0, 5.0]), ["x"], [3])
    approx(column(df, "x_std_3"), [None, None, 1.414214, 1.414214])


def test_rolling_std_padded_with_first_value(spark):
    df = win.rolling_std_padded(series(spark, [1.0, 3.0]), ["x"], [3])
    approx(column(df, "x_pstd_3"), [0.0, 0.942809])


def test_pct_change_on_forward_filled_values(spark):
    df = win.pct_change(series(spark, [1.0, None, 2.0, 0.0, 0.0, 3.0]), ["x"], [1])
    approx(column(df, "x_ret_1"), [None, 0, 1, -1, None, 0])


def test_interpolate_linear_by_position(spark):
    df = win.interpolate_linear(series(spark, [None, 1.0, None, None, 4.0, None]), ["x"])
    approx(column(df, "x"), [None, 1, 2, 3, 4, 4])


def test_product_skips_nulls(spark):
    df = spark.createDataFrame([(2.0, None), (None, None)], "a double, b double")
    got = [r[0] for r in df.select(rowwise.product_features([["a", "b"]])["a_b"]).collect()]
    assert sorted(got) == [1.0, 2.0]


def test_row_moments_bias_corrected(spark):
    rows = [(1.0, 2.0, 4.0, 9.0), (1.0, 1.0, 1.0, 1.0), (1.0, 2.0, 4.0, None)]
    df = spark.createDataFrame([(i,) + r for i, r in enumerate(rows)], "i int, a double, b double, c double, d double")
    out = add_row_moments(df, {"g": ["a", "b", "c", "d"]}).orderBy("i").collect()
    approx([r["all_g_skew"] for r in out], [1.330938, 0.0, 0.935220])
    approx([r["all_g_kurt"] for r in out], [1.5, 0.0, None])


def test_triplet_ratio_by_comparison(spark):
    df = spark.createDataFrame([(1.0, 2.0, 4.0), (1.0, 1.0, 4.0)], "a double, b double, c double")
    got = [r[0] for r in df.select(rowwise.triplet_imbalance(["a", "b", "c"])["a_b_c_imb2"]).collect()]
    approx(got, [2.0, None])


def test_triplet_skipna_with_one_null(spark):
    df = spark.createDataFrame([(1.0, None, 4.0)], "a double, b double, c double")
    got = [r[0] for r in df.select(rowwise.triplet_imbalance_skipna(["a", "b", "c"])["a_b_c_imb2"]).collect()]
    approx(got, [-4.0])


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,)], "x double")
    got = {r["p"]: r["value"] for r in profile.quantiles(df, "x", [0.05, 0.5]).collect()}
    approx([got[0.05], got[0.5]], [1.15, 3.0])


@pytest.mark.parametrize("p", [1e-7, 0.001, 0.025, 0.3, 0.5, 0.7, 0.975, 0.999, 1 - 1e-7])
def test_normal_quantile_matches_standard_library(spark, p):
    from statistics import NormalDist

    from closingbook.functions.arith import norm_ppf
    got = spark.range(1).select(norm_ppf(F.lit(p))).first()[0]
    assert math.isclose(got, NormalDist().inv_cdf(p), rel_tol=1e-9, abs_tol=1e-9)
