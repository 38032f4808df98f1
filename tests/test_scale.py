"""Work that grows with the panel stays narrow: what is shuffled, and where."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from closingbook.operators import profile, quantiles
from closingbook.plans.recipes import imbalance_features
from closingbook.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def book(spark):
    """Made-up rows of three stocks."""
    fields = {f.name: f for f in SCHEMAS["auction_book"].fields}
    keys = {"stock_id": F.col("id") % 3, "date_id": F.col("id") % 5, "seconds_in_bucket": F.col("id") * 10}
    return spark.range(60).select(*(keys.get(c, F.lit(None) if f.dataType.simpleString() == "timestamp" else F.col("id") + 1)
                                    .cast(f.dataType).alias(c) for c, f in fields.items()))


def test_medians_count_values_far_from_the_middle_together(spark, monkeypatch):
    draw = np.random.default_rng(3).normal(size=5000)
    rows = spark.createDataFrame([(i % 2, float(x)) for i, x in enumerate(draw)] + [(2, 1.0), (2, 4.0), (3, None)], "k int, x double")
    seen, plain = [], quantiles.grouped_medians
    monkeypatch.setattr(quantiles, "grouped_medians", lambda counted, keys: seen.append(counted.count()) or plain(counted, keys))
    found = {r.k: r.x for r in quantiles.medians_by(rows, "k", ["x"]).collect()}
    assert found == {0: pytest.approx(np.median(draw[::2])), 1: pytest.approx(np.median(draw[1::2])), 2: 2.5}
    assert seen[0] < 300


def test_a_summary_tells_only_values_near_the_quartiles_apart(spark, monkeypatch, tmp_path):
    """Made-up columns: all values different, one value for most rows, few values, few rows with a value, none."""
    n = 40_000
    draw = np.random.default_rng(5).permutation(n)
    rows = spark.createDataFrame(pd.DataFrame({"many": draw - 0.5 * n, "hot": np.where(draw % 3 == 0, draw, 7.0), "few": draw % 3 - 1.0,
                                               "short": np.where(draw < 6, draw, np.nan), "none": np.nan})).repartition(5)
    rows = rows.replace(float("nan"), None)
    monkeypatch.setattr(quantiles, "job_path", lambda *_, **__: str(tmp_path / "counts"))
    found = {r.column: r for r in profile.describe(rows, rows.columns).collect()}
    for c, x in rows.toPandas().items():
        x = x.dropna().astype(float)
        want = [*np.percentile(x, [25, 50, 75]), x.min(), x.max()] if len(x) else [None] * 5
        assert found[c]["count"] == len(x) and [found[c][k] for k in ("q25", "q50", "q75", "min", "max")] == pytest.approx(want)
    assert spark.read.parquet(str(tmp_path / "counts")).count() < n / 50


def test_a_summary_makes_its_columns_once(spark, monkeypatch):
    seen, plain = [], profile.exact_quantiles
    monkeypatch.setattr(profile, "exact_quantiles", lambda df, *rest: seen.append(df.storageLevel) or plain(df, *rest))
    assert profile.describe(spark.range(9), ["id"]).first().q50 == 4
    assert seen[0].useDisk and not seen[0].useMemory


def test_rows_are_dealt_out_before_they_are_widened(book):
    plan = imbalance_features(book.withColumn("stock_weights", F.lit(1.0)))._jdf.queryExecution().executedPlan().toString()
    dealt = plan[plan.index("Exchange hashpartitioning(stock_id"):]
    assert plan.count("Exchange hashpartitioning(stock_id") == 1 and "liquidity_imbalance" not in dealt
