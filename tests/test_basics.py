"""Projection, filtering and set operators on small inputs built here."""

from __future__ import annotations

from closingbook.operators import basics
from closingbook.plans import profiling


def test_drop_and_select(spark):
    df = spark.createDataFrame([(1, 2.0, "a")], "k int, x double, s string")
    assert basics.drop_columns(df, ["x", "absent"]).columns == ["k", "s"]
    assert basics.select_columns(df, numeric_only=True, exclude=["k"]).columns == ["x"]


def test_replace_infinite_keeps_nan(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("nan"),), (1.5,)], "x double")
    got = [r[0] for r in basics.replace_infinite(df, ["x"], 0.0).collect()]
    assert got[:2] == [0.0, 0.0] and got[2] != got[2] and got[3] == 1.5


def test_union_batches_aligns_by_name(spark):
    a = spark.createDataFrame([(1, 2.0)], "k int, x double")
    b = spark.createDataFrame([(3.0, 2)], "y double, k int")
    out = basics.union_batches([a, b]).orderBy("k").collect()
    assert [(r["k"], r["x"], r["y"]) for r in out] == [(1, 2.0, None), (2, None, 3.0)]


def test_indicator_labels(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "holiday int")
    assert [r[0] for r in basics.indicator_labels(df, ["holiday"]).collect()] == ["holiday", "-", None]


def test_downcast_applies_chosen_types(spark, sf0001):
    from closingbook.plans.common import panel
    choice = {r["column"]: r["new_type"] for r in profiling.downcast_numeric(spark, sf0001).collect()}
    cast = basics.apply_downcast(panel(spark, sf0001), choice)
    assert dict(cast.dtypes)["seconds_in_bucket"] == "smallint"
    assert dict(cast.dtypes)["wap"] == "float"
    assert cast.count() == panel(spark, sf0001).count()
