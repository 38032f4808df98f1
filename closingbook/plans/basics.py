"""Small panel jobs: the session recipe, polynomial terms, the panel's ends, day groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbook.functions import rowwise
from closingbook.operators import basics
from closingbook.operators import windows as win
from closingbook.plans.common import KEY, key_and, panel
from closingbook.plans.features import PRODUCT_GROUPS
from closingbook.spec import AUCTION

C = F.col
SESSION_BASE = ["wap", "reference_price", "matched_size", "imbalance_size", "bid_size", "ask_size"]


def session_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with the session recipe: two products, the spread, lags 1 and 2, the
    2-row mean, first and second differences and the expanding mean, per stock-day."""
    df = basics.drop_null_rows(panel(spark, root), ["target"])
    df = df.withColumns({**rowwise.product_features(PRODUCT_GROUPS),
                         **rowwise.subtract_features([("ask_price", "bid_price")])})
    df = win.lag_values(df, SESSION_BASE, [1, 2], scope="session", default=0.0)
    df = win.rolling_mean_full(df, SESSION_BASE, [2], scope="session")
    df = win.diff_filled(df, SESSION_BASE, orders=2, scope="session")
    df = win.expanding_mean(df, ["wap", "reference_price"], scope="session")
    feats = (list(rowwise.product_features(PRODUCT_GROUPS)) + ["ask_price_minus_bid_price"]
             + [f"{c}_lag_{k}" for c in SESSION_BASE for k in (1, 2)]
             + [f"{c}_rolling_mean2" for c in SESSION_BASE]
             + [f"{c}_diff" for c in SESSION_BASE] + [f"{c}_diff_diff" for c in SESSION_BASE]
             + ["wap_expanding_mean", "reference_price_expanding_mean"])
    return key_and(df, feats + ["target"])


POLY_COLUMNS = ["reference_price", "wap", "bid_price", "ask_price"]


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    terms = basics.polynomial_terms(POLY_COLUMNS, 2)
    square_terms = {k: v for k, v in terms.items() if k not in POLY_COLUMNS}
    return key_and(panel(spark, root).withColumns(square_terms), list(square_terms))


def head_tail_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first and last five panel rows in (day, second, stock) order."""
    rows = panel(spark, root).select(*KEY, "wap", "target")
    return basics.head_tail(rows, AUCTION.order, n).select("end", *KEY, "wap", "target")


def ordered_groups(spark: SparkSession, root: str) -> DataFrame:
    """Trading days numbered in order of first appearance, with their panel row counts."""
    return basics.ordered_groups(panel(spark, root), "date_id", AUCTION.order)
