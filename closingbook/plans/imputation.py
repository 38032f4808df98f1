"""Imputation and resampling jobs over the grid panel and the raw snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbook.operators import imputation
from closingbook.plans.common import KEY, key_and, panel
from closingbook.sources.tables import feed_rows, first_published, nan_to_null, read_table

C = F.col


def impute_regression(spark: SparkSession, root: str) -> DataFrame:
    """Missing matched size from a least-squares line on the reference price."""
    p = panel(spark, root)
    filled, imputed = imputation.apply_line(imputation.fit_line(p, "matched_size", "reference_price"),
                                            "matched_size", "reference_price")
    return p.select(*KEY, filled.alias("matched_size"), imputed.alias("imputed"))


def impute_jitter(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    cols = ["imbalance_size", "matched_size"]
    p = panel(spark, root)
    exprs = imputation.jitter_fill(p, cols, seed, KEY)
    return key_and(p.withColumns(exprs), ["imbalance_size", "matched_size",
                                          "imbalance_size_imputed", "matched_size_imputed"])


ITERATIVE_COLS = ["reference_price", "bid_price", "ask_price", "wap", "near_price", "far_price"]


def impute_iterative(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root)
    exprs = imputation.chained_equations(p, ITERATIVE_COLS, rounds=10)
    return key_and(p.withColumns(exprs), ITERATIVE_COLS)


def resample_grid(spark: SparkSession, root: str) -> DataFrame:
    rows = nan_to_null(first_published(read_table(spark, root, "auction_book")))
    return imputation.minute_grid(rows, ["wap", "imbalance_size"], 60)


def interpolate_spline(spark: SparkSession, root: str) -> DataFrame:
    """Each stock-day's 55 ticks, gaps filled by a least-squares cubic of its observed wap."""
    p = panel(spark, root).select("stock_id", "date_id", "seconds_in_bucket", "wap")
    return imputation.cubic_fill(p, "wap")


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Flag levels fitted on the panel (first dropped), applied to the feed; unseen gives zeros."""
    levels = sorted(r[0] for r in panel(spark, root).select("imbalance_buy_sell_flag").distinct()
                    .filter(C("imbalance_buy_sell_flag").isNotNull()).collect())
    feed = feed_rows(read_table(spark, root, "feed_ticks"))
    cols = {f"imbalance_buy_sell_flag_{v}": F.when(C("imbalance_buy_sell_flag") == v, 1).otherwise(0).cast("int")
            for v in levels[1:]}
    return feed.select("row_id", *[e.alias(n) for n, e in cols.items()])
