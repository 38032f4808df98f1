"""Shared pieces of the jobs: loading the panel and shaping outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbook.sources.tables import load_panel, read_table
from closingbook.spec import AUCTION

KEY = AUCTION.key
BOOK_NUMERIC = ["imbalance_size", "reference_price", "matched_size", "far_price", "near_price",
                "bid_price", "bid_size", "ask_price", "ask_size", "wap"]
# The eleven book columns from imbalance_size to wap in stored order (flag included), then the label.
PROFILE_COLUMNS = ["imbalance_size", "imbalance_buy_sell_flag", "reference_price", "matched_size",
                   "far_price", "near_price", "bid_price", "bid_size", "ask_price", "ask_size",
                   "wap", "target"]


def panel(spark: SparkSession, root: str) -> DataFrame:
    return load_panel(spark, root)


def with_weights(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Attach index weights (``stock_weights``) by a left lookup on the stock."""
    weights = read_table(spark, root, "index_weights").select(
        "stock_id", F.col("weight").alias("stock_weights"))
    return df.join(weights, "stock_id", "left")


def key_and(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*KEY, *cols)


def fit_cutoff_day(df: DataFrame, frac: float = 0.8) -> int:
    """floor(frac · max date_id): the last day of the fitting period (one scalar)."""
    import math
    max_day = df.agg(F.max("date_id")).first()[0]
    return int(math.floor(max_day * frac)) if max_day is not None else -1
