"""Feature jobs over the grid panel: row-wise families, windows, lookups.

Every job reads the snapshot history, builds the grid panel and returns the panel
key with its feature columns. Entity-scope windows share one hash partitioning by
stock, so a job shuffles the panel once after the deduplicating aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbook.functions import rowwise
from closingbook.operators import windows as win
from closingbook.operators.postprocess import per_tick
from closingbook.operators.joins import asof_second_grid, with_entity_stats
from closingbook.operators.joins import volume_regime as volume_regime_op
from closingbook.plans.common import KEY, key_and, panel, with_weights
from closingbook.sources.schemas import PRICE_COLUMNS
from closingbook.sources.tables import first_published, nan_to_null, read_table
from closingbook.spec import AUCTION

C = F.col


# ---------------------------------------------------------------- row-wise

def log_features(spark: SparkSession, root: str) -> DataFrame:
    """ln(1 + max(size, 1e-5)) of the four size columns."""
    exprs = rowwise.log_features(["imbalance_size", "matched_size", "bid_size", "ask_size"])
    return key_and(panel(spark, root).withColumns(exprs), list(exprs))


PRODUCT_GROUPS = [
    ["imbalance_buy_sell_flag", "reference_price", "ask_price", "bid_price"],
    ["imbalance_buy_sell_flag", "far_price", "near_price", "ask_price"],
]


def product_features(spark: SparkSession, root: str) -> DataFrame:
    """Null-skipping products of the flag with price groups."""
    exprs = rowwise.product_features(PRODUCT_GROUPS)
    return key_and(panel(spark, root).withColumns(exprs), list(exprs))


def subtract_features(spark: SparkSession, root: str) -> DataFrame:
    """Quoted spread as a named difference."""
    exprs = rowwise.subtract_features([("ask_price", "bid_price")])
    return key_and(panel(spark, root).withColumns(exprs), list(exprs))


def book_features(spark: SparkSession, root: str) -> DataFrame:
    exprs = rowwise.book_features()
    return key_and(panel(spark, root).withColumns(exprs), list(exprs))


def spread_features(spark: SparkSession, root: str) -> DataFrame:
    exprs = rowwise.spread_features()
    return key_and(panel(spark, root).withColumns(exprs), list(exprs))


def wap_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Size-weighted price rebuilt from the best quotes, and its gap to the published wap."""
    df = panel(spark, root).withColumn("micro_price", rowwise.micro_price())
    return key_and(df.withColumn("wap_gap", C("wap") - C("micro_price")), ["micro_price", "wap_gap"])


def notional_features(spark: SparkSession, root: str) -> DataFrame:
    exprs = rowwise.notional_features()
    return key_and(panel(spark, root).withColumns(exprs), list(exprs))


def pairwise_features(spark: SparkSession, root: str) -> DataFrame:
    exprs = rowwise.pairwise_features(PRICE_COLUMNS)
    return key_and(panel(spark, root).withColumns(exprs), list(exprs))


TRIPLET_PRICES = ["ask_price", "bid_price", "wap", "reference_price"]
TRIPLET_SIZES = ["matched_size", "bid_size", "ask_size", "imbalance_size"]


def triplet_imbalance(spark: SparkSession, root: str) -> DataFrame:
    exprs = {**rowwise.triplet_imbalance(TRIPLET_PRICES), **rowwise.triplet_imbalance(TRIPLET_SIZES)}
    return key_and(panel(spark, root).withColumns(exprs), list(exprs))


def triplet_imbalance_skipna(spark: SparkSession, root: str) -> DataFrame:
    exprs = rowwise.triplet_imbalance_skipna(PRICE_COLUMNS)
    return key_and(panel(spark, root).withColumns(exprs), list(exprs))


MOMENT_GROUPS = {
    "prices": ["reference_price", "far_price", "near_price", "ask_price", "bid_price", "wap"],
    "sizes": ["matched_size", "bid_size", "ask_size", "imbalance_size"],
}


def add_row_moments(df: DataFrame, groups: dict[str, list[str]] = MOMENT_GROUPS) -> DataFrame:
    stage1, stage2 = rowwise.row_moment_stages(groups)
    return df.withColumns(stage1).withColumns(stage2).drop(*[k for k in stage1 if k.startswith("_n_")])


def row_moments(spark: SparkSession, root: str) -> DataFrame:
    df = add_row_moments(panel(spark, root))
    cols = [f"all_{g}_{m}" for m in ("mean", "std", "skew", "kurt") for g in ("prices", "sizes")]
    return key_and(df, cols)


def clock_features(spark: SparkSession, root: str) -> DataFrame:
    exprs = rowwise.clock_features()
    return key_and(panel(spark, root).withColumns(exprs), list(exprs))


def session_timestamp(spark: SparkSession, root: str, base: dt.datetime = dt.datetime(2020, 1, 1, 9, 30),
                      offset_col: str = "seconds_in_bucket") -> DataFrame:
    """Synthetic wall clock: base + date_id days + offset seconds (calendar days)."""
    ts = rowwise.day_offset_timestamp(base, C("date_id"), C(offset_col))
    return key_and(panel(spark, root).withColumn("session_ts", ts), ["session_ts"])


def clock_bucket(spark: SparkSession, root: str, base_date: dt.date = dt.date(2031, 1, 6)) -> DataFrame:
    """Every first-published snapshot, on or off the grid, mapped to its 10-second bucket."""
    rows = first_published(read_table(spark, root, "auction_book"))
    ts = rowwise.clock_bucket(base_date, dt.time(15, 50), dt.time(15, 59))
    return key_and(rows.withColumn("bucket_ts", ts), ["bucket_ts"])


# ---------------------------------------------------------------- lookups

def entity_weight_join(spark: SparkSession, root: str) -> DataFrame:
    df = with_weights(spark, root, panel(spark, root))
    return key_and(df.withColumn("weighted_wap", C("stock_weights") * C("wap")),
                   ["stock_weights", "weighted_wap"])


def entity_stats_join(spark: SparkSession, root: str) -> DataFrame:
    df = with_entity_stats(panel(spark, root))
    return key_and(df, ["global_median_size", "global_std_size", "global_ptp_size",
                        "global_median_price", "global_std_price", "global_ptp_price"])


def volume_regime(spark: SparkSession, root: str) -> DataFrame:
    df = volume_regime_op(panel(spark, root))
    return key_and(df, ["median_vol", "bid_plus_ask_sizes", "high_volume", "high_volume_ratio",
                        "high_volume_imbalance_size", "low_volume_matched_size"])


def asof_grid_join(spark: SparkSession, root: str) -> DataFrame:
    rows = nan_to_null(first_published(read_table(spark, root, "auction_book")))
    return asof_second_grid(rows, ["wap", "imbalance_size", "matched_size"]).select(
        "stock_id", "date_id", "s", "src_second", "wap", "imbalance_size", "matched_size")


# ---------------------------------------------------------------- windows

def lag_session(spark: SparkSession, root: str) -> DataFrame:
    cols = ["wap", "reference_price", "matched_size"]
    df = win.lag_values(panel(spark, root), cols, [1, 2, 3], scope="session",
                        default={"wap": 1.0, "reference_price": 1.0, "matched_size": 0.0})
    return key_and(df, [f"{c}_lag_{k}" for c in cols for k in (1, 2, 3)])


LAG_ENTITY_COLS = ["matched_size", "imbalance_size", "reference_price", "imbalance_buy_sell_flag"]


def lag_entity(spark: SparkSession, root: str) -> DataFrame:
    df = win.lag_values(panel(spark, root), LAG_ENTITY_COLS, [1, 3, 5, 10], scope="entity",
                        template="{c}_shift_{k}")
    return key_and(df, [f"{c}_shift_{k}" for c in LAG_ENTITY_COLS for k in (1, 3, 5, 10)])


def lag_filled(spark: SparkSession, root: str) -> DataFrame:
    df = win.lag_forward_filled(panel(spark, root), ["wap", "matched_size"], 3)
    return key_and(df, [f"{c}_lag{n}" for c in ("wap", "matched_size") for n in (1, 2, 3)])


def lag_cross_section(spark: SparkSession, root: str) -> DataFrame:
    df = win.lag_cross_section(panel(spark, root), ["wap", "imbalance_size"], [1, 2])
    return key_and(df, ["wap_lag_1", "wap_lag_2", "imbalance_size_lag_1", "imbalance_size_lag_2"])


def diff_session(spark: SparkSession, root: str) -> DataFrame:
    df = win.diff_filled(panel(spark, root), ["wap", "matched_size"], orders=2, scope="session")
    return key_and(df, ["wap_diff", "matched_size_diff", "wap_diff_diff", "matched_size_diff_diff"])


def add_spread_and_weighted_wap(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    df = with_weights(spark, root, df)
    return df.withColumns({
        "price_spread": C("ask_price") - C("bid_price"),
        "weighted_wap": C("stock_weights") * C("wap"),
    })


DIFF_ENTITY_COLS = ["ask_price", "bid_price", "ask_size", "bid_size", "weighted_wap", "price_spread"]


def diff_entity(spark: SparkSession, root: str) -> DataFrame:
    df = add_spread_and_weighted_wap(spark, root, panel(spark, root))
    df = win.diff_k(df, DIFF_ENTITY_COLS, [1, 3, 5, 10])
    return key_and(df, [f"{c}_diff_{k}" for c in DIFF_ENTITY_COLS for k in (1, 3, 5, 10)])


PCT_COLS = ["matched_size", "imbalance_size", "reference_price", "imbalance_buy_sell_flag"]


def pct_change(spark: SparkSession, root: str) -> DataFrame:
    df = win.pct_change(panel(spark, root), PCT_COLS, [1, 3, 5, 10])
    return key_and(df, [f"{c}_ret_{k}" for c in PCT_COLS for k in (1, 3, 5, 10)])


def add_momentum(df: DataFrame, spec=AUCTION) -> DataFrame:
    """wap_momentum, imbalance_momentum, spread_intensity along the entity series."""
    w = spec.entity_window()
    df = df.withColumn("_ff_wwap", F.last(C("weighted_wap"), ignorenulls=True).over(
        w.rowsBetween(win.UNBOUNDED, 0)))
    out = {
        "wap_momentum": win.relative_change(C("_ff_wwap"), F.lag(C("_ff_wwap"), 6).over(w)),
        "imbalance_momentum": win.stage_safe_ratio(
            C("imbalance_size") - F.lag(C("imbalance_size"), 1).over(w), C("matched_size")),
        "spread_intensity": C("price_spread") - F.lag(C("price_spread"), 1).over(w),
    }
    return df.withColumns(out).drop("_ff_wwap")


def momentum_features(spark: SparkSession, root: str) -> DataFrame:
    df = add_momentum(add_spread_and_weighted_wap(spark, root, panel(spark, root)))
    return key_and(df, ["wap_momentum", "imbalance_momentum", "spread_intensity"])


def add_change_gaps(df: DataFrame, shifts=(3, 5, 10), spec=AUCTION) -> DataFrame:
    w = spec.entity_window()

    def change(c, k):
        return C(c) - F.lag(C(c), k).over(w)

    out = {}
    for k in shifts:
        out[f"price_change_diff_{k}"] = change("bid_price", k) - change("ask_price", k)
        out[f"size_change_diff_{k}"] = change("bid_size", k) - change("ask_size", k)
    return df.withColumns(out)


def bid_ask_change_gap(spark: SparkSession, root: str) -> DataFrame:
    df = add_change_gaps(panel(spark, root))
    return key_and(df, [f"{p}_change_diff_{k}" for k in (3, 5, 10) for p in ("price", "size")])


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    df = win.rolling_mean_full(panel(spark, root), ["wap", "matched_size"], [2, 5], scope="session")
    return key_and(df, ["wap_rolling_mean2", "wap_rolling_mean5",
                        "matched_size_rolling_mean2", "matched_size_rolling_mean5"])


def expanding_mean(spark: SparkSession, root: str) -> DataFrame:
    df = win.expanding_mean(panel(spark, root), ["wap", "reference_price"], scope="session")
    return key_and(df, ["wap_expanding_mean", "reference_price_expanding_mean"])


def rolling_std(spark: SparkSession, root: str) -> DataFrame:
    df = win.rolling_std(panel(spark, root), ["bid_size", "ask_size"], [5, 10, 30])
    return key_and(df, [f"{c}_std_{w}" for c in ("bid_size", "ask_size") for w in (5, 10, 30)])


def rolling_std_padded(spark: SparkSession, root: str) -> DataFrame:
    df = win.rolling_std_padded(panel(spark, root), ["bid_size", "ask_size"], [5, 10, 30])
    return key_and(df, [f"{c}_pstd_{w}" for c in ("bid_size", "ask_size") for w in (5, 10, 30)])


ROLLING_DIFF_COLS = ["ask_price", "bid_price", "ask_size", "bid_size"]


def rolling_diff_stats(spark: SparkSession, root: str) -> DataFrame:
    df = win.rolling_diff_stats(panel(spark, root), ROLLING_DIFF_COLS, [3, 5, 10])
    cols = [f"rolling_{s}_{c}_{w}" for w in (3, 5, 10) for c in ROLLING_DIFF_COLS
            for s in ("diff", "std_diff")]
    return key_and(df, cols)


def forward_excess_return(spark: SparkSession, root: str) -> DataFrame:
    """10⁴·(r − weighted index r), r the 60-second forward wap ratio within the session."""
    df = win.forward_value(panel(spark, root), "wap", 60, name="_wap_fwd")
    df = with_weights(spark, root, df)
    r = F.when(C("wap") == 0, F.lit(None).cast("double")).otherwise(F.try_divide(C("_wap_fwd"), C("wap")))
    df = df.withColumn("_r", r)
    use = C("_r").isNotNull() & C("stock_weights").isNotNull()
    index = F.try_divide(F.sum(F.when(use, C("stock_weights") * C("_r"))), F.sum(F.when(use, C("stock_weights"))))
    df = per_tick(df.select(*KEY, "_r", "stock_weights"), index.alias("_index"))
    return key_and(df.withColumn("excess_return", (C("_r") - C("_index")) * 10000), ["excess_return"])


FFILL_COLS = ["far_price", "near_price", "reference_price", "wap", "imbalance_size", "matched_size"]


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    return key_and(win.forward_filled(panel(spark, root), FFILL_COLS), FFILL_COLS)


def backward_fill(spark: SparkSession, root: str) -> DataFrame:
    return key_and(win.backward_filled(panel(spark, root), ["far_price", "near_price"]),
                   ["far_price", "near_price"])


def interpolate_linear(spark: SparkSession, root: str) -> DataFrame:
    return key_and(win.interpolate_linear(panel(spark, root), ["far_price", "near_price"]),
                   ["far_price", "near_price"])


def fill_from_midpoint(spark: SparkSession, root: str) -> DataFrame:
    df = panel(spark, root)
    mid = (C("bid_price") + C("ask_price")) / 2
    return key_and(df.select(*KEY, F.coalesce(C("reference_price"), mid).alias("reference_price"),
                             (C("reference_price").isNull() & mid.isNotNull()).alias("filled")),
                   ["reference_price", "filled"])
