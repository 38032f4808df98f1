"""Composed feature tables: the model recipes built from the operators.

Each recipe stages its projections so windows over the same scope share one
Window node, and computes entity-scope windows before session-scope ones so the
windows of a recipe share one shuffle of the panel by stock; medians by stock read it once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbook.functions import rowwise
from closingbook.functions.arith import safe_div
from closingbook.operators import imputation, scaling
from closingbook.operators import windows as win
from closingbook.operators.joins import volume_regime as add_volume_regime
from closingbook.plans.common import KEY, fit_cutoff_day, panel, with_weights
from closingbook.plans.features import (
    DIFF_ENTITY_COLS, LAG_ENTITY_COLS, MOMENT_GROUPS, PCT_COLS, ROLLING_DIFF_COLS, TRIPLET_PRICES,
    TRIPLET_SIZES, add_row_moments,
)
from closingbook.plans.sequences import MAX_STEPS, left_pad
from closingbook.sources.schemas import PRICE_COLUMNS
from closingbook.sources.tables import feed_rows, first_published, nan_to_null, read_table
from closingbook.spec import AUCTION

C = F.col


def imbalance_features(df: DataFrame) -> DataFrame:
    """The ~160-column imbalance recipe over a panel that already carries ``stock_weights``.

    Three stages: row-wise families; every window value that needs only row-wise
    inputs (lags, running fills, k-row differences, per-stock statistics) in one
    Window node; then what builds on those (returns, momentum, rolling statistics of
    differences) in a second. Both share the stock partitioning and order, which the
    rows get before they are widened.
    """
    df = df.repartition(AUCTION.entity).sortWithinPartitions(*AUCTION.key)
    book = rowwise.book_features()
    spread = rowwise.spread_features()
    pair_imb = {k: v for k, v in rowwise.pairwise_features(PRICE_COLUMNS).items() if k.endswith("_imb")}
    trip = {**rowwise.triplet_imbalance(TRIPLET_PRICES), **rowwise.triplet_imbalance(TRIPLET_SIZES)}
    clock = {k: v for k, v in rowwise.clock_features().items() if k != "running_second"}
    df = df.withColumns({**book, **spread, **pair_imb, **trip, **clock,
                         "weighted_wap": C("stock_weights") * C("wap"),
                         "micro_price": rowwise.micro_price()})
    df = add_row_moments(df, MOMENT_GROUPS)

    w = AUCTION.entity_window()
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    # Median needs an unordered window; it shares the stock partitioning, so no extra shuffle.
    whole = Window.partitionBy(AUCTION.entity)
    lagged = {}
    for c in LAG_ENTITY_COLS:
        for k in (1, 3, 5, 10):
            lagged[f"{c}_shift_{k}"] = F.lag(c, k).over(w)
    for c in DIFF_ENTITY_COLS:
        for k in (1, 3, 5, 10):
            lagged[f"{c}_diff_{k}"] = C(c) - F.lag(c, k).over(w)
    for k in (3, 5, 10):
        lagged[f"price_change_diff_{k}"] = (C("bid_price") - F.lag("bid_price", k).over(w)) - (
            C("ask_price") - F.lag("ask_price", k).over(w))
        lagged[f"size_change_diff_{k}"] = (C("bid_size") - F.lag("bid_size", k).over(w)) - (
            C("ask_size") - F.lag("ask_size", k).over(w))
    lagged.update({f"_ff_{c}": F.last(c, ignorenulls=True).over(upto) for c in PCT_COLS})
    lagged["_ff_wwap"] = F.last("weighted_wap", ignorenulls=True).over(upto)
    lagged["_mid_lag5"] = F.lag("mid_price", 5).over(w)
    lagged["_imb_lag1"] = F.lag("imbalance_size", 1).over(w)
    lagged["_spread_lag1"] = F.lag("price_spread", 1).over(w)
    lagged.update({
        "global_median_size": F.median("bid_size").over(whole) + F.median("ask_size").over(whole),
        "global_std_size": F.stddev_samp("bid_size").over(whole) + F.stddev_samp("ask_size").over(whole),
        "global_ptp_size": F.max("bid_size").over(whole) - F.min("bid_size").over(whole),
        "global_median_price": F.median("bid_price").over(whole) + F.median("ask_price").over(whole),
        "global_std_price": F.stddev_samp("bid_price").over(whole) + F.stddev_samp("ask_price").over(whole),
        "global_ptp_price": F.max("bid_price").over(whole) - F.min("ask_price").over(whole),
    })
    df = df.withColumns(lagged)

    built = {
        "mid_price_movement": F.coalesce(F.signum(C("mid_price") - C("_mid_lag5")), F.lit(0.0)),
        "wap_momentum": win.relative_change(C("_ff_wwap"), F.lag("_ff_wwap", 6).over(w)),
        "imbalance_momentum": safe_div(C("imbalance_size") - C("_imb_lag1"), C("matched_size")),
        "spread_intensity": C("price_spread") - C("_spread_lag1"),
    }
    for c in PCT_COLS:
        for k in (1, 3, 5, 10):
            built[f"{c}_ret_{k}"] = win.relative_change(C(f"_ff_{c}"), F.lag(f"_ff_{c}", k).over(w))
    for size in (3, 5, 10):
        frame = w.rowsBetween(1 - size, 0)
        for c in ROLLING_DIFF_COLS:
            d = C(f"{c}_diff_{size}")
            full = F.count(d).over(frame) == size
            built[f"rolling_diff_{c}_{size}"] = F.when(full, F.avg(d).over(frame))
            built[f"rolling_std_diff_{c}_{size}"] = F.when(full, F.stddev_samp(d).over(frame))
    df = df.withColumns(built).withColumn("mid_price*volume", C("mid_price_movement") * C("volume"))
    return df.drop("_ff_wwap", "_mid_lag5", "_imb_lag1", "_spread_lag1", *[f"_ff_{c}" for c in PCT_COLS])


def imbalance_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Book, spread, pair, triplet, moment, lag, return, rolling, clock and per-stock features."""
    p = with_weights(spark, root, panel(spark, root))
    return imbalance_features(p).drop("row_id", "published_at", "time_id")


def volume_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Rolling size stds, regime flags, notional features, 45 pair and 20 triplet columns."""
    df = win.rolling_std(panel(spark, root), ["bid_size", "ask_size"], [5, 10, 30])
    df = add_volume_regime(df)
    df = df.withColumns({**rowwise.notional_features(), **rowwise.pairwise_features(PRICE_COLUMNS),
                         **rowwise.triplet_imbalance_skipna(PRICE_COLUMNS)})
    return df.drop("row_id", "published_at", "time_id")


SEQUENCE_INPUTS = ["wap", "reference_price", "matched_size", "imbalance_size", "bid_size", "ask_size"]


def sequence_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Logs, lags 1 and 6, 2-row means, differences to third order, fills: the recurrent recipe."""
    sizes = ["matched_size", "imbalance_size", "bid_size", "ask_size"]
    df = df.withColumns(rowwise.log_features(sizes))
    df = win.forward_filled(df, ["wap", "reference_price"] + [f"{c}_log" for c in sizes])
    df = win.lag_values(df, ["wap", "reference_price"], [1, 6], scope="session", default=1.0)
    df = win.rolling_mean_full(df, ["wap", "reference_price"], [2], scope="session")
    df = win.diff_filled(df, ["wap", "reference_price"], orders=3, scope="session")
    df = win.expanding_mean(df, ["wap"], scope="session")
    feats = (["wap", "reference_price", "imbalance_buy_sell_flag", "seconds_in_bucket"]
             + [f"{c}_log" for c in sizes]
             + [f"{c}_lag_{k}" for c in ("wap", "reference_price") for k in (1, 6)]
             + ["wap_rolling_mean2", "reference_price_rolling_mean2", "wap_expanding_mean"]
             + [f"{c}{'_diff' * n}" for c in ("wap", "reference_price") for n in (1, 2, 3)])
    return df.fillna(1.0, subset=feats), feats


def sequence_training_set(spark: SparkSession, root: str, stride: int = 3) -> DataFrame:
    """Standardised recurrent features as left-padded 60-step sequences, every third row."""
    p = panel(spark, root)
    df, feats = sequence_features(p)
    fit = scaling.fit_standard(df.filter(C("date_id") <= fit_cutoff_day(p)), feats)
    df = df.withColumns(scaling.apply_standard(fit))
    w = AUCTION.session_window()
    step = F.array(*[C(c).cast("float") for c in feats])
    df = df.withColumns({"_pos": F.row_number().over(w) - 1,
                         "_seq": F.collect_list(step).over(w.rowsBetween(1 - MAX_STEPS, 0))})
    anchors = df.filter((C("_pos") % stride == 0) & C("target").isNotNull())
    return anchors.select(*KEY, left_pad(C("_seq"), MAX_STEPS, len(feats)).alias("seq"), "target")


def segment_feature_table(spark: SparkSession, root: str, break_second: int = 300) -> DataFrame:
    """Features built separately within the early (< 300 s) and late (≥ 300 s) segment of each day."""
    p = panel(spark, root).withColumn(
        "segment", F.when(C("seconds_in_bucket") < break_second, F.lit("early")).otherwise(F.lit("late")))
    w = Window.partitionBy("stock_id", "date_id", "segment").orderBy("seconds_in_bucket")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    sizes = ["matched_size", "imbalance_size", "bid_size", "ask_size"]
    df = p.withColumns(rowwise.log_features(sizes))
    base = ["wap", "reference_price", "far_price", "near_price"]
    df = df.withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in base})
    out = {}
    for c in ("wap", "reference_price"):
        for k in (1, 2):
            out[f"{c}_lag_{k}"] = F.lag(c, k).over(w)
        frame = w.rowsBetween(-4, 0)
        out[f"{c}_rolling_mean5"] = F.when(F.count(c).over(frame) == 5, F.avg(c).over(frame))
        out[f"{c}_diff"] = C(c) - F.lag(c, 1).over(w)
    out["matched_size_log_diff"] = C("matched_size_log") - F.lag("matched_size_log", 1).over(w)
    df = df.withColumns(out)
    feats = [f"{c}_log" for c in sizes] + base + list(out)
    return df.fillna(0.0, subset=feats).select(*KEY, "segment", *feats, "target")


def gaussianized_feature_table(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Jitter fills, logs, lags, means, Yeo-Johnson and quantile-normal transforms, rescaled label."""
    p = panel(spark, root)
    fit_rows = C("date_id") <= fit_cutoff_day(p)
    df = p.withColumns(imputation.jitter_fill(p.filter(fit_rows), ["imbalance_size", "matched_size"], seed, KEY))
    df = df.withColumns(rowwise.log_features(["imbalance_size", "matched_size", "bid_size", "ask_size"]))
    df = win.lag_values(df, ["wap", "matched_size_log"], [1, 2], scope="entity")
    df = win.rolling_mean_full(df, ["wap", "matched_size_log"], [5], scope="entity", fill=None)
    yj = scaling.fit_yeo_johnson(df.filter(fit_rows), ["bid_size", "ask_size"])
    df = df.withColumns({f"{c}_yj": e for c, e in scaling.apply_yeo_johnson(yj).items() if not c.endswith("_lambda")})
    qn_cols = ["imbalance_size", "matched_size"]
    qfit = scaling.fit_quantiles(df.filter(fit_rows), qn_cols, 1000)
    df = df.withColumns({f"{c}_qn": C(c) for c in qn_cols})
    df = scaling.apply_quantile_normal(df, {f"{c}_qn": q for c, q in qfit.items()})
    prop = scaling.fit_proportional(df.filter(fit_rows), ["target"], "target")
    df = df.withColumn("target_scaled", scaling.apply_proportional(prop)["target"])
    feats = ["imbalance_size", "matched_size", "imbalance_size_log", "matched_size_log", "bid_size_log",
             "ask_size_log", "wap_lag_1", "wap_lag_2", "matched_size_log_lag_1", "matched_size_log_lag_2",
             "wap_rolling_mean5", "matched_size_log_rolling_mean5", "bid_size_yj", "ask_size_yj",
             "imbalance_size_qn", "matched_size_qn"]
    return df.select(*KEY, *feats, "target", "target_scaled")


RESAMPLE_VALUES = ["wap", "imbalance_size", "matched_size", "reference_price"]


def resampled_rows(rows: DataFrame, step: int) -> DataFrame:
    """Regridded rows, gaps filled by each session's cubic, with differences and lags, ready to standardise.

    A session with fewer than four values of a column has no cubic; its gaps take the last value before them.
    """
    df = imputation.minute_grid(rows, RESAMPLE_VALUES, step)
    grid_rows = df
    for c in RESAMPLE_VALUES:
        curve = imputation.cubic_fill(grid_rows.select(*AUCTION.key, c), c, step=step)
        df = df.join(curve.select(*AUCTION.key, C(c).alias(f"_{c}")), AUCTION.key, "left")
    w = AUCTION.session_window()
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns({f"{c}_filled": F.coalesce(c, f"_{c}", F.last(c, ignorenulls=True).over(so_far))
                         for c in RESAMPLE_VALUES})
    df = df.withColumns({f"{c}_diff": C(f"{c}_filled") - F.lag(f"{c}_filled", 1).over(w) for c in RESAMPLE_VALUES})
    df = df.withColumns({f"{c}_lag_{k}": F.lag(f"{c}_filled", k).over(w) for c in RESAMPLE_VALUES for k in (1, 2)})
    return df


def resampled_feature_table(spark: SparkSession, root: str, step: int = 60) -> DataFrame:
    """Training and feed matrices on a one-minute grid, with the training fit applied to both."""
    hist = nan_to_null(first_published(read_table(spark, root, "auction_book")))
    feed = feed_rows(read_table(spark, root, "feed_ticks"))
    cols = AUCTION.key + RESAMPLE_VALUES
    train = resampled_rows(hist.select(*cols), step).withColumn("part", F.lit("train"))
    test = resampled_rows(feed.select(*cols), step).withColumn("part", F.lit("test"))
    feats = [f"{c}_{s}" for c in RESAMPLE_VALUES for s in ("filled", "diff", "lag_1", "lag_2")]
    finite = None
    for c in feats:
        ok = C(c).isNotNull() & ~F.isnan(C(c))
        finite = ok if finite is None else finite & ok
    both = train.unionByName(test).filter(finite)
    fit = scaling.fit_standard(both.filter(C("part") == "train"), feats)
    return both.withColumns(scaling.apply_standard(fit)).select("part", *AUCTION.key, *feats)


def panel_repair(spark: SparkSession, root: str) -> DataFrame:
    """Column-by-column repair: fills and interpolation, midpoint reference price, regression and
    chained imputation of prices, and the rebuilt size-weighted price."""
    p = panel(spark, root)
    df = win.forward_filled(p, ["bid_size", "ask_size"])
    df = win.interpolate_linear(df, ["imbalance_size"])
    df = df.withColumn("reference_price", F.coalesce(C("reference_price"), (C("bid_price") + C("ask_price")) / 2))
    fit = imputation.fit_line(df, "matched_size", "reference_price")
    filled, _ = imputation.apply_line(fit, "matched_size", "reference_price")
    df = df.withColumn("matched_size", filled)
    prices = ["reference_price", "bid_price", "ask_price", "near_price", "far_price"]
    df = df.withColumns(imputation.chained_equations(df, prices, rounds=10))
    rebuilt = safe_div(C("bid_price") * C("ask_size") + C("ask_price") * C("bid_size"), C("bid_size") + C("ask_size"),
                       over_zero=None)
    df = df.withColumn("wap", F.coalesce(C("wap"), rebuilt))
    return df.select(*KEY, "imbalance_size", "matched_size", "reference_price", "far_price", "near_price",
                     "bid_price", "bid_size", "ask_price", "ask_size", "wap", "target")


