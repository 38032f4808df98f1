"""Sequence datasets for recurrent models: padded per-row histories and horizon windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbook.ml import recurrent
from closingbook.plans.common import KEY, panel
from closingbook.sources.tables import feed_rows, read_table
from closingbook.spec import AUCTION

C = F.col
STEP_FEATURES = ["wap", "reference_price", "matched_size", "imbalance_buy_sell_flag"]
MAX_STEPS = 60


def step(cols: list[str] = STEP_FEATURES) -> Column:
    """One time step: the features as floats, null read as 0."""
    return F.array(*[F.coalesce(C(c).cast("float"), F.lit(0.0).cast("float")) for c in cols])


def left_pad(seq: Column, length: int, width: int) -> Column:
    zero = F.array(*[F.lit(0.0).cast("float")] * width)
    return F.concat(F.array_repeat(zero, F.greatest(F.lit(length) - F.size(seq), F.lit(0))), seq)


def sequences_training(spark: SparkSession, root: str, stride: int = 3) -> DataFrame:
    """Every third row of each stock-day with a label: its history up to itself, left-padded."""
    w = AUCTION.session_window()
    df = panel(spark, root).withColumns({
        "_pos": F.row_number().over(w) - 1,
        "_seq": F.collect_list(step()).over(w.rowsBetween(1 - MAX_STEPS, 0)),
    })
    anchors = df.filter((C("_pos") % stride == 0) & C("target").isNotNull())
    return anchors.select(*KEY, left_pad(C("_seq"), MAX_STEPS, len(STEP_FEATURES)).alias("seq"), "target")


def sequences_session(spark: SparkSession, root: str) -> DataFrame:
    """One left-padded sequence per stock-day holding its latest rows (sessions are ≤ 55 rows)."""
    grouped = panel(spark, root).groupBy("stock_id", "date_id").agg(
        F.sort_array(F.collect_list(F.struct(C("seconds_in_bucket"), step().alias("s")))).alias("_r"))
    steps = F.transform("_r", lambda x: x["s"])
    last = F.slice(steps, F.greatest(F.size(steps) - MAX_STEPS + 1, F.lit(1)), MAX_STEPS)
    return grouped.select("stock_id", "date_id", F.least(F.size("_r"), F.lit(MAX_STEPS)).cast("int").alias("steps"),
                          left_pad(last, MAX_STEPS, len(STEP_FEATURES)).alias("seq"))


def sequences_horizon(spark: SparkSession, root: str, past: int = 30, ahead: int = 6,
                      stride: int = 5) -> DataFrame:
    """Windows of 30 past rows and the next 6 labels per stock, starting every 5 rows."""
    w = AUCTION.entity_window()
    df = panel(spark, root).withColumns({
        "_pos": F.row_number().over(w) - 1,
        "_r": F.count(F.lit(1)).over(Window.partitionBy(AUCTION.entity)),
        "_x": F.collect_list(step()).over(w.rowsBetween(0, past - 1)),
        # Labels wrapped in a struct so nulls keep their place in the list.
        "_y": F.collect_list(F.struct(C("target").alias("t"))).over(w.rowsBetween(past, past + ahead - 1)),
    })
    k = (C("_pos") / stride).cast("int")
    windows = df.filter((C("_pos") % stride == 0) & (k < F.floor((C("_r") - past - ahead) / stride)))
    return windows.select("stock_id", k.alias("k"), C("date_id").alias("start_date_id"),
                          C("seconds_in_bucket").alias("start_seconds"), C("_x").alias("x"),
                          F.transform("_y", lambda s: s["t"]).alias("y"))


def sequence_model_score(spark: SparkSession, root: str, network: str) -> DataFrame:
    """Predictions of a recurrent network, saved at ``network``, for every feed row.

    It reads the imbalance direction and two prices (as thousandths from 1) of the stock's rows so far that day, the last 60
    of them, with zeros in front where there are fewer and in place of missing and infinite values.
    """
    values = [C("imbalance_buy_sell_flag").cast("double"), 1000 * (C("wap") - 1), 1000 * (C("reference_price") - 1)]
    finite = F.array(*[F.when(F.abs(v) < float("inf"), v).otherwise(0.0) for v in values])
    so_far = Window.partitionBy("stock_id", "date_id").orderBy("seconds_in_bucket", "row_id").rowsBetween(1 - MAX_STEPS, 0)
    seen = F.flatten(F.collect_list(finite).over(so_far))
    rows = feed_rows(read_table(spark, root, "feed_ticks")).select("row_id", seen.alias("seen"))
    padded = F.concat(F.array_repeat(F.lit(0.0), MAX_STEPS * len(values) - F.size("seen")), "seen")
    return rows.select("row_id", recurrent.scorer(spark, network, MAX_STEPS)(padded).alias("prediction"))
