"""Scaling jobs: fit on the training days (date_id ≤ floor(0.8·max)), apply to every panel row."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbook.ml.stages import MedianFill, PopulationStandardScale
from closingbook.operators import scaling
from closingbook.plans.common import KEY, fit_cutoff_day, key_and, panel
from closingbook.session import job_path
from closingbook.sources.tables import feed_rows, read_table

C = F.col


def _fit_rows(p: DataFrame) -> DataFrame:
    return p.filter(C("date_id") <= fit_cutoff_day(p))


STANDARD_COLS = ["wap", "matched_size", "imbalance_size", "bid_size", "ask_size"]


def scale_standard(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root)
    exprs = scaling.apply_standard(scaling.fit_standard(_fit_rows(p), STANDARD_COLS))
    return key_and(p.withColumns(exprs), STANDARD_COLS)


def scale_range(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root)
    exprs = scaling.apply_range(scaling.fit_range(_fit_rows(p), ["wap", "matched_size"]))
    return key_and(p.withColumns(exprs), list(exprs))


def scale_yeo_johnson(spark: SparkSession, root: str) -> DataFrame:
    cols = ["imbalance_size", "matched_size"]
    p = panel(spark, root)
    exprs = scaling.apply_yeo_johnson(scaling.fit_yeo_johnson(_fit_rows(p), cols))
    return key_and(p.withColumns(exprs), ["imbalance_size", "matched_size",
                                          "imbalance_size_lambda", "matched_size_lambda"])


def scale_quantile_normal(spark: SparkSession, root: str) -> DataFrame:
    cols = ["imbalance_size", "matched_size"]
    p = panel(spark, root)
    fit = scaling.fit_quantiles(_fit_rows(p), cols, 1000)
    return key_and(scaling.apply_quantile_normal(p, fit), cols)


def scale_proportional(spark: SparkSession, root: str) -> DataFrame:
    cols = ["matched_size", "reference_price"]
    p = panel(spark, root)
    exprs = scaling.apply_proportional(scaling.fit_proportional(p, cols, "target"))
    return key_and(p.withColumns(exprs), cols)


REPLAY_COLS = ["wap", "matched_size", "imbalance_size"]


def fit_replay_transform(spark: SparkSession, root: str) -> DataFrame:
    """Fit median fill and standardisation on the history, save them, reload and apply to the feed."""
    history = panel(spark, root)
    pipeline = Pipeline(stages=[MedianFill(inputCols=REPLAY_COLS),
                                PopulationStandardScale(inputCols=REPLAY_COLS)])
    fitted = pipeline.fit(history)
    path = job_path(spark, "fit_replay_transform/model", fresh=True)
    fitted.write().save(path)
    replay = PipelineModel.load(path)
    feed = feed_rows(read_table(spark, root, "feed_ticks"))
    return replay.transform(feed).select("row_id", *REPLAY_COLS)
