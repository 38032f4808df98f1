"""Split and fold jobs over the grid panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbook.operators import splits
from closingbook.plans.common import KEY, panel

C = F.col


def split_by_ratio(spark: SparkSession, root: str) -> DataFrame:
    return splits.split_by_ratio(panel(spark, root).select(*KEY)).select(*KEY, "split")


def split_by_cutoff(spark: SparkSession, root: str, cutoff: int = 435) -> DataFrame:
    return panel(spark, root).select(
        *KEY, F.when(C("date_id") <= cutoff, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def split_random(spark: SparkSession, root: str, seed: int = 42, test_frac: float = 0.2) -> DataFrame:
    return splits.split_random(panel(spark, root).select(*KEY), seed, test_frac).select(*KEY, "split")


def split_by_segment(spark: SparkSession, root: str, break_second: int = 300) -> DataFrame:
    """'early' before second 300, 'late' from it (far and near prices start at 300)."""
    return panel(spark, root).select(
        *KEY, F.when(C("seconds_in_bucket") < break_second, F.lit("early")).otherwise(F.lit("late")).alias("segment"))


def folds_purged_group(spark: SparkSession, root: str) -> DataFrame:
    return splits.folds_purged_group(panel(spark, root), n_splits=5, gap=5)


def folds_blocked(spark: SparkSession, root: str) -> DataFrame:
    return splits.folds_blocked(panel(spark, root), n_folds=5)
