"""Exact quantiles of whole columns without holding a column's values in one task.

Equal values are counted first, so a value that fills much of a column is one row afterwards. The
counted values are range-partitioned; totals per partition give each partition's first rank, and
the wanted ranks are looked up inside the partitions that hold them. Only the values at those ranks
reach the caller, at most two per probability. Interpolation is linear at position p·(n−1).

A caller that passes over the columns anyway can take ``bounds`` of the quantiles along. Only the values between
them are then told apart, so that few of a long column's values are counted, shuffled and sorted.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbook.session import job_path

C = F.col
ACCURACY = 10_000  # an approximate quantile is off by at most this part of the values
MARGIN = 10 / ACCURACY


def bounds(value: Column | str, probs: list[float]) -> Column:
    """Aggregate: a value below and one above each quantile, in turn; null for short columns, which need none."""
    sides = [min(max(p + side, 0.0), 1.0) for p in sorted(probs) for side in (-MARGIN, MARGIN)]
    return F.when(F.count(value) > 10 / MARGIN, F.percentile_approx(value, sides, ACCURACY))


def told_apart(value: Column, sides: list[float] | None) -> Column:
    """Values between two ``bounds`` as they are; the others become the nearest bound below them, which keeps their order."""
    if not sides:
        return value
    kept = F.lit(float("-inf"))
    for low, high in zip(sides[::2], sides[1::2]):
        kept = F.when(value < low, kept).otherwise(F.least(value, F.lit(high)))
    return F.when(value.isNotNull(), kept)


def values_at(df: DataFrame, cols: list[str], ranks_of: Callable[[int], set[int]], within: dict[str, list[float] | None] | None = None
              ) -> tuple[dict[str, int], dict[tuple[str, int], float]]:
    """How many values each column has, and its values at the 0-based ranks that ``ranks_of`` names for that number.

    Nulls don't count; a column without values is absent from both. ``within`` has the ``bounds`` of columns, if known.
    """
    spark = df.sparkSession
    counted = df.select(*[told_apart(C(c).cast("double"), (within or {}).get(c)).alias(c) for c in cols]).unpivot([], cols, "column", "value") \
        .filter(C("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # Ranks depend on which partition a value fell into, so the partitions are frozen once.
    path = job_path(spark, "value_counts", fresh=True)
    counted.repartitionByRange("column", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    totals = placed.groupBy("column", "part").agg(F.sum("n").alias("n")).orderBy("column", "part").collect()
    sizes: dict[str, int] = {}
    for r in totals:
        sizes[r["column"]] = sizes.get(r["column"], 0) + r["n"]
    ranks = {c: sorted(ranks_of(n)) for c, n in sizes.items()}
    wanted, before = [], dict.fromkeys(sizes, 0)
    for r in totals:
        c, start = r["column"], before[r["column"]]
        wanted += [(c, r["part"], k - start, k) for k in ranks[c] if start <= k < start + r["n"]]
        before[c] += r["n"]
    if not wanted:
        return sizes, {}
    asked = spark.createDataFrame(wanted, "column string, part int, at bigint, rank bigint")
    inside = Window.partitionBy("column", "part")
    values = placed.join(F.broadcast(asked.select("column", "part").distinct()), ["column", "part"], "left_semi") \
        .withColumn("at", F.sum("n").over(inside.orderBy("value")) - C("n"))
    # A wanted rank takes the last value that starts at or before it.
    both = values.select("column", "part", "at", "value", F.lit(None).cast("bigint").alias("rank")).unionByName(
        asked.withColumn("value", F.lit(None).cast("double")))
    found = both.withColumn("value", F.last("value", ignorenulls=True).over(
        inside.orderBy("at", C("rank").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)))
    return sizes, {(r["column"], r["rank"]): r["value"] for r in found.filter(C("rank").isNotNull()).collect()}


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], within: dict[str, list[float] | None] | None = None
                    ) -> dict[str, list[float] | None]:
    """The quantiles of each column, nulls left out; None for a column without values.

    ``within`` has the ``bounds`` of these quantiles for each column, if the caller knows them.
    """
    sizes, at = values_at(df, cols, lambda n: {f(p * (n - 1)) for p in probs for f in (math.floor, math.ceil)}, within)

    def value(c: str, p: float) -> float:
        h = p * (sizes[c] - 1)
        low, high = at[c, math.floor(h)], at[c, math.ceil(h)]
        return low + (h - math.floor(h)) * (high - low)

    return {c: [value(c, p) for p in probs] if c in sizes else None for c in cols}


def medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    return {c: q[0] if q else None for c, q in exact_quantiles(df, cols, [0.5]).items()}


def grouped_medians(counted: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, total, median`` from ``counted(*keys, value, n)``, which has one row for each value of a group.

    Keys and values are not null. A group may spread over many partitions: their row counts tell which of them hold the
    middle, and only those are ranked, each by itself.
    """
    path = job_path(counted.sparkSession, "grouped_value_counts", fresh=True)
    counted.select(*keys, "value", "n").repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    placed = counted.sparkSession.read.parquet(path)
    group = Window.partitionBy(*keys)
    spans = placed.groupBy(*keys, "part").agg(F.sum("n").alias("rows")).select(
        *keys, "part", "rows", (F.sum("rows").over(group.orderBy("part")) - C("rows")).alias("start"), F.sum("rows").over(group).alias("total"))
    low, high = F.floor((C("total") - 1) / 2), F.ceil((C("total") - 1) / 2)
    middle = spans.filter((C("start") <= high) & (C("start") + C("rows") > low)).drop("rows")
    ranked = placed.join(middle, [*keys, "part"]).withColumn(
        "first", C("start") + F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("value")) - C("n"))

    def at(rank):
        return F.max(F.when((C("first") <= rank) & (rank < C("first") + C("n")), C("value")))

    return ranked.groupBy(*keys).agg(F.max("total").alias("total"), ((at(low) + at(high)) / 2).alias("median"))


def medians_by(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``key`` and the median of each column, nulls left out; groups without any value are absent.

    Approximate quantiles on both sides of each median come first. Values beyond them are only counted, so that few values
    of a group are shuffled. The quantiles of all groups must fit in memory.
    """
    values = df.select(key, *[C(c).cast("double").alias(c) for c in cols]).filter(C(key).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    # Ten times as far from the middle as the approximation may err.
    around = values.groupBy(key).agg(*[F.percentile_approx(c, [0.49, 0.51], 1000).alias(f"_{c}") for c in cols])

    def near(c: str) -> Column:
        return F.when(C(c) < C(f"_{c}")[0], float("-inf")).when(C(c) > C(f"_{c}")[1], float("inf")).otherwise(C(c))

    counted = values.join(F.broadcast(around), key).select(key, *[near(c).alias(c) for c in cols]).unpivot([key], cols, "column", "value") \
        .filter(C("value").isNotNull()).groupBy(key, "column", "value").agg(F.count(F.lit(1)).alias("n"))
    middle = grouped_medians(counted, [key, "column"])
    values.unpersist()
    return middle.groupBy(key).agg(*[F.max(F.when(C("column") == c, C("median"))).alias(c) for c in cols])
