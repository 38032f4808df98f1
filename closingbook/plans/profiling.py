"""Profiling and data-quality jobs over the snapshot history, the panel and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DoubleType, FloatType, IntegerType, LongType, ShortType,
)

from closingbook.operators import profile
from closingbook.operators.quantiles import exact_quantiles
from closingbook.plans.common import KEY, PROFILE_COLUMNS, panel
from closingbook.sources.tables import first_published, on_grid, read_table

C = F.col


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(panel(spark, root), PROFILE_COLUMNS)


def column_moments(spark: SparkSession, root: str) -> DataFrame:
    return profile.moments(panel(spark, root), PROFILE_COLUMNS)


VALUE_COUNT_COLUMNS = ["stock_id", "date_id", "seconds_in_bucket", "imbalance_buy_sell_flag", "time_id"]


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(panel(spark, root), VALUE_COUNT_COLUMNS).select(
        "column", "value", "n", "rank")


IDENTIFIER_COLUMNS = ["stock_id", "date_id", "seconds_in_bucket", "time_id", "row_id"]


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct values (null counting as one value) of the raw identifiers."""
    raw = read_table(spark, root, "auction_book")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in IDENTIFIER_COLUMNS:
        aggs.append((F.count_distinct(C(c)) + F.max(F.when(C(c).isNull(), 1).otherwise(0))).alias(c))
    wide = raw.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), C("rows").alias("rows"), C(c).cast("bigint").alias("distinct"))
        for c in IDENTIFIER_COLUMNS])).alias("_r")).select("_r.*")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells (null, or NaN in a double column) of every raw column."""
    raw = read_table(spark, root, "auction_book")

    def missing(f):
        if isinstance(f.dataType, (DoubleType, FloatType)):
            return C(f.name).isNull() | F.isnan(C(f.name))
        return C(f.name).isNull()

    wide = raw.agg(*[F.count_if(missing(f)).alias(f.name) for f in raw.schema.fields])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), C(f.name).cast("bigint").alias("missing"))
        for f in raw.schema.fields])).alias("_r")).select(
        "_r.column", "_r.missing", (C("_r.missing") > 0).alias("has_missing"))


def null_label_keys(spark: SparkSession, root: str) -> DataFrame:
    return panel(spark, root).groupBy("stock_id", "date_id").agg(
        F.count_if(C("target").isNull()).alias("null_rows"),
        F.count(F.lit(1)).alias("rows"),
    ).filter(C("null_rows") > 0)


QUANTILE_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]


def quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profile.quantiles(panel(spark, root), "target", QUANTILE_PROBS)


def entity_label_stats(spark: SparkSession, root: str) -> DataFrame:
    stats = panel(spark, root).filter(C("target").isNotNull()).groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("target").alias("mean"), F.stddev_samp("target").alias("std"))
    # One row per stock: ranking the per-stock summary, not the panel.
    rank = F.row_number().over(Window.orderBy(C("mean"), C("stock_id"))).cast("int")
    return stats.select("stock_id", "n", "mean", "std", rank.alias("rank_by_mean"))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root).select("target").filter(C("target").isNotNull())
    return profile.histogram_all(p, "target", 50).unionByName(
        profile.histogram_fixed(p, "target", -10.0, 0.5, 40, "inner"))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers and outlier counts of the label per imbalance direction."""
    vals = panel(spark, root).select("imbalance_buy_sell_flag", "target").filter(C("target").isNotNull())
    flags = [r[0] for r in vals.select("imbalance_buy_sell_flag").distinct().collect()]
    by_flag = vals.select(*[F.when(C("imbalance_buy_sell_flag") == v, C("target")).alias(str(v)) for v in flags])
    quartiles = exact_quantiles(by_flag, by_flag.columns, [0.25, 0.5, 0.75]) if flags else {}
    q = spark.createDataFrame([(v, *quartiles[str(v)]) for v in flags],
                              "imbalance_buy_sell_flag int, q1 double, median double, q3 double") \
        .withColumn("iqr", C("q3") - C("q1"))
    # One row per flag value (three directions): a bounded lookup.
    fenced = vals.join(F.broadcast(q), "imbalance_buy_sell_flag")
    lo_f = C("q1") - 1.5 * C("iqr")
    hi_f = C("q3") + 1.5 * C("iqr")
    whiskers = fenced.groupBy("imbalance_buy_sell_flag").agg(
        F.min(F.when(C("target") >= lo_f, C("target"))).alias("whisker_lo"),
        F.max(F.when(C("target") <= hi_f, C("target"))).alias("whisker_hi"))
    out = fenced.join(F.broadcast(whiskers), "imbalance_buy_sell_flag").groupBy(
        "imbalance_buy_sell_flag", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi").agg(
        F.count_if((C("target") < C("whisker_lo")) | (C("target") > C("whisker_hi"))).alias("outliers"))
    return out.select("imbalance_buy_sell_flag", "q1", "median", "q3", "iqr", "whisker_lo",
                      "whisker_hi", "outliers")


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    return profile.kernel_density(panel(spark, root), "target", 200)


def normal_qq(spark: SparkSession, root: str) -> DataFrame:
    return profile.normal_qq(panel(spark, root).filter(C("target").isNotNull()), "target", 100)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_pairs(panel(spark, root), PROFILE_COLUMNS)


def prune_correlated(spark: SparkSession, root: str) -> DataFrame:
    pairs = profile.correlation_pairs(panel(spark, root), PROFILE_COLUMNS)
    return profile.prune_correlated(pairs, PROFILE_COLUMNS, 0.99)


APPROX_PROBS = [round(i / 100, 2) for i in range(1, 100)]


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of the label and quoted sizes from mergeable sketches, one pass."""
    cols = ["target", "bid_size", "ask_size"]
    long = profile.long_values(panel(spark, root), cols).filter(C("value").isNotNull())
    agg = long.groupBy("column").agg(
        F.percentile_approx("value", APPROX_PROBS, 20000).alias("_q"),
        F.count(F.lit(1)).alias("n"))
    return agg.select("column", F.posexplode("_q").alias("_i", "value"), "n").select(
        "column", F.element_at(F.array(*[F.lit(p) for p in APPROX_PROBS]), C("_i") + 1).alias("p"),
        "value", "n")


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "auction_book")
    cols = ["stock_id", "time_id", "row_id", "published_at"]
    wide = raw.agg(F.count(F.lit(1)).alias("rows"),
                   *[F.approx_count_distinct(c, 0.01).alias(c) for c in cols])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), C(c).cast("bigint").alias("estimate"), C("rows").alias("rows"))
        for c in cols])).alias("_r")).select("_r.*")


INTEGER_LADDER = [("tinyint", -128, 127), ("smallint", -32768, 32767),
                  ("int", -2147483648, 2147483647), ("bigint", -2 ** 63, 2 ** 63 - 1)]


def downcast_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest integer type strictly enclosing each integer column's range; doubles to float.

    A column without any value keeps its type.
    """
    p = panel(spark, root)
    ints = [f.name for f in p.schema.fields if isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType))]
    numeric = [f for f in p.schema.fields
               if isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType, DoubleType, FloatType))]
    ranges = p.agg(*[F.min(c).alias(f"mn_{c}") for c in ints], *[F.max(c).alias(f"mx_{c}") for c in ints],
                   *[F.count(f.name).alias(f"n_{f.name}") for f in numeric if f.name not in ints])
    structs = []
    for f in numeric:
        src = f.dataType.simpleString()
        if f.name in ints:
            mn, mx = C(f"mn_{f.name}"), C(f"mx_{f.name}")
            new = F.lit(src)
            for name, lo, hi in reversed(INTEGER_LADDER):
                new = F.when((F.lit(lo) < mn) & (F.lit(hi) > mx), F.lit(name)).otherwise(new)
            new = F.when(mn.isNull(), F.lit(src)).otherwise(new)
        else:
            new = F.when(C(f"n_{f.name}") > 0, F.lit("float")).otherwise(F.lit(src))
        structs.append(F.struct(F.lit(f.name).alias("column"), F.lit(src).alias("source_type"),
                                new.alias("new_type")))
    return ranges.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def panel_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day: off-grid, superseded, copied, late, NaN and halted counts of the raw history.

    Everything is a keyed aggregate with a map-side phase, so a stock that republishes
    one second many times is combined before the shuffle; the per-day opening time is
    one row per day, broadcast back to the rows.
    """
    raw = read_table(spark, root, "auction_book")
    doubles = [f.name for f in raw.schema.fields if isinstance(f.dataType, DoubleType)]
    grid = on_grid("seconds_in_bucket")
    # One row per trading day: bounded by the day range.
    opening = raw.groupBy("date_id").agg(F.min("published_at").alias("_first"))
    tick_time = F.timestamp_seconds(
        F.unix_timestamp(F.to_date(C("_first"))) + 15 * 3600 + 50 * 60 + C("seconds_in_bucket"))
    nan_cells = sum((F.when(F.isnan(C(c)), 1).otherwise(0) for c in doubles), F.lit(0))
    rows = raw.join(F.broadcast(opening), "date_id").select(
        "date_id",
        (~grid).alias("off"),
        (C("published_at") > tick_time + F.expr("INTERVAL 60 SECONDS")).alias("late"),
        nan_cells.alias("nan"),
        (grid & (C("target").isNull() | F.isnan("target"))).alias("null_target"))
    per_day = rows.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("off").alias("off_grid"),
        F.count_if("late").alias("late"),
        F.sum("nan").cast("bigint").alias("nan_values"),
        F.count_if("null_target").alias("null_target_rows"),
    )
    # Superseded: on-grid rows of a key later than its earliest publication.
    per_time = raw.filter(grid).groupBy(*KEY, "published_at").agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_time.groupBy(*KEY).agg(F.sum("_c").alias("_all"), F.min_by("_c", "published_at").alias("_first"))
    superseded = per_key.groupBy("date_id").agg(F.sum(C("_all") - C("_first")).cast("bigint").alias("superseded"))
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c")).groupBy("date_id").agg(
        F.sum(C("_c") - 1).cast("bigint").alias("exact_copies"))
    halted = raw.filter(grid).groupBy("date_id", "stock_id").agg(
        F.bool_and(C("wap").isNull() | F.isnan("wap")).alias("_h")).groupBy("date_id").agg(
        F.count_if("_h").alias("halted_stock_days"))
    out = per_day.join(superseded, "date_id", "left").join(copies, "date_id", "left").join(halted, "date_id", "left")
    return out.select(
        "date_id", "rows", "off_grid", F.coalesce("superseded", F.lit(0)).cast("bigint").alias("superseded"),
        F.coalesce("exact_copies", F.lit(0)).alias("exact_copies"),
        "late", "nan_values", F.coalesce("halted_stock_days", F.lit(0)).cast("bigint").alias("halted_stock_days"),
        "null_target_rows")


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed batch: rows, distinct ids, redelivered and late rows, null ticks, stocks."""
    feed = read_table(spark, root, "feed_ticks")
    by_row = Window.partitionBy("row_id").orderBy("batch_id").rangeBetween(Window.unboundedPreceding, 0)
    by_tick = Window.partitionBy("date_id", "seconds_in_bucket")
    rows = feed.select(
        "batch_id", "row_id", "stock_id", "time_id",
        (F.min("arrived_at").over(by_row) < C("arrived_at")).alias("redelivered"),
        (C("batch_id") > F.min("batch_id").over(by_tick)).alias("late"),
    )
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_id").alias("distinct_row_ids"),
        F.count_if("redelivered").alias("redelivered"),
        F.count_if("late").alias("late"),
        F.count_if(C("time_id").isNull()).alias("null_time_id"),
        F.count_distinct("stock_id").alias("stocks"),
    )
