"""Guards against misleading features: the panel as it was known in time, and drift of the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbook.operators.quantiles import grouped_medians, values_at
from closingbook.plans.common import BOOK_NUMERIC, panel
from closingbook.sources.tables import GRID_LAST, GRID_STEP, feed_rows, nan_to_null, read_table
from closingbook.spec import AUCTION

C = F.col
DAY, OPENS = 86_400_000_000, (15 * 3600 + 50 * 60) * 1_000_000
BOOK = ["imbalance_size", "imbalance_buy_sell_flag", "reference_price", "matched_size", "far_price", "near_price",
        "bid_price", "bid_size", "ask_price", "ask_size", "wap"]


def point_in_time_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every stock-day's ticks with the newest snapshot that was published in time to answer them.

    A snapshot counts from the first tick at or after its own second that was still open when it was
    published. Per such tick only the newest one can matter, which leaves at most one row per tick
    before the running maximum along the day, however many snapshots a stock publishes.
    """
    session = [AUCTION.entity, AUCTION.session]
    rows = nan_to_null(read_table(spark, root, "auction_book"))
    micros = F.unix_micros("published_at")
    opened = rows.groupBy("date_id").agg((F.floor(F.min(micros) / DAY) * DAY + OPENS).alias("_opened"))
    known_from = F.greatest(F.ceil(C("seconds_in_bucket") / GRID_STEP),
                            F.floor((micros - C("_opened")) / (GRID_STEP * 1_000_000)), F.lit(0)) * GRID_STEP
    snapshot = F.struct(C("seconds_in_bucket").alias("src_second"), "published_at", *BOOK)
    newest = rows.join(opened, "date_id").withColumn("_from", known_from.cast("int")) \
        .groupBy(*session, C("_from").alias("seconds_in_bucket")).agg(F.max(snapshot).alias("_newest"))
    grid = rows.select(*session).distinct().withColumn(
        "seconds_in_bucket", F.explode(F.sequence(F.lit(0), F.lit(GRID_LAST), F.lit(GRID_STEP))))
    labels = panel(spark, root).select(*AUCTION.key, "target")
    so_far = AUCTION.session_window().rowsBetween(-(GRID_LAST // GRID_STEP), 0)
    return grid.join(newest, AUCTION.key, "left").join(labels, AUCTION.key, "left") \
        .withColumn("_newest", F.max("_newest").over(so_far)).select(*AUCTION.key, "_newest.*", "target")


def feature_drift_report(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Population stability index of each book column per feed day, against the history's deciles."""
    history, feed = panel(spark, root), feed_rows(read_table(spark, root, "feed_ticks"))
    sizes, at = values_at(history, BOOK_NUMERIC, lambda n: {-(-k * n // bins) - 1 for k in range(1, bins)})

    def edges(c: str) -> list[float]:
        return [at[c, -(-k * sizes[c] // bins) - 1] for k in range(1, bins)] if c in sizes else []

    def binned(df: DataFrame, by: list[str], prefix: str) -> DataFrame:
        """Rows, filled rows and rows per bin of every feature, in one pass."""
        numbers = {c: F.when(C(c).isNotNull(), sum(((C(c) > e).cast("int") for e in edges(c)), F.lit(0)))
                   for c in BOOK_NUMERIC}
        return df.select(*by, *[n.alias(c) for c, n in numbers.items()]).unpivot(by, BOOK_NUMERIC, "feature", "bin") \
            .groupBy(*by, "feature").agg(
                F.count(F.lit(1)).alias(f"{prefix}rows"), F.count("bin").alias(f"{prefix}filled"),
                *[F.count_if(C("bin") == b).alias(f"{prefix}{b}") for b in range(bins)])

    both = binned(feed, ["date_id"], "q").join(binned(history, [], "p"), "feature", "left")
    psi = F.lit(0.0)
    for b in range(bins):
        p, q = ((C(f"{side}{b}") + 1) / (C(f"{side}filled") + bins) for side in "pq")
        psi = psi + (q - p) * F.log(q / p)
    return both.select(
        "date_id", "feature", C("qrows").alias("rows"), (1 - C("qfilled") / C("qrows")).alias("null_share"),
        (1 - C("pfilled") / C("prows")).alias("train_null_share"),
        F.when((C("pfilled") > 0) & (C("qfilled") > 0), psi).alias("psi"))


def label_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far each stock-day's labels are from what the other stocks' prices and labels say.

    A label is the stock's move over the next minute less the index move, so every stock implies an index move. Within a
    tick these should agree; a stock-day with large gaps from their median has wrong labels or prices.
    """
    tick = [AUCTION.session, AUCTION.tick]
    later = F.max("wap").over(AUCTION.session_window().rangeBetween(60, 60))
    rows = panel(spark, root).select(*AUCTION.key, "target", "wap", later.alias("later"))
    implied = F.when((C("wap") > 0) & (C("later") > 0), 10_000 * (C("later") / C("wap") - 1) - C("target"))
    rows = rows.select(*AUCTION.key, "target", implied.alias("implied"))
    counted = rows.filter(C("implied").isNotNull()).groupBy(*tick, C("implied").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    gap = F.abs(C("implied") - C("median"))
    return rows.join(grouped_medians(counted, tick), tick, "left").groupBy(AUCTION.entity, AUCTION.session).agg(
        F.count("target").alias("labelled"), F.count(gap).alias("checked"), F.avg(gap).alias("mean_gap"), F.max(gap).alias("max_gap"))
