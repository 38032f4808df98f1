"""Ingestion of the snapshot history into the grid panel, and the daily incremental update."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from closingbook.operators import windows as win
from closingbook.plans.common import KEY
from closingbook.session import exists, input_tag, job_path
from closingbook.sources.schemas import AUCTION_BOOK
from closingbook.sources.tables import grid_panel, load_panel, on_grid, read_table
from closingbook.spec import AUCTION

C = F.col
log = logging.getLogger("closingbook.ingest")
SIZES = ["imbalance_size", "matched_size", "bid_size", "ask_size"]


def quarantine_reason(df: DataFrame):
    """First rule a raw snapshot breaks, or null for a valid row."""
    expected_row_id = F.concat_ws("_", C("date_id").cast("string"), C("seconds_in_bucket").cast("string"),
                                  C("stock_id").cast("string"))
    expected_tick = (C("date_id") * 55 + F.floor(C("seconds_in_bucket") / 10)).cast("int")
    negative = None
    for s in SIZES:
        cond = F.coalesce(C(s) < 0, F.lit(False))
        negative = cond if negative is None else negative | cond
    bid = F.nanvl(C("bid_price"), F.lit(None).cast("double"))
    ask = F.nanvl(C("ask_price"), F.lit(None).cast("double"))
    return (F.when(~F.coalesce(C("imbalance_buy_sell_flag").isin(-1, 0, 1), F.lit(False)), F.lit("bad_flag"))
            .when(~F.coalesce(C("row_id") == expected_row_id, F.lit(False)), F.lit("bad_row_id"))
            .when(~F.coalesce(C("time_id") == expected_tick, F.lit(False)), F.lit("bad_time_id"))
            .when(negative, F.lit("negative_size"))
            .when(F.coalesce(bid > ask, F.lit(False)), F.lit("crossed_quotes")))


def ingest_auction_book(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the raw history, quarantine bad rows, and write the grid panel by day.

    Each input folder has its own output, which a rerun replaces as a whole.
    """
    out = out or job_path(spark, f"ingest_auction_book-{input_tag(root)}")
    book = read_table(spark, root, "auction_book")
    raw = book.withColumn("_reason", quarantine_reason(book)).persist()
    # Both writes count the rows that pass through them, so neither table is read again for the log.
    counts, kept = Observation(), Observation()
    valid = C("_reason").isNull()
    raw.observe(counts, F.count(F.lit(1)).alias("read"), F.count_if(~valid).alias("quarantined"),
                F.count_if(valid & ~on_grid("seconds_in_bucket")).alias("off_grid"),
                F.count_if(valid & on_grid("seconds_in_bucket")).alias("on_grid")) \
        .filter(~valid).withColumnRenamed("_reason", "reason").write.mode("overwrite").parquet(f"{out}/quarantine")
    panel = grid_panel(raw.filter(valid).drop("_reason")).observe(kept, F.count(F.lit(1)).alias("written"))
    panel.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date_id").parquet(f"{out}/panel")
    raw.unpersist()
    log.info("ingest_auction_book read=%d off_grid=%d superseded=%d quarantined=%d written=%d",
             counts.get["read"], counts.get["off_grid"], counts.get["on_grid"] - kept.get["written"],
             counts.get["quarantined"], kept.get["written"])
    return spark.read.schema(AUCTION_BOOK).parquet(f"{out}/panel").select(*[f.name for f in AUCTION_BOOK.fields])


INCREMENTAL_COLUMNS = ["matched_size_shift_10", "reference_price_ret_10", "bid_price_diff_10",
                       "rolling_diff_bid_price_10"]
LOOKBACK = 19  # a 10-row window of 10-row differences reaches 19 rows back
TAIL_VALUES = ["matched_size", "reference_price", "bid_price"]


def tail_features(df: DataFrame) -> DataFrame:
    """The four incremental features along each stock's series in ``df``."""
    w = AUCTION.entity_window()
    df = df.withColumn("_x", F.last("reference_price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumns({
        "matched_size_shift_10": F.lag("matched_size", 10).over(w),
        "reference_price_ret_10": win.relative_change(C("_x"), F.lag("_x", 10).over(w)),
        "bid_price_diff_10": C("bid_price") - F.lag("bid_price", 10).over(w),
    })
    frame = w.rowsBetween(-9, 0)
    return df.withColumn("rolling_diff_bid_price_10", F.when(
        F.count("bid_price_diff_10").over(frame) == 10, F.avg("bid_price_diff_10").over(frame)))


def series_tails(rows: DataFrame) -> DataFrame:
    """Each stock's last LOOKBACK rows, the reference price filled forward.

    The filled price carries what came before these rows, so nothing older is needed later.
    """
    so_far = AUCTION.entity_window().rowsBetween(Window.unboundedPreceding, 0)
    newest = Window.partitionBy("stock_id").orderBy(C("date_id").desc(), C("seconds_in_bucket").desc())
    return (rows.withColumns({"reference_price": F.last("reference_price", ignorenulls=True).over(so_far),
                              "_back": F.row_number().over(newest)})
            .filter(C("_back") <= LOOKBACK).select(*KEY, *TAIL_VALUES))


def incremental_day_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Features of the newest day from that day and the stored tails of the day before.

    Each run leaves every stock's last rows behind for the next day, so an update reads the new day and
    LOOKBACK rows a stock. Only the first run, or one after a skipped day, builds the tails from the history.
    Rerunning a day overwrites its partition with the same rows. A corrected history needs a new ``out``.
    """
    out = out or job_path(spark, f"incremental_day_features-{input_tag(root)}")
    raw = read_table(spark, root, "auction_book").filter(on_grid("seconds_in_bucket"))
    new_day = raw.agg(F.max("date_id")).first()[0]
    today = grid_panel(raw.filter(C("date_id") == new_day)).select(*KEY, *TAIL_VALUES)
    if new_day is None:
        return tail_features(today).select(*KEY, *INCREMENTAL_COLUMNS)
    day_before = raw.filter(C("date_id") < new_day).agg(F.max("date_id")).first()[0]
    earlier = f"{out}/tails/day={day_before}"
    if not exists(spark, f"{earlier}/_SUCCESS"):
        series_tails(grid_panel(raw.filter(C("date_id") < new_day))).write.mode("overwrite").parquet(earlier)
    rows = spark.read.schema(today.schema).parquet(earlier).unionByName(today)
    series_tails(rows).write.mode("overwrite").parquet(f"{out}/tails/day={new_day}")
    path = f"{out}/features/date_id={new_day}"
    tail_features(rows).filter(C("date_id") == new_day).select("stock_id", "seconds_in_bucket", *INCREMENTAL_COLUMNS) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).withColumn("date_id", F.lit(new_day).cast("int")).select(*KEY, *INCREMENTAL_COLUMNS)


def incremental_day_features_full(spark: SparkSession, root: str) -> DataFrame:
    """The same features computed on the whole panel, for comparison."""
    p = load_panel(spark, root)
    new_day = p.agg(F.max("date_id")).first()[0]
    return tail_features(p).filter(C("date_id") == new_day).select(*KEY, *INCREMENTAL_COLUMNS)
