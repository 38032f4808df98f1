"""Streaming jobs over the live feed, and their batch equivalents.

Each job reads ``feed_ticks`` files from the data folder as a stream with a
declared schema, keeps its progress in a checkpoint under the shared work folder,
writes every micro-batch idempotently, and returns the final table read back.
Running a job again resumes from its checkpoint and returns the same table.
Feed files are expected to land in delivery order (the file source takes new files
by modification time); a batch that lands after a later one is treated as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closingbook.functions import rowwise
from closingbook.operators import windows as win
from closingbook.plans.common import panel
from closingbook.sources.schemas import FEED_TICKS, simple_schema
from closingbook.sources.tables import feed_rows, fill_time_id, keep_earliest, read_table
from closingbook.session import job_path, ship_code_to_workers
from closingbook.spec import AUCTION
from closingbook.streaming import io
from closingbook.streaming.stateful import KINDS, apply_state, output_schema

C = F.col
FEED_OUT = ["row_id", "stock_id", "date_id", "seconds_in_bucket"]


# ---------------------------------------------------------------- stateless

def tick_feature_exprs() -> dict:
    book = rowwise.book_features()
    return {"volume": book["volume"], "mid_price": book["mid_price"],
            "liquidity_imbalance": book["liquidity_imbalance"], "matched_imbalance": book["matched_imbalance"],
            "size_imbalance": book["size_imbalance"], "price_spread": C("ask_price") - C("bid_price")}


TICK_FEATURES = ["volume", "mid_price", "liquidity_imbalance", "matched_imbalance", "size_imbalance",
                 "price_spread"]
TICK_SCHEMA = simple_schema(
    "row_id string, stock_id bigint, date_id int, seconds_in_bucket int, arrived_at timestamp, "
    + ", ".join(f"{c} double" for c in TICK_FEATURES))


def stream_tick_features(spark: SparkSession, root: str, checkpoint: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Stateless book features per feed row; each row_id keeps its earliest arrival."""
    ck, out = io.stream_paths(spark, "stream_tick_features", root, checkpoint)
    stream = io.table_stream(spark, root, "feed_ticks", max_files).withColumns(tick_feature_exprs()) \
        .select(*[f.name for f in TICK_SCHEMA.fields])
    io.run_to_end(stream, io.epoch_writer(out), ck)
    return keep_earliest(io.read_epochs(spark, out, TICK_SCHEMA), ["row_id"], "arrived_at") \
        .select(*FEED_OUT, *TICK_FEATURES)


def tick_features_batch(spark: SparkSession, root: str) -> DataFrame:
    return feed_rows(read_table(spark, root, "feed_ticks")).withColumns(tick_feature_exprs()) \
        .select(*FEED_OUT, *TICK_FEATURES)


# ---------------------------------------------------------------- ingestion

INGEST_COUNTS = simple_schema("epoch bigint, batch_id bigint, rows bigint, redelivered bigint, late bigint")


def feed_ingest_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Append each feed row once to a restart-safe feed table; count late and redelivered rows."""
    ck, out = io.stream_paths(spark, "feed_ingest_stream", root, checkpoint)
    table_path, counts_path = f"{out}/feed", f"{out}/counts"

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        firsts = fill_time_id(keep_earliest(batch, ["row_id"], "arrived_at"))
        stored = io.read_epochs(spark, table_path, FEED_TICKS, before=epoch_id)
        days = [r[0] for r in firsts.select("date_id").distinct().collect()]
        prior = stored.filter(C("date_id").isin(days)) if days else stored.limit(0)
        new = firsts.join(prior.select("row_id"), "row_id", "left_anti")
        first_batch = prior.groupBy("date_id", "seconds_in_bucket").agg(F.min("batch_id").alias("_b0")) \
            .unionByName(new.groupBy("date_id", "seconds_in_bucket").agg(F.min("batch_id").alias("_b0"))) \
            .groupBy("date_id", "seconds_in_bucket").agg(F.min("_b0").alias("_b0"))
        flagged = new.join(first_batch, ["date_id", "seconds_in_bucket"], "left") \
            .withColumn("_late", C("batch_id") > C("_b0"))
        counts = batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).join(
            flagged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_new"), F.count_if("_late").alias("late")),
            "batch_id", "left")
        counts.select(F.lit(epoch_id).cast("bigint").alias("epoch"), "batch_id", "rows",
                      (C("rows") - F.coalesce(C("_new"), F.lit(0))).alias("redelivered"),
                      F.coalesce(C("late"), F.lit(0)).alias("late")) \
            .write.mode("overwrite").parquet(f"{counts_path}/epoch={epoch_id}")
        flagged.select(*[f.name for f in FEED_TICKS.fields]).write.mode("overwrite") \
            .parquet(f"{table_path}/epoch={epoch_id}")
        batch.unpersist()

    io.run_to_end(io.table_stream(spark, root, "feed_ticks", max_files), ingest, ck)
    stored = io.read_epochs(spark, table_path, FEED_TICKS)
    return keep_earliest(stored, ["row_id"], "arrived_at").select(*[f.name for f in FEED_TICKS.fields])


# ---------------------------------------------------------------- keyed state

def tail_history(spark: SparkSession, root: str) -> DataFrame:
    """Per stock, the state the tail features start from: its last 19 panel rows."""
    p = panel(spark, root)
    w = AUCTION.entity_window()
    hist = p.select(
        "stock_id", "date_id", "seconds_in_bucket", "matched_size", "bid_price",
        F.last("reference_price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("ref_ff"),
        (C("bid_price") - F.lag("bid_price", 10).over(w)).alias("diff10"),
        F.row_number().over(Window.partitionBy("stock_id").orderBy(C("date_id").desc(), C("seconds_in_bucket").desc()))
        .alias("_rn")).filter(C("_rn") <= 19)
    rows = hist.groupBy("stock_id").agg(F.sort_array(F.collect_list(F.struct(
        "date_id", "seconds_in_bucket", "matched_size", "ref_ff", "bid_price", "diff10"))).alias("_r"))
    state = F.struct(
        F.transform("_r", lambda x: F.array(x["matched_size"], x["ref_ff"], x["bid_price"], x["diff10"])).alias("buf"),
        F.element_at("_r", -1)["ref_ff"].alias("last_ref"))
    return rows.select("stock_id", F.to_json(state).alias("_init"))


def running_history(spark: SparkSession, root: str) -> DataFrame:
    """Per stock, the state the running features start from: last wap, last far price, wap sum and count."""
    p = panel(spark, root)
    key = C("date_id") * 1000 + C("seconds_in_bucket")
    agg = p.groupBy("stock_id").agg(
        F.max_by("wap", key).alias("last_wap"),
        F.max_by("far_price", F.when(C("far_price").isNotNull(), key)).alias("last_far"),
        F.sum("wap").alias("sum"), F.count("wap").alias("cnt"))
    return agg.select("stock_id", F.to_json(F.struct("last_wap", "last_far", "sum", "cnt")).alias("_init"))


def keyed_feed_job(spark: SparkSession, root: str, kind: str, job: str, history: DataFrame | None,
                   checkpoint: str | None, max_files: int | None, expire_after_day: bool = False) -> DataFrame:
    ship_code_to_workers(spark)
    ck, out = io.stream_paths(spark, job, root, checkpoint)
    stream = io.table_stream(spark, root, "feed_ticks", max_files)
    if history is not None:
        # Written once for each run, so that no micro-batch computes it again.
        path = job_path(spark, f"streams/{job}/history", fresh=True)
        history.write.parquet(path)
        stream = stream.join(spark.read.schema(history.schema).parquet(path), "stock_id", "left")
    features = apply_state(stream, kind, expire_after_day)
    io.run_to_end(features, io.epoch_writer(out), ck)
    result = io.read_epochs(spark, out, simple_schema(output_schema(kind)))
    return result.filter(C("status") == "kept").select(*FEED_OUT, *KINDS[kind][1])


def stream_tail_features(spark: SparkSession, root: str, checkpoint: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    return keyed_feed_job(spark, root, "tail", "stream_tail_features", tail_history(spark, root),
                          checkpoint, max_files)


def stream_running_features(spark: SparkSession, root: str, checkpoint: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    return keyed_feed_job(spark, root, "running", "stream_running_features", running_history(spark, root),
                          checkpoint, max_files)


def stream_session_features(spark: SparkSession, root: str, checkpoint: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    return keyed_feed_job(spark, root, "session", "stream_session_features", None, checkpoint, max_files,
                          expire_after_day=True)


def stream_rolling_std(spark: SparkSession, root: str, checkpoint: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    return keyed_feed_job(spark, root, "rolling_std", "stream_rolling_std", None, checkpoint, max_files)


# ---------------------------------------------------------------- batch equivalents

def kept_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows (earliest arrival per row_id) that are not late for their stock."""
    f = feed_rows(read_table(spark, root, "feed_ticks"))
    later = Window.partitionBy("stock_id").orderBy(C("date_id").desc(), C("seconds_in_bucket").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return f.withColumn("_late", F.coalesce(F.min("batch_id").over(later) < C("batch_id"), F.lit(False))) \
        .filter(~C("_late")).drop("_late")


def history_then_feed(spark: SparkSession, root: str) -> DataFrame:
    hist = panel(spark, root).withColumn("_feed", F.lit(False))
    return hist.unionByName(kept_feed(spark, root).withColumn("_feed", F.lit(True)), allowMissingColumns=True)


def tail_features_batch(spark: SparkSession, root: str) -> DataFrame:
    df = history_then_feed(spark, root)
    df = win.lag_values(df, ["matched_size"], [10], scope="entity", template="{c}_shift_{k}")
    df = win.pct_change(df, ["reference_price"], [10])
    df = win.diff_k(df, ["bid_price"], [10])
    w = AUCTION.entity_window().rowsBetween(-9, 0)
    df = df.withColumn("rolling_diff_bid_price_10", F.when(
        F.count("bid_price_diff_10").over(w) == 10, F.avg("bid_price_diff_10").over(w)))
    return df.filter(C("_feed")).select(*FEED_OUT, *KINDS["tail"][1])


def running_features_batch(spark: SparkSession, root: str) -> DataFrame:
    df = history_then_feed(spark, root)
    w = AUCTION.entity_window()
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    df = df.select(*FEED_OUT, "_feed", F.lag("wap", 1).over(w).alias("wap_lag_1"),
                   F.last("far_price", ignorenulls=True).over(upto).alias("far_price_ffill"),
                   F.avg("wap").over(upto).alias("wap_expanding_mean"))
    return df.filter(C("_feed")).select(*FEED_OUT, *KINDS["running"][1])


def session_features_batch(spark: SparkSession, root: str) -> DataFrame:
    df = kept_feed(spark, root)
    w = AUCTION.session_window()
    prev = F.lag("wap", 1).over(w)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return df.select(*FEED_OUT,
                     F.coalesce(prev, F.lit(1.0)).alias("wap_lag_1"),
                     F.coalesce(C("wap") - prev, F.lit(0.0)).alias("wap_diff"),
                     F.coalesce((C("wap") + prev) / 2, F.lit(1.0)).alias("wap_rolling_mean2"),
                     F.coalesce(F.avg("wap").over(upto), F.lit(1.0)).alias("wap_expanding_mean"))


def rolling_std_batch(spark: SparkSession, root: str) -> DataFrame:
    df = win.rolling_std_padded(kept_feed(spark, root), ["bid_size", "ask_size"], [5, 10, 30])
    return df.select(*FEED_OUT, *KINDS["rolling_std"][1])
