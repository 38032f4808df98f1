"""Replayed micro-batches, outputs per input, folder tables, and values at the edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from closingbook.functions.rowwise import day_offset_timestamp
from closingbook.operators.windows import rolling_std_padded
from closingbook.plans import features, ingest, profiling, streams


def test_replayed_batch_keeps_its_rows(spark, sf0001, tmp_path):
    first = {r.row_id for r in streams.feed_ingest_stream(spark, sf0001, str(tmp_path)).collect()}
    commits = sorted((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    (commits[-1].parent / f".{commits[-1].name}.crc").unlink(missing_ok=True)
    again = [r.row_id for r in streams.feed_ingest_stream(spark, sf0001, str(tmp_path)).collect()]
    assert first and len(again) == len(first) and set(again) == first


def test_stream_reads_a_table_written_by_spark(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/feed_ticks.parquet").repartition(3).write.parquet(str(tmp_path / "in" / "feed_ticks.parquet"))
    whole = streams.feed_ingest_stream(spark, sf0001, str(tmp_path / "a"))
    parts = streams.feed_ingest_stream(spark, str(tmp_path / "in"), str(tmp_path / "b"))
    assert whole.count() == parts.count() > 0


def test_ingestion_keeps_inputs_apart(spark, sf0001, tmp_path):
    rows = ingest.ingest_auction_book(spark, sf0001).count()
    book = spark.read.parquet(f"{sf0001}/auction_book.parquet")
    book.filter("date_id < 2").write.parquet(str(tmp_path / "auction_book.parquet"))
    fewer = ingest.ingest_auction_book(spark, str(tmp_path)).count()
    assert 0 < fewer < rows == ingest.ingest_auction_book(spark, sf0001).count()


def test_padded_deviation_of_a_series_that_starts_with_null(spark):
    rows = [(1, 0, t * 10, v) for t, v in enumerate([None, 1.0, 3.0, 5.0])]
    df = spark.createDataFrame(rows, "stock_id long, date_id int, seconds_in_bucket int, x double")
    got = [r.x_pstd_2 for r in rolling_std_padded(df, ["x"], [2]).orderBy("seconds_in_bucket").collect()]
    assert got == [None, None, 1.0, 1.0]


def test_equal_prices_have_no_skew(spark, sf0001, tmp_path):
    book = spark.read.parquet(f"{sf0001}/auction_book.parquet")
    prices = [c for c in book.columns if c.endswith("price") or c == "wap"]
    book.withColumns({c: F.lit(0.1) for c in prices}).withColumn("target", F.lit(None).cast("double")) \
        .write.parquet(str(tmp_path / "auction_book.parquet"))
    moments = features.row_moments(spark, str(tmp_path))
    skews = [c for c in moments.columns if "price" in c and c.endswith(("skew", "kurt"))]
    assert skews and all(r[c] in (0.0, None) for r in moments.select(*skews).distinct().collect() for c in skews)
    kinds = {r.column: r.new_type for r in profiling.downcast_numeric(spark, str(tmp_path)).collect()}
    assert kinds["target"] == "double" and kinds["wap"] == "float"


def test_clock_times_have_no_zone(spark):
    stamp = day_offset_timestamp(dt.datetime(2024, 1, 1, 9, 30), F.lit(1), F.lit(5)).cast("string")
    assert spark.range(1).select(stamp).first()[0] == "2024-01-02 09:30:05"
