"""The daily incremental update equals a full recompute of the same features."""

from __future__ import annotations

import logging
import tempfile

from pyspark.sql import functions as F

from closingbook.plans import ingest
from closingbook.sources.tables import on_grid, read_table
from tests.compare import assert_frames_match, spark_pdf


def test_incremental_day_matches_full_recompute(spark, sf001):
    out = tempfile.mkdtemp(prefix="closingbook-incr-")
    got = spark_pdf(ingest.incremental_day_features(spark, sf001, out=out))
    again = spark_pdf(ingest.incremental_day_features(spark, sf001, out=out))
    want = spark_pdf(ingest.incremental_day_features_full(spark, sf001))
    key = ["stock_id", "date_id", "seconds_in_bucket"]
    assert_frames_match(got, want, key)
    assert_frames_match(again, want, key)


def test_next_day_needs_only_the_stored_tails(spark, sf001):
    """The second update sees a table without older history and still equals a full recompute."""
    out, before, after = (tempfile.mkdtemp(prefix="closingbook-days-") for _ in range(3))
    book = read_table(spark, sf001, "auction_book")
    last, previous = [r[0] for r in book.filter(on_grid()).select("date_id").distinct().orderBy(F.desc("date_id")).limit(2).collect()]
    book.filter(F.col("date_id") < last).write.parquet(f"{before}/auction_book.parquet")
    book.filter(F.col("date_id") >= previous).write.parquet(f"{after}/auction_book.parquet")
    ingest.incremental_day_features(spark, before, out=out)
    got = spark_pdf(ingest.incremental_day_features(spark, after, out=out))
    want = spark_pdf(ingest.incremental_day_features_full(spark, sf001))
    assert want["reference_price_ret_10"].notna().any()
    assert_frames_match(got, want, ["stock_id", "date_id", "seconds_in_bucket"])


def test_ingest_quarantines_and_is_repeatable(spark, sf001):
    out = tempfile.mkdtemp(prefix="closingbook-ingest-")
    first = spark_pdf(ingest.ingest_auction_book(spark, sf001, out=out))
    second = spark_pdf(ingest.ingest_auction_book(spark, sf001, out=out))
    key = ["stock_id", "date_id", "seconds_in_bucket"]
    assert not first.duplicated(key).any()
    assert_frames_match(second, first, key)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.filter("reason IS NULL").count() == 0


def test_ingest_counts_rows_while_it_writes_them(spark, sf0001, tmp_path, caplog):
    """Made-up defects on top of real rows: each is counted once, by the jobs that write the two tables."""
    book = read_table(spark, sf0001, "auction_book").filter("seconds_in_bucket = 0").dropDuplicates(["stock_id", "date_id"])
    rows = book.count()
    later = book.withColumn("published_at", F.col("published_at") + F.expr("interval 1 hour"))
    off_grid = book.withColumns({"seconds_in_bucket": F.lit(1), "row_id": F.concat_ws("_", "date_id", F.lit("1"), "stock_id")})
    bad = book.withColumn("imbalance_buy_sell_flag", F.lit(None).cast("int"))
    book.unionByName(later).unionByName(off_grid).unionByName(bad).write.parquet(str(tmp_path / "in/auction_book.parquet"))
    spark.sparkContext.setJobGroup("ingest", "ingest")
    try:
        with caplog.at_level(logging.INFO, "closingbook.ingest"):
            panel = ingest.ingest_auction_book(spark, str(tmp_path / "in"), out=str(tmp_path / "out"))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("ingest")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert f"read={4 * rows} off_grid={rows} superseded={rows} quarantined={rows} written={rows}" in caplog.text
    assert panel.count() == rows > 0
    assert len(jobs) <= 3  # the quarantine, and the panel with its shuffle
