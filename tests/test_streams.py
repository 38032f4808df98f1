"""Streaming jobs equal their batch equivalents, for any split into files and across a restart."""

from __future__ import annotations

import os
import shutil
import tempfile
import time
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from closingbook.plans import streams
from tests.compare import assert_frames_match, spark_pdf

TABLES = ["auction_book", "index_weights"]


@pytest.fixture(scope="module")
def split_feed(sf001):
    """A data folder whose feed is cut into files just before late rows, the first two delivered first."""
    folder = Path(tempfile.mkdtemp(prefix="closingbook-feed-"))
    for t in TABLES:
        shutil.copy(Path(sf001) / f"{t}.parquet", folder / f"{t}.parquet")
    feed = pq.read_table(Path(sf001) / "feed_ticks.parquet")
    batch = feed.column("batch_id")
    # A tick's first batch is its own; a cut before the batch of a late row sends the row after its successors.
    rows = feed.select(["date_id", "seconds_in_bucket", "batch_id"]).to_pandas()
    own = rows.groupby(["date_id", "seconds_in_bucket"])["batch_id"].transform("min")
    late = sorted(set(rows.loc[rows["batch_id"] >= own + 2, "batch_id"]))
    assert late
    bounds = sorted({0, *(late[len(late) * i // 4] for i in range(4)), int(rows["batch_id"].max()) + 1})
    pending = []
    for i in range(len(bounds) - 1):
        keep = pc.and_(pc.greater_equal(batch, bounds[i]), pc.less(batch, bounds[i + 1]))
        part = feed.filter(keep)
        pending.append((f"feed_ticks-{i:03d}.parquet", part))
    return folder, pending


def deliver(folder: Path, pending, upto: int):
    """Write the first ``upto`` parts, stamped a second apart so the stream lists them in order."""
    base = time.time() - 3600
    for i, (name, part) in enumerate(pending[:upto]):
        target = folder / name
        if not target.exists():
            pq.write_table(part, target)
            os.utime(target, (base + i, base + i))


CASES = [
    ("stream_tick_features", "tick_features_batch"),
    ("stream_tail_features", "tail_features_batch"),
    ("stream_running_features", "running_features_batch"),
    ("stream_session_features", "session_features_batch"),
    ("stream_rolling_std", "rolling_std_batch"),
]


@pytest.mark.parametrize("job,batch", CASES)
def test_stream_equals_batch_across_restart(spark, split_feed, job, batch):
    folder, pending = split_feed
    ck = tempfile.mkdtemp(prefix=f"closingbook-{job}-")
    deliver(folder, pending, 2)
    getattr(streams, job)(spark, str(folder), checkpoint=ck, max_files=1)
    deliver(folder, pending, len(pending))
    got = spark_pdf(getattr(streams, job)(spark, str(folder), checkpoint=ck, max_files=1))
    want = spark_pdf(getattr(streams, batch)(spark, str(folder)))
    assert_frames_match(got, want, ["row_id"], rel=1e-9, abs_=1e-9)


def test_feed_ingest_keeps_each_row_once(spark, split_feed):
    folder, pending = split_feed
    deliver(folder, pending, len(pending))
    ck = tempfile.mkdtemp(prefix="closingbook-ingest-")
    first = spark_pdf(streams.feed_ingest_stream(spark, str(folder), checkpoint=ck, max_files=1))
    again = spark_pdf(streams.feed_ingest_stream(spark, str(folder), checkpoint=ck, max_files=1))
    assert first["row_id"].is_unique
    assert len(first) == len(again)
    assert first["time_id"].notna().all()
