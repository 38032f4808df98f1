"""Shards keep every record, are nearly equal in bytes, and have slots without gaps. The records are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from closingbook.llm import sharding

SCHEMA = "doc_id long, key long, size long, shard string, bytes int"


def test_shards_are_equal_and_whole(spark):
    draw = random.Random(1)
    # A third of the records share a key; other groups have 1 to 6 records; some records repeat as they are.
    rows = [(i, 7, draw.choice([1, 50, 300]), "a", 1) for i in range(4000)]
    for i in range(4000, 12000):
        rows.append((i, draw.randrange(-(1 << 63), 1 << 63) if i % 3 else rows[-1][1], int(draw.paretovariate(1.2) * 20) % 5000 + 1, None, i))
    rows += [rows[5000]] * 20 + [(None, None, None, None, None)] * 3
    got = sharding.into_shards(spark.createDataFrame(rows, SCHEMA), 16)
    assert got.columns == ["doc_id", "key", "size", "bytes", "shard", "slot"]
    found = got.collect()
    assert sorted(map(str, ((r.doc_id, r.key, r.size, r.bytes) for r in found))) == sorted(map(str, ((*r[:3], r[4]) for r in rows)))
    sizes, slots, groups = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        sizes[r.shard] += r["size"] or 1
        slots[r.shard].append(r.slot)
        groups[r.key].add(r.shard)
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for key, shards in groups.items() if key != 7) and len(groups[7]) > 3


def test_few_and_no_records(spark):
    assert sharding.into_shards(spark.createDataFrame([], SCHEMA), 16).count() == 0
    few = sharding.into_shards(spark.createDataFrame([(1, 1, 10, "", 1), (2, 1, 10, "", 1), (3, 2, 900, "", 1)], SCHEMA), 4).collect()
    assert len(few) == 3 and all(0 <= r.shard < 4 for r in few)


def test_written_shards(spark, tmp_path):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("key"), (F.col("id") % 9 + 1).alias("size"))
    sharded = sharding.into_shards(rows, 3)
    sharding.write_shards(sharded, str(tmp_path / "shards"), files=2)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, back.select(*sharded.columns).collect())) == sorted(map(tuple, sharded.collect()))
    assert len(list((tmp_path / "shards" / "shard=1").glob("*.parquet"))) <= 2
