"""Sharding by sampled splitters: cut a table into shards of nearly equal bytes.

Records are ordered by a group key, such as a hash of the text, so that copies lie side by side. Keys drawn in
proportion to their records' sizes give the quantiles at which the order is cut into ranges. A range that came out too
large is subdivided. Prefix sums over the ranges place every record, and the shards are equal parts of that line.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf

from closingbook.llm.shared import stored

#: Keys drawn for each range. The drawn keys and the cuts are all that the driver sees.
DRAWN = 16
#: Records that a range should hold, and the fewest ranges for each shard.
RANGE_ROWS, SHARD_RANGES = 2_000_000, 32
#: Copies stay in one shard if all of them take up at most this part of it.
WHOLE = 1 / 64


def _unit(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the values alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def splitters(records: DataFrame, ranges: int, total: int) -> list[int]:
    """At most ``ranges - 1`` different keys that cut ``records(row, key, size)`` into ranges of nearly equal size.

    A record is drawn with a chance in proportion to its size, or surely from one ``DRAWN``-th of a range on.
    """
    step = total / ranges / DRAWN
    drawn = records.filter(_unit(F.col("row"), F.lit("draw")) * step < F.col("size"))
    weighted = drawn.groupBy("key").agg(F.sum(F.greatest(F.col("size").cast("double"), F.lit(step))).alias("weight"))
    keys = weighted.toPandas().sort_values("key")
    ends = keys["weight"].cumsum().to_numpy()
    wanted = np.arange(1, ranges) * (ends[-1] / ranges if len(ends) else 0)
    return sorted({int(k) for k in keys["key"].to_numpy()[np.searchsorted(ends, wanted)]}) if len(ends) else []


def _ranged(records: DataFrame, cuts: list[int]) -> DataFrame:
    """Number the ranges: even ones lie between two cuts, odd ones hold the records of one cut's key."""
    edges = np.array(cuts, np.int64)

    @pandas_udf("long")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, key, "left") + np.searchsorted(edges, key, "right"))

    return records.withColumn("range", place("key"))


def _subdivided(ranged: DataFrame, target: float) -> DataFrame:
    """Number the ``piece`` of each range, one for each ``target`` bytes. Its records are dealt by their place in the range.

    A range between two cuts is divided by key, the records of a single key by row.
    """
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
    pieces = F.ceil(F.col("bytes") / target)
    width = F.col("high").cast("double") - F.col("low").cast("double")
    share = F.when(width > 0, (F.col("key").cast("double") - F.col("low").cast("double")) / width).otherwise(_unit(F.col("row")))
    return (ranged.join(F.broadcast(sizes), "range")
            .withColumn("piece", F.least(F.floor(share * pieces), pieces - 1)).drop("bytes", "low", "high"))


def into_shards(records: DataFrame, shards: int, size: str = "size", key: str = "key") -> DataFrame:
    """``records`` with ``shard`` and ``slot``: shards of nearly equal ``size``, each numbered without gaps from 0.

    ``size`` is a column of positive whole numbers, ``key`` one of whole numbers, equal for records that belong
    together. Records of one key share a shard unless they take up more than WHOLE of it, so no group of copies
    makes a shard larger than the others. A null key is a key like others; null sizes count as 1. Repeated rows are
    rows of their own. An empty table has no shards. ``records`` may have columns of any other names.
    """
    own = stored(records.select(F.struct("*").alias("record"), F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("key"),
                                F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(1)), F.lit(1)).alias("size"),
                                F.monotonically_increasing_id().alias("row")))
    rows, total = own.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * SHARD_RANGES, rows // RANGE_ROWS)
    lean = own.select("row", "key", "size")
    placed = _subdivided(_ranged(own, splitters(lean, ranges, total)), max(1.0, 2 * total / ranges))
    piece = Window.partitionBy("range", "piece")
    running = piece.orderBy("key", "row").rowsBetween(Window.unboundedPreceding, -1)
    ordered = stored(placed.withColumns({
        "before": F.coalesce(F.sum("size").over(running), F.lit(0)), "rank": F.row_number().over(piece.orderBy("key", "row")) - 1}))
    # The pieces are few, so one task can add them up.
    line = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
        "range", "piece", F.coalesce(F.sum("bytes").over(line), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(line), F.lit(0)).alias("rows_before"))
    joined = ordered.join(F.broadcast(starts), ["range", "piece"]).withColumns({
        "start": F.col("before") + F.col("bytes_before"), "place": F.col("rank") + F.col("rows_before")})
    group = Window.partitionBy("range", "piece", "key")
    whole = F.sum("size").over(group) <= WHOLE * total / shards
    middle = F.when(whole, F.min("start").over(group) + F.sum("size").over(group) / 2).otherwise(F.col("start") + F.col("size") / 2)
    dealt = stored(joined.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
                   .select("record", "shard", "place"))
    first = dealt.groupBy("shard").agg(F.min("place").alias("first"))
    names = [c for c in records.columns if c not in ("shard", "slot")]
    return dealt.join(F.broadcast(first), "shard").select(
        *(F.col("record")[c].alias(c) for c in names), "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str, files: int = 1) -> None:
    """Write one folder for each shard under ``path``, in the order of their slots, in ``files`` files each."""
    part = F.pmod(F.col("slot"), F.lit(files))
    sharded.repartition("shard", part).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
