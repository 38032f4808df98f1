"""Row selection jobs: deduplication, excluded days, extremes and per-stock tails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbook.plans.common import KEY, panel
from closingbook.sources.tables import first_published, read_table
from closingbook.spec import AUCTION

C = F.col


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """Earliest published snapshot per stock and second, on or off the grid; NaN kept."""
    return first_published(read_table(spark, root, "auction_book"))


def exclude_sessions(spark: SparkSession, root: str, days: list[int] | None = None) -> DataFrame:
    """Panel without the listed outlier days (default 1 and 3)."""
    days = [1, 3] if days is None else days
    p = panel(spark, root)
    return p.filter(~C("date_id").isin(days)) if days else p


def top_k_with_ties(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Rows whose label is among the k largest or k smallest label values, ties included."""
    p = panel(spark, root)
    labelled = p.filter(C("target").isNotNull())
    out = []
    for direction, order in (("largest", C("target").desc()), ("smallest", C("target").asc())):
        # A distributed top-k (at most k values), then a semi join on that bounded set.
        values = labelled.select("target").orderBy(order).limit(k).distinct()
        rows = labelled.join(F.broadcast(values), "target", "left_semi")
        out.append(rows.select(*KEY, F.lit(direction).alias("direction"), "target"))
    return out[0].unionByName(out[1])


def tail_per_entity(spark: SparkSession, root: str, n: int = 21) -> DataFrame:
    """Each stock's last n panel rows (the online history), numbered from the latest."""
    w = Window.partitionBy(AUCTION.entity).orderBy(C("date_id").desc(), C("seconds_in_bucket").desc())
    return panel(spark, root).select(*KEY, F.row_number().over(w).cast("int").alias("rows_from_end"), "wap") \
        .filter(C("rows_from_end") <= n)
