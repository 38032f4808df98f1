"""Table readers and the canonical cleaned views every job starts from.

The grid panel is the model-ready view of the snapshot history: on-grid rows only,
the earliest published snapshot per (stock, day, second), NaN read as null.
Deduplication is a keyed aggregate (``min_by`` on the publish time), so repeated
snapshots of a hot stock are combined map-side before the shuffle instead of all
landing in one sorted window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from closingbook.sources.schemas import SCHEMAS
from closingbook.spec import AUCTION, PanelSpec

GRID_STEP = 10
GRID_LAST = 540


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` (or its parts ``{name}-*.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}{{,-*}}.parquet")


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: all floating) columns."""
    targets = cols if cols is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    if not targets:
        return df
    return df.withColumns({
        c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in targets
    })


def on_grid(tick: Column | str = "seconds_in_bucket") -> Column:
    t = F.col(tick) if isinstance(tick, str) else tick
    return (t % GRID_STEP == 0) & t.between(0, GRID_LAST)


def keep_earliest(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Per key, the row with the smallest ``order_col``, all columns kept.

    Rows tied on the key and ``order_col`` must be copies, so the choice is unique.
    Each column is an aggregate of its own: those that a job never uses drop out of the
    plan and the scan, and fixed-width columns are combined by hash before the shuffle.
    """
    picked = [F.min_by(c, order_col).alias(c) for c in df.columns if c not in key]
    return df.groupBy(*key).agg(*picked).select(*df.columns)


def first_published(book: DataFrame, spec: PanelSpec = AUCTION) -> DataFrame:
    """Earliest published snapshot per (stock, day, second); off-grid rows kept, NaN kept."""
    return keep_earliest(book, spec.key, "published_at")


def grid_panel(book: DataFrame, spec: PanelSpec = AUCTION) -> DataFrame:
    """On-grid rows, earliest published per key, NaN as null."""
    return nan_to_null(first_published(book.filter(on_grid(spec.tick)), spec))


def load_panel(spark: SparkSession, root: str) -> DataFrame:
    return grid_panel(read_table(spark, root, "auction_book"))


def feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows, one per row_id (the earliest arrival), NaN as null."""
    return nan_to_null(keep_earliest(feed, ["row_id"], "arrived_at"))


def fill_time_id(df: DataFrame) -> DataFrame:
    """Null tick numbers rebuilt as 55·date_id + floor(seconds_in_bucket/10)."""
    rebuilt = (F.col("date_id") * 55 + F.floor(F.col("seconds_in_bucket") / 10)).cast("int")
    return df.withColumn("time_id", F.coalesce(F.col("time_id"), rebuilt))


def parse_answer(raw: Column) -> Column:
    """Answer text to a double: trimmed, unparseable or empty gives null."""
    return F.trim(raw).try_cast("double")


def template_answers(template: DataFrame, default: float | None = 1.0) -> DataFrame:
    """Answer template without stray header rows, answers parsed.

    Columns: row_id, batch_id, target (double; ``default`` where missing) and
    ``parsed`` (whether the text held a number).
    """
    parsed = parse_answer(F.col("target"))
    return (
        template.filter(F.col("row_id") != F.lit("row_id"))
        .select(
            "row_id", "batch_id",
            F.coalesce(parsed, F.lit(default).cast("double")).alias("target"),
            parsed.isNotNull().alias("parsed"),
        )
    )


def first_answer_per_row(answers: DataFrame) -> DataFrame:
    """One answer per row_id: the smallest batch_id, then the smallest answer."""
    picked = F.min_by(F.struct("batch_id", "target", "parsed"),
                      F.struct("batch_id", "target"))
    return answers.groupBy("row_id").agg(picked.alias("_a")).select(
        "row_id", F.col("_a.batch_id").alias("batch_id"),
        F.col("_a.target").alias("target"), F.col("_a.parsed").alias("parsed"))


def demand_panel(demand: DataFrame) -> DataFrame:
    """Monthly demand with names trimmed and lower-cased, one row per series-month.

    Exact copies count once; a series-month still repeated keeps the row with the
    largest volume (nulls last, then the other columns for a stable choice).
    """
    cleaned = demand.withColumns({
        "agency": F.lower(F.trim("agency")),
        "sku": F.lower(F.trim("sku")),
    }).distinct()
    others = [c for c in cleaned.columns if c not in ("agency", "sku", "month", "volume")]
    w = Window.partitionBy("agency", "sku", "month").orderBy(
        F.col("volume").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in others])
    return cleaned.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
