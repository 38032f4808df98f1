"""Declared schemas of the input tables. Nothing is inferred on read."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Book columns shared by the snapshot history and the live feed, in stored order.
BOOK_FIELDS = [
    StructField("stock_id", LongType()),
    StructField("date_id", IntegerType()),
    StructField("seconds_in_bucket", IntegerType()),
    StructField("imbalance_size", DoubleType()),
    StructField("imbalance_buy_sell_flag", IntegerType()),
    StructField("reference_price", DoubleType()),
    StructField("matched_size", DoubleType()),
    StructField("far_price", DoubleType()),
    StructField("near_price", DoubleType()),
    StructField("bid_price", DoubleType()),
    StructField("bid_size", DoubleType()),
    StructField("ask_price", DoubleType()),
    StructField("ask_size", DoubleType()),
    StructField("wap", DoubleType()),
]

BOOK_VALUE_COLUMNS = [f.name for f in BOOK_FIELDS[3:]]
PRICE_COLUMNS = ["reference_price", "far_price", "near_price", "ask_price", "bid_price", "wap"]
SIZE_COLUMNS = ["imbalance_size", "matched_size", "bid_size", "ask_size"]

AUCTION_BOOK = StructType(BOOK_FIELDS + [
    StructField("target", DoubleType()),
    StructField("time_id", IntegerType()),
    StructField("row_id", StringType()),
    StructField("published_at", TimestampType()),
])

FEED_TICKS = StructType(BOOK_FIELDS + [
    StructField("time_id", IntegerType()),
    StructField("row_id", StringType()),
    StructField("currently_scored", BooleanType()),
    StructField("batch_id", LongType()),
    StructField("arrived_at", TimestampType()),
])

REVEALED_TARGETS = StructType([
    StructField("stock_id", LongType()),
    StructField("date_id", IntegerType()),
    StructField("seconds_in_bucket", IntegerType()),
    StructField("time_id", IntegerType()),
    StructField("revealed_target", DoubleType()),
    StructField("revealed_date_id", IntegerType()),
    StructField("arrived_at", TimestampType()),
])

PREDICTION_TEMPLATE = StructType([
    StructField("row_id", StringType()),
    StructField("target", StringType()),
    StructField("batch_id", LongType()),
])

INDEX_WEIGHTS = StructType([
    StructField("stock_id", LongType()),
    StructField("weight", DoubleType()),
])

MONTHLY_DEMAND = StructType([
    StructField("agency", StringType()),
    StructField("sku", StringType()),
    StructField("month", DateType()),
    StructField("volume", DoubleType()),
    StructField("price_regular", DoubleType()),
    StructField("discount_in_percent", DoubleType()),
    StructField("industry_volume", DoubleType()),
    StructField("avg_max_temp", DoubleType()),
    StructField("avg_population", DoubleType()),
    StructField("avg_yearly_household_income", DoubleType()),
])

#: Calendar indicators of a region's month, in the table's order.
SPECIAL_DAYS = ["easter_day", "good_friday", "new_year", "christmas", "labor_day", "independence_day", "revolution_day_memorial",
                "regional_games", "youth_world_cup", "football_gold_cup", "beer_capital", "music_fest"]
MARKET_MONTHS = StructType([
    StructField("agency", StringType()), StructField("month", DateType()), StructField("soda_volume", DoubleType()),
    *(StructField(day, IntegerType()) for day in SPECIAL_DAYS)])

SCHEMAS = {
    "auction_book": AUCTION_BOOK,
    "feed_ticks": FEED_TICKS,
    "revealed_targets": REVEALED_TARGETS,
    "prediction_template": PREDICTION_TEMPLATE,
    "index_weights": INDEX_WEIGHTS,
    "monthly_demand": MONTHLY_DEMAND,
    "market_months": MARKET_MONTHS,
}

_SIMPLE_TYPES = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "timestamp": TimestampType(), "boolean": BooleanType(), "date": DateType(),
}


def simple_schema(ddl: str) -> StructType:
    """StructType from 'name type, ...' with scalar types, parsed without a Spark session."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _SIMPLE_TYPES[typ]))
    return StructType(fields)
