"""Declared schemas of the raw tables and of the API response bodies."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

HISTORICAL_PRICES = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("date", DateType()),
        StructField("open_usd", DoubleType()),
        StructField("high_usd", DoubleType()),
        StructField("low_usd", DoubleType()),
        StructField("close_usd", DoubleType()),
        StructField("volume_usd", DoubleType()),
        StructField("market_cap_usd", DoubleType()),
        StructField("extracted_at", TimestampNTZType()),
    ]
)

COIN_METADATA = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("market_cap_rank", IntegerType()),
        StructField("description", StringType()),
        StructField("genesis_date", DateType()),
        StructField("hashing_algorithm", StringType()),
        StructField("homepage", StringType()),
        StructField("extracted_at", TimestampNTZType()),
    ]
)

API_PAYLOADS = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("run_id", LongType()),
        StructField("coin_id", StringType()),
        StructField("kind", StringType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
)

TRACKED_COINS = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("added_at", TimestampNTZType()),
    ]
)

COIN_PEGS = StructType([StructField("coin_id", StringType()), StructField("peg_currency", StringType())])

RAW_TABLES = {
    "historical_prices": HISTORICAL_PRICES,
    "coin_metadata": COIN_METADATA,
    "api_payloads": API_PAYLOADS,
    "tracked_coins": TRACKED_COINS,
    "coin_pegs": COIN_PEGS,
}

# Body of a `metadata` response: only the fields the loader reads.
METADATA_BODY = StructType(
    [
        StructField("id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("market_cap_rank", DoubleType()),
        StructField("description", StructType([StructField("en", StringType())])),
        StructField("genesis_date", StringType()),
        StructField("hashing_algorithm", StringType()),
        StructField("links", StructType([StructField("homepage", ArrayType(StringType()))])),
    ]
)

# Body of an `ohlc` response: [[epoch_ms, open, high, low, close], ...].
OHLC_BODY = ArrayType(ArrayType(DoubleType()))

# Body of a `market_chart` response; `prices` is not used.
MARKET_CHART_BODY = StructType(
    [
        StructField("total_volumes", ArrayType(ArrayType(DoubleType()))),
        StructField("market_caps", ArrayType(ArrayType(DoubleType()))),
    ]
)
