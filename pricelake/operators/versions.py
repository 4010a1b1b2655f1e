"""Current versions of repeatedly landed rows.

Raw loads are append-only: a candle or a metadata row is landed once per load
that fetched it, and the latest load is the current version. Picking it is a
``max`` over a struct whose first field is the load time and whose remaining
fields break ties. ``max`` is a partial aggregate, so every map task collapses
its own copies of a key before the shuffle: a hot coin polled all day, or one
load landed many times, never sends more than one row per key and task across
the network.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.columns import PRICE_COLUMNS, nan_to_null, ntz_literal

CANDLE_COLUMNS = ["coin_id", "date", *PRICE_COLUMNS, "extracted_at"]

# Tie-break order among candles landed by the same load: close first, then the rest.
CANDLE_TIE_ORDER = ["close_usd", "open_usd", "high_usd", "low_usd", "volume_usd", "market_cap_usd"]

METADATA_ATTRIBUTES = [
    "symbol",
    "name",
    "market_cap_rank",
    "description",
    "genesis_date",
    "hashing_algorithm",
    "homepage",
]
METADATA_COLUMNS = ["coin_id", *METADATA_ATTRIBUTES, "extracted_at"]


def normalize_candles(prices: DataFrame) -> DataFrame:
    """Lower-case the coin id and turn NaN prices into NULL."""
    return prices.select(
        F.lower("coin_id").alias("coin_id"),
        "date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "extracted_at",
    )


def current_candles(prices: DataFrame) -> DataFrame:
    """One current candle per (lower-cased coin, date): the latest load wins.

    Ties on the load time go to the greatest close, then open, high, low,
    volume and market cap, NULL lowest. Exact repeats collapse, and the result
    ignores row order and how often a load was landed.
    """
    return pick_current_candles(normalize_candles(prices))


def pick_current_candles(normalized: DataFrame) -> DataFrame:
    """The version pick of ``current_candles`` on already normalised candles.

    Grouping by the coin column as it is lets Spark reuse an existing
    partitioning by coin instead of shuffling again.
    """
    latest = normalized.groupBy("coin_id", "date").agg(
        F.max(F.struct("extracted_at", *CANDLE_TIE_ORDER)).alias("v")
    )
    return latest.select(
        "coin_id", "date", *[F.col(f"v.{c}").alias(c) for c in PRICE_COLUMNS], "v.extracted_at"
    )


def prices_as_known_at(prices: DataFrame, known_at: datetime | str) -> DataFrame:
    """Current candles as they were known at ``known_at`` (loads after it ignored)."""
    cutoff = ntz_literal(known_at)
    return current_candles(prices.where(F.col("extracted_at") <= cutoff))


def _latest_metadata_struct() -> F.Column:
    return F.max(F.struct("extracted_at", *METADATA_ATTRIBUTES)).alias("v")


def latest_coin_metadata(metadata: DataFrame) -> DataFrame:
    """One current metadata row per lower-cased coin id: the latest load wins.

    Rows of the same load are ranked by the remaining columns in table order,
    NULL lowest, strings by code point. Values are kept exactly as stored.
    """
    latest = (
        metadata.withColumn("coin_id", F.lower("coin_id"))
        .groupBy("coin_id")
        .agg(_latest_metadata_struct())
    )
    return latest.select("coin_id", *[F.col(f"v.{c}").alias(c) for c in METADATA_ATTRIBUTES], "v.extracted_at")


def metadata_loads(metadata: DataFrame) -> DataFrame:
    """One row per (lower-cased coin, load time), with the tie rule of the latest row."""
    per_load = (
        metadata.withColumn("coin_id", F.lower("coin_id"))
        .groupBy("coin_id", "extracted_at")
        .agg(F.max(F.struct(*METADATA_ATTRIBUTES)).alias("v"))
    )
    return per_load.select("coin_id", "extracted_at", *[F.col(f"v.{c}").alias(c) for c in METADATA_ATTRIBUTES])


def coin_metadata_history(metadata: DataFrame) -> DataFrame:
    """Versioned attribute history with validity intervals (slowly changing dimension).

    Consecutive loads with equal attributes (NULL equal to NULL) form one
    version; a value that changes and changes back opens a third version.
    """
    loads = metadata_loads(metadata)
    w = Window.partitionBy("coin_id").orderBy("extracted_at")
    attrs = F.struct(*METADATA_ATTRIBUTES)
    starts = loads.withColumn("prev_attrs", F.lag(attrs).over(w)).where(
        F.col("prev_attrs").isNull() | ~F.col("prev_attrs").eqNullSafe(attrs)
    )
    versions = starts.withColumn("valid_to", F.lead("extracted_at").over(w))
    return versions.select(
        "coin_id",
        F.col("extracted_at").alias("valid_from"),
        *METADATA_ATTRIBUTES,
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def rank_movers(metadata: DataFrame) -> DataFrame:
    """Market-cap rank at the earliest and at the latest ranked load of each coin."""
    ranked = metadata_loads(metadata.where(F.col("market_cap_rank").isNotNull()))
    agg = ranked.groupBy("coin_id").agg(
        F.min_by("market_cap_rank", "extracted_at").alias("first_rank"),
        F.max_by("market_cap_rank", "extracted_at").alias("latest_rank"),
        F.count("*").alias("ranked_loads"),
    )
    return agg.select(
        "coin_id",
        "first_rank",
        "latest_rank",
        (F.col("first_rank") - F.col("latest_rank")).cast("int").alias("rank_change"),
        "ranked_loads",
    )
