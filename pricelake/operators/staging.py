"""Staging: standardised coin attributes and validated candles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.columns import (
    PRICE_COLUMNS,
    intraday_range_pct,
    intraday_range_usd,
    strip_html,
    title_case,
)


def stg_coins(current_metadata: DataFrame) -> DataFrame:
    """Standardise current metadata: lower id, upper ticker, title-case name, tags removed.

    Nothing is trimmed; white space, line breaks and entities stay as landed.
    """
    return current_metadata.select(
        F.lower("coin_id").alias("coin_id"),
        F.upper("symbol").alias("symbol"),
        title_case("name").alias("name"),
        "market_cap_rank",
        strip_html("description").alias("description"),
        "genesis_date",
        "hashing_algorithm",
        "homepage",
        "extracted_at",
    )


def valid_candle(close: str = "close_usd", high: str = "high_usd", low: str = "low_usd") -> F.Column:
    """``close > 0 AND high >= low``; a NULL in any of them fails."""
    cond = (F.col(close) > 0) & (F.col(high) >= F.col(low))
    return F.coalesce(cond, F.lit(False))


def stg_prices(candles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep valid current candles and add the intraday range in USD and percent of open.

    Open may be zero, negative or NULL (the percentage is then NULL or signed),
    and a close outside the high-low range passes: validation is deliberately narrow.
    """
    kept = candles.where(valid_candle())
    return kept.select(
        *(keep or []),
        "coin_id",
        "date",
        *PRICE_COLUMNS,
        intraday_range_usd().alias("intraday_range_usd"),
        intraday_range_pct().alias("intraday_range_pct"),
        "extracted_at",
    )


def rejected_candles(candles: DataFrame) -> DataFrame:
    """Current candles that validation drops, with the first reason that applies."""
    reason = (
        F.when(F.col("close_usd").isNull(), "null_close")
        .when(F.col("close_usd") <= 0, "close_not_positive")
        .when(F.col("high_usd").isNull() | F.col("low_usd").isNull(), "null_high_or_low")
        .when(F.col("high_usd") < F.col("low_usd"), "high_below_low")
    )
    return candles.where(~valid_candle()).select(
        "coin_id", "date", "close_usd", "high_usd", "low_usd", reason.alias("reason")
    )
