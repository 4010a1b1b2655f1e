"""Per-coin return series.

A series is one coin's rows in date order: ``Window.partitionBy(coin).orderBy(date)``.
A row is a day; calendar gaps are never filled, so lags and frames count rows.
After staging a coin holds at most one row per date, so a partition is bounded
by the time span, not by the number of loads. All windows of one specification
share a single exchange and sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.columns import exact_mean, pct_change, round_half_up, up_day_flag

KEY = "coin_id"
ORDER = "date"


def series_window(key: str = KEY, order: str = ORDER) -> Window:
    return Window.partitionBy(key).orderBy(order)


def trailing_rows(n: int, key: str = KEY, order: str = ORDER) -> Window:
    """This row and up to ``n - 1`` preceding rows of the same coin."""
    return series_window(key, order).rowsBetween(-(n - 1), Window.currentRow)


def running(key: str = KEY, order: str = ORDER) -> Window:
    """All rows of the coin up to and including this one."""
    return series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


INT_DAILY_RETURNS_COLUMNS = [
    "coin_id",
    "date",
    "open_usd",
    "high_usd",
    "low_usd",
    "close_usd",
    "volume_usd",
    "market_cap_usd",
    "intraday_range_pct",
    "prev_close_usd",
    "prev_volume_usd",
    "daily_return_pct",
    "is_up_day",
    "volume_change_pct",
]


def int_daily_returns(staged: DataFrame) -> DataFrame:
    """Previous close and volume, percent return, direction and volume change per row."""
    return int_daily_returns_over(staged, series_window())


def int_daily_returns_over(staged: DataFrame, w: Window, keep: list[str] | None = None) -> DataFrame:
    """``int_daily_returns`` over a given series window, keeping extra key columns."""
    with_prev = staged.select(
        *(keep or []),
        *INT_DAILY_RETURNS_COLUMNS[:9],
        F.lag("close_usd").over(w).alias("prev_close_usd"),
        F.lag("volume_usd").over(w).alias("prev_volume_usd"),
    )
    return with_changes(with_prev, keep)


def with_changes(with_prev: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Percent return, direction and volume change of rows that hold the previous close and volume."""
    return with_prev.select(
        *(keep or []),
        *INT_DAILY_RETURNS_COLUMNS[:11],
        pct_change("close_usd", "prev_close_usd").alias("daily_return_pct"),
        up_day_flag("close_usd", "prev_close_usd").alias("is_up_day"),
        pct_change("volume_usd", "prev_volume_usd").alias("volume_change_pct"),
    )


def growth_factor(return_pct: str = "daily_return_pct") -> F.Column:
    """``1 + r / 100`` with a missing return counted as no change."""
    return F.lit(1.0) + F.coalesce(F.col(return_pct), F.lit(0.0)) / F.lit(100.0)


def compounded_pct(factor_product: F.Column, scale: int = 4) -> F.Column:
    """Percent return of a product of growth factors."""
    return round_half_up((factor_product - F.lit(1.0)) * F.lit(100.0), scale)


def cumulative_return(returns: DataFrame, out: str = "cumulative_return_pct") -> DataFrame:
    """Running compounded return of the already rounded daily returns.

    A running product over the coin's rows up to this one; a zero factor
    (a return of -100) keeps the value at -100 from that row on.
    """
    return returns.withColumn(out, compounded_pct(F.product(growth_factor()).over(running())))


def with_returns_only(returns: DataFrame) -> DataFrame:
    """Rows with a return: each coin's first row leaves every frame and ranking."""
    return returns.where(F.col("daily_return_pct").isNotNull())


def rolling_return_stats(returns: DataFrame) -> DataFrame:
    """7- and 30-row sample deviation and 7-row mean of the daily return (partial frames count)."""
    r = F.col("daily_return_pct")
    return returns.select(
        "*",
        round_half_up(F.stddev_samp(r).over(trailing_rows(7)), 4).alias("rolling_7d_volatility"),
        round_half_up(F.stddev_samp(r).over(trailing_rows(30)), 4).alias("rolling_30d_volatility"),
        round_half_up(exact_mean(r, trailing_rows(7)), 4).alias("rolling_7d_avg_return"),
    )
