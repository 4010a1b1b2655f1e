"""Analyst reports over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_performers(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best whole-period total returns, NULL last, ties by coin id.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps only its
    own best ``k`` rows, so no full sort happens. Positions are numbered on
    the ``k`` survivors.
    """
    order = [F.desc_nulls_last("period_total_return_pct"), F.asc("coin_id")]
    best = summary.select("coin_id", "name", "symbol", "period_total_return_pct").orderBy(*order).limit(k)
    position = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int")
    return best.select(
        position.alias("position"), "coin_id", "name", "symbol", "period_total_return_pct"
    )


def risk_vs_return(summary: DataFrame) -> DataFrame:
    """Mean, deviation and total return per coin, most volatile first (NULL last)."""
    return summary.select(
        "coin_id", "name", "avg_daily_return_pct", "stddev_daily_return_pct", "period_total_return_pct"
    ).orderBy(F.desc_nulls_last("stddev_daily_return_pct"), F.asc("coin_id"))


def coins_with_symbol(coins: DataFrame, symbol: str) -> DataFrame:
    """Coins whose standardised ticker equals ``symbol`` exactly."""
    return coins.where(F.col("symbol") == F.lit(symbol)).select("coin_id")


def volatility_history(volatility: DataFrame, coins: DataFrame, symbol: str) -> DataFrame:
    """Rolling volatility of the coin(s) with one ticker, newest first.

    The volatility mart has no ticker, so the ticker is resolved through the
    coin attributes with a semi join.
    """
    picked = volatility.join(coins_with_symbol(coins, symbol), "coin_id", "left_semi")
    return picked.select(
        "coin_id", "date", "rolling_30d_volatility", "rolling_7d_volatility"
    ).orderBy(F.desc("date"), F.asc("coin_id"))
