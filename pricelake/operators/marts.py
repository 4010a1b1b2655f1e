"""The three marts: whole-period summary, enriched daily series, rolling risk.

Coin attributes are joined last, after aggregating and compounding, so a
repeated metadata row could never inflate a result. Spark picks the join
strategy from the measured size of the attribute side (a broadcast only when
it is small enough, a shuffle join otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.columns import exact_mean, pct_change, round_half_up
from pricelake.operators.series import (
    cumulative_return,
    rolling_return_stats,
    with_returns_only,
)

SUMMARY_COLUMNS = [
    "coin_id",
    "name",
    "symbol",
    "market_cap_rank",
    "genesis_date",
    "first_date",
    "last_date",
    "trading_days",
    "period_low_usd",
    "period_high_usd",
    "avg_close_usd",
    "avg_daily_return_pct",
    "stddev_daily_return_pct",
    "best_day_return_pct",
    "worst_day_return_pct",
    "up_days",
    "down_days",
    "avg_daily_volume_usd",
    "max_daily_volume_usd",
    "period_total_return_pct",
]

DAILY_RETURNS_COLUMNS = [
    "date",
    "coin_id",
    "name",
    "symbol",
    "market_cap_rank",
    "open_usd",
    "high_usd",
    "low_usd",
    "close_usd",
    "volume_usd",
    "market_cap_usd",
    "intraday_range_pct",
    "daily_return_pct",
    "is_up_day",
    "volume_change_pct",
    "cumulative_return_pct",
]

VOLATILITY_COLUMNS = [
    "coin_id",
    "date",
    "close_usd",
    "daily_return_pct",
    "intraday_range_pct",
    "rolling_7d_volatility",
    "rolling_30d_volatility",
    "rolling_7d_avg_return",
    "daily_volatility_rank",
]


def coin_period_stats(returns: DataFrame) -> DataFrame:
    """Whole-period statistics per coin in one aggregation.

    First and last close come from ``min_by`` / ``max_by`` inside the same
    aggregate, instead of a window plus a second join.
    """
    r = F.col("daily_return_pct")
    agg = returns.groupBy("coin_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("trading_days"),
        round_half_up(F.min("low_usd"), 4).alias("period_low_usd"),
        round_half_up(F.max("high_usd"), 4).alias("period_high_usd"),
        round_half_up(F.avg("close_usd"), 4).alias("avg_close_usd"),
        round_half_up(exact_mean(r), 4).alias("avg_daily_return_pct"),
        round_half_up(F.stddev_samp(r), 4).alias("stddev_daily_return_pct"),
        round_half_up(F.max(r), 4).alias("best_day_return_pct"),
        round_half_up(F.min(r), 4).alias("worst_day_return_pct"),
        F.count_if(F.col("is_up_day")).alias("up_days"),
        F.count_if(~F.col("is_up_day")).alias("down_days"),
        round_half_up(F.avg("volume_usd"), 0).alias("avg_daily_volume_usd"),
        round_half_up(F.max("volume_usd"), 0).alias("max_daily_volume_usd"),
        F.min_by("close_usd", "date").alias("first_close"),
        F.max_by("close_usd", "date").alias("last_close"),
    )
    return agg.withColumn(
        "period_total_return_pct", pct_change("last_close", "first_close", 2)
    ).drop("first_close", "last_close")


def coin_attributes(coins: DataFrame, *extra: str) -> DataFrame:
    return coins.select("coin_id", "name", "symbol", "market_cap_rank", *extra)


def mart_coin_summary(returns: DataFrame, coins: DataFrame) -> DataFrame:
    """Whole-period performance per coin with its attributes (NULL without metadata)."""
    stats = coin_period_stats(returns)
    joined = stats.join(coin_attributes(coins, "genesis_date"), "coin_id", "left")
    return joined.select(*SUMMARY_COLUMNS)


def mart_daily_returns(returns: DataFrame, coins: DataFrame) -> DataFrame:
    """Enriched daily series with the compounded return since the coin's first row."""
    compounded = cumulative_return(returns)
    joined = compounded.join(coin_attributes(coins), "coin_id", "left")
    return joined.select(*DAILY_RETURNS_COLUMNS)


def with_volatility_rank(rows: DataFrame) -> DataFrame:
    """Add each row's rank on its date by intraday range, widest first, NULL last, ties share.

    A rank is one more than the number of rows with a wider range. Rows are first counted per
    date and range, so a date's task gets its distinct ranges and not its coins.
    """
    wider = (
        Window.partitionBy("rank_date")
        .orderBy(F.desc_nulls_last("rank_range"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        rows.groupBy(F.col("date").alias("rank_date"), F.col("intraday_range_pct").alias("rank_range"))
        .agg(F.count("*").alias("rows"))
        .select(
            "rank_date",
            "rank_range",
            (F.coalesce(F.sum("rows").over(wider), F.lit(0)) + 1).cast("int").alias("daily_volatility_rank"),
        )
    )
    same = (F.col("date") == F.col("rank_date")) & F.col("intraday_range_pct").eqNullSafe(F.col("rank_range"))
    return rows.join(ranks, same).drop("rank_date", "rank_range")


def mart_price_volatility(returns: DataFrame) -> DataFrame:
    """Rolling 7/30-row volatility and 7-row mean return, plus each date's range rank.

    Rows without a return are removed before any frame, so a coin's first row
    is in neither the frames nor the ranking. The per-coin windows share one
    exchange.
    """
    rolled = rolling_return_stats(with_returns_only(returns)).select(*VOLATILITY_COLUMNS[:8])
    return with_volatility_rank(rolled)
