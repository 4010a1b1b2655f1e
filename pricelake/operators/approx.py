"""Approximate aggregates: mergeable sketches, so hot groups cost no more than others.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are partial aggregates: every task builds a
small sketch and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.series import with_returns_only

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_coins_daily(prices: DataFrame) -> DataFrame:
    """Exact rows and estimated distinct (lower-cased) coins per candle date."""
    return prices.groupBy("date").agg(
        F.count("*").alias("row_count"),
        F.approx_count_distinct(F.lower("coin_id"), DISTINCT_RSD).alias("coins_estimate"),
    )


def approx_return_quantiles_daily(returns: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of the day's returns."""
    kept = with_returns_only(returns)
    agg = kept.groupBy("date").agg(
        F.count("*").alias("return_count"),
        F.percentile_approx("daily_return_pct", [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "date",
        "return_count",
        F.col("q")[0].alias("p05"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"),
    )


def approx_median_volume_per_coin(stg_prices: DataFrame) -> DataFrame:
    """Approximate median traded volume of each coin."""
    vols = stg_prices.where(F.col("volume_usd").isNotNull())
    return vols.groupBy("coin_id").agg(
        F.count("*").alias("volume_count"),
        F.percentile_approx("volume_usd", 0.5, QUANTILE_ACCURACY).alias("median_volume_usd"),
    )
