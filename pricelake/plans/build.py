"""The model chain from raw loads to marts, as lazily composed DataFrames.

``Build`` mirrors the layers of the pipeline: current versions of the raw
loads, staging, the shared intermediate returns and the three marts. Nothing
runs until an action; every layer is a plain DataFrame that Catalyst can
prune and push filters through.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import marts, series, staging, versions
from pricelake.sources.tables import RawTables


class Build:
    def __init__(self, prices: DataFrame, metadata: DataFrame):
        self.prices = prices
        self.metadata = metadata

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Build":
        raw = RawTables(spark, data_dir)
        return cls(raw.historical_prices, raw.coin_metadata)

    @cached_property
    def current_candles(self) -> DataFrame:
        return versions.current_candles(self.prices)

    @cached_property
    def current_metadata(self) -> DataFrame:
        return versions.latest_coin_metadata(self.metadata)

    @cached_property
    def stg_coins(self) -> DataFrame:
        return staging.stg_coins(self.current_metadata)

    @cached_property
    def stg_prices(self) -> DataFrame:
        return staging.stg_prices(self.current_candles)

    @cached_property
    def rejected_candles(self) -> DataFrame:
        return staging.rejected_candles(self.current_candles)

    @cached_property
    def int_daily_returns(self) -> DataFrame:
        return series.int_daily_returns(self.stg_prices)

    @cached_property
    def mart_coin_summary(self) -> DataFrame:
        return marts.mart_coin_summary(self.int_daily_returns, self.stg_coins)

    @cached_property
    def mart_daily_returns(self) -> DataFrame:
        return marts.mart_daily_returns(self.int_daily_returns, self.stg_coins)

    @cached_property
    def mart_price_volatility(self) -> DataFrame:
        return marts.mart_price_volatility(self.int_daily_returns)
