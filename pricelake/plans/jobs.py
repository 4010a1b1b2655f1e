"""One job per published result: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw tables as Parquet
(``historical_prices``, ``coin_metadata``, ``api_payloads``,
``tracked_coins``). Parameters that a user would change (reference time,
ticker, reference coin) are keyword arguments with the production defaults.
Jobs that maintain a stored table write it below the session's shared
checkpoint folder and return what they stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import analytics, approx, comovement, coverage, models, portfolios, quality, reports, versions
from pricelake.plans import incremental, ingest, refresh
from pricelake.plans.build import Build
from pricelake.sources import csv_io, fields, payloads
from pricelake.sources.sinks import VersionedTable, publish_table, publish_view
from pricelake.sources.tables import RawTables
from pricelake.sources.workspace import fresh_dir
from pricelake.streaming import extract as stream_extract
from pricelake.streaming import jobs as streaming

# Reference moment of the freshness grades.
AS_OF = "2026-07-05 12:00:00"
# Moment of the point-in-time price view.
KNOWN_AT = "2025-12-31 23:59:59"
# Last day of the trailing 90-day summary.
AS_OF_DATE = "2026-06-30"


def _build(spark: SparkSession, data_dir: str) -> Build:
    return Build.from_dir(spark, data_dir)


# ---------------------------------------------------------------- current versions


def upsert_price_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all landed candle loads into the stored current price history."""
    table = VersionedTable(spark, table_dir or fresh_dir(spark, "price_history"))
    merge_current(table, RawTables(spark, data_dir).historical_prices, versions.current_candles)
    return table.read()


def latest_coin_metadata(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert metadata loads into the stored current-metadata table."""
    table = VersionedTable(spark, table_dir or fresh_dir(spark, "current_metadata"))
    merge_current(table, RawTables(spark, data_dir).coin_metadata, versions.latest_coin_metadata)
    return table.read()


def merge_current(table: VersionedTable, loads: DataFrame, pick) -> int:
    """Merge new loads into a stored current-version table.

    ``pick`` keeps the latest version per key and is idempotent, so the
    stored rows can simply be offered again alongside the new loads: merging
    the same loads twice leaves the contents unchanged.
    """
    current = table.read()
    offered = loads if current is None else current.unionByName(loads.select(*current.columns))
    return table.commit(pick(offered))


def prices_as_known_at(spark: SparkSession, data_dir: str, known_at: str = KNOWN_AT) -> DataFrame:
    return versions.prices_as_known_at(RawTables(spark, data_dir).historical_prices, known_at)


def coin_metadata_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge metadata loads into the stored versioned history and return it."""
    table = VersionedTable(spark, table_dir or fresh_dir(spark, "metadata_history"))
    merge_metadata_history(table, RawTables(spark, data_dir).coin_metadata)
    return table.read()


def merge_metadata_history(table: VersionedTable, loads: DataFrame) -> int:
    """Merge new metadata loads into a stored history, closing superseded versions.

    Each stored version stands for the load that opened it; consecutive equal
    loads collapse into one version, so recomputing the history over the
    stored version starts plus the new loads gives the history of all loads.
    Merging the same loads again changes nothing.
    """
    current = table.read()
    if current is not None:
        starts = current.select(
            "coin_id", *versions.METADATA_ATTRIBUTES, F.col("valid_from").alias("extracted_at")
        )
        loads = starts.unionByName(loads.select(*versions.METADATA_COLUMNS))
    return table.commit(versions.coin_metadata_history(loads))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.rank_movers(RawTables(spark, data_dir).coin_metadata)


# ---------------------------------------------------------------- model chain


def stg_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised current coin attributes, also published as the view ``stg_coins``."""
    return publish_view(_build(spark, data_dir).stg_coins, "stg_coins")


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated current candles, also published as the view ``stg_prices``."""
    return publish_view(_build(spark, data_dir).stg_prices, "stg_prices")


def _stored(rows: DataFrame, name: str, table_dir: str | None) -> DataFrame:
    """Store a job's result as a table, replacing what it held, and read it back."""
    path = os.path.join(table_dir or fresh_dir(rows.sparkSession, "tables"), name)
    publish_table(rows, path)
    return rows.sparkSession.read.parquet(path)


def rejected_candles(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Candles that validation drops, stored as a quarantine table."""
    return _stored(_build(spark, data_dir).rejected_candles, "rejected_candles", table_dir)


def int_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-coin return series, also published as the view ``int_daily_returns``."""
    return publish_view(_build(spark, data_dir).int_daily_returns, "int_daily_returns")


def mart_coin_summary(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    return _stored(_build(spark, data_dir).mart_coin_summary, "mart_coin_summary", table_dir)


def mart_daily_returns(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    return _stored(_build(spark, data_dir).mart_daily_returns, "mart_daily_returns", table_dir)


def mart_price_volatility(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    return _stored(_build(spark, data_dir).mart_price_volatility, "mart_price_volatility", table_dir)


def full_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return refresh.full_refresh(spark, data_dir, output_dir or fresh_dir(spark, "full_refresh"))


# ---------------------------------------------------------------- reports


def _mart(spark: SparkSession, data_dir: str, name: str, marts_dir: str | None) -> DataFrame:
    """A mart as stored by ``full_refresh`` under ``marts_dir``, else computed from the raw tables."""
    if marts_dir:
        return spark.read.parquet(os.path.join(marts_dir, name))
    return getattr(_build(spark, data_dir), name)


def top_performers(spark: SparkSession, data_dir: str, k: int = 5, marts_dir: str | None = None) -> DataFrame:
    return reports.top_performers(_mart(spark, data_dir, "mart_coin_summary", marts_dir), k)


def risk_vs_return(spark: SparkSession, data_dir: str, marts_dir: str | None = None) -> DataFrame:
    return reports.risk_vs_return(_mart(spark, data_dir, "mart_coin_summary", marts_dir))


def volatility_history(
    spark: SparkSession, data_dir: str, symbol: str = "QVX", marts_dir: str | None = None
) -> DataFrame:
    volatility = _mart(spark, data_dir, "mart_price_volatility", marts_dir)
    return reports.volatility_history(volatility, _build(spark, data_dir).stg_coins, symbol)


# ---------------------------------------------------------------- quality


def quality_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Evaluate the declared checks on freshly built and stored tables.

    The marts are materialised first (as the refresh does), so each check
    reads a stored table instead of recomputing the model chain per check.
    """
    return refresh.full_refresh(spark, data_dir, output_dir or fresh_dir(spark, "quality_report"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.check_not_null(
        {
            "historical_prices": raw.historical_prices,
            "coin_metadata": raw.coin_metadata,
            "api_payloads": raw.api_payloads,
            "tracked_coins": raw.tracked_coins,
        }
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(RawTables(spark, data_dir).coin_metadata, "coin_id")


def source_freshness(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.source_freshness(
        {"coin_metadata": raw.coin_metadata, "historical_prices": raw.historical_prices}, as_of
    )


def stale_coins(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return quality.stale_coins(RawTables(spark, data_dir).historical_prices, as_of)


def duplicate_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_load_rows(RawTables(spark, data_dir).historical_prices)


def late_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_revision_report(RawTables(spark, data_dir).historical_prices)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return quality.referential_integrity_report(b.stg_prices, b.stg_coins)


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.symbol_collisions(_build(spark, data_dir).stg_coins)


def candle_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.candle_anomaly_report(_build(spark, data_dir).stg_prices)


def date_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_gap_report(_build(spark, data_dir).stg_prices)


# ---------------------------------------------------------------- payloads


def _payload_tables(spark: SparkSession, data_dir: str):
    raw = RawTables(spark, data_dir)
    return raw.api_payloads, raw.tracked_coins


def payload_quarantine(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Malformed responses with their reason, stored as a quarantine table."""
    found = payloads.payload_quarantine(RawTables(spark, data_dir).api_payloads)
    return _stored(found, "payload_quarantine", table_dir)


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    p, t = _payload_tables(spark, data_dir)
    return payloads.select_universe(p, t).select(*payloads.PAYLOAD_COLUMNS)


def explode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = payloads.distinct_payloads(RawTables(spark, data_dir).api_payloads, "ohlc")
    return payloads.explode_candles(payloads.well_formed(p, "ohlc"))


def explode_market_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    p = payloads.distinct_payloads(RawTables(spark, data_dir).api_payloads, "market_chart")
    return payloads.explode_market_chart(payloads.well_formed(p, "market_chart"))


def daily_chart_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.daily_chart_values(explode_market_chart(spark, data_dir))


def extract_coin_metadata(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine malformed metadata responses and append the others to the raw metadata table."""
    return ingest.extract_coin_metadata(spark, data_dir, output_dir or fresh_dir(spark, "extract_metadata"))


def extract_historical_prices(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine malformed price responses, append candles to the raw price table, count per run."""
    return ingest.extract_historical_prices(spark, data_dir, output_dir or fresh_dir(spark, "extract_prices"))


def extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.extraction_counts(*_payload_tables(spark, data_dir))


def chart_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.chart_alignment_report(*_payload_tables(spark, data_dir))


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of landed responses by type and time seen, to notice what the API adds, drops or retypes."""
    return fields.response_field_drift(RawTables(spark, data_dir).api_payloads)


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.run_completeness(RawTables(spark, data_dir).api_payloads)


# ---------------------------------------------------------------- analytics


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.max_drawdown(_build(spark, data_dir).stg_prices)


def rolling_sharpe_30(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_sharpe_30(_build(spark, data_dir).int_daily_returns)


def volatility_trend_flag(spark: SparkSession, data_dir: str, marts_dir: str | None = None) -> DataFrame:
    return analytics.volatility_trend_flag(_mart(spark, data_dir, "mart_price_volatility", marts_dir))


def daily_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_market_breadth(_build(spark, data_dir).int_daily_returns)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_top_movers(_build(spark, data_dir).int_daily_returns)


def daily_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_volume_leaders(_build(spark, data_dir).stg_prices)


def market_cap_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.market_cap_dominance(_build(spark, data_dir).stg_prices)


def up_down_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.up_down_streaks(_build(spark, data_dir).int_daily_returns)


def all_time_high_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.all_time_high_events(_build(spark, data_dir).stg_prices)


def volume_spike_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.volume_spike_events(_build(spark, data_dir).int_daily_returns)


def calendar_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.calendar_filled_closes(_build(spark, data_dir).stg_prices)


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ewma_volatility(_build(spark, data_dir).int_daily_returns)


def moving_average_crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.moving_average_crossover_backtest(_build(spark, data_dir).int_daily_returns)


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_returns(_build(spark, data_dir).int_daily_returns)


def weekly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_candles(_build(spark, data_dir).stg_prices)


def latest_market_snapshot(spark: SparkSession, data_dir: str, marts_dir: str | None = None) -> DataFrame:
    return analytics.latest_market_snapshot(_mart(spark, data_dir, "mart_daily_returns", marts_dir))


def trailing_90d_summary(spark: SparkSession, data_dir: str, as_of_date: str = AS_OF_DATE) -> DataFrame:
    b = _build(spark, data_dir)
    return analytics.trailing_summary(b.stg_prices, b.stg_coins, as_of_date, 90)


def return_correlation_pairs(spark: SparkSession, data_dir: str, max_rank: int = 50) -> DataFrame:
    b = _build(spark, data_dir)
    return comovement.return_correlation_pairs(b.int_daily_returns, b.stg_coins, max_rank)


def beta_to_reference_coin(spark: SparkSession, data_dir: str, reference: str = "quorvex") -> DataFrame:
    return comovement.beta_to_reference(_build(spark, data_dir).int_daily_returns, reference)


def return_dispersion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.return_dispersion_daily(_build(spark, data_dir).int_daily_returns)


def drawdown_recovery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.drawdown_recovery_days(_build(spark, data_dir).stg_prices)


def liquidity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.liquidity_gaps(_build(spark, data_dir).stg_prices)


def rolling_beta_90(spark: SparkSession, data_dir: str, reference: str = "quorvex") -> DataFrame:
    return comovement.rolling_beta(_build(spark, data_dir).int_daily_returns, reference, 90)


def market_cap_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily level of the whole market, as a benchmark."""
    return portfolios.market_cap_index(_build(spark, data_dir).stg_prices)


def momentum_rotation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last month's best tenth of all coins, held for a month, against holding every coin."""
    return portfolios.momentum_rotation_backtest(monthly_returns(spark, data_dir))


def backfill_worklist(spark: SparkSession, data_dir: str, as_of_date: str = AS_OF[:10]) -> DataFrame:
    """Date ranges that the next extraction should fetch for tracked coins."""
    tracked = RawTables(spark, data_dir).tracked_coins
    return coverage.backfill_worklist(tracked, _build(spark, data_dir).current_candles, as_of_date)


def stablecoin_peg_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar-pegged coins by date: distance from 1 USD and length of the run outside the band."""
    return coverage.peg_deviation(_build(spark, data_dir).stg_prices, RawTables(spark, data_dir).coin_pegs)


def payload_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_latency_report(RawTables(spark, data_dir).api_payloads)


def approx_distinct_coins_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_coins_daily(RawTables(spark, data_dir).historical_prices)


def approx_return_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_return_quantiles_daily(_build(spark, data_dir).int_daily_returns)


def approx_median_volume_per_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_volume_per_coin(_build(spark, data_dir).stg_prices)


def volatility_forecast_garch(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.garch_forecast(_build(spark, data_dir).int_daily_returns)


def coin_risk_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    b = _build(spark, data_dir)
    return models.risk_clusters(b.mart_coin_summary, analytics.max_drawdown(b.stg_prices), k)


def raw_csv_round_trip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return csv_io.raw_csv_round_trip(
        raw.coin_metadata, raw.historical_prices, output_dir or fresh_dir(spark, "raw_csv")
    )




# ---------------------------------------------------------------- streaming


def stream_upsert_price_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    return streaming.stream_upsert_price_history(spark, data_dir, table_dir or fresh_dir(spark, "stream_prices"))


def stream_latest_metadata(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    return streaming.stream_latest_metadata(spark, data_dir, table_dir or fresh_dir(spark, "stream_metadata"))


def stream_coin_freshness(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, as_of: str = AS_OF
) -> DataFrame:
    return streaming.stream_coin_freshness(spark, data_dir, table_dir or fresh_dir(spark, "stream_freshness"), as_of)


def stream_invalid_candle_counts(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    return streaming.stream_invalid_candle_counts(spark, data_dir, table_dir or fresh_dir(spark, "stream_invalid"))


def stream_intraday_bars(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    return streaming.stream_intraday_bars(spark, data_dir, table_dir or fresh_dir(spark, "stream_bars"))


def stream_daily_returns(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    return streaming.stream_daily_returns(spark, data_dir, table_dir or fresh_dir(spark, "stream_returns"))


def stream_extract_prices(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    return stream_extract.stream_extract_prices(spark, data_dir, table_dir or fresh_dir(spark, "stream_extract"))


def incremental_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply candle loads batch by batch (by load date) to the stored daily-returns mart."""
    raw = RawTables(spark, data_dir)
    return incremental.incremental_refresh(
        spark, raw.historical_prices, raw.coin_metadata, table_dir or fresh_dir(spark, "incremental_refresh")
    )


def ingest_payloads(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine malformed responses, append extracted rows to the raw tables, count per run."""
    return ingest.ingest_payloads(spark, data_dir, output_dir or fresh_dir(spark, "ingest"))
