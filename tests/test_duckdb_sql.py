"""Each job against an independent DuckDB statement of what it returns."""

import pytest

from pricelake.operators import coverage, portfolios, sql
from pricelake.plans import jobs
from pricelake.streaming.jobs import INTRADAY_BARS
from tests.compare import assert_same, duckdb_result

CASES = {
    "upsert_price_history": (jobs.upsert_price_history, "SELECT * FROM (" + sql.CURRENT_CANDLES + ")", ["coin_id", "date"]),
    "latest_coin_metadata": (jobs.latest_coin_metadata, "SELECT * FROM (" + sql.CURRENT_METADATA + ")", ["coin_id"]),
    "stg_coins": (jobs.stg_coins, sql.with_layers("SELECT * FROM stg_coins"), ["coin_id"]),
    "stg_prices": (jobs.stg_prices, sql.with_layers("SELECT * FROM stg_prices"), ["coin_id", "date"]),
    "rejected_candles": (jobs.rejected_candles, sql.with_layers(sql.REJECTED_CANDLES), ["coin_id", "date"]),
    "int_daily_returns": (jobs.int_daily_returns, sql.with_layers("SELECT * FROM int_daily_returns"), ["coin_id", "date"]),
    "mart_coin_summary": (jobs.mart_coin_summary, sql.with_layers("SELECT * FROM mart_coin_summary"), ["coin_id"]),
    "mart_daily_returns": (jobs.mart_daily_returns, sql.with_layers("SELECT * FROM mart_daily_returns"), ["coin_id", "date"]),
    "mart_price_volatility": (
        jobs.mart_price_volatility, sql.with_layers("SELECT * FROM mart_price_volatility"), ["coin_id", "date"]),
    "top_performers": (jobs.top_performers, sql.TOP_PERFORMERS, ["position"]),
    "risk_vs_return": (jobs.risk_vs_return, sql.RISK_VS_RETURN, ["coin_id"]),
    "volatility_history": (jobs.volatility_history, sql.VOLATILITY_HISTORY, ["coin_id", "date"]),
    "check_unique": (jobs.check_unique, sql.CHECK_UNIQUE, ["coin_id"]),
    "source_freshness": (jobs.source_freshness, sql.SOURCE_FRESHNESS, ["table_name"]),
    "stale_coins": (jobs.stale_coins, sql.STALE_COINS, ["coin_id"]),
    "duplicate_load_rows": (jobs.duplicate_load_rows, sql.DUPLICATE_LOAD_ROWS, ["coin_id", "date", "extracted_at"]),
    "referential_integrity_report": (
        jobs.referential_integrity_report, sql.REFERENTIAL_INTEGRITY_REPORT, ["coin_id", "issue"]),
    "date_gap_report": (jobs.date_gap_report, sql.DATE_GAP_REPORT, ["coin_id"]),
    "daily_market_breadth": (jobs.daily_market_breadth, sql.DAILY_MARKET_BREADTH, ["date"]),
    "monthly_returns": (jobs.monthly_returns, sql.MONTHLY_RETURNS, ["coin_id", "month"]),
    "weekly_candles": (jobs.weekly_candles, sql.WEEKLY_CANDLES, ["coin_id", "week_start"]),
    "all_time_high_events": (jobs.all_time_high_events, sql.ALL_TIME_HIGH_EVENTS, ["coin_id", "date"]),
    "rolling_sharpe_30": (jobs.rolling_sharpe_30, sql.ROLLING_SHARPE_30, ["coin_id", "date"]),
    "market_cap_dominance": (jobs.market_cap_dominance, sql.MARKET_CAP_DOMINANCE, ["date"]),
    "calendar_filled_closes": (jobs.calendar_filled_closes, sql.CALENDAR_FILLED_CLOSES, ["coin_id", "date"]),
    "prices_as_known_at": (jobs.prices_as_known_at, sql.PRICES_AS_KNOWN_AT, ["coin_id", "date"]),
    "check_not_null": (jobs.check_not_null, sql.CHECK_NOT_NULL, ["table_name", "column_name"]),
    "quality_report": (jobs.quality_report, sql.QUALITY_REPORT, ["table_name", "column_name", "check_name"]),
    "symbol_collisions": (jobs.symbol_collisions, sql.SYMBOL_COLLISIONS, ["symbol"]),
    "candle_anomaly_report": (jobs.candle_anomaly_report, sql.CANDLE_ANOMALY_REPORT, ["coin_id", "date", "anomaly"]),
    "late_revision_report": (jobs.late_revision_report, sql.LATE_REVISION_REPORT, ["coin_id"]),
    "rank_movers": (jobs.rank_movers, sql.RANK_MOVERS, ["coin_id"]),
    "daily_top_movers": (jobs.daily_top_movers, sql.DAILY_TOP_MOVERS, ["date", "side", "position"]),
    "daily_volume_leaders": (jobs.daily_volume_leaders, sql.DAILY_VOLUME_LEADERS, ["date", "position"]),
    "volume_spike_events": (jobs.volume_spike_events, sql.VOLUME_SPIKE_EVENTS, ["coin_id", "date"]),
    "latest_market_snapshot": (jobs.latest_market_snapshot, sql.LATEST_MARKET_SNAPSHOT, ["coin_id"]),
    "max_drawdown": (jobs.max_drawdown, sql.MAX_DRAWDOWN, ["coin_id"]),
    "beta_to_reference_coin": (jobs.beta_to_reference_coin, sql.BETA_TO_REFERENCE_COIN, ["coin_id"]),
    "return_correlation_pairs": (jobs.return_correlation_pairs, sql.RETURN_CORRELATION_PAIRS, ["coin_a", "coin_b"]),
    "up_down_streaks": (jobs.up_down_streaks, sql.UP_DOWN_STREAKS, ["coin_id"]),
    "moving_average_crossover_backtest": (
        jobs.moving_average_crossover_backtest, sql.MOVING_AVERAGE_CROSSOVER_BACKTEST, ["coin_id"]),
    "coin_metadata_history": (jobs.coin_metadata_history, sql.COIN_METADATA_HISTORY, ["coin_id", "valid_from"]),
    "volatility_trend_flag": (jobs.volatility_trend_flag, sql.VOLATILITY_TREND_FLAG, ["coin_id", "date"]),
    "trailing_90d_summary": (jobs.trailing_90d_summary, sql.TRAILING_90D_SUMMARY, ["coin_id"]),
    "rolling_beta_90": (jobs.rolling_beta_90, sql.ROLLING_BETA_90, ["coin_id", "date"]),
    "return_dispersion_daily": (jobs.return_dispersion_daily, sql.RETURN_DISPERSION_DAILY, ["date"]),
    "drawdown_recovery_days": (jobs.drawdown_recovery_days, sql.DRAWDOWN_RECOVERY_DAYS, ["coin_id"]),
    "market_cap_index": (jobs.market_cap_index, portfolios.MARKET_CAP_INDEX, ["date"]),
    "momentum_rotation_backtest": (
        jobs.momentum_rotation_backtest, portfolios.MOMENTUM_ROTATION_BACKTEST, ["month"]),
    "backfill_worklist": (jobs.backfill_worklist, coverage.BACKFILL_WORKLIST, ["coin_id", "from_date"]),
    "stablecoin_peg_deviation": (
        jobs.stablecoin_peg_deviation, coverage.STABLECOIN_PEG_DEVIATION, ["coin_id", "date"]),
    "stream_intraday_bars": (jobs.stream_intraday_bars, INTRADAY_BARS, ["coin_id", "bar_start"]),
    "liquidity_gaps": (jobs.liquidity_gaps, sql.LIQUIDITY_GAPS, ["coin_id"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, name, folder):
    from tests.conftest import data_root
    import os

    data_dir = os.path.join(data_root(), folder)
    job, statement, key = CASES[name]
    assert_same(job(spark, data_dir), duckdb_result(data_dir, statement), key)
