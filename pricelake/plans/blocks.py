"""Each building block of the model chain as a job over the raw tables.

Every function takes ``(spark, data_dir)`` and applies one operator -- a scan,
filter, join, aggregate, window, ordering or column function -- to the raw
tables or to what the chain derives from them, so a block can be inspected,
timed and tested on its own. The composite jobs in ``plans.jobs`` chain the
same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions import columns as fn
from pricelake.operators import marts, series, staging
from pricelake.plans.build import Build
from pricelake.sources import csv_io
from pricelake.sources import payloads as pl
from pricelake.sources.schemas import HISTORICAL_PRICES, METADATA_BODY
from pricelake.sources import sinks
from pricelake.sources.tables import RawTables, read_table
from pricelake.sources.workspace import fresh_dir


def _build(spark: SparkSession, data_dir: str) -> Build:
    return Build.from_dir(spark, data_dir)


def _metadata_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.well_formed(pl.distinct_payloads(RawTables(spark, data_dir).api_payloads, "metadata"), "metadata")


# ---------------------------------------------------------------- scans, sources and sinks


def flatten_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed metadata response as one flat raw metadata row."""
    return pl.flatten_metadata(_metadata_payloads(spark, data_dir))


def write_raw_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the raw price table as CSV (replacing earlier files); returns the written lines."""
    path = output_dir or fresh_dir(spark, "raw_csv", "historical_prices")
    csv_io.write_raw_csv(RawTables(spark, data_dir).historical_prices, path)
    return spark.read.text(path)


def load_raw_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the raw price table as CSV and load it back with its declared types."""
    path = output_dir or fresh_dir(spark, "raw_csv", "historical_prices")
    csv_io.write_raw_csv(RawTables(spark, data_dir).historical_prices, path)
    return csv_io.load_raw_csv(spark, path, HISTORICAL_PRICES, multiline=False)


def scan_table(spark: SparkSession, data_dir: str, name: str = "historical_prices") -> DataFrame:
    """A raw table read with its declared schema."""
    return read_table(spark, data_dir, name)


def publish_view(spark: SparkSession, data_dir: str, name: str = "stg_prices") -> DataFrame:
    """Publish a staged result as a named view and read it back by name."""
    sinks.publish_view(getattr(_build(spark, data_dir), name), name)
    return spark.table(name)


def publish_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the coin summary mart, replacing earlier contents, and read it back."""
    path = output_dir or fresh_dir(spark, "tables", "mart_coin_summary")
    sinks.publish_table(_build(spark, data_dir).mart_coin_summary, path)
    return spark.read.parquet(path)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles saved and dropped (NULL close, invalid prices) over all usable OHLC responses."""
    raw = RawTables(spark, data_dir)
    per_run = pl.extraction_counts(raw.api_payloads, raw.tracked_coins)
    return per_run.agg(
        F.sum("saved").alias("saved"),
        F.sum("dropped_null_close").alias("dropped_null_close"),
        F.sum("dropped_invalid").alias("dropped_invalid"),
    )


# ---------------------------------------------------------------- projections and filters


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged candles narrowed to the eight candle columns."""
    return _build(spark, data_dir).stg_prices.select(
        "coin_id", "date", *fn.PRICE_COLUMNS
    )


def drop_null_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw candles without a close (NaN counts as missing) removed."""
    raw = RawTables(spark, data_dir).historical_prices
    return raw.withColumn("close_usd", fn.nan_to_null("close_usd")).na.drop(subset=["close_usd"])


def filter_valid_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current candles with ``close > 0 AND high >= low``."""
    return _build(spark, data_dir).current_candles.where(staging.valid_candle())


def filter_has_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that have a return (each coin's first row removed)."""
    return series.with_returns_only(_build(spark, data_dir).int_daily_returns)


def filter_symbol(spark: SparkSession, data_dir: str, symbol: str = "QVX") -> DataFrame:
    """Standardised coins with one ticker."""
    return _build(spark, data_dir).stg_coins.where(F.col("symbol") == F.lit(symbol))


def up_day_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction of each row's close against the previous close (NULL when flat or first)."""
    return _build(spark, data_dir).int_daily_returns.select("coin_id", "date", "close_usd", "prev_close_usd", "is_up_day")


# ---------------------------------------------------------------- joins


def align_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candle of the usable OHLC responses with the chart values of its UTC date."""
    raw = RawTables(spark, data_dir)
    aligned = pl.aligned_candles(raw.api_payloads, raw.tracked_coins)
    return aligned.where(F.col("pos").isNotNull()).select(
        "payload_id", "run_id", "coin_id", "pos", "date", "open_usd", "high_usd", "low_usd", "close_usd",
        "volume_usd", "market_cap_usd",
    )


def enrich_with_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with name, ticker and rank (NULL for coins without metadata)."""
    b = _build(spark, data_dir)
    return b.int_daily_returns.join(marts.coin_attributes(b.stg_coins), "coin_id", "left")


def attach_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin: first and last date with the closes on them, in one aggregation."""
    return _build(spark, data_dir).int_daily_returns.groupBy("coin_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close_usd", "date").alias("first_close"),
        F.max_by("close_usd", "date").alias("last_close"),
    )


# ---------------------------------------------------------------- aggregations


def last_value_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points reduced to one value per response, metric and date (last entry wins)."""
    raw = RawTables(spark, data_dir)
    charts = pl.well_formed(pl.distinct_payloads(raw.api_payloads, "market_chart"), "market_chart")
    return pl.daily_chart_values(pl.explode_market_chart(charts))


def _summary_columns(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return marts.coin_period_stats(_build(spark, data_dir).int_daily_returns).select("coin_id", *names)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary_columns(spark, data_dir, "first_date", "last_date", "trading_days")


def period_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary_columns(spark, data_dir, "period_low_usd", "period_high_usd", "avg_close_usd")


def period_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary_columns(
        spark, data_dir, "avg_daily_return_pct", "stddev_daily_return_pct", "best_day_return_pct",
        "worst_day_return_pct",
    )


def up_down_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary_columns(spark, data_dir, "up_days", "down_days")


def period_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary_columns(spark, data_dir, "avg_daily_volume_usd", "max_daily_volume_usd")


def distinct_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-row first and last close of each coin collapsed to one row per coin."""
    return first_last_close(spark, data_dir).select("coin_id", "first_close", "last_close").distinct()


# ---------------------------------------------------------------- windows


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).int_daily_returns


def lag_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return _returns(spark, data_dir).select("coin_id", "date", "close_usd", "prev_close_usd")


def lag_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _returns(spark, data_dir).select("coin_id", "date", "volume_usd", "prev_volume_usd")


def first_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with its coin's earliest and latest close (whole-partition frame)."""
    whole = series.series_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return _returns(spark, data_dir).select(
        "coin_id", "date", "close_usd",
        F.first("close_usd").over(whole).alias("first_close"),
        F.last("close_usd").over(whole).alias("last_close"),
    )


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = series.cumulative_return(_returns(spark, data_dir))
    return daily.select("coin_id", "date", "daily_return_pct", "cumulative_return_pct")


def _volatility(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return _build(spark, data_dir).mart_price_volatility.select("coin_id", "date", "daily_return_pct", *names)


def rolling_volatility_7(spark: SparkSession, data_dir: str) -> DataFrame:
    return _volatility(spark, data_dir, "rolling_7d_volatility")


def rolling_volatility_30(spark: SparkSession, data_dir: str) -> DataFrame:
    return _volatility(spark, data_dir, "rolling_30d_volatility")


def rolling_mean_return_7(spark: SparkSession, data_dir: str) -> DataFrame:
    return _volatility(spark, data_dir, "rolling_7d_avg_return")


def volatility_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = series.with_returns_only(_returns(spark, data_dir))
    return marts.with_volatility_rank(rows.select("coin_id", "date", "intraday_range_pct"))


# ---------------------------------------------------------------- orderings


def order_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coin summary by market-cap rank, unranked last, ties by coin id."""
    return _build(spark, data_dir).mart_coin_summary.orderBy(F.asc_nulls_last("market_cap_rank"), "coin_id")


def order_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart newest date first, then by rank (unranked last) and coin id."""
    return _build(spark, data_dir).mart_daily_returns.orderBy(
        F.desc("date"), F.asc_nulls_last("market_cap_rank"), "coin_id"
    )


def order_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volatility mart by coin, then date."""
    return _build(spark, data_dir).mart_price_volatility.orderBy("coin_id", "date")


# ---------------------------------------------------------------- column functions


def _metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).coin_metadata


def lower_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metadata(spark, data_dir).select("coin_id", F.lower("coin_id").alias("lower_id"))


def upper_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metadata(spark, data_dir).select("coin_id", "symbol", F.upper("symbol").alias("upper_symbol"))


def title_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metadata(spark, data_dir).select("coin_id", "name", fn.title_case("name").alias("title_name"))


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metadata(spark, data_dir).select(
        "coin_id", "description", fn.strip_html("description").alias("stripped")
    )


def _metadata_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metadata_payloads(spark, data_dir).select(
        "payload_id", "fetched_at", F.from_json("body", METADATA_BODY).alias("b")
    )


def truncate_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metadata_bodies(spark, data_dir).select(
        "payload_id", F.length("b.description.en").alias("en_length"),
        fn.truncate_description("b.description.en").alias("description"),
    )


def first_homepage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metadata_bodies(spark, data_dir).select(
        "payload_id", F.col("b.links.homepage").alias("homepages"), fn.first_homepage("b.links.homepage").alias("homepage")
    )


def optional_json_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional response fields: a missing key is NULL."""
    return _metadata_bodies(spark, data_dir).select(
        "payload_id",
        F.col("b.market_cap_rank").try_cast("int").alias("market_cap_rank"),
        F.col("b.genesis_date").alias("genesis_date"),
        F.col("b.hashing_algorithm").alias("hashing_algorithm"),
    )


def epoch_ms_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    candles = pl.explode_candles(pl.well_formed(pl.distinct_payloads(raw.api_payloads, "ohlc"), "ohlc"))
    return candles.select("payload_id", "pos", "ts_ms", "date")


def stamp_extracted_at(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = pl.distinct_payloads(RawTables(spark, data_dir).api_payloads)
    return payloads.select("payload_id", "fetched_at", fn.cut_to_seconds("fetched_at").alias("extracted_at"))


def round_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _build(spark, data_dir).stg_prices
    return staged.select(
        "coin_id", "date", "close_usd",
        *[fn.round_half_up("close_usd", n).alias(f"close_{n}dp") for n in (6, 4, 2, 0)],
    )


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _build(spark, data_dir).stg_prices
    return staged.select(
        "coin_id", "date", "open_usd",
        fn.safe_divide(F.col("high_usd") - F.col("low_usd"), F.col("open_usd")).alias("range_over_open"),
    )


def null_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return _returns(spark, data_dir).select(
        "coin_id", "date", "daily_return_pct", fn.null_as_zero("daily_return_pct").alias("return_or_zero")
    )


def log_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    growth = _returns(spark, data_dir).select(
        "coin_id", "date", "daily_return_pct", fn.log_growth(fn.null_as_zero("daily_return_pct")).alias("log_growth")
    )
    return growth.withColumn("return_again_pct", fn.growth_to_pct("log_growth"))


def intraday_range_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).stg_prices.select("coin_id", "date", "high_usd", "low_usd", "intraday_range_usd")


def intraday_range_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).stg_prices.select(
        "coin_id", "date", "high_usd", "low_usd", "open_usd", "intraday_range_pct"
    )


def daily_return_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _returns(spark, data_dir).select("coin_id", "date", "close_usd", "prev_close_usd", "daily_return_pct")


def volume_change_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _returns(spark, data_dir).select("coin_id", "date", "volume_usd", "prev_volume_usd", "volume_change_pct")


def period_total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary_columns(spark, data_dir, "first_date", "last_date", "period_total_return_pct")


def raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily candles built from the landed OHLC and chart responses."""
    raw = RawTables(spark, data_dir)
    return pl.extract_historical_prices(raw.api_payloads, raw.tracked_coins)
