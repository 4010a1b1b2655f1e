"""Streaming jobs over the raw tables.

Keyed state (current candle per coin and date, current metadata per coin,
newest load per coin, running counts) lives in Spark's state store, which is
partitioned across executors and saved in the query's checkpoint. Each
micro-batch emits only the keys it changed (``update`` output mode), and a
``foreachBatch`` sink appends them to a ``BatchLog`` keyed by batch id, so a
restart resumes from the checkpoint without losing or doubling a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.columns import (
    PRICE_COLUMNS,
    age_seconds,
    freshness_status,
    nan_to_null,
    ntz_literal,
)
from pricelake.operators import series, staging
from pricelake.operators.versions import CANDLE_TIE_ORDER, METADATA_ATTRIBUTES, normalize_candles
from pricelake.streaming.batch_log import BatchLog
from pricelake.streaming.sources import stream_table


def run_to_end(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Process everything available now in micro-batches, then stop.

    Rerunning with the same checkpoint resumes after the last committed batch.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    query.stop()


# Micro-batches between compactions of a stored log.
COMPACT_EVERY = 20


def _log_sink(log: BatchLog, key: list[str], part: str = "rows") -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id, part)
        if batch_id and batch_id % COMPACT_EVERY == 0:
            log.compact_latest(key, part)

    return sink


# ---------------------------------------------------------------- current candles


def current_candle_updates(prices: DataFrame) -> DataFrame:
    """Streaming aggregate: the current version of every (coin, date) seen so far."""
    return (
        normalize_candles(prices)
        .groupBy("coin_id", "date")
        .agg(F.max(F.struct("extracted_at", *CANDLE_TIE_ORDER)).alias("v"))
        .select("coin_id", "date", *[F.col(f"v.{c}").alias(c) for c in PRICE_COLUMNS], "v.extracted_at")
    )


def stream_upsert_price_history(
    spark: SparkSession, data_dir: str, table_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Merge arriving candle loads into the current price history; latest load wins."""
    log = BatchLog(spark, f"{table_dir}/table")
    updates = current_candle_updates(stream_table(spark, data_dir, "historical_prices", files_per_trigger))
    run_to_end(updates, _log_sink(log, ["coin_id", "date"]), f"{table_dir}/checkpoint")
    return log.latest(["coin_id", "date"])


def stream_latest_metadata(
    spark: SparkSession, data_dir: str, table_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the current metadata row per coin as metadata loads arrive."""
    log = BatchLog(spark, f"{table_dir}/table")
    loads = stream_table(spark, data_dir, "coin_metadata", files_per_trigger)
    updates = (
        loads.withColumn("coin_id", F.lower("coin_id"))
        .groupBy("coin_id")
        .agg(F.max(F.struct("extracted_at", *METADATA_ATTRIBUTES)).alias("v"))
        .select("coin_id", *[F.col(f"v.{c}").alias(c) for c in METADATA_ATTRIBUTES], "v.extracted_at")
    )
    run_to_end(updates, _log_sink(log, ["coin_id"]), f"{table_dir}/checkpoint")
    return log.latest(["coin_id"])


def stream_coin_freshness(
    spark: SparkSession, data_dir: str, table_dir: str, as_of: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Track each coin's newest candle date and load, graded against ``as_of``."""
    log = BatchLog(spark, f"{table_dir}/table")
    prices = stream_table(spark, data_dir, "historical_prices", files_per_trigger)
    updates = prices.groupBy(F.lower("coin_id").alias("coin_id")).agg(
        F.max("date").alias("last_date"), F.max("extracted_at").alias("last_extracted_at")
    )
    run_to_end(updates, _log_sink(log, ["coin_id"]), f"{table_dir}/checkpoint")
    state = log.latest(["coin_id"])
    as_of_col = ntz_literal(as_of)
    aged = state.withColumn("age_seconds", age_seconds("last_extracted_at", as_of_col))
    return aged.withColumn("status", freshness_status("age_seconds"))


def stream_invalid_candle_counts(
    spark: SparkSession, data_dir: str, table_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Running counts of delivered candle rows and invalid ones per coin and load date."""
    log = BatchLog(spark, f"{table_dir}/table")
    prices = stream_table(spark, data_dir, "historical_prices", files_per_trigger)
    cleaned = prices.select(
        F.lower("coin_id").alias("coin_id"),
        F.to_date("extracted_at").alias("load_date"),
        *[nan_to_null(c).alias(c) for c in ("close_usd", "high_usd", "low_usd")],
    )
    updates = cleaned.groupBy("coin_id", "load_date").agg(
        F.count("*").alias("row_count"), F.count_if(~staging.valid_candle()).alias("invalid_rows")
    )
    run_to_end(updates, _log_sink(log, ["coin_id", "load_date"]), f"{table_dir}/checkpoint")
    return log.latest(["coin_id", "load_date"])


# ---------------------------------------------------------------- intraday bars


def intraday_bars(prices: DataFrame, hours: int = 4) -> DataFrame:
    """Price bars of each coin from the polls of its candle of the same day.

    The state of a bar is the set of its polls, so repeated rows change nothing and a row corrects
    its bar however late it comes. Rows of one moment are one poll, with their greatest price.
    """
    price = nan_to_null("close_usd")
    polls = prices.where((F.col("date") == F.to_date("extracted_at")) & (price > 0))
    bar = F.make_dt_interval(F.lit(0), F.hour("extracted_at") % hours)
    day_hour = F.date_trunc("hour", "extracted_at").cast("timestamp_ntz")
    seen = polls.groupBy(F.lower("coin_id").alias("coin_id"), (day_hour - bar).alias("bar_start")).agg(
        F.array_sort(F.collect_set(F.struct(F.col("extracted_at").alias("at"), price.alias("price")))).alias("seen")
    )

    def is_last_of_its_moment(poll: F.Column, i: F.Column) -> F.Column:
        return ~F.coalesce(F.get("seen", i + 1)["at"] == poll["at"], F.lit(False))

    bars = seen.select("coin_id", "bar_start", F.filter("seen", is_last_of_its_moment)["price"].alias("path"))
    return bars.select(
        "coin_id",
        "bar_start",
        F.get("path", F.lit(0)).alias("open_usd"),
        F.array_max("path").alias("high_usd"),
        F.array_min("path").alias("low_usd"),
        F.element_at("path", -1).alias("close_usd"),
        F.size("path").cast("long").alias("polls"),
    )


def stream_intraday_bars(
    spark: SparkSession, data_dir: str, table_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Keep four-hour bars per coin as polls of the still open daily candle arrive."""
    log = BatchLog(spark, f"{table_dir}/table")
    updates = intraday_bars(stream_table(spark, data_dir, "historical_prices", files_per_trigger))
    run_to_end(updates, _log_sink(log, ["coin_id", "bar_start"]), f"{table_dir}/checkpoint")
    return log.latest(["coin_id", "bar_start"])


INTRADAY_BARS = """
SELECT coin_id, bar_start, arg_min(price, extracted_at) AS open_usd, max(price) AS high_usd, min(price) AS low_usd,
       arg_max(price, extracted_at) AS close_usd, count(*) AS polls
FROM (
  SELECT lower(coin_id) AS coin_id, extracted_at, max(close_usd) AS price,
         CAST(time_bucket(INTERVAL 4 HOUR, extracted_at, TIMESTAMP '2000-01-01') AS TIMESTAMP) AS bar_start
  FROM historical_prices
  WHERE date = CAST(extracted_at AS DATE) AND close_usd > 0 AND NOT isnan(close_usd)
  GROUP BY ALL
) GROUP BY coin_id, bar_start
"""


# ---------------------------------------------------------------- daily returns


def stream_daily_returns(
    spark: SparkSession, data_dir: str, table_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain per-coin daily returns as candle loads arrive.

    The state store keeps the current candle per (coin, date). Each micro-batch
    appends the changed candles to the candle log, then recomputes the return
    series of exactly the coins it touched from their current candles and
    stores them as those coins' new snapshot. A late or revised candle thereby
    fixes its own row and its neighbours'; a candle turning invalid drops out
    and re-links its neighbours. A coin's series is bounded by the time span,
    so the recomputation is proportional to the coins touched.
    """
    candles = BatchLog(spark, f"{table_dir}/candles")
    returns = BatchLog(spark, f"{table_dir}/returns")

    def sink(changed: DataFrame, batch_id: int) -> None:
        candles.write(changed, batch_id)
        # Read back what was just stored, so the rest of the batch does not
        # recompute the streaming aggregate.
        stored = candles.read().where(F.col("batch_id") == batch_id)
        touched = stored.select("coin_id").distinct()
        returns.write(touched, batch_id, "touched")
        current = candles.latest(["coin_id", "date"]).join(touched, "coin_id", "left_semi")
        returns.write(series.int_daily_returns(staging.stg_prices(current)), batch_id)
        if batch_id and batch_id % COMPACT_EVERY == 0:
            candles.compact_latest(["coin_id", "date"])
            returns.compact_snapshots(["coin_id"])

    updates = current_candle_updates(stream_table(spark, data_dir, "historical_prices", files_per_trigger))
    run_to_end(updates, sink, f"{table_dir}/checkpoint")
    return returns.snapshot_rows(["coin_id"]).select(*series.INT_DAILY_RETURNS_COLUMNS)


