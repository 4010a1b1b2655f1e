"""Incremental refresh of the daily-returns mart, batch by batch.

Raw candle loads are applied in batches by the UTC date of ``extracted_at``,
in ascending order. A late or revised candle changes its own row and every later
return and compounded value of its coin, so each batch recomputes the coins it
loaded from the earliest changed date on. All other rows keep their stored
values. Names, tickers and ranks are joined when the mart is read, so a renamed
coin shows its new name at once.

Each batch stores the rows that it changed in its own folder of a ``BatchLog``.
Where only the compounded value of a row changed, only that value is stored; a
candle that became invalid leaves a row without a close. The mart after batch
``b`` is, per coin and date, the newest stored values of the batches ``<= b``.
After the folders are written the last applied batch is recorded; a restart
resumes after it, and a batch that was written but not recorded is recomputed
identically and overwrites its folder.

Several consecutive batches are computed in one Spark job, which replays each
coin's candle versions in load order. What it writes is proportional to the
changed rows, not to the coins' histories.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.columns import intraday_range_pct
from pricelake.operators import marts, replay, series, staging, versions
from pricelake.sources.sinks import read_text, write_text
from pricelake.streaming.batch_log import BATCH, BatchLog

LOAD_DATE = "load_date"
EPOCH = dt.date(1970, 1, 1)
#: Coin attributes change without new candles, so they are joined when the mart is read.
ATTRIBUTES = ["name", "symbol", "market_cap_rank"]
SERIES_COLUMNS = [name for name in marts.DAILY_RETURNS_COLUMNS if name not in ATTRIBUTES]
#: What a row has besides its key and its compounded return.
DETAILS = [name for name in SERIES_COLUMNS if name not in ("coin_id", "date", "cumulative_return_pct")]
#: About how many coins' changes of one batch a single task writes.
COINS_PER_TASK = 1_000


def batch_id(day: dt.date) -> int:
    return (day - EPOCH).days


def load_dates(loads: DataFrame) -> list[dt.date]:
    """The batches: distinct UTC load dates, ascending (one per day with loads)."""
    rows = loads.select(LOAD_DATE).distinct().orderBy(LOAD_DATE).collect()
    return [r[LOAD_DATE] for r in rows]


class IncrementalDailyReturns:
    """Applies load-date batches to a stored daily-returns mart.

    The loads are first reduced to one version per (coin, date, load date)
    with a partial aggregate, which collapses a coin polled all day before any
    shuffle and keys the rest by date as well as coin, so no single coin lands
    in one task before that. The reduced versions, at most one per date and
    batch, are then brought together by coin. They and the coin attributes are
    materialised once for the run; call ``close`` to release them.
    """

    def __init__(
        self,
        spark: SparkSession,
        prices: DataFrame,
        metadata: DataFrame,
        table_dir: str,
        batches_per_job: int = 184,
    ):
        self.spark = spark
        per_load = (
            versions.normalize_candles(prices)
            .withColumn(LOAD_DATE, F.to_date("extracted_at"))
            .groupBy("coin_id", "date", LOAD_DATE)
            .agg(F.max(F.struct("extracted_at", *versions.CANDLE_TIE_ORDER)).alias("v"))
        )
        self.prices = per_load.select(
            "coin_id", "date", *[F.col(f"v.{c}").alias(c) for c in versions.PRICE_COLUMNS], LOAD_DATE
        ).repartition("coin_id").persist(StorageLevel.MEMORY_AND_DISK)
        self.coins = staging.stg_coins(versions.latest_coin_metadata(metadata)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self.log = BatchLog(spark, f"{table_dir}/mart")
        self.progress_path = f"{table_dir}/_applied_through"
        self.batches_per_job = batches_per_job

    def close(self) -> None:
        self.prices.unpersist()
        self.coins.unpersist()

    def applied_through(self) -> dt.date | None:
        text = read_text(self.spark, self.progress_path)
        return dt.date.fromisoformat(text.strip()) if text else None

    def _group_rows(self, first: dt.date, last: dt.date) -> DataFrame:
        """The rows that each batch in [first, last] changes."""
        start = batch_id(first)

        def changed(loads: pa.Table) -> pa.Table:
            return replay.changed_rows(loads, start)

        applied = self.prices.where(F.col(LOAD_DATE) <= F.lit(last)).withColumn("is_valid", staging.valid_candle())
        rows = applied.groupBy("coin_id").applyInArrow(changed, replay.CHANGES)
        returns = series.with_changes(
            rows.withColumn("intraday_range_pct", intraday_range_pct()), keep=["applied", "is_whole", "growth"]
        ).withColumn("cumulative_return_pct", series.compounded_pct(F.col("growth")))
        return returns.select(F.unix_date("applied").cast("long").alias(BATCH), "is_whole", *SERIES_COLUMNS)

    def apply_group(self, days: list[dt.date]) -> None:
        rows = self._group_rows(days[0], days[-1])
        coins = self.prices.agg(F.approx_count_distinct("coin_id")).first()[0]
        part = F.pmod(F.xxhash64("coin_id"), F.lit(1 + coins // COINS_PER_TASK))
        (
            rows.repartition(BATCH, part)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.log.root + "/rows")
        )
        write_text(self.spark, self.progress_path, days[-1].isoformat())

    def run(self, max_jobs: int | None = None) -> int:
        """Apply every batch after the last recorded one; returns how many were applied."""
        done = self.applied_through()
        pending = [d for d in load_dates(self.prices) if done is None or d > done]
        groups = [pending[i : i + self.batches_per_job] for i in range(0, len(pending), self.batches_per_job)]
        if max_jobs is not None:
            groups = groups[:max_jobs]
        for group in groups:
            self.apply_group(group)
        if groups:
            self.compact(groups[-1][-1])
        return sum(len(g) for g in groups)

    def _newest(self, upto: int) -> DataFrame:
        """The stored rows after batch ``upto``, with the batch that changed each last."""
        resolved = self.log.snapshot_at(upto)
        if resolved is not None:
            return resolved
        whole = F.when(F.col("is_whole"), F.struct(BATCH, *DETAILS))
        newest = self.log.read(upto=upto).groupBy("coin_id", "date").agg(
            F.max(F.struct(BATCH, "cumulative_return_pct")).alias("compounded"), F.max(whole).alias("details")
        )
        return newest.select(
            f"compounded.{BATCH}", F.lit(True).alias("is_whole"), "coin_id", "date",
            *[f"details.{name}" for name in DETAILS], "compounded.cumulative_return_pct",
        ).where("close_usd IS NOT NULL")

    def compact(self, through: dt.date) -> None:
        """Snapshot the mart after a batch, so that later reads skip older folders."""
        upto = batch_id(through)
        self.log.write_snapshot(self._newest(upto), "rows", upto)

    def mart(self, as_of: dt.date | None = None) -> DataFrame:
        """The stored mart after batch ``as_of`` (default: the last applied batch)."""
        as_of = as_of or self.applied_through()
        if as_of is None:
            raise RuntimeError("no batch has been applied yet")
        attributes = self.coins.select("coin_id", *ATTRIBUTES)
        return self._newest(batch_id(as_of)).join(attributes, "coin_id", "left").select(*marts.DAILY_RETURNS_COLUMNS)


def incremental_refresh(
    spark: SparkSession, prices: DataFrame, metadata: DataFrame, table_dir: str, batches_per_job: int = 184
) -> DataFrame:
    """Bring the stored mart up to date with every load, resuming after the last applied batch."""
    refresher = IncrementalDailyReturns(spark, prices, metadata, table_dir, batches_per_job)
    try:
        refresher.run()
        return refresher.mart()
    finally:
        refresher.close()
