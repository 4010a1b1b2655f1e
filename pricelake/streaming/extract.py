"""Streaming extraction of raw candles from landed API responses.

Responses arrive in any order, possibly twice. Duplicates are dropped by
``payload_id`` in Spark's state store. Each micro-batch quarantines malformed
responses, files well-formed chart values by (run, coin), and parks OHLC
responses as pending. A chart fetched more than ``window`` after a response
counts as missing. When the input is exhausted, all pending responses are
aligned with the charts seen so far, in one part that each run replaces. With a
``lateness``, a response is emitted for good as soon as the newest fetch time
seen, minus that lateness, has passed the end of its window. Every write of a
batch goes to a folder named by its id, so a replayed batch overwrites its own
earlier attempt and each candle is emitted exactly once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.columns import cut_to_seconds
from pricelake.operators.staging import valid_candle
from pricelake.sources import payloads as pl
from pricelake.sources.schemas import HISTORICAL_PRICES
from pricelake.sources.tables import read_table
from pricelake.streaming.batch_log import BatchLog
from pricelake.streaming.jobs import run_to_end
from pricelake.streaming.sources import stream_table

CANDLE_COLUMNS = [
    "coin_id", "date", "open_usd", "high_usd", "low_usd", "close_usd", "volume_usd", "market_cap_usd", "extracted_at",
]


class StreamingExtractor:
    def __init__(
        self,
        spark: SparkSession,
        tracked: DataFrame,
        table_dir: str,
        window: dt.timedelta = dt.timedelta(hours=1),
        lateness: dt.timedelta | None = None,
    ):
        self.spark = spark
        self.tracked_ids = tracked.select(pl.norm_coin_id("coin_id").alias("match_id")).distinct()
        self.log = BatchLog(spark, table_dir)
        self.window_s = int(window.total_seconds())
        self.lateness = lateness

    # ---- stored parts, restricted to batches before ``batch_id``
    def _before(self, part: str, batch_id: int) -> DataFrame | None:
        rows = self.log.read(part)
        return None if rows is None else rows.where(F.col("batch_id") < batch_id).drop("batch_id")

    def _window_end(self) -> F.Column:
        return F.col("fetched_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(self.window_s))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of newly seen responses."""
        checked = pl.with_reason(batch.withColumn("match_id", pl.norm_coin_id("coin_id")))
        checked = checked.join(self.tracked_ids, "match_id", "left_semi")
        self.log.write(
            checked.where(F.col("reason").isNotNull()).select("payload_id", "run_id", "coin_id", "kind", "reason"),
            batch_id,
            "quarantine",
        )
        ok = checked.where(F.col("reason").isNull())
        charts = ok.where(F.col("kind") == "market_chart")
        values = pl.chart_values_by_date(charts).join(
            charts.select(F.col("payload_id").alias("chart_payload_id"), "run_id", "match_id",
                          F.col("fetched_at").alias("chart_fetched_at")),
            "chart_payload_id",
        )
        self.log.write(values, batch_id, "charts")
        self.log.write(
            ok.where(F.col("kind") == "ohlc").select("payload_id", "run_id", "coin_id", "match_id", "fetched_at", "body"),
            batch_id,
            "pending",
        )
        if self.lateness is not None:
            self.emit(batch_id)

    def emit(self, batch_id: int) -> None:
        """Emit pending OHLC responses whose chart window has closed."""
        pending = self._before("pending", batch_id + 1)
        if pending is None:
            return
        emitted = self._before("emitted", batch_id)
        if emitted is not None:
            pending = pending.join(emitted, "payload_id", "left_anti")
        watermark = self._watermark(batch_id)
        if watermark is None:
            return
        pending = pending.where(self._window_end() < F.lit(watermark.isoformat(sep=" ")).cast("timestamp_ntz"))
        self.log.write(pending.select("payload_id"), batch_id, "emitted")
        charts = self._before("charts", batch_id + 1)
        self.log.write(self._candles(pending, charts), batch_id, "candles")

    def emit_rest(self) -> None:
        """Align what no batch has emitted with all charts seen, replacing the last such part.

        Later runs may bring more charts for these responses, so they stay pending.
        """
        pending = self.log.read("pending")
        if pending is None:
            return
        emitted, charts = self.log.read("emitted"), self.log.read("charts")
        if emitted is not None:
            pending = pending.join(emitted, "payload_id", "left_anti")
        if charts is not None:
            charts = charts.drop("batch_id")
        self.log.write(self._candles(pending.drop("batch_id"), charts), 0, "rest")

    def _watermark(self, batch_id: int) -> dt.datetime | None:
        """Newest fetch time seen up to this batch, minus the allowed lateness (one scalar)."""
        newest = [
            df.agg(F.max(col)).first()[0]
            for df, col in ((self._before("pending", batch_id + 1), "fetched_at"),
                            (self._before("charts", batch_id + 1), "chart_fetched_at"))
            if df is not None
        ]
        newest = [t for t in newest if t is not None]
        return max(newest) - self.lateness if newest else None

    def _candles(self, ohlc: DataFrame, charts: DataFrame | None) -> DataFrame:
        exploded = pl.explode_candles(ohlc, ("fetched_at",))
        if charts is None:
            aligned = exploded.withColumn("volume_usd", F.lit(None).cast("double")).withColumn(
                "market_cap_usd", F.lit(None).cast("double")
            )
        else:
            in_window = ohlc.alias("o").join(
                charts.alias("c"),
                (F.col("o.run_id") == F.col("c.run_id"))
                & (F.col("o.match_id") == F.col("c.match_id"))
                & (F.col("c.chart_fetched_at") <= F.col("o.fetched_at")
                   + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(self.window_s))),
            )
            best = in_window.groupBy(F.col("o.payload_id").alias("payload_id")).agg(
                F.max("c.chart_payload_id").alias("chart_payload_id")
            )
            values = charts.select("chart_payload_id", "date", "volume_usd", "market_cap_usd")
            aligned = exploded.join(best, "payload_id", "left").join(values, ["chart_payload_id", "date"], "left")
        kept = aligned.where(F.col("close_usd").isNotNull() & valid_candle())
        return kept.select(*CANDLE_COLUMNS[:-1], cut_to_seconds("fetched_at").alias("extracted_at"))

    def result(self) -> DataFrame:
        parts = [self.log.read(part) for part in ("candles", "rest")]
        rows = [part.select(*CANDLE_COLUMNS) for part in parts if part is not None]
        return reduce(DataFrame.union, rows) if rows else self.spark.createDataFrame([], HISTORICAL_PRICES)


def stream_extract_prices(
    spark: SparkSession,
    data_dir: str,
    table_dir: str,
    files_per_trigger: int | None = None,
    lateness: dt.timedelta | None = None,
) -> DataFrame:
    """Continuously turn landed OHLC and chart responses into raw candles.

    By default candles are aligned with their charts when the input ends, so that the order of
    arrival does not matter. An endless run needs ``lateness``: how much later than newer
    responses a chart may arrive and still be used.
    """
    extractor = StreamingExtractor(
        spark, read_table(spark, data_dir, "tracked_coins"), f"{table_dir}/table", lateness=lateness
    )
    responses = stream_table(spark, data_dir, "api_payloads", files_per_trigger).dropDuplicates(["payload_id"])
    run_to_end(responses, extractor.process, f"{table_dir}/checkpoint", output_mode="append")
    extractor.emit_rest()
    return extractor.result()
