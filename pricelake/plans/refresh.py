"""Full refresh: rebuild every layer from the raw tables, store the marts, check them.

One Spark application replaces the daily load-build-test sequence. The
shared intermediate returns are computed once and reused by all three marts;
the marts are written (replacing their previous contents) and the quality
checks then run on the tables as stored, so the report describes exactly what
was published. A failing check is reported, not raised: the writes stand.
A rerun after a stop simply rebuilds everything from the raw tables.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import quality
from pricelake.plans.build import Build
from pricelake.sources.sinks import publish_table, publish_view
from pricelake.sources.tables import RawTables

MARTS = ("mart_coin_summary", "mart_daily_returns", "mart_price_volatility")
# Stored beside the marts: the candles that validation drops, with their reason.
QUARANTINE = "rejected_candles"
VIEWS = ("stg_coins", "stg_prices", "int_daily_returns")


def full_refresh(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    build = Build(raw.historical_prices, raw.coin_metadata)
    for name in VIEWS:
        publish_view(getattr(build, name), name)

    # The staged layers feed all marts and the checks: compute them once.
    shared = [build.current_candles, build.stg_coins, build.stg_prices, build.int_daily_returns]
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        build.int_daily_returns.count()
        # The marts are independent, so their writes run as concurrent jobs.
        with ThreadPoolExecutor(max_workers=len(MARTS) + 1) as pool:
            writes = [
                pool.submit(publish_table, getattr(build, name), os.path.join(output_dir, name))
                for name in (*MARTS, QUARANTINE)
            ]
            for w in writes:
                w.result()

        stored = {name: spark.read.parquet(os.path.join(output_dir, name)) for name in MARTS}
        tables = {
            "coin_metadata": raw.coin_metadata,
            "historical_prices": raw.historical_prices,
            "stg_coins": build.stg_coins,
            "stg_prices": build.stg_prices,
            **stored,
        }
        report_path = os.path.join(output_dir, "quality_report")
        publish_table(quality.quality_report(tables).coalesce(1), report_path)
    finally:
        for df in shared:
            df.unpersist()
    return spark.read.parquet(report_path)
