"""Full and incremental refresh, CSV round trip, sketches and plan shapes."""

import datetime as dt
import math
import os
import re
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from pricelake.plans import incremental, jobs
from pricelake.plans.build import Build
from pricelake.plans.incremental import IncrementalDailyReturns
from pricelake.sources.schemas import COIN_METADATA, HISTORICAL_PRICES
from pricelake.sources.tables import RawTables


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_full_refresh_stores_marts_and_reports(spark, sf0001):
    out = tempfile.mkdtemp(prefix="refresh-")
    report = _bag(jobs.full_refresh(spark, sf0001, out))
    assert report == _bag(jobs.quality_report(spark, sf0001))
    marts = {}
    for name in ("mart_coin_summary", "mart_daily_returns", "mart_price_volatility"):
        marts[name] = _bag(spark.read.parquet(os.path.join(out, name)))
        assert marts[name] == _bag(getattr(jobs, name)(spark, sf0001)), name
    assert _bag(jobs.full_refresh(spark, sf0001, out)) == report
    for name, rows in marts.items():
        assert _bag(spark.read.parquet(os.path.join(out, name))) == rows
    assert {row[4] for row in report} <= {"pass", "fail"}


def test_incremental_refresh_resumes_and_matches_each_applied_batch(spark, sf0001):
    raw = RawTables(spark, sf0001)
    table = tempfile.mkdtemp(prefix="incremental-")
    first = IncrementalDailyReturns(spark, raw.historical_prices, raw.coin_metadata, table, batches_per_job=40)
    first.run(max_jobs=2)
    through = first.applied_through()
    partial = Build(raw.historical_prices.where(F.to_date("extracted_at") <= F.lit(through)), raw.coin_metadata)
    assert _bag(first.mart()) == _bag(partial.mart_daily_returns)
    # An earlier batch's stored state is still readable as it was.
    early = through - dt.timedelta(days=30)
    early_build = Build(raw.historical_prices.where(F.to_date("extracted_at") <= F.lit(early)), raw.coin_metadata)
    assert _bag(first.mart(early)) == _bag(early_build.mart_daily_returns)
    first.close()
    resumed = jobs.incremental_refresh(spark, sf0001, table)
    assert _bag(resumed) == _bag(jobs.mart_daily_returns(spark, sf0001))


def test_csv_round_trip_job_on_data(spark, sf0001):
    back = jobs.raw_csv_round_trip(spark, sf0001)
    meta = RawTables(spark, sf0001).coin_metadata
    expected = Counter(tuple(None if v == "" else v for v in r) for r in meta.collect())
    assert Counter(tuple(r) for r in back.collect()) == expected


def test_sketches_stay_within_their_bounds(spark, sf001):
    raw = RawTables(spark, sf001).historical_prices
    exact = {r["date"]: r["n"] for r in raw.groupBy("date").agg(F.countDistinct(F.lower("coin_id")).alias("n")).collect()}
    for r in jobs.approx_distinct_coins_daily(spark, sf001).collect():
        n = exact[r["date"]]
        assert abs(r["coins_estimate"] - n) <= (1 if n < 20 else 0.05 * n)
    returns = jobs.int_daily_returns(spark, sf001).where("daily_return_pct IS NOT NULL")
    by_date = {}
    for r in returns.select("date", "daily_return_pct").collect():
        by_date.setdefault(r["date"], []).append(r["daily_return_pct"])
    for r in jobs.approx_return_quantiles_daily(spark, sf001).collect():
        values = sorted(by_date[r["date"]])
        n = len(values)
        assert r["return_count"] == n
        for q, got in [(0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, math.ceil(0.01 * n))


def test_models_produce_one_row_per_coin(spark, sf001):
    summary = jobs.mart_coin_summary(spark, sf001)
    garch = jobs.volatility_forecast_garch(spark, sf001).collect()
    assert len(garch) == summary.count()
    for r in garch:
        if r["alpha"] is not None:
            assert 0 <= r["alpha"] and 0 <= r["beta"] and r["alpha"] + r["beta"] < 1 and r["forecast_volatility"] > 0
    clusters = jobs.coin_risk_clusters(spark, sf001).collect()
    assert {r["cluster"] for r in clusters} <= {None, *range(4)}
    assert len({r["coin_id"] for r in clusters}) == len(clusters) == summary.count()


def _exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_plan_shapes(spark, sf001):
    b = Build.from_dir(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        dedup = _exchanges(b.stg_prices)
        assert _exchanges(b.int_daily_returns) == dedup + 1
        # Ranks come from counts per date and range, not from all coins of a date in one task.
        plan = b.mart_price_volatility._jdf.queryExecution().optimizedPlan().toString()
        assert "rank_date" in plan and not re.search(r"Window .*\], \[date#\d+\], \[", plan)
        coins = _exchanges(b.stg_coins)
        # The summary aggregate and the running product reuse the coin partitioning of the lag.
        assert _exchanges(b.mart_coin_summary) == dedup + 1 + coins
        assert _exchanges(b.mart_daily_returns) == dedup + 1 + coins
        for df in (b.int_daily_returns, b.mart_coin_summary, b.mart_daily_returns, b.mart_price_volatility):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
            assert "SinglePartition" not in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_ingest_writes_quarantine_raw_rows_and_counts(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    counts = _bag(jobs.ingest_payloads(spark, sf001, out))
    assert counts == _bag(jobs.extraction_counts(spark, sf001))
    assert _bag(spark.read.parquet(os.path.join(out, "payload_quarantine"))) == _bag(jobs.payload_quarantine(spark, sf001))
    prices = spark.read.parquet(os.path.join(out, "historical_prices"))
    assert _bag(prices) == _bag(jobs.extract_historical_prices(spark, sf001))
    meta = spark.read.parquet(os.path.join(out, "coin_metadata"))
    assert _bag(meta) == _bag(jobs.extract_coin_metadata(spark, sf001))


def test_metadata_history_merge_in_parts(spark, sf0001):
    from pricelake.sources.sinks import VersionedTable
    from pricelake.operators import versions

    meta = RawTables(spark, sf0001).coin_metadata
    expected = _bag(versions.coin_metadata_history(meta))
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="history-"))
    cutoff = meta.select(F.expr("percentile_approx(extracted_at, 0.5)")).first()[0]
    jobs.merge_metadata_history(table, meta.where(F.col("extracted_at") <= cutoff))
    jobs.merge_metadata_history(table, meta.where(F.col("extracted_at") > cutoff))
    assert _bag(table.read()) == expected
    jobs.merge_metadata_history(table, meta)
    assert _bag(table.read()) == expected


def test_reports_read_stored_marts(spark, sf0001):
    out = tempfile.mkdtemp(prefix="refresh-")
    jobs.full_refresh(spark, sf0001, out).collect()
    for job in (jobs.top_performers, jobs.risk_vs_return, jobs.volatility_history, jobs.volatility_trend_flag,
                jobs.latest_market_snapshot):
        assert _bag(job(spark, sf0001, marts_dir=out)) == _bag(job(spark, sf0001)), job.__name__


def test_full_refresh_publishes_views_and_quarantine(spark, sf0001):
    out = tempfile.mkdtemp(prefix="refresh-")
    jobs.full_refresh(spark, sf0001, out).collect()
    for name in ("stg_coins", "stg_prices", "int_daily_returns"):
        assert _bag(spark.table(name)) == _bag(getattr(jobs, name)(spark, sf0001)), name
    stored = spark.read.parquet(os.path.join(out, "rejected_candles"))
    assert _bag(stored) == _bag(jobs.rejected_candles(spark, sf0001))


def test_rows_of_one_batch_are_written_by_several_tasks(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "COINS_PER_TASK", 1)
    raw = RawTables(spark, sf0001)
    refresher = IncrementalDailyReturns(spark, raw.historical_prices, raw.coin_metadata, str(tmp_path), batches_per_job=400)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        refresher.apply_group(incremental.load_dates(refresher.prices)[:40])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        refresher.close()
    assert max(len(list(folder.glob("*.parquet"))) for folder in tmp_path.glob("mart/rows/*=*")) > 1


def test_a_renamed_coin_needs_no_new_candles(spark, sf0001):
    table = tempfile.mkdtemp(prefix="incremental-")
    raw = RawTables(spark, sf0001)
    incremental.incremental_refresh(spark, raw.historical_prices, raw.coin_metadata, table)
    renamed = raw.coin_metadata.where("lower(coin_id) = 'quorvex'").limit(1).selectExpr(
        "coin_id", "symbol", "'New Name' AS name", "market_cap_rank", "description", "genesis_date", "hashing_algorithm",
        "homepage", "timestamp_ntz'2030-01-01 00:00:00' AS extracted_at",
    )
    metadata = raw.coin_metadata.union(renamed)
    found = incremental.incremental_refresh(spark, raw.historical_prices, metadata, table)
    expected = Build(raw.historical_prices, metadata).mart_daily_returns
    assert _bag(found) == _bag(expected.select(*found.columns))
    assert found.where("name = 'New Name'").count() > 0


def test_each_batch_stores_what_it_changed(spark, tmp_path):
    """Made-up loads: a candle a day, with late, revised, dropped, revived and repeated ones between."""
    start, rows = dt.date(2026, 1, 1), []

    def load(after: int, day: int, close: float | None, volume: float | None = 5.0) -> None:
        at = dt.datetime(2026, 1, 1, 1) + dt.timedelta(days=after)
        rows.append(("coin", start + dt.timedelta(days=day), close, 200.0, 1.0, close, volume, None, at))

    for day in range(40):
        if day != 20:
            load(day, day, 100.0 + day * 7 % 11)
    load(25, 20, 55.5)  # late
    load(30, 10, 77.7, None)  # revised
    load(32, 0, -1.0)  # the first one is dropped
    load(33, 12, None)
    load(35, 12, 99.9)  # revived
    load(36, 30, 100.0 + 30 * 7 % 11)  # repeated
    prices = spark.createDataFrame(rows, HISTORICAL_PRICES)
    metadata = spark.createDataFrame([], COIN_METADATA)
    refresher = IncrementalDailyReturns(spark, prices, metadata, str(tmp_path), batches_per_job=15)
    try:
        refresher.run(max_jobs=2)
        for day in (14, 25, 29):
            check_mart(refresher, prices, metadata, start + dt.timedelta(days=day))
        refresher.run()
        check_mart(refresher, prices, metadata, start + dt.timedelta(days=39))
        stored = {row[0]: row[1] for row in refresher.log.read(upto=incremental.batch_id(start) + 38).groupBy("batch_id").count().collect()}
    finally:
        refresher.close()
    found = [stored.get(incremental.batch_id(start) + day, 0) for day in range(39)]
    # A day's own candle is one row; others change the rows from their date on.
    assert found == [{20: 0, 25: 6, 30: 21, 32: 33, 33: 22, 35: 24}.get(day, 1) for day in range(39)]


def check_mart(refresher, prices, metadata, day):
    expected = Build(prices.where(F.to_date("extracted_at") <= F.lit(day)), metadata).mart_daily_returns
    assert _bag(refresher.mart(day)) == _bag(expected), day
