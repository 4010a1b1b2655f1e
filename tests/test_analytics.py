"""Analytics without a SQL statement, checked against brute-force versions."""

import math
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from pricelake.operators import versions
from pricelake.plans import jobs
from pricelake.sources.sinks import VersionedTable
from pricelake.sources.tables import RawTables


def test_ewma_volatility_matches_the_recursion(spark, sf001):
    series = {}
    for r in jobs.int_daily_returns(spark, sf001).where("daily_return_pct IS NOT NULL").orderBy("coin_id", "date").collect():
        series.setdefault(r["coin_id"], []).append((r["date"], r["daily_return_pct"]))
    expected = {}
    for coin, rows in series.items():
        v = None
        for date, r in rows:
            v = r * r if v is None else 0.94 * v + 0.06 * r * r
            expected[(coin, date)] = round(math.sqrt(v), 4)
    got = {(r["coin_id"], r["date"]): r["ewma_volatility"] for r in jobs.ewma_volatility(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    bad = [k for k in got if abs(got[k] - expected[k]) > 1e-4 + 1e-9]
    assert not bad


def test_median_volume_is_within_rank_tolerance(spark, sf001):
    vols = {}
    for r in jobs.stg_prices(spark, sf001).where("volume_usd IS NOT NULL").select("coin_id", "volume_usd").collect():
        vols.setdefault(r["coin_id"], []).append(r["volume_usd"])
    for r in jobs.approx_median_volume_per_coin(spark, sf001).collect():
        values = sorted(vols[r["coin_id"]])
        n = len(values)
        assert r["volume_count"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r["median_volume_usd"]]
        assert ranks and min(abs(k - math.ceil(0.5 * n)) for k in ranks) <= max(1, math.ceil(0.01 * n))


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_upsert_merge_laws(spark, sf0001):
    prices = RawTables(spark, sf0001).historical_prices
    expected = _bag(versions.current_candles(prices))
    # Merging the same loads again leaves the stored table unchanged.
    table_dir = tempfile.mkdtemp(prefix="history-")
    assert _bag(jobs.upsert_price_history(spark, sf0001, table_dir)) == expected
    assert _bag(jobs.upsert_price_history(spark, sf0001, table_dir)) == expected
    # Loads merged in two parts give the same table as one merge.
    split = VersionedTable(spark, tempfile.mkdtemp(prefix="history-"))
    cutoff = prices.select(F.expr("percentile_approx(extracted_at, 0.5)")).first()[0]
    jobs.merge_current(split, prices.where(F.col("extracted_at") > cutoff), versions.current_candles)
    jobs.merge_current(split, prices.where(F.col("extracted_at") <= cutoff), versions.current_candles)
    assert _bag(split.read()) == expected
    # A load older than every stored load of its keys changes nothing.
    old = prices.withColumn("extracted_at", F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")).withColumn(
        "close_usd", F.lit(1.0)
    )
    jobs.merge_current(split, old, versions.current_candles)
    assert _bag(split.read()) == expected


def test_metadata_upsert_is_idempotent(spark, sf0001):
    table_dir = tempfile.mkdtemp(prefix="metadata-")
    first = _bag(jobs.latest_coin_metadata(spark, sf0001, table_dir))
    assert _bag(jobs.latest_coin_metadata(spark, sf0001, table_dir)) == first
