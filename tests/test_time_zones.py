"""Results do not depend on the session time zone (all times are UTC wall clock)."""

from collections import Counter

import pytest

from pricelake.plans import jobs

QUERIES = [
    "weekly_candles", "stale_coins", "source_freshness", "late_revision_report", "explode_candles",
    "explode_market_chart", "extract_historical_prices", "extract_coin_metadata", "run_completeness",
    "monthly_returns", "duplicate_load_rows", "prices_as_known_at",
]


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_same_results_in_other_session_time_zones(spark, odd_dir, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = {name: _bag(getattr(jobs, name)(spark, odd_dir)) for name in QUERIES}
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for name in QUERIES:
            assert _bag(getattr(jobs, name)(spark, odd_dir)) == utc[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_datetime_parameters_keep_their_wall_clock(spark, sf0001):
    import datetime as dt

    from pricelake.operators import quality
    from pricelake.sources.tables import RawTables

    raw = RawTables(spark, sf0001).historical_prices
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(_bag(quality.stale_coins(raw, dt.datetime(2026, 7, 5, 12, 0, 0))))
        assert results[0] == results[1] == _bag(jobs.stale_coins(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
