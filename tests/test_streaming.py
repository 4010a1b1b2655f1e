"""Streaming jobs over tables split into several files, in any order, with restarts."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricelake.plans import jobs
from pricelake.streaming import extract as stream_extract
from pricelake.streaming import jobs as streaming
from tests.conftest import data_root

TABLES = ["historical_prices", "coin_metadata", "api_payloads", "tracked_coins"]


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def split_copy(source: str, target: str, pieces: int, shuffle: bool, seed: int = 3, repeat_some: bool = False,
               only_first: int | None = None, order_by: str | None = None) -> None:
    """Copy the raw tables, writing each streamed table as ``pieces`` files."""
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        if name == "tracked_coins":
            pq.write_table(table, os.path.join(target, f"{name}.parquet"))
            continue
        rows = table.to_pylist()
        if order_by:
            key = "fetched_at" if "fetched_at" in table.column_names else "extracted_at"
            rows.sort(key=lambda r: r[key])
        if shuffle:
            rng.shuffle(rows)
        if repeat_some:
            rows += rows[: max(1, len(rows) // 10)]
        folder = os.path.join(target, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        size = -(-len(rows) // pieces)
        for i in range(pieces if only_first is None else only_first):
            chunk = rows[i * size : (i + 1) * size]
            if chunk:
                pq.write_table(pa.Table.from_pylist(chunk, schema=table.schema), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_root(), "odd")


def test_stream_upserts_match_batch_in_any_order(spark, source):
    data = tempfile.mkdtemp(prefix="stream-data-")
    split_copy(source, data, pieces=4, shuffle=True, repeat_some=True)
    for stream_job, batch_job in [
        (streaming.stream_upsert_price_history, jobs.upsert_price_history),
        (streaming.stream_latest_metadata, jobs.latest_coin_metadata),
        (streaming.stream_daily_returns, jobs.int_daily_returns),
    ]:
        out = stream_job(spark, data, tempfile.mkdtemp(prefix="stream-out-"), files_per_trigger=1)
        assert _bag(out) == _bag(batch_job(spark, source)), stream_job.__name__


def test_stream_counts_and_freshness(spark, source):
    data = tempfile.mkdtemp(prefix="stream-data-")
    split_copy(source, data, pieces=3, shuffle=True)
    fresh = streaming.stream_coin_freshness(spark, data, tempfile.mkdtemp(), jobs.AS_OF, files_per_trigger=1)
    assert _bag(fresh) == _bag(jobs.stale_coins(spark, source))
    counts = streaming.stream_invalid_candle_counts(spark, data, tempfile.mkdtemp(), files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(source, "historical_prices.parquet"))
    assert counts.agg({"row_count": "sum"}).first()[0] == raw.count()


def test_stream_resumes_after_a_stop(spark, source):
    data = tempfile.mkdtemp(prefix="stream-data-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    split_copy(source, data, pieces=4, shuffle=True, only_first=2)
    streaming.stream_daily_returns(spark, data, out, files_per_trigger=1)
    split_copy(source, data, pieces=4, shuffle=True)  # the remaining files land later
    again = streaming.stream_daily_returns(spark, data, out, files_per_trigger=1)
    assert _bag(again) == _bag(jobs.int_daily_returns(spark, source))


def test_stream_extract_in_arrival_order_with_repeats(spark, source):
    data = tempfile.mkdtemp(prefix="stream-data-")
    split_copy(source, data, pieces=5, shuffle=False, repeat_some=True, order_by="fetched_at")
    out = stream_extract.stream_extract_prices(spark, data, tempfile.mkdtemp(), files_per_trigger=1)
    assert _bag(out) == _bag(jobs.extract_historical_prices(spark, source))


@pytest.mark.parametrize("lateness", [None, dt.timedelta(days=10000)])
def test_stream_extract_any_order_and_again_without_news(spark, source, lateness):
    data, table = tempfile.mkdtemp(prefix="stream-data-"), tempfile.mkdtemp()
    split_copy(source, data, pieces=4, shuffle=True, repeat_some=True, only_first=2)
    stream_extract.stream_extract_prices(spark, data, table, files_per_trigger=1, lateness=lateness)
    split_copy(source, data, pieces=4, shuffle=True, repeat_some=True)  # the remaining files land later
    for _ in range(2):
        out = stream_extract.stream_extract_prices(spark, data, table, files_per_trigger=1, lateness=lateness)
        assert _bag(out) == _bag(jobs.extract_historical_prices(spark, source))


def test_stream_logs_compact_without_changing_results(spark, source, monkeypatch):
    monkeypatch.setattr(streaming, "COMPACT_EVERY", 2)
    data = tempfile.mkdtemp(prefix="stream-data-")
    split_copy(source, data, pieces=7, shuffle=True, repeat_some=True)
    for stream_job, batch_job in [
        (streaming.stream_upsert_price_history, jobs.upsert_price_history),
        (streaming.stream_daily_returns, jobs.int_daily_returns),
    ]:
        out = stream_job(spark, data, tempfile.mkdtemp(prefix="stream-out-"), files_per_trigger=1)
        assert _bag(out) == _bag(batch_job(spark, source)), stream_job.__name__


def test_stream_extract_treats_late_charts_as_missing(spark, tmp_path):
    # Made-up responses: run 1's chart comes two hours after its candles, run 2's chart comes first.
    import pyarrow as pa
    import pyarrow.parquet as pq

    day = 86400000 * 20500
    t = dt.datetime(2026, 2, 1, 12, 0, 0)
    ohlc = "[[%d, 1.0, 2.0, 0.5, 1.5]]" % day
    chart = '{"total_volumes": [[%d, 7.0]], "market_caps": [[%d, 9.0]]}' % (day, day)
    rows = [
        (1, 1, "coin", "ohlc", ohlc, t),
        (2, 1, "coin", "market_chart", chart, t + dt.timedelta(hours=2)),
        (3, 2, "coin", "market_chart", chart, t + dt.timedelta(hours=3)),
        (4, 2, "coin", "ohlc", ohlc, t + dt.timedelta(hours=3, minutes=5)),
    ]
    cols = ["payload_id", "run_id", "coin_id", "kind", "body", "fetched_at"]
    folder = tmp_path / "api_payloads.parquet"
    folder.mkdir()
    for i, r in enumerate(rows):
        pq.write_table(pa.Table.from_pylist([dict(zip(cols, r))]), str(folder / f"part-{i}.parquet"))
    pq.write_table(pa.Table.from_pylist([{"coin_id": "coin", "added_at": t}]), str(tmp_path / "tracked_coins.parquet"))
    out = stream_extract.stream_extract_prices(spark, str(tmp_path), tempfile.mkdtemp(), files_per_trigger=1)
    got = sorted((r["extracted_at"], r["volume_usd"], r["market_cap_usd"]) for r in out.collect())
    assert got == [(t, None, None), (t + dt.timedelta(hours=3, minutes=5), 7.0, 9.0)]
