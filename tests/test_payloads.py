"""Payload jobs against the plain-Python statement of the rules."""

import json
import os
from collections import Counter

import duckdb
import pytest

from pricelake.plans import jobs
from tests import payload_rules as ref
from tests.conftest import data_root


def _rows(data_dir, table):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(data_dir, table + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and v != v:
        return "NaN"
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_quarantine_reasons(spark, folder):
    payloads = ref.distinct_payloads(_rows(folder, "api_payloads"))
    expected = [
        (p["payload_id"], p["run_id"], p["coin_id"], p["kind"], ref.reason(p["kind"], p["body"]))
        for p in payloads
        if ref.reason(p["kind"], p["body"]) is not None
    ]
    got = [tuple(r) for r in jobs.payload_quarantine(spark, folder).collect()]
    assert _bag(got) == _bag(expected)


def test_explode_candles(spark, folder):
    payloads = [p for p in ref.distinct_payloads(_rows(folder, "api_payloads")) if p["kind"] == "ohlc"]
    expected = [tuple(c.values()) for p in payloads if ref.reason("ohlc", p["body"]) is None for c in ref.candles(p)]
    got = [tuple(r) for r in jobs.explode_candles(spark, folder).collect()]
    assert _bag(got) == _bag(expected)


def test_daily_chart_values(spark, folder):
    payloads = [p for p in ref.distinct_payloads(_rows(folder, "api_payloads")) if p["kind"] == "market_chart"]
    points = [pt for p in payloads if ref.reason("market_chart", p["body"]) is None for pt in ref.chart_points(p)]
    expected = [
        (pid, metric, date, pt["run_id"], pt["coin_id"], pt["value"], n)
        for (pid, metric, date), (pt, n) in ref.daily_values(points).items()
    ]
    got = [tuple(r) for r in jobs.daily_chart_values(spark, folder).collect()]
    assert _bag(got) == _bag(expected)
    assert jobs.explode_market_chart(spark, folder).count() == len(points)


def test_extract_historical_prices(spark, folder):
    expected = ref.extract_prices(_rows(folder, "api_payloads"), _rows(folder, "tracked_coins"))
    got = [tuple(r) for r in jobs.extract_historical_prices(spark, folder).collect()]
    assert _bag(got) == _bag(expected)


def test_extraction_counts_match_saved_rows(spark, folder):
    counts = {r["run_id"]: r for r in jobs.extraction_counts(spark, folder).collect()}
    for r in counts.values():
        assert r["saved"] == r["candles"] - r["dropped_null_close"] - r["dropped_invalid"]
    extracted = jobs.extract_historical_prices(spark, folder)
    payloads = ref.distinct_payloads(_rows(folder, "api_payloads"))
    run_of = {(p["coin_id"], ref.seconds(p["fetched_at"])): p["run_id"] for p in payloads if p["kind"] == "ohlc"}
    per_run = Counter(run_of[(r["coin_id"], r["extracted_at"])] for r in extracted.collect())
    assert {k: v["saved"] for k, v in counts.items() if v["saved"]} == dict(per_run)
    ids = {ref.norm_id(t["coin_id"]) for t in _rows(folder, "tracked_coins")}
    usable_runs = {p["run_id"] for p in payloads if p["kind"] == "ohlc" and ref.norm_id(p["coin_id"]) in ids
                   and ref.reason("ohlc", p["body"]) is None}
    assert set(counts) == usable_runs


def test_select_universe(spark, folder):
    ids = {ref.norm_id(t["coin_id"]) for t in _rows(folder, "tracked_coins")}
    expected = [
        (p["payload_id"], p["run_id"], p["coin_id"], p["kind"], p["fetched_at"])
        for p in ref.distinct_payloads(_rows(folder, "api_payloads"))
        if ref.norm_id(p["coin_id"]) in ids
    ]
    got = [tuple(r) for r in jobs.select_universe(spark, folder).collect()]
    assert _bag(got) == _bag(expected)


def test_extract_coin_metadata(spark, folder):
    ids = {ref.norm_id(t["coin_id"]) for t in _rows(folder, "tracked_coins")}
    expected = []
    for p in ref.distinct_payloads(_rows(folder, "api_payloads")):
        if p["kind"] != "metadata" or ref.norm_id(p["coin_id"]) not in ids or ref.reason("metadata", p["body"]):
            continue
        b = json.loads(p["body"])
        en = (b.get("description") or {}).get("en")
        home = (b.get("links") or {}).get("homepage") or []
        rank = b.get("market_cap_rank")
        genesis = b.get("genesis_date")
        expected.append(
            (
                b["id"], b["symbol"].upper(), b["name"], None if rank is None else int(rank),
                en[:500] if en else None,
                None if not genesis else __import__("datetime").date.fromisoformat(genesis),
                b.get("hashing_algorithm"), home[0] if home and home[0] else None, ref.seconds(p["fetched_at"]),
            )
        )
    got = [tuple(r) for r in jobs.extract_coin_metadata(spark, folder).collect()]
    assert _bag(got) == _bag(expected)


def test_run_completeness(spark, folder):
    payloads = ref.distinct_payloads(_rows(folder, "api_payloads"))
    runs = {}
    for p in payloads:
        r = runs.setdefault(p["run_id"], {"coins": {}, "n": 0, "bad": 0, "times": []})
        ok = ref.reason(p["kind"], p["body"]) is None
        r["coins"].setdefault(ref.norm_id(p["coin_id"]), set())
        if ok:
            r["coins"][ref.norm_id(p["coin_id"])].add(p["kind"])
        r["n"] += 1
        r["bad"] += 0 if ok else 1
        r["times"].append(p["fetched_at"])
    expected = []
    for run_id, r in runs.items():
        first, last = min(r["times"]), max(r["times"])
        complete = sum(1 for kinds in r["coins"].values() if set(ref.KINDS) <= kinds)
        expected.append(
            (run_id, len(r["coins"]), complete, r["n"], r["bad"], first, last, int((last - first).total_seconds()))
        )
    got = [tuple(r) for r in jobs.run_completeness(spark, folder).collect()]
    assert _bag(got) == _bag(expected)


def test_chart_alignment_report(spark, folder):
    expected = ref.chart_alignment(_rows(folder, "api_payloads"), _rows(folder, "tracked_coins"))
    got = [tuple(r) for r in jobs.chart_alignment_report(spark, folder).collect()]
    assert _bag(got) == _bag(expected)


def test_payload_latency_report(spark, folder):
    payloads = ref.distinct_payloads(_rows(folder, "api_payloads"))
    start = {}
    for p in payloads:
        start[p["run_id"]] = min(start.get(p["run_id"], p["fetched_at"]), p["fetched_at"])
    groups = {}
    for p in payloads:
        delay = int((p["fetched_at"] - start[p["run_id"]]).total_seconds())
        groups.setdefault((p["run_id"], p["kind"]), []).append(delay)
    got = {(r["run_id"], r["kind"]): r for r in jobs.payload_latency_report(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, delays in groups.items():
        assert got[k]["responses"] == len(delays) and got[k]["max_delay_seconds"] == max(delays)
        assert abs(got[k]["mean_delay_seconds"] - sum(delays) / len(delays)) <= 0.05 + 1e-9
