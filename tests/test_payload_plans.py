"""What is shuffled of landed responses, what the extract jobs store, and which fields responses have."""

import json
import re
from collections import Counter

import pytest

from pricelake.plans import blocks, jobs
from pricelake.sources import payloads as pl
from pricelake.sources.fields import response_field_drift
from pricelake.sources.tables import RawTables
from tests import payload_rules as rules
from tests.test_payloads import _bag, _rows


def exchanges_with_bodies(df):
    """The exchanges of a plan that get whole bodies, as the formatted plan describes them."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    sections = re.findall(r"^\(\d+\) (.+?)\n(.*?)(?=^\(\d+\) |\Z)", plan, re.M | re.S)
    assert any("Exchange" in name for name, _ in sections)
    return plan, [text for name, text in sections if name.startswith("Exchange") and re.search(r"\bbody#", text)]


@pytest.mark.parametrize("job", [blocks.raw_prices, blocks.align_by_date, jobs.chart_alignment_report])
def test_only_price_responses_are_shuffled(spark, sf0001, job):
    plan, bodies = exchanges_with_bodies(job(spark, sf0001))
    assert len(bodies) <= 1
    assert "In(kind, [market_chart,ohlc])" in plan


@pytest.mark.parametrize("report", [blocks.ingest_counts, jobs.extraction_counts, jobs.run_completeness])
def test_reports_shuffle_no_bodies(spark, sf0001, report):
    assert exchanges_with_bodies(report(spark, sf0001))[1] == []


def test_quarantine_and_latency_shuffle_no_bodies(spark, sf0001):
    responses = RawTables(spark, sf0001).api_payloads
    for report in (pl.payload_quarantine, pl.payload_latency_report, response_field_drift):
        assert exchanges_with_bodies(report(responses))[1] == []


@pytest.mark.parametrize(
    "job,table,kinds",
    [
        (jobs.extract_coin_metadata, "coin_metadata", ["metadata"]),
        (jobs.extract_historical_prices, "historical_prices", ["ohlc", "market_chart"]),
    ],
)
def test_extract_jobs_store_rows_quarantine_and_counts(spark, odd_dir, tmp_path, job, table, kinds):
    rows = _bag(map(tuple, job(spark, odd_dir, str(tmp_path)).collect()))
    assert rows and _bag(map(tuple, spark.read.parquet(f"{tmp_path}/{table}").collect())) == rows
    malformed = spark.read.parquet(f"{tmp_path}/payload_quarantine").collect()
    expected = [
        (p["payload_id"], rules.reason(p["kind"], p["body"]))
        for p in rules.distinct_payloads(_rows(odd_dir, "api_payloads"))
        if p["kind"] in kinds and rules.reason(p["kind"], p["body"])
    ]
    assert Counter((r["payload_id"], r["reason"]) for r in malformed) == Counter(expected)
    if table == "historical_prices":
        counts = spark.read.parquet(f"{tmp_path}/extraction_counts").collect()
        assert sum(r["saved"] for r in counts) == rows.total()
    again = job(spark, odd_dir, str(tmp_path)).collect()
    assert _bag(map(tuple, again)) == rows + rows  # the raw tables are only added to


def json_type(value):
    names = {bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}
    return names.get(type(value), "null")


def listed(body, path=()):
    for name, value in body.items():
        yield ".".join([*path, name]), json_type(value)
        if isinstance(value, dict):
            yield from listed(value, [*path, name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_response_field_drift(spark, sf001, odd_dir, folder):
    data_dir = {"sf0.01": sf001, "odd": odd_dir}[folder]
    seen, totals = {}, Counter()
    for p in rules.distinct_payloads(_rows(data_dir, "api_payloads")):
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if isinstance(body, dict):
            totals[p["kind"]] += 1
            for field, kind in set(listed(body)):
                seen.setdefault((p["kind"], field, kind), []).append(p["fetched_at"])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.response_field_drift(spark, data_dir).collect()}
    assert found == {
        key: (len(times), len(times) / totals[key[0]] * 100, min(times), max(times)) for key, times in seen.items()
    }


def test_fields_at_any_depth_and_of_any_type(spark):
    deep = '{"a":' * 60 + "1" + "}" * 60
    # Made-up responses: nested, repeated names, not an object, no JSON.
    bodies = ['{"x": {"y": null, "z": [{"w": 1}]}, "x.y": true}', deep, '{"n": 1, "n": "1"}', "[1]", '{"a": NaN}', "{", "{}", "3"]
    rows = [(i, "k", body) for i, body in enumerate(bodies)] + [(0, "k", bodies[0])]
    responses = spark.createDataFrame(rows, "payload_id long, kind string, body string")
    responses = responses.selectExpr("*", "timestamp_ntz'2025-01-01 00:00:00' AS fetched_at")
    found = {(r["field"], r["json_type"]): (r["responses"], r["share_pct"]) for r in response_field_drift(responses).collect()}
    assert len(found) == 4 + 60 + 1 and set(found.values()) == {(1, 25.0)}
    assert {("x", "object"), ("x.y", "null"), ("x.y", "boolean"), ("x.z", "array"), ("n", "string")} <= set(found)
    assert (".".join("a" * 60), "number") in found
