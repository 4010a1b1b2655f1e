"""Values of single building blocks, worked out from the raw tables by DuckDB or plain Python."""

import json
import os

import pytest

from pricelake.operators.sql import with_layers
from pricelake.plans import blocks
from tests import payload_rules as rules
from tests.compare import _norm, assert_same, duckdb_result
from tests.conftest import data_root
from tests.test_payloads import _bag, _rows

PRICES = "open_usd, high_usd, low_usd, close_usd, volume_usd, market_cap_usd"
WINDOW = "PARTITION BY coin_id ORDER BY date ROWS BETWEEN {} PRECEDING AND CURRENT ROW"

STATEMENTS = {
    "scan_table": "SELECT * FROM historical_prices",
    "project_columns": f"SELECT coin_id, date, {PRICES} FROM stg_prices",
    "drop_null_close": "SELECT * FROM historical_prices WHERE close_usd IS NOT NULL AND NOT isnan(close_usd)",
    "filter_valid_candles": "SELECT * FROM current_candles WHERE close_usd > 0 AND high_usd >= low_usd",
    "filter_has_return": "SELECT * FROM int_daily_returns WHERE daily_return_pct IS NOT NULL",
    "filter_symbol": "SELECT * FROM stg_coins WHERE symbol = 'QVX'",
    "up_day_flag": """
        SELECT coin_id, date, close_usd, prev_close_usd,
               CASE sign(close_usd - prev_close_usd) WHEN 1 THEN true WHEN -1 THEN false END AS is_up_day
        FROM int_daily_returns""",
    "enrich_with_coin": """
        SELECT r.*, c.name, c.symbol, c.market_cap_rank FROM int_daily_returns r LEFT JOIN stg_coins c USING (coin_id)""",
    "first_last_close": """
        SELECT p.coin_id, date, close_usd, first_close, last_close
        FROM stg_prices p JOIN (
          SELECT coin_id, arg_min(close_usd, date) AS first_close, arg_max(close_usd, date) AS last_close
          FROM stg_prices GROUP BY coin_id) e ON e.coin_id = p.coin_id""",
    "null_as_zero": """
        SELECT coin_id, date, daily_return_pct, coalesce(daily_return_pct, 0) AS return_or_zero FROM int_daily_returns""",
    "intraday_range_usd": """
        SELECT coin_id, date, high_usd, low_usd, round(high_usd - low_usd, 6) AS intraday_range_usd FROM stg_prices""",
    "intraday_range_pct": "SELECT coin_id, date, high_usd, low_usd, open_usd, intraday_range_pct FROM stg_prices",
    "daily_return_pct": "SELECT coin_id, date, close_usd, prev_close_usd, daily_return_pct FROM int_daily_returns",
    "volume_change_pct": "SELECT coin_id, date, volume_usd, prev_volume_usd, volume_change_pct FROM int_daily_returns",
    **{
        f"rolling_{block}": f"SELECT coin_id, date, daily_return_pct, {column} FROM mart_price_volatility"
        for block, column in [
            ("volatility_7", "rolling_7d_volatility"),
            ("volatility_30", "rolling_30d_volatility"),
            ("mean_return_7", "rolling_7d_avg_return"),
        ]
    },
}

ORDERED = {
    "order_by_rank": "SELECT * FROM mart_coin_summary ORDER BY market_cap_rank NULLS LAST, coin_id",
    "order_latest_first": "SELECT * FROM mart_daily_returns ORDER BY date DESC, market_cap_rank NULLS LAST, coin_id",
    "order_by_series": "SELECT * FROM mart_price_volatility ORDER BY coin_id, date",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_block_equals_its_statement(spark, folder, name):
    assert_same(getattr(blocks, name)(spark, folder), duckdb_result(folder, with_layers(STATEMENTS[name])))


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rows_come_in_order(spark, folder, name):
    expected = duckdb_result(folder, with_layers(ORDERED[name]))
    found = getattr(blocks, name)(spark, folder)
    assert_same(found, expected)
    places = [found.columns.index(c) for c in ("coin_id", "date") if c in found.columns]
    rows = found.collect()
    assert [[_norm(r[i]) for i in places] for r in rows] == [[_norm(r[i]) for i in places] for r in expected.rows]


def responses(folder, kind):
    """Well-formed responses of one kind, each once, with their parsed body."""
    found = [p for p in rules.distinct_payloads(_rows(folder, "api_payloads")) if p["kind"] == kind]
    return [(p, json.loads(p["body"])) for p in found if rules.reason(kind, p["body"]) is None]


def whole(value):
    return None if value is None else int(value)


def test_metadata_fields(spark, folder):
    metadata = responses(folder, "metadata")
    english = {p["payload_id"]: (b["description"] or {}).get("en") for p, b in metadata}
    found = {r["payload_id"]: tuple(r)[1:] for r in blocks.truncate_description(spark, folder).collect()}
    assert found == {i: (None if en is None else len(en), en[:500] if en else None) for i, en in english.items()}

    homes = {p["payload_id"]: b["links"]["homepage"] for p, b in metadata}
    found = {r["payload_id"]: tuple(r)[1:] for r in blocks.first_homepage(spark, folder).collect()}
    assert found == {i: (home, (home[0] or None) if home else None) for i, home in homes.items()}

    found = {r["payload_id"]: tuple(r)[1:] for r in blocks.optional_json_field(spark, folder).collect()}
    assert found == {
        p["payload_id"]: (whole(b.get("market_cap_rank")), b.get("genesis_date"), b.get("hashing_algorithm"))
        for p, b in metadata
    }

    rows = [(r["coin_id"], r["symbol"], r["name"], r["extracted_at"]) for r in blocks.flatten_metadata(spark, folder).collect()]
    assert _bag(rows) == _bag((b["id"], b["symbol"].upper(), b["name"], rules.seconds(p["fetched_at"])) for p, b in metadata)


def test_last_value_per_date(spark, folder):
    points = [point for p, _ in responses(folder, "market_chart") for point in rules.chart_points(p)]
    found = {(r["payload_id"], r["metric"], r["date"]): (r["value"], r["points"]) for r in blocks.last_value_per_date(spark, folder).collect()}
    assert found == {key: (point["value"], n) for key, (point, n) in rules.daily_values(points).items()}


def test_align_by_date(spark, folder):
    tracked = {rules.norm_id(t["coin_id"]) for t in _rows(folder, "tracked_coins")}
    charts = {}
    for p, _ in sorted(responses(folder, "market_chart"), key=lambda r: r[0]["payload_id"]):
        charts[p["run_id"], rules.norm_id(p["coin_id"])] = {
            (metric, date): point["value"] for (_, metric, date), (point, _) in rules.daily_values(rules.chart_points(p)).items()
        }
    expected = []
    for p, _ in responses(folder, "ohlc"):
        if (coin := rules.norm_id(p["coin_id"])) in tracked:
            values = charts.get((p["run_id"], coin), {})
            for c in rules.candles(p):
                chart = (values.get((metric, c["date"])) for metric in ("total_volumes", "market_caps"))
                prices = (c[name] for name in ("open_usd", "high_usd", "low_usd", "close_usd"))
                expected.append((p["payload_id"], p["run_id"], p["coin_id"], c["pos"], c["date"], *prices, *chart))
    assert _bag(tuple(r) for r in blocks.align_by_date(spark, folder).collect()) == _bag(expected)
