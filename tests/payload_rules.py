"""Plain-Python statement of the payload rules, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import math

KINDS = ("metadata", "ohlc", "market_chart")


def norm_id(s: str) -> str:
    return s.strip(" \t\r\n").lower()


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def points_ok(arr, width: int) -> bool:
    return all(isinstance(e, list) and len(e) == width and is_number(e[0]) for e in arr)


def reason(kind: str, body: str):
    try:
        v = json.loads(body)
    except ValueError:
        return "invalid_json"
    if kind in ("metadata", "market_chart") and not isinstance(v, dict):
        return "invalid_json"
    if kind == "ohlc" and not isinstance(v, list):
        return "invalid_json"
    if kind == "metadata":
        links = v.get("links")
        if (
            any(not isinstance(v.get(k), str) for k in ("id", "symbol", "name"))
            or not isinstance(v.get("description"), dict)
            or not isinstance(links, dict)
            or "homepage" not in links
        ):
            return "missing_field"
    if kind == "market_chart":
        if not isinstance(v.get("total_volumes"), list) or not isinstance(v.get("market_caps"), list):
            return "missing_field"
        if not (points_ok(v["total_volumes"], 2) and points_ok(v["market_caps"], 2)):
            return "bad_shape"
    if kind == "ohlc" and not points_ok(v, 5):
        return "bad_shape"
    if kind not in KINDS:
        return "unknown_kind"
    return None


def utc_date(ms) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=math.floor(ms / 86400000))


def f(x):
    return None if x is None else float(x)


def distinct_payloads(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(r["payload_id"], r)
    return list(seen.values())


def candles(payload: dict) -> list[dict]:
    out = []
    for pos, c in enumerate(json.loads(payload["body"])):
        out.append(
            dict(
                payload_id=payload["payload_id"], run_id=payload["run_id"], coin_id=payload["coin_id"], pos=pos,
                ts_ms=int(c[0]), date=utc_date(c[0]), open_usd=f(c[1]), high_usd=f(c[2]), low_usd=f(c[3]),
                close_usd=f(c[4]),
            )
        )
    return out


def chart_points(payload: dict) -> list[dict]:
    body = json.loads(payload["body"])
    out = []
    for metric in ("total_volumes", "market_caps"):
        for pos, p in enumerate(body[metric]):
            out.append(
                dict(payload_id=payload["payload_id"], run_id=payload["run_id"], coin_id=payload["coin_id"],
                     metric=metric, pos=pos, ts_ms=int(p[0]), date=utc_date(p[0]), value=f(p[1]))
            )
    return out


def daily_values(points: list[dict]) -> dict:
    best = {}
    for p in points:
        k = (p["payload_id"], p["metric"], p["date"])
        cur = best.get(k)
        n = (cur[1] if cur else 0) + 1
        if cur is None or p["pos"] > cur[0]["pos"]:
            best[k] = (p, n)
        else:
            best[k] = (cur[0], n)
    return best


def valid(c) -> bool:
    return c["close_usd"] is not None and c["high_usd"] is not None and c["low_usd"] is not None and (
        c["close_usd"] > 0 and c["high_usd"] >= c["low_usd"]
    )


def seconds(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=0)


def extract_prices(payloads: list[dict], tracked: list[dict]) -> list[tuple]:
    ids = {norm_id(t["coin_id"]) for t in tracked}
    usable = [p for p in distinct_payloads(payloads) if norm_id(p["coin_id"]) in ids and reason(p["kind"], p["body"]) is None]
    charts = {}
    for p in usable:
        if p["kind"] == "market_chart":
            k = (p["run_id"], norm_id(p["coin_id"]))
            charts[k] = max(charts.get(k, p["payload_id"]), p["payload_id"])
    by_id = {p["payload_id"]: p for p in usable}
    values = {}
    for cid in set(charts.values()):
        for (pid, metric, date), (pt, _) in daily_values(chart_points(by_id[cid])).items():
            values[(pid, metric, date)] = pt["value"]
    out = []
    for p in usable:
        if p["kind"] != "ohlc":
            continue
        cid = charts.get((p["run_id"], norm_id(p["coin_id"])))
        for c in candles(p):
            if not valid(c):
                continue
            out.append(
                (p["coin_id"], c["date"], c["open_usd"], c["high_usd"], c["low_usd"], c["close_usd"],
                 values.get((cid, "total_volumes", c["date"])), values.get((cid, "market_caps", c["date"])),
                 seconds(p["fetched_at"]))
            )
    return out


def chart_alignment(payloads: list[dict], tracked: list[dict]) -> list[tuple]:
    ids = {norm_id(t["coin_id"]) for t in tracked}
    usable = [p for p in distinct_payloads(payloads) if norm_id(p["coin_id"]) in ids and reason(p["kind"], p["body"]) is None]
    charts = {}
    for p in usable:
        if p["kind"] == "market_chart":
            k = (p["run_id"], norm_id(p["coin_id"]))
            charts[k] = max(charts.get(k, p["payload_id"]), p["payload_id"])
    by_id = {p["payload_id"]: p for p in usable}
    out = []
    for p in usable:
        if p["kind"] != "ohlc":
            continue
        cid = charts.get((p["run_id"], norm_id(p["coin_id"])))
        dates = {"total_volumes": set(), "market_caps": set()}
        if cid is not None:
            for pt in chart_points(by_id[cid]):
                dates[pt["metric"]].add(pt["date"])
        cs = candles(p)
        out.append((p["payload_id"], p["run_id"], p["coin_id"], len(cs),
                    sum(1 for c in cs if c["date"] not in dates["total_volumes"]),
                    sum(1 for c in cs if c["date"] not in dates["market_caps"])))
    return out
