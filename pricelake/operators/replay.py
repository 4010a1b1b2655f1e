"""What each batch of candle loads changes in a coin's series of returns."""

from __future__ import annotations

import sys
from bisect import bisect_left
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate, groupby
from operator import mul

import pyarrow as pa
from pyspark import cloudpickle

from pricelake.functions.columns import PRICE_COLUMNS

# The functions below run in Python workers, which need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What ``changed_rows`` returns for each changed row of a series.
CHANGES = ", ".join(
    ["applied date", "coin_id string", "date date", "is_whole boolean", *[f"{name} double" for name in PRICE_COLUMNS]]
    + ["prev_close_usd double", "prev_volume_usd double", "growth double"]
)


def growth_factor(close: float, previous: float) -> float:
    """``1 + r / 100`` of the percent return ``r``, rounded to 4 decimals as the stored returns are."""
    change = (close - previous) / previous * 100.0
    if abs(change) < 1e15:
        change = float(Decimal(repr(change)).quantize(Decimal("0.0001"), ROUND_HALF_UP))
    return 1.0 + change / 100.0


def changed_rows(versions: pa.Table, first: int) -> pa.Table:
    """Apply one coin's candle versions load date by load date; the rows that each date from ``first`` on changes.

    ``versions`` holds one version per date and load date, with ``is_valid``. Dates are days since 1970.
    A new, revised or dropped candle changes its own row, the row after it, and the growth since the
    coin's first row from there on. Of rows where only the growth differs, only that is returned
    (``is_whole`` is false). A row without a close says that the date has no valid candle any more.
    """
    versions = versions.sort_by("load_date")
    loads = versions["load_date"].cast(pa.int32()).to_pylist()
    days = versions["date"].cast(pa.int32()).to_pylist()
    valid, closes = versions["is_valid"].to_pylist(), versions["close_usd"].to_pylist()
    values = list(zip(*(versions[name].to_pylist() for name in PRICE_COLUMNS), strict=True))

    # The series as of the current batch: its dates, the version of each, and growth factors.
    dates: list[int] = []
    rows: list[int] = []
    factors: list[float] = []
    growth: list[float] = []
    out: dict[str, list] = {name: [] for name in ("applied", "date", "is_whole", "row", "previous", "growth")}

    def add(**columns: list) -> None:
        for name, column in columns.items():
            out[name] += column

    for load, batch in groupby(range(len(loads)), key=loads.__getitem__):
        changed, dropped = [], []
        for row in batch:
            day = days[row]
            place = bisect_left(dates, day)
            known = place < len(dates) and dates[place] == day
            if valid[row]:
                if known and values[rows[place]] == values[row]:
                    continue
                if known:
                    rows[place] = row
                else:
                    dates.insert(place, day)
                    rows.insert(place, row)
                    factors.insert(place, 1.0)
            elif known:
                del dates[place], rows[place], factors[place]
                dropped.append(day)
            else:
                continue
            changed.append(day)
        if not changed:
            continue
        start = bisect_left(dates, min(changed))
        # A dropped date changes the row that now stands in its place, others also the one after them.
        touched = {place + step for day in changed for place in [bisect_left(dates, day)] for step in (0, 1)}
        touched = {place for place in touched if place < len(dates)}
        for place in touched:
            factors[place] = growth_factor(closes[rows[place]], closes[rows[place - 1]]) if place else 1.0
        before = growth[start - 1] if start else 1.0
        growth[start:] = list(accumulate(factors[start:], mul, initial=before))[1:]
        if load < first:
            continue
        places = range(start, len(dates))
        add(
            applied=[load] * (len(places) + len(dropped)),
            date=dates[start:] + dropped,
            is_whole=[place in touched for place in places] + [True] * len(dropped),
            row=[rows[place] if place in touched else None for place in places] + [None] * len(dropped),
            previous=[rows[place - 1] if place and place in touched else None for place in places] + [None] * len(dropped),
            growth=growth[start:] + [None] * len(dropped),
        )

    row, previous = pa.array(out["row"], pa.int64()), pa.array(out["previous"], pa.int64())
    return pa.table(
        {
            "applied": pa.array(out["applied"], pa.int32()).cast(pa.date32()),
            "coin_id": pa.array([versions["coin_id"][0].as_py()] * len(row), pa.string()),
            "date": pa.array(out["date"], pa.int32()).cast(pa.date32()),
            "is_whole": pa.array(out["is_whole"], pa.bool_()),
            **{name: versions[name].take(row) for name in PRICE_COLUMNS},
            "prev_close_usd": versions["close_usd"].take(previous),
            "prev_volume_usd": versions["volume_usd"].take(previous),
            "growth": pa.array(out["growth"], pa.float64()),
        }
    )
