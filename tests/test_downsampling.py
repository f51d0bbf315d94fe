"""Reduced price series against a plain Python version of the largest-triangle method."""

import datetime as dt
import os
import random

import pytest

from candlewick.operators import stored as ST
from candlewick.plans import downsampling
from candlewick.sources import tables

T0 = dt.datetime(2026, 2, 2)


def _plain(rows, most):
    """rows: (symbol, time, id, price), already cleaned; returns (symbol, point, time, price)."""
    out = []
    for symbol in sorted({r[0] for r in rows}):
        own = sorted((r[1:] for r in rows if r[0] == symbol), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2]))
        p = [((t - own[0][0]).total_seconds(), price / own[0][2]) for t, _, price in own]
        kept, m, groups = [0], len(p) - 2, most - 2
        if len(p) <= most:
            kept = list(range(len(p)))
        else:
            bounds = [g * m // groups for g in range(groups + 1)]
            for g in range(groups):
                after = p[bounds[g + 1] + 1 : bounds[g + 2] + 1] if g + 2 <= groups else p[-1:]
                c = [sum(x) / len(after) for x in zip(*after)]
                a = p[kept[-1]]
                area = {i: abs((c[0] - a[0]) * (p[i][1] - a[1]) - (c[1] - a[1]) * (p[i][0] - a[0])) / 2 for i in range(bounds[g] + 1, bounds[g + 1] + 1)}
                kept.append(next(i for i in area if area[i] >= max(area.values()) - 1e-6))
            kept.append(len(p) - 1)
        out += [(symbol, k, own[i][0], own[i][2]) for k, i in enumerate(kept, 1)]
    return out


def _cleaned(trades):
    return [(r.sym, r.ts, r.agg_id, r.price) for r in trades.where("sym IS NOT NULL AND ts IS NOT NULL AND price > 0").collect()]


@pytest.mark.parametrize("scale, most", [("sf0.01", 500), ("odd", 500), ("sf0.001", 20)])
def test_stored_trades(spark, data_root, scale, most):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    trades = ST.trades(tables.read_table(spark, base, "agg_trades"))
    got = sorted(map(tuple, downsampling.price_points(trades, most).collect()))
    assert got == sorted(_plain(_cleaned(trades), most))


def test_flat_prices_and_crowded_moments(spark):
    # Made-up trades: prices that hardly move, so that many triangles are equal, and many trades in one second.
    draw, rows = random.Random(4), []
    for k in range(900):
        rows.append(("FLAT", T0 + dt.timedelta(seconds=k // 3), k, 100.0))
        rows.append(("STEP", T0 + dt.timedelta(seconds=draw.randint(0, 40)), draw.choice([None, k]), 50_000.0 + draw.choice([0.0, 0.01, 0.02])))
        rows.append(("DAY", T0 + dt.timedelta(minutes=draw.randint(0, 1440)), k, 10.0 + draw.random()))
    rows.append(("ONE", T0, None, 1.0))
    trades = spark.createDataFrame(rows, "sym string, ts timestamp_ntz, agg_id long, price double").selectExpr("sym", "cast(ts AS timestamp) ts", "agg_id", "price").distinct()
    assert sorted(map(tuple, downsampling.price_points(trades, 12).collect())) == sorted(_plain(_cleaned(trades), 12))
