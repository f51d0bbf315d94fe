"""Range statistics, steady periods and conversion loops against plain Python versions."""

import datetime as dt
import itertools
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from candlewick.operators import stored as ST
from candlewick.plans import currency, periods, summaries
from candlewick.sources import tables


def _base(data_root, scale):
    base = os.path.join(data_root, scale)
    return base if os.path.isdir(base) else os.path.join(os.path.dirname(data_root.rstrip("/")), scale)


def _stored(spark, base, distinct):
    return ST.trades(tables.read_table(spark, base, "agg_trades"), distinct).where("sym IS NOT NULL AND ts IS NOT NULL AND price > 0").collect()


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def _last_prices(rows):
    last = {}
    for r in rows:
        key = (r.ts, r.agg_id is not None, r.agg_id or 0, r.price)
        last[r.sym, _hour(r.ts)] = max(last.get((r.sym, _hour(r.ts)), key), key)
    return {k: v[3] for k, v in last.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_range_statistics(spark, data_root, scale):
    base = _base(data_root, scale)
    groups = defaultdict(list)
    for r in _stored(spark, base, False):
        for a, b in summaries.RANGES:
            if dt.datetime.fromisoformat(a) <= r.ts < dt.datetime.fromisoformat(b):
                groups[a, r.sym].append(r)
    got = summaries.trade_range_statistics(spark, base).collect()
    assert len(got) == len(groups)
    for r in got:
        own = groups[str(r.range_start), r.Symbol]
        ids, n = len({x.agg_id for x in own} - {None}), len(own)
        assert r.stored_rows == n and abs(r.distinct_trades - ids) <= 0.05 * ids
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            assert sum(x.price <= v for x in own) >= (q - 0.02) * n and sum(x.price < v for x in own) <= (q + 0.02) * n


def test_summaries_stay_small_and_exact_enough(spark):
    trades = spark.range(400_000).selectExpr("'BIG' AS sym", "timestamp'2026-02-02 00:00:00' + make_interval(0,0,0,0,0,0,id % 7200) AS ts", "id % 300000 AS agg_id", "double(id % 9973) AS price")
    stored = summaries.hourly_summaries(trades)
    assert stored.selectExpr("max(length(ids) + length(prices)) AS size").first().size < 60_000
    row = summaries.range_statistics(stored, [("2026-02-02 00:00:00", "2026-02-03 00:00:00")]).first()
    assert row.stored_rows == 400_000 and abs(row.distinct_trades / 300_000 - 1) < 0.05
    assert abs(row.p50 / 9973 - 0.5) < 0.02 and abs(row.p99 / 9973 - 0.99) < 0.01
    with pytest.raises(ValueError):
        summaries.range_statistics(stored, [("2026-02-02 00:30:00", "2026-02-03 00:00:00")])


def _split_cost(values, starts):
    n = len(values)
    v = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
    return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 2 * v * math.log(n) * len(parts)


def test_series_are_split_as_trying_every_split_would():
    draw = random.Random(2)
    for case in range(60):
        n = draw.randint(1, 11)
        values = [draw.choice([0, 0, 5]) + draw.gauss(0, 0.3) * (case % 3 > 0) for _ in range(n)]
        splits = [[0, *inner] for k in range(n) for inner in itertools.combinations(range(1, n), k)]
        best = min(_split_cost(values, s) for s in splits)
        found = periods.split_series(np.array(values, float))
        assert _split_cost(values, found) <= best + 1e-9
        assert len(found) == min(len(s) for s in splits if _split_cost(values, s) <= best + 1e-12)


def test_periods_of_stored_trades(spark, data_root):
    base = _base(data_root, "odd")
    rows = [r for r in _stored(spark, base, True) if r.qty is not None and r.qty >= 0]
    volume = defaultdict(float)
    for r in rows:
        volume[r.sym, _hour(r.ts)] += r.qty
    series = {"price": {k: math.log(v) for k, v in _last_prices(rows).items()}, "volume": {k: math.log1p(v) for k, v in volume.items()}}
    got = sorted(periods.change_points(spark, base).collect())
    want = []
    for measure, values in series.items():
        for symbol in {s for s, _ in values}:
            hours = sorted(h for s, h in values if s == symbol)
            own = [values[symbol, h] for h in hours]
            starts = periods.split_series(np.array(own))
            want += [(symbol, measure, hours[a], hours[b - 1], b - a, pytest.approx(sum(own[a:b]) / (b - a))) for a, b in zip(starts, [*starts[1:], len(own)])]
    assert list(map(tuple, got)) == sorted(want, key=lambda r: r[:3])


def _every_loop(rates):
    both = defaultdict(float)
    for (a, b), price in rates.items():
        both[a, b], both[b, a] = max(both[a, b], price * 0.999), max(both[b, a], 0.999 / price)
    coins, best = sorted({c for k in both for c in k}), None
    near = {c: [b for a, b in both if a == c] for c in coins}
    for a in coins:
        for b in near[a]:
            for c in near[b]:
                for d in near[c] if c != a else []:
                    if d == a:
                        best = max(best or 0, both[a, b] * both[b, c] * both[c, a])
                    elif d != b and (d, a) in both:
                        best = max(best or 0, both[a, b] * both[b, c] * both[c, d] * both[d, a])
    return best, both


def test_best_loops_of_made_up_markets():
    draw = random.Random(7)
    for _ in range(150):
        coins = "ABCDEFG"[: draw.randint(2, 7)]
        rates = {(a, b): draw.lognormvariate(0, 0.4) for a, b in itertools.permutations(coins, 2) if draw.random() < 0.35}
        if not rates:
            continue
        best, both = _every_loop(rates)
        gain, chain = currency.best_loop([a for a, _ in rates], [b for _, b in rates], list(rates.values()))
        assert gain == (best if best is None else pytest.approx(best))
        if chain:
            assert chain[0] == chain[-1] and len({*chain}) == len(chain) - 1 in (3, 4)
            assert math.prod(both[step] for step in zip(chain, chain[1:])) == pytest.approx(gain)


def _assert_loops(spark, base):
    rows = _stored(spark, base, False)
    symbols, hours = {r.sym for r in rows}, defaultdict(dict)
    for (symbol, hour), price in _last_prices(rows).items():
        endings = ["USDT"] if symbol.endswith("USDT") else [symbol[k:] for k in range(1, len(symbol)) if symbol[k:] + "USDT" in symbols]
        if endings and len(symbol) > len(endings[0]):
            hours[hour][symbol[: -len(endings[0])], endings[0]] = price
    got = {r.hour: (r.pairs, r.gain) for r in currency.currency_loops(spark, base).collect()}
    best = {h: _every_loop(rates)[0] for h, rates in hours.items()}
    assert got == {h: (len(rates), best[h] and pytest.approx(best[h])) for h, rates in hours.items()}
    return got


def test_loops_of_stored_trades(spark, data_root):
    assert _assert_loops(spark, _base(data_root, "odd"))


def test_loops_of_coins_with_several_quotes(spark, scratch):
    # Made-up trades: the stored ones hold no coin that is traded against two others.
    draw, rows = random.Random(9), []
    for k in range(400):
        text = f"2026-02-02 0{k % 5}:{k % 60:02d}:00.000"
        symbol = draw.choice(["ORBUSDT", "VELUSDT", "velorb ", "KAPVEL", "KAPUSDT", "KAPORB", "USDT", "NOQUOTE"])
        rows.append((text, k, symbol, draw.lognormvariate(0, 0.3), 1.0, k, k, text))
    spark.createDataFrame(rows, tables.AGG_TRADES_SCHEMA).write.parquet(f"{scratch}/agg_trades.parquet")
    assert all(gain > 1 for _, gain in _assert_loops(spark, scratch).values())
