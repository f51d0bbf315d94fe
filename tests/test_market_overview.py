"""The market index, the calmest portfolio and repeated price patterns against SQL and plain versions."""

import datetime as dt
import os
import random
import re

import numpy as np
import pytest

from candlewick.plans import market, patterns
from tests.helpers import assert_same, duck, duck_rows, spark_rows


def _base(data_root, scale):
    base = os.path.join(data_root, scale)
    return base if os.path.isdir(base) else os.path.join(os.path.dirname(data_root.rstrip("/")), scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_market_index(spark, data_root, scale):
    base = _base(data_root, scale)
    assert_same(spark_rows(market.market_index(spark, base), 7), duck_rows(duck(base), market.MARKET_INDEX_SQL, 7), scale)


def _risk(weights, returns):
    return float(np.std(returns @ weights, ddof=1))


def test_shares_of_made_up_returns():
    draw = np.random.default_rng(4)
    for n in (1, 2, 5, 12):
        returns = draw.normal(size=(200, n)) * draw.uniform(0.2, 3, n) + draw.normal(size=(200, 1)) * draw.uniform(0, 1)
        weights = market.least_variance(np.atleast_2d(np.cov(returns, rowvar=False)))
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        tries = [draw.dirichlet(np.full(n, a)) for a in (0.1, 1, 10) for _ in range(500)] + list(np.eye(n))
        near = [w / w.sum() for w in (np.abs(weights + draw.normal(size=n) * 0.01) for _ in range(500))]
        assert _risk(weights, returns) <= min(_risk(w, returns) for w in tries + near) * (1 + 1e-9)
    assert market.least_variance(np.zeros((2, 2))).tolist() == [0.5, 0.5]


def test_portfolio_of_stored_trades(spark, data_root):
    base = _base(data_root, "sf0.1")
    got = market.lowest_risk_portfolio(spark, base).collect()
    rows = duck(base).execute("""
        WITH t AS (SELECT upper(trim(Symbol)) AS s, try_strptime(Trade_time, '%Y-%m-%d %H:%M:%S.%g') AS ts, Price::DOUBLE AS p, Aggregate_trade_ID AS i FROM agg_trades)
        SELECT s, date_trunc('hour', ts) AS hour, first(p ORDER BY ts DESC, i DESC NULLS LAST, p DESC) FROM t WHERE s LIKE '%USDT' AND ts IS NOT NULL AND p > 0 GROUP BY ALL ORDER BY hour""").fetchall()
    hours, days = sorted({h for _, h, _ in rows}), {h.date() for _, h, _ in rows}
    coins = sorted(s for s in {r[0] for r in rows} if len({h.date() for x, h, _ in rows if x == s}) >= 0.9 * len(days))
    price, lines = {}, []
    closes = {(s, h): p for s, h, p in rows}
    for hour in hours:
        price |= {c: closes[c, hour] for c in coins if (c, hour) in closes}
        if len(price) == len(coins):
            lines.append([price[c] for c in coins])
    returns = np.array(lines)[1:] / np.array(lines)[:-1] - 1
    weights = np.array([r.weight for r in sorted(got)])
    assert sorted(r.Symbol for r in got) == coins and weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert all(r.risk == pytest.approx(_risk(weights, returns)) for r in got)
    assert _risk(market.least_variance(np.cov(returns, rowvar=False)), returns) == pytest.approx(got[0].risk)


@pytest.mark.parametrize(("block", "group"), [(8, 1), (8, 3), (25, 2), (2048, 16)])
def test_closest_repeats_equal_those_of_comparing_every_pair(spark, block, group):
    draw, rows, want = random.Random(6), [], {}
    for symbol, n in (("A", 70), ("B", 40), ("C", 15), ("FLAT", 40), ("STEP", 33)):
        prices = [100.0 if symbol == "FLAT" else 100.0 + (draw.random() if symbol != "STEP" else k // 11) for k in range(n)]
        rows += [(symbol, 60 * (k + k // 7), p) for k, p in enumerate(prices)]
        pairs = [(i, j) for i in range(n - 7) for j in range(i + 8, n - 7) if len({*prices[i : i + 8]}) > 1 < len({*prices[j : j + 8]})]
        if pairs:
            want[symbol] = {(60 * (i + i // 7), 60 * (j + j // 7)): np.corrcoef(prices[i : i + 8], prices[j : j + 8])[0, 1] for i, j in pairs}
    found = {r.sym: r for r in patterns.closest_repeats(spark.createDataFrame(rows, "sym string, minute long, price double"), window=8, block=block, group=group).collect()}
    assert found.keys() == want.keys()
    for symbol, r in found.items():
        assert r.similarity == pytest.approx(max(want[symbol].values())) == pytest.approx(want[symbol][r.first, r.second])


def test_closest_repeats_send_a_block_once_for_every_group(spark):
    rows = [(symbol, 60 * k, 100.0 + k * k % 37) for symbol in ("A", None) for k in range(80)]
    found = patterns.closest_repeats(spark.createDataFrame(rows, "sym string, minute long, price double"), window=8, block=8, group=4)
    assert [r.sym for r in found.collect()] == ["A"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan, "joining blocks with blocks sends each as often as its symbol has blocks"
    assert re.search(r"hashpartitioning\(sym#\d+, earlier#\d+L, later#\d+L", plan), "a popular symbol's work must spread over tasks"


def test_patterns_of_stored_trades(spark, data_root):
    rows = patterns.repeated_price_patterns(spark, _base(data_root, "sf0.1")).collect()
    assert rows and all(0.5 < r.similarity <= 1 and r.second_start - r.first_start >= dt.timedelta(minutes=60) for r in rows)
