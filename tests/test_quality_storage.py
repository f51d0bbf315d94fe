"""Validation, drift, merge, backfill, database round trip and approximate jobs."""

import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from candlewick.operators import specs as S
from candlewick.plans import analytics, quality
from candlewick.sources import keymaps, tables
from tests import plain_decoder as ref
from tests.helpers import assert_same, rows_of, spark_rows

SCALES = ["sf0.001", "odd"]


def _base(data_root, scale):
    base = os.path.join(data_root, scale)
    return base if os.path.isdir(base) else os.path.join(os.path.dirname(data_root.rstrip("/")), scale)


def _decoded(spark, base, spec):
    km = keymaps.read_key_maps(spark, tables.table_path(base, "key_renames"))
    keys = keymaps.column_keys(km, spec.key_map)
    recs = tables.topic_records(spark, base, S.TOPICS[spec.name]).collect()
    out = []
    for r in recs:
        kind, v = ref.loads(ref.payload_text(r.value))
        out.append((r, kind, v, keys))
    return out


def _trade_reason(kind, row):
    e, a, s, p, q, f, l, t = row
    if kind != "object":
        return "not_object"
    if e is None:
        return "no_event_time"
    if s is None or s.strip() == "":
        return "no_symbol"
    if a is None:
        return "no_trade_id"
    if p is None or p <= 0:
        return "bad_price"
    if q is None or q <= 0:
        return "bad_quantity"
    if f is None or l is None or f > l:
        return "bad_id_range"
    if t is None or t > e:
        return "bad_trade_time"
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_trade_validation(spark, data_root, scale):
    base = _base(data_root, scale)
    want = []
    for r, kind, v, keys in _decoded(spark, base, S.TRADES):
        row = ref.record_row(v if kind == "object" else None, S.TRADES, keys, "exact")
        reason = _trade_reason(kind, row)
        want.append((r.partition, r.offset, reason is None, reason))
    got = quality.trade_validation_quarantine(spark, base)
    assert_same(spark_rows(got), rows_of(want), "trade_validation_quarantine")


MINUTES = {"1m": 1, "5m": 5, "15m": 15, "1h": 60, "4h": 240, "1d": 1440}


@pytest.mark.parametrize("scale", SCALES)
def test_candle_validation(spark, data_root, scale):
    import datetime as dt
    base = _base(data_root, scale)
    names = S.CANDLES.column_names
    want = []
    for r, kind, v, keys in _decoded(spark, base, S.CANDLES):
        d = dict(zip(names, ref.record_row(v if kind == "object" else None, S.CANDLES, keys, "exact")))
        o, c, h, lo = d["Open_price"], d["Close_price"], d["High_price"], d["Low_price"]
        if kind != "object":
            reason = "not_object"
        elif d["Symbol"] is None or d["Kline_start_time"] is None or d["Kline_close_time"] is None:
            reason = "no_key"
        elif d["Time_interval"] not in MINUTES:
            reason = "bad_interval"
        elif d["Kline_close_time"] != d["Kline_start_time"] + dt.timedelta(
                minutes=MINUTES[d["Time_interval"]]) - dt.timedelta(milliseconds=1):
            reason = "bad_close_time"
        elif None in (o, c, h, lo):
            reason = "missing_prices"
        elif lo > min(o, c) or h < max(o, c):
            reason = "bad_range"
        elif (d["Taker_buy_base_asset_volume"] is None or d["Taker_buy_quote_asset_volume"] is None
              or (d["Base_asset_volume"] is not None and d["Taker_buy_base_asset_volume"] > d["Base_asset_volume"])
              or (d["Quote_asset_volume"] is not None
                  and d["Taker_buy_quote_asset_volume"] > d["Quote_asset_volume"])):
            reason = "bad_taker"
        else:
            reason = None
        want.append((r.partition, r.offset, reason is None, reason))
    assert_same(spark_rows(quality.candle_validation_quarantine(spark, base)), rows_of(want), "candles")


@pytest.mark.parametrize("scale", SCALES)
def test_ticker_validation(spark, data_root, scale):
    base = _base(data_root, scale)
    names = S.TICKERS.column_names
    want = []
    for r, kind, v, keys in _decoded(spark, base, S.TICKERS):
        if kind != "array":
            want.append((r.partition, r.offset, -1, False, "not_array"))
            continue
        for pos, e in enumerate(v):
            d = dict(zip(names, ref.record_row(e, S.TICKERS, keys, "exact")))
            lp, op, hp, lo = d["Last_price"], d["Open_price"], d["High_price"], d["Low_price"]
            if d["Symbol"] is None:
                reason = "no_symbol"
            elif d["Event_time"] is None:
                reason = "no_event_time"
            elif None in (lp, op, hp, lo):
                reason = "missing_prices"
            elif lo > min(op, lp) or hp < max(op, lp):
                reason = "bad_range"
            elif d["First_trade_ID"] is not None and d["Last_trade_ID"] is not None and \
                    d["First_trade_ID"] > d["Last_trade_ID"]:
                reason = "bad_id_range"
            else:
                reason = None
            want.append((r.partition, r.offset, pos, reason is None, reason))
    assert_same(spark_rows(quality.ticker_validation_quarantine(spark, base)), rows_of(want), "tickers")


@pytest.mark.parametrize("scale", SCALES)
def test_profile_drift(spark, data_root, scale):
    import datetime as dt
    base = _base(data_root, scale)
    names = S.TRADES.column_names
    counts = Counter()
    n = 0
    for r, kind, v, keys in _decoded(spark, base, S.TRADES):
        n += 1
        rec = v if kind == "object" else None
        x = dict(zip(names, ref.record_row(rec, S.TRADES, keys, "exact")))
        c = dict(zip(names, ref.record_row(rec, S.TRADES, keys, "compat")))
        for name, logical in S.TRADES.columns:
            a, b = x[name], c[name]
            if logical == S.TIME and b is not None:
                b = dt.datetime.strptime(b, "%Y-%m-%d %H:%M:%S.000")
            if logical in (S.PRICE, S.QUANTITY) and b is not None:
                b = Decimal(b)
            if (a is None) != (b is None) or (a is not None and a != b):
                counts[name] += 1
    want = [(name, n, counts[name]) for name in names]
    assert_same(spark_rows(quality.profile_drift_report(spark, base)), rows_of(want), "profile_drift_report")


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_jobs_within_bounds(spark, data_root, scale):
    import datetime as dt
    base = _base(data_root, scale)
    raw = tables.read_table(spark, base, "agg_trades").collect()
    fmt = "%Y-%m-%d %H:%M:%S.%f"

    def ts(text):
        try:
            return dt.datetime.strptime(text, fmt) if text is not None and len(text) == 23 else None
        except ValueError:
            return None

    pairs = defaultdict(set)
    rows_per_day = defaultdict(Counter)
    for r in raw:
        t = ts(r.Trade_time)
        if r.Symbol is None or t is None:
            continue
        sym = r.Symbol.strip().upper()
        rows_per_day[t.date()][sym] += 1
        if r.Aggregate_trade_ID is not None:
            pairs[t.date()].add((sym, r.Aggregate_trade_ID))
    for row in analytics.approx_distinct_trades(spark, base).collect():
        exact = len(pairs[row.day])
        assert abs(row.distinct_trades - exact) <= 0.05 * exact, (row, exact)
    got = {(r.day, r.Symbol): r.est_rows for r in analytics.approx_top_symbols(spark, base).collect()}
    for day, counts in rows_per_day.items():
        n = sum(counts.values())
        for sym, c in counts.items():
            if c >= 0.05 * n:
                assert (day, sym) in got
            if (day, sym) in got:
                assert c >= 0.045 * n and abs(got[(day, sym)] - c) <= 0.005 * n

    # Quantiles: rank error within 1% of n over distinct stored rows.
    qty = defaultdict(list)
    for r in set(tuple(x) for x in raw):
        if r[2] is not None and r[4] is not None:
            qty[r[2].strip().upper()].append(float(r[4]))
    for row in analytics.trade_size_quantiles(spark, base).collect():
        vals = sorted(qty[row.Symbol])
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            assert sum(1 for x in vals if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in vals if x < v) <= (q + 0.01) * n


def test_sample_is_reproducible_sub_multiset(spark, data_root):
    base = _base(data_root, "sf0.01")
    a = spark_rows(analytics.sampled_trades(spark, base))
    b = spark_rows(analytics.sampled_trades(spark, base))
    assert a == b
    table = spark_rows(tables.read_table(spark, base, "agg_trades"))
    assert not (a - table)
    n = sum(table.values())
    assert abs(sum(a.values()) - n / 100) <= 4 * math.sqrt(n * 0.0099) + 1


def test_profile_drift_on_built_records(spark, scratch):
    import datetime as dt
    # Trade messages made up for the test: exact and lossy values side by side.
    msgs = [
        '{"E":1704067200000,"s":"A","a":1,"p":"0.5","q":"2","i":1,"I":1,"t":1704067200000}',
        '{"E":1704067200999,"s":"A","a":2,"p":"0.1","q":"1e-30","i":1,"I":1,"t":1704067200000}',
        '{"E":1704067200000,"s":"A","a":3,"p":"1e30","q":"abc","i":1,"I":1,"t":1704067200000}',
        'not json',
    ]
    rows = [(None, m.encode(), "mkt.aggtrade", 0, i, dt.datetime(2024, 1, 1), 0) for i, m in enumerate(msgs)]
    spark.createDataFrame(rows, tables.TOPIC_RECORD_SCHEMA).write.parquet(f"{scratch}/topic_records.parquet")
    pairs = [("E", "Event_time"), ("s", "Symbol"), ("a", "Aggregate_trade_ID"), ("p", "Price"), ("q", "Quantity"),
             ("i", "First_trade_ID"), ("I", "Last_trade_ID"), ("t", "Trade_time")]
    renames = [("aggtrade", n + 1, f'"{w}"\\s*:', f'"{c}":') for n, (w, c) in enumerate(pairs)]
    spark.createDataFrame(renames, "map_name string, position int, pattern string, replacement string") \
        .write.parquet(f"{scratch}/key_renames.parquet")
    got = {r.column_name: (r.records, r.differing) for r in quality.profile_drift_report(spark, scratch).collect()}
    assert got["Event_time"] == (4, 1)
    assert got["Price"] == (4, 2)  # 0.1 is not a float; 1e30 overflows the exact decimal
    assert got["Quantity"] == (4, 1)  # 1e-30 rounds to 0 in the exact profile
    assert got["Symbol"] == (4, 0) and got["Trade_time"] == (4, 0)
