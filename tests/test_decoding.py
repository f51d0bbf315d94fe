"""Decoders against the plain-Python decoder, and golden frames with known values."""

import os
from decimal import Decimal

import pytest

from candlewick.operators import specs as S
from candlewick.plans import decoding
from candlewick.sources import keymaps, tables
from tests import plain_decoder as ref
from tests.helpers import assert_same, rows_of, spark_rows

JOBS = [
    (decoding.trades_exact, S.TRADES, "exact"),
    (decoding.trades_compat, S.TRADES, "compat"),
    (decoding.candles_exact, S.CANDLES, "exact"),
    (decoding.candles_compat, S.CANDLES, "compat"),
    (decoding.tickers_exact, S.TICKERS, "exact"),
    (decoding.tickers_compat, S.TICKERS, "compat"),
]


def _base(data_root, scale):
    base = os.path.join(data_root, scale)
    return base if os.path.isdir(base) else os.path.join(os.path.dirname(data_root.rstrip("/")), scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,spec,profile", JOBS, ids=[j.__name__ for j, _, _ in JOBS])
def test_decoder_matches_plain_decoder(spark, data_root, job, spec, profile, scale):
    base = _base(data_root, scale)
    km = keymaps.read_key_maps(spark, tables.table_path(base, "key_renames"))
    keys = keymaps.column_keys(km, spec.key_map)
    values = [r.value for r in tables.topic_records(spark, base, S.TOPICS[spec.name]).select("value").collect()]
    want = rows_of(ref.decode(values, spec, keys, profile))
    got = spark_rows(job(spark, base))
    assert_same(got, want, f"{job.__name__} at {scale}")
    assert [f.name for f in job(spark, base).schema] == spec.column_names


def test_schemas_follow_profiles(spark, data_root):
    base = _base(data_root, "sf0.001")
    for job, spec, profile in JOBS:
        types = [f.dataType.simpleString() for f in job(spark, base).schema]
        assert types == [S.output_type(spec, c, profile) for c in spec.column_names], job.__name__


# Frames made up for this test: shapes of the exchange feed with invented values.
GOLDEN = [
    '{"e":"aggTrade","E":1704067259999,"s":"BTCUSDT","a":7000000001,"p":"43250.12","q":"0.015","i":5000000000,"I":5000000002,"t":1704067259870}',
    '{"e":"aggTrade","E":1704067261000,"s":"ETHUSDT","a":12,"p":"abc","i":22,"I":22,"t":1704067261000}',
    '{"e":"aggTrade","E":1704067262000,"s":"SOLUSDT","a":1,"p":1.5E-3,"q":"4","i":1,"I":1,"t":1704067262000,"extra":true}',
    '{"e":"aggTrade","E":',
    '[1,2]',
]
KEYS = {"Event_time": "E", "Aggregate_trade_ID": "a", "Symbol": "s", "Price": "p", "Quantity": "q",
        "First_trade_ID": "i", "Last_trade_ID": "I", "Trade_time": "t"}


def test_golden_trade_frames(spark):
    from candlewick.operators import decode as D

    df = spark.createDataFrame([(i, v) for i, v in enumerate(GOLDEN)], "i int, value string")
    exact = {r.i: r for r in D.decode(df, S.TRADES, KEYS, "exact", keep=("i",)).collect()}
    compat = {r.i: r for r in D.decode(df, S.TRADES, KEYS, "compat", keep=("i",)).collect()}
    assert str(exact[0].Event_time) == "2024-01-01 00:00:59.999000"
    assert compat[0].Event_time == "2024-01-01 00:00:59.000"
    assert exact[0].Price == Decimal("43250.12000000")
    assert compat[0].Price == pytest.approx(43250.12109375, abs=0)
    assert exact[1].Price is None and exact[1].Quantity is None
    assert exact[2].Price == Decimal("0.00150000")
    # A truncated object and an array both give one all-NULL row.
    for i in (3, 4):
        assert all(exact[i][c] is None for c in S.TRADES.column_names)
    assert len(exact) == len(GOLDEN)
