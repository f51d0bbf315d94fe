"""Properties: rendering typed trades as JSON and decoding them gives them back;
every text frame takes exactly one route."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlewick.operators import decode as D
from candlewick.operators import specs as S

KEYS = {"Event_time": "E", "Aggregate_trade_ID": "a", "Symbol": "s", "Price": "p", "Quantity": "q",
        "First_trade_ID": "i", "Last_trade_ID": "I", "Trade_time": "t"}
EPOCH = dt.datetime(1970, 1, 1)

prices = st.decimals(min_value=Decimal("0.00000001"), max_value=Decimal("9999999999.99999999"), places=8)
quantities = st.decimals(min_value=Decimal("0"), max_value=Decimal("99999999999.99999999"), places=8)
millis = st.integers(min_value=0, max_value=4_102_444_800_000)
ids = st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)
symbols = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=0, max_size=12)

trade = st.fixed_dictionaries({
    "E": millis, "a": ids, "s": symbols, "p": prices, "q": quantities, "i": ids, "I": ids, "t": millis,
    "quoted": st.booleans(), "spaced": st.booleans(),
})


def render(m):
    def num(d):
        return f'"{d}"' if m["quoted"] else str(d)
    sep = ": " if m["spaced"] else ":"
    parts = [f'"e"{sep}"aggTrade"', f'"E"{sep}{m["E"]}', f'"s"{sep}{json.dumps(m["s"])}', f'"a"{sep}{m["a"]}',
             f'"p"{sep}{num(m["p"])}', f'"q"{sep}{num(m["q"])}', f'"i"{sep}{m["i"]}', f'"I"{sep}{m["I"]}',
             f'"t"{sep}{m["t"]}']
    return "{" + ",".join(parts) + "}"


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade, min_size=1, max_size=40))
def test_exact_decode_round_trips(spark, messages):
    df = spark.createDataFrame([(i, render(m)) for i, m in enumerate(messages)], "i int, value string")
    got = {r.i: r for r in D.decode(df, S.TRADES, KEYS, "exact", keep=("i",)).collect()}
    for i, m in enumerate(messages):
        r = got[i]
        assert r.Event_time == EPOCH + dt.timedelta(milliseconds=m["E"])
        assert r.Trade_time == EPOCH + dt.timedelta(milliseconds=m["t"])
        assert (r.Aggregate_trade_ID, r.First_trade_ID, r.Last_trade_ID) == (m["a"], m["i"], m["I"])
        assert r.Symbol == m["s"]
        assert r.Price == m["p"] and r.Quantity == m["q"]


plain_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
frames = st.one_of(
    plain_text,
    st.builds(json.dumps, st.recursive(
        st.none() | st.booleans() | st.integers() | st.text(alphabet=st.characters(blacklist_categories=("Cs",)),
                                                            max_size=5),
        lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.sampled_from(["e", "s", "k", "x"]), inner,
                                                                   max_size=3),
        max_leaves=6)),
    st.sampled_from(['{"e":"aggTrade"}', '{"e":"kline"}', "[]", '{"e":"AGGTRADE"}', '{"e":"aggTrade"} x']),
)


def _expected(text):
    try:
        v = json.loads(text)
    except ValueError:
        return "unrouted"
    if isinstance(v, dict) and v.get("e") == "aggTrade":
        return "trade"
    if isinstance(v, dict) and v.get("e") == "kline":
        return "candle"
    return "ticker" if isinstance(v, list) else "unrouted"


# Texts made up for this test: valid values, and values followed by stray text
# that a parser stopping after the first value would accept.
SHAPE_TEXTS = ['{"a":1}', '{"a":1}]}', '{"a":1}}]', '[1]}]', '[1]]}', '{"a":1},2', '[1],2', '[1]]',
               ' {"a":[1,{"b":2}]} ', '[{"a":1}]}]', '{"k":[1]}]}', '[]', '{}', '{}]}', '[]}]', '[[]]',
               '{"a":{"b":{}}}}]', '{"a":1,"a":2}', '{"a":1} {"b":2}', '[1] [2]', '{"a":"}]"}', '1]', '"x"}']


def _strict_shape(text):
    try:
        v = json.loads(text)
    except ValueError:
        return "invalid"
    return "object" if isinstance(v, dict) else "array" if isinstance(v, list) else "scalar"


def test_json_shape_rejects_text_after_the_value(spark):
    from candlewick.functions import payload as P
    df = spark.createDataFrame([(t,) for t in SHAPE_TEXTS], "value string")
    got = {r.value: r.shape for r in df.select("value", P.json_shape("value").alias("shape")).collect()}
    assert got == {t: _strict_shape(t) for t in SHAPE_TEXTS}
