"""Routing, payload-shape and envelope jobs against plain-Python results."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest

from candlewick.plans import decoding, feed, topics
from candlewick.sources import keymaps, tables
from tests import plain_decoder as ref
from tests.helpers import assert_same, rows_of, spark_rows

SCALES = ["sf0.001", "odd"]


def _base(data_root, scale):
    base = os.path.join(data_root, scale)
    return base if os.path.isdir(base) else os.path.join(os.path.dirname(data_root.rstrip("/")), scale)


def route_of(text):
    kind, v = ref.loads(text)
    if kind == "object" and isinstance(v.get("e"), str):
        if v["e"] == "aggTrade":
            return "trade"
        if v["e"] == "kline":
            return "candle"
    if kind == "array":
        return "ticker"
    return "unrouted"


def reason_of(text):
    kind, v = ref.loads(text)
    if kind == "invalid":
        return "invalid_json"
    if kind == "scalar":
        return "scalar"
    if kind == "object" and "e" not in v:
        return "no_kind"
    return "unknown_kind"


def frames(spark, base):
    return tables.read_table(spark, base, "feed_frames").collect()


def records(spark, base, topic=None):
    df = tables.read_table(spark, base, "topic_records")
    if topic:
        df = df.filter(df.topic == topic)
    return df.collect()


@pytest.mark.parametrize("scale", SCALES)
def test_routes_and_dead_letters(spark, data_root, scale):
    base = _base(data_root, scale)
    fr = frames(spark, base)
    assert_same(spark_rows(feed.route_frames(spark, base)),
                rows_of([(f.frame_id, route_of(f.value)) for f in fr]), "route_frames")
    want = [(f.frame_id, f.value, reason_of(f.value)) for f in fr if route_of(f.value) == "unrouted"]
    assert_same(spark_rows(feed.route_unrouted(spark, base)), rows_of(want), "route_unrouted")


def _frame_symbols(text):
    kind, v = ref.loads(text)
    if kind == "array":
        return [e["s"].strip().upper() for e in v if isinstance(e, dict) and isinstance(e.get("s"), str)]
    if kind == "object" and isinstance(v.get("s"), str):
        return [v["s"].strip().upper()]
    return []


def _matches(sub, route, text):
    kind, sym, interval = sub
    if kind != route:
        return False
    if sym is not None and sym.strip().upper() not in _frame_symbols(text):
        return False
    if route == "candle" and interval is not None:
        _, v = ref.loads(text)
        k = v.get("k") if isinstance(v, dict) else None
        r = k.get("r") if isinstance(k, dict) else None
        if not isinstance(r, str) or r != interval:
            return False
    return True


@pytest.mark.parametrize("scale", SCALES)
def test_subscriptions(spark, data_root, scale):
    base = _base(data_root, scale)
    subs = [(r.kind, r.symbol, r.interval) for r in tables.read_table(spark, base, "subscriptions").collect()]
    fr = [(f.frame_id, route_of(f.value), f.value) for f in frames(spark, base)]
    kept = [(i, route) for i, route, text in fr if route != "unrouted" and any(_matches(s, route, text) for s in subs)]
    assert_same(spark_rows(feed.subscription_filter(spark, base)), rows_of(kept), "subscription_filter")
    cover = [(s[0], s[1], s[2], sum(1 for _, route, text in fr if route != "unrouted" and _matches(s, route, text)))
             for s in set(subs)]
    assert_same(spark_rows(feed.subscription_coverage(spark, base)), rows_of(cover), "subscription_coverage")


@pytest.mark.parametrize("scale", SCALES)
def test_payload_shapes(spark, data_root, scale):
    base = _base(data_root, scale)
    recs = records(spark, base)
    want = []
    for r in recs:
        kind, v = ref.loads(ref.payload_text(r.value))
        e = v.get("e") if kind == "object" and isinstance(v.get("e"), str) else None
        want.append((r.topic, r.partition, r.offset, kind, e, len(v) if kind == "array" else None))
    assert_same(spark_rows(decoding.parse_json(spark, base)), rows_of(want), "parse_json")
    rejects = []
    for r in recs:
        if r.topic not in ("mkt.aggtrade", "mkt.kline", "mkt.ticker.arr"):
            continue
        kind, _ = ref.loads(ref.payload_text(r.value))
        expected = "array" if r.topic == "mkt.ticker.arr" else "object"
        if kind != expected:
            rejects.append((r.topic, r.partition, r.offset, "invalid_json" if kind == "invalid" else "wrong_shape"))
    assert_same(spark_rows(decoding.parse_rejects(spark, base)), rows_of(rejects), "parse_rejects")


@pytest.mark.parametrize("scale", SCALES)
def test_explode_rename_replace(spark, data_root, scale):
    base = _base(data_root, scale)
    want = []
    for r in records(spark, base, "mkt.ticker.arr"):
        kind, v = ref.loads(ref.payload_text(r.value))
        if kind != "array":
            continue
        for pos, e in enumerate(v):
            s = e.get("s") if isinstance(e, dict) and isinstance(e.get("s"), str) else None
            ev = e.get("E") if isinstance(e, dict) else None
            ev = ev if isinstance(ev, int) and not isinstance(ev, bool) and -(2 ** 63) <= ev < 2 ** 63 else None
            want.append((r.partition, r.offset, pos, s, ev))
    assert_same(spark_rows(decoding.explode_array(spark, base)), rows_of(want), "explode_array")

    km = keymaps.read_key_maps(spark, tables.table_path(base, "key_renames"))
    rules = keymaps.rewrite_rules(km, "aggtrade")
    keys = keymaps.key_pairs(rules)
    trades = records(spark, base, "mkt.aggtrade")
    cols = ["Event_time", "Aggregate_trade_ID", "Symbol", "Price", "Quantity", "First_trade_ID",
            "Last_trade_ID", "Trade_time"]
    renamed = []
    texts = []
    for r in trades:
        text = ref.payload_text(r.value)
        kind, v = ref.loads(text)
        written = {}
        if kind == "object":
            # Numbers exactly as written: parse them as their source text.
            raw = json.loads(text, parse_float=ref.Written, parse_int=ref.Written)
            written = {k: x for k, x in raw.items() if isinstance(x, ref.Written)}
        renamed.append((r.partition, r.offset,
                        *[(str(written[keys[c]]) if keys[c] in written else ref.raw_text(v.get(keys[c])))
                          if kind == "object" else None for c in cols]))
        out = text
        for pattern, replacement in rules:
            out = re.sub(pattern, lambda m, rep=replacement: rep, out) if out is not None else None
        texts.append((r.partition, r.offset, out))
    assert_same(spark_rows(decoding.rename_keys(spark, base)), rows_of(renamed), "rename_keys")
    assert_same(spark_rows(decoding.replace_text(spark, base)), rows_of(texts), "replace_text")


def _utf8(b):
    if b is None:
        return None
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


@pytest.mark.parametrize("scale", SCALES)
def test_envelopes(spark, data_root, scale):
    base = _base(data_root, scale)
    recs = records(spark, base)
    want = [(bytes(r.value).decode("utf-8") if _utf8(r.value) else None, _utf8(r.value), r.topic, r.partition,
             r.key, r.offset) for r in recs]
    assert_same(spark_rows(topics.envelope_inspect(spark, base)), rows_of(want), "envelope_inspect")
    bad = [(r.topic, r.partition, r.offset, len(r.value)) for r in recs if r.value is not None and not _utf8(r.value)]
    assert_same(spark_rows(topics.utf8_payload_check(spark, base)), rows_of(bad), "utf8_payload_check")
    keyed = []
    for r in recs:
        if r.topic != "mkt.aggtrade":
            continue
        key = None
        if _utf8(r.value):
            kind, v = ref.loads(bytes(r.value).decode("utf-8"))
            if kind == "object" and isinstance(v.get("s"), str):
                key = v["s"].encode("utf-8")
        keyed.append((r.partition, r.offset, key, r.value))
    assert_same(spark_rows(topics.republish_keyed_by_symbol(spark, base)), rows_of(keyed), "republish")


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_lag(spark, data_root, scale):
    base = _base(data_root, scale)
    groups = {}
    for r in records(spark, base):
        kind, v = ref.loads(ref.payload_text(r.value))
        e = v.get("E") if kind == "object" else None
        if not isinstance(e, int) or isinstance(e, bool):
            continue
        ts = r.timestamp
        ms = int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if ts.tzinfo is None else int(ts.timestamp() * 1000)
        ms = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
        lag = ms - e
        key = (r.topic, ts.replace(minute=0, second=0, microsecond=0))
        groups.setdefault(key, []).append(lag)
    want = [(t, h, len(v), sum(v) / len(v), max(v), sum(1 for x in v if x > 60000)) for (t, h), v in groups.items()]
    assert_same(spark_rows(topics.ingest_lag(spark, base)), rows_of(want), "ingest_lag")


def test_duplicate_free_routes_count(spark, data_root):
    base = _base(data_root, "sf0.001")
    counts = Counter(r.route for r in feed.route_frames(spark, base).collect())
    assert sum(counts.values()) == tables.read_table(spark, base, "feed_frames").count()
