"""Hand-written frames with known routes, reasons, subscriptions and decoded values."""

import datetime as dt

from pyspark.sql import functions as F

from candlewick.plans import feed

# Frames made up for this test: the feed's message shapes with invented values.
FRAMES = [
    '{"e":"aggTrade","E":1704067259999,"s":"BTCUSDT","a":7000000001,"p":"43250.12","q":"0.015","i":5000000000,"I":5000000002,"t":1704067259870}',
    '{"e":"aggTrade","E":1704067259999,"s":"BTCUSDT","a":7000000001,"p":"43250.12","q":"0.015","i":5000000000,"I":5000000002,"t":1704067259870}',
    '{"e":"aggTrade","E":1704067260000,"s":"ETHUSDT","a":11,"p":"2300.5","q":"2","i":21,"I":21,"t":1704067260000,"extra":true}',
    '{"e":"aggTrade","E":1704067261000,"s":"ETHUSDT","a":12,"p":"abc","i":22,"I":22,"t":1704067261000}',
    '{"e":"aggTrade","E":1704067262000,"s":"SOLUSDT","a":1,"p":"101.25","q":"4","i":1,"I":1,"t":1704067262000}',
    '{"e":"kline","E":1704067230000,"s":"BTCUSDT","k":{"t":1704067200000,"T":1704067259999,"r":"1m","i":1,"I":2,"o":"100","c":"102","h":"102","l":"100","v":"2","n":2,"x":false,"V":"202","b":"1","B":"102"}}',
    '{"e":"kline","E":1704067260001,"s":"BTCUSDT","k":{"t":1704067200000,"T":1704067259999,"r":"1m","i":1,"I":4,"o":"100","c":"101","h":"102","l":"99","v":"5","n":4,"x":true,"V":"503","b":"3","B":"304"}}',
    '{"e":"kline","E":1704067500001,"s":"ETHUSDT","k":{"t":1704067200000,"T":1704067499999,"r":"5m","i":9,"I":9,"o":"20","c":"20","h":"20","l":"20","v":"1","n":1,"x":true,"V":"20","b":"0","B":"0"}}',
    '{"e":"kline","E":1704067500002,"s":"BTCUSDT","k":{"t":1704067200000,"T":1704067499999,"r":"5m"}}',
    '[{"E":1704153600123,"s":"BTCUSDT","t":1704067200000,"T":1704153599999,"i":5000000000,"I":5000000009,"p":"110","q":"0.5","o":"100","h":"120","l":"90","d":"10","D":"10.00","w":"100","v":"123456789.0123","V":"12345678901.23","n":10},{"E":1704153600123,"s":"ETHUSDT","t":1704067200000,"T":1704153599999,"i":1,"I":4,"p":"19","q":"1","o":"20","h":"21","l":"18","d":"-1","D":"-5.00","w":"19.5","v":"4","V":"78","n":4}]',
    '[]',
    '{"id":1}',
    '{"e":"other","s":"BTCUSDT"}',
    '{"e":"AGGTRADE","s":"BTCUSDT"}',
    '{"e":"aggTrade","E":',
    '42',
]
SUBSCRIPTIONS = [("ticker", None, None), ("trade", "btcusdt", None), ("trade", "ethusdt", None),
                 ("candle", "btcusdt", "1m"), ("candle", "ethusdt", "5m")]
KEYS = {"aggtrade": [("E", "Event_time"), ("s", "Symbol"), ("a", "Aggregate_trade_ID"), ("p", "Price"),
                     ("q", "Quantity"), ("i", "First_trade_ID"), ("I", "Last_trade_ID"), ("t", "Trade_time")]}


def _land(spark, folder):
    t0 = dt.datetime(2024, 1, 2)
    rows = [(i + 1, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(FRAMES)]
    spark.createDataFrame(rows, "frame_id bigint, received_at timestamp, value string").coalesce(1) \
        .write.parquet(f"{folder}/feed_frames.parquet")
    spark.createDataFrame(SUBSCRIPTIONS, "kind string, symbol string, interval string") \
        .write.parquet(f"{folder}/subscriptions.parquet")
    renames = [(m, pos + 1, f'"{w}"\\s*:', f'"{c}":') for m, pairs in KEYS.items() for pos, (w, c) in enumerate(pairs)]
    spark.createDataFrame(renames, "map_name string, position int, pattern string, replacement string") \
        .write.parquet(f"{folder}/key_renames.parquet")


def test_routes_reasons_and_subscriptions(spark, scratch):
    _land(spark, scratch)
    routes = {r.frame_id: r.route for r in feed.route_frames(spark, scratch).collect()}
    assert [routes[i] for i in range(1, 17)] == ["trade"] * 5 + ["candle"] * 4 + ["ticker"] * 2 + ["unrouted"] * 5
    reasons = {r.frame_id: r.reason for r in feed.route_unrouted(spark, scratch).collect()}
    assert reasons == {12: "no_kind", 13: "unknown_kind", 14: "unknown_kind", 15: "invalid_json", 16: "scalar"}
    kept = {r.frame_id for r in feed.subscription_filter(spark, scratch).collect()}
    assert kept == {1, 2, 3, 4, 6, 7, 8, 10, 11}
    cover = {(r.kind, r.symbol, r.interval): r.frames for r in feed.subscription_coverage(spark, scratch).collect()}
    assert cover == {("ticker", None, None): 2, ("trade", "btcusdt", None): 2, ("trade", "ethusdt", None): 2,
                     ("candle", "btcusdt", "1m"): 2, ("candle", "ethusdt", "5m"): 1}


def test_feed_to_trade_table(spark, scratch):
    _land(spark, scratch)
    rows = {r.frame_id: r for r in feed.feed_to_trade_table(spark, scratch).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert str(rows[1].Price) == "43250.12000000" and rows[1].Aggregate_trade_ID == 7000000001
    assert rows[4].Price is None and rows[4].Quantity is None
    assert rows[1].Event_time == dt.datetime(2024, 1, 1, 0, 0, 59, 999000)


def test_late_frames(spark, scratch):
    _land(spark, scratch)
    late = feed.late_frame_report(spark, scratch)
    # Frames were landed on 2024-01-02, about a day after their event times.
    assert {r.frame_id for r in late.collect()} == {1, 2, 3, 4, 5, 6, 7, 8, 9}
    assert late.filter(F.col("lag_ms") <= 60000).count() == 0
