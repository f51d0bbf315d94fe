"""Stateful streaming pipelines: live charts, latest state per key, streaming
candles and de-duplication.

State is always bounded: windowed aggregates drop windows once the watermark
passes them, per-key "latest" state holds one row per key, and
de-duplication forgets ids older than its horizon.  Results that change go to
a keyed upsert table (:mod:`candlewick.sinks.keyed`), which keeps the newest
version of each key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlewick.functions import values as V
from candlewick.operators import stored as ST


def live_minute_counts(trades: DataFrame, lateness: str = "4 hours") -> DataFrame:
    """Per-minute trade counts and volume per symbol from a stream of stored trade rows."""
    rows = trades.select(V.norm_symbol("Symbol").alias("Symbol"),
                         V.parse_time_text("Trade_time").alias("ts"),
                         F.col("Quantity").cast("double").alias("qty")).filter(
        F.col("Symbol").isNotNull() & F.col("ts").isNotNull())
    return (rows.withWatermark("ts", lateness)
                .groupBy("Symbol", F.window("ts", "1 minute"))
                .agg(F.count(F.lit(1)).alias("trades"), F.sum("qty").alias("volume"))
                .select("Symbol", F.col("window.start").alias("window_start"), "trades", "volume"))


def latest_ticker(tickers: DataFrame) -> DataFrame:
    """Latest statistics per symbol from a stream of stored ticker rows (one state row per symbol)."""
    t = ST.tickers(tickers).filter(F.col("sym").isNotNull() & F.col("ets").isNotNull())
    order = F.struct("ets", "close_time", "Last_price", "Price_change_percent",
                     "Total_traded_quote_asset_volume")
    payload = F.struct(F.col("ets").alias("Event_time"), "Last_price", "Price_change_percent",
                       "Total_traded_quote_asset_volume")
    return (t.groupBy(F.col("sym").alias("Symbol")).agg(F.max_by(payload, order).alias("r"))
             .select("Symbol", "r.*"))


CANDLE_KEYS = ["Symbol", "Time_interval", "Kline_start_time"]


def candle_state(candles: DataFrame, columns: list[str]) -> DataFrame:
    """Greatest update per candle (by Event_time, closed flag, then every column; NULL smallest)."""
    rows = candles.filter(F.col("Symbol").isNotNull() & F.col("Time_interval").isNotNull()
                          & F.col("Kline_start_time").isNotNull())
    rest = [c for c in columns if c not in ("Event_time", "Is_this_kline_closed")]
    order = F.struct("Event_time", "Is_this_kline_closed", *rest)
    value_cols = [c for c in columns if c not in CANDLE_KEYS]
    return (rows.groupBy(*CANDLE_KEYS).agg(F.max_by(F.struct(*value_cols), order).alias("v"))
                .select(*CANDLE_KEYS, "v.*").select(*columns))


def minute_candles(decoded_trades: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """One-minute candles from a stream of decoded (exact) trades, with bounded lateness."""
    t = decoded_trades.filter(F.col("Symbol").isNotNull() & F.col("Trade_time").isNotNull()
                              & F.col("Price").isNotNull())
    open_key = F.struct(F.col("Trade_time"), F.col("Aggregate_trade_ID").isNull(),
                        F.col("Aggregate_trade_ID"), F.col("Price"))
    close_key = F.struct(F.col("Trade_time"), F.col("Aggregate_trade_ID").isNotNull(),
                         F.col("Aggregate_trade_ID"), F.col("Price"))
    return (t.withWatermark("Trade_time", lateness)
             .groupBy("Symbol", F.window("Trade_time", "1 minute"))
             .agg(F.min_by("Price", open_key).alias("open"), F.max("Price").alias("high"),
                  F.min("Price").alias("low"), F.max_by("Price", close_key).alias("close"),
                  F.sum("Quantity").cast("decimal(38,8)").alias("volume"),
                  F.count(F.lit(1)).alias("trades"))
             .select("Symbol", F.col("window.start").alias("start"), "open", "high", "low", "close",
                     "volume", "trades"))


def dedup_trade_stream(trades: DataFrame, horizon: str = "1 hour") -> DataFrame:
    """Drop repeated trades (same symbol and aggregate trade id) that arrive within ``horizon``.

    State holds the ids that arrived within the horizon.  It is measured on arrival,
    not on trade time, so a trade that comes late but was never seen is kept.  A row
    without a symbol or a trade id cannot be recognised as a repeat and passes through.
    """
    rows = trades.select(*ST.TRADE_COLUMNS).withColumns(
        {"_sym": V.norm_symbol("Symbol"), "_arrived": F.current_timestamp()})
    complete = F.col("_sym").isNotNull() & F.col("Aggregate_trade_ID").isNotNull()
    deduped = (rows.filter(complete).withWatermark("_arrived", horizon)
                   .dropDuplicatesWithinWatermark(["_sym", "Aggregate_trade_ID"]))
    return deduped.drop("_sym", "_arrived").unionByName(rows.filter(~complete).drop("_sym", "_arrived"))


ALERT_SCHEMA = "Symbol string, hour timestamp, low double, high double"
#: Inside Python an hour is its first second since 1970: pandas has no time before 1677 or after 2262.
_RANGE_SCHEMA = "Symbol string, hour long, low double, high double"


def _batch_ranges(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield rows.groupby(["Symbol", "hour"], as_index=False).agg(low=("price", "min"), high=("price", "max"))


def price_alerts(trades: DataFrame, swing: float = 1.05) -> DataFrame:
    """One row per symbol and hour, sent in the batch in which its highest price reaches ``swing`` times the lowest.

    State is the price range of every symbol and hour seen and whether its alert was sent,
    the hours of a day side by side.  It is never dropped, so late rows count.  Rows are
    reduced to ranges before they are dealt out, which keeps a symbol with most of the
    trades light.
    """
    rows = trades.select(V.norm_symbol("Symbol").alias("Symbol"), F.unix_seconds(F.date_trunc("hour", V.parse_time_text("Trade_time"))).alias("hour"),
                         F.col("Price").cast("double").alias("price")).where("Symbol IS NOT NULL AND hour IS NOT NULL AND price > 0")

    def send(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        lows, highs, sent = map(list, state.get) if state.exists else ([float("inf")] * 24, [0.0] * 24, [False] * 24)
        alerts = []
        for hour, ranges in pd.concat(parts).groupby("hour"):
            n = hour // 3600 % 24
            lows[n], highs[n] = min(lows[n], float(ranges["low"].min())), max(highs[n], float(ranges["high"].max()))
            if not sent[n] and highs[n] >= swing * lows[n]:
                sent[n] = True
                alerts.append((key[0], hour, lows[n], highs[n]))
        state.update((lows, highs, sent))
        if alerts:
            yield pd.DataFrame(alerts, columns=["Symbol", "hour", "low", "high"])

    ranges = rows.mapInPandas(_batch_ranges, _RANGE_SCHEMA).withColumn("day", F.floor(F.col("hour") / 86400))
    alerts = ranges.groupBy("Symbol", "day").applyInPandasWithState(
        send, _RANGE_SCHEMA, "lows array<double>, highs array<double>, sent array<boolean>", "append", GroupStateTimeout.NoTimeout)
    return alerts.withColumn("hour", F.timestamp_seconds("hour"))
