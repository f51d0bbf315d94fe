"""Shared transforms over the stored (landed) trade, candle and ticker tables.

Stored tables keep the legacy types: time as UTC text, prices as 32-bit
floats, symbols as received.  These helpers put rows into a comparable form
(timestamps, doubles, trimmed upper-case symbols) and pick representative
rows with ``min_by``/``max_by`` over an ordering struct, which aggregates
partially on the map side instead of sorting whole groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import values as V

TRADE_COLUMNS = ("Event_time", "Aggregate_trade_ID", "Symbol", "Price", "Quantity",
                 "First_trade_ID", "Last_trade_ID", "Trade_time")


def trades(df: DataFrame, distinct: bool = True) -> DataFrame:
    """Stored trades with ``sym``, ``ts`` (trade time), ``ets`` (event time),
    ``price``/``qty`` as doubles and ``agg_id``.  With ``distinct``, rows
    identical in all stored columns count once."""
    base = df.select(*TRADE_COLUMNS)
    if distinct:
        base = base.distinct()
    return base.select(
        V.norm_symbol("Symbol").alias("sym"),
        V.parse_time_text("Trade_time").alias("ts"),
        V.parse_time_text("Event_time").alias("ets"),
        F.col("Price").cast("double").alias("price"),
        F.col("Quantity").cast("double").alias("qty"),
        F.col("Aggregate_trade_ID").alias("agg_id"),
        F.col("First_trade_ID").alias("first_id"),
        F.col("Last_trade_ID").alias("last_id"),
    )


def open_key() -> Column:
    """Ordering for the first trade of a period: time, then id (NULL last), then price."""
    return F.struct(F.col("ts"), F.col("agg_id").isNull(), F.col("agg_id"), F.col("price"))


def close_key() -> Column:
    """Ordering for the last trade of a period: time, then id (NULL first), then price."""
    return F.struct(F.col("ts"), F.col("agg_id").isNotNull(), F.col("agg_id"), F.col("price"))


def ohlc(period: Column, with_quote: bool = False, with_ids: bool = False) -> list[Column]:
    """Aggregate expressions for an OHLC bar over trades grouped by ``period``."""
    aggs = [
        F.min_by("price", open_key()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", close_key()).alias("close"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("volume"),
    ]
    if with_quote:
        aggs.append(F.coalesce(F.sum(F.col("price") * F.col("qty")), F.lit(0.0)).alias("quote_volume"))
    aggs.append(F.count(F.lit(1)).alias("trades"))
    if with_ids:
        aggs += [F.min("first_id").alias("first_trade_id"), F.max("last_id").alias("last_trade_id")]
    return aggs


def klines(df: DataFrame) -> DataFrame:
    """Stored candle updates with normalised symbol, parsed times and double measures."""
    return df.select(
        V.norm_symbol("Symbol").alias("sym"),
        F.col("Time_interval").alias("interval"),
        V.parse_time_text("Kline_start_time").alias("start"),
        V.parse_time_text("Kline_close_time").alias("close_time"),
        V.parse_time_text("Event_time").alias("ets"),
        F.col("Is_this_kline_closed").alias("closed"),
        F.col("First_trade_ID").alias("first_id"), F.col("Last_trade_ID").alias("last_id"),
        *[F.col(c).cast("double").alias(c) for c in (
            "Open_price", "Close_price", "High_price", "Low_price", "Base_asset_volume",
            "Number_of_trades", "Quote_asset_volume", "Taker_buy_base_asset_volume",
            "Taker_buy_quote_asset_volume")],
    )


def closed_candles(k: DataFrame, interval: str) -> DataFrame:
    """One row per closed candle of ``interval``: the chosen closed update.

    Among a candle's closed rows the latest event time wins, then the largest
    trade count, close, high and base volume.
    """
    rows = k.filter((F.col("interval") == interval) & F.col("sym").isNotNull()
                    & F.col("start").isNotNull() & (F.col("closed") == F.lit(True)))
    order = F.struct("ets", "Number_of_trades", "Close_price", "High_price", "Base_asset_volume")
    payload = F.struct("Open_price", "High_price", "Low_price", "Close_price",
                       "Base_asset_volume", "Number_of_trades")
    chosen = rows.groupBy("sym", "interval", "start").agg(F.max_by(payload, order).alias("c"))
    return chosen.select("sym", "interval", "start", "c.*")


def tickers(df: DataFrame) -> DataFrame:
    """Stored ticker statistics with normalised symbol, parsed times and doubles."""
    return df.select(
        V.norm_symbol("Symbol").alias("sym"),
        V.parse_time_text("Event_time").alias("ets"),
        V.parse_time_text("Statistics_open_time").alias("open_time"),
        V.parse_time_text("Statistics_close_time").alias("close_time"),
        F.col("First_trade_ID").alias("first_id"), F.col("Last_trade_ID").alias("last_id"),
        F.col("Total_number_of_trades").alias("n_trades"),
        *[F.col(c).cast("double").alias(c) for c in (
            "Last_price", "Open_price", "High_price", "Low_price", "Weighted_average_price",
            "Price_change", "Price_change_percent", "Last_quantity",
            "Total_traded_base_asset_volume", "Total_traded_quote_asset_volume")],
    )
