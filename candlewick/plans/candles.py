"""Candles and ticker statistics rebuilt from stored trades, roll-ups and gaps.

The feed delivers candles and 24-hour statistics ready-made; these jobs
recompute them from trades so the received values can be checked, and roll
closed candles up to coarser intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators import specs as S
from candlewick.operators import stored as ST
from candlewick.plans.charts import KLINES_CTE, TRADES_CTE, _klines, _trades, closed_candles_cte


def bucket(ts: Column, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` holding ``ts``."""
    us = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(us)).cast("bigint") * F.lit(us))


def candles_from_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute OHLC candles per symbol built from stored trades."""
    t = _trades(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("ts").isNotNull() & F.col("price").isNotNull())
    return (t.groupBy(F.col("sym").alias("Symbol"), F.date_trunc("minute", "ts").alias("start"))
             .agg(*ST.ohlc(F.col("ts"), with_quote=True, with_ids=True)))


def candle_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed one-minute candles rolled up into five-minute candles per symbol."""
    c = ST.closed_candles(_klines(spark, base_dir), "1m").filter(
        F.col("Open_price").isNotNull() & F.col("Close_price").isNotNull()
        & F.col("High_price").isNotNull() & F.col("Low_price").isNotNull())
    g = c.groupBy(F.col("sym").alias("Symbol"), bucket(F.col("start"), 300).alias("start_5m")).agg(
        F.min_by("Open_price", "start").alias("open"),
        F.max("High_price").alias("high"), F.min("Low_price").alias("low"),
        F.max_by("Close_price", "start").alias("close"),
        F.sum(F.coalesce(F.col("Base_asset_volume"), F.lit(0.0))).alias("volume"),
        F.sum("Number_of_trades").alias("trades"),
        F.count(F.lit(1)).cast("int").alias("parts"))
    return g.select("Symbol", F.col("start_5m").alias("start"), "open", "high", "low", "close",
                    "volume", "trades", "parts", (F.col("parts") == 5).alias("complete"))


def candle_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing candle periods per symbol and interval between the first and last stored candle."""
    k = _klines(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("start").isNotNull()
        & F.col("interval").isin(list(S.INTERVAL_MINUTES)))
    starts = k.select("sym", "interval", "start").distinct()
    minutes = F.lit(None).cast("bigint")
    for name, m in S.INTERVAL_MINUTES.items():
        minutes = F.when(F.col("interval") == name, F.lit(m)).otherwise(minutes)
    # One row per distinct candle start; a symbol-interval holds at most one row per period.
    w = Window.partitionBy("sym", "interval").orderBy("start")
    step_us = minutes * F.lit(60_000_000)
    pairs = starts.select("sym", "interval", "start", F.lead("start").over(w).alias("next"),
                          step_us.alias("L"))
    diff = F.unix_micros("next") - F.unix_micros("start")
    gaps = pairs.filter(F.col("next").isNotNull() & (diff > F.col("L")))
    return gaps.select(
        F.col("sym").alias("Symbol"), F.col("interval").alias("Time_interval"),
        F.timestamp_micros(F.unix_micros("start") + F.col("L")).alias("gap_start"),
        F.timestamp_micros(F.unix_micros("next") - F.col("L")).alias("gap_end"),
        (F.floor(diff / F.col("L")) - 1).cast("bigint").alias("missing"))


def candle_vs_trade_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed one-minute candles against candles rebuilt from trades, per symbol and minute."""
    c = ST.closed_candles(_klines(spark, base_dir), "1m").select(
        F.col("sym").alias("Symbol"), "start", F.col("Number_of_trades").alias("candle_trades"),
        F.col("Base_asset_volume").alias("candle_volume"))
    t = _trades(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("ts").isNotNull() & F.col("qty").isNotNull())
    tr = (t.groupBy(F.col("sym").alias("Symbol"), F.date_trunc("minute", "ts").alias("start"))
           .agg(F.count(F.lit(1)).alias("trade_rows"), F.sum("qty").alias("trade_volume")))
    j = c.join(tr, ["Symbol", "start"], "full_outer")
    return j.select("Symbol", "start", "candle_trades", "trade_rows", "candle_volume", "trade_volume")


def ticker_from_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling 24-hour ticker statistics per symbol at each whole UTC hour.

    Trades are first reduced to hourly partial statistics (with the ordering
    keys of their first and last trade).  Each hourly partial then feeds the 24
    hours whose window ``[H - 24h, H)`` contains it, and the partials are merged
    per (symbol, H).  Work grows with symbols x hours, never with trades per window.
    """
    t = _trades(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("ts").isNotNull() & F.col("price").isNotNull())
    hourly = t.groupBy("sym", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.min(ST.open_key()).alias("ok"), F.min_by("price", ST.open_key()).alias("open"),
        F.max(ST.close_key()).alias("ck"), F.max_by("price", ST.close_key()).alias("close"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("qty").alias("volume"), F.sum(F.col("price") * F.col("qty")).alias("quote_volume"),
        F.count(F.lit(1)).alias("trades"))
    fed = hourly.select("*", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("_k")).select(
        "*", F.timestamp_micros(F.unix_micros("hour") + F.col("_k") * F.lit(3_600_000_000)).alias("H"))
    g = fed.groupBy("sym", "H").agg(
        F.min_by("open", "ok").alias("open"), F.max_by("close", "ck").alias("close"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("quote_volume").alias("quote_volume"),
        F.sum("trades").alias("trades"))
    change = F.col("close") - F.col("open")
    return g.select(
        F.col("sym").alias("Symbol"), "H", "open", "close", "high", "low", "volume", "quote_volume",
        F.col("trades").cast("bigint").alias("trades"), change.alias("change"),
        (F.try_divide(change, F.col("open")) * F.lit(100.0)).alias("change_percent"),
        F.when(F.col("volume") != 0, F.col("quote_volume") / F.col("volume")).alias("vwap"))


# --- the same results in SQL (DuckDB, tables registered as views under their names)

MINUTE_CANDLES_FROM_TRADES_SQL = f"""
WITH {TRADES_CTE}
SELECT sym AS Symbol, date_trunc('minute', ts) AS start,
       first(price ORDER BY ts, agg_id ASC NULLS LAST, price) AS open,
       max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, agg_id DESC NULLS LAST, price DESC) AS close,
       coalesce(sum(qty), 0) AS volume, coalesce(sum(price * qty), 0) AS quote_volume,
       count(*) AS trades, min(first_id) AS first_trade_id, max(last_id) AS last_trade_id
FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
"""

FIVE_MINUTE_ROLLUP_SQL = f"""
WITH {KLINES_CTE}, {closed_candles_cte('1m')}
SELECT sym AS Symbol, time_bucket(INTERVAL 5 MINUTES, start) AS start,
       first(o ORDER BY start) AS open, max(h) AS high, min(l) AS low,
       first(c ORDER BY start DESC) AS close, sum(coalesce(v, 0)) AS volume, sum(n) AS trades,
       count(*) AS parts, count(*) = 5 AS complete
FROM cc WHERE o IS NOT NULL AND c IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL
GROUP BY sym, time_bucket(INTERVAL 5 MINUTES, start)
"""

CANDLE_GAPS_SQL = f"""
WITH {KLINES_CTE},
s AS (SELECT DISTINCT sym, "interval", start FROM k
      WHERE sym IS NOT NULL AND start IS NOT NULL AND "interval" IN ('1m','5m','15m','1h','4h','1d')),
p AS (SELECT sym, "interval", start, lead(start) OVER (PARTITION BY sym, "interval" ORDER BY start) AS nxt,
             CASE "interval" WHEN '1m' THEN 1 WHEN '5m' THEN 5 WHEN '15m' THEN 15 WHEN '1h' THEN 60
                             WHEN '4h' THEN 240 ELSE 1440 END AS mins
      FROM s)
SELECT sym AS Symbol, "interval" AS Time_interval, start + to_minutes(mins) AS gap_start,
       nxt - to_minutes(mins) AS gap_end,
       (floor((epoch(nxt) - epoch(start)) / 60 / mins) - 1)::BIGINT AS missing
FROM p WHERE nxt IS NOT NULL AND (epoch(nxt) - epoch(start)) / 60 > mins
"""

CANDLE_TRADE_RECONCILE_SQL = f"""
WITH {KLINES_CTE}, {closed_candles_cte('1m')}, {TRADES_CTE},
tr AS (SELECT sym, date_trunc('minute', ts) AS start, count(*) AS trade_rows, sum(qty) AS trade_volume
       FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL AND qty IS NOT NULL GROUP BY ALL)
SELECT coalesce(cc.sym, tr.sym) AS Symbol, coalesce(cc.start, tr.start) AS start,
       cc.n AS candle_trades, tr.trade_rows, cc.v AS candle_volume, tr.trade_volume
FROM cc FULL OUTER JOIN tr ON cc.sym = tr.sym AND cc.start = tr.start
"""

ROLLING_TICKER_FROM_TRADES_SQL = f"""
WITH {TRADES_CTE},
b AS (SELECT * FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL),
hs AS (SELECT DISTINCT sym, date_trunc('hour', ts) + to_hours(r.k) AS H FROM b, range(1, 25) r(k)),
w AS (
  SELECT hs.sym, hs.H,
         first(b.price ORDER BY b.ts, b.agg_id ASC NULLS LAST, b.price) AS open,
         first(b.price ORDER BY b.ts DESC, b.agg_id DESC NULLS LAST, b.price DESC) AS close,
         max(b.price) AS high, min(b.price) AS low, sum(b.qty) AS volume,
         sum(b.price * b.qty) AS quote_volume, count(*) AS trades
  FROM hs JOIN b ON b.sym = hs.sym AND b.ts >= hs.H - INTERVAL 24 HOURS AND b.ts < hs.H
  GROUP BY hs.sym, hs.H)
SELECT sym AS Symbol, H, open, close, high, low, volume, quote_volume, trades,
       close - open AS change, (close - open) / open * 100 AS change_percent,
       CASE WHEN volume <> 0 THEN quote_volume / volume END AS vwap
FROM w
"""
