"""Chart datasets over the stored trade, candle and ticker tables.

These are the series behind the price dashboards: raw price points, OHLC bars
by hour or minute, volume-weighted prices, daily summaries and the latest
ticker statistics.  All of them aggregate with partial (map-side) aggregation
on the way into one shuffle keyed by symbol and period.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions import values as V
from candlewick.operators import stored as ST
from candlewick.session import prepare
from candlewick.sources import tables


def _trades(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    prepare(spark)
    return ST.trades(tables.read_table(spark, base_dir, "agg_trades"), distinct)


def _klines(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return ST.klines(tables.read_table(spark, base_dir, "klines"))


def _tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return ST.tickers(tables.read_table(spark, base_dir, "ticker_stats"))


def price_series(spark: SparkSession, base_dir: str, symbol: str = "ORBUSDT",
                 start: str = "2026-02-05 00:00:00", end: str = "2026-02-06 00:00:00") -> DataFrame:
    """Price against time for one symbol over ``[start, end)`` (UTC), ordered by time.

    Stored time text has a fixed width, so its text order is time order: the
    range is first applied to the text column, where Parquet can prune row
    groups, and then exactly on the parsed time.
    """
    prepare(spark)
    lo = datetime.fromisoformat(start)
    hi = datetime.fromisoformat(end)
    raw = tables.read_table(spark, base_dir, "agg_trades").select("Symbol", "Price", "Trade_time")
    pruned = raw.filter((F.col("Trade_time") >= lo.strftime("%Y-%m-%d %H:%M:%S.000"))
                        & (F.col("Trade_time") <= hi.strftime("%Y-%m-%d %H:%M:%S.000")))
    t = pruned.select(V.norm_symbol("Symbol").alias("sym"),
                      V.parse_time_text("Trade_time").alias("time"),
                      F.col("Price").cast("double").alias("price"))
    return (t.filter((F.col("sym") == symbol.strip().upper()) & F.col("price").isNotNull()
                     & (F.col("time") >= F.to_timestamp(F.lit(lo.isoformat(sep=" "))))
                     & (F.col("time") < F.to_timestamp(F.lit(hi.isoformat(sep=" ")))))
             .select("time", "price").orderBy("time"))


def chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly OHLC, volume and trade count per symbol from stored trades."""
    t = _trades(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("ts").isNotNull() & F.col("price").isNotNull())
    return (t.groupBy(F.col("sym").alias("Symbol"), F.date_trunc("hour", "ts").alias("hour"))
             .agg(*ST.ohlc(F.col("ts"))))


def vwap_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly volume-weighted average price per symbol."""
    t = _trades(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("ts").isNotNull() & F.col("price").isNotNull()
        & F.col("qty").isNotNull() & (F.col("qty") > 0))
    return (t.groupBy(F.col("sym").alias("Symbol"), F.date_trunc("hour", "ts").alias("hour"))
             .agg(F.sum(F.col("price") * F.col("qty")).alias("_pq"), F.sum("qty").alias("volume"),
                  F.count(F.lit(1)).alias("trades"))
             .select("Symbol", "hour", (F.col("_pq") / F.col("volume")).alias("vwap"), "volume", "trades"))


def daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and UTC day: trades, base and quote volume, high and low."""
    t = _trades(spark, base_dir).filter(F.col("sym").isNotNull() & F.col("ts").isNotNull())
    return (t.groupBy(F.col("sym").alias("Symbol"), F.to_date("ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("trades"), F.sum("qty").alias("volume"),
                  F.sum(F.col("price") * F.col("qty")).alias("quote_volume"),
                  F.max("price").alias("high"), F.min("price").alias("low")))


def symbol_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: trades, first and last trade time, and share of all trades."""
    t = _trades(spark, base_dir).filter(F.col("sym").isNotNull())
    per = t.groupBy(F.col("sym").alias("Symbol")).agg(
        F.count(F.lit(1)).alias("trades"), F.min("ts").alias("first_time"), F.max("ts").alias("last_time"))
    # One row per symbol reaches this window, so one partition holds only the
    # symbols; a scalar subquery instead would re-read the de-duplicated trades.
    total = F.sum("trades").over(Window.partitionBy(F.lit(1)))
    return per.select("Symbol", "trades", "first_time", "last_time",
                      (F.col("trades") / total).cast("double").alias("share"))


def closed_candle_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute closed candles per symbol, one row per candle."""
    c = ST.closed_candles(_klines(spark, base_dir), "1m")
    return c.select(F.col("sym").alias("Symbol"), "start",
                    F.col("Open_price").alias("open"), F.col("High_price").alias("high"),
                    F.col("Low_price").alias("low"), F.col("Close_price").alias("close"),
                    F.col("Base_asset_volume").alias("volume"),
                    F.col("Number_of_trades").try_cast("bigint").alias("trades"))


def moving_average_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """24-hour moving average of hourly closes per symbol, from closed 1h candles."""
    c = ST.closed_candles(_klines(spark, base_dir), "1h").filter(F.col("Close_price").isNotNull())
    secs = F.unix_seconds("start")
    w = Window.partitionBy("sym").orderBy(secs).rangeBetween(-23 * 3600, 0)
    return c.select(F.col("sym").alias("Symbol"), "start", F.col("Close_price").alias("close"),
                    F.avg("Close_price").over(w).alias("ma_24"),
                    F.count(F.lit(1)).over(w).cast("int").alias("n"))


def latest_candle_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest known state of every candle, closed or still running."""
    k = _klines(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("interval").isNotNull() & F.col("start").isNotNull())
    closed_rank = F.when(F.col("closed"), 2).when(~F.col("closed"), 1).otherwise(0)
    order = F.struct(F.col("ets"), closed_rank, F.col("Number_of_trades"), F.col("Close_price"),
                     F.col("High_price"), F.col("Low_price"), F.col("Base_asset_volume"))
    payload = F.struct(F.col("ets").alias("Event_time"), F.col("closed"),
                       F.col("Close_price").alias("close"), F.col("High_price").alias("high"),
                       F.col("Low_price").alias("low"), F.col("Base_asset_volume").alias("volume"),
                       F.col("Number_of_trades"))
    g = k.groupBy("sym", "interval", "start").agg(F.max_by(payload, order).alias("s"),
                                                  F.count(F.lit(1)).alias("updates"))
    return g.select(F.col("sym").alias("Symbol"), F.col("interval").alias("Time_interval"), "start",
                    "s.Event_time", "s.closed", "s.close", "s.high", "s.low", "s.volume",
                    "s.Number_of_trades", "updates")


def missing_candle_closes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candles with running updates but never a closed update."""
    k = _klines(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("interval").isNotNull() & F.col("start").isNotNull())
    g = k.groupBy("sym", "interval", "start").agg(
        F.count(F.lit(1)).alias("updates"), F.max("ets").alias("last_event"),
        F.max(F.when(F.col("closed") == F.lit(True), 1).otherwise(0)).alias("_closed"))
    return g.filter(F.col("_closed") == 0).select(
        F.col("sym").alias("Symbol"), F.col("interval").alias("Time_interval"), "start",
        "updates", "last_event")


def _latest_tickers(t: DataFrame) -> DataFrame:
    rows = t.filter(F.col("sym").isNotNull() & F.col("ets").isNotNull())
    order = F.struct("ets", "close_time", "Last_price", "Price_change_percent",
                     "Total_traded_quote_asset_volume")
    payload = F.struct(F.col("ets").alias("Event_time"), "Last_price", "Price_change_percent",
                       "Total_traded_quote_asset_volume")
    return (rows.groupBy(F.col("sym").alias("Symbol")).agg(F.max_by(payload, order).alias("r"))
                .select("Symbol", "r.*"))


def latest_ticker_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent 24-hour ticker statistics of each symbol."""
    return _latest_tickers(_tickers(spark, base_dir))


def top_movers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the largest 24-hour percent change in the latest snapshot."""
    t = _tickers(spark, base_dir)
    latest = t.agg(F.max("ets").alias("_snap"))
    snap = t.join(F.broadcast(latest), t["ets"] == latest["_snap"], "left_semi")
    per = (snap.filter(F.col("sym").isNotNull() & F.col("Price_change_percent").isNotNull())
               .groupBy("sym")
               .agg(F.max_by(F.struct("Price_change_percent", "Last_price"),
                             F.struct("Price_change_percent", "Last_price")).alias("b"))
               .select(F.col("sym").alias("Symbol"), "b.*"))
    # Top-k is the feature: a distributed take-ordered, then ranks over k rows.
    top = per.orderBy(F.desc("Price_change_percent"), F.asc("Symbol")).limit(k)
    w = Window.orderBy(F.desc("Price_change_percent"), F.asc("Symbol"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Symbol",
                      "Price_change_percent", "Last_price")


def symbol_table_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: stored rows and latest times in the trade, candle and ticker tables.

    Shows symbols that went quiet in one feed while alive in the others (for
    example trades still landing but candles stopped).  Each table is reduced
    to one row per symbol before the three are joined.
    """
    prepare(spark)
    tr = (tables.read_table(spark, base_dir, "agg_trades")
          .select(V.norm_symbol("Symbol").alias("Symbol"), V.parse_time_text("Trade_time").alias("ts"))
          .filter(F.col("Symbol").isNotNull())
          .groupBy("Symbol").agg(F.count(F.lit(1)).alias("trade_rows"), F.max("ts").alias("last_trade")))
    kl = (tables.read_table(spark, base_dir, "klines")
          .select(V.norm_symbol("Symbol").alias("Symbol"), V.parse_time_text("Event_time").alias("ts"))
          .filter(F.col("Symbol").isNotNull())
          .groupBy("Symbol").agg(F.count(F.lit(1)).alias("candle_rows"), F.max("ts").alias("last_candle")))
    tk = (tables.read_table(spark, base_dir, "ticker_stats")
          .select(V.norm_symbol("Symbol").alias("Symbol"), V.parse_time_text("Event_time").alias("ts"))
          .filter(F.col("Symbol").isNotNull())
          .groupBy("Symbol").agg(F.count(F.lit(1)).alias("ticker_rows"), F.max("ts").alias("last_ticker")))
    j = tr.join(kl, "Symbol", "full_outer").join(tk, "Symbol", "full_outer")
    return j.select("Symbol",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("trade_rows", "candle_rows", "ticker_rows")],
                    "last_trade", "last_candle", "last_ticker")


# --- the same results in SQL (DuckDB, tables registered as views under their names)

#: Stored time text to a timestamp (NULL unless it parses).
TIME_FMT = "%Y-%m-%d %H:%M:%S.%g"

#: Stored trades, identical rows once, in comparable form.
TRADES_CTE = f"""t AS (
  SELECT upper(trim(Symbol)) AS sym,
         try_strptime(Trade_time, '{TIME_FMT}') AS ts,
         Price::DOUBLE AS price, Quantity::DOUBLE AS qty,
         Aggregate_trade_ID AS agg_id, First_trade_ID AS first_id, Last_trade_ID AS last_id
  FROM (SELECT DISTINCT * FROM agg_trades)
)"""

#: Stored candle updates in comparable form.
KLINES_CTE = f"""k AS (
  SELECT upper(trim(Symbol)) AS sym, Time_interval AS "interval",
         try_strptime(Kline_start_time, '{TIME_FMT}') AS start,
         try_strptime(Kline_close_time, '{TIME_FMT}') AS close_time,
         try_strptime(Event_time, '{TIME_FMT}') AS ets,
         Is_this_kline_closed AS closed,
         Open_price::DOUBLE AS o, Close_price::DOUBLE AS c, High_price::DOUBLE AS h,
         Low_price::DOUBLE AS l, Base_asset_volume::DOUBLE AS v, Number_of_trades::DOUBLE AS n,
         Taker_buy_base_asset_volume::DOUBLE AS tb
  FROM klines
)"""


def closed_candles_cte(interval: str, name: str = "cc") -> str:
    """The chosen closed update of every candle of one interval."""
    return f"""{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sym, "interval", start
      ORDER BY ets DESC NULLS LAST, n DESC NULLS LAST, c DESC NULLS LAST,
               h DESC NULLS LAST, v DESC NULLS LAST) AS rn
    FROM k WHERE "interval" = '{interval}' AND sym IS NOT NULL AND start IS NOT NULL AND closed)
  WHERE rn = 1
)"""


TICKERS_CTE = f"""tk AS (
  SELECT upper(trim(Symbol)) AS sym,
         try_strptime(Event_time, '{TIME_FMT}') AS ets,
         try_strptime(Statistics_open_time, '{TIME_FMT}') AS open_time,
         try_strptime(Statistics_close_time, '{TIME_FMT}') AS close_time,
         Last_price::DOUBLE AS lp, Open_price::DOUBLE AS op, High_price::DOUBLE AS hp,
         Low_price::DOUBLE AS lo, Weighted_average_price::DOUBLE AS wa,
         Price_change_percent::DOUBLE AS pct, Total_traded_quote_asset_volume::DOUBLE AS qv,
         First_trade_ID AS first_id, Last_trade_ID AS last_id
  FROM ticker_stats
)"""

PRICE_SERIES_SQL = f"""
SELECT try_strptime(Trade_time, '{TIME_FMT}') AS time, Price::DOUBLE AS price
FROM agg_trades
WHERE upper(trim(Symbol)) = 'ORBUSDT' AND Price IS NOT NULL
  AND try_strptime(Trade_time, '{TIME_FMT}') >= TIMESTAMP '2026-02-05 00:00:00'
  AND try_strptime(Trade_time, '{TIME_FMT}') < TIMESTAMP '2026-02-06 00:00:00'
ORDER BY time
"""

HOURLY_OHLC_SQL = f"""
WITH {TRADES_CTE}
SELECT sym AS Symbol, date_trunc('hour', ts) AS hour,
       first(price ORDER BY ts, agg_id ASC NULLS LAST, price) AS open,
       max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, agg_id DESC NULLS LAST, price DESC) AS close,
       coalesce(sum(qty), 0) AS volume, count(*) AS trades
FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
"""

HOURLY_VWAP_SQL = f"""
WITH {TRADES_CTE}
SELECT sym AS Symbol, date_trunc('hour', ts) AS hour, sum(price * qty) / sum(qty) AS vwap,
       sum(qty) AS volume, count(*) AS trades
FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND qty > 0
GROUP BY ALL
"""

DAILY_SUMMARY_SQL = f"""
WITH {TRADES_CTE}
SELECT sym AS Symbol, ts::DATE AS day, count(*) AS trades, sum(qty) AS volume,
       sum(price * qty) AS quote_volume, max(price) AS high, min(price) AS low
FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""

SYMBOL_ACTIVITY_SQL = f"""
WITH {TRADES_CTE}
SELECT sym AS Symbol, count(*) AS trades, min(ts) AS first_time, max(ts) AS last_time,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM t WHERE sym IS NOT NULL
GROUP BY sym
"""

CLOSED_MINUTE_CANDLES_SQL = f"""
WITH {KLINES_CTE}, {closed_candles_cte('1m')}
SELECT sym AS Symbol, start, o AS open, h AS high, l AS low, c AS close, v AS volume,
       n::BIGINT AS trades
FROM cc
"""

HOURLY_CLOSE_MOVING_AVERAGE_SQL = f"""
WITH {KLINES_CTE}, {closed_candles_cte('1h')}
SELECT sym AS Symbol, start, c AS close, avg(c) OVER w AS ma_24, count(*) OVER w AS n
FROM cc WHERE c IS NOT NULL
WINDOW w AS (PARTITION BY sym ORDER BY start RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
"""

LATEST_CANDLE_STATE_SQL = f"""
WITH {KLINES_CTE}
SELECT sym AS Symbol, "interval" AS Time_interval, start, ets AS Event_time, closed,
       c AS close, h AS high, l AS low, v AS volume, n AS Number_of_trades, updates
FROM (
  SELECT *, count(*) OVER (PARTITION BY sym, "interval", start) AS updates,
         row_number() OVER (PARTITION BY sym, "interval", start
           ORDER BY ets DESC NULLS LAST,
                    CASE WHEN closed THEN 2 WHEN NOT closed THEN 1 ELSE 0 END DESC,
                    n DESC NULLS LAST, c DESC NULLS LAST, h DESC NULLS LAST,
                    l DESC NULLS LAST, v DESC NULLS LAST) AS rn
  FROM k WHERE sym IS NOT NULL AND "interval" IS NOT NULL AND start IS NOT NULL)
WHERE rn = 1
"""

MISSING_CANDLE_CLOSES_SQL = f"""
WITH {KLINES_CTE}
SELECT sym AS Symbol, "interval" AS Time_interval, start, count(*) AS updates, max(ets) AS last_event
FROM k WHERE sym IS NOT NULL AND "interval" IS NOT NULL AND start IS NOT NULL
GROUP BY ALL
HAVING NOT bool_or(coalesce(closed, false))
"""

LATEST_TICKER_SQL = f"""
WITH {TICKERS_CTE}
SELECT sym AS Symbol, ets AS Event_time, lp AS Last_price, pct AS Price_change_percent,
       qv AS Total_traded_quote_asset_volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY sym ORDER BY ets DESC, close_time DESC NULLS LAST,
           lp DESC NULLS LAST, pct DESC NULLS LAST, qv DESC NULLS LAST) AS rn
  FROM tk WHERE sym IS NOT NULL AND ets IS NOT NULL)
WHERE rn = 1
"""

TOP_MOVERS_SQL = f"""
WITH {TICKERS_CTE},
snap AS (SELECT * FROM tk WHERE ets = (SELECT max(ets) FROM tk)),
per AS (
  SELECT sym, pct, lp FROM (
    SELECT sym, pct, lp, row_number() OVER (PARTITION BY sym ORDER BY pct DESC, lp DESC NULLS LAST) AS rn
    FROM snap WHERE sym IS NOT NULL AND pct IS NOT NULL)
  WHERE rn = 1)
SELECT row_number() OVER (ORDER BY pct DESC, sym) AS rank, sym AS Symbol,
       pct AS Price_change_percent, lp AS Last_price
FROM per ORDER BY rank LIMIT 10
"""

SYMBOL_TABLE_COVERAGE_SQL = f"""
WITH tr AS (SELECT upper(trim(Symbol)) AS sym, count(*) AS n, max(try_strptime(Trade_time, '{TIME_FMT}')) AS last
            FROM agg_trades WHERE Symbol IS NOT NULL GROUP BY 1),
kl AS (SELECT upper(trim(Symbol)) AS sym, count(*) AS n, max(try_strptime(Event_time, '{TIME_FMT}')) AS last
       FROM klines WHERE Symbol IS NOT NULL GROUP BY 1),
tk AS (SELECT upper(trim(Symbol)) AS sym, count(*) AS n, max(try_strptime(Event_time, '{TIME_FMT}')) AS last
       FROM ticker_stats WHERE Symbol IS NOT NULL GROUP BY 1),
s AS (SELECT sym FROM tr UNION SELECT sym FROM kl UNION SELECT sym FROM tk)
SELECT s.sym AS Symbol, coalesce(tr.n, 0) AS trade_rows, coalesce(kl.n, 0) AS candle_rows,
       coalesce(tk.n, 0) AS ticker_rows, tr.last AS last_trade, kl.last AS last_candle, tk.last AS last_ticker
FROM s LEFT JOIN tr ON tr.sym = s.sym LEFT JOIN kl ON kl.sym = s.sym LEFT JOIN tk ON tk.sym = s.sym
"""
