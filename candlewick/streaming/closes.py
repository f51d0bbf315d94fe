"""Trades set beside the closing price of their candles, while both stream in.

Whichever comes first waits for the other. How long is bounded by event time: a row that
was sent so long ago that no partner can still arrive is forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import values as V
from candlewick.operators import stored as ST
from candlewick.plans.charts import KLINES_CTE, TIME_FMT
from candlewick.session import prepare, run_dir
from candlewick.sources import tables
from candlewick.streaming import landing

#: How much older than the latest message of its table a row may be.
LATENESS = "4 hours"
#: A trade lies within a day before its candle's close. Messages are sent within half a day of what they tell
#: about, so the trade's is sent at most two days before and one day after the candle's.
EARLIEST, LATEST = "2 days", "1 day"
RESULT_SCHEMA = ("Symbol string, Aggregate_trade_ID bigint, Trade_time timestamp, Price double, Time_interval string, "
                 "Kline_start_time timestamp, Close_price double, change double")


def _once(rows: DataFrame) -> DataFrame:
    """Rows with their event time ``sent``, identical ones once. Copies are known for as long as late rows are taken."""
    sent = rows.withColumn("sent", V.parse_time_text("Event_time")).where("sent IS NOT NULL")
    return sent.withWatermark("sent", LATENESS).dropDuplicates()


def trades_with_closes(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """One row per trade and closed candle around it, from streams of stored trades and candles.

    Both sides meet by symbol and hour, so that a popular symbol's trades spread over many
    tasks; a candle takes part in every hour that it touches.
    """
    t = _once(trades.select(*ST.TRADE_COLUMNS)).select(
        V.norm_symbol("Symbol").alias("Symbol"), "Aggregate_trade_ID", V.parse_time_text("Trade_time").alias("Trade_time"), F.col("Price").cast("double").alias("Price"), "sent")
    t = t.where("Symbol IS NOT NULL AND Trade_time IS NOT NULL AND Price > 0 AND Price < double('infinity')").withColumn("hour", F.date_trunc("hour", "Trade_time"))
    c = _once(candles.where("Is_this_kline_closed")).select(
        V.norm_symbol("Symbol").alias("sym"), "Time_interval", V.parse_time_text("Kline_start_time").alias("Kline_start_time"),
        V.parse_time_text("Kline_close_time").alias("closes"), F.col("Close_price").cast("double").alias("Close_price"), F.col("sent").alias("told"))
    c = c.where("Close_price IS NOT NULL AND closes BETWEEN Kline_start_time AND Kline_start_time + INTERVAL 1 DAY")
    hours = F.sequence(F.date_trunc("hour", "Kline_start_time"), F.date_trunc("hour", "closes"), F.expr("INTERVAL 1 HOUR"))
    c = c.withColumn("candle_hour", F.explode(hours))
    meets = F.expr(f"""Symbol = sym AND hour = candle_hour AND Trade_time BETWEEN Kline_start_time AND closes
                       AND sent >= told - INTERVAL {EARLIEST} AND sent <= told + INTERVAL {LATEST}""")
    return t.join(c, meets).select("Symbol", "Aggregate_trade_ID", "Trade_time", "Price", "Time_interval", "Kline_start_time", "Close_price",
                                   (F.col("Close_price") / F.col("Price") - 1).alias("change"))


def stream_trades_with_closes(spark: SparkSession, base_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Every stored trade with the closes of its candles, read as two streams.

    A run resumes where the last one in the same ``work`` folder stopped.
    """
    prepare(spark)
    work = work or run_dir(spark, "stream_trades_with_closes")
    trades, candles = (tables.read_stream_table(spark, base_dir, name, files_per_batch) for name in ("agg_trades", "klines"))
    q = (trades_with_closes(trades, candles).writeStream.format("parquet").option("path", f"{work}/table")
         .option("checkpointLocation", f"{work}/checkpoint").outputMode("append").trigger(availableNow=True).start())
    landing.await_all(spark, [q])
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{work}/table")


#: Trades with the closes of their candles (DuckDB, tables registered as views under their names).
TRADES_WITH_CLOSES_SQL = f"""
WITH t AS (SELECT upper(trim(Symbol)) AS sym, Aggregate_trade_ID, try_strptime(Trade_time, '{TIME_FMT}') AS ts, Price::DOUBLE AS price
           FROM (SELECT DISTINCT * FROM agg_trades WHERE try_strptime(Event_time, '{TIME_FMT}') IS NOT NULL)),
{KLINES_CTE.replace('FROM klines', 'FROM (SELECT DISTINCT * FROM klines WHERE Event_time IS NOT NULL)')}
SELECT t.sym AS Symbol, Aggregate_trade_ID, ts AS Trade_time, price AS Price, "interval" AS Time_interval, start AS Kline_start_time,
       c AS Close_price, c / price - 1 AS change
FROM t JOIN k ON t.sym = k.sym AND ts BETWEEN start AND close_time
WHERE closed AND c IS NOT NULL AND price > 0 AND isfinite(price) AND close_time <= start + INTERVAL 1 DAY
"""
