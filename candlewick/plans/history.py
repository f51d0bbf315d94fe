"""Jobs over the stored price history: repair, conversion, backtests and archiving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions import values as V
from candlewick.operators import stored as ST
from candlewick.plans.charts import KLINES_CTE, TIME_FMT, TRADES_CTE, _klines, _trades
from candlewick.session import prepare, run_dir
from candlewick.sinks import files
from candlewick.sources import tables

CANDLE_PRICES = ("Open_price", "High_price", "Low_price", "Close_price")


def _known(*columns: str) -> str:
    """None of the columns is NULL; a NaN is a value like any other."""
    return " AND ".join(f"{c} IS NOT NULL" for c in columns)


def repair_candle_history(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """The complete one-minute candle history, written as a new version of the repaired table.

    A minute with a closed candle keeps it (``source`` is ``candle``); a minute that only
    has trades gets a candle rebuilt from them (``trades``).
    """
    closed = _klines(spark, base_dir).where((F.col("interval") == "1m") & F.col("closed")).where(_known("sym", "start", *CANDLE_PRICES))
    order = F.struct("ets", "Number_of_trades", "Close_price", "High_price", "Low_price", "Open_price", "Base_asset_volume")
    candle = F.struct(*(F.col(c).alias(c.split("_")[0].lower()) for c in CANDLE_PRICES),
                      F.col("Base_asset_volume").alias("volume"), F.lit("candle").alias("source"))
    kept = closed.groupBy(F.col("sym").alias("Symbol"), "start").agg(F.max_by(candle, order).alias("kept"))

    traded = _trades(spark, base_dir).where(_known("sym", "ts", "price"))
    bars = traded.groupBy(F.col("sym").alias("Symbol"), F.date_trunc("minute", "ts").alias("start")).agg(*ST.ohlc(F.col("ts")))
    rebuilt = bars.select("Symbol", "start", F.struct("open", "high", "low", "close", "volume", F.lit("trades").alias("source")).alias("rebuilt"))

    # Both sides are already dealt out by symbol and minute, so the join moves nothing.
    repaired = kept.join(rebuilt, ["Symbol", "start"], "full").select("Symbol", "start", F.coalesce("kept", "rebuilt").alias("c"))
    root = table_root or run_dir(spark, "repair_candle_history") + "/candles"
    return files.write_version(spark, repaired.select("Symbol", "start", "c.*"), root)


def quote_coins(symbols: DataFrame) -> DataFrame:
    """The quote coin of every symbol: sym, quote (NULL where no USDT price of an ending exists).

    A symbol ending in USDT is quoted in it.  Otherwise the quote is the longest
    ending that is itself traded against USDT.
    """
    priced = symbols.where(F.col("sym").endswith("USDT")).select(F.expr("left(sym, length(sym) - 4)").alias("ending"))
    others = symbols.where(~F.col("sym").endswith("USDT") & (F.length("sym") > 1))
    endings = others.select("sym", F.explode(F.expr("transform(sequence(2, length(sym)), i -> substring(sym, i))")).alias("ending"))
    found = endings.join(priced, "ending").groupBy("sym").agg(F.max_by("ending", F.length("ending")).alias("found"))
    return symbols.join(found, "sym", "left").select("sym", F.when(F.col("sym").endswith("USDT"), "USDT").otherwise(F.col("found")).alias("quote"))


def turnover_in_usdt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily turnover per symbol in USDT, each trade converted at its quote coin's last price by then.

    Trades are first summed per symbol and millisecond.  The price of a coin is then
    carried forward within (coin, minute), and into a minute from the ones before it over
    one row per minute, so no task ever sorts all trades of a popular coin.
    """
    t = _trades(spark, base_dir).where(_known("sym", "ts", "price", "qty"))
    moments = t.groupBy("sym", "ts").agg(
        F.count(F.lit(1)).alias("trades"), F.sum(F.col("price") * F.col("qty")).alias("amount"),
        F.max_by("price", ST.close_key()).alias("last_price"))
    # Read three times below; written once, as it stands behind the costly removal of copies.
    moments = files.materialize(spark, moments, run_dir(spark, "turnover_in_usdt") + "/moments")

    in_usdt = F.col("quote") == "USDT"
    rows = moments.join(quote_coins(moments.select("sym").distinct()), "sym", "left").select(
        "*", F.when(in_usdt, F.expr("left(sym, length(sym) - 4)")).otherwise(F.col("quote")).alias("coin"),
        F.date_trunc("minute", "ts").alias("minute"), F.when(in_usdt, F.col("last_price")).alias("offer"))
    closing = rows.where("offer IS NOT NULL").groupBy("coin", "minute").agg(F.max_by("offer", "ts").alias("closing"))
    minutes = rows.where("coin IS NOT NULL").select("coin", "minute").distinct().join(closing, ["coin", "minute"], "left")
    before = Window.partitionBy("coin").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select("coin", "minute", F.last("closing", ignorenulls=True).over(before).alias("carried"))

    so_far = Window.partitionBy("coin", "minute").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rated = rows.withColumn("recent", F.last("offer", ignorenulls=True).over(so_far)).join(carried, ["coin", "minute"], "left")
    rate = F.when(in_usdt, F.lit(1.0)).when(F.col("coin").isNotNull(), F.coalesce("recent", "carried"))
    return rated.withColumn("rate", rate).groupBy(F.col("sym").alias("Symbol"), F.to_date("ts").alias("day")).agg(
        F.first("quote").alias("quote"), F.sum("trades").alias("trades"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("trades"))), F.lit(0)).alias("unconverted"),
        F.sum(F.col("amount") * F.col("rate")).alias("turnover"))


#: Hours in the fast and slow moving averages that the backtest pairs up.
FAST_HOURS, SLOW_HOURS = (3, 6, 12), (24, 48, 96)


def crossover_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moving-average crossover trading on hourly closes, for every symbol and pair of averages.

    A symbol is held for the next hour while its fast average is above the slow one;
    returns are logarithmic and add up.  All windows run over one row per symbol and hour.
    """
    t = _trades(spark, base_dir, distinct=False).where("price > 0").where(_known("sym", "ts"))
    closes = t.groupBy("sym", F.date_trunc("hour", "ts").alias("hour")).agg(F.max_by("price", ST.close_key()).alias("close"))
    by_hour = Window.partitionBy("sym").orderBy("hour")
    mean = lambda hours: F.avg("close").over(by_hour.rowsBetween(1 - hours, 0)).alias(f"mean_{hours}")
    steps = closes.select("sym", "hour", F.row_number().over(by_hour).alias("i"), F.log(F.lead("close").over(by_hour) / F.col("close")).alias("growth"),
                          *map(mean, FAST_HOURS + SLOW_HOURS)).where("growth IS NOT NULL")
    # The margin keeps equal averages equal however their sums were rounded.
    settings = [F.struct(F.lit(fast).alias("fast"), F.lit(slow).alias("slow"), (F.col(f"mean_{fast}") > (1 + 1e-9) * F.col(f"mean_{slow}")).alias("is_held"))
                for fast in FAST_HOURS for slow in SLOW_HOURS]
    tried = steps.select("sym", "hour", "i", "growth", F.inline(F.array(*settings))).where("i >= slow")
    tried = tried.withColumn("earned", F.when(F.col("is_held"), F.col("growth")).otherwise(0.0))
    so_far = Window.partitionBy("sym", "fast", "slow").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tried.withColumn("total", F.sum("earned").over(so_far))
    fallen = summed.withColumn("fall", F.greatest(F.lit(0.0), F.max("total").over(so_far)) - F.col("total"))
    return fallen.groupBy(F.col("sym").alias("Symbol"), "fast", "slow").agg(
        F.count(F.lit(1)).cast("int").alias("steps"), F.count_if("is_held").cast("int").alias("held"),
        F.sum("earned").alias("strategy_return"), F.sum("growth").alias("market_return"), F.max("fall").alias("max_drawdown"))


_STORES = f"store string, day date, {tables.AGG_TRADES_SCHEMA}"


def read_archived_trades(spark: SparkSession, root: str) -> DataFrame:
    """Archived and live trades of the store at ``root``: store, day (NULL for live rows) and the stored columns."""
    done = files.finished_versions(spark, root)
    parts = [f"{root}/v={v}/store=archive" for v in done] + [f"{root}/v={v}/store=live" for v in done[-1:]]
    parts = [p for p in parts if files.exists(spark, p)]
    if not parts:
        return spark.createDataFrame([], _STORES)
    stored = spark.read.schema(_STORES).option("basePath", root).parquet(*parts)
    return stored.select("store", "day", *ST.TRADE_COLUMNS)


def archive_trades(spark: SparkSession, root: str, cutoff: dt.datetime, first: DataFrame) -> DataFrame:
    """Move trades before ``cutoff`` (UTC) from the live table to an archive filed by day.

    Each run writes one new version under ``root``: the rows it archives, by day, and the
    live table that is left.  Both count from the moment the version is finished, so a run
    that dies halfway changes nothing and can be repeated.  The archive is what all finished
    versions archived; the live table is that of the newest.  ``first`` is the live table
    that the first run starts from.
    """
    live = first
    if files.finished_versions(spark, root):
        live = read_archived_trades(spark, root).where("store = 'live'")
    time = V.parse_time_text("Trade_time")
    old = F.coalesce(time < F.lit(f"{cutoff:%Y-%m-%d %H:%M:%S.%f}").cast("timestamp"), F.lit(False))
    filed = live.select(*ST.TRADE_COLUMNS, F.when(old, "archive").otherwise("live").alias("store"), F.when(old, F.to_date(time)).alias("day"))
    # Few files a day; a day too large for one task is split.
    filed.hint("rebalance", "store", "day").write.partitionBy("store", "day").parquet(files.next_version(spark, root))
    return read_archived_trades(spark, root)


def archive_old_trades(spark: SparkSession, base_dir: str, cutoff: dt.datetime = dt.datetime(2026, 2, 9), root: str | None = None) -> DataFrame:
    """The stored trades with those before ``cutoff`` moved to a day-by-day archive; both parts read back."""
    prepare(spark)
    return archive_trades(spark, root or run_dir(spark, "archive_old_trades") + "/trades", cutoff, tables.read_table(spark, base_dir, "agg_trades"))


# --- the same results in SQL (DuckDB, tables registered as views under their names)

REPAIRED_CANDLES_SQL = f"""
WITH {KLINES_CTE}, {TRADES_CTE},
kept AS (
  SELECT sym, start, o, h, l, c, v, 'candle' AS source FROM k
  WHERE "interval" = '1m' AND closed AND sym IS NOT NULL AND start IS NOT NULL
    AND o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sym, start ORDER BY ets DESC NULLS LAST, n DESC NULLS LAST,
    c DESC, h DESC, l DESC, o DESC, v DESC NULLS LAST) = 1),
rebuilt AS (
  SELECT sym, date_trunc('minute', ts) AS start,
         first(price ORDER BY ts, agg_id ASC NULLS LAST, price) AS o, max(price) AS h, min(price) AS l,
         first(price ORDER BY ts DESC, agg_id DESC NULLS LAST, price DESC) AS c, coalesce(sum(qty), 0) AS v, 'trades' AS source
  FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2)
SELECT * FROM kept UNION ALL SELECT * FROM rebuilt ANTI JOIN kept USING (sym, start)
"""

USDT_TURNOVER_SQL = f"""
WITH {TRADES_CTE},
b AS (SELECT * FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL),
s AS (SELECT DISTINCT sym FROM b),
q AS (SELECT s.sym, CASE WHEN s.sym LIKE '%USDT' THEN 'USDT' ELSE (
        SELECT max_by(left(p.sym, -4), length(p.sym)) FROM s p
        WHERE p.sym LIKE '_%USDT' AND s.sym LIKE '_%' || left(p.sym, -4) AND length(s.sym) > length(p.sym) - 4) END AS quote FROM s),
rates AS (SELECT sym, ts, price AS rate FROM b WHERE sym LIKE '%USDT'
          QUALIFY row_number() OVER (PARTITION BY sym, ts ORDER BY agg_id DESC NULLS LAST, price DESC) = 1),
r AS (SELECT b.sym, b.ts, b.price * b.qty AS amount, q.quote, CASE WHEN q.quote = 'USDT' THEN 1 ELSE rates.rate END AS rate
      FROM b JOIN q ON b.sym = q.sym ASOF LEFT JOIN rates ON rates.sym = q.quote || 'USDT' AND b.ts >= rates.ts)
SELECT sym AS Symbol, ts::DATE AS day, any_value(quote) AS quote, count(*) AS trades,
       count(*) FILTER (rate IS NULL) AS unconverted, sum(amount * rate) AS turnover
FROM r GROUP BY 1, 2
"""

CROSSOVER_BACKTEST_SQL = f"""
WITH h AS (
  SELECT upper(trim(Symbol)) AS sym, date_trunc('hour', try_strptime(Trade_time, '{TIME_FMT}')) AS hour,
         first(Price::DOUBLE ORDER BY try_strptime(Trade_time, '{TIME_FMT}') DESC, Aggregate_trade_ID DESC NULLS LAST, Price DESC) AS c
  FROM agg_trades WHERE Price > 0 AND Symbol IS NOT NULL AND try_strptime(Trade_time, '{TIME_FMT}') IS NOT NULL GROUP BY 1, 2),
n AS (SELECT sym, c, row_number() OVER (PARTITION BY sym ORDER BY hour) AS i, lead(c) OVER (PARTITION BY sym ORDER BY hour) AS nxt FROM h),
g AS (SELECT f.v AS fast, s.v AS slow FROM (VALUES (3), (6), (12)) f(v), (VALUES (24), (48), (96)) s(v)),
st AS (
  SELECT n.sym, fast, slow, n.i, ln(nxt / n.c) AS growth,
         (SELECT avg(m.c) FROM n m WHERE m.sym = n.sym AND m.i BETWEEN n.i - fast + 1 AND n.i)
           > (1 + 1e-9) * (SELECT avg(m.c) FROM n m WHERE m.sym = n.sym AND m.i BETWEEN n.i - slow + 1 AND n.i) AS held
  FROM n, g WHERE n.i >= slow AND nxt IS NOT NULL),
tot AS (SELECT *, sum(CASE WHEN held THEN growth ELSE 0 END) OVER (PARTITION BY sym, fast, slow ORDER BY i) AS total FROM st),
f AS (SELECT *, greatest(0, max(total) OVER (PARTITION BY sym, fast, slow ORDER BY i)) - total AS fall FROM tot)
SELECT sym AS Symbol, fast, slow, count(*) AS steps, count(*) FILTER (held) AS held,
       sum(CASE WHEN held THEN growth ELSE 0 END) AS strategy_return, sum(growth) AS market_return, max(fall) AS max_drawdown
FROM f GROUP BY 1, 2, 3
"""
