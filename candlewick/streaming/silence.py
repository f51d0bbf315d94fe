"""Alerts for symbols that stop trading while the market goes on.

What is remembered of a symbol are its runs: stretches of time in which it was never
silent. A new trade starts a run, makes one longer or joins two, however late it comes,
so the order of arrival doesn't matter and repeats change nothing. Between two runs lies
a silence; after the last one lies a silence if any symbol traded long enough after it.
Each micro-batch adds its own runs to a stored table and writes the alerts that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions import values as V
from candlewick.plans.charts import TIME_FMT
from candlewick.session import prepare, run_dir
from candlewick.sinks import keyed
from candlewick.sources import tables
from candlewick.streaming import landing

#: A symbol is silent if it does not trade for longer than this.
PAUSE = "1 hour"
_ALERT_KEYS = ["Symbol", "last_trade"]


def _longer(pause: str):
    return F.expr(f"INTERVAL {pause}")


def join_runs(runs: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Runs (Symbol, first, last) that overlap or lie no further apart than ``pause``, joined into one."""
    ordered = Window.partitionBy("Symbol").orderBy("first", "last")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= before + _longer(pause), 0).otherwise(1)
    numbered = runs.select("Symbol", "first", "last", begins.alias("begins")).withColumn("run", F.sum("begins").over(ordered))
    return numbered.groupBy("Symbol", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def trade_runs(trades: DataFrame, pause: str = PAUSE) -> DataFrame:
    """The runs of stored trades. Trades are first reduced to one row per symbol and minute."""
    times = trades.select(V.norm_symbol("Symbol").alias("Symbol"), V.parse_time_text("Trade_time").alias("time")).where("Symbol IS NOT NULL AND time IS NOT NULL")
    minutes = times.groupBy("Symbol", F.date_trunc("minute", "time")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    return join_runs(minutes.select("Symbol", "first", "last"), pause)


def silences(runs: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Every silence between and after joined runs: Symbol, last_trade, resumed (NULL while it lasts)."""
    after = runs.select("Symbol", F.col("last").alias("last_trade"), F.lead("first").over(Window.partitionBy("Symbol").orderBy("first")).alias("resumed"))
    market = F.broadcast(runs.agg(F.max("last").alias("market")))  # one row
    return after.join(market, F.col("resumed").isNotNull() | (F.col("last_trade") + _longer(pause) < F.col("market"))).drop("market")


def watch_silences(spark: SparkSession, trades: DataFrame, work: str, pause: str = PAUSE):
    """Start a stream that keeps the alerts under ``work`` up to date; it goes on where an earlier one in ``work`` stopped."""

    def fold_runs(rows: DataFrame) -> DataFrame:
        return join_runs(rows, pause)

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        own = trade_runs(batch, pause)
        keyed.upsert(own, batch_id, f"{work}/runs", fold_runs)
        now = silences(fold_runs(keyed.versions(session, f"{work}/runs", own.schema)), pause).withColumn("over", F.lit(False))
        told = keyed.current(session, f"{work}/alerts", _ALERT_KEYS, now.schema)
        # An alert that late trades have disproved is withdrawn.
        both = now.alias("now").join(told.alias("told"), _ALERT_KEYS, "full")
        changed = both.select(*_ALERT_KEYS, "now.resumed", F.col("now.over").isNull().alias("over"), F.struct("told.resumed", "told.over").alias("told"))
        changed = changed.where(~F.struct("resumed", "over").eqNullSafe(F.col("told"))).drop("told")
        keyed.upsert(changed, batch_id, f"{work}/alerts", keyed.newest(_ALERT_KEYS, now.columns))

    return (trades.writeStream.foreachBatch(watch).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())


def stored_alerts(spark: SparkSession, work: str) -> DataFrame:
    """The alerts as they stand: Symbol, last_trade, resumed."""
    schema = spark.createDataFrame([], "Symbol string, last_trade timestamp, resumed timestamp, over boolean").schema
    return keyed.current(spark, f"{work}/alerts", _ALERT_KEYS, schema).where("NOT over").drop("over")


def silent_symbol_alerts(spark: SparkSession, base_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Alerts for every symbol that did not trade for over an hour while others did."""
    prepare(spark)
    work = work or run_dir(spark, "silent_symbol_alerts")
    landing.await_all(spark, [watch_silences(spark, tables.read_stream_table(spark, base_dir, "agg_trades", files_per_batch), work)])
    return stored_alerts(spark, work)


#: Every silence of more than an hour (DuckDB, tables registered as views under their names).
SILENCES_SQL = f"""
WITH t AS (SELECT DISTINCT upper(trim(Symbol)) AS sym, try_strptime(Trade_time, '{TIME_FMT}') AS ts FROM agg_trades),
n AS (SELECT sym, ts, lead(ts) OVER (PARTITION BY sym ORDER BY ts) AS nxt FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL)
SELECT sym AS Symbol, ts AS last_trade, nxt AS resumed FROM n
WHERE coalesce(nxt, (SELECT max(ts) FROM n)) > ts + INTERVAL 1 HOUR
"""
