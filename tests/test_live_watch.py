"""Silence alerts and trades with closes, over real micro-batches, restarts and late rows."""

import os

import pytest
from pyspark.sql import functions as F

from candlewick.sources import tables
from candlewick.streaming import closes, silence
from tests.helpers import assert_same, duck, duck_rows, spark_rows


def _base(data_root, scale):
    base = os.path.join(data_root, scale)
    return base if os.path.isdir(base) else os.path.join(os.path.dirname(data_root.rstrip("/")), scale)


def _land(spark, rows, folder, parts):
    """Add rows to a landed table as so many files."""
    rows.repartition(parts).write.mode("append").parquet(folder)


@pytest.mark.parametrize("job, sql", [(silence.silent_symbol_alerts, silence.SILENCES_SQL), (closes.stream_trades_with_closes, closes.TRADES_WITH_CLOSES_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_tables(spark, data_root, job, sql, scale):
    base = _base(data_root, scale)
    got = spark_rows(job(spark, base))
    assert got
    assert_same(got, duck_rows(duck(base), sql), scale)


def test_late_trades_correct_alerts_over_micro_batches(spark, data_root, scratch):
    base = _base(data_root, "odd")
    trades = tables.read_table(spark, base, "agg_trades")
    work, inbox = f"{scratch}/work", f"{scratch}/agg_trades.parquet"
    early, late = trades.where("Aggregate_trade_ID % 3 > 0 OR Aggregate_trade_ID IS NULL"), trades.where("Aggregate_trade_ID % 3 = 0")
    _land(spark, early, inbox, 3)
    first = silence.silent_symbol_alerts(spark, scratch, work, files_per_batch=1).collect()
    _land(spark, late, inbox, 2)
    second = silence.silent_symbol_alerts(spark, scratch, work, files_per_batch=1)
    assert {(r.Symbol, r.last_trade) for r in first} - {(r.Symbol, r.last_trade) for r in second.collect()}  # some were withdrawn
    assert_same(spark_rows(second), duck_rows(duck(base), silence.SILENCES_SQL), "after late trades")
    assert spark.read.parquet(f"{work}/runs").select("batch_id").distinct().count() == 5
    busy = spark.range(50_000).selectExpr("'A' AS Symbol", "date_format(timestamp_seconds(1770000000 + id), 'yyyy-MM-dd HH:mm:ss.SSS') AS Trade_time")
    assert silence.trade_runs(busy).count() == 1  # what is remembered does not grow with the trades


def test_an_alert_is_written_while_the_silence_lasts(spark, scratch):
    # Made-up trades: B stops at 10:00, A goes on.
    def land(*rows):
        rows = [(None, k, symbol, 1.0, 1.0, k, k, f"2026-02-02 {time}.000") for k, (symbol, time) in enumerate(rows)]
        _land(spark, spark.createDataFrame(rows, tables.AGG_TRADES_SCHEMA), f"{scratch}/agg_trades.parquet", 1)
        return [(r.Symbol, str(r.last_trade)[11:], r.resumed and str(r.resumed)[11:]) for r in silence.silent_symbol_alerts(spark, scratch, f"{scratch}/work").collect()]

    assert land(("A", "10:00:00"), ("b ", "10:00:00"), ("A", "11:00:00")) == []
    assert land(("A", "11:00:01")) == [("B", "10:00:00", None)]
    assert land(("B", "12:30:00"), ("A", "12:00:00")) == [("B", "10:00:00", "12:30:00")]
    assert sorted(land(("B", "11:15:00"))) == [("B", "10:00:00", "11:15:00"), ("B", "11:15:00", "12:30:00")]
    assert land(("B", "10:30:00"), ("B", "12:00:00")) == []


def test_trades_meet_closes_over_micro_batches(spark, data_root, scratch):
    base = _base(data_root, "sf0.01")
    tell = lambda name: tables.read_table(spark, base, name).where("Event_time IS NOT NULL")
    trades, candles = tell("agg_trades"), tell("klines")
    days = [("2026-02-01", "2026-02-06"), ("2026-02-06", "2026-02-11"), ("2026-02-11", "2026-03-01")]
    # Five days of trades and candles at a time, as they were sent; the table is made up of one file each.
    for start, end in days:
        for name, rows in (("agg_trades", trades), ("klines", candles)):
            _land(spark, rows.where(F.col("Event_time").between(start, end)), f"{scratch}/{name}.parquet", 1)
        got = closes.stream_trades_with_closes(spark, scratch, f"{scratch}/work", files_per_batch=1)
    con = duck(base)
    assert_same(spark_rows(got), duck_rows(con, closes.TRADES_WITH_CLOSES_SQL), "micro-batches")
