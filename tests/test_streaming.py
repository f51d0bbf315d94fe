"""Streaming jobs: stream equals batch, restarts, replays, late rows and fan-out."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candlewick.operators import specs as S
from candlewick.plans import charts, decoding, feed
from candlewick.sinks import keyed
from candlewick.sources import keymaps, tables
from candlewick.streaming import jobs, landing
from candlewick.streaming import stateful as ST
from tests.helpers import assert_same, rows_of, spark_rows


def _base(data_root, scale):
    base = os.path.join(data_root, scale)
    return base if os.path.isdir(base) else os.path.join(os.path.dirname(data_root.rstrip("/")), scale)


@pytest.mark.parametrize("job,spec", [(jobs.stream_trades, S.TRADES), (jobs.stream_candles, S.CANDLES),
                                      (jobs.stream_tickers, S.TICKERS)])
def test_stream_equals_batch(spark, data_root, job, spec):
    base = _base(data_root, "odd")
    assert_same(spark_rows(job(spark, base)), spark_rows(decoding.decode_topic(spark, base, spec)), job.__name__)


def test_all_tables_report_landed_rows(spark, data_root):
    base = _base(data_root, "odd")
    got = {r.table_name: r.rows for r in jobs.stream_all_tables(spark, base).collect()}
    assert got == {"trades": decoding.trades_exact(spark, base).count(),
                   "candles": decoding.candles_exact(spark, base).count(),
                   "tickers": decoding.tickers_exact(spark, base).count()}


def _keys(spark, base, spec):
    km = keymaps.read_key_maps(spark, tables.table_path(base, "key_renames"))
    return keymaps.column_keys(km, spec.key_map)


def test_resume_lands_every_record_once(spark, data_root, scratch):
    base = _base(data_root, "odd")
    records = tables.topic_records(spark, base, "mkt.aggtrade")
    parts = records.randomSplit([0.5, 0.5], seed=3)
    inbox, work = f"{scratch}/inbox", f"{scratch}/work"
    keys = _keys(spark, base, S.TRADES)
    parts[0].write.mode("append").parquet(inbox)
    landing.await_all(spark, [jobs.land_trades_resumable(spark, inbox, work, keys)])
    first = spark.read.parquet(f"{work}/table").count()
    parts[1].write.mode("append").parquet(inbox)
    landing.await_all(spark, [jobs.land_trades_resumable(spark, inbox, work, keys)])
    # A third start with nothing new adds nothing.
    landing.await_all(spark, [jobs.land_trades_resumable(spark, inbox, work, keys)])
    got = spark.read.schema(S.ddl(S.TRADES)).parquet(f"{work}/table")
    assert 0 < first < got.count()
    assert_same(spark_rows(got), spark_rows(decoding.trades_exact(spark, base)), "resume")


def test_replay_safe_job_lands_all_records(spark, data_root):
    base = _base(data_root, "odd")
    assert_same(spark_rows(jobs.stream_trades_replay_safe(spark, base)),
                spark_rows(decoding.trades_exact(spark, base)), "replay-safe landing")


def _stored_trade(sym, seconds, qty=1.0):
    t = (dt.datetime(2026, 2, 2) + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S.000")
    return (t, 1, sym, 1.0, qty, 1, 1, t)


def test_live_chart_drops_only_rows_past_lateness(spark, scratch):
    inbox = f"{scratch}/trades"
    batches = [[10, 20], [200], [400], [15, 600]]
    for i, secs in enumerate(batches):
        rows = [_stored_trade("orbusdt ", s) for s in secs]
        spark.createDataFrame(rows, tables.AGG_TRADES_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{inbox}/b{i}")
    stream = (spark.readStream.schema(tables.AGG_TRADES_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(inbox))
    counts = ST.live_minute_counts(stream, "30 seconds")
    work = f"{scratch}/work"
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda df, i: keyed.upsert(df, i, f"{work}/t"))
         .option("checkpointLocation", f"{work}/cp").trigger(availableNow=True).start())
    landing.await_all(spark, [q])
    got = {r.window_start.strftime("%H:%M"): r.trades for r in
           keyed.current(spark, f"{work}/t", ["Symbol", "window_start"], counts.schema).collect()}
    assert got["00:00"] == 2
    assert got == {"00:00": 2, "00:03": 1, "00:06": 1, "00:10": 1}


def test_live_chart_job_counts_every_row(spark, data_root):
    base = _base(data_root, "odd")
    got = jobs.live_chart_series(spark, base)
    raw = tables.read_table(spark, base, "agg_trades")
    from candlewick.functions import values as V
    want = (raw.select(V.norm_symbol("Symbol").alias("Symbol"), V.parse_time_text("Trade_time").alias("ts"),
                       F.col("Quantity").cast("double").alias("q"))
               .filter(F.col("Symbol").isNotNull() & F.col("ts").isNotNull())
               .groupBy("Symbol", F.date_trunc("minute", "ts").alias("window_start"))
               .agg(F.count(F.lit(1)).alias("trades"), F.sum("q").alias("volume")))
    assert_same(spark_rows(got), spark_rows(want), "live_chart_series")


def test_latest_ticker_stream_equals_batch(spark, data_root):
    base = _base(data_root, "odd")
    assert_same(spark_rows(jobs.stream_latest_ticker(spark, base)),
                spark_rows(charts.latest_ticker_per_symbol(spark, base)), "stream_latest_ticker")


def test_candle_state_upserts(spark, data_root):
    base = _base(data_root, "odd")
    decoded = decoding.candles_exact(spark, base)
    want = ST.candle_state(decoded, S.CANDLES.column_names)
    assert_same(spark_rows(jobs.upsert_candle_state(spark, base)), spark_rows(want), "upsert_candle_state")


def test_stream_candles_from_trades(spark, data_root):
    base = _base(data_root, "odd")
    decoded = decoding.trades_exact(spark, base).filter(
        F.col("Symbol").isNotNull() & F.col("Trade_time").isNotNull() & F.col("Price").isNotNull())
    okey = F.struct("Trade_time", F.col("Aggregate_trade_ID").isNull(), "Aggregate_trade_ID", "Price")
    ckey = F.struct("Trade_time", F.col("Aggregate_trade_ID").isNotNull(), "Aggregate_trade_ID", "Price")
    want = decoded.groupBy("Symbol", F.date_trunc("minute", "Trade_time").alias("start")).agg(
        F.min_by("Price", okey), F.max("Price"), F.min("Price"), F.max_by("Price", ckey),
        F.sum("Quantity"), F.count(F.lit(1)))
    got = jobs.stream_candles_from_trades(spark, base, lateness="100 days")
    assert_same(spark_rows(got), spark_rows(want), "stream_candles_from_trades")


def test_stream_dedup(spark, data_root):
    base = _base(data_root, "odd")
    got = jobs.stream_dedup_trades(spark, base)
    from candlewick.functions import values as V
    complete = V.norm_symbol("Symbol").isNotNull() & F.col("Aggregate_trade_ID").isNotNull()
    keys = got.filter(complete).select(V.norm_symbol("Symbol").alias("s"), "Aggregate_trade_ID")
    assert keys.count() == keys.distinct().count()
    stored = tables.read_table(spark, base, "agg_trades")
    raw = stored.filter(complete)
    assert keys.distinct().count() == raw.select(V.norm_symbol("Symbol"), "Aggregate_trade_ID").distinct().count()
    # Rows that cannot be matched as repeats come out unchanged, every copy of them.
    incomplete = stored.filter(~complete)
    assert incomplete.count() > 0
    assert_same(spark_rows(got.filter(~complete)), spark_rows(incomplete), "pass-through rows")


def test_ingest_job_routes_all_frames(spark, data_root):
    base = _base(data_root, "odd")
    got = jobs.ingest_feed_to_topics(spark, base).select("frame_id", "route")
    assert_same(spark_rows(got), spark_rows(feed.route_frames(spark, base)), "ingest_feed_to_topics")


def test_decode_works_on_streams(spark, data_root):
    base = _base(data_root, "odd")
    source = jobs.topic_source(spark, base, "mkt.aggtrade")
    stream = landing.decoded_stream(spark, source, S.TRADES, _keys(spark, base, S.TRADES))
    assert stream.isStreaming
    assert [f.name for f in stream.schema] == S.TRADES.column_names


def test_console_sink_prints_batches(spark, data_root, scratch):
    base = _base(data_root, "sf0.001")
    stream = landing.decoded_stream(spark, jobs.topic_source(spark, base, "mkt.aggtrade"), S.TRADES,
                                    _keys(spark, base, S.TRADES))
    q = landing.to_console(stream, num_rows=3, checkpoint=f"{scratch}/cp")
    landing.await_all(spark, [q])
    assert q.lastProgress is not None and q.lastProgress["numInputRows"] > 0
