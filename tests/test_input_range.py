"""Inputs at the edges: tables of several files, empty topics, very long texts, late rows, odd numbers."""

import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from candlewick.functions import payload as P
from candlewick.functions import values as V
from candlewick.operators import decode as D
from candlewick.operators import specs as S
from candlewick.plans import charts, decoding, models
from candlewick.sources import tables
from candlewick.streaming import jobs
from tests.helpers import assert_same, spark_rows

TABLES = ("topic_records", "feed_frames", "agg_trades", "key_renames", "ticker_stats")


def _copy(spark, source, target, files, where="true"):
    for name in TABLES:
        table = tables.read_table(spark, source, name)
        kept = table if name == "key_renames" else table.where(where)
        kept.repartition(files).write.parquet(tables.table_path(target, name))
    return target


@pytest.fixture(scope="module")
def many(spark, data_root, tmp_path_factory):
    return _copy(spark, os.path.join(data_root, "odd"), str(tmp_path_factory.mktemp("many")), 3)


@pytest.mark.parametrize("job", [jobs.stream_trades, jobs.upsert_candle_state, jobs.stream_latest_ticker,
                                 jobs.ingest_feed_to_topics])
def test_streams_read_tables_of_several_files(spark, data_root, many, job):
    one = job(spark, os.path.join(data_root, "odd"))
    assert_same(spark_rows(job(spark, many)), spark_rows(one), job.__name__)


def test_streams_over_empty_tables_give_empty_results(spark, data_root, tmp_path):
    base = _copy(spark, os.path.join(data_root, "sf0.001"), str(tmp_path), 1, "false")
    for job in (jobs.stream_trades, jobs.upsert_candle_state, jobs.live_chart_series, jobs.ingest_feed_to_topics):
        assert job(spark, base).count() == 0, job.__name__


def test_a_very_long_string_is_an_ordinary_scalar(spark):
    texts = spark.createDataFrame([('"' + "x" * 300_000 + '"',), ('"' + "\\n" * 200_000 + '"',), ('"a"\n',), ('"a" b',)], "value string")
    assert [r[0] for r in texts.select(P.json_shape("value")).collect()] == ["scalar", "scalar", "scalar", "invalid"]


def _frame(event, start, closed, price):
    return (f'{{"e":"kline","E":{event},"s":"ORBUSDT","k":{{"t":{start},"T":{start + 59999},"r":"1m",'
            f'"o":"1","c":"{price}","h":"9","l":"1","x":{str(closed).lower()}}}}}')


def _batches(work):
    return len([name for name in os.listdir(f"{work}/checkpoint/commits") if name.isdigit()])


def test_late_rows_count_over_micro_batches(spark, data_root, tmp_path):
    # Messages made up for the test; each list arrives as a file of its own, and each file is a micro-batch.
    day = 86_400_000
    batches = [[_frame(1000, 0, False, 2)], [_frame(90 * day, 90 * day, True, 3)], [_frame(61_000, 0, True, 4)], [_frame(500, 0, False, 5)]]
    tables.read_table(spark, os.path.join(data_root, "sf0.001"), "key_renames").write.parquet(f"{tmp_path}/key_renames.parquet")
    for n, texts in enumerate(batches):
        rows = spark.createDataFrame([(None, bytearray(t.encode()), "mkt.kline", 0, n, dt.datetime(2026, 1, 1), 0) for t in texts], tables.TOPIC_RECORD_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic_records.parquet")
    state = {r.Kline_start_time: int(r.Close_price) for r in jobs.upsert_candle_state(spark, str(tmp_path), f"{tmp_path}/candles", 1).collect()}
    assert sorted(state.values()) == [3, 4] and _batches(f"{tmp_path}/candles") >= 4

    for n, (trade, time) in enumerate([(1, "2026-02-03"), (2, "2026-03-01"), (3, "2026-02-01"), (1, "2026-02-03")]):
        row = (f"{time} 00:00:00.000", trade, "ORBUSDT", 1.0, 1.0, 1, 1, f"{time} 00:00:00.000")
        spark.createDataFrame([row], tables.AGG_TRADES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/agg_trades.parquet")
    assert sorted(r[1] for r in jobs.stream_dedup_trades(spark, str(tmp_path), work=f"{tmp_path}/trades", files_per_batch=1).collect()) == [1, 2, 3]
    assert _batches(f"{tmp_path}/trades") >= 4


def test_numbers_keep_their_spelling_when_keys_are_renamed(spark):
    text = '{"x":{"p":7},"s":"5 \\"6\\" 7","p":1.50e2,"q":-0.10,"m":true}'
    keys = {"Price": "p", "Quantity": "q", "Symbol": "s"}
    row = D.rename_keys_raw(spark.createDataFrame([(text,)], "value string"), S.TRADES, keys).first()
    assert (row.Price, row.Quantity, row.Symbol) == ("1.50e2", "-0.10", '5 "6" 7')


def test_numbers_of_program_code_are_no_decimal_text(spark, data_root):
    texts = ["1.5", "1.5d", "2f", "0x1p3", "1e2", " 7 ", "-.5", "NaN", "Infinity", "1D", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(V.text_to_float("t"), V.text_to_decimal("t", V.PRICE).cast("float")).collect()
    assert [r[0] for r in found] == [1.5, None, None, None, 100.0, 7.0, -0.5, None, None, None, None] == [r[1] for r in found]

    # Made-up messages with such numbers, through the decoders for the older table types.
    texts = [(S.TRADES, '{"e":"aggTrade","s":"A","p":"1.5d","q":"2f"}'), (S.CANDLES, '{"e":"kline","s":"A","k":{"o":"1.5d","c":"0x1p3"}}'), (S.TICKERS, '[{"s":"A","c":"1.5d","o":"2f"}]')]
    for spec, text in texts:
        keys = decoding._keys(spark, os.path.join(data_root, "sf0.001"), spec)
        row = D.decode(spark.createDataFrame([(bytearray(text.encode()),)], "value binary"), spec, keys, "compat").first()
        assert {k: v for k, v in row.asDict().items() if v is not None} == {"Symbol": "A"}


def test_times_symbols_and_time_text_at_their_limits(spark):
    ms = spark.createDataFrame([(-62_135_596_800_000,), (253_402_300_800_000,), (2**62,)], "ms long")
    back = [r[0] for r in ms.select(F.unix_millis(V.epoch_ms_to_timestamp("ms"))).collect()]
    assert back == [-62_135_596_800_000, 253_402_300_800_000, None]
    odd = spark.createDataFrame([("\torbusdt\n", "2026-02-02 00:00:00.000\n")], "s string, t string")
    assert tuple(odd.select(V.norm_symbol("s"), V.is_valid_time_text("t")).first()) == ("ORBUSDT", False)


def test_price_series_keeps_rows_before_a_fractional_end(spark, tmp_path):
    row = ("2026-02-05 00:00:01.000", 1, "ORBUSDT", 2.0, 1.0, 1, 1, "2026-02-05 00:00:01.000")
    spark.createDataFrame([row], tables.AGG_TRADES_SCHEMA).write.parquet(f"{tmp_path}/agg_trades.parquet")
    assert charts.price_series(spark, str(tmp_path), end="2026-02-05 00:00:01.500").count() == 1


def test_forecast_is_no_worse_than_the_last_close_on_a_random_walk(spark, data_root):
    closes = models.hourly_closes(spark, os.path.join(data_root, "sf0.01")).cache()
    past = models.forecasts_by_hour(closes, damping=models.fitted_damping(closes))
    came = closes.select(F.col("sym").alias("Symbol"), F.col("hour").alias("forecast_hour"), "close")
    error = lambda c: F.avg(F.pow(F.log(F.col(c) / F.col("close")), F.lit(2)))
    fitted, last = past.join(came, ["Symbol", "forecast_hour"]).agg(error("forecast_close"), error("last_close")).first()
    assert fitted <= last + 1e-12
