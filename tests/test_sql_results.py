"""Each job against SQL stating its result (DuckDB over the same Parquet tables)."""

import os

import pytest

from candlewick.plans import analytics, candles, charts, feed, history, quality, topics
from tests.helpers import assert_same, duck, duck_rows, spark_rows

CASES = [
    (charts.price_series, charts.PRICE_SERIES_SQL),
    (charts.chart_series, charts.HOURLY_OHLC_SQL),
    (charts.vwap_series, charts.HOURLY_VWAP_SQL),
    (charts.daily_summary, charts.DAILY_SUMMARY_SQL),
    (charts.symbol_activity, charts.SYMBOL_ACTIVITY_SQL),
    (charts.closed_candle_series, charts.CLOSED_MINUTE_CANDLES_SQL),
    (charts.moving_average_series, charts.HOURLY_CLOSE_MOVING_AVERAGE_SQL),
    (charts.latest_candle_state, charts.LATEST_CANDLE_STATE_SQL),
    (charts.missing_candle_closes, charts.MISSING_CANDLE_CLOSES_SQL),
    (charts.latest_ticker_per_symbol, charts.LATEST_TICKER_SQL),
    (charts.top_movers, charts.TOP_MOVERS_SQL),
    (charts.symbol_table_coverage, charts.SYMBOL_TABLE_COVERAGE_SQL),
    (candles.candles_from_trades, candles.MINUTE_CANDLES_FROM_TRADES_SQL),
    (candles.candle_rollup, candles.FIVE_MINUTE_ROLLUP_SQL),
    (candles.candle_gaps, candles.CANDLE_GAPS_SQL),
    (candles.candle_vs_trade_reconcile, candles.CANDLE_TRADE_RECONCILE_SQL),
    (candles.ticker_from_trades, candles.ROLLING_TICKER_FROM_TRADES_SQL),
    (history.repair_candle_history, history.REPAIRED_CANDLES_SQL),
    (history.turnover_in_usdt, history.USDT_TURNOVER_SQL),
    (history.crossover_backtest, history.CROSSOVER_BACKTEST_SQL),
    (analytics.return_volatility, analytics.DAILY_MINUTE_RETURN_VOLATILITY_SQL),
    (analytics.symbol_return_correlation, analytics.HOURLY_RETURN_CORRELATION_SQL),
    (analytics.price_outliers, analytics.MINUTE_MEDIAN_OUTLIERS_SQL),
    (analytics.trade_bursts, analytics.TRADE_BURSTS_SQL),
    (analytics.trade_id_gaps, analytics.TRADE_ID_GAPS_SQL),
    (quality.candle_consistency_check, quality.CANDLE_INVARIANT_VIOLATIONS_SQL),
    (quality.ticker_consistency_check, quality.TICKER_INVARIANT_VIOLATIONS_SQL),
    (quality.stored_time_text_check, quality.STORED_TIME_TEXT_CHECK_SQL),
    (quality.dedup_trades, quality.DEDUPLICATED_TRADES_SQL),
    (topics.topic_partition_summary, topics.TOPIC_PARTITION_SUMMARY_SQL),
    (topics.topic_throughput, topics.TOPIC_MINUTE_THROUGHPUT_SQL),
    (feed.route_frames, feed.FRAME_ROUTES_SQL),
    (feed.feed_mix_daily, feed.DAILY_FEED_MIX_SQL),
    (feed.late_frame_report, feed.LATE_FRAMES_SQL),
    (feed.duplicate_frames, feed.DUPLICATE_FRAME_TEXTS_SQL),
    (feed.feed_outages, feed.FEED_OUTAGES_SQL),
]

# Correlations and volatilities are sums of many rounded terms: compare fewer digits.
DIGITS = {analytics.symbol_return_correlation: 6, analytics.return_volatility: 7,
          candles.ticker_from_trades: 8}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_root, job, sql, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    digits = DIGITS.get(job, 9)
    got = spark_rows(job(spark, base), digits)
    want = duck_rows(duck(base), sql, digits)
    assert_same(got, want, f"{job.__name__} at {scale}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tiled_correlation_matches_sql(spark, data_root, scale):
    # Three symbols per tile: many tile pairs, each pair still counted once.
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    got = spark_rows(analytics.symbol_return_correlation(spark, base, tile_symbols=3), 6)
    want = duck_rows(duck(base), analytics.HOURLY_RETURN_CORRELATION_SQL, 6)
    assert_same(got, want, f"tiled correlation at {scale}")
