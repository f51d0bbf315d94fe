"""Command line: run a batch job, a landing or the fan-out.

    python -m candlewick job chart_series --base-dir /data/landed --out /data/charts/hourly
    python -m candlewick land --kind trades --base-dir /data/landed --out /data/trades \\
        --checkpoint /chk/trades [--kafka-servers host:9092] [--every "10 seconds"]
    python -m candlewick land-db --kind trades --base-dir /data/landed --url jdbc:mysql://db/market \\
        --table trades --user loader --checkpoint /chk/trades_db [--driver com.mysql.cj.jdbc.Driver]
    python -m candlewick fanout --frames-dir /data/frames --checkpoint /chk/fanout \\
        (--out /data/topics | --kafka-servers host:9092)

The database password is read from the environment variable CANDLEWICK_DB_PASSWORD.

On a cluster, submit ``candlewick/__main__.py`` with ``spark-submit`` and the
package on the Python path; the same arguments follow.  Batch job results are
written as Parquet to a new folder; landings run until stopped with
``--every``, or over everything available and then exit without it.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import specs as S
from candlewick.plans import (
    analytics, candles, charts, currency, decoding, downsampling, feed, history, inventory, market, models, patterns, periods, quality, summaries, topics)
from candlewick.session import build_session, prepare
from candlewick.sinks import jdbc
from candlewick.sources import keymaps, tables
from candlewick.sources.topics import FileTopic, KafkaTopic, read_frame_stream
from candlewick.streaming import jobs, landing

#: Batch jobs runnable by name: (spark, base_dir) -> DataFrame.
BATCH_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    fn.__name__: fn for fn in (
        decoding.trades_exact, decoding.candles_exact, decoding.tickers_exact,
        decoding.trades_compat, decoding.candles_compat, decoding.tickers_compat,
        feed.route_frames, feed.route_unrouted, feed.subscription_filter, feed.feed_mix_daily,
        feed.late_frame_report, feed.duplicate_frames, feed.feed_outages,
        topics.topic_partition_summary, topics.topic_throughput, topics.ingest_lag,
        charts.chart_series, charts.vwap_series, charts.daily_summary, charts.symbol_activity,
        charts.closed_candle_series, charts.moving_average_series, charts.latest_candle_state,
        charts.latest_ticker_per_symbol, charts.top_movers, charts.symbol_table_coverage,
        candles.candles_from_trades, candles.candle_rollup, candles.candle_gaps,
        candles.candle_vs_trade_reconcile, candles.ticker_from_trades,
        analytics.return_volatility, analytics.symbol_return_correlation, analytics.price_outliers,
        analytics.trade_bursts, analytics.trade_id_gaps, analytics.trade_size_quantiles,
        quality.candle_consistency_check, quality.ticker_consistency_check, quality.stored_time_text_check,
        quality.profile_drift_report, history.turnover_in_usdt, history.crossover_backtest, inventory.wire_field_inventory,
        models.price_forecast, models.volatility_regimes, downsampling.downsampled_price_series, market.market_index,
        market.lowest_risk_portfolio, summaries.trade_range_statistics, periods.change_points, patterns.repeated_price_patterns,
        currency.currency_loops,
    )
}

KINDS = {"trades": S.TRADES, "candles": S.CANDLES, "tickers": S.TICKERS}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="candlewick", description="Market-data feed jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    j = sub.add_parser("job", help="run a batch job and write its result")
    j.add_argument("name", choices=sorted(BATCH_JOBS))
    j.add_argument("--base-dir", required=True, help="folder holding the landed tables")
    j.add_argument("--out", required=True, help="new folder for the result (Parquet)")

    for name, text in (("land", "land a topic into a typed table of files"), ("land-db", "land a topic into a database table")):
        land = sub.add_parser(name, help=text)
        land.add_argument("--kind", choices=sorted(KINDS), required=True)
        land.add_argument("--base-dir", required=True, help="folder with the tables topic_records and key_renames")
        land.add_argument("--kafka-servers", help="read the topic from Kafka instead of files")
        land.add_argument("--checkpoint", required=True)
        land.add_argument("--every", help='processing-time trigger such as "10 seconds" (runs until stopped)')
        if name == "land":
            land.add_argument("--out", required=True)
        else:
            land.add_argument("--url", required=True, help="JDBC URL of the database")
            land.add_argument("--table", required=True)
            land.add_argument("--user")
            land.add_argument("--driver", help="JDBC driver class, where the URL does not tell")

    fan = sub.add_parser("fanout", help="route raw frames to topics and dead letters")
    fan.add_argument("--frames-dir", required=True, help="folder where frame files land")
    target = fan.add_mutually_exclusive_group(required=True)
    target.add_argument("--out", help="folder for file-backed topics and dead letters")
    target.add_argument("--kafka-servers", help="publish routed frames to Kafka topics")
    fan.add_argument("--checkpoint", required=True)
    fan.add_argument("--every", help='processing-time trigger such as "10 seconds" (runs until stopped)')
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = prepare(spark or build_session(app_name=f"candlewick-{args.command}"))
    trigger = landing.Trigger(processing_time=getattr(args, "every", None))
    if args.command == "job":
        BATCH_JOBS[args.name](spark, args.base_dir).write.mode("errorifexists").parquet(args.out)
        return 0
    if args.command in ("land", "land-db"):
        spec = KINDS[args.kind]
        km = keymaps.read_key_maps(spark, tables.table_path(args.base_dir, "key_renames"))
        keys = keymaps.column_keys(km, spec.key_map)
        topic = S.TOPICS[spec.name]
        source = KafkaTopic(args.kafka_servers, topic) if args.kafka_servers else jobs.topic_source(spark, args.base_dir, topic)
        if args.command == "land":
            q = landing.land_to_files(spark, source, spec, keys, args.out, args.checkpoint, trigger=trigger)
        else:
            opts = jdbc.options(args.url, args.table, args.user, os.environ.get("CANDLEWICK_DB_PASSWORD"), args.driver)
            q = landing.land_to_jdbc(spark, source, spec, keys, opts, args.checkpoint, replay_safe=True, trigger=trigger)
    else:
        frames = read_frame_stream(spark, args.frames_dir)
        q = (jobs.start_kafka_fanout(frames, args.kafka_servers, args.checkpoint, trigger) if args.kafka_servers
             else jobs.start_fanout(spark, frames, args.out, args.checkpoint, trigger=trigger))
    landing.await_all(spark, [q])
    return 0
