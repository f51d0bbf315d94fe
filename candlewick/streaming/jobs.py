"""Streaming jobs over the landed tables, each run to the end of its input.

Every job streams with a checkpoint under a fresh folder of the session's
shared folder, runs with ``availableNow`` (all input, then stop) and returns
the stored result read back as a batch DataFrame.  With a processing-time
trigger the same pipelines run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import decode as D
from candlewick.operators import routing as R
from candlewick.operators import specs as S
from candlewick.plans.charts import TIME_FMT
from candlewick.plans.decoding import _keys
from candlewick.session import prepare, run_dir
from candlewick.sinks import jdbc, keyed
from candlewick.sinks import topics as topic_sink
from candlewick.sources import tables
from candlewick.sources.topics import FileTopic, KafkaTopic, read_topic_stream
from candlewick.streaming import landing
from candlewick.streaming import stateful as ST


def topic_source(spark: SparkSession, base_dir: str, topic: str, files_per_batch: int | None = None) -> FileTopic:
    """A topic among the topic records landed in ``base_dir``."""
    path, glob = tables.stream_location(spark, base_dir, "topic_records")
    return FileTopic(path=path, topic=topic, glob=glob, max_files_per_trigger=files_per_batch)


def land(spark: SparkSession, source: KafkaTopic | FileTopic, spec: S.MessageSpec,
         keys: dict[str, str], work: str, trigger: landing.Trigger = landing.Trigger()) -> StreamingQuery:
    return landing.land_to_files(spark, source, spec, keys, f"{work}/table", f"{work}/checkpoint",
                                 trigger=trigger)


def _landed(spark: SparkSession, base_dir: str, spec: S.MessageSpec, job: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, job)
    q = land(spark, topic_source(spark, base_dir, S.TOPICS[spec.name]), spec, _keys(spark, base_dir, spec), work)
    landing.await_all(spark, [q])
    return spark.read.schema(S.ddl(spec)).parquet(f"{work}/table")


def stream_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the aggregate-trade topic as a typed trade table (checkpointed stream)."""
    return _landed(spark, base_dir, S.TRADES, "stream_trades")


def stream_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the candle topic as a typed candle table, one row per update."""
    return _landed(spark, base_dir, S.CANDLES, "stream_candles")


def stream_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the all-market ticker topic, one typed row per array element."""
    return _landed(spark, base_dir, S.TICKERS, "stream_tickers")


def stream_all_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the trade, candle and ticker landings together; report rows landed per table.

    Three queries, three checkpoints; the first failure stops the others and
    is raised.
    """
    prepare(spark)
    work = run_dir(spark, "stream_all_tables")
    names = {"trades": S.TRADES, "candles": S.CANDLES, "tickers": S.TICKERS}
    queries = [land(spark, topic_source(spark, base_dir, S.TOPICS[spec.name]), spec, _keys(spark, base_dir, spec), f"{work}/{name}")
               for name, spec in names.items()]
    landing.await_all(spark, queries)
    counts = [spark.read.schema(S.ddl(spec)).parquet(f"{work}/{name}/table")
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, spec in names.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def land_trades_resumable(spark: SparkSession, landing_dir: str, work: str,
                          keys: dict[str, str]) -> StreamingQuery:
    """Land trade records arriving as files in ``landing_dir``; restartable on ``work``'s checkpoint."""
    source = FileTopic(path=landing_dir, topic=S.TOPICS["trades"], max_files_per_trigger=1)
    return land(spark, source, S.TRADES, keys, work)


def stream_trades_replay_safe(spark: SparkSession, base_dir: str, url: str | None = None, user: str | None = None,
                              password: str | None = None, driver: str | None = None) -> DataFrame:
    """Land the trade topic into a database so that a replayed micro-batch is stored once.

    Without ``url`` an embedded Derby database under the shared folder is used
    (it lives inside this JVM, so that default only serves local runs).
    """
    prepare(spark)
    work = run_dir(spark, "stream_trades_replay_safe")
    if url is None:
        url = jdbc.derby_url(f"{work}/db")
    opts = jdbc.options(url, "TRADES", user=user, password=password, driver=driver)
    q = landing.land_to_jdbc(spark, topic_source(spark, base_dir, S.TOPICS["trades"]), S.TRADES,
                             _keys(spark, base_dir, S.TRADES), opts, f"{work}/checkpoint", replay_safe=True)
    landing.await_all(spark, [q])
    back = jdbc.read_slices(spark, opts, "Aggregate_trade_ID", 8, push_down_predicate=False)
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in
                         ((n, S.output_type(S.TRADES, n, "exact")) for n in S.TRADES.column_names)])


# --- fan-out -------------------------------------------------------------------

def fanout_records(frames: DataFrame) -> DataFrame:
    """Every frame with its route: routed frames as topic records (no key, the text as
    UTF-8 bytes), unrouted frames with the reason they were not routed."""
    c = R.classify(frames)
    return c.select("frame_id", "route", R.route_topic().alias("topic"),
                    F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
                    F.when(F.col("route") == "unrouted", R.unrouted_reason()).alias("reason"))


def start_fanout(spark: SparkSession, frames: DataFrame, out_path: str, checkpoint: str,
                 trigger: landing.Trigger = landing.Trigger()) -> StreamingQuery:
    """Route a frame stream into a file-backed topic folder partitioned by route.

    ``route=trade|candle|ticker`` hold the published topic records and
    ``route=unrouted`` the dead letters.  Spark's file sink commits each
    micro-batch in its log, so a restart on the checkpoint publishes every
    frame exactly once and readers never see a half-written batch.
    """
    w = (fanout_records(frames).writeStream.format("parquet").partitionBy("route")
         .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append"))
    return trigger.apply(w).start()


def start_kafka_fanout(frames: DataFrame, bootstrap_servers: str, checkpoint: str, trigger: landing.Trigger = landing.Trigger(),
                       extra: dict[str, str] | None = None) -> StreamingQuery:
    """Publish every routed frame of a stream unchanged to its Kafka topic (at least once)."""
    routed = fanout_records(frames).where("route <> 'unrouted'").select("key", "value", "topic")
    w = (routed.writeStream.format("kafka").options(**topic_sink.kafka_options(bootstrap_servers, extra=extra))
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return trigger.apply(w).start()


def ingest_feed_to_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route the raw feed as a stream and publish each frame unchanged to its topic.

    Routed frames are published as UTF-8 values with no key; unrouted frames go
    to the dead letters.  Every frame is published exactly once across restarts.
    """
    prepare(spark)
    work = run_dir(spark, "ingest_feed_to_topics")
    frames = tables.read_stream_table(spark, base_dir, "feed_frames")
    q = start_fanout(spark, frames, f"{work}/topics", f"{work}/checkpoint")
    landing.await_all(spark, [q])
    schema = "frame_id bigint, topic string, key binary, value binary, reason string, route string"
    return spark.read.schema(schema).parquet(f"{work}/topics").select(
        "frame_id", "route", "topic", F.col("value").cast("string").alias("value"))


#: Database table of each message kind, and the column its parallel reads are split on.
DATABASE_TABLES = {"trades": (S.TRADES, "Aggregate_trade_ID", "Price"), "candles": (S.CANDLES, "First_trade_ID", "Close_price"),
                   "tickers": (S.TICKERS, "First_trade_ID", "Last_price")}


def feed_to_database(spark: SparkSession, base_dir: str, kafka_servers: str | None = None, url: str | None = None,
                     user: str | None = None, password: str | None = None, driver: str | None = None,
                     work: str | None = None) -> DataFrame:
    """The whole chain: the raw feed published to its topics, the topics stored in three database tables.

    Reports per table and symbol how many rows the database holds, their first and last
    event and their price range.  Without ``kafka_servers`` topics are files in the working
    folder; without ``url`` an embedded Derby database is used, for local runs only.
    A run resumes where the last one in the same ``work`` folder stopped.
    """
    prepare(spark)
    work = work or run_dir(spark, "feed_to_database")
    frames = tables.read_stream_table(spark, base_dir, "feed_frames")
    published = (start_kafka_fanout(frames, kafka_servers, f"{work}/published") if kafka_servers
                 else start_fanout(spark, frames, f"{work}/topics", f"{work}/published"))
    landing.await_all(spark, [published])

    url = url or jdbc.derby_url(f"{work}/db")
    opts = {name: jdbc.options(url, name.upper(), user=user, password=password, driver=driver) for name in DATABASE_TABLES}
    landings = []
    for name, (spec, _, _) in DATABASE_TABLES.items():
        topic = S.TOPICS[name]
        source = KafkaTopic(kafka_servers, topic) if kafka_servers else FileTopic(path=f"{work}/topics", topic=topic)
        landings.append(landing.land_to_jdbc(spark, source, spec, _keys(spark, base_dir, spec), opts[name], f"{work}/stored_{name}", "compat", replay_safe=True))
    landing.await_all(spark, landings)

    reports = []
    for name, (_, split_on, price) in DATABASE_TABLES.items():
        stored = jdbc.read_slices(spark, opts[name], split_on, 8, push_down_predicate=False)
        reports.append(stored.groupBy(F.lit(name).alias("table_name"), "Symbol").agg(
            F.count(F.lit(1)).alias("rows"), F.min("Event_time").alias("first_event"), F.max("Event_time").alias("last_event"),
            F.min(F.col(price).cast("double")).alias("low"), F.max(F.col(price).cast("double")).alias("high")))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


# --- stateful ------------------------------------------------------------------

def _run_upserts(spark: SparkSession, stream: DataFrame, work: str, keys: list[str]) -> DataFrame:
    """Upsert a stateful stream's changed rows and return the newest version of each key."""
    schema = stream.schema
    newest = keyed.newest(keys, schema.names)
    q = (stream.writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: keyed.upsert(df, batch_id, f"{work}/table", newest))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    landing.await_all(spark, [q])
    return keyed.current(spark, f"{work}/table", keys, schema)


def live_chart_series(spark: SparkSession, base_dir: str, lateness: str = "4 hours") -> DataFrame:
    """Per-minute trade counts and volume per symbol, kept current as trades stream in."""
    prepare(spark)
    work = run_dir(spark, "live_chart_series")
    stream = ST.live_minute_counts(tables.read_stream_table(spark, base_dir, "agg_trades"), lateness)
    return _run_upserts(spark, stream, work, ["Symbol", "window_start"])


def stream_latest_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest ticker statistics per symbol, upserted as ticker rows stream in."""
    prepare(spark)
    work = run_dir(spark, "stream_latest_ticker")
    stream = ST.latest_ticker(tables.read_stream_table(spark, base_dir, "ticker_stats"))
    return _run_upserts(spark, stream, work, ["Symbol"])


def upsert_candle_state(spark: SparkSession, base_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Latest state of every candle, merged by key from the streaming candle topic.

    Each micro-batch is reduced to one row per candle and stored; the current row
    is the greatest stored one by event time, not the last to arrive.  So an update
    counts however late it comes, and never replaces a newer one.
    """
    prepare(spark)
    work = work or run_dir(spark, "upsert_candle_state")
    decoded = D.decode(read_topic_stream(spark, topic_source(spark, base_dir, S.TOPICS["candles"], files_per_batch)), S.CANDLES,
                       _keys(spark, base_dir, S.CANDLES), "exact")
    columns = S.CANDLES.column_names
    greatest = lambda rows: ST.candle_state(rows, columns)
    q = (decoded.writeStream
         .foreachBatch(lambda df, batch_id: keyed.upsert(greatest(df), batch_id, f"{work}/table", greatest))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    landing.await_all(spark, [q])
    return greatest(keyed.versions(spark, f"{work}/table", decoded.schema))


def stream_candles_from_trades(spark: SparkSession, base_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """One-minute candles built from the trade topic as it streams, with bounded lateness."""
    prepare(spark)
    work = run_dir(spark, "stream_candles_from_trades")
    decoded = D.decode(read_topic_stream(spark, topic_source(spark, base_dir, S.TOPICS["trades"])), S.TRADES,
                       _keys(spark, base_dir, S.TRADES), "exact")
    return _run_upserts(spark, ST.minute_candles(decoded, lateness), work, ["Symbol", "start"])


def stream_dedup_trades(spark: SparkSession, base_dir: str, horizon: str = "1 hour", work: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stored trades streamed with repeats dropped that arrive within ``horizon`` (bounded state)."""
    prepare(spark)
    work = work or run_dir(spark, "stream_dedup_trades")
    stream = ST.dedup_trade_stream(tables.read_stream_table(spark, base_dir, "agg_trades", files_per_batch), horizon)
    q = (stream.writeStream.format("parquet").option("path", f"{work}/table")
         .option("checkpointLocation", f"{work}/checkpoint").outputMode("append")
         .trigger(availableNow=True).start())
    landing.await_all(spark, [q])
    return spark.read.schema(tables.AGG_TRADES_SCHEMA).parquet(f"{work}/table")


def stream_price_alerts(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Alerts for symbols whose price swung five percent within an hour, each stored once.

    A run resumes where the last one in the same ``work`` folder stopped.
    """
    prepare(spark)
    work = work or run_dir(spark, "stream_price_alerts")
    alerts = ST.price_alerts(tables.read_stream_table(spark, base_dir, "agg_trades"))
    q = (alerts.writeStream.format("parquet").option("path", f"{work}/alerts")
         .option("checkpointLocation", f"{work}/checkpoint").outputMode("append").trigger(availableNow=True).start())
    landing.await_all(spark, [q])
    return spark.read.schema(ST.ALERT_SCHEMA).parquet(f"{work}/alerts")


#: Symbols and hours with a price swing of five percent (DuckDB, tables registered as views under their names).
PRICE_SWING_HOURS_SQL = f"""
WITH t AS (SELECT upper(trim(Symbol)) AS sym, date_trunc('hour', try_strptime(Trade_time, '{TIME_FMT}')) AS hour, Price::DOUBLE AS p FROM agg_trades)
SELECT sym AS Symbol, hour FROM t WHERE sym IS NOT NULL AND hour IS NOT NULL AND p > 0
GROUP BY 1, 2 HAVING max(p) >= 1.05 * min(p)
"""
