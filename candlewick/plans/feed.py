"""Jobs over the raw feed: routing, dead letters, subscriptions and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions import payload as P
from candlewick.operators import decode as D
from candlewick.operators import routing as R
from candlewick.operators import specs as S
from candlewick.session import prepare, run_dir
from candlewick.sinks import files
from candlewick.sources import keymaps, tables


def _frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "feed_frames")


def classified_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return R.classify(_frames(spark, base_dir))


def route_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw frame with exactly one route: trade, candle, ticker or unrouted."""
    return classified_frames(spark, base_dir).select("frame_id", "route")


def dead_letters(frames: DataFrame) -> DataFrame:
    """Frames no route accepts, unchanged, with the reason (frames from :func:`R.classify`)."""
    return frames.filter(F.col("route") == "unrouted").select(
        "frame_id", "value", R.unrouted_reason().alias("reason"))


def route_unrouted(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Dead letters: frames no route accepts, written to a dead-letter folder and read back."""
    path = out_path or run_dir(spark, "dead_letters") + "/frames"
    return files.materialize(spark, dead_letters(classified_frames(spark, base_dir)), path)


def subscription_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed frames that some subscription asks for, each once."""
    frames = R.match_keys(classified_frames(spark, base_dir).filter(F.col("route") != "unrouted"))
    subs = tables.read_table(spark, base_dir, "subscriptions")
    return R.subscribed(frames, subs).select("frame_id", "route")


def subscription_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many raw frames each distinct subscription matches (zero when none)."""
    frames = R.match_keys(classified_frames(spark, base_dir).filter(F.col("route") != "unrouted"))
    subs = tables.read_table(spark, base_dir, "subscriptions")
    return R.coverage(frames, subs)


def feed_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames and UTF-8 bytes per UTC day of landing and route."""
    c = classified_frames(spark, base_dir)
    return (c.groupBy(F.to_date("received_at").alias("day"), "route")
             .agg(F.count(F.lit(1)).alias("frames"),
                  F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes")))


def late_frame_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade and candle frames landed more than a minute after their event time."""
    c = classified_frames(spark, base_dir).filter(F.col("route").isin("trade", "candle"))
    e = P.json_integer(F.col("_json"), "$['E']")
    received_ms = F.floor(F.unix_micros("received_at") / F.lit(1000)).cast("bigint")
    lagged = c.select("frame_id", "route", F.try_subtract(received_ms, e).alias("lag_ms"))
    return lagged.filter(F.col("lag_ms") > 60000)


def duplicate_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frame texts landed more than once.

    Texts are told apart by length and SHA-256, so only digests are shuffled.
    """
    prepare(spark)
    f = _frames(spark, base_dir).select("frame_id", "received_at", F.length("value").alias("length"), F.sha2("value", 256).alias("digest"))
    return (f.groupBy("length", "digest")
             .agg(F.min("frame_id").alias("first_frame_id"), F.count(F.lit(1)).alias("copies"),
                  F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
             .filter(F.col("copies") >= 2)
             .select("first_frame_id", "copies", "first_received", "last_received"))


def feed_to_trade_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Subscribed trade frames of the raw feed, decoded into typed trade rows and stored."""
    c = classified_frames(spark, base_dir).filter(F.col("route") == "trade")
    frames = R.match_keys(c)
    subs = tables.read_table(spark, base_dir, "subscriptions")
    # Trade frames are JSON objects already parsed by the router: decode that parse.
    kept = R.subscribed(frames, subs).select("frame_id", "_json")
    km = keymaps.read_key_maps(spark, tables.table_path(base_dir, "key_renames"))
    keys = keymaps.column_keys(km, S.TRADES.key_map)
    rows = kept.select("frame_id", *D.record_columns(F.col("_json"), S.TRADES, keys, "exact"))
    return files.materialize(spark, rows, out_path or run_dir(spark, "feed_to_trade_table") + "/trades")


def feed_outages(spark: SparkSession, base_dir: str, min_gap_seconds: int = 60) -> DataFrame:
    """Periods longer than ``min_gap_seconds`` in which no frame was landed at all.

    Frames are reduced to their first and last landing time per minute; gaps
    are found between consecutive minutes within a day, and the first minute
    of a day looks back to the last landing of the previous day through a
    per-day summary.  Work after the first aggregation is bounded by the
    minutes in the time span, never by the number of frames.  Gaps shorter
    than a minute are not looked for, so ``min_gap_seconds`` is at least 60.
    """
    if min_gap_seconds < 60:
        raise ValueError("min_gap_seconds must be at least 60")
    prepare(spark)
    f = _frames(spark, base_dir).select("received_at")
    minutes = (f.groupBy(F.date_trunc("minute", "received_at").alias("minute"))
                .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
                .withColumn("day", F.to_date("minute")))
    # One row per day: the global order over days is small.
    days = (minutes.groupBy("day").agg(F.max("last").alias("day_last"))
                   .select("day", F.lag("day_last").over(Window.orderBy("day")).alias("prev_day_last")))
    in_day = Window.partitionBy("day").orderBy("minute")
    prev = F.coalesce(F.lag("last").over(in_day), F.col("prev_day_last"))
    gaps = (minutes.join(days, "day")
            .select(prev.alias("gap_start"), F.col("first").alias("gap_end"))
            .withColumn("gap_seconds", (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1e6)))
    return gaps.filter(F.col("gap_seconds") > min_gap_seconds)


# --- the same results in SQL (DuckDB, tables registered as views under their names)

#: Route of every frame.  DuckDB keeps the first of repeated JSON keys where
#: the jobs keep the last, so frames repeating ``e`` may route differently.
FRAME_ROUTES_CTE = """r AS (
  SELECT frame_id, received_at AT TIME ZONE 'UTC' AS received_at, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                   AND json_type(value, '$.e') = 'VARCHAR' AND json_extract_string(value, '$.e') = 'aggTrade'
              THEN 'trade'
              WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                   AND json_type(value, '$.e') = 'VARCHAR' AND json_extract_string(value, '$.e') = 'kline'
              THEN 'candle'
              WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN 'ticker'
              ELSE 'unrouted' END AS route
  FROM feed_frames
)"""

FRAME_ROUTES_SQL = f"""
WITH {FRAME_ROUTES_CTE}
SELECT frame_id, route FROM r
"""

DAILY_FEED_MIX_SQL = f"""
WITH {FRAME_ROUTES_CTE}
SELECT received_at::DATE AS day, route, count(*) AS frames, coalesce(sum(strlen(value)), 0) AS bytes
FROM r GROUP BY ALL
"""

LATE_FRAMES_SQL = f"""
WITH {FRAME_ROUTES_CTE},
lagged AS (
  SELECT frame_id, route,
         CASE WHEN route IN ('trade', 'candle') THEN
           CASE WHEN json_type(value, '$.E') IN ('BIGINT', 'UBIGINT')
                THEN epoch_us(received_at) // 1000 - json_extract(value, '$.E')::BIGINT END
         END AS lag_ms
  FROM r)
SELECT frame_id, route, lag_ms FROM lagged WHERE lag_ms > 60000
"""

DUPLICATE_FRAME_TEXTS_SQL = """
SELECT min(frame_id) AS first_frame_id, count(*) AS copies,
       min(received_at AT TIME ZONE 'UTC') AS first_received, max(received_at AT TIME ZONE 'UTC') AS last_received
FROM feed_frames GROUP BY value HAVING count(*) >= 2
"""

FEED_OUTAGES_SQL = """
WITH f AS (SELECT received_at AT TIME ZONE 'UTC' AS t FROM feed_frames),
g AS (SELECT lag(t) OVER (ORDER BY t) AS gap_start, t AS gap_end FROM f)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 60
"""
