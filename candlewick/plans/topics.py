"""Jobs over topic records: envelopes, payload encoding, partitions and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import payload as P
from candlewick.session import prepare, run_dir
from candlewick.sinks import topics as topic_sink
from candlewick.sources import tables


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return tables.read_table(spark, base_dir, "topic_records")


def envelope_inspect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with the payload as text beside topic, partition, key and offset.

    A payload that is not valid UTF-8 is shown as NULL and flagged, never
    failing the job.
    """
    r = _records(spark, base_dir)
    ok = P.is_utf8("value")
    return r.select(F.when(ok, F.col("value").cast("string")).alias("value_text"),
                    ok.alias("valid_utf8"), "topic", "partition", "key", "offset")


def utf8_payload_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose payload bytes are not valid UTF-8, with the payload size."""
    r = _records(spark, base_dir)
    return (r.filter(F.col("value").isNotNull() & ~P.is_utf8("value"))
             .select("topic", "partition", "offset", F.octet_length("value").cast("int").alias("bytes")))


def topic_partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets and time range."""
    r = _records(spark, base_dir)
    s = r.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("_distinct"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return s.select("topic", "partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing"),
                    "first_ts", "last_ts")


def topic_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, payload bytes and keyed records per topic, partition and minute of append."""
    r = _records(spark, base_dir)
    return (r.groupBy("topic", "partition", F.date_trunc("minute", "timestamp").alias("minute"))
             .agg(F.count(F.lit(1)).alias("records"),
                  F.coalesce(F.sum(F.coalesce(F.octet_length("value"), F.lit(0))), F.lit(0)).cast("bigint").alias("bytes"),
                  F.count("key").alias("keyed")))


def ingest_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly delay between message event time ``E`` and topic append time, per topic."""
    r = _records(spark, base_dir)
    text = P.utf8_text("value")
    staged = r.select("topic", "timestamp", text.alias("_t"))
    staged = P.compute_once(staged, _v=P.parse(F.col("_t")))
    e = F.when(P.json_shape(F.col("_t"), F.col("_v")) == "object", P.json_integer(F.col("_v"), "$['E']"))
    ts_ms = F.floor(F.unix_micros("timestamp") / F.lit(1000)).cast("bigint")
    lag = P.compute_once(staged, lag_ms=F.try_subtract(ts_ms, e)).select(
        "topic", F.date_trunc("hour", "timestamp").alias("hour"), "lag_ms").filter(F.col("lag_ms").isNotNull())
    return lag.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.avg("lag_ms").cast("double").alias("avg_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count(F.when(F.col("lag_ms") > 60000, F.lit(1))).alias("late"))


def keyed_by_symbol(records: DataFrame, target_topic: str) -> DataFrame:
    """Trade records re-keyed by their symbol, value bytes unchanged.

    The key is the UTF-8 of the top-level ``s`` when the payload is valid UTF-8,
    a JSON object and ``s`` is a string; otherwise the key is NULL.
    """
    ok = P.is_utf8("value")
    text = F.when(ok, F.col("value").cast("string"))
    staged = records.select("partition", "offset", "value", text.alias("_t"))
    staged = staged.select("partition", "offset", "value", "_t", P.parse(F.col("_t")).alias("_v"))
    s = F.when(P.json_shape(F.col("_t"), F.col("_v")) == "object", P.json_string(F.col("_v"), "$['s']"))
    return staged.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                         F.encode(s, "UTF-8").alias("key"), "value",
                         F.lit(target_topic).alias("topic"))


def republish_keyed_by_symbol(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The trade topic copied to ``mkt.aggtrade.keyed`` with each record keyed by symbol.

    Records are published to a file-backed topic (a failed write fails the
    job) and the published records are read back.  With Kafka, the same
    records go to :func:`candlewick.sinks.topics.publish_kafka`, whose
    producer settings retry and then fail the write on a send error.
    """
    r = _records(spark, base_dir).filter(F.col("topic") == "mkt.aggtrade")
    path = out_path or run_dir(spark, "republish_keyed_by_symbol") + "/topics"
    topic_sink.publish_files(keyed_by_symbol(r, "mkt.aggtrade.keyed"), path)
    return spark.read.parquet(path).select("src_partition", "src_offset", "key", "value")


# --- the same results in SQL (DuckDB, tables registered as views under their names)

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min("timestamp" AT TIME ZONE 'UTC') AS first_ts, max("timestamp" AT TIME ZONE 'UTC') AS last_ts
FROM topic_records GROUP BY ALL
"""

TOPIC_MINUTE_THROUGHPUT_SQL = """
SELECT topic, "partition", date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS minute,
       count(*) AS records, coalesce(sum(octet_length(value)), 0) AS bytes, count(key) AS keyed
FROM topic_records GROUP BY ALL
"""
