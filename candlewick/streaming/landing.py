"""Streaming landings: a topic in, a typed stored table out.

Each landing is one Structured Streaming query: topic envelope -> decode
(one narrow projection) -> sink, with its own checkpoint.  Parquet table
sinks are exactly-once through the file sink's commit log; JDBC sinks append
each micro-batch, optionally through a transactional batch ledger that makes
replayed batches no-ops.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import decode as D
from candlewick.operators import specs as S
from candlewick.sinks import jdbc
from candlewick.sources.topics import FileTopic, KafkaTopic, read_topic_stream


@dataclass(frozen=True)
class Trigger:
    """How micro-batches are scheduled: all available data then stop, or every interval."""

    available_now: bool = True
    processing_time: str | None = None

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer


def decoded_stream(spark: SparkSession, source: KafkaTopic | FileTopic, spec: S.MessageSpec,
                   keys: dict[str, str], profile: str = "exact") -> DataFrame:
    return D.decode(read_topic_stream(spark, source), spec, keys, profile)


def land_to_files(spark: SparkSession, source: KafkaTopic | FileTopic, spec: S.MessageSpec,
                  keys: dict[str, str], table_path: str, checkpoint: str, profile: str = "exact",
                  trigger: Trigger = Trigger(), query_name: str | None = None) -> StreamingQuery:
    """Land a topic into a Parquet table (exactly once across restarts)."""
    w = (decoded_stream(spark, source, spec, keys, profile).writeStream.format("parquet")
         .option("path", table_path).option("checkpointLocation", checkpoint).outputMode("append"))
    if query_name:
        w = w.queryName(query_name)
    return trigger.apply(w).start()


def land_to_jdbc(spark: SparkSession, source: KafkaTopic | FileTopic, spec: S.MessageSpec,
                 keys: dict[str, str], jdbc_options: dict[str, str], checkpoint: str,
                 profile: str = "exact", replay_safe: bool = False,
                 trigger: Trigger = Trigger()) -> StreamingQuery:
    """Land a topic into a database table, one append per micro-batch.

    With ``replay_safe`` each batch goes through :func:`candlewick.sinks.jdbc.append_once`,
    so a batch delivered twice or failed midway is stored exactly once.
    """
    stream = decoded_stream(spark, source, spec, keys, profile)
    writer_fn = replay_safe_writer(jdbc_options, ledger_id(checkpoint)) if replay_safe else (
        lambda df, batch_id: jdbc.append(df, jdbc_options))
    w = stream.writeStream.foreachBatch(writer_fn).option("checkpointLocation", checkpoint).outputMode("append")
    return trigger.apply(w).start()


def ledger_id(checkpoint: str) -> str:
    """A stable id for a streaming query: the same checkpoint gives the same id across restarts."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:32]


def replay_safe_writer(jdbc_options: dict[str, str], query_id: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each (query, batch) once."""

    def write(df: DataFrame, batch_id: int) -> None:
        jdbc.append_once(df, batch_id, query_id, jdbc_options)

    return write


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait for every query; the first failure stops the others and is raised."""
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if q.exception() is not None:
                    raise q.exception()
                if not q.isActive:
                    pending.remove(q)
            if pending:
                try:
                    spark.streams.awaitAnyTermination(timeout=5)
                finally:
                    spark.streams.resetTerminated()
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        spark.streams.resetTerminated()  # later waits must not report these failures again
        raise


def to_console(stream: DataFrame, num_rows: int = 2_000_000_000, checkpoint: str | None = None,
               trigger: Trigger = Trigger()) -> StreamingQuery:
    """Print each micro-batch whole, cells untruncated (for looking at a live topic)."""
    w = (stream.writeStream.format("console").option("truncate", "false")
         .option("numRows", str(num_rows)).outputMode("append"))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return trigger.apply(w).start()
