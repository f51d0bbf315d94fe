"""A keyed table maintained by upserts from streaming micro-batches.

Without a transactional table format, an upsert is stored as an append-only
log of versions partitioned by ``batch_id``.  Every ``COMPACT_EVERY`` batches
the log is folded into a snapshot with one row per key, and reads start from
the newest snapshot.  How rows of a key are folded is up to the table: by
default the newest batch wins.  A replayed batch appends the same rows again
under the same batch id, which leaves the current table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from candlewick.sinks import files

#: Reduces rows (with their ``batch_id``) to one per key.
Fold = Callable[[DataFrame], DataFrame]
COMPACT_EVERY = 100


def newest(keys: list[str], columns: list[str]) -> Fold:
    """Keep the row of the last batch that changed a key."""
    values = F.struct(*(c for c in columns if c not in keys))
    return lambda log: log.groupBy(*keys).agg(F.max_by(values, F.col("batch_id")).alias("_v")).select(*keys, "_v.*").select(*columns)


def upsert(batch: DataFrame, batch_id: int, path: str, fold: Fold | None = None, compact_every: int = COMPACT_EVERY) -> None:
    """Record one micro-batch of changed rows (each key at most once per batch); with ``fold``, compact on schedule."""
    batch.withColumn("batch_id", F.lit(int(batch_id))).write.mode("append").partitionBy("batch_id").parquet(path)
    if fold and (batch_id + 1) % compact_every == 0:
        compact(batch.sparkSession, path, batch.schema, fold, batch_id)


def versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What is stored, with ``batch_id``: the newest snapshot and all later batches; none if nothing was ever written."""
    stored = StructType([*schema.fields, StructField("batch_id", LongType())])
    if not files.exists(spark, path):
        return spark.createDataFrame([], stored)
    log = spark.read.schema(stored).parquet(path)
    done = files.finished_versions(spark, f"{path}_snapshots")
    if not done:
        return log
    snapshot = spark.read.schema(schema).parquet(f"{path}_snapshots/v={done[-1]}").withColumn("batch_id", F.lit(done[-1]).cast("long"))
    return snapshot.unionByName(log.where(F.col("batch_id") > done[-1]))


def current(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The table as of the last batch: the newest version of each key."""
    return newest(keys, schema.names)(versions(spark, path, schema))


def compact(spark: SparkSession, path: str, schema: StructType, fold: Fold, batch_id: int) -> None:
    """Fold everything up to ``batch_id`` into a snapshot; one that was already begun is left to the next schedule."""
    snapshot = f"{path}_snapshots/v={int(batch_id)}"
    if not files.exists(spark, snapshot):
        fold(versions(spark, path, schema).where(F.col("batch_id") <= batch_id)).write.parquet(snapshot)
