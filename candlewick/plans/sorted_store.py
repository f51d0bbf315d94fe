"""A trade store sorted by symbol and time, for charts that read only the files they need.

Rows are dealt out and sorted by place: symbol, then trade time. Any two files then hold
neighbouring, not overlapping, stretches of places. A small catalogue lists each file's
first and last place, and a chart of one symbol and time range opens only the files whose
stretch meets it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import values as V
from candlewick.operators import stored as ST
from candlewick.session import prepare, run_dir
from candlewick.sinks import files
from candlewick.sources import tables

#: Rows that a file should hold, and the most that it may.
FILE_ROWS, MOST_ROWS = 50_000, 100_000


def _place():
    return F.struct(V.norm_symbol("Symbol").alias("symbol"), V.parse_time_text("Trade_time").alias("time"))


def write_sorted(spark: SparkSession, trades: DataFrame, root: str, file_rows: int = FILE_ROWS, most_rows: int = MOST_ROWS) -> str:
    """Write trades as a new version of the sorted store at ``root`` and return the version's folder.

    Rows of equal place are told apart by a hash of the whole row, so even a third of all
    rows without a symbol spreads over many files. Readers see the version once its
    catalogue is finished.
    """
    rows = trades.select(*ST.TRADE_COLUMNS)
    order = [_place(), F.xxhash64(*ST.TRADE_COLUMNS)]
    path = files.next_version(spark, root)
    dealt = rows.repartitionByRange(max(1, -(-rows.count() // file_rows)), *order).sortWithinPartitions(*order)
    dealt.write.option("maxRecordsPerFile", most_rows).parquet(f"{path}/rows")
    stored = spark.read.schema(tables.AGG_TRADES_SCHEMA).parquet(f"{path}/rows")
    catalogue = stored.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.min(_place()).alias("first"), F.max(_place()).alias("last"), F.count(F.lit(1)).alias("rows"))
    catalogue.write.parquet(f"{path}/catalogue")
    return path


def newest_store(spark: SparkSession, root: str) -> str:
    """The folder of the newest finished version."""
    done = files.finished_versions(spark, root, "catalogue/_SUCCESS")
    if not done:
        raise FileNotFoundError(f"no finished store under {root}")
    return f"{root}/v={done[-1]}"


def read_all(spark: SparkSession, store: str) -> DataFrame:
    """Every stored row with the name of the file that holds it."""
    rows = spark.read.schema(tables.AGG_TRADES_SCHEMA).parquet(f"{store}/rows")
    return rows.select(F.col("_metadata.file_name").alias("file"), *ST.TRADE_COLUMNS)


def read_range(spark: SparkSession, store: str, symbol: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The stored trades of one symbol from ``start`` to ``end`` (UTC, exclusive), from the files that can hold them."""
    symbol, (start, end) = symbol.strip().upper(), (F.lit(f"{t:%Y-%m-%d %H:%M:%S.%f}").cast("timestamp") for t in (start, end))
    place = lambda time: F.struct(F.lit(symbol).alias("symbol"), time.alias("time"))
    meeting = spark.read.parquet(f"{store}/catalogue").where((F.col("first") < place(end)) & (F.col("last") >= place(start)))
    paths = [row.path for row in meeting.select("path").orderBy("first").collect()]  # names of the files that the chart reads anyway
    reader = spark.read.schema(tables.AGG_TRADES_SCHEMA)
    rows = reader.parquet(*paths) if paths else spark.createDataFrame([], tables.AGG_TRADES_SCHEMA)
    time = V.parse_time_text("Trade_time")
    return rows.where((V.norm_symbol("Symbol") == symbol) & (time >= start) & (time < end))


def sorted_trade_store(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite the stored trades by symbol and time, and read the new store back."""
    prepare(spark)
    root = root or run_dir(spark, "sorted_trade_store") + "/trades"
    write_sorted(spark, tables.read_table(spark, base_dir, "agg_trades"), root)
    return read_all(spark, newest_store(spark, root))
