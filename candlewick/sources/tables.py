"""Reading the landed tables and topic records.

Tables are Parquet datasets under one base folder, one per table name.  Readers
select only the columns a job needs and filter on ``topic`` before anything
else, so Parquet column pruning and predicate pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns of a topic record, as a topic source delivers it.
TOPIC_RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, "
                       "offset bigint, timestamp timestamp, timestampType int")
FEED_FRAME_SCHEMA = "frame_id bigint, received_at timestamp, value string"
AGG_TRADES_SCHEMA = ("Event_time string, Aggregate_trade_ID bigint, Symbol string, Price float, "
                     "Quantity float, First_trade_ID bigint, Last_trade_ID bigint, Trade_time string")
TICKER_STATS_SCHEMA = (
    "Last_price float, Statistics_close_time string, Event_time string, First_trade_ID int, "
    "High_price float, Low_price float, Last_trade_ID int, Total_number_of_trades int, "
    "Open_price float, Statistics_open_time string, Price_change_percent float, Price_change float, "
    "Total_traded_quote_asset_volume float, Last_quantity float, Symbol string, "
    "Total_traded_base_asset_volume float, Weighted_average_price float")
KLINES_SCHEMA = (
    "Event_time string, Symbol string, Kline_start_time string, Kline_close_time string, "
    "Time_interval string, First_trade_ID bigint, Last_trade_ID bigint, Open_price float, "
    "Close_price float, High_price float, Low_price float, Base_asset_volume float, "
    "Number_of_trades float, Is_this_kline_closed boolean, Quote_asset_volume float, "
    "Taker_buy_base_asset_volume float, Taker_buy_quote_asset_volume float")

SCHEMAS = {
    "topic_records": TOPIC_RECORD_SCHEMA,
    "feed_frames": FEED_FRAME_SCHEMA,
    "agg_trades": AGG_TRADES_SCHEMA,
    "ticker_stats": TICKER_STATS_SCHEMA,
    "klines": KLINES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_location(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream a table from, and the file name to look for in it.

    A table written by Spark is a folder of part files and is streamed as it is.
    A file stream reads folders only, so a table in a single file is found by name
    in the folder around it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(base_dir, name), None) if status.isDirectory() else (base_dir, f"{name}.parquet")


def read_stream_table(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table, of one file or many (new files are picked up as they land)."""
    path, glob = stream_location(spark, base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def topic_records(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """Topic records, optionally of one topic only (pushed down to the scan)."""
    df = read_table(spark, base_dir, "topic_records")
    return df if topic is None else df.filter(F.col("topic") == topic)
