"""Trade statistics for any time range, answered from small stored summaries.

Every symbol and hour keeps its number of rows, a sketch of its trade ids and a sketch of
its prices. Sketches merge: those of a range's hours give the range's distinct trades and
price quantiles, however many trades lie behind them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.plans.charts import _trades
from candlewick.session import run_dir
from candlewick.sinks import files

#: 2**14 registers estimate a number of ids to within about one percent (at most 16 KB an hour).
DISTINCT_PRECISION = 14
#: Price ranks are right to within about half a percent (some 10 KB an hour).
QUANTILE_PRECISION = 800

#: Ranges of the standard report: first hour and the hour after the last, UTC.
RANGES = (("2026-02-02 00:00:00", "2026-02-16 00:00:00"), ("2026-02-05 07:00:00", "2026-02-05 19:00:00"), ("2026-02-09 00:00:00", "2026-02-12 00:00:00"))


def hourly_summaries(trades: DataFrame) -> DataFrame:
    """One row per symbol and hour: Symbol, hour, stored_rows, ids and prices (sketches)."""
    rows = trades.where("sym IS NOT NULL AND ts IS NOT NULL AND abs(price) < double('infinity')")
    return rows.groupBy(F.col("sym").alias("Symbol"), F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("stored_rows"), F.hll_sketch_agg("agg_id", DISTINCT_PRECISION).alias("ids"),
        F.kll_sketch_agg_double("price", QUANTILE_PRECISION).alias("prices"))


def range_statistics(summaries: DataFrame, ranges: Iterable[tuple[str, str]] = RANGES) -> DataFrame:
    """Rows, distinct trades, median and 99th percentile price per range and symbol, from hourly summaries alone.

    A range begins and ends (exclusive) at full hours of UTC; ranges may overlap.
    """
    for moment in (m for r in ranges for m in r):
        if not moment.endswith(":00:00"):
            raise ValueError(f"{moment} is not a full hour")
    wanted = F.array(*(F.struct(F.lit(a).cast("timestamp").alias("range_start"), F.lit(b).cast("timestamp").alias("range_end")) for a, b in ranges))
    covering = F.filter(wanted, lambda r: (F.col("hour") >= r["range_start"]) & (F.col("hour") < r["range_end"]))
    merged = summaries.select("*", F.inline(covering)).groupBy("range_start", "range_end", "Symbol").agg(
        F.sum("stored_rows").alias("stored_rows"), F.hll_union_agg("ids").alias("ids"), F.kll_merge_agg_double("prices", QUANTILE_PRECISION).alias("prices"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(f"p{round(100 * q)}")
    return merged.select("range_start", "range_end", "Symbol", "stored_rows", F.hll_sketch_estimate("ids").alias("distinct_trades"), quantile(0.5), quantile(0.99))


def trade_range_statistics(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Store hourly summaries of the trades as a new version of ``store`` and answer the standard ranges from them."""
    trades = _trades(spark, base_dir, distinct=False)
    stored = files.write_version(spark, hourly_summaries(trades), store or run_dir(spark, "trade_range_statistics") + "/hourly")
    return range_statistics(stored)
