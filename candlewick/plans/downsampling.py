"""Price series reduced to a fixed number of points that keep the shape of their peaks.

The largest-triangle method picks one point from each of many groups in turn: the one
that spans the largest triangle with the point picked before it and the mean of the next
group. Each pick depends on the one before, but only a group's extreme prices can win, so
trades are first reduced to a few candidates per moment, in parallel, and one short chain
per symbol then runs over these. Equal areas go to the earliest point; the chain is
checked against all points for that, and repeated where an earlier one was missing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.plans.charts import _trades
from candlewick.session import run_dir
from candlewick.sinks import files

POINTS = 500
#: Areas that differ by no more than this are equal.
SAME_AREA = 1e-6

_POINT = ("i", "at", "ratio", "ts", "price")
_PICKED = ("sym string, grp long, i long, at double, ratio double, ts timestamp, price double, next_at double, next_ratio double, "
           "area double, before_at double, before_ratio double")


def numbered_trades(trades: DataFrame) -> DataFrame:
    """Every trade's place in its symbol's series: sym, i (from 0), n (of the symbol), ts, at (seconds since its first trade), price, ratio (to its first price).

    Trades are ordered only within a minute. How many come before a minute is summed up
    over one row per minute, so no task sorts all trades of a popular symbol.
    """
    key = F.struct("ts", "agg_id", "price")  # a missing id comes first
    rows = trades.select("sym", F.date_trunc("minute", "ts").alias("minute"), "ts", "agg_id", "price")
    minutes = rows.groupBy("sym", "minute").agg(F.count(F.lit(1)).alias("size"), F.min(key).alias("opening"))
    whole, so_far = Window.partitionBy("sym"), Window.partitionBy("sym").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("sym", "minute", F.coalesce(F.sum("size").over(so_far), F.lit(0)).alias("before"),
                             F.sum("size").over(whole).alias("n"), F.min("opening").over(whole).alias("first"))
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy("sym", "minute").orderBy(key)))
    seconds = (F.unix_micros("ts") - F.unix_micros("first.ts")) / 1e6
    return placed.join(minutes, ["sym", "minute"]).select(
        "sym", (F.col("before") + F.col("place") - 1).alias("i"), "n", "ts", seconds.alias("at"), "price", (F.col("price") / F.col("first.price")).alias("ratio"))


def _area(point: tuple, before: tuple, after: tuple):
    """Area of a triangle of (at, ratio) pairs: numbers, arrays or columns."""
    return ((after[0] - before[0]) * (point[1] - before[1]) - (after[1] - before[1]) * (point[0] - before[0])) / 2


def _chain(rows: pd.DataFrame) -> pd.DataFrame:
    """Pick one candidate of each group of one symbol, in order."""
    rows = rows.sort_values(["grp", "i"], ignore_index=True)
    at, ratio, next_at, next_ratio = (rows[c].to_numpy() for c in ("at", "ratio", "next_at", "next_ratio"))
    starts = np.flatnonzero(np.diff(rows["grp"].to_numpy(), prepend=-1))
    picked, best, before = [], [], []
    for start, stop in zip(starts, np.append(starts[1:], len(rows))):
        last = (at[picked[-1]], ratio[picked[-1]]) if picked else (at[start], ratio[start])
        areas = np.abs(_area((at[start:stop], ratio[start:stop]), last, (next_at[start], next_ratio[start])))
        picked.append(start + int(np.argmax(areas >= areas.max() - SAME_AREA)))
        best.append(areas.max())
        before.append(last)
    return rows.loc[picked].assign(area=best, before_at=[b[0] for b in before], before_ratio=[b[1] for b in before])


def downsample(points: DataFrame, most: int = POINTS) -> DataFrame:
    """At most so many points of every symbol's series (as numbered_trades gives it): sym, i, ts, price.

    The first and last point stay; those between form most - 2 groups of nearly equal size.
    """
    spark, work = points.sparkSession, run_dir(points.sparkSession, "downsample")
    inner, groups = F.col("n") - 2, most - 2
    # Group g ends at point floor(g * inner / groups), so point i is in group ceil(i * groups / inner).
    group = F.when(F.col("i") > inner, groups + 1).otherwise(F.floor((F.col("i") * groups + inner - 1) / inner))
    points = files.materialize(spark, points.withColumn("grp", F.when(F.col("n") > most, group.cast("long"))), f"{work}/points")
    long = points.where("grp IS NOT NULL")

    means = long.groupBy("sym", (F.col("grp") - 1).alias("grp")).agg(F.avg("at").alias("next_at"), F.avg("ratio").alias("next_ratio"))
    point = F.struct(*_POINT)
    moments = long.groupBy("sym", "grp", "at").agg(
        F.min_by(point, F.struct("price", "i")).alias("low"), F.max_by(point, F.struct("price", -F.col("i"))).alias("high"), F.min(point).alias("first"))
    candidates = files.materialize(spark, moments.select("sym", "grp", F.inline(F.array_distinct(F.array("low", "high", "first")))), f"{work}/candidates")
    for attempt in range(groups + 1):
        ready = candidates.join(means, ["sym", "grp"], "left").withColumns(
            {"next_at": F.coalesce("next_at", "at"), "next_ratio": F.coalesce("next_ratio", "ratio")})  # nothing follows the last point
        chain = files.materialize(spark, ready.groupBy("sym").applyInPandas(_chain, _PICKED), f"{work}/chain_{attempt}")
        # An earlier point of equal area that was no candidate becomes one.
        picked = chain.where(F.col("grp").between(1, groups)).select("sym", "grp", F.col("i").alias("picked"), "area", "before_at", "before_ratio", "next_at", "next_ratio")
        area = F.abs(_area(*((F.col(f"{side}at"), F.col(f"{side}ratio")) for side in ("", "before_", "next_"))))
        earlier = long.join(picked, ["sym", "grp"]).where((F.col("i") < F.col("picked")) & (area >= F.col("area") - SAME_AREA))
        missed = earlier.groupBy("sym", "grp").agg(F.min(point).alias("p")).select("sym", "grp", "p.*")
        missed = files.materialize(spark, missed.join(candidates.select("sym", "i"), ["sym", "i"], "left_anti").select("sym", "grp", *_POINT), f"{work}/missed_{attempt}")
        if missed.isEmpty():
            break
        candidates = candidates.unionByName(missed)
    short = points.where("grp IS NULL")
    return short.select("sym", "i", "ts", "price").unionByName(chain.select("sym", "i", "ts", "price"))


def price_points(trades: DataFrame, most: int = POINTS) -> DataFrame:
    """Every symbol's price series reduced to at most so many points: Symbol, point (from 1), time, price."""
    priced = trades.where("sym IS NOT NULL AND ts IS NOT NULL AND price > 0 AND price < double('infinity')")
    kept = downsample(numbered_trades(priced), most)
    place = F.row_number().over(Window.partitionBy("sym").orderBy("i"))
    return kept.select(F.col("sym").alias("Symbol"), place.alias("point"), F.col("ts").alias("time"), "price")


def downsampled_price_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every symbol's stored trades as a chart of at most 500 points."""
    return price_points(_trades(spark, base_dir))
