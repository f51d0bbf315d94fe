"""Steady periods in a symbol's history, and the moments at which it changed.

An hourly series is split so that the squared distances from each period's mean, plus a
price for every period, are smallest. The price grows with how much the series moves from
hour to hour, so noise alone makes no period. Series have one value an hour: they are
short however many trades there were, and each is split exactly, in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import stored as ST
from candlewick.plans.charts import _trades


def split_series(values: np.ndarray) -> list[int]:
    """Where the best split's periods begin; of equally good splits, the one with fewest periods."""
    n = len(values)
    if n == 1:
        return [0]
    steps = np.diff(values)
    price = float(steps @ steps) / (n - 1) * np.log(n)  # twice half the mean squared step, times ln(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    same = 1e-12 * max(squares[-1], price, 1e-300)  # costs closer than this are equal
    cost, count, begin = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        size = end - np.arange(end)
        spread = np.maximum(squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / size, 0)
        total = cost[:end] + spread + price
        good = np.flatnonzero(total <= total.min() + same)
        begin[end] = good[np.argmin(count[good])]
        cost[end], count[end] = total[begin[end]], count[begin[end]] + 1
    starts, end = [], n
    while end:
        end = int(begin[end])
        starts.append(end)
    return starts[::-1]


def _periods(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("hour", ignore_index=True)
    starts = split_series(rows["value"].to_numpy())
    ends = [*starts[1:], len(rows)]
    return pd.DataFrame({
        "Symbol": rows["Symbol"][0], "measure": rows["measure"][0], "first_hour": rows["hour"][starts].to_numpy(), "last_hour": rows["hour"][[e - 1 for e in ends]].to_numpy(),
        "hours": np.diff([*starts, len(rows)]), "level": [rows["value"][a:b].mean() for a, b in zip(starts, ends)]})


def change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steady periods of every symbol's log price and log volume, hour by hour: a row per period."""
    t = _trades(spark, base_dir).where(
        "sym IS NOT NULL AND ts IS NOT NULL AND price > 0 AND price < double('infinity') AND qty >= 0 AND qty < double('infinity')")
    hours = t.groupBy(F.col("sym").alias("Symbol"), F.date_trunc("hour", "ts").alias("hour")).agg(
        F.log(F.max_by("price", ST.close_key())).alias("price"), F.log1p(F.sum("qty")).alias("volume"))
    # Hours travel as numbers: pandas has no time before 1677 or after 2262.
    series = hours.select("Symbol", F.unix_seconds("hour").alias("hour"), F.inline(F.array(
        *(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("price", "volume")))))
    found = series.groupBy("Symbol", "measure").applyInPandas(_periods, "Symbol string, measure string, first_hour long, last_hour long, hours int, level double")
    return found.withColumns({c: F.timestamp_seconds(c) for c in ("first_hour", "last_hour")})
