"""The market as a whole: an index of all USDT symbols, and the mix of coins that swings least."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators import stored as ST
from candlewick.plans.charts import TRADES_CTE, _trades
from candlewick.session import run_dir
from candlewick.sinks import files

#: The index when the first day ends.
INDEX_START = 1000.0
#: Share of all days on which a coin must have traded to be part of a portfolio.
TRADED_DAYS = 0.9

_USDT = "sym LIKE '%USDT' AND ts IS NOT NULL AND price > 0 AND price < double('infinity')"


def market_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly index of all USDT symbols, weighted by their turnover on the day before.

    Trades are reduced to closes per symbol and hour first. A day's hours are then rated
    against the end of the day before, and the days are chained over one row each.
    """
    t = _trades(spark, base_dir).where(f"{_USDT} AND qty > 0 AND qty < double('infinity')")
    hours = t.groupBy("sym", F.date_trunc("hour", "ts").alias("hour")).agg(F.max_by("price", ST.close_key()).alias("close"), F.sum(F.col("price") * F.col("qty")).alias("turnover"))
    hours = files.materialize(spark, hours.withColumn("day", F.to_date("hour")), run_dir(spark, "market_index") + "/hours")
    next_day = hours.select("day").distinct().select("day", F.lead("day").over(Window.orderBy("day")).alias("on"))
    ends = hours.groupBy("sym", "day").agg(F.max_by("close", "hour").alias("end"), F.sum("turnover").alias("turnover"))
    share = F.col("turnover") / F.sum("turnover").over(Window.partitionBy("day"))
    members = ends.select("sym", "day", "end", share.alias("weight")).join(F.broadcast(next_day), "day").select("sym", F.col("on").alias("day"), "end", "weight")

    grid = members.join(F.broadcast(hours.select("day", "hour").distinct()), "day").join(hours.select("sym", "hour", "close"), ["sym", "hour"], "left")
    now = F.last("close", ignorenulls=True).over(Window.partitionBy("sym", "day").orderBy("hour"))
    moved = grid.withColumn("move", F.coalesce(now, "end") / F.col("end")).groupBy("day", "hour").agg(
        F.sum(F.col("weight") * F.col("move")).alias("move"), F.count(F.lit(1)).cast("int").alias("members"))
    before = F.sum("log_move").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = moved.groupBy("day").agg(F.log(F.max_by("move", "hour")).alias("log_move")).select("day", F.exp(F.coalesce(before, F.lit(0.0))).alias("begin"))
    return moved.join(F.broadcast(days), "day").select("hour", (INDEX_START * F.col("begin") * F.col("move")).alias("index_value"), "members")


def least_variance(covariance: np.ndarray) -> np.ndarray:
    """Shares of 0 or more, adding up to 1, whose weighted sum varies least.

    They are proportional to the x of 0 or more that makes x'Cx / 2 - sum(x) smallest. The
    coins with a share are found one by one: the most wanted coin joins, and those that
    the new balance would sell short leave.
    """
    n = len(covariance)
    scale = np.trace(covariance) / n
    if not scale > 0:
        return np.full(n, 1 / n)
    c = covariance / scale + 1e-12 * np.eye(n)
    x, held = np.zeros(n), np.zeros(n, bool)
    for _ in range(30 * n):
        wish = np.where(held, -np.inf, 1 - c @ x)
        if wish.max() <= 1e-10:
            break
        held[wish.argmax()] = True
        while True:
            aim = np.zeros(n)
            aim[held] = np.linalg.solve(c[np.ix_(held, held)], np.ones(held.sum()))
            short = held & (aim <= 0)
            if not short.any():
                x = aim
                break
            x += (x[short] / (x[short] - aim[short])).min() * (aim - x)
            held &= x > 1e-15
            x[~held] = 0
    return x / x.sum()


def _co_moments(coins: list[str]):
    """Per task, the number of hours, the sums of returns and the sums of their products."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((len(coins) + 1, len(coins))), 0
        for rows in batches:
            returns = np.array(rows["returns"].tolist(), float)
            total[0] += returns.sum(axis=0)
            total[1:] += returns.T @ returns
            n += len(returns)
        if n:
            yield pd.DataFrame({"line": np.arange(len(total)), "n": n, "sums": list(total)})

    return run


def lowest_risk_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of steadily traded USDT coins whose hourly return varies least, with that risk.

    Only sums over hours reach the driver: one number per pair of coins.
    """
    t = _trades(spark, base_dir, distinct=False).where(_USDT)
    closes = t.groupBy("sym", F.date_trunc("hour", "ts").alias("hour")).agg(F.max_by("price", ST.close_key()).alias("close"))
    closes = files.materialize(spark, closes, run_dir(spark, "lowest_risk_portfolio") + "/closes")
    days = closes.select(F.to_date("hour").alias("day")).distinct().count()
    traded = closes.groupBy("sym").agg(F.count_distinct(F.to_date("hour")).alias("days"), F.min("hour").alias("since"))
    chosen = traded.where(F.col("days") >= TRADED_DAYS * days - 1e-9).orderBy("sym").collect()
    result = "Symbol string, weight double, risk double"
    if not chosen:
        return spark.createDataFrame([], result)
    coins = [r.sym for r in chosen]

    grid = closes.select("hour").distinct().select("hour", F.explode(F.lit(coins)).alias("sym")).join(closes, ["sym", "hour"], "left")  # a row per coin and hour
    by_hour = Window.partitionBy("sym").orderBy("hour")
    carried = grid.select("sym", "hour", F.last("close", ignorenulls=True).over(by_hour).alias("price"))
    returns = carried.select("sym", "hour", (F.col("price") / F.lag("price").over(by_hour) - 1).alias("r")).where(F.col("hour") > F.lit(max(r.since for r in chosen)))
    lines = returns.groupBy("hour").agg(F.sort_array(F.collect_list(F.struct("sym", "r"))).alias("all")).select(F.col("all.r").alias("returns"))
    sums = lines.mapInPandas(_co_moments(coins), "line int, n long, sums array<double>").select("line", "n", F.posexplode("sums"))
    table = sums.groupBy("line", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")).toPandas()
    if table.empty or table["n"][0] < 2:  # no two returns to compare
        return spark.createDataFrame([(c, 1 / len(coins), None) for c in coins], result)
    n, total = int(table["n"][0]), table.pivot(index="line", columns="pos", values="total").to_numpy()
    covariance = (total[1:] - np.outer(total[0], total[0]) / n) / (n - 1)
    weights = least_variance(covariance)
    risk = float(np.sqrt(max(weights @ covariance @ weights, 0)))
    return spark.createDataFrame([(c, float(w), risk) for c, w in zip(coins, weights)], result)


#: The index from the trades themselves (DuckDB, tables registered as views under their names).
MARKET_INDEX_SQL = f"""
WITH RECURSIVE {TRADES_CTE},
u AS (SELECT *, ts::DATE AS day FROM t WHERE sym LIKE '%USDT' AND ts IS NOT NULL AND price > 0 AND qty > 0 AND isfinite(price) AND isfinite(qty)),
d AS (SELECT day, row_number() OVER (ORDER BY day) AS i FROM (SELECT DISTINCT day FROM u)),
e AS (SELECT i + 1 AS i, sym, sum(price * qty) AS turnover, first(price ORDER BY ts DESC, agg_id DESC NULLS LAST, price DESC) AS p FROM u JOIN d USING (day) GROUP BY ALL),
w AS (SELECT *, turnover / sum(turnover) OVER (PARTITION BY i) AS weight FROM e),
h AS (SELECT DISTINCT i, date_trunc('hour', ts) AS hour FROM u JOIN d USING (day)),
m AS (SELECT i, hour, count(*) AS members, sum(weight * coalesce((
        SELECT first(price ORDER BY ts DESC, agg_id DESC NULLS LAST, price DESC) FROM u
        WHERE u.sym = w.sym AND u.day = h.hour::DATE AND ts < h.hour + INTERVAL 1 HOUR), p) / p) AS move FROM h JOIN w USING (i) GROUP BY ALL),
l AS (SELECT i, max_by(move, hour) AS move FROM m GROUP BY i),
c AS (SELECT 2::BIGINT AS i, 1000::DOUBLE AS v UNION ALL SELECT c.i + 1, c.v * l.move FROM c JOIN l ON l.i = c.i)
SELECT hour, v * move AS index_value, members FROM m JOIN c USING (i)
"""
