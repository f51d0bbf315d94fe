"""Chains of coin conversions that end in the coin they began with."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import stored as ST
from candlewick.plans.charts import _trades
from candlewick.plans.history import quote_coins

#: Share of the amount that every conversion costs.
FEE = 0.001


def best_loop(bases: list[str], quotes: list[str], prices: list[float], fee: float = FEE) -> tuple[float | None, list[str] | None]:
    """The most that one coin becomes in three or four conversions over different coins back to itself, and the coins passed.

    Between every two coins the two best coins to pass on the way are kept. The best loop
    of three closes such a way with one conversion, that of four with a second way whose
    middle coin is another one; with two of each kept, one fitting pair is always the best.
    """
    coins = sorted({*bases, *quotes})
    place = {coin: k for k, coin in enumerate(coins)}
    a, b = [place[c] for c in bases], [place[c] for c in quotes]
    rate = np.zeros((len(coins), len(coins)))
    np.maximum.at(rate, (a, b), np.array(prices) * (1 - fee))
    np.maximum.at(rate, (b, a), (1 - fee) / np.array(prices))
    np.fill_diagonal(rate, 0)

    ways, middles = np.zeros((2, *rate.shape)), np.full((2, *rate.shape), -1)
    for middle in range(len(coins)):
        near = np.flatnonzero(rate[:, middle])  # every conversion works both ways
        if len(near) < 2:
            continue
        at = np.ix_(near, near)
        gain = rate[near, middle][:, None] * rate[middle, near][None, :]
        np.fill_diagonal(gain, 0)
        first, second = ways[0][at], ways[1][at]
        best, better = gain > first, gain > second
        ways[1][at] = np.where(best, first, np.where(better, gain, second))
        middles[1][at] = np.where(best, middles[0][at], np.where(better, middle, middles[1][at]))
        ways[0][at] = np.where(best, gain, first)
        middles[0][at] = np.where(best, middle, middles[0][at])

    found = [(ways[0] * rate.T, lambda i, j: [i, middles[0][i, j], j, i])]
    for there in (0, 1):
        for back in (0, 1):
            fits = middles[there] != middles[back].T
            found.append((ways[there] * ways[back].T * fits, lambda i, j, there=there, back=back: [i, middles[there][i, j], j, middles[back][j, i], i]))
    gains, chain = max(found, key=lambda f: f[0].max(initial=0))
    if not gains.max(initial=0) > 0:
        return None, None
    return float(gains.max()), [coins[k] for k in chain(*np.unravel_index(gains.argmax(), gains.shape))]


def _hour_loops(rows: pd.DataFrame) -> pd.DataFrame:
    gain, chain = best_loop(rows["base"].tolist(), rows["quote"].tolist(), rows["price"].tolist())
    return pd.DataFrame({"hour": [rows["hour"][0]], "pairs": [len(rows)], "gain": [gain], "chain": [chain]})


def currency_loops(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most profitable chain of conversions of every hour, at the last prices of that hour.

    A task holds one hour's prices: one per symbol, however many trades there were.
    """
    t = _trades(spark, base_dir, distinct=False).where("sym IS NOT NULL AND ts IS NOT NULL AND price > 0 AND price < double('infinity')")
    last = t.groupBy("sym", F.date_trunc("hour", "ts").alias("hour")).agg(F.max_by("price", ST.close_key()).alias("price"))
    quotes = quote_coins(t.select("sym").distinct()).where("quote IS NOT NULL")
    rates = last.join(quotes, "sym").select(
        F.unix_seconds("hour").alias("hour"), F.expr("left(sym, length(sym) - length(quote))").alias("base"), "quote", "price").where("base <> ''")
    found = rates.groupBy("hour").applyInPandas(_hour_loops, "hour long, pairs int, gain double, chain array<string>")
    return found.withColumn("hour", F.timestamp_seconds("hour"))
