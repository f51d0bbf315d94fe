"""Repeated price patterns: the two stretches of a symbol's history that look most alike.

Every window of successive minute prices is compared with every other one by correlation.
Windows are cut into blocks, and each pair of blocks is one matrix product. Blocks are
gathered in groups, and every two groups meet in one place, which compares their blocks
pair by pair and returns the best pairs only. So a popular symbol's work spreads over the
cluster, and a block is sent once for every group of its symbol, not for every block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators import stored as ST
from candlewick.plans.charts import _trades

WINDOW = 60
#: Windows of a block: two blocks give a matrix of 32 MB.
BLOCK = 2048
#: Blocks of a group: two groups are 1 MB of prices and minutes, and at most 256 matrix products.
GROUP = 16


def _shapes(prices: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows shifted to mean 0 and scaled to length 1, and which of them have a shape at all."""
    rows = np.lib.stride_tricks.sliding_window_view(prices, window)
    moving = rows.max(axis=1) > rows.min(axis=1)
    centred = rows - rows.mean(axis=1, keepdims=True)
    return centred / np.where(moving, np.sqrt((centred**2).sum(axis=1)), 1)[:, None], moving


def _best_pairs(window: int, block: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sym, group, later_group = key
        found = []
        for r in rows[rows.group == group].itertuples():
            a, a_moves = _shapes(np.asarray(r.prices, float), window)
            for later in rows[(rows.group == later_group) & (rows.block >= r.block)].itertuples():
                b, b_moves = _shapes(np.asarray(later.prices, float), window)
                alike = a @ b.T
                alike[~a_moves] = alike[:, ~b_moves] = -2
                apart = (later.block - r.block) * block + np.arange(len(b))[None, :] - np.arange(len(a))[:, None]
                alike[apart < window] = -2
                i, j = np.unravel_index(alike.argmax(), alike.shape)
                if alike[i, j] > -2:
                    found.append((sym, r.minutes[i], later.minutes[j], min(1.0, float(alike[i, j]))))
        return pd.DataFrame(found, columns=["sym", "first", "second", "similarity"])

    return run


def closest_repeats(minutes: DataFrame, window: int = WINDOW, block: int = BLOCK, group: int = GROUP) -> DataFrame:
    """The most similar two windows without a common minute of every symbol. minutes has sym, minute (epoch) and price.

    A window is a number of successive rows whose prices are not all equal. Returns sym,
    first and second (where the windows begin) and similarity (correlation). Rows without
    a symbol are left out.
    """
    if window > block:
        raise ValueError("a block must be as long as a window at least")
    placed = minutes.where("sym IS NOT NULL").withColumn("i", F.row_number().over(Window.partitionBy("sym").orderBy("minute")) - 1)
    # A block's last windows reach into the next block.
    own = F.floor(F.col("i") / block)
    member = F.when((F.col("i") % block < window - 1) & (own > 0), F.array(own - 1, own)).otherwise(F.array(own))
    rows = placed.select("sym", F.explode(member).alias("block"), F.struct("i", "minute", "price").alias("row"))
    blocks = rows.groupBy("sym", "block").agg(F.sort_array(F.collect_list("row")).alias("rows")).where(F.size("rows") >= window)
    blocks = blocks.select("sym", "block", F.col("rows.minute").alias("minutes"), F.col("rows.price").alias("prices"))
    # Every group of a symbol's blocks meets each of its groups once, itself included.
    groups = blocks.withColumn("group", F.floor(F.col("block") / group)).withColumn("last", F.max("group").over(Window.partitionBy("sym")))
    met = groups.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    met = met.select("sym", "block", "group", "minutes", "prices", F.least("group", "other").alias("earlier"), F.greatest("group", "other").alias("later"))
    # Rows of a symbol are together here, so its pairs of groups have to be dealt out anew. They
    # are small but take long, so the number of parts is given: by size Spark would make too few.
    parts = int(minutes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = met.repartition(parts, "sym", "earlier", "later").groupBy("sym", "earlier", "later")
    best = pairs.applyInPandas(_best_pairs(window, block), "sym string, first long, second long, similarity double")
    return best.groupBy("sym").agg(F.max(F.struct("similarity", "first", "second")).alias("b")).select("sym", "b.first", "b.second", "b.similarity")


def repeated_price_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every symbol's minute prices drew nearly the same curve of 60 steps twice."""
    t = _trades(spark, base_dir, distinct=False).where("sym IS NOT NULL AND ts IS NOT NULL AND price > 0 AND price < double('infinity')")
    minutes = t.groupBy("sym", F.unix_seconds(F.date_trunc("minute", "ts")).alias("minute")).agg(F.max_by("price", ST.close_key()).alias("price"))
    found = closest_repeats(minutes)
    return found.select(F.col("sym").alias("Symbol"), F.timestamp_seconds("first").alias("first_start"), F.timestamp_seconds("second").alias("second_start"), "similarity")
