"""Market analytics over stored trades: returns, volatility, correlation,
outliers, bursts, id gaps, quantiles, approximate counts and samples.

Sequential logic (bursts, id gaps) is never run as one window over a whole
symbol: a busy symbol can hold a third of all rows.  Rows are cut into chunks
(a minute of time, a block of ids); each chunk is scanned on its own into
segments, and only the segments, whose number is bounded by the time span or
id range, are chained per symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions import values as V
from candlewick.operators import stored as ST
from candlewick.plans.charts import TRADES_CTE, _trades
from candlewick.session import prepare
from candlewick.sources import tables


def return_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily realised volatility per symbol from one-minute log returns."""
    t = _trades(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("ts").isNotNull() & (F.col("price") > 0))
    closes = (t.groupBy("sym", F.date_trunc("minute", "ts").alias("minute"))
               .agg(F.max_by("price", ST.close_key()).alias("close")))
    day = F.to_date("minute")
    # At most 1,440 minutes per symbol-day: the window is bounded.
    w = Window.partitionBy("sym", day).orderBy("minute")
    r = closes.select("sym", day.alias("day"), F.log(F.col("close") / F.lag("close").over(w)).alias("r"))
    return (r.groupBy(F.col("sym").alias("Symbol"), "day")
             .agg(F.count("r").cast("int").alias("n_returns"), F.stddev_samp("r").alias("volatility"))
             .select("Symbol", "day", "n_returns",
                     F.when(F.col("n_returns") >= 2, F.col("volatility")).alias("volatility")))


def hourly_returns(t: DataFrame) -> DataFrame:
    """(sym, hour, r): log return of each hourly close over the previous hour's close."""
    closes = (t.groupBy("sym", F.date_trunc("hour", "ts").alias("hour"))
               .agg(F.max_by("price", ST.close_key()).alias("close")))
    # One row per symbol-hour: bounded by the time span, not by trade volume.
    w = Window.partitionBy("sym").orderBy("hour")
    prev_hour = F.lag("hour").over(w)
    prev_close = F.lag("close").over(w)
    r = closes.select("sym", "hour", F.when(
        F.unix_micros("hour") - F.unix_micros(prev_hour) == F.lit(3_600_000_000),
        F.log(F.col("close") / prev_close)).alias("r"))
    return r.filter(F.col("r").isNotNull())


_MOMENTS = "a string, b string, n long, sx double, sy double, sxx double, syy double, sxy double"


def _pair_moments(key, pdf):
    """Co-moments of symbol pairs over the hours of one block and tile pair (numpy).

    ``key`` is (block, lower tile, upper tile).  For two different tiles only
    pairs with one symbol in each are emitted; for a tile with itself, every
    pair within it.  So each pair comes out of exactly one group per block.
    """
    import numpy as np
    import pandas as pd

    diagonal = key[1] == key[2]
    wide = pdf.pivot_table(index="hour", columns="sym", values="r", aggfunc="first")
    syms = [str(s) for s in wide.columns]
    tile_of = pdf.groupby("sym")["_tile"].first()
    tiles = [int(tile_of[s]) for s in wide.columns]
    x = wide.to_numpy(dtype="float64")
    m = (~np.isnan(x)).astype("float64")
    x0 = np.where(m > 0, x, 0.0)
    n = m.T @ m
    sx = x0.T @ m
    sxx = (x0 * x0).T @ m
    sxy = x0.T @ x0
    order = np.argsort(np.array(syms, dtype=object))
    out = []
    for ii, i in enumerate(order):
        for j in order[ii + 1:]:
            if n[i, j] > 0 and (diagonal or tiles[i] != tiles[j]):
                out.append((syms[i], syms[j], int(n[i, j]), sx[i, j], sx[j, i],
                            sxx[i, j], sxx[j, i], sxy[i, j]))
    return pd.DataFrame(out, columns=["a", "b", "n", "sx", "sy", "sxx", "syy", "sxy"])


def symbol_return_correlation(spark: SparkSession, base_dir: str, min_hours: int = 24,
                              block_days: int = 7, tile_symbols: int = 512) -> DataFrame:
    """Pearson correlation of hourly returns for every pair of symbols.

    Returns are cut into blocks of ``block_days`` and symbols into hash tiles
    of about ``tile_symbols``; each (block, tile pair) group (at most
    24 x days x 2 x tile_symbols values) is turned into co-moment matrices
    with numpy and only per-pair sums leave it.  A return row is sent to the
    groups of its tile with every tile, so memory per group stays bounded
    however many symbols there are.  The sums are added per pair in a shuffle
    whose size is pairs x blocks, independent of the number of trades.
    """
    t = _trades(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("ts").isNotNull() & (F.col("price") > 0))
    r = hourly_returns(t)
    # One number to the driver: how many tiles the symbols need, from an
    # approximate count over the stored symbol column alone (one narrow scan).
    stored = tables.read_table(spark, base_dir, "agg_trades")
    n_syms = stored.agg(F.approx_count_distinct(V.norm_symbol("Symbol"))).first()[0] or 0
    n_tiles = max(1, -(-n_syms // tile_symbols))
    block = F.floor(F.unix_seconds("hour") / F.lit(block_days * 86400)).alias("_block")
    tile = F.pmod(F.xxhash64("sym"), F.lit(n_tiles)).cast("int")
    rows = (r.select(block, "hour", "sym", "r", tile.alias("_tile"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))))
    rows = rows.select("_block", "hour", "sym", "r", "_tile",
                       F.least("_tile", "_other").alias("_ti"), F.greatest("_tile", "_other").alias("_tj"))
    moments = rows.groupBy("_block", "_ti", "_tj").applyInPandas(_pair_moments, _MOMENTS)
    s = moments.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in
                                        ("n", "sx", "sy", "sxx", "syy", "sxy")])
    s = s.filter(F.col("n") >= min_hours)
    n = F.col("n").cast("double")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    tiny = F.lit(1e-12)
    corr = F.when((vx > tiny * n * F.col("sxx")) & (vy > tiny * n * F.col("syy")),
                  cov / F.sqrt(vx * vy))
    return s.select("a", "b", F.col("n").cast("int").alias("n"),
                    F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)).alias("corr"))


def price_outliers(spark: SparkSession, base_dir: str, threshold: float = 0.05) -> DataFrame:
    """Trades priced more than ``threshold`` away from their symbol's median price in the minute."""
    t = _trades(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("ts").isNotNull() & F.col("price").isNotNull())
    w = Window.partitionBy("sym", F.date_trunc("minute", "ts"))
    m = t.select("sym", "agg_id", "ts", "price", F.median("price").over(w).alias("median"))
    return (m.filter(F.abs(F.col("price") - F.col("median")) > F.lit(threshold) * F.col("median"))
             .select(F.col("sym").alias("Symbol"), F.col("agg_id").alias("Aggregate_trade_ID"),
                     F.col("ts").alias("Trade_time"), F.col("price").alias("Price"), "median",
                     ((F.col("price") - F.col("median")) / F.col("median")).alias("deviation")))


def trade_bursts(spark: SparkSession, base_dir: str, pause_seconds: int = 10,
                 min_trades: int = 20, chunk_seconds: int = 60) -> DataFrame:
    """Runs of a symbol's trades with no pause over ``pause_seconds``, of ``min_trades`` or more.

    Rows are sorted only within (symbol, chunk of ``chunk_seconds``) and cut
    into local segments at pauses.  Segments, not rows, are then chained per
    symbol: a segment continues the previous one unless the pause between them
    is too long.  A symbol has at most one segment per chunk plus one per
    pause, so that second step is bounded by the time span, not by volume.
    """
    if chunk_seconds < pause_seconds:
        raise ValueError("chunk_seconds must be at least pause_seconds")
    pause_us = F.lit(pause_seconds * 1_000_000)
    t = _trades(spark, base_dir).filter(F.col("sym").isNotNull() & F.col("ts").isNotNull())
    rows = t.select("sym", "ts", "qty",
                    F.floor(F.unix_micros("ts") / F.lit(chunk_seconds * 1_000_000)).alias("c"))
    in_chunk = Window.partitionBy("sym", "c").orderBy("ts")
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(in_chunk))
    starts = rows.select("sym", "c", "ts", "qty",
                         F.when(gap.isNull() | (gap > pause_us), 1).otherwise(0).alias("_new"))
    local = starts.select("sym", "c", "ts", "qty",
                          F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)).alias("seg"))
    segments = local.groupBy("sym", "c", "seg").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n"), F.sum("qty").alias("vol"))
    per_sym = Window.partitionBy("sym").orderBy("first_ts")
    seg_gap = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(per_sym))
    chained = segments.select("*", F.when(seg_gap.isNull() | (seg_gap > pause_us), 1).otherwise(0).alias("_b"))
    chained = chained.select("*", F.sum("_b").over(per_sym.rowsBetween(Window.unboundedPreceding, 0)).alias("burst"))
    b = chained.groupBy("sym", "burst").agg(
        F.min("first_ts").alias("start"), F.max("last_ts").alias("end"),
        F.sum("n").alias("trades"), F.sum("vol").alias("volume"))
    return b.filter(F.col("trades") >= min_trades).select(
        F.col("sym").alias("Symbol"), "start", "end", F.col("trades").cast("bigint").alias("trades"), "volume")


def trade_id_gaps(spark: SparkSession, base_dir: str, block: int = 1 << 20) -> DataFrame:
    """Ranges of exchange trade ids missing between a symbol's stored trades.

    Covered ids are the union of [First_trade_ID, Last_trade_ID].  Ranges are
    put in blocks of ``block`` ids by their first id.  The largest id covered
    by each block is carried forward per symbol over one row per block, so
    that scan is bounded by the id range, not by trades or gaps.  Each range
    is then compared, inside its own (symbol, block), with everything covered
    before it: the earlier blocks and the earlier ranges of its block.  A gap
    is found once, at the first range after it.
    """
    prepare(spark)
    raw = tables.read_table(spark, base_dir, "agg_trades")
    rg = (raw.select(V.norm_symbol("Symbol").alias("sym"), F.col("First_trade_ID").alias("f"),
                     F.col("Last_trade_ID").alias("l"))
             .filter(F.col("sym").isNotNull() & F.col("f").isNotNull() & F.col("l").isNotNull()
                     & (F.col("f") <= F.col("l")))
             .distinct()
             .withColumn("c", F.floor(F.col("f") / F.lit(block))))
    earlier_blocks = Window.partitionBy("sym").orderBy("c").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rg.groupBy("sym", "c").agg(F.max("l").alias("_block_last"))
                .select("sym", "c", F.max("_block_last").over(earlier_blocks).alias("_before_block")))
    in_block = Window.partitionBy("sym", "c").orderBy("f", "l").rowsBetween(Window.unboundedPreceding, -1)
    # greatest() skips NULLs: the first range of a symbol has nothing before it.
    prev = F.greatest(F.col("_before_block"), F.max("l").over(in_block))
    # try_add: an id range may end at the largest bigint, past which nothing is missing.
    g = (rg.join(blocks, ["sym", "c"]).select("sym", "f", prev.alias("prev"))
           .filter(F.col("prev").isNotNull() & (F.col("f") > F.try_add(F.col("prev"), F.lit(1)))))
    return g.select(F.col("sym").alias("Symbol"), (F.col("prev") + 1).alias("gap_first"),
                    (F.col("f") - 1).alias("gap_last"),
                    F.try_subtract(F.try_subtract(F.col("f"), F.col("prev")), F.lit(1)).alias("missing"))


def trade_size_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade quantity per symbol (mergeable sketch)."""
    t = _trades(spark, base_dir).filter(F.col("sym").isNotNull() & F.col("qty").isNotNull())
    g = t.groupBy(F.col("sym").alias("Symbol")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("Symbol", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_distinct_trades(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (symbol, aggregate trade id) pairs per UTC day (HyperLogLog++)."""
    t = _trades(spark, base_dir, distinct=False).filter(
        F.col("sym").isNotNull() & F.col("agg_id").isNotNull() & F.col("ts").isNotNull())
    return (t.groupBy(F.to_date("ts").alias("day"))
             .agg(F.approx_count_distinct(F.struct("sym", "agg_id"), rsd).alias("distinct_trades")))


def approx_top_symbols(spark: SparkSession, base_dir: str, share: float = 0.05) -> DataFrame:
    """Per day, symbols with at least ``share`` of the day's trade rows, with their row counts.

    Counts per (day, symbol) aggregate map-side, so the shuffle carries one
    partial count per symbol and day from each task; the per-day totals are
    then taken over that small result.
    """
    t = _trades(spark, base_dir, distinct=False).filter(F.col("sym").isNotNull() & F.col("ts").isNotNull())
    per = t.groupBy(F.to_date("ts").alias("day"), F.col("sym").alias("Symbol")).agg(
        F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy("day"))
    return (per.select("day", "Symbol", "est_rows", total.alias("_n"))
               .filter(F.col("est_rows") >= F.lit(share) * F.col("_n"))
               .select("day", "Symbol", "est_rows"))


def sampled_trades(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Reproducible Bernoulli sample of stored trade rows (each row kept with ``fraction``).

    A row's place in its file decides, so the sample does not depend on how files are split into tasks.
    """
    prepare(spark)
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    kept = F.pmod(place, F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000))
    return tables.read_table(spark, base_dir, "agg_trades").where(kept).select(*ST.TRADE_COLUMNS)


# --- the same results in SQL (DuckDB, tables registered as views under their names)

DAILY_MINUTE_RETURN_VOLATILITY_SQL = f"""
WITH {TRADES_CTE},
m AS (SELECT sym, date_trunc('minute', ts) AS minute,
             first(price ORDER BY ts DESC, agg_id DESC NULLS LAST, price DESC) AS close
      FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL AND price > 0 GROUP BY ALL),
r AS (SELECT sym, minute::DATE AS day,
             ln(close / lag(close) OVER (PARTITION BY sym, minute::DATE ORDER BY minute)) AS r
      FROM m)
SELECT sym AS Symbol, day, count(r) AS n_returns,
       CASE WHEN count(r) >= 2 THEN stddev_samp(r) END AS volatility
FROM r GROUP BY ALL
"""

HOURLY_RETURN_CORRELATION_SQL = f"""
WITH {TRADES_CTE},
h AS (SELECT sym, date_trunc('hour', ts) AS hour,
             first(price ORDER BY ts DESC, agg_id DESC NULLS LAST, price DESC) AS close
      FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL AND price > 0 GROUP BY ALL),
r AS (SELECT sym, hour, ln(close / lag(close) OVER w) AS r, lag(hour) OVER w AS ph
      FROM h WINDOW w AS (PARTITION BY sym ORDER BY hour)),
rr AS (SELECT sym, hour, r FROM r WHERE ph = hour - INTERVAL 1 HOUR)
SELECT a.sym AS a, b.sym AS b, count(*) AS n,
       CASE WHEN var_pop(a.r) > 0 AND var_pop(b.r) > 0 THEN corr(a.r, b.r) END AS corr
FROM rr a JOIN rr b ON a.hour = b.hour AND a.sym < b.sym
GROUP BY ALL HAVING count(*) >= 24
"""

MINUTE_MEDIAN_OUTLIERS_SQL = f"""
WITH {TRADES_CTE},
b AS (SELECT sym, agg_id, ts, price, median(price) OVER (PARTITION BY sym, date_trunc('minute', ts)) AS med
      FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL)
SELECT sym AS Symbol, agg_id AS Aggregate_trade_ID, ts AS Trade_time, price AS Price, med AS median,
       (price - med) / med AS deviation
FROM b WHERE abs(price - med) > 0.05 * med
"""

TRADE_BURSTS_SQL = f"""
WITH {TRADES_CTE},
b AS (SELECT sym, ts, qty FROM t WHERE sym IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 10 SECONDS
                     THEN 1 ELSE 0 END AS st
      FROM b WINDOW w AS (PARTITION BY sym ORDER BY ts)),
i AS (SELECT *, sum(st) OVER (PARTITION BY sym ORDER BY ts, st DESC ROWS UNBOUNDED PRECEDING) AS bid FROM g)
SELECT sym AS Symbol, min(ts) AS start, max(ts) AS "end", count(*) AS trades, sum(qty) AS volume
FROM i GROUP BY sym, bid HAVING count(*) >= 20
"""

TRADE_ID_GAPS_SQL = """
WITH rg AS (
  SELECT DISTINCT upper(trim(Symbol)) AS sym, First_trade_ID AS f, Last_trade_ID AS l
  FROM agg_trades
  WHERE Symbol IS NOT NULL AND First_trade_ID IS NOT NULL AND Last_trade_ID IS NOT NULL
    AND First_trade_ID <= Last_trade_ID),
p AS (SELECT sym, f, max(l) OVER (PARTITION BY sym ORDER BY f, l
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM rg)
SELECT sym AS Symbol, prev + 1 AS gap_first, f - 1 AS gap_last, f - prev - 1 AS missing
FROM p WHERE prev IS NOT NULL AND f > prev + 1
"""
