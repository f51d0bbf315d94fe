"""Models over stored market data: next-hour price forecasts and volatility regimes.

Both are distributed Spark jobs: the forecast is a per-symbol least-squares
trend fitted with Spark's regression aggregates (partial, map-side), and the
regimes come from Spark ML's k-means over standardised daily features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators import stored as ST
from candlewick.plans.charts import _klines, _trades
from candlewick.session import run_dir
from candlewick.sinks import files

HOUR_US = 3_600_000_000


def hourly_closes(spark: SparkSession, base_dir: str) -> DataFrame:
    """(sym, hour, close) from stored trades, filled from closed 1h candles where an hour has no trade."""
    t = _trades(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("ts").isNotNull() & (F.col("price") > 0))
    from_trades = (t.groupBy("sym", F.date_trunc("hour", "ts").alias("hour"))
                    .agg(F.max_by("price", ST.close_key()).alias("trade_close")))
    candles = (ST.closed_candles(_klines(spark, base_dir), "1h")
               .filter(F.col("Close_price") > 0)
               .select("sym", F.col("start").alias("hour"), F.col("Close_price").alias("candle_close")))
    both = from_trades.join(candles, ["sym", "hour"], "full_outer")
    return both.select("sym", "hour", F.coalesce("trade_close", "candle_close").alias("close"))


def forecasts_by_hour(closes: DataFrame, lookback_hours: int = 24, damping: float = 0.5) -> DataFrame:
    """For every (symbol, hour) with a close: the forecast of the following hour's close.

    A least-squares line is fitted to log closes of the ``lookback_hours``
    hours ending at that hour (gaps allowed); the forecast moves the close by
    ``damping`` times the fitted hourly drift.  A single hour has no
    drift, so its close is carried forward.  The window runs over one
    row per symbol and hour (bounded by the time span, not by trades), and
    each frame holds at most ``lookback_hours`` rows.
    """
    t = F.unix_micros("hour")
    w = (Window.partitionBy("sym").orderBy(t)
         .rangeBetween(-(lookback_hours * HOUR_US - 1), 0))
    x = t / F.lit(HOUR_US)
    fit = closes.select("sym", "hour", "close",
                        F.count(F.lit(1)).over(w).alias("n_hours"),
                        F.regr_slope(F.log("close"), x).over(w).alias("slope"))
    drift = F.coalesce(F.col("slope"), F.lit(0.0))
    return fit.select(
        F.col("sym").alias("Symbol"), F.col("hour").alias("last_hour"), F.col("close").alias("last_close"),
        F.timestamp_micros(t + F.lit(HOUR_US)).alias("forecast_hour"),
        (F.col("close") * F.exp(F.lit(damping) * drift)).alias("forecast_close"),
        F.col("n_hours").cast("int").alias("n_hours"), drift.alias("hourly_drift"))


def forecast_next_hour(closes: DataFrame, lookback_hours: int = 24, damping: float = 0.5) -> DataFrame:
    """Forecast each symbol's close for the hour after its last known hour."""
    f = forecasts_by_hour(closes, lookback_hours, damping)
    return (f.groupBy("Symbol").agg(F.max_by(F.struct(*f.columns), "last_hour").alias("f"))
             .select("f.*"))


def fitted_damping(closes: DataFrame, lookback_hours: int = 24) -> float:
    """The share of the fitted drift that past closes went on to follow, between 0 and 1.

    Least squares over every past hour of every symbol; where prices move at random it
    is 0, and the forecast is then the last close.
    """
    past = forecasts_by_hour(closes, lookback_hours, 1.0).select("Symbol", F.col("forecast_hour").alias("hour"), "last_close", "hourly_drift")
    came = closes.select(F.col("sym").alias("Symbol"), "hour", "close")
    moved = past.join(came, ["Symbol", "hour"]).withColumn("move", F.log(F.col("close") / F.col("last_close")))
    share = moved.agg(F.try_divide(F.sum(F.col("move") * F.col("hourly_drift")), F.sum(F.pow("hourly_drift", F.lit(2))))).first()[0]
    return min(max(share or 0.0, 0.0), 1.0)


def price_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-hour closing price per symbol from its recent hourly trade and candle closes."""
    closes = files.materialize(spark, hourly_closes(spark, base_dir), run_dir(spark, "price_forecast") + "/closes")
    return forecast_next_hour(closes, damping=fitted_damping(closes))


def daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (symbol, day): realised volatility of minute returns, day return and log quote volume."""
    t = _trades(spark, base_dir).filter(
        F.col("sym").isNotNull() & F.col("ts").isNotNull() & (F.col("price") > 0))
    minutes = (t.groupBy("sym", F.date_trunc("minute", "ts").alias("minute"))
                .agg(F.min_by("price", ST.open_key()).alias("open"),
                     F.max_by("price", ST.close_key()).alias("close"),
                     F.sum(F.col("price") * F.col("qty")).alias("quote")))
    day = F.to_date("minute")
    w = Window.partitionBy("sym", day).orderBy("minute")
    r = minutes.select("sym", day.alias("day"), "minute", "open", "close", "quote",
                       F.log(F.col("close") / F.lag("close").over(w)).alias("r"))
    return (r.groupBy("sym", "day").agg(
                F.stddev_samp("r").alias("volatility"),
                F.log(F.max_by("close", "minute") / F.min_by("open", "minute")).alias("day_return"),
                F.log1p(F.coalesce(F.sum("quote"), F.lit(0.0))).alias("log_volume"),
                F.count("r").alias("n_returns"))
             .filter((F.col("n_returns") >= 2) & F.col("volatility").isNotNull() & ~F.isnan("volatility")
                     & F.col("day_return").isNotNull() & ~F.isnan("day_return")
                     & F.col("log_volume").isNotNull() & ~F.isnan("log_volume")))


def volatility_regimes(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 11) -> DataFrame:
    """Symbol-days clustered into ``k`` regimes by volatility, return and volume (k-means).

    Regimes are numbered 0..k-1 in increasing order of their mean volatility,
    so regime 0 is the calmest.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # k-means passes over the features many times: write them once to the
    # shared folder so every pass (and a lost executor) reads files, not lineage.
    feats = files.materialize(spark, daily_features(spark, base_dir),
                              run_dir(spark, "volatility_regimes") + "/features")
    cols = ["volatility", "day_return", "log_volume"]
    assembled = VectorAssembler(inputCols=cols, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    if scaled.isEmpty():
        return feats.select(F.col("sym").alias("Symbol"), "day", *cols, F.lit(0).alias("regime"))
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster").fit(scaled)
    labeled = model.transform(scaled)
    # Order clusters by mean volatility; one row per cluster, so this is tiny.
    order = (labeled.groupBy("_cluster").agg(F.avg("volatility").alias("_mv"))
             .select("_cluster", (F.row_number().over(Window.orderBy("_mv", "_cluster")) - 1).alias("regime")))
    return labeled.join(F.broadcast(order), "_cluster").select(
        F.col("sym").alias("Symbol"), "day", *cols, F.col("regime").cast("int").alias("regime"))
