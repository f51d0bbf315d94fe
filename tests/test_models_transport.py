"""Forecast accuracy on a held-out hour, regime ordering, and landing-path jobs."""

import os

import pytest
from pyspark.sql import functions as F

from candlewick.plans import feed, models
from tests.helpers import assert_same, spark_rows


def _base(data_root, scale):
    base = os.path.join(data_root, scale)
    return base if os.path.isdir(base) else os.path.join(os.path.dirname(data_root.rstrip("/")), scale)


def test_forecast_beats_loose_bound_on_held_out_hour(spark, data_root):
    base = _base(data_root, "sf0.01")
    closes = models.hourly_closes(spark, base)
    last = closes.groupBy("sym").agg(F.max("hour").alias("last"))
    held = closes.join(last, "sym").filter(F.col("hour") == F.col("last")).select(
        "sym", F.col("close").alias("actual"), F.col("hour").alias("target"))
    history = closes.join(last, "sym").filter(F.col("hour") < F.col("last")).drop("last")
    fc = models.forecast_next_hour(history)
    joined = fc.join(held, fc["Symbol"] == held["sym"]).filter(F.col("forecast_hour") == F.col("target"))
    rows = joined.select("forecast_close", "last_close", "actual").collect()
    assert len(rows) >= 5
    err = [abs(r.forecast_close - r.actual) / r.actual for r in rows]
    naive = [abs(r.last_close - r.actual) / r.actual for r in rows]
    # A damped trend must not do materially worse than carrying the last close forward.
    print("forecast MAPE", sum(err) / len(err), "naive MAPE", sum(naive) / len(naive))
    assert sum(err) / len(err) <= 1.1 * sum(naive) / len(naive) + 1e-9


def test_forecast_backtest_over_every_hour(spark, data_root):
    base = _base(data_root, "sf0.01")
    closes = models.hourly_closes(spark, base)
    fc = models.forecasts_by_hour(closes)
    actual = closes.select(F.col("sym").alias("Symbol"), F.col("hour").alias("forecast_hour"),
                           F.col("close").alias("actual"))
    r = fc.join(actual, ["Symbol", "forecast_hour"]).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("forecast_close") - F.col("actual")) / F.col("actual")).alias("mape"),
        F.avg(F.abs(F.col("last_close") - F.col("actual")) / F.col("actual")).alias("naive")).first()
    print("backtest origins", r.n, "forecast MAPE", r.mape, "naive MAPE", r.naive)
    assert r.n >= 1000
    assert r.mape <= 1.1 * r.naive + 1e-9
    # The published forecast is the backtest's row at each symbol's latest hour.
    latest = fc.groupBy("Symbol").agg(F.max("last_hour").alias("last_hour")).join(fc, ["Symbol", "last_hour"])
    assert_same(spark_rows(models.forecast_next_hour(closes)), spark_rows(latest.select(*fc.columns)),
                "forecast at the latest hour")


def test_forecast_one_row_per_symbol(spark, data_root):
    base = _base(data_root, "odd")
    fc = models.price_forecast(spark, base)
    assert fc.count() == fc.select("Symbol").distinct().count()
    assert fc.filter(F.col("forecast_close").isNull() | (F.col("forecast_close") <= 0)).count() == 0


def test_regimes_are_ordered_by_volatility(spark, data_root):
    base = _base(data_root, "sf0.01")
    r = models.volatility_regimes(spark, base)
    feats = models.daily_features(spark, base)
    assert r.count() == feats.count()
    means = [row["m"] for row in r.groupBy("regime").agg(F.avg("volatility").alias("m")).orderBy("regime").collect()]
    assert means == sorted(means) and len(means) == 3
    again = models.volatility_regimes(spark, base)
    assert_same(spark_rows(again), spark_rows(r), "k-means with a fixed seed")


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_stream_fanout_key_is_ingest(spark, data_root, scale):
    base = _base(data_root, scale)
    from candlewick.streaming import jobs
    got = jobs.ingest_feed_to_topics(spark, base).select("frame_id", "route")
    assert_same(spark_rows(got), spark_rows(feed.route_frames(spark, base)), "fan-out")
