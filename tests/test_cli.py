"""The command line runs batch jobs, landings and the fan-out in the current session."""

import os

from candlewick import cli
from candlewick.plans import charts, decoding, feed
from candlewick.sources import tables
from tests.helpers import assert_same, spark_rows


def test_job_writes_result(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    assert cli.main(["job", "chart_series", "--base-dir", base, "--out", f"{scratch}/out"], spark) == 0
    assert_same(spark_rows(spark.read.parquet(f"{scratch}/out")), spark_rows(charts.chart_series(spark, base)), "job")


def test_land_and_fanout(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    args = ["land", "--kind", "trades", "--base-dir", base, "--out", f"{scratch}/trades",
            "--checkpoint", f"{scratch}/cp1"]
    assert cli.main(args, spark) == 0
    assert_same(spark_rows(spark.read.parquet(f"{scratch}/trades")), spark_rows(decoding.trades_exact(spark, base)),
                "land")
    tables.read_table(spark, base, "feed_frames").write.parquet(f"{scratch}/frames")
    args = ["fanout", "--frames-dir", f"{scratch}/frames", "--out", f"{scratch}/topics", "--checkpoint", f"{scratch}/cp2"]
    assert cli.main(args, spark) == 0
    got = spark.read.parquet(f"{scratch}/topics").select("frame_id", "route")
    assert_same(spark_rows(got), spark_rows(feed.route_frames(spark, base)), "fanout")
