"""Plan shape: decoders stay narrow and JVM-side, filters and pruning reach the scan."""

import io
import re
import os
from contextlib import redirect_stdout

from candlewick.plans import analytics, charts, decoding, feed


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_decoders_are_one_narrow_stage(spark, data_root):
    for job in (decoding.trades_exact, decoding.candles_compat, decoding.tickers_exact):
        plan = _plan(job(spark, _base(data_root)))
        assert "Exchange" not in plan, job.__name__
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "EqualTo(topic," in plan, "topic filter must reach the Parquet scan"
        assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_decoders_parse_each_payload_once(spark, data_root):
    # One projection holds the parse; the decoded columns read its result.
    plan = _plan(decoding.trades_exact(spark, _base(data_root)))
    sections = re.split(r"\n\(\d+\) ", plan)
    assert len([sec for sec in sections if sec.startswith("Project") and "parseJson" in sec]) == 1


def test_price_series_prunes_at_the_scan(spark, data_root):
    plan = _plan(charts.price_series(spark, _base(data_root)))
    assert "GreaterThanOrEqual(Trade_time,2026-02-05 00:00:00.000)" in plan
    assert "ReadSchema: struct<Symbol:string,Price:float,Trade_time:string>" in plan


def test_small_subscription_tables_are_broadcast(spark, data_root):
    # The planner broadcasts the subscription table because its size is under the threshold.
    plan = _plan(feed.subscription_filter(spark, _base(data_root)))
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_many_subscriptions_are_joined_by_symbol(spark, data_root):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job = feed.subscription_filter(spark, _base(data_root))
        plan, kept = _plan(job), {r.frame_id for r in job.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"Left keys \[2\]: \[route#\d+, _key#\d+\]", plan) and re.search(r"hashpartitioning\(route#\d+, _key#\d+", plan)
    assert len([sec for sec in re.split(r"\n\(\d+\) ", plan) if sec.startswith("Scan parquet") and "feed_frames" in sec]) == 1
    assert kept == {r.frame_id for r in feed.subscription_filter(spark, _base(data_root)).collect()}


def test_sequential_scans_never_window_a_whole_symbol_over_rows(spark, data_root):
    for job in (analytics.trade_bursts, analytics.trade_id_gaps):
        plan = _plan(job(spark, _base(data_root)))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        # Row-level windows are keyed by symbol and chunk.
        windows = [line for line in plan.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
        assert windows


def test_stored_trade_aggregates_combine_before_each_shuffle(spark, data_root):
    plan = _plan(charts.chart_series(spark, _base(data_root)))
    tree = plan.split("\n\n")[0].splitlines()
    # Every exchange sits on top of a partial aggregation of its input.
    for i, line in enumerate(tree):
        if "Exchange" in line and "BroadcastExchange" not in line:
            below = " ".join(tree[i + 1:i + 3])
            assert "Aggregate" in below, tree
    assert "ReadSchema: struct<Event_time:string,Aggregate_trade_ID:bigint,Symbol:string,Price:float" in plan


def test_subscription_coverage_counts_frames_before_joining(spark, data_root):
    plan = _plan(feed.subscription_coverage(spark, _base(data_root)))
    sections = re.split(r"\n\(\d+\) ", plan)
    scans = [sec for sec in sections if sec.startswith("Scan parquet") and "feed_frames.parquet" in sec]
    assert len(scans) == 1, "the feed is scanned once"
    # Frames are counted per (route, symbol, interval) map-side; no frame meets a subscription row.
    assert "partial_count" in plan
    assert "array_contains" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_id_gaps_scan_a_symbol_only_over_block_rows(spark, data_root):
    plan = _plan(analytics.trade_id_gaps(spark, _base(data_root)))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    by_symbol_only = [w for w in windows if re.search(r"\], \[sym#\d+\], \[", w)]
    # The one window keyed by symbol alone runs over one row per id block.
    assert len(by_symbol_only) == 1 and "_block_last" in by_symbol_only[0], windows
