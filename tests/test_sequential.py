"""Chunked sequential scans (bursts, id gaps) against whole-sequence SQL on built rows."""

import datetime as dt
import random

import pytest

from candlewick.plans import analytics
from candlewick.sources import tables
from tests.helpers import assert_same, duck, duck_rows, spark_rows

T0 = dt.datetime(2026, 2, 2)


def _text(t):
    return t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}"


def _write_trades(spark, folder, rows):
    spark.createDataFrame(rows, tables.AGG_TRADES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/agg_trades.parquet")


def _built_trades(seed=1):
    """Trades made up for the test: dense runs, pauses, ties, copies and odd rows."""
    rnd = random.Random(seed)
    rows = []
    agg = 0
    for sym in ("ORBUSDT", "velusdt ", "KAPUSDT"):
        t = T0
        for _ in range(600):
            dense = rnd.random() < 0.96
            step = (rnd.choice([0, 0.5, 1, 2, 3, 5, 9, 9.999]) if dense else rnd.choice([10.001, 11, 30, 200]))
            t = t + dt.timedelta(seconds=step)
            agg += 1
            rows.append((_text(t), agg, sym, 100.0 + rnd.random(), rnd.choice([0.5, 1.0, None]), agg, agg, _text(t)))
    rows += rows[:40]  # copies of stored rows
    rows += [(_text(T0), 1, None, 1.0, 1.0, 1, 1, _text(T0)),          # no symbol
             ("bad", 2, "ORBUSDT", 1.0, 1.0, 1, 1, "2026-02-02 00:00:01"),  # unparsable time text
             (None, None, "ORBUSDT", None, None, None, None, None)]
    return rows


@pytest.mark.parametrize("chunk", [10, 60, 3600])
def test_bursts_match_whole_sequence(spark, scratch, chunk):
    _write_trades(spark, scratch, _built_trades())
    got = analytics.trade_bursts(spark, scratch, chunk_seconds=chunk)
    assert got.count() > 0
    assert_same(spark_rows(got), duck_rows(duck(scratch), analytics.TRADE_BURSTS_SQL), f"chunk={chunk}")


def _built_ranges(seed=2):
    """Id ranges made up for the test: overlaps, nesting, adjacency and holes across blocks."""
    rnd = random.Random(seed)
    rows = []
    for sym in ("ORBUSDT", " orbusdt", "VELUSDT"):
        nxt = 1000
        for _ in range(400):
            width = rnd.choice([0, 0, 1, 3, 20])
            f = nxt + rnd.choice([-5, 0, 0, 1, 1, 2, 7, 50])
            rows.append(("2026-02-02 00:00:00.000", 1, sym, 1.0, 1.0, f, f + width, "2026-02-02 00:00:00.000"))
            nxt = max(nxt, f + width + 1)
        rows.append(("2026-02-02 00:00:00.000", 1, sym, 1.0, 1.0, 1500, 1400, "2026-02-02 00:00:00.000"))
        rows.append(("2026-02-02 00:00:00.000", 1, sym, 1.0, 1.0, 1100, 1900, "2026-02-02 00:00:00.000"))
    rows.append(("2026-02-02 00:00:00.000", 1, "KAPUSDT", 1.0, 1.0, None, 5, "2026-02-02 00:00:00.000"))
    return rows


@pytest.mark.parametrize("block", [16, 128, 1 << 20])
def test_id_gaps_match_whole_sequence(spark, scratch, block):
    _write_trades(spark, scratch, _built_ranges())
    got = analytics.trade_id_gaps(spark, scratch, block=block)
    assert got.count() > 0
    assert_same(spark_rows(got), duck_rows(duck(scratch), analytics.TRADE_ID_GAPS_SQL), f"block={block}")


def test_id_gaps_at_the_ends_of_the_bigint_range(spark, scratch):
    top = 2 ** 63 - 1
    # Ranges made up for the test, touching the smallest and largest bigint.
    rows = [("2026-02-02 00:00:00.000", 1, "ORBUSDT", 1.0, 1.0, f, l, "2026-02-02 00:00:00.000")
            for f, l in ((-(2 ** 63), -(2 ** 63) + 5), (-(2 ** 63) + 9, 0), (10, top - 3), (top - 1, top))]
    _write_trades(spark, scratch, rows)
    got = sorted((r.gap_first, r.gap_last, r.missing) for r in analytics.trade_id_gaps(spark, scratch).collect())
    assert got == [(-(2 ** 63) + 6, -(2 ** 63) + 8, 3), (1, 9, 9), (top - 2, top - 2, 1)]
