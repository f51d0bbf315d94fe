"""The sorted trade store: same rows, neighbouring files, and charts that open few of them."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from candlewick.functions import values as V
from candlewick.operators import stored as ST
from candlewick.plans import sorted_store
from candlewick.sources import tables
from tests.helpers import assert_same, spark_rows


def _check_files(rows, most_rows, fewest_per_file):
    placed = rows.select("file", V.norm_symbol("Symbol").alias("s"), V.parse_time_text("Trade_time").alias("t")).collect()
    key = lambda r: ((r.s is not None, r.s or ""), (r.t is not None, r.t or dt.datetime.min))
    spans = {}
    for r in placed:
        first, last = spans.get(r.file, (key(r), key(r)))
        spans[r.file] = min(first, key(r)), max(last, key(r))
    ordered = sorted(spans.values())
    assert all(a[1] <= b[0] for a, b in zip(ordered, ordered[1:]))
    assert max(Counter(r.file for r in placed).values()) <= most_rows and len(spans) <= 1 + len(placed) / fewest_per_file


def test_stored_trades_are_kept_and_sorted(spark, data_root, scratch):
    for base in (os.path.join(data_root, "sf0.1"), os.path.join(os.path.dirname(data_root.rstrip("/")), "odd"), os.path.join(data_root, "odd")):
        if not os.path.isdir(base):
            continue
        root = f"{scratch}/{os.path.basename(base)}-{len(base)}"
        for _ in range(2):  # a second run replaces the first and doubles nothing
            rows = sorted_store.sorted_trade_store(spark, base, root)
        assert_same(spark_rows(rows.drop("file")), spark_rows(tables.read_table(spark, base, "agg_trades").select(*ST.TRADE_COLUMNS)), base)
        _check_files(rows, 100_000, 20_000)


def test_a_chart_opens_only_the_files_of_its_range(spark, data_root, scratch):
    trades = tables.read_table(spark, os.path.join(data_root, "sf0.01"), "agg_trades")
    store = sorted_store.write_sorted(spark, trades, f"{scratch}/store", file_rows=300, most_rows=600)
    start, end = dt.datetime(2026, 2, 5), dt.datetime(2026, 2, 6)
    chart = sorted_store.read_range(spark, store, " orbusdt", start, end)
    time = V.parse_time_text("Trade_time")
    want = trades.where((V.norm_symbol("Symbol") == "ORBUSDT") & (time >= F.lit("2026-02-05").cast("timestamp")) & (time < F.lit("2026-02-06").cast("timestamp")))
    assert_same(spark_rows(chart), spark_rows(want.select(*ST.TRADE_COLUMNS)), "chart")
    assert want.count() > 50 and len(chart.inputFiles()) <= 3 < 40 < sorted_store.read_all(spark, store).select("file").distinct().count()
    assert sorted_store.read_range(spark, store, "NOSUCH", start, end).count() == 0


def test_rows_of_one_place_are_split(spark, scratch):
    # Made-up rows: most have no symbol, a third share one second.
    rows = spark.range(9000).selectExpr(
        "'2026-02-02 00:00:00.000' Event_time", "id Aggregate_trade_ID", "if(id % 3 = 0, 'AUSDT', null) Symbol", "float(1) Price", "float(1) Quantity",
        "id First_trade_ID", "id Last_trade_ID", "if(id % 3 < 2, '2026-02-02 00:00:00.000', null) Trade_time")
    store = sorted_store.write_sorted(spark, rows, f"{scratch}/store", file_rows=500, most_rows=1000)
    _check_files(sorted_store.read_all(spark, store), 1000, 200)
    assert sorted_store.read_all(spark, sorted_store.write_sorted(spark, rows.limit(0), f"{scratch}/none")).count() == 0
