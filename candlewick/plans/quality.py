"""Data-quality jobs: invariant checks on stored tables, decode validation with
quarantine, type-profile drift, stored time text, and trade de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import payload as P
from candlewick.functions import values as V
from candlewick.operators import decode as D
from candlewick.operators import specs as S
from candlewick.operators import stored as ST
from candlewick.plans.charts import KLINES_CTE, TICKERS_CTE, TIME_FMT, _klines, _tickers
from candlewick.plans.decoding import _keys
from candlewick.session import prepare, run_dir
from candlewick.sinks import files
from candlewick.sources import tables


def _rule_rows(df: DataFrame, keys: list[str], rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per distinct key and violated rule, counting stored rows.

    Each row is expanded to the rules it breaks (an array of at most
    ``len(rules)`` names), so all rules share a single scan and shuffle.
    """
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    exploded = df.select(*keys, F.explode(broken).alias("rule"))
    return exploded.groupBy(*keys, "rule").agg(F.count(F.lit(1)).alias("rows"))


def candle_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored candle updates that break price or volume invariants, by rule."""
    k = _klines(spark, base_dir)
    o, c, h, lo = (F.col(x) for x in ("Open_price", "Close_price", "High_price", "Low_price"))
    rules = [
        ("low_above_body", (lo > o) | (lo > c)),
        ("high_below_body", (h < o) | (h < c)),
        ("taker_above_volume", F.col("Taker_buy_base_asset_volume") > F.col("Base_asset_volume")),
        ("close_before_start", F.col("close_time") < F.col("start")),
    ]
    keyed = k.select(F.col("sym").alias("Symbol"), F.col("interval").alias("Time_interval"),
                     F.col("start").alias("Kline_start_time"), F.col("ets").alias("Event_time"),
                     *[F.col(x) for x in ("Open_price", "Close_price", "High_price", "Low_price",
                                          "Taker_buy_base_asset_volume", "Base_asset_volume",
                                          "close_time", "start")])
    return _rule_rows(keyed, ["Symbol", "Time_interval", "Kline_start_time", "Event_time"], rules)


def ticker_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored ticker statistics that break invariants between prices, ids and times."""
    t = _tickers(spark, base_dir)
    lp, op, hp, lo, wa = (F.col(x) for x in ("Last_price", "Open_price", "High_price", "Low_price",
                                             "Weighted_average_price"))
    window_us = F.unix_micros("close_time") - F.unix_micros("open_time")
    rules = [
        ("low_above_price", (lo > lp) | (lo > op)),
        ("high_below_price", (hp < lp) | (hp < op)),
        ("wavg_outside_range", (wa < lo) | (wa > hp)),
        ("bad_id_range", F.col("first_id") > F.col("last_id")),
        ("window_not_24h", F.abs(window_us - F.lit(86_400_000_000)) > F.lit(1_000_000)),
    ]
    keyed = t.select(F.col("sym").alias("Symbol"), F.col("ets").alias("Event_time"), "*")
    return _rule_rows(keyed, ["Symbol", "Event_time"], rules)


_TIME_COLUMNS = (
    ("agg_trades", ("Event_time", "Trade_time")),
    ("klines", ("Event_time", "Kline_start_time", "Kline_close_time")),
    ("ticker_stats", ("Event_time", "Statistics_open_time", "Statistics_close_time")),
)


def stored_time_text_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table and time column: rows, NULLs and text that is not valid time text."""
    prepare(spark)
    parts = []
    for table, cols in _TIME_COLUMNS:
        df = tables.read_table(spark, base_dir, table)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in cols:
            aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
                     F.count(F.when(F.col(c).isNotNull() & ~V.is_valid_time_text(c), 1)).alias(f"{c}__invalid")]
        one = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}__nulls`, `{c}__invalid`" for c in cols)
        parts.append(one.select(F.lit(table).alias("table_name"), "rows",
                                F.expr(f"stack({len(cols)}, {stack}) as (column_name, nulls, invalid)")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "rows", "nulls", "invalid")


def dedup_trades(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """One row per (symbol, aggregate trade id) with the number of stored copies.

    The kept copy is the one with the smallest Event_time text, then Trade_time
    text, Price, Quantity, First_trade_ID, Last_trade_ID (NULL last in each).
    The result is written as the de-duplicated trade table and read back.
    """
    prepare(spark)
    raw = tables.read_table(spark, base_dir, "agg_trades").filter(
        F.col("Symbol").isNotNull() & F.col("Aggregate_trade_ID").isNotNull())
    cols = ["Event_time", "Trade_time", "Price", "Quantity", "First_trade_ID", "Last_trade_ID"]
    order = F.struct(*[x for c in cols for x in (F.col(c).isNull(), F.col(c))])
    g = raw.groupBy(V.norm_symbol("Symbol").alias("Symbol"), "Aggregate_trade_ID").agg(
        F.min_by(F.struct(*cols), order).alias("k"), F.count(F.lit(1)).alias("copies"))
    out = g.select("k.Event_time", "Aggregate_trade_ID", "Symbol", "k.Price", "k.Quantity",
                   "k.First_trade_ID", "k.Last_trade_ID", "k.Trade_time", "copies")
    return files.materialize(spark, out, out_path or run_dir(spark, "dedup_trades") + "/trades")


# --- decode validation ---------------------------------------------------------

def _decoded_with_shape(spark: SparkSession, base_dir: str, spec: S.MessageSpec) -> DataFrame:
    prepare(spark)
    records = tables.topic_records(spark, base_dir, S.TOPICS[spec.name]).select("partition", "offset", "value")
    keys = _keys(spark, base_dir, spec)
    text = P.utf8_text("value")
    parsed = P.parse(text)
    staged = records.select("partition", "offset", parsed.alias("_v"),
                            P.json_shape(text, parsed).alias("_shape"))
    rec = F.when(F.col("_shape") == "object", F.col("_v"))
    return staged.select("partition", "offset", "_shape",
                         *D.record_columns(rec, spec, keys, "exact"))


def _first_failed(rules: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def trade_reasons() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("not_object", c("_shape") != "object"),
        ("no_event_time", c("Event_time").isNull()),
        ("no_symbol", c("Symbol").isNull() | (V.norm_symbol(c("Symbol")) == "")),
        ("no_trade_id", c("Aggregate_trade_ID").isNull()),
        ("bad_price", c("Price").isNull() | (c("Price") <= 0)),
        ("bad_quantity", c("Quantity").isNull() | (c("Quantity") <= 0)),
        ("bad_id_range", c("First_trade_ID").isNull() | c("Last_trade_ID").isNull()
         | (c("First_trade_ID") > c("Last_trade_ID"))),
        ("bad_trade_time", c("Trade_time").isNull() | (c("Trade_time") > c("Event_time"))),
    ]


def candle_reasons() -> list[tuple[str, Column]]:
    c = F.col
    minutes = F.lit(None).cast("bigint")
    for name, m in S.INTERVAL_MINUTES.items():
        minutes = F.when(c("Time_interval") == name, F.lit(m)).otherwise(minutes)
    expected_close = F.unix_micros("Kline_start_time") + minutes * F.lit(60_000_000) - F.lit(1000)
    prices = [c(x) for x in ("Open_price", "Close_price", "High_price", "Low_price")]
    return [
        ("not_object", c("_shape") != "object"),
        ("no_key", c("Symbol").isNull() | c("Kline_start_time").isNull() | c("Kline_close_time").isNull()),
        ("bad_interval", ~F.coalesce(c("Time_interval").isin(list(S.INTERVAL_MINUTES)), F.lit(False))),
        ("bad_close_time", F.unix_micros("Kline_close_time") != expected_close),
        ("missing_prices", prices[0].isNull() | prices[1].isNull() | prices[2].isNull() | prices[3].isNull()),
        ("bad_range", (c("Low_price") > F.least(c("Open_price"), c("Close_price")))
         | (c("High_price") < F.greatest(c("Open_price"), c("Close_price")))),
        ("bad_taker", c("Taker_buy_base_asset_volume").isNull() | c("Taker_buy_quote_asset_volume").isNull()
         | (c("Taker_buy_base_asset_volume") > c("Base_asset_volume"))
         | (c("Taker_buy_quote_asset_volume") > c("Quote_asset_volume"))),
    ]


def ticker_reasons() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("not_array", c("pos") < 0),
        ("no_symbol", c("Symbol").isNull()),
        ("no_event_time", c("Event_time").isNull()),
        ("missing_prices", c("Last_price").isNull() | c("Open_price").isNull()
         | c("High_price").isNull() | c("Low_price").isNull()),
        ("bad_range", (c("Low_price") > F.least(c("Open_price"), c("Last_price")))
         | (c("High_price") < F.greatest(c("Open_price"), c("Last_price")))),
        ("bad_id_range", c("First_trade_ID").isNotNull() & c("Last_trade_ID").isNotNull()
         & (c("First_trade_ID") > c("Last_trade_ID"))),
    ]


def _validated(df: DataFrame, rules: list[tuple[str, Column]], columns: list[str],
               keys: list[str]) -> DataFrame:
    reason = _first_failed([(n, F.coalesce(cond, F.lit(False))) for n, cond in rules])
    return df.select(*keys, *columns, reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def _store_and_report(spark: SparkSession, df: DataFrame, job: str, keys: list[str],
                      out_path: str | None) -> DataFrame:
    path = out_path or run_dir(spark, job) + "/validated"
    files.split_valid(df, path)
    return spark.read.parquet(path).select(*keys, F.col("valid").cast("boolean").alias("valid"), "reason")


def trade_validation_quarantine(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate decoded trades; store valid rows, quarantine the rest with the first failed rule."""
    d = _decoded_with_shape(spark, base_dir, S.TRADES)
    v = _validated(d, trade_reasons(), S.TRADES.column_names, ["partition", "offset"])
    return _store_and_report(spark, v, "trade_validation", ["partition", "offset"], out_path)


def candle_validation_quarantine(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate decoded candles; store valid rows, quarantine the rest with the first failed rule."""
    d = _decoded_with_shape(spark, base_dir, S.CANDLES)
    v = _validated(d, candle_reasons(), S.CANDLES.column_names, ["partition", "offset"])
    return _store_and_report(spark, v, "candle_validation", ["partition", "offset"], out_path)


def ticker_validation_quarantine(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate decoded ticker elements; a payload that is not an array gives one row with pos -1."""
    prepare(spark)
    records = tables.topic_records(spark, base_dir, S.TOPICS["tickers"]).select("partition", "offset", "value")
    keys = _keys(spark, base_dir, S.TICKERS)
    text = P.utf8_text("value")
    parsed = P.parse(text)
    staged = records.select("partition", "offset", parsed.alias("_v"), P.json_shape(text, parsed).alias("_shape"))
    elems = F.when(F.col("_shape") == "array", F.try_variant_get(F.col("_v"), "$", "array<variant>"))
    # A non-array payload becomes one element at position -1 with no fields.
    with_pos = F.when(F.col("_shape") == "array",
                      F.transform(elems, lambda x, i: F.struct(i.alias("pos"), x.alias("rec"))))
    with_pos = F.coalesce(with_pos, F.array(F.struct(F.lit(-1).alias("pos"),
                                                     F.lit(None).cast("variant").alias("rec"))))
    rows = staged.select("partition", "offset", F.explode(with_pos).alias("e")).select(
        "partition", "offset", F.col("e.pos").cast("int").alias("pos"), F.col("e.rec").alias("_rec"))
    decoded = rows.select("partition", "offset", "pos",
                          *D.record_columns(F.col("_rec"), S.TICKERS, keys, "exact"))
    v = _validated(decoded, ticker_reasons(), S.TICKERS.column_names, ["partition", "offset", "pos"])
    return _store_and_report(spark, v, "ticker_validation", ["partition", "offset", "pos"], out_path)


def profile_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trade column, records whose compat value loses information against the exact value."""
    prepare(spark)
    records = tables.topic_records(spark, base_dir, S.TOPICS["trades"]).select("value")
    keys = _keys(spark, base_dir, S.TRADES)
    text = P.utf8_text("value")
    parsed = P.parse(text)
    rec = F.when(P.json_shape(text, parsed) == "object", parsed)
    staged = records.select(rec.alias("_rec"))
    exact = D.record_columns(F.col("_rec"), S.TRADES, keys, "exact")
    compat = D.record_columns(F.col("_rec"), S.TRADES, keys, "compat")
    both = staged.select(*[e.alias("x_" + n) for e, n in zip(exact, S.TRADES.column_names)],
                         *[c.alias("c_" + n) for c, n in zip(compat, S.TRADES.column_names)])
    aggs = [F.count(F.lit(1)).alias("records")]
    for name, logical in S.TRADES.columns:
        x, c = F.col("x_" + name), F.col("c_" + name)
        if logical == S.TIME:
            same = V.parse_time_text(c) == x
        elif logical in (S.PRICE, S.QUANTITY):
            # A float equals a value with at most 8 decimals only if its binary
            # fraction has at most 8 bits; such floats convert to decimal exactly.
            d = c.cast("double")
            back = F.when(d * 256 == F.floor(d * 256), c.try_cast("decimal(38,18)"))
            same = back == x.cast("decimal(38,18)")
        else:
            same = c == x
        differs = (x.isNull() != c.isNull()) | (x.isNotNull() & c.isNotNull() & ~F.coalesce(same, F.lit(False)))
        aggs.append(F.count(F.when(differs, 1)).alias(name))
    one = both.agg(*aggs)
    names = S.TRADES.column_names
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return one.select(F.expr(f"stack({len(names)}, {stack}) as (column_name, differing)"), "records") \
              .select("column_name", "records", F.col("differing").cast("bigint").alias("differing"))


# --- the same results in SQL (DuckDB, tables registered as views under their names)

CANDLE_INVARIANT_VIOLATIONS_SQL = f"""
WITH {KLINES_CTE},
r AS (
  SELECT sym, "interval", start, ets, 'low_above_body' AS rule FROM k WHERE l > o OR l > c
  UNION ALL SELECT sym, "interval", start, ets, 'high_below_body' FROM k WHERE h < o OR h < c
  UNION ALL SELECT sym, "interval", start, ets, 'taker_above_volume' FROM k WHERE tb > v
  UNION ALL SELECT sym, "interval", start, ets, 'close_before_start' FROM k WHERE close_time < start)
SELECT sym AS Symbol, "interval" AS Time_interval, start AS Kline_start_time, ets AS Event_time, rule,
       count(*) AS rows
FROM r GROUP BY ALL
"""

TICKER_INVARIANT_VIOLATIONS_SQL = f"""
WITH {TICKERS_CTE},
r AS (
  SELECT sym, ets, 'low_above_price' AS rule FROM tk WHERE lo > lp OR lo > op
  UNION ALL SELECT sym, ets, 'high_below_price' FROM tk WHERE hp < lp OR hp < op
  UNION ALL SELECT sym, ets, 'wavg_outside_range' FROM tk WHERE wa < lo OR wa > hp
  UNION ALL SELECT sym, ets, 'bad_id_range' FROM tk WHERE first_id > last_id
  UNION ALL SELECT sym, ets, 'window_not_24h' FROM tk
    WHERE abs(epoch_us(close_time) - epoch_us(open_time) - 86400000000) > 1000000)
SELECT sym AS Symbol, ets AS Event_time, rule, count(*) AS rows FROM r GROUP BY ALL
"""


def _time_text_check_part(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS nulls,
       count(*) FILTER (WHERE {column} IS NOT NULL AND (
           NOT regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}')
           OR try_strptime({column}, '{TIME_FMT}') IS NULL)) AS invalid
FROM {table}"""


STORED_TIME_TEXT_CHECK_SQL = "\nUNION ALL\n".join(
    _time_text_check_part(t, c) for t, cols in _TIME_COLUMNS for c in cols)

DEDUPLICATED_TRADES_SQL = """
SELECT Event_time, Aggregate_trade_ID, sym AS Symbol, Price, Quantity, First_trade_ID, Last_trade_ID,
       Trade_time, copies
FROM (
  SELECT *, upper(trim(Symbol)) AS sym,
         count(*) OVER (PARTITION BY upper(trim(Symbol)), Aggregate_trade_ID) AS copies,
         row_number() OVER (PARTITION BY upper(trim(Symbol)), Aggregate_trade_ID
           ORDER BY Event_time NULLS LAST, Trade_time NULLS LAST, Price NULLS LAST, Quantity NULLS LAST,
                    First_trade_ID NULLS LAST, Last_trade_ID NULLS LAST) AS rn
  FROM agg_trades WHERE Symbol IS NOT NULL AND Aggregate_trade_ID IS NOT NULL)
WHERE rn = 1
"""
