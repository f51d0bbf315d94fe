"""Jobs that decode topic records into typed tables, and look at payload shapes.

Each job takes the session and the folder holding the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import payload as P
from candlewick.operators import decode as D
from candlewick.operators import specs as S
from candlewick.session import prepare, run_dir
from candlewick.sinks import files
from candlewick.sources import keymaps, tables


def _keys(spark: SparkSession, base_dir: str, spec: S.MessageSpec) -> dict[str, str]:
    km = keymaps.read_key_maps(spark, tables.table_path(base_dir, "key_renames"))
    return keymaps.column_keys(km, spec.key_map)


def decode_topic(spark: SparkSession, base_dir: str, spec: S.MessageSpec,
                 profile: str = "exact", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every record of the spec's topic in the given type profile."""
    prepare(spark)
    records = tables.topic_records(spark, base_dir, S.TOPICS[spec.name])
    return D.decode(records, spec, _keys(spark, base_dir, spec), profile, keep=keep)


def trades_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregate-trade topic as the 8 typed trade columns, exact profile."""
    return decode_topic(spark, base_dir, S.TRADES, "exact")


def trades_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregate-trade topic as the 8 trade columns in the legacy (compat) types."""
    return decode_topic(spark, base_dir, S.TRADES, "compat")


def candles_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candle topic as the 17 typed candle columns, exact profile."""
    return decode_topic(spark, base_dir, S.CANDLES, "exact")


def candles_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candle topic as the 17 candle columns in the legacy (compat) types."""
    return decode_topic(spark, base_dir, S.CANDLES, "compat")


def tickers_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-market ticker topic, one typed row per array element, exact profile."""
    return decode_topic(spark, base_dir, S.TICKERS, "exact")


def tickers_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-market ticker topic, one row per element, legacy (compat) types."""
    return decode_topic(spark, base_dir, S.TICKERS, "compat")


def replace_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade message text with wire keys rewritten by the ordered regex key map."""
    prepare(spark)
    km = keymaps.read_key_maps(spark, tables.table_path(base_dir, "key_renames"))
    rules = keymaps.rewrite_rules(km, S.TRADES.key_map)
    records = tables.topic_records(spark, base_dir, S.TOPICS["trades"])
    return records.select("partition", "offset",
                          D.replace_text(P.utf8_text("value"), rules).alias("text"))


def rename_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade messages with each top-level field under its column name, raw text kept."""
    prepare(spark)
    records = tables.topic_records(spark, base_dir, S.TOPICS["trades"])
    return D.rename_keys_raw(records, S.TRADES, _keys(spark, base_dir, S.TRADES),
                             keep=("partition", "offset"))


def parse_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record's payload classified by JSON shape, with ``e`` and array length."""
    prepare(spark)
    records = tables.read_table(spark, base_dir, "topic_records")
    text = P.utf8_text("value")
    staged = records.select("topic", "partition", "offset", text.alias("_t"))
    staged = staged.select("topic", "partition", "offset", "_t", P.parse(F.col("_t")).alias("_v"))
    shape = P.json_shape(F.col("_t"), F.col("_v"))
    staged = staged.select("topic", "partition", "offset", "_v", shape.alias("shape"))
    return staged.select(
        "topic", "partition", "offset", "shape",
        F.when(F.col("shape") == "object", P.json_string(F.col("_v"), "$['e']")).alias("e"),
        F.when(F.col("shape") == "array",
               F.size(F.try_variant_get(F.col("_v"), "$", "array<variant>"))).cast("int").alias("elements"),
    )


def explode_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker array messages, one row per element: position, symbol and event time."""
    prepare(spark)
    records = tables.topic_records(spark, base_dir, S.TOPICS["tickers"])
    exploded = D.array_elements(records, keep=("partition", "offset"), lone_object_is_element=False)
    return exploded.select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"),
        P.json_string(F.col("_rec"), "$['s']").alias("Symbol"),
        P.json_integer(F.col("_rec"), "$['E']").alias("Event_time"),
    )


def rejects(records: DataFrame) -> DataFrame:
    """Records of the message topics whose payload is not the JSON shape the topic expects.

    Trades and candles expect one JSON object, tickers a JSON array (an empty
    array is fine).  The payload is kept so rejects can be inspected or replayed.
    """
    expected = F.when(F.col("topic") == S.TOPICS["tickers"], F.lit("array")).otherwise(F.lit("object"))
    shaped = (records.filter(F.col("topic").isin(list(S.TOPICS.values())))
              .select("topic", "partition", "offset", "value",
                      P.json_shape(P.utf8_text("value")).alias("shape")))
    return (shaped.filter(F.col("shape") != expected)
            .select("topic", "partition", "offset",
                    F.when(F.col("shape") == "invalid", F.lit("invalid_json"))
                     .otherwise(F.lit("wrong_shape")).alias("reason"), "value"))


def parse_rejects(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Topic records whose payload has the wrong JSON shape, written beside the decoded tables."""
    prepare(spark)
    bad = rejects(tables.read_table(spark, base_dir, "topic_records"))
    path = out_path or run_dir(spark, "parse_rejects") + "/rejects"
    return files.materialize(spark, bad, path).select("topic", "partition", "offset", "reason")
