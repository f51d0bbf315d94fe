"""What the feed really sends: fields, their JSON types and the columns they are mapped to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import routing as R
from candlewick.operators import specs as S
from candlewick.session import prepare
from candlewick.sources import keymaps, tables

_MAP_OF_ROUTE = {"trade": S.TRADES.key_map, "candle": S.CANDLES.key_map, "ticker": S.TICKERS.key_map}


def _members(value: Column) -> Column:
    """Keys and values of a JSON object; NULL for anything else."""
    return F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))


#: JSON types by the first word of a VARIANT's schema.
JSON_TYPES = {"STRING": "string", "BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number", "BOOLEAN": "boolean",
              "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def _field(path: Column, value: Column) -> Column:
    # A lookup, since a CASE inside a lambda would work out the schema anew for each branch.
    names = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
    return F.struct(path.alias("path"), names[F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)].alias("json_type"))


def record_fields(record: Column) -> Column:
    """Every field of a record once: path and json_type, with those of nested objects as parent.key."""
    none = F.array().cast("array<struct<path:string,json_type:string>>")
    nested = lambda m: F.transform(_members(m["value"]), lambda n: _field(F.concat(m["key"], F.lit("."), n["key"]), n["value"]))
    return F.array_distinct(F.flatten(F.transform(
        _members(record), lambda m: F.concat(F.array(_field(m["key"], m["value"])), F.coalesce(nested(m), none)))))


def mapped_paths(key_maps: DataFrame) -> list[tuple[str, str, str]]:
    """(map, path, column) for every wire key that a key map names; the first rule of a key wins."""
    out = []
    for spec in (S.TRADES, S.CANDLES, S.TICKERS):
        columns: dict[str, str] = {}
        for pattern, replacement in keymaps.rewrite_rules(key_maps, spec.key_map):
            key, column = keymaps.quoted(pattern), keymaps.quoted(replacement)
            if key is not None and column is not None:
                columns.setdefault(key, column)
        nested = lambda key: spec.nested and key not in spec.top_level
        out += [(spec.key_map, f"{spec.nested}.{key}" if nested(key) else key, column) for key, column in columns.items()]
    return out


def wire_field_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that the raw feed carries per message kind, how often, with which JSON types and for which column.

    Mapped keys that no message carries are listed with 0 records, so a renamed wire key
    shows up twice: as an unmapped field and as a mapped one that never came.
    """
    frames = R.classify(tables.read_table(prepare(spark), base_dir, "feed_frames")).where("route <> 'unrouted'")
    map_name = F.create_map(*(F.lit(x) for pair in _MAP_OF_ROUTE.items() for x in pair))[F.col("route")]
    elements = F.when(F.col("route") == "ticker", F.try_variant_get("_json", "$", "array<variant>")).otherwise(F.array("_json"))
    records = frames.select(map_name.alias("map_name"), F.explode(elements).alias("record"))
    found = records.select("map_name", F.inline(record_fields(F.col("record")))).groupBy("map_name", "path", "json_type").agg(F.count(F.lit(1)).alias("records"))
    mapped = spark.createDataFrame(mapped_paths(keymaps.read_key_maps(spark, tables.table_path(base_dir, "key_renames"))), "map_name string, path string, column_name string")
    return found.join(mapped, ["map_name", "path"], "full").select(
        "map_name", "path", "json_type", F.coalesce("records", F.lit(0)).alias("records"), "column_name")
