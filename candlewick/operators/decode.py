"""Decoding message payloads into typed tables.

One decoder serves every message kind: the payload is parsed once into a
VARIANT, each output column reads its wire key (from the key map) as text, and
the text is converted to the column's type in the chosen profile.  All of it
is built-in Catalyst expressions, so a decode is a single narrow projection
(no shuffle, no Python) that works the same on a batch and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import payload as P
from candlewick.functions import values as V
from candlewick.operators import specs as S


def _path(*keys: str) -> str:
    return "$" + "".join("['" + k.replace("\\", "\\\\").replace("'", "\\'") + "']" for k in keys)


def wire_path(spec: S.MessageSpec, wire_key: str) -> str:
    if spec.nested and spec.top_level is not None and wire_key not in spec.top_level:
        return _path(spec.nested, wire_key)
    return _path(wire_key)


def typed(text: Column, logical: str, profile: str, out_type: str) -> Column:
    """Convert raw value text to one output column's type."""
    if logical == S.TIME:
        ts = V.epoch_ms_to_timestamp(V.text_to_bigint(text))
        return ts if profile == "exact" else V.timestamp_to_second_text(ts)
    if logical in (S.PRICE, S.QUANTITY, S.VOLUME, S.PERCENT, S.COUNT) and out_type == "float":
        return V.text_to_float(text)
    if out_type.startswith("decimal"):
        return V.text_to_decimal(text, out_type)
    if out_type == "bigint":
        return V.text_to_bigint(text)
    if out_type == "int":
        return V.text_to_int(text)
    if out_type == "boolean":
        return V.text_to_boolean(text)
    return text.cast(out_type)


def record_columns(record: Column, spec: S.MessageSpec, keys: dict[str, str],
                   profile: str = "exact") -> list[Column]:
    """The typed output columns of ``spec`` read from a VARIANT record.

    A column whose key is not in the key map is NULL of its type.
    """
    cols = []
    for name, logical in spec.columns:
        out_type = S.output_type(spec, name, profile)
        wire = keys.get(name)
        if wire is None:
            cols.append(F.lit(None).cast(out_type).alias(name))
            continue
        text = P.field(record, wire_path(spec, wire), "string")
        cols.append(typed(text, logical, profile, out_type).cast(out_type).alias(name))
    return cols


def decode_records(df: DataFrame, spec: S.MessageSpec, keys: dict[str, str],
                   profile: str = "exact", value_col: str = "value",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode one message per row (trades, candles).

    Every input row gives exactly one output row; a payload that is not a JSON
    object gives an all-NULL row, so row counts always reconcile with the topic.
    """
    text = P.utf8_text(value_col)
    parsed = P.parse(text)
    obj = F.when(P.json_shape(text, parsed) == "object", parsed)
    staged = df.select(*keep, obj.alias("_rec"))
    return staged.select(*keep, *record_columns(F.col("_rec"), spec, keys, profile))


def array_elements(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (),
                   lone_object_is_element: bool = True) -> DataFrame:
    """One row per element of a JSON-array payload, with its 0-based ``pos``.

    Empty arrays and invalid payloads give no rows.  A lone JSON object counts
    as a one-element array when ``lone_object_is_element`` is set.
    """
    texts = df.select(*keep, P.utf8_text(value_col).alias("_text"))
    parsed = P.compute_once(texts, _json=P.parse("_text"))
    parsed = P.compute_once(parsed, _shape=P.json_shape("_text", F.col("_json")))
    elements = F.when(F.col("_shape") == "array", F.try_variant_get(F.col("_json"), "$", "array<variant>"))
    if lone_object_is_element:
        elements = elements.when(F.col("_shape") == "object", F.array("_json"))
    return (P.compute_once(parsed, _elems=elements)
              .select(*keep, F.posexplode("_elems").alias("pos", "_rec")))


def decode_elements(df: DataFrame, spec: S.MessageSpec, keys: dict[str, str],
                    profile: str = "exact", value_col: str = "value",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode array messages (tickers): one typed row per element."""
    exploded = array_elements(df, value_col, keep)
    return exploded.select(*keep, *record_columns(F.col("_rec"), spec, keys, profile))


def decode(df: DataFrame, spec: S.MessageSpec, keys: dict[str, str], profile: str = "exact",
           value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode ``df[value_col]`` as messages of ``spec`` into its stored columns."""
    if spec.array:
        return decode_elements(df, spec, keys, profile, value_col, keep)
    return decode_records(df, spec, keys, profile, value_col, keep)


#: A number outside strings, with all that stands before it since the last one.
_BARE_NUMBER = r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'


def rename_keys_raw(df: DataFrame, spec: S.MessageSpec, keys: dict[str, str],
                    value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Give each top-level field its column name, keeping the raw value text (before typing).

    Strings come back unquoted and unescaped, booleans as ``true``/``false``
    and numbers exactly as written: they are put in quotes before parsing.
    """
    text = P.utf8_text(value_col)
    quoted = P.parse(F.regexp_replace(text, _BARE_NUMBER, '$1"$2"'))
    obj = F.when(P.json_shape(text) == "object", quoted)
    staged = P.compute_once(df, _rec=obj)
    cols = []
    for name in spec.column_names:
        wire = keys.get(name)
        raw = F.lit(None).cast("string") if wire is None else P.raw_value_text(F.col("_rec"), wire_path(spec, wire))
        cols.append(raw.alias(name))
    return staged.select(*keep, *cols)


def replace_text(text: Column, rules: list[tuple[str, str]]) -> Column:
    """Apply regex rewrites in order to the whole text; replacements are literal."""
    out = text
    for pattern, replacement in rules:
        literal = replacement.replace("\\", "\\\\").replace("$", "\\$")
        out = F.regexp_replace(out, F.lit(pattern), F.lit(literal))
    return out
