"""Column functions for raw message payloads: UTF-8 text, JSON shape and fields.

Payloads are parsed once into a VARIANT (``try_parse_json``), which keeps
numbers exactly as written (decimal digits are not routed through a double)
and yields NULL for text that is not JSON.  Fields are then read from the
variant by path, so one parse serves every column of a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON's insignificant white space: space, tab, line feed, carriage return.
JSON_WS = " \t\n\r"

# A complete JSON scalar: number, string, true, false or null.  Possessive quantifiers
# keep the match from recursing, so a string may be of any length.
_SCALAR_RE = (
    r'^[ \t\n\r]*(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'
    r'|"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
    r'|true|false|null)[ \t\n\r]*\z'
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, whatever is done with them later.

    The optimizer copies a plain projected expression into every filter above it,
    which would parse a payload again for each.  It does not look inside a
    generator, so the values are passed through a one-element array.
    """
    values = F.struct(*(c.alias(name) for name, c in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def utf8_text(value: Column | str) -> Column:
    """Binary (or string) payload as text; invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_utf8(value: Column | str) -> Column:
    """True when the payload bytes are valid UTF-8 (NULL for a NULL payload)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def parse(text: Column | str) -> Column:
    """Parse JSON text to a VARIANT; NULL when the text is not JSON."""
    return F.try_parse_json(_col(text))


def json_shape(text: Column | str, parsed: Column | None = None) -> Column:
    """'object', 'array', 'scalar' or 'invalid' for one JSON text.

    The text must hold exactly one JSON value, surrounded by white space at
    most.  The VARIANT parser stops after the first complete value, so text
    after it is caught separately:

    * the value's closing bracket must end the text;
    * an object or array must be the only element of ``[text]`` and the only
      value of ``{"k":text}``.  Text after the value can only survive the
      first wrapper by starting with ``]`` and the second by starting with
      ``}``, so together they turn any trailing values, commas or stray
      closing brackets into a parse error or a second element, at the price
      of two more tokenizing passes over the text;
    * a scalar must match the JSON scalar grammar as a whole.
    """
    t = _col(text)
    v = parse(t) if parsed is None else parsed
    first = F.substring(F.ltrim(t, F.lit(JSON_WS)), 1, 1)
    last = F.substring(F.rtrim(t, F.lit(JSON_WS)), -1, 1)
    in_array = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), t, F.lit("}")))) == 1
    alone = F.coalesce(in_array & in_object, F.lit(False))
    return (
        F.when(v.isNull(), F.lit("invalid"))
        .when(first == "{", F.when((last == "}") & alone, F.lit("object")).otherwise(F.lit("invalid")))
        .when(first == "[", F.when((last == "]") & alone, F.lit("array")).otherwise(F.lit("invalid")))
        .when(t.rlike(_SCALAR_RE), F.lit("scalar"))
        .otherwise(F.lit("invalid"))
    )


def field(v: Column, path: str, type_name: str = "string") -> Column:
    """Value at a JSON path of a VARIANT, converted to ``type_name``; NULL if absent or not convertible."""
    return F.try_variant_get(v, path, type_name)


def field_kind(v: Column, path: str) -> Column:
    """JSON kind of the value at ``path``: 'string', 'integer', 'number', 'boolean', 'null', 'object', 'array' or NULL if absent."""
    s = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BIGINT", F.lit("integer"))
        .when(s.startswith("DECIMAL") | (s == "DOUBLE"), F.lit("number"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(field_kind(v, path) == "string", field(v, path, "string"))


def json_integer(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer that fits 64 bits, else NULL."""
    return F.when(field_kind(v, path) == "integer", field(v, path, "bigint"))


def raw_value_text(v: Column, path: str) -> Column:
    """Raw text of a scalar at ``path``: strings unquoted and unescaped, numbers
    and booleans as written; NULL for JSON null, a missing key or a nested value."""
    kind = field_kind(v, path)
    return F.when(kind.isin("string", "integer", "number", "boolean"), field(v, path, "string"))
