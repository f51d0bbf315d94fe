"""A plain-Python decoder of topic records, the brute-force check of the Spark decoders.

It follows the documented semantics one record at a time with the standard
``json`` module (exact decimals, last repeated key wins, strict grammar).
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import numpy as np

from candlewick.operators import specs as S

EPOCH = dt.datetime(1970, 1, 1)
_INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")


class Written(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(name):
    raise ValueError(name)


def loads(text):
    """(kind, value) with kind in object / array / scalar / invalid."""
    if text is None:
        return "invalid", None
    try:
        v = json.loads(text, parse_float=Decimal, parse_int=int, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "invalid", None
    if isinstance(v, dict):
        return "object", v
    if isinstance(v, list):
        return "array", v
    return "scalar", v


def payload_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return bytes(value).decode("utf-8", errors="replace")


def raw_text(v):
    """Scalar as text the way the decoder reads it; None for null or nested values."""
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return str(v)
    return str(v)


def to_bigint(text):
    if text is None or not _INT_TEXT.match(text):
        return None
    n = int(text.strip())
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def to_int(text):
    n = to_bigint(text)
    return n if n is not None and -(2 ** 31) <= n < 2 ** 31 else None


def to_decimal(text, precision, scale):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if len(q.as_tuple().digits) > precision and abs(q) >= Decimal(10) ** (precision - scale):
        return None
    return q


def to_float32(text):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    f = np.float32(float(d))
    return None if not np.isfinite(f) else float(f)


def to_time(text):
    ms = to_bigint(text)
    if ms is None or not -62_135_510_400_000 <= ms <= 253_402_300_799_999:
        return None
    try:
        return EPOCH + dt.timedelta(milliseconds=ms)
    except OverflowError:
        return None


def convert(text, logical, out_type, profile):
    if logical == S.TIME:
        ts = to_time(text)
        if profile == "exact" or ts is None:
            return ts
        return ts.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S.000")
    if out_type == "float":
        return to_float32(text)
    if out_type.startswith("decimal"):
        p, s = (int(x) for x in out_type[8:-1].split(","))
        return to_decimal(text, p, s)
    if out_type == "bigint":
        return to_bigint(text)
    if out_type == "int":
        return to_int(text)
    if out_type == "boolean":
        if text is None:
            return None
        return {"true": True, "false": False}.get(text.strip().lower())
    return text


def record_row(rec, spec, keys, profile):
    out = []
    for name, logical in spec.columns:
        wire = keys.get(name)
        v = None
        if isinstance(rec, dict) and wire is not None:
            if spec.nested and spec.top_level is not None and wire not in spec.top_level:
                body = rec.get(spec.nested)
                v = body.get(wire) if isinstance(body, dict) else None
            else:
                v = rec.get(wire)
        out.append(convert(raw_text(v), logical, S.output_type(spec, name, profile), profile))
    return tuple(out)


def decode(values, spec, keys, profile):
    """All output rows for the given payloads (one per record, or per element)."""
    rows = []
    for value in values:
        kind, v = loads(payload_text(value))
        if spec.array:
            elems = v if kind == "array" else ([v] if kind == "object" else [])
            rows.extend(record_row(e, spec, keys, profile) for e in elems)
        else:
            rows.append(record_row(v if kind == "object" else None, spec, keys, profile))
    return rows
