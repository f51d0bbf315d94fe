"""Column functions for typed values: times, numbers and symbols.

Two type profiles share column names and order:

* ``exact`` (the default) keeps what the wire sends: epoch milliseconds become
  timestamps with milliseconds, prices and volumes become decimals rounded
  half-up to 8 places, ids and counts become 64-bit integers.
* ``compat`` reproduces the legacy stored tables: times as UTC text of the
  second (``yyyy-MM-dd HH:mm:ss.000``), prices and volumes as 32-bit floats,
  ticker ids and counts as 32-bit integers.

Every conversion is a ``try_`` form, so one bad value gives NULL instead of
failing a whole batch or stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Layout of stored time text (UTC, milliseconds always ``.000``).
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_TIME_TEXT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

#: Decimal types of the exact profile, by logical type.
PRICE = "decimal(18,8)"
QUANTITY = "decimal(19,8)"
VOLUME = "decimal(28,8)"
PERCENT = "decimal(18,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_symbol(symbol: Column | str) -> Column:
    """Symbol compared the way the dashboards group it: white space trimmed, upper case."""
    return F.upper(F.trim(_col(symbol), F.lit(" \t\n\r\v\f")))


def parse_time_text(text: Column | str) -> Column:
    """Stored time text to a timestamp; NULL unless it is exactly ``yyyy-MM-dd HH:mm:ss.SSS``
    naming a real date and time.

    The layout is checked first; text in that layout then parses with a plain
    cast (which rejects impossible dates and times), several times cheaper
    than a pattern-driven parse.
    """
    t = _col(text)
    return F.when(t.rlike(_TIME_TEXT_RE), t.try_cast("timestamp"))


def is_valid_time_text(text: Column | str) -> Column:
    """True for well-formed time text naming a real date and time (NULL for NULL)."""
    t = _col(text)
    return t.rlike(_TIME_TEXT_RE) & t.try_cast("timestamp").isNotNull()


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds (bigint) to a timestamp; NULL where it does not fit one."""
    return F.timestamp_micros(F.try_multiply(_col(ms), F.lit(1000).cast("bigint")))


def timestamp_to_second_text(ts: Column | str) -> Column:
    """Timestamp as the legacy text of its UTC second: ``yyyy-MM-dd HH:mm:ss.000``."""
    return F.date_format(F.date_trunc("second", _col(ts)), TIME_TEXT_FORMAT)


def text_to_decimal(text: Column | str, decimal_type: str) -> Column:
    """Decimal text (plain or exponent form) rounded half-up to the type's scale; NULL if not a number or too large."""
    return _col(text).try_cast(decimal_type)


def text_to_float(text: Column | str) -> Column:
    """Decimal text to the nearest 32-bit float; NULL if not a finite number.

    Text such as ``1.5d``, ``2f`` or ``0x1p3`` is a number in program code only.
    """
    t = _col(text)
    f = F.when(~t.rlike("[dfxpDFXP]"), t.try_cast("float"))
    return F.when(~F.isnan(f) & (F.abs(f) != F.lit(float("inf"))), f)


def text_to_bigint(text: Column | str) -> Column:
    """Integer text to bigint; NULL if not an integer that fits 64 bits."""
    return _col(text).try_cast("bigint")


def text_to_int(text: Column | str) -> Column:
    """Integer text to int; NULL outside the 32-bit range."""
    return _col(text).try_cast("int")


def text_to_boolean(text: Column | str) -> Column:
    return _col(text).try_cast("boolean")


def float_to_double(c: Column | str) -> Column:
    """Stored 32-bit float widened exactly to double."""
    return _col(c).cast("double")
