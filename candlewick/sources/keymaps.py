"""Key maps: ordered regex rewrites from wire keys to column names.

A key map row looks like ``pattern = "E"\\s*:``, ``replacement = "Event_time":``.
The map has two uses: as text rewrites (``regexp_replace`` in map order) and,
structurally, as the pairing of the wire key quoted in the pattern with the
column quoted in the replacement.  Maps are configuration, one row per message
field, and are read to the driver to shape the query plan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_QUOTED = re.compile(r'"((?:[^"\\]|\\.)*)"')


def read_key_maps(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("map_name", "position", "pattern", "replacement")


def rewrite_rules(key_maps: DataFrame, map_name: str) -> list[tuple[str, str]]:
    """(pattern, replacement) pairs of one map, in ascending position, repeats dropped."""
    rows = (key_maps.filter(F.col("map_name") == map_name)
            .select("position", "pattern", "replacement").distinct()
            .orderBy("position").collect())
    return [(r["pattern"], r["replacement"]) for r in rows]


def quoted(text: str) -> str | None:
    m = _QUOTED.search(text or "")
    if not m:
        return None
    return re.sub(r"\\(.)", r"\1", m.group(1))


def key_pairs(rules: list[tuple[str, str]]) -> dict[str, str]:
    """Column name -> wire key, from the quoted names in each rule (first rule wins)."""
    out: dict[str, str] = {}
    for pattern, replacement in rules:
        wire, column = quoted(pattern), quoted(replacement)
        if wire is not None and column is not None and column not in out:
            out[column] = wire
    return out


def column_keys(key_maps: DataFrame, map_name: str) -> dict[str, str]:
    return key_pairs(rewrite_rules(key_maps, map_name))
