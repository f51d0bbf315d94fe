"""Keep or drop the rows of a large table by key without shuffling all of it.

A join that picks a few documents out of a corpus would send every text across
the network. Here the wanted keys are first hashed into a bitmap of fixed size.
The bitmap is broadcast, so rows that certainly have no partner are told apart
in the scan, and only the others take part in the exact join. Two keys may share
a bit, which costs a little work and never changes a result. At 2**27 bits the
broadcast is at most 16 MB, whatever the number of keys.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 27


def _slot(keys: list[Column], bits: int) -> Column:
    return F.xxhash64(*keys).bitwiseAND(F.lit((1 << bits) - 1))


def free_name(frame: DataFrame, name: str) -> str:
    """A column name that the frame doesn't have yet, name itself if possible."""
    while name.lower() in map(str.lower, frame.columns):
        name += "_"
    return name


def _bitmap(keys: DataFrame, columns: list[str], bits: int) -> DataFrame:
    slots = keys.select(_slot([F.col(c) for c in columns], bits).alias("slot"))
    rows = slots.groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
    return rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bitmap"))


def flag_possible(frame: DataFrame, keys: DataFrame, on: dict[str, Column], flag: str, bits: int = BITMAP_BITS) -> DataFrame:
    """Add a boolean column: false only where no row of keys can match.

    on maps each column of keys to the matching expression over frame; both sides
    must have the same types. No row of frame is moved.
    """
    slot = _slot(list(on.values()), bits)
    bitmap = _bitmap(keys, list(on), bits)
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bitmap["_bitmap"], (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, (position % 8).cast("int")) == 1
    joined = frame.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot) == bitmap["_bucket"], "left")
    return joined.select(*[frame[c] for c in frame.columns], F.coalesce(hit, F.lit(False)).alias(flag))


def rows_with_keys(frame: DataFrame, keys: DataFrame, column: str, bits: int = BITMAP_BITS) -> DataFrame:
    """Rows of frame whose column occurs in keys, joined with the other columns of keys (one row per key)."""
    flag = free_name(frame, "_possible")
    possible = flag_possible(frame, keys, {column: F.col(column)}, flag, bits)
    return possible.where(F.col(flag)).drop(flag).join(keys, column)


def rows_without_keys(frame: DataFrame, keys: DataFrame, column: str, bits: int = BITMAP_BITS, others: DataFrame | None = None) -> DataFrame:
    """Rows of frame whose column does not occur in keys; rows where it is null stay.

    Most rows are passed on where they are; only possible matches are joined. others
    may hold all values of column that keys lacks. Rows that match for certain are
    then left out where they are too, and only those that share a bit with a row of
    the other kind are joined.
    """
    flag = free_name(frame, "_possible")
    flagged = flag_possible(frame, keys, {column: F.col(column)}, flag, bits)
    clear = flagged.where(~F.col(flag)).drop(flag)
    rest = flagged.where(F.col(flag)).drop(flag)
    if others is not None:
        rest = flag_possible(rest, others, {column: F.col(column)}, flag, bits).where(F.col(flag)).drop(flag)
    rest = rest.join(keys.select(column), column, "left_anti")
    return clear.unionByName(rest.select(*frame.columns))


class HashFilter:
    """The same bitmap for use in numpy code inside tasks, over keys that are already hashes.

    keys has one long column of well-mixed hashes. The bitmap (at most 16 MB at the
    default size) is broadcast once; possible(hashes) is false only for absent keys.
    """

    def __init__(self, keys: DataFrame, bits: int = BITMAP_BITS):
        column = keys.columns[0]
        # Spark numbers the bits of its bitmaps from 1.
        slots = keys.select((F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + 1).alias("slot"))
        rows = slots.groupBy((F.bitmap_bucket_number("slot") - 1).alias("bucket"))
        rows = rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")).collect()
        whole = np.zeros((1 << bits) // 8, np.uint8)
        for bucket, part in rows:
            whole[bucket * len(part) : (bucket + 1) * len(part)] = np.frombuffer(part, np.uint8)[: len(whole)]
        self._bits = bits
        self._bitmap = keys.sparkSession.sparkContext.broadcast(whole)

    def possible(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes.view(np.uint64) & np.uint64((1 << self._bits) - 1)
        return (self._bitmap.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
