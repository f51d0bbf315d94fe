"""Near duplicates by MinHash banding, odd sketches and exact confirmation.

1. Every document becomes a set of hashed five-word shingles, of which one scan
   keeps a digest, banded MinHash values and an odd sketch: a bitmap in which each
   MinHash sample flips one bit. Documents with the same set are one from here on.
2. Two sketches whose XOR has few bits set belong to similar sets. Documents that
   agree in a band are compared by sketch: first with the band's smallest document,
   and only those unlike it with the others. Pages that merely share a template stop here.
3. The connected components of similar sketches are blocks that hold every pair worth
   a look. Within a block, pairs are confirmed on the full shingle sets. A block too
   large for a task is cut into parts and every two parts are compared in a task of their own.
4. Confirmed links are reduced to chains inside each task and joined into the
   final components, so no task writes more rows than it has documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components, materialise
from candlewick.llm.membership import rows_with_keys, rows_without_keys
from candlewick.llm.words import (
    hash_runs,
    hash_words,
    lower_ascii,
    mix,
    spaced_word_bytes,
    split_words,
    text_bytes,
    text_slices,
)
from candlewick.session import prepare
from candlewick.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 56, 8  # a pair at similarity 0.8 shares no band once in about 30,000 cases, at 0.85 once in 50 million
SKETCH_WORDS = 16  # odd sketch of 1024 bits
PART_DOCUMENTS = 8192  # documents of one band whose sketches a task compares with as many others
PART_SHINGLES = 2_000_000  # shingles of one part of a block: 16 MB

_SCALES = np.random.default_rng(20240501).integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's set of hashed shingles, sorted.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text with
    fewer words than width has one shingle, all its words; one without words has none.
    """
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    words = split_words(data, offsets, spaced_word_bytes(data))
    hashes = hash_words(words)
    runs = hash_runs(hashes, width)
    sets = []
    for start, stop in zip(words.first[:-1], words.first[1:]):
        if stop - start >= width:
            sets.append(np.unique(runs[start : stop - width + 1]))
        elif stop > start:
            sets.append(hash_runs(hashes[start:stop], int(stop - start)) + np.uint64(stop - start))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def minhash(sets: list[np.ndarray], most: int = 1 << 16) -> np.ndarray:
    """One row of MinHash values per set; sets must not be empty.

    Sets are taken in runs of about most shingles, which stay in the processor's cache.
    """
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    ends = np.cumsum([len(s) for s in sets])
    starts = np.concatenate([[0], ends[:-1]])
    out = np.empty((len(_SCALES), len(sets)), np.uint32)
    first = 0
    while first < len(sets):
        stop = max(first + 1, int(np.searchsorted(ends, starts[first] + most, side="right")))
        part = low[starts[first] : ends[stop - 1]]
        scaled, shifted = np.empty_like(part), np.empty_like(part)
        for k, scale in enumerate(_SCALES):
            np.multiply(part, scale, out=scaled)
            np.right_shift(scaled, np.uint32(15), out=shifted)
            np.bitwise_xor(scaled, shifted, out=scaled)
            np.multiply(scaled, np.uint32(0x85EBCA6B), out=scaled)
            out[k, first:stop] = np.minimum.reduceat(scaled, starts[first:stop] - starts[first])
        first = stop
    return np.ascontiguousarray(out.T)


def odd_sketches(samples: np.ndarray, most: int = 256) -> np.ndarray:
    """Fold each row of MinHash samples into a parity bitmap of 64-bit words.

    Rows are taken most at a time, so the memory needed beside the result does not grow with their number.
    """
    out = np.zeros((len(samples), SKETCH_WORDS), np.uint64)
    places = np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32)
    for first in range(0, len(samples), most):
        slots = mix(samples[first : first + most].astype(np.uint64) + places)
        bits = np.uint64(1) << (slots & np.uint64(63))
        word = (slots >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
        for k in range(SKETCH_WORDS):
            out[first : first + most, k] = np.bitwise_xor.reduce(np.where(word == k, bits, np.uint64(0)), axis=1)
    return out


def sketch_distance_limit(similarity: float) -> int:
    """The most differing sketch bits that two sets at this similarity can be expected to show.

    Of k samples about k(1 - J) differ, and each flips two of the n bits. The limit
    allows six standard deviations more than the mean at J, so a true pair is missed
    less than once in 500,000 cases (measured: the limit lies 4.8 deviations of the distance away).
    """
    k, n = BANDS * BAND_ROWS, 64 * SKETCH_WORDS
    differing = k * (1 - similarity) + 6 * (k * similarity * (1 - similarity)) ** 0.5
    return int(np.ceil(n / 2 * (1 - np.exp(-4 * differing / n))))


def _sketch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        full = [k for k, s in enumerate(sets) if len(s)]
        bands, digests, sketches = [None] * len(sets), [None] * len(sets), [None] * len(sets)
        if full:
            samples = minhash([sets[k] for k in full])
            values = samples.reshape(len(full), BANDS, BAND_ROWS)
            keys = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(BAND_ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, row])
            for k, own, sketch in zip(full, keys.view(np.int64), odd_sketches(samples).view(np.int64)):
                bands[k], sketches[k] = own, sketch
                # Two independent sums over the set, so equal digests mean equal sets.
                digests[k] = mix(sets[k]).sum(dtype=np.uint64).tobytes() + mix(sets[k] + np.uint64(1)).sum(dtype=np.uint64).tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(sketches, pa.list_(pa.int64())),
            ],
            ["id", "n_shingles", "digest", "bands", "sketch"],
        )


def _set_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        sketches = odd_sketches(minhash(sets))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("block"),
                batch.column("parts"),
                pa.array([s.tobytes() for s in sketches], pa.binary()),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ],
            ["id", "block", "parts", "sketch", "shingles"],
        )


class _Groups:
    """Disjoint sets over 0..n-1, labelled by their smallest member."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, member: int, others: np.ndarray) -> None:
        labels = np.unique(np.append(self.label[others], self.label[member]))
        self.label[np.isin(self.label, labels)] = labels[0]


def _whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Recut batches sorted by key so that rows of equal key come in one batch."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield batch.slice(0, cut)
        held = batch.slice(cut)
    if held is not None:
        yield held


def sketch_chains(ids: np.ndarray, close: np.ndarray, seeks: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Chains that connect each document that seeks with those of similar size and sketch.

    Only rows that seek are compared with rows that don't; an id may have both. Rows
    marked close are known to be connected with each other.
    """
    order = np.lexsort((ids, ~close))
    ids, close, seeks, sizes, sketches = ids[order], close[order], seeks[order], sizes[order], sketches[order]
    new = np.concatenate([[True], ids[1:] != ids[:-1]])
    node, names = np.cumsum(new) - 1, ids[new]
    groups = _Groups(len(names))
    groups.label[: np.count_nonzero(close[new])] = 0
    limit, percent = sketch_distance_limit(similarity), round(100 * similarity)
    left, right = np.flatnonzero(seeks), np.flatnonzero(~seeks)
    step = max(1, (1 << 17) // max(1, len(right)))
    for own in (left[k : k + step] for k in range(0, len(left), step)):
        apart = np.zeros((len(own), len(right)), np.uint16)
        for word in range(sketches.shape[1]):
            apart += np.bitwise_count(sketches[own, word][:, None] ^ sketches[right, word])
        a, b = sizes[own][:, None], sizes[right]
        alike = (apart <= limit) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b)) & (node[own][:, None] != node[right])
        for k in np.flatnonzero(alike.any(axis=1)):
            others = node[right[alike[k]]]
            if (groups.label[others] != groups.label[node[own[k]]]).any():
                groups.join(node[own[k]], others)
    tied = np.flatnonzero(groups.label != np.arange(len(names)))
    tied = tied[tied >= np.count_nonzero(close[new])]
    return names[tied], names[groups.label[tied]]


def _chain_rows(similarity: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches, "task"):
            ids, close, seeks, sizes, task = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "close", "seeks", "n_shingles", "task"))
            sketches = batch.column("sketch").flatten().to_numpy().view(np.uint64).reshape(len(ids), SKETCH_WORDS)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(task)) + 1, [len(task)]])
            found = [sketch_chains(ids[a:b], close[a:b], seeks[a:b], sizes[a:b], sketches[a:b], similarity) for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["a", "b"])

    return run


def similar_sketches(first: DataFrame, similarity: float) -> DataFrame:
    """Edges (a, b) whose components hold all documents that share a band and have similar sketches.

    first has id, n_shingles, bands and sketch. Most members of a large group resemble the
    smallest document of their bands, which takes one comparison each. The others are
    compared with all members of the band, in tasks of bounded size.
    """
    banded = first.select("id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    shared = materialise(banded.join(heads.select("band", "head"), "band").where("id <> head"))

    marks = first.select("id", "n_shingles", "sketch")
    head_marks = marks.toDF("head", "head_shingles", "head_sketch")
    apart = sum((F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("head_sketch")[k])) for k in range(SKETCH_WORDS)), F.lit(0))
    smaller, larger = F.least("n_shingles", "head_shingles"), F.greatest("n_shingles", "head_shingles")
    pairs = shared.select("id", "head").distinct().join(marks, "id").join(head_marks, "head")
    pairs = pairs.where((apart <= sketch_distance_limit(similarity)) & (100 * smaller >= round(100 * similarity) * larger))
    near = materialise(pairs.select("id", "head").distinct())

    placed = shared.join(near.withColumn("close", F.lit(True)), ["id", "head"], "left").select("id", "band", F.coalesce("close", F.lit(False)).alias("close"))
    bands = placed.groupBy("band").agg(F.count_if(~F.col("close")).alias("far"), F.count("*").alias("n")).where("far > 0 AND n > 1")
    bands = bands.select("band", *[F.ceil(F.col(c) / PART_DOCUMENTS).cast("int").alias(c) for c in ("far", "n")])
    # Every document is looked at by each part of those that seek; each of the latter meets every part of all.
    own_far, own = (F.pmod(F.xxhash64("id"), F.col(c)).cast("int") for c in ("far", "n"))
    seeking = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda k: F.struct(own_far.alias("left"), k.alias("right"), F.lit(True).alias("seeks")))
    sought = F.transform(F.sequence(F.lit(0), F.col("far") - 1), lambda k: F.struct(k.alias("left"), own.alias("right"), F.lit(False).alias("seeks")))
    tasks = placed.join(bands, "band").withColumn("role", F.explode(F.when(F.col("close"), sought).otherwise(F.concat(seeking, sought))))
    tasks = tasks.select("id", "close", "role.seeks", F.xxhash64("band", "role.left", "role.right").alias("task")).join(marks, "id")
    tasks = tasks.select("id", "close", "seeks", "n_shingles", "sketch", "task").repartition("task").sortWithinPartitions("task")
    return near.toDF("a", "b").unionByName(tasks.mapInArrow(_chain_rows(similarity), "a long, b long"))


def linked_chains(ids: np.ndarray, side: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Chains that connect all documents of one task that true links connect.

    side is 0 or 1; with both present only pairs across the sides are compared, since
    pairs within a side belong to another task. Pairs already connected are skipped.
    """
    order = np.lexsort((side, ids))
    ids, side, sketches, sets = ids[order], side[order], sketches[order], [sets[k] for k in order]
    sizes = np.array([len(s) for s in sets])
    # Shingles are numbered for the comparison; sorting in place and 32-bit numbers keep that small.
    known = np.concatenate(sets)
    known.sort()
    known = known[np.concatenate([[True], known[1:] != known[:-1]])]
    numbered = [np.searchsorted(known, s).astype(np.int32) for s in sets]
    seen = np.zeros(len(known), bool)
    groups, limit, across = _Groups(len(ids)), sketch_distance_limit(similarity), side.min() != side.max()
    percent = round(100 * similarity)
    for k in range(len(ids) - 1):
        rest = np.arange(k + 1, len(ids))
        rest = rest[groups.label[rest] != groups.label[k]]
        if across:
            rest = rest[side[rest] != side[k]]
        rest = rest[100 * np.minimum(sizes[rest], sizes[k]) >= percent * np.maximum(sizes[rest], sizes[k])]
        rest = rest[np.bitwise_count(sketches[rest] ^ sketches[k]).sum(axis=1, dtype=np.int64) <= limit]
        if not len(rest):
            continue
        seen[numbered[k]] = True
        shared = np.array([np.count_nonzero(seen[numbered[m]]) for m in rest])
        seen[numbered[k]] = False
        linked = rest[100 * shared >= percent * (sizes[rest] + sizes[k] - shared)]
        if len(linked):
            groups.join(k, linked)
    tied = groups.label != np.arange(len(ids))
    return ids[tied], ids[groups.label[tied]]


def near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a shingle-set similarity (Jaccard) of at least similarity.

    Returns id_col, n_shingles and component_id, the smallest id that links lead to,
    one row per input row. similarity counts in whole percent, from 0.8 up: the bands
    are laid out for that. Documents without words have no shingles and no links. Rows
    that share an id share its links; rows without an id are left out. Other columns
    are ignored.
    """
    if not 0.8 <= similarity <= 1:
        raise ValueError("similarity must lie between 0.8 and 1")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    sketches = materialise(texts.mapInArrow(_sketch_rows, "id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"))
    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first_id"))

    first = sketches.join(classes.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
    blocks = connected_components(similar_sketches(first, similarity))

    sizes = blocks.join(first.select(F.col("id").alias("node"), "n_shingles"), "node")
    sizes = sizes.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    members = materialise(blocks.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("block"), "parts"))
    sets = rows_with_keys(texts, members, "id").select("id", "text", "block", "parts")
    sets = sets.mapInArrow(_set_rows, "id long, block long, parts int, sketch binary, shingles binary")

    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    sets = sets.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tasks = sets.select(
        "block",
        F.least("part", "other").alias("left"),
        F.greatest("part", "other").alias("right"),
        (F.col("part") > F.col("other")).cast("int").alias("side"),
        "id",
        "sketch",
        "shingles",
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        marks = np.frombuffer(b"".join(group["sketch"]), np.uint64).reshape(len(group), SKETCH_WORDS)
        full = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        a, b = linked_chains(group["id"].to_numpy(), group["side"].to_numpy(), marks, full, similarity)
        return pd.DataFrame({"a": a, "b": b})

    links = tasks.groupBy("block", "left", "right").applyInPandas(link, "a long, b long")
    components = connected_components(links)

    classes = classes.join(components, classes["first_id"] == components["node"], "left")
    classes = classes.select("digest", F.coalesce("component", "first_id").alias("component_id"))
    # Documents without shingles have no digest; their id spreads them over the join.
    key = F.coalesce("digest", F.col("id").cast("string").cast("binary"))
    placed = sketches.select("id", "n_shingles", key.alias("digest")).join(classes, "digest", "left")
    return placed.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_copies_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its number of shingles and its component at similarity 0.85."""
    docs = read_table(prepare(spark), base_dir, "documents")
    found = near_duplicates(docs, similarity=0.85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Null texts and those without words resemble nothing and stay, as do rows without an
    id; rows that share an id stay or go together. An empty table stays empty.
    """
    prepare(spark)
    found = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return rows_without_keys(docs, materialise(found), "doc_id")
