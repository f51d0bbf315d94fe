"""Long passages that repeat across documents, found at difference-cover anchors.

Hashing every 50-word window of a corpus makes one row per word. Here only about
a fifth of the positions count: those whose position modulo 31 lies in a perfect
difference cover. For any two positions some shift below 31 puts both on the
cover, so a passage of 50 words that two documents share always gives them an
aligned 20-word anchor in common, wherever it stands in either. Documents with a
shared anchor are then read again around it, and the match is extended to full
windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import materialise
from candlewick.llm.membership import HashFilter, flag_possible, rows_with_keys, rows_without_keys
from candlewick.llm.words import (
    Words,
    hash_runs,
    hash_words,
    mix,
    runs_within,
    spaced_word_bytes,
    split_words,
    text_bytes,
    text_slices,
)
from candlewick.session import prepare
from candlewick.sources.tables import read_table

#: A perfect difference set: every remainder modulo the period is a difference of two members.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
WINDOW_WORDS = 50
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1

Batches = Iterable[pa.RecordBatch]


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return split_words(data, offsets, spaced_word_bytes(data))


def _digest_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Number of words and a 128-bit digest of the word sequence."""
    for batch in text_slices(batches, "text"):
        words = _words(batch.column("text"))
        hashes = hash_words(words)
        place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(words.first[:-1], words.counts).astype(np.uint64)
        sums = []
        for placed in (mix(hashes + mix(place)), mix(hashes ^ mix(place + np.uint64(1)))):
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed, dtype=np.uint64)])
            sums.append((total[words.first[1:]] - total[words.first[:-1]]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(words.counts, pa.int64()), *map(pa.array, sums)], ["id", "n_words", "digest_1", "digest_2"]
        )


def _anchor_rows(wanted: HashFilter | None) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Anchors (hash, id, position in the document), or only those that wanted may hold."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = _words(batch.column("text"))
            starts = runs_within(words, ANCHOR_WORDS)
            docs = np.searchsorted(words.first, starts, side="right") - 1
            places = starts - words.first[docs]
            on_cover = np.isin(np.arange(PERIOD), COVER)[places % PERIOD]
            starts, docs, places = starts[on_cover], docs[on_cover], places[on_cover]
            anchors = hash_runs(hash_words(words), ANCHOR_WORDS)[starts] if len(starts) else np.zeros(0, np.uint64)
            if wanted is not None:
                kept = wanted.possible(anchors)
                anchors, docs, places = anchors[kept], docs[kept], places[kept]
            ids = batch.column("id").take(pa.array(docs))
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), ids, pa.array(places.astype(np.int32))], ["anchor", "id", "place"])

    return run


def _window_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Full windows around the shared anchors of each document (column places)."""
    for batch in text_slices(batches, "text"):
        words = _words(batch.column("text"))
        windows = hash_runs(hash_words(words), WINDOW_WORDS)
        marks = np.zeros(len(words.starts) + 1, np.int64)
        places = batch.column("places")
        owners = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy()))
        anchors = places.flatten().to_numpy().astype(np.int64)
        begin = words.first[owners] + np.maximum(anchors - (WINDOW_WORDS - ANCHOR_WORDS), 0)
        np.add.at(marks, begin, 1)
        np.add.at(marks, words.first[owners] + anchors + 1, -1)
        starts = runs_within(words, WINDOW_WORDS)
        starts = starts[np.cumsum(marks)[starts] > 0]
        docs = np.searchsorted(words.first, starts, side="right") - 1
        ids = batch.column("id").take(pa.array(docs))
        yield pa.RecordBatch.from_arrays(
            [pa.array(windows[starts].view(np.int64) if len(starts) else np.zeros(0, np.int64)), ids, pa.array((starts - words.first[docs]).astype(np.int32))],
            ["window", "id", "place"],
        )


def _cut_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Texts without the words that the windows starting at places cover; places [-1] means every word."""
    for batch in text_slices(batches, "text"):
        words = _words(batch.column("text"))
        last = np.repeat(words.first[1:], words.counts)
        kept = np.ones(len(words.starts), bool)
        places = batch.column("places")
        owners = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy()))
        starts = places.flatten().to_numpy().astype(np.int64)
        if len(starts):
            marks = np.zeros(len(kept) + 1, np.int64)
            whole = starts < 0
            np.add.at(marks, words.first[owners] + np.maximum(starts, 0), 1)
            np.add.at(marks, np.where(whole, words.first[owners + 1], words.first[owners] + starts + WINDOW_WORDS), -1)
            kept = np.cumsum(marks[:-1]) == 0
        # Each kept word brings its bytes and the separator behind it, if its document goes on.
        data, is_word = words.data, spaced_word_bytes(words.data)
        spaced = np.where(is_word, data, np.uint8(32))
        taken = is_word.copy()
        follows = np.arange(len(kept)) + 1 < last
        taken[words.ends[follows]] = True
        gone = np.flatnonzero(~kept)
        if len(gone):
            marks = np.zeros(len(data) + 2, np.int8)
            np.add.at(marks, words.starts[gone], 1)
            np.add.at(marks, words.ends[gone] + follows[gone], -1)
            taken &= np.cumsum(marks[:-2], dtype=np.int8) == 0
        _, offsets = text_bytes(batch.column("text"))
        sizes = np.concatenate([[0], np.cumsum(taken)])[offsets]
        joined = spaced[taken].tobytes()
        texts = [joined[a:b].rstrip(b" ") for a, b in zip(sizes[:-1], sizes[1:])]
        removed = np.concatenate([[0], np.cumsum(~kept)])[words.first]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(words.counts, pa.int64()), pa.array(np.diff(removed), pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["id", "n_words", "n_removed", "kept_text"],
        )


def whole_copies(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids of the documents (id, text) that repeat an earlier one word for word, and all other ids."""
    digests = materialise(docs.mapInArrow(_digest_rows, "id long, n_words long, digest_1 long, digest_2 long"))
    same = ["n_words", "digest_1", "digest_2"]
    firsts = digests.where(F.col("n_words") >= WINDOW_WORDS).groupBy(*same).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    copies = digests.join(firsts.where("first < last"), same).where("id > first").select("id").distinct()
    copies = materialise(copies)
    return copies, materialise(digests.select("id").distinct().join(copies, "id", "left_anti"))


def repeated_windows(originals: DataFrame) -> DataFrame:
    """For each document (id, text) the windows that also start in a document with a smaller id.

    Returns id and places, the start words of such windows. Documents without any are absent.
    """
    anchors = originals.mapInArrow(_anchor_rows(None), "anchor long, id long, place int")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    shared = materialise(shared.select("anchor"))
    spots = originals.mapInArrow(_anchor_rows(HashFilter(shared)), "anchor long, id long, place int").join(shared, "anchor")
    spots = materialise(spots.groupBy("id").agg(F.collect_set("place").alias("places")))

    windows = rows_with_keys(originals, spots, "id").select("id", "text", "places")
    windows = windows.mapInArrow(_window_rows, "window long, id long, place int")
    firsts = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = windows.join(firsts.select("window", "first"), "window").where("id > first")
    return materialise(later.groupBy("id").agg(F.collect_set("place").alias("places")))


def _with_places(texts: DataFrame, copies: DataFrame, others: DataFrame, repeats: DataFrame) -> DataFrame:
    """Add places to every text: [-1] for a whole copy, else the start words of its repeated windows.

    Copies and texts without repeats are told apart where they are; only the rest is joined.
    """
    flagged = texts
    for flag, ids in (("copy", copies), ("other", others), ("cut", repeats)):
        flagged = flag_possible(flagged, ids, {"id": F.col("id")}, flag)
    whole, none = F.array(F.lit(-1)), F.array().cast("array<int>")
    open_ = F.when(F.col("copy"), F.col("other")).otherwise(F.col("cut"))
    settled = flagged.where(~open_).select("id", "text", F.when(F.col("copy"), whole).otherwise(none).alias("places"))
    known = repeats.unionByName(copies.select("id", whole.alias("places")))
    joined = flagged.where(open_).select("id", "text").join(known, "id", "left")
    return settled.unionByName(joined.select("id", "text", F.coalesce("places", none).alias("places")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut passages of 50 words or more that an earlier document (smaller id) already has.

    A word goes if some window of 50 consecutive words covers it whose word sequence
    also starts in a document with a smaller id; windows are judged on the texts as
    given. Words are runs of anything but ASCII white space. Returns id_col, n_words,
    n_removed and kept_text, the remaining words joined by single spaces, one row per
    input row. Null texts have no words. Rows without an id are left out, and of rows
    that share an id each loses what any of them repeats. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    copies, others = whole_copies(texts)
    repeats = repeated_windows(rows_without_keys(texts, copies, "id", others=others))
    marked = _with_places(texts, copies, others, repeats)
    schema = "id long, n_words long, n_removed long, kept_text string"
    return marked.mapInArrow(_cut_rows, schema).withColumnRenamed("id", id_col)


def repeated_passages_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document, how many repeat earlier passages, and a digest of what is left."""
    cut = remove_repeated_passages(read_table(prepare(spark), base_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
