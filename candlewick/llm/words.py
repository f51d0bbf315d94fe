"""Vectorised word splitting and hashing over Arrow text columns.

The operators that work on runs of words (near duplicates, repeated passages,
benchmark overlap) look at every word of every document. These helpers do that
with numpy over the bytes of a whole Arrow batch, so there is no per-word
Python. A word is known by a 64-bit hash of its bytes; a run of words by a
64-bit hash of its words in order. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MULTIPLY_1 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLY_2 = np.uint64(0xC4CEB9FE1A85EC53)
_KEEP_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


@dataclass
class Words:
    """The words of a batch of texts, document after document.

    data holds the texts' bytes end to end; word i is data[starts[i]:ends[i]];
    document d owns words first[d] to first[d + 1] (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    out = values ^ (values >> np.uint64(32))
    out *= _MULTIPLY_1
    out ^= out >> np.uint64(29)
    out *= _MULTIPLY_2
    out ^= out >> np.uint64(32)
    return out


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and each text's offset into them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte unchanged."""
    return data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)


def spaced_word_bytes(data: np.ndarray) -> np.ndarray:
    """Bytes of words separated by ASCII white space (space and 0x09 to 0x0D)."""
    return (data != 32) & ((data - np.uint8(9)) > 4)


def alphanumeric_word_bytes(data: np.ndarray) -> np.ndarray:
    """Bytes of words made of ASCII letters, digits and non-ASCII characters."""
    return (data >= 128) | ((data - np.uint8(48)) < 10) | (((data | np.uint8(32)) - np.uint8(97)) < 26)


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Cut texts into maximal runs of word bytes; a word never spans two texts."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    edges = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
    inner = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    joined = inner[is_word[inner] & is_word[inner - 1]]  # one word would run on into the next text
    edges = np.insert(edges, np.searchsorted(edges, np.repeat(joined, 2)), np.repeat(joined, 2))
    if is_word[0]:
        edges = np.concatenate([[0], edges])
    if is_word[-1]:
        edges = np.concatenate([edges, [len(data)]])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(words.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    at, left = words.starts, words.ends - words.starts
    out = mix((eight[at] & _KEEP_BYTES[np.minimum(left, 8)]) + left.astype(np.uint64) * _MULTIPLY_2)
    rest = np.flatnonzero(left > 8)
    at, left = at[rest] + 8, left[rest] - 8
    while len(rest):
        out[rest] = mix(out[rest] * _MULTIPLY_1 + (eight[at] & _KEEP_BYTES[np.minimum(left, 8)]))
        more = left > 8
        rest, at, left = rest[more], at[more] + 8, left[more] - 8
    return out


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of width consecutive values: out[i] covers i to i + width - 1.

    Runs are put together from runs of powers of two, so the cost grows with the
    logarithm of the width. Values beyond the last full run are absent.
    """
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    n = len(hashes) - width + 1
    out, done = None, 0
    power, size = hashes, 1
    while True:
        if width & size:
            part = power[done : done + n]
            out = part.copy() if out is None else mix(out * _MULTIPLY_1 + part)
            done += size
        if done == width:
            return out
        power = mix(power[:-size] * _MULTIPLY_2 + power[size:])
        size *= 2


def runs_within(words: Words, width: int) -> np.ndarray:
    """Start indices of the runs of width words that lie inside one document."""
    last = np.repeat(words.first[1:], words.counts)  # one past the last word of each word's document
    return np.flatnonzero(np.arange(len(last)) + width <= last)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about most_bytes of text, or one longer text.

    Work on words takes some 50 times the memory of the text, and a task's Python
    process keeps much of what it once took.
    """
    for batch in batches:
        sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
