"""Token sequences for training without padding or mixed documents.

A document of n tokens is cut by the binary form of n: as many full pieces as fit,
then one piece for every power of two in the rest. Each piece is a sequence of its
own, so no sequence holds two documents and none needs padding; pieces of equal
length form the buckets that batches are drawn from.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.words import Words, hash_words, text_bytes, text_slices
from candlewick.session import prepare
from candlewick.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_SCHEMA = "id long, start long, length long, doc_tokens long, ids binary"


class WordTokenizer:
    """A byte-level BPE tokenizer file, set up for encoding many short stretches at once.

    The file's vocabulary is used as merge ranks, which gives the same ids where ids
    follow the order of merges; a file for which they don't is refused.
    """

    #: How byte-level tokenizers of this family split text into words.
    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, definition: str):
        definition = json.loads(definition)
        model, added = definition["model"], {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        if any(" " in content for content in added):
            raise ValueError("a token with a space inside could be cut")
        vocabulary = model["vocab"]
        merged = (m if isinstance(m, str) else " ".join(m) for m in model["merges"])
        if any(vocabulary[m.replace(" ", "")] != 256 + k for k, m in enumerate(merged)):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        # Byte-level vocabularies write unprintable bytes as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}
        ranks = {bytes(map(byte_of.__getitem__, token)): k for token, k in vocabulary.items() if k < 256 + len(model["merges"])}
        self._encoding = tiktoken.Encoding("words", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens=added)
        sizes = {k: len(token) for token, k in ranks.items()} | {k: len(content.encode()) for content, k in added.items()}
        self._sizes = np.zeros(max(sizes) + 1, np.int64)
        self._sizes[list(sizes)] = list(sizes.values())

    def encode(self, text: str) -> np.ndarray:
        """Token ids; strings that the file lists as added tokens have their own ids."""
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint32)

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return self._sizes[ids]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_ids(texts: pa.Array, tokenizer: WordTokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and each text's offset into them; null is empty.

    The tokenizer always starts a new word at a space with a character behind it, so
    texts are cut there and each distinct stretch is encoded once.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    after = data[1:]
    # Non-ASCII white space begins with one of four bytes; such places are not cut.
    solid = (after > 32) & (after != 127) & (after != 0xC2) & ((after - np.uint8(0xE1)) > 2)
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    solid[inner - 1] = False  # the character behind belongs to the next text
    spaced = np.append((data[:-1] == 32) & solid, False)
    cuts = spaced.copy()
    cuts[inner] = True
    cuts[0] = True
    starts = np.flatnonzero(cuts)
    stretches = Words(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))
    codes, distinct = pd.factorize(hash_words(stretches))
    sample = np.empty(len(distinct), np.int64)
    sample[codes[::-1]] = np.arange(len(codes))[::-1]

    # Stretches that begin at a cut read the same behind any other, so one call encodes them all.
    begin, end = starts[sample], stretches.ends[sample]
    joint = spaced[begin]
    whole = data.tobytes()
    sizes = np.zeros(len(sample), np.int64)
    ids = tokenizer.encode(b"".join([whole[a:b] for a, b in zip(begin[joint].tolist(), end[joint].tolist())]).decode())
    reached = np.searchsorted(np.cumsum(tokenizer.bytes_of(ids)), np.cumsum((end - begin)[joint])) + 1
    sizes[joint] = np.diff(reached, prepend=0)
    single = [tokenizer.encode(whole[a:b].decode()) for a, b in zip(begin[~joint].tolist(), end[~joint].tolist())]
    sizes[~joint] = [len(own) for own in single]
    own_starts = np.empty(len(sample), np.int64)
    own_starts[joint] = reached - sizes[joint]
    own_starts[~joint] = len(ids) + np.cumsum(sizes[~joint]) - sizes[~joint]
    ids = np.concatenate([ids, *single])

    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1]) + np.repeat(own_starts[codes] - (ends - lengths), lengths)
    return ids[places], np.concatenate([[0], ends])[stretches.first]


def binary_lengths(n: int, most: int) -> list[int]:
    """Lengths that add up to n: full pieces of most (a power of two), then falling powers of two."""
    return [most] * (n // most) + [1 << k for k in reversed(range(most.bit_length())) if n % most >> k & 1]


def _piece_rows(definition, most: int, end_id: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in text_slices(batches, "text"):
            ids, offsets = token_ids(batch.column("text"), tokenizer)
            rows, starts, lengths, totals, pieces = [], [], [], [], []
            for row, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4").tobytes()
                start, total = 0, end - begin + 1
                for length in binary_lengths(total, most):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(total)
                    pieces.append(own[4 * start : 4 * (start + length)])
                    start += length
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)), pa.array(pieces, pa.binary())],
                ["id", "start", "length", "doc_tokens", "ids"],
            )

    return run


def pack_documents(
    docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut tokenized documents into sequences whose lengths are powers of two up to most.

    Returns one row per piece: id_col, start (tokens before it), length, doc_tokens (all
    tokens with the closing end_id), ids (unsigned 32-bit, little-endian), sequence_id and
    offset. A piece fills its sequence, so offset is 0. sequence_id is unique within the
    result but may differ between runs. Null and empty texts give the end_id alone; rows
    that share an id, or have none, are packed one by one. Other columns are ignored. Draw
    batches from one length at a time: write the result partitioned by length.
    """
    if most < 1 or most & (most - 1):
        raise ValueError("most must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = texts.mapInArrow(_piece_rows(definition, most, end_id), PIECE_SCHEMA).withColumnRenamed("id", id_col)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def default_tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place and a checksum of its token ids."""
    pieces = pack_corpus(spark, read_table(prepare(spark), base_dir, "documents"), base_dir)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack documents with the default tokenizer; the result holds the token ids to train from."""
    return pack_documents(docs, default_tokenizer_file())
