"""Byte-level BPE token ids for texts of any length, and the way back.

A text is encoded word by word, where a pattern says what a word is. Short texts are
encoded as they are. A long one is cut into chunks that overlap, so that many tasks can
share it:

1. Every chunk is split into words on its own. It begins at a random place, perhaps
   inside a word, but soon its words end where those of the chunk before it end.
2. Each chunk encodes the words between the first such end behind its start and the
   first behind the next chunk's start.
3. The chunks of a text are joined where both sides name the same place. That proves
   the words right: the first chunk's are, and each next one goes on from a true end.
   A text in which two chunks never agree holds a word longer than their overlap, such
   as a million spaces; it is encoded in one go.

Decoding puts the bytes of the tokens end to end; they need not be whole characters.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import materialise
from candlewick.llm.membership import rows_with_keys
from candlewick.llm.words import text_slices
from candlewick.session import prepare
from candlewick.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: What the vocabulary counts as a word.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and how far it reaches into the chunks beside it.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: The pattern looks at no more than this many characters to settle where a word ends.
LOOKS_AT = 3

Batches = Iterable[pa.RecordBatch]


class ByteTokens:
    """A vocabulary of byte strings with their merge ranks, which are also their ids."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bytes = {rank: token for token, rank in ids.items()}
        self._pattern = regex.compile(WORD_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={token: rank for rank, token in self._bytes.items()}, special_tokens={})

    @cached_property
    def _texts(self) -> tiktoken.Encoding:
        return self._encoding(WORD_PATTERN)

    @cached_property
    def _words(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def encode(self, text: str) -> bytes:
        """Ids of a text of at most a few chunks, as unsigned 32-bit little-endian numbers."""
        return self._texts.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def encode_words(self, text: str) -> bytes:
        """The same for a text with words of any length."""
        found = (match.group() for match in self._pattern.finditer(text))
        return b"".join(self._words.encode_to_numpy(word, disallowed_special=()).astype("<u4").tobytes() for word in found)

    def decode(self, ids: bytes | memoryview | pa.Buffer) -> bytes:
        return b"".join(map(self._bytes.__getitem__, memoryview(ids).cast("B").cast("I")))

    def word_ends(self, text: str, first: int, second: int, whole: bool) -> tuple[int, int]:
        """The first places at or behind first and second where a word ends; -1 where that can't be told.

        whole says that the text ends here; else its last word may go on. White space is
        split by what follows it, so a text can't be cut behind it.
        """
        found, at = [], 0
        for place in (first, second):
            while at < place or (0 < at < len(text) and text[at - 1].isspace()):
                at = self._pattern.match(text, at).end()
            found.append(at if whole or at + LOOKS_AT <= len(text) else -1)
        return found[0], found[1]


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> ByteTokens:
    return ByteTokens(ranks)


def _encode_texts(ranks, whole_words: bool = False) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Replace the column text by the ids; the columns before it stay."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(ranks.value)
        encode = tokens.encode_words if whole_words else tokens.encode
        for batch in text_slices(batches, "text"):
            ids = pa.array([encode(text.as_py()) for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [batch.schema.names[0], "ids"])

    return run


def _cut(chunk: int, overlap: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for digest, text in zip(batch.column("digest"), batch.column("text")):
                text = text.as_py()
                for part, start in enumerate(range(0, len(text), chunk)):
                    begin, end = max(0, start - overlap), start + chunk + overlap
                    row = [[digest.as_py()], [part], [begin], [end >= len(text)], [text[begin:end]]]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["digest", "part", "begin", "last", "text"])

    return run


def _encode_chunks(ranks, chunk: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(ranks.value)
        for batch in text_slices(batches, "text"):
            rows = []
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                text, begin, start = row["text"], row["begin"], row["part"] * chunk
                stop = min(start + chunk - begin, len(text))
                first, second = tokens.word_ends(text, start - begin, stop, row["last"])
                ids = tokens.encode(text[first:second]) if 0 <= first <= second else b""
                places = [begin + place if place >= 0 else None for place in (first, second)]
                rows.append({"digest": row["digest"], "part": row["part"], "first": places[0], "second": places[1], "ids": ids})
            fields = [("digest", pa.string()), ("part", pa.int64()), ("first", pa.int64()), ("second", pa.int64()), ("ids", pa.binary())]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))

    return run


def _join_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Ids of every text whose chunks agree on all places where they meet, null for the others."""
    for batch in batches:
        joined = []
        for parts in batch.column("parts"):
            parts = parts.as_py()
            agreed = all(a["second"] is not None and a["second"] == b["first"] for a, b in zip(parts, parts[1:]))
            joined.append(b"".join(p["ids"] for p in parts) if agreed else None)
        yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(joined, pa.binary())], ["digest", "ids"])


def _encode_long(texts: DataFrame, ranks, chunk: int, overlap: int) -> DataFrame:
    """Ids of long texts: digest and ids, one row per different text. texts has digest and text."""
    chunks = texts.mapInArrow(_cut(chunk, overlap), "digest string, part long, begin long, last boolean, text string")
    # Copies of a text merge before and in this shuffle, which also spreads a text's chunks over the tasks.
    chunks = chunks.groupBy("digest", "part").agg(*(F.first(c).alias(c) for c in ("begin", "last", "text")))
    encoded = chunks.mapInArrow(_encode_chunks(ranks, chunk), "digest string, part long, first long, second long, ids binary")
    parts = encoded.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("part", "first", "second", "ids"))).alias("parts"))
    joined = materialise(parts.mapInArrow(_join_chunks, "digest string, ids binary"))
    apart = joined.where("ids IS NULL").select("digest")
    rest = rows_with_keys(texts, apart, "digest").groupBy("digest").agg(F.first("text").alias("text"))
    return joined.where("ids IS NOT NULL").unionByName(rest.mapInArrow(_encode_texts(ranks, whole_words=True), "digest string, ids binary"))


def encode_documents(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """Token ids of every text: id_col and ids (binary: unsigned 32-bit little-endian numbers).

    ranks is the content of a vocabulary file: a token in base 64 and its rank in each
    line. Strings that some vocabularies use as special tokens are ordinary text. Null
    and empty texts have no tokens. One row per input row, also where ids repeat or are
    null. Other columns are ignored.
    """
    if not LOOKS_AT <= overlap <= chunk:
        raise ValueError("chunks must overlap by a few characters and by less than their length")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= chunk).mapInArrow(_encode_texts(shared), "id long, ids binary")
    long = texts.where(F.length("text") > chunk).withColumn("digest", F.sha2("text", 256))
    encoded = _encode_long(long.select("digest", "text"), shared, chunk, overlap)
    return short.unionByName(long.select("id", "digest").join(encoded, "digest").select("id", "ids")).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Replace the column ids by content, the bytes that the tokens stand for; null stays null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in encoded.columns if c != "ids"]

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(shared.value)
        for batch in batches:
            content = [tokens.decode(ids.as_buffer()) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(content, pa.binary())], [*kept, "content"])

    schema = encoded.select(*kept).schema.add("content", "binary")
    return encoded.select(*kept, "ids").mapInArrow(run, schema)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary for many languages in a folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def _digests(ranks) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(ranks.value)
        for batch in batches:
            rows = []
            for ids in batch.column("ids"):
                ids = memoryview(ids.as_buffer()).cast("B").cast("I")
                listed = hashlib.sha256(",".join(map(str, ids)).encode())
                rows.append((len(ids), listed.hexdigest(), hashlib.sha256(tokens.decode(ids)).hexdigest()))
            counts, listed, decoded = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def token_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the number of tokens and digests of the ids and of the text decoded from them."""
    ranks = read_ranks()
    encoded = encode_documents(read_table(prepare(spark), base_dir, "documents"), ranks)
    return encoded.mapInArrow(_digests(spark.sparkContext.broadcast(ranks)), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
