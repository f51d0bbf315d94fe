"""Token ids against the tiktoken library called text by text, and the round trip to bytes."""

import base64
import random

import numpy as np
import pytest
import tiktoken

from candlewick.llm import byte_tokens


@pytest.fixture(scope="module")
def plain():
    pairs = (line.split() for line in byte_tokens.read_ranks().splitlines())
    return tiktoken.Encoding("plain", pat_str=byte_tokens.WORD_PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def _odd_texts():
    """Made-up texts: null, empty, runs of one character, and random strings of characters that are hard to split."""
    letters = [*" \n\t\r\x00\x1f\xa0　\u0085'", "'s", "'re", "'ll", "é", "你好", "🙂", "a", "Zebra", "9", "12", ".", "<|endoftext|>", "  "]
    draw = random.Random(5)
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 400))) for _ in range(300)]
    return [None, "", " ", "a", "x" * 900, " " * 900, "a" + " " * 700 + "b", "word " * 500, "'re" * 300, *texts]


@pytest.mark.parametrize("chunk, overlap", [(byte_tokens.CHUNK, byte_tokens.OVERLAP), (64, 16), (37, 5)])
def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, plain, chunk, overlap):
    texts = _odd_texts()
    rows = [(k, t, k) for k, t in enumerate(texts)] + [(None, "no id " * 20, 0), (7, texts[7], 0), (7, texts[7], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    encoded = byte_tokens.encode_documents(docs, byte_tokens.read_ranks(), chunk=chunk, overlap=overlap)
    got = sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in encoded.collect()), key=repr)
    assert got == sorted(((k, plain.encode_ordinary(t or "")) for k, t, _ in rows), key=repr)
    back = byte_tokens.decode_documents(encoded, byte_tokens.read_ranks())
    assert sorted(((r.doc_id, bytes(r.content)) for r in back.collect()), key=repr) == sorted(((k, (t or "").encode()) for k, t, _ in rows), key=repr)


def test_words_longer_than_a_chunk(spark, plain):
    # The library itself fails on a run of white space this long.
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "end"), (2, "a" * 200_000), (3, "many words " * 20_000)], "doc_id long, text string")
    encoded = byte_tokens.encode_documents(docs, byte_tokens.read_ranks())
    back = {r.doc_id: bytes(r.content).decode() for r in byte_tokens.decode_documents(encoded, byte_tokens.read_ranks()).collect()}
    assert back == {r.doc_id: r.text for r in docs.collect()}
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert all(ids[k] == plain.encode_ordinary(back[k]) for k in (2, 3))


def test_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_tokens.encode_documents(none, byte_tokens.read_ranks()).count() == 0
