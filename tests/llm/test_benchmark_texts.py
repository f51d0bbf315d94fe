"""The benchmark report against a plain search for every phrase."""

import hashlib
import random
import re

from candlewick.llm import benchmark_overlap

_draw = random.Random(12)
WORDS = [f"Term{k}" for k in range(150)] + ["the"] * 60 + ["é", "你好"]


def _text(n):
    return " ".join(_draw.choices(WORDS, k=n))


ITEMS = [("q1", _text(40)), ("q2", _text(12)), ("q3", "the"), ("q4", "the the Term1"), ("q5", None), ("q6", "?!"), ("q2", _text(25)), (None, _text(15))]
#: Made-up documents: parts of items, a phrase repeated thousands of times, a reordered item, nulls and empty texts.
TEXTS = [None, "", "-- !", "The", _text(500), ITEMS[0][1], _text(9) + " ," + ITEMS[1][1].upper() + "!" + _text(9), " ".join(ITEMS[0][1].split()[7:18]),
         " ".join(ITEMS[0][1].split()[7:16]), " ".join([ITEMS[1][1]] * 3000), " ".join(reversed(ITEMS[6][1].split())), ITEMS[7][1] + " " + ITEMS[6][1]]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_report_equals_a_plain_search(spark, tmp_path):
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    phrases = {}
    for name, text in ITEMS:
        own = _words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            phrases.setdefault(tuple(own[k : k + 10]), set()).add(name)
    want = {}
    for k, text in enumerate(TEXTS):
        own, hit, names = _words(text), set(), set()
        for width in {len(p) for p in phrases}:
            for start in range(len(own) - width + 1):
                if found := phrases.get(tuple(own[start : start + width])):
                    hit.update(range(start, start + width))
                    names |= found - {None}
        want[k] = (len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))
    rows = {r.doc_id: r for r in benchmark_overlap.benchmark_overlap_report(spark, str(tmp_path)).collect()}
    assert {k: tuple(r)[1:6] for k, r in rows.items()} == want
    assert "q2" in rows[10].near_items and rows[0].near_items == []
