"""Fill-in-the-middle texts against a plain Python version, odd texts included."""

import hashlib
import re

from pyspark.sql import functions as F

from candlewick.llm import infilling

#: Made-up texts: null, empty, markers inside, characters of every width, line ends, signs with a meaning in patterns, long ones.
TEXTS = [None, "", "a", "ab", "one <S> two", "<P>", "é🙂你\n\r\n x", "$1 \\ $0 {2}+ (x)", "é " * 30, "🙂x" * 4096, "word and\n" * 3000, "a<P", "\x00\x85 "]


def _plain(key, text, rate=90, suffix_first=20):
    text, digest = text or "", hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    return (n, "spm", a, b, f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < suffix_first else (n, "psm", a, b, f"<P>{p}<S>{s}<M>{m}")


def test_texts_are_cut_as_plain_python_cuts_them_and_restored(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "x") for k in range(10 * len(TEXTS))] + [(None, "no id", None), (3, "repeated id", "y"), (3, "repeated id", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")  # a column named like one of the result's
    out = infilling.fill_in_middle(docs).withColumn("back", infilling.restore_text(F.col("output"), F.col("form"))).collect()
    got = sorted(((r.doc_id, r.text, r.n, r.form, r.first, r.second, r.output) for r in out), key=repr)
    assert got == sorted(((k, t or "", *_plain(k, t)) for k, t, _ in rows), key=repr)
    assert all(r.back == r.text for r in out) and {r.form for r in out} == {"plain", "psm", "spm"}


def test_words_as_units(spark):
    docs = spark.createDataFrame([(k, " one two\nthree  four five " * 2000) for k in range(20)], "doc_id long, text string")
    for r in infilling.fill_in_middle(docs, rate=100, suffix_first=0, unit=infilling.WORD).collect():
        prefix, suffix, middle = re.fullmatch(r"(?s)<P>(.*)<S>(.*)<M>(.*)", r.output).groups()
        assert (r.n, len(prefix.split()), len(middle.split())) == (10_000, r.first, r.second - r.first) and prefix + middle + suffix == r.text


def test_an_empty_table(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
