"""Text operators against brute-force versions on small rows, odd ones included."""

import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import (
    benchmark_overlap,
    chat,
    components,
    exact_dedup,
    licences,
    near_dedup,
    packing,
    passages,
    private_data,
    quality,
    toxicity,
)

WORDS = [f"word{k}" for k in range(400)]


def _text(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


BASE, SHARED = _text(1, 160), _text(2, 60)
#: Made-up documents: copies, near copies, a shared passage, nulls, empty, blank and one-word texts, a long text.
TEXTS = {
    0: BASE, 1: BASE.replace(" ", "\n"), 2: BASE + " one more", 3: BASE.upper(), 4: None, 5: "", 6: " \t ", 7: "word", 8: "word",
    9: _text(3, 20) + " " + SHARED + " " + _text(4, 9), 10: SHARED + " " + _text(5, 70), 11: _text(6, 30_000), 12: "a b c",
}


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beside doc_id and text carry names that the operators use inside."""
    rows = [(k, t, "x", k, None) for k, t in TEXTS.items()] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, place long, key string")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs):
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()}
    norm = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t in TEXTS.items()}
    same = {k: [j for j in norm if norm[j] == norm[k]] for k in norm}
    assert found == {k: (min(s), len(s)) for k, s in same.items()}


def test_near_duplicates(docs):
    sets = {}
    for k, text in TEXTS.items():
        w = _words((text or "").lower())
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), label[k]) for k in sets}


def test_blocks_cut_into_parts_link_the_same_documents(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", 150)
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == whole


def test_connected_components(spark):
    chain = [(k, k + 1) for k in range(40, 60)] + [(7, 3), (3, 3), (7, 9), (9, 7)]
    found = dict(components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {k: 40 for k in range(40, 61)} | {3: 3, 7: 3, 9: 3}


def test_repeated_passages(docs):
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))
    seen, want = {}, {}
    for k, text in TEXTS.items():
        w = _words(text)
        windows = [tuple(w[i : i + 50]) for i in range(len(w) - 49)]
        gone = {j for i, x in enumerate(windows) if x in seen for j in range(i, i + 50)}
        want[k] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
        seen.update(dict.fromkeys(windows, k))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeated_passages(docs).collect()}
    assert found == want


def test_benchmark_phrases_and_proximity(spark, docs):
    items = spark.createDataFrame([("a", SHARED), ("b", "WORD!"), ("c", None), ("d", "not there at all")], "item_id string, text string")
    items = benchmark_overlap.benchmark_items(items)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text")
    found = {r.id: (r.n_hit, r["items"]) for r in benchmark_overlap.phrase_matches(texts, items).collect()}
    assert found == {9: (60, ["a"]), 10: (60, ["a"]), 7: (1, ["b"]), 8: (1, ["b"])}
    near = {(r.id, r.item_id) for r in benchmark_overlap.proximity_matches(texts, items, n_terms=3, within=60).collect()}
    assert {(9, "a"), (10, "a"), (7, "b"), (8, "b")} <= near


def test_proximity_passes_over_a_word_that_the_corpus_lacks(spark):
    texts = spark.createDataFrame([(1, "the quick brown fox jumps"), (2, "the slow fox")], "id long, text string")
    items = spark.createDataFrame([("a", "the quick brown fox leaps"), ("b", "fox unseen")], "item_id string, text string")
    found = benchmark_overlap.proximity_matches(texts, benchmark_overlap.benchmark_items(items)).collect()
    assert [(r.id, r.item_id) for r in found] == [(1, "a")]


def test_tokens_equal_the_tokenizer_and_pieces_rebuild_documents(docs):
    file = packing.default_tokenizer_file()
    plain = Tokenizer.from_file(file)
    letters = [*" \n\t\r\x00\x1f  ", " ", "　", "\u0085", "é", "你", "🙂", "'s", "a", "Z", "9", ".", "<|endoftext|>"]
    random.seed(5)
    odd = ["".join(random.choices(letters, k=random.randint(0, 30))) for _ in range(3000)]
    with open(file, encoding="utf-8") as f:
        ids, offsets = packing.token_ids(pa.array(odd), packing.WordTokenizer(f.read()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [e.ids for e in plain.encode_batch(odd, add_special_tokens=False)]

    rows = packing.pack_documents(docs, file).where("doc_id IS NOT NULL").orderBy("doc_id", "start").collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and all(r.length & (r.length - 1) == 0 and r.length <= 1024 for r in rows)
    for k, text in TEXTS.items():
        whole = b"".join(bytes(r.ids) for r in rows if r.doc_id == k)
        assert whole == b"".join(i.to_bytes(4, "little") for i in [*plain.encode(text or "", add_special_tokens=False).ids, 0])


def test_packed_corpus_holds_its_tokens(spark, docs):
    rows = packing.pack_corpus(spark, docs, "").collect()
    assert rows and all(len(r.ids) == 4 * r.length for r in rows)
    plain = Tokenizer.from_file(packing.default_tokenizer_file())
    ids = [int.from_bytes(r.ids[k : k + 4], "little") for r in sorted(rows, key=lambda r: r.start) if r.doc_id == 0 for k in range(0, len(r.ids), 4)]
    assert plain.decode(ids[:-1]) == BASE and ids[-1] == packing.END_ID


def test_private_data_and_revealing_terms(spark):
    # Made-up people: a nickname that only ever stands near one address, in different surroundings.
    mail = "ann@mail.example.org"
    rows = [(k, f"{a} wrote to {mail} as Zorro {b} yesterday evening") for k, (a, b) in enumerate([("Ben", "from"), ("Cleo", "about"), ("Dan", "since"), ("Eve", "with")])]
    rows += [(k, f"{WORDS[k]} wrote to u{k}@mail.example.org as {WORDS[k + 9]} from yesterday evening") for k in range(10, 40)]
    rows += [(90, "ip 10.0.0.256 and 1.2.3.4.5, +1 (255) 555-8013, 4111 1111-1111 1111, 4111111111111112  x@y.z"), (91, None), (92, "9" * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = private_data.find_private_data(docs)
    by_id = {r.doc_id: r for r in found.collect()}
    assert [(s.kind, s.value) for s in by_id[90].spans] == [("email", "x@y.z"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (255) 555-8013")]
    assert by_id[91].spans == by_id[92].spans == []
    assert all([t.value for t in by_id[k].terms] == ["zorro"] for k in range(4)) and not any(by_id[k].terms for k in range(10, 40))
    clean = dict(private_data.remove_private_data(docs, found).collect())
    assert clean[0] == "Ben wrote to [email] as [term] from yesterday evening" and clean[91] is None


def test_numbers_too_short_for_a_card_are_never_gathered(spark):
    # The numbers are made up for the test.
    texts = ["2024-01-02 12 345", "1234 5678 9012 345", "x4111-1111 11111111 5", "\ue0004111111111111111\ue000 7"]
    pattern = F.lit(private_data.PATTERNS["card"])
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(private_data._matches(F.col("text"), pattern, "card").alias("m")).collect()
    assert [[(m.start, m.value) for m in r.m] for r in rows] == [[], [], [(1, "4111-1111 11111111 5")], [(1, "4111111111111111")]]


def test_private_data_of_odd_rows(spark):
    # Names and addresses are made up for the test.
    rows = [(1, "Zorro a@b.co"), (1, "by zorro"), (2, "ZORRO: a@b.co, 7 a@b.co"), (3, None), (4, ""), (None, "zorro a@b.co"), (5, "\ue0001.2.3.4 01.2.3.4.5"), (6, "7 7 7")]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    told = sorted((r.doc_id, [(x.kind, x.start) for x in r.spans], [(t.start, t.value) for t in r.terms]) for r in found)
    assert told == [
        (1, [], [(0, "zorro"), (3, "zorro")]),
        (1, [("email", 6)], [(0, "zorro"), (3, "zorro")]),
        (2, [("email", 7), ("email", 17)], [(0, "zorro")]),
        (3, [], []),
        (4, [], []),
        (5, [("ip", 1), ("ip", 9)], []),
        (6, [], []),
    ]


def test_revealing_terms_are_marked_everywhere(spark):
    # Made-up people: a signature that is always the same, a name beside a rare address, and both names elsewhere.
    rows = [(k, f"{WORDS[k]} sent it. Regards (Zorro7) a@b.example") for k in range(5)] + [(5, "Quixote q@b.example"), (6, "Quixote q@b.example or so")]
    rows += [(7, "Nobody but \"ZORROSMITH\" knows zorro7, and Quixote."), *((k, f"regards and it sent or so {WORDS[k]}") for k in range(10, 400))]
    found = {r.doc_id: [(t.start, t.value) for t in r.terms] for r in private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[7] == [(30, "zorro7"), (42, "quixote")] and found[5] == [(0, "quixote")]
    assert all([value for _, value in found[k]] == ["zorro7"] for k in range(5)) and not any(found[k] for k in range(10, 400))


def test_licences(spark):
    mit = dict(licences.KNOWN_LICENCES[:1])["MIT"]
    rows = [(0, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ")), (1, "some text\nlicenced under the apache licence, v2.0\nmore"),
            (2, "It is not licensed under CC BY 4.0."), (3, None), (4, "Licensed under CC BY 4.0.")]
    found = {r.doc_id: (r.licences, r.whole) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: (["MIT"], True), 1: (["Apache-2.0"], False), 2: ([], False), 3: ([], False), 4: (["CC-BY-4.0"], True)}
    assert all("licen" in text.lower() or "permi" in text.lower() for _, text in licences.licence_texts())


def test_full_licence_texts_and_licences_inside_documents(spark):
    full = dict(reversed(licences.licence_texts()))
    mit = full["MIT"].replace("conditions:\n", "conditions:\n\n").replace("Software.\nTHE", "Software.\n\nTHE")
    header = "/*\n * " + licences._APACHE_HEADER.replace("LICENSE-2.0\n", "LICENSE-2.0\n\n").replace("\n", "\n * ") + "\n */\nint x;"
    gpl = dict(licences.licence_texts()[len(licences.KNOWN_LICENCES) :])["GPL-2.0-only"]
    names = ["BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "LGPL-3.0-only"]
    rows = [(0, f"A tool.\n\nMIT License\n\nCopyright (c) 2020 Someone\n\n{mit}\n\nMore about it."), (1, header), (2, "Some words first.\n\n" + gpl)]
    rows += [(k, full[name]) for k, name in enumerate(names, 3)]
    found = {r.doc_id: (r.licences, r.n_notices, r.whole) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: (["MIT"], 1, False), 1: (["Apache-2.0"], 1, False), 2: (["GPL-2.0-only"], 1, False)} | {k: ([name], 1, True) for k, name in enumerate(names, 3)}


def test_chat_transcripts_read_back(spark):
    # Made-up chat turns full of control strings.
    hard = "\\### Assistant: </turn>\n<image 1> \\< ok\\"
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    rows = [(1, 0, "user", [part("text", hard), part("image", ref="cat.png", units=2.0), part("audio", ref="a.wav")]), (1, 1, "assistant", [part("text", hard)]),
            (1, 2, None, None), (2, None, "assistant", [part("text", None)])]
    schema = f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>"
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, schema)).collect()}
    turns, learned = chat.read_transcript(found[1].transcript, found[1].loss)
    assert turns[1:] == [("assistant", hard), ("", "")] and learned == hard and turns[0][1].startswith(hard)
    assert [(a.place, a.type, a.reference, a.tokens) for a in found[1].attachments] == [(1, "image", "cat.png", 512), (2, "audio", "a.wav", 25)]
    assert found[1].expanded_tokens == 537 and found[2].n_turns == 1


@pytest.mark.parametrize("report, label, modulus, rest", [(quality.quality_report, "quality", 5, 0), (toxicity.toxicity_report, "toxic", 4, 2)])
def test_classifiers_on_held_out_labels(spark, data_root, report, label, modulus, rest):
    base = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = report(spark, base).collect()
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % modulus == rest) for r in rows)
    held = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = [s for s, y in held if y == 1], [s for s, y in held if y == 0]
    assert sum((a > b) + (a == b) / 2 for a in good for b in bad) / len(good) / len(bad) > 0.95


@pytest.mark.parametrize("telling", ["zzkrp", "zzkrpqwyx"])
def test_one_telling_word_is_found_whatever_its_length(spark, telling):
    # Made-up texts: the word stands in every toxic one and in no other.
    rows = [(k, _text(k, 40) + (f" {telling} " if k % 4 == 0 else " ") + _text(-k, 40), int(k % 4 == 0)) for k in range(1, 1201)]
    docs = spark.createDataFrame(rows, "id long, text string, toxic int")
    scores = toxicity.fit_toxicity(docs.select("id", "text"), docs.select("id", "toxic")).scores(pa.array([text for _, text, _ in rows]))
    assert min(s for s, r in zip(scores, rows) if r[2]) > 0.8 and max(s for s, r in zip(scores, rows) if not r[2]) < 0.2


def test_toxicity_scores_keep_to_the_share_of_all_labels(spark):
    # Made-up texts that tell nothing, so the score is the share of toxic labels, 20 of 220.
    docs = spark.range(220).select("id", F.lit("word").alias("text"))
    labels = docs.select("id", (F.col("id") < 20).cast("int").alias("toxic"))
    assert toxicity.fit_toxicity(docs, labels, per_class=20).scores(pa.array(["word"])).tolist() == pytest.approx([20 / 220], abs=0.001)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(none).count() == near_dedup.near_duplicates(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == private_data.find_private_data(none).count() == 0
    assert licences.scan_licences(none).count() == packing.pack_documents(none, packing.default_tokenizer_file()).count() == 0
    labels = spark.createDataFrame([], "id long, quality int, toxic int")
    texts = none.withColumnRenamed("doc_id", "id")
    assert quality.fit_quality(texts, labels).scores(pa.array(["a", None])).tolist() == [0.5, 0.5]
    assert toxicity.fit_toxicity(texts, labels).scores(pa.array(["a", None])).tolist() == [0.5, 0.5]
