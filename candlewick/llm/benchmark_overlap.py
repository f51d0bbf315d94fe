"""Benchmark texts found in a training corpus through a positional inverted index.

The index holds postings (term, document, position) of the corpus. A benchmark
phrase is looked up from its rarest terms: their postings are moved back by each
term's place in the phrase, and where two lists meet at one start the phrase may
stand. Only those documents are read again, to confirm every word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.components import materialise
from candlewick.llm.membership import HashFilter, rows_with_keys, rows_without_keys
from candlewick.llm.words import Words, alphanumeric_word_bytes, hash_words, lower_ascii, split_words, text_bytes, text_slices
from candlewick.session import prepare
from candlewick.sources.tables import read_table

PHRASE_WORDS = 10
TERM_PARTS = 16  # the postings of one term are looked up in up to so many tasks

Batches = Iterable[pa.RecordBatch]


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    return split_words(data, offsets, alphanumeric_word_bytes(data))


def _terms(words: Words) -> np.ndarray:
    return hash_words(words).view(np.int64)


def _posting_rows(wanted: HashFilter | None) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = _words(batch.column("text"))
            terms, docs = _terms(words), words.documents()
            places = np.arange(len(terms)) - words.first[docs]
            if wanted is not None:
                kept = wanted.possible(terms)
                terms, docs, places = terms[kept], docs[kept], places[kept]
            ids = batch.column("id").take(pa.array(docs))
            yield pa.RecordBatch.from_arrays([pa.array(terms), ids, pa.array(places.astype(np.int32))], ["term", "id", "place"])

    return run


def _count_rows(wanted: HashFilter) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            terms = _terms(_words(batch.column("text")))
            terms, counts = np.unique(terms[wanted.possible(terms)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts)], ["term", "n"])

    return run


def _length_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_words(batch.column("text")).counts, pa.int64())], ["id", "n_words"])


def _item_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _words(batch.column("text"))
        terms = _terms(words)
        own = [terms[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("item"), batch.column("item_id"), pa.array(own, pa.list_(pa.int64()))], ["item", "item_id", "terms"])


def positional_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Postings (term, id, place) of documents (id, text), places counted from 0.

    A term is the hash of a lower-cased word. With terms (column term) most others are
    left out; a lookup that knows its terms never needs them.
    """
    return docs.mapInArrow(_posting_rows(None if terms is None else HashFilter(terms.select("term"))), "term long, id long, place int")


def look_up(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings joined with the rows of terms by term.

    A frequent term's postings are dealt over TERM_PARTS tasks, each with a copy of the term's rows.
    """
    part = F.pmod(F.xxhash64("id", "place"), F.lit(TERM_PARTS)).cast("int")
    copies = terms.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(TERM_PARTS - 1))))
    return index.withColumn("part", part).join(copies, ["term", "part"]).drop("part")


def term_frequencies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How often each term of the items occurs in all documents (term, n); absent terms have no row."""
    vocabulary = items.select(F.explode("terms").alias("term")).distinct()
    counts = docs.mapInArrow(_count_rows(HashFilter(vocabulary)), "term long, n long")
    return counts.groupBy("term").agg(F.sum("n").alias("n"))


def benchmark_items(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Benchmark texts as item (a key for id and text), item_id and their terms in order."""
    texts = items.select(F.col(id_col).cast("string").alias("item_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.distinct().select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text")
    return texts.mapInArrow(_item_rows, "item long, item_id string, terms array<long>").where(F.size("terms") > 0)


def rarest_terms(items: DataFrame, frequencies: DataFrame, phrase_words: int, per_phrase: int = 2) -> DataFrame:
    """The places of each item whose terms stand for its phrases: the rarest of every phrase.

    Phrases with a term that the corpus lacks cannot occur and name no places.
    """
    placed = items.select("item", F.posexplode("terms").alias("place", "term")).join(frequencies, "term", "left")

    def pick(item: pd.DataFrame) -> pd.DataFrame:
        item = item.sort_values("place")
        counts = item["n"].fillna(0).to_numpy()
        width = min(phrase_words, len(counts))
        phrases = np.lib.stride_tricks.sliding_window_view(counts, width)
        rare = np.argsort(phrases, axis=1, kind="stable")[:, :per_phrase] + np.arange(len(phrases))[:, None]
        item = item.assign(single=len(item) == 1, offset=item["place"])
        return item.iloc[np.unique(rare[phrases.min(axis=1) > 0])][["item", "offset", "term", "single"]]

    return placed.groupBy("item").applyInPandas(pick, "item long, offset int, term long, single boolean")


def phrase_candidates(index: DataFrame, rare: DataFrame) -> DataFrame:
    """Documents and the starts at which an item's rare terms line up: id, item, starts.

    Each posting is moved back by its term's place in the item. Two terms must meet
    at a start, or one where the item has a single word.
    """
    starts = look_up(index, rare).select("id", "item", "single", (F.col("place") - F.col("offset")).alias("start"), "offset")
    met = starts.groupBy("id", "item", "single", "start").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    return met.where("low < high OR single").groupBy("id", "item").agg(F.collect_list("start").alias("starts"))


def _hit_rows(phrase_words: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Confirm candidate starts word by word; count the words inside occurring phrases."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = _words(batch.column("text"))
            terms, hits, found = _terms(words), [], []
            for row, candidates in enumerate(batch.column("candidates")):
                candidates = [{"item_id": c["item_id"].as_py(), "terms": c["terms"].values.to_numpy(), "starts": c["starts"].values.to_numpy().tolist()} for c in candidates]
                own = terms[words.first[row] : words.first[row + 1]]
                hit, names = np.zeros(len(own), bool), set()
                for candidate, start in ((c, start) for c in candidates for start in c["starts"]):
                    item = candidate["terms"]
                    width = min(phrase_words, len(item))
                    begin, end = max(start, 0), min(start + len(item), len(own))
                    if end - begin < width:
                        continue
                    equal = own[begin:end] == item[begin - start : end - start]
                    runs = np.flatnonzero(np.convolve(equal, np.ones(width, int), "valid") == width)
                    if len(runs):
                        names.add(candidate["item_id"])
                        hit[begin + (runs[:, None] + np.arange(width)).ravel()] = True
                hits.append(int(hit.sum()))
                found.append(sorted(n for n in names if n is not None))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(hits, pa.int64()), pa.array(found, pa.list_(pa.string()))], ["id", "n_hit", "items"])

    return run


def phrase_matches(docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS, frequencies: DataFrame | None = None) -> DataFrame:
    """Documents (id, text) in which a phrase of an item (see benchmark_items) occurs.

    Returns id, n_hit (words inside any occurrence) and items (ids of items with an
    occurring phrase, sorted). Every phrase_words consecutive words of an item are a
    phrase; a shorter item is one phrase. frequencies saves a scan where
    term_frequencies is at hand.
    """
    items = materialise(items)
    frequencies = term_frequencies(docs, items) if frequencies is None else frequencies
    rare = materialise(rarest_terms(items, frequencies, phrase_words))
    # An item's words join a document once, however often its phrases seem to start there.
    candidates = phrase_candidates(positional_index(docs, rare), rare).join(items, "item")
    candidates = materialise(candidates.groupBy("id").agg(F.collect_list(F.struct("item_id", "terms", "starts")).alias("candidates")))
    texts = rows_with_keys(docs, candidates, "id").select("id", "text", "candidates")
    return texts.mapInArrow(_hit_rows(phrase_words), "id long, n_hit long, items array<string>").where("n_hit > 0")


def proximity_matches(docs: DataFrame, items: DataFrame, n_terms: int = 4, within: int = 20, frequencies: DataFrame | None = None) -> DataFrame:
    """Documents in which an item's n_terms rarest terms all stand within so many words, in any order.

    Returns id, item_id and place, where the first such stretch begins. Finds texts that
    were reworded or reordered. Terms that the corpus lacks are passed over; an item with
    fewer than n_terms others matches nothing, unless it is shorter and the corpus has all of it.
    """
    items = materialise(items)
    frequencies = term_frequencies(docs, items) if frequencies is None else frequencies
    needed = F.least(F.size(F.array_distinct("terms")), F.lit(n_terms)).alias("needed")
    ranked = items.select("item", "item_id", needed, F.explode(F.array_distinct("terms")).alias("term")).join(frequencies, "term")
    rank = F.row_number().over(Window.partitionBy("item").orderBy("n", "term"))
    rare = materialise(ranked.withColumn("rank", rank).where(F.col("rank") <= n_terms))
    near = look_up(positional_index(docs, rare), rare)
    ahead = Window.partitionBy("item", "item_id", "id").orderBy("place").rangeBetween(0, within - 1)
    near = near.withColumn("met", F.size(F.collect_set("term").over(ahead))).where("met = needed")
    return near.groupBy("id", "item_id").agg(F.min("place").alias("place"))


def benchmark_overlap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: its words, how many lie in benchmark phrases, and which items those belong to.

    near_items lists the items whose rarest words stand close together in the document,
    in any order: reworded copies that hold no whole phrase.
    """
    docs = read_table(prepare(spark), base_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    items = materialise(benchmark_items(read_table(spark, base_dir, "benchmark")))
    frequencies = materialise(term_frequencies(docs, items))
    matches = phrase_matches(docs, items, frequencies=frequencies)
    near = proximity_matches(docs, items, frequencies=frequencies)
    near = near.groupBy("id").agg(F.sort_array(F.collect_set("item_id")).alias("near_items"))
    lengths = docs.mapInArrow(_length_rows, "id long, n_words long")
    none = F.array().cast("array<string>")
    items = F.coalesce("items", none)
    hit = F.coalesce("n_hit", F.lit(0))
    return lengths.join(matches, "id", "left").join(near, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.coalesce("near_items", none).alias("near_items"),
    )


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents in which no benchmark phrase of ten words occurs.

    Null and empty texts hold no phrase and stay, as do rows without an id; rows that share
    an id stay or go together. Without benchmark texts all documents stay.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    matches = phrase_matches(texts, benchmark_items(read_table(spark, base_dir, "benchmark")))
    return rows_without_keys(docs, materialise(matches.select(F.col("id").alias("doc_id")).distinct()), "doc_id")
