"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled text: one of ordinary text, and
one that also holds the words typical of toxic text. A window of one word compresses
better with the second if the word, or a part of it, is typical. The differences in
compressed length over a document's windows form a histogram, and a logistic model
calibrated on labelled documents turns that into a probability. Wider windows add up
the chance matches of several words and find much less.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import materialise
from candlewick.llm.membership import rows_with_keys
from candlewick.llm.words import hash_words, lower_ascii, spaced_word_bytes, split_words, text_bytes, text_slices
from candlewick.session import prepare
from candlewick.sources.tables import read_table

EXCERPT_CHARS = 64
LEVEL = 9
#: zstandard stores an input as it is unless that saves a few bytes, and looks for no match in its last bytes.
#: So each window begins with a mark that both dictionaries hold, and ends in bytes that neither has.
#: Nor does it find a short match at the very end of a dictionary, so that ends in a filler.
MARK, TAIL, FILLER = bytes(range(128, 160)), bytes(range(1, 13)), bytes(range(200, 232))
ORDINARY_EXCERPTS = 256
#: Differences in compressed length are counted from LOWEST to HIGHEST bytes, the ends holding all beyond.
LOWEST, HIGHEST = -4, 9
#: At most this many labelled documents of each class are learned from.
SAMPLE_PER_CLASS = 4000
#: How surely a word must be more frequent in toxic text (log-likelihood ratio), and how much more frequent.
WORD_EVIDENCE, WORD_RATIO = 15.0, 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries and the weights of the logistic model."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def histograms(self, texts: pa.Array) -> np.ndarray:
        """Per text, how often each difference in compressed length occurs over its windows."""
        data, offsets = text_bytes(texts)
        data = lower_ascii(data)
        words = split_words(data, offsets, spaced_word_bytes(data))
        counts = np.zeros((len(texts), HIGHEST - LOWEST + 1))
        if not len(words.starts):
            return counts
        codes, distinct = pd.factorize(hash_words(words))
        sample = np.empty(len(distinct), np.int64)
        sample[codes[::-1]] = np.arange(len(codes))[::-1]
        whole = data.tobytes()
        windows = [b"%b %b %b" % (MARK, whole[a:b], TAIL) for a, b in zip(words.starts[sample].tolist(), words.ends[sample].tolist())]
        sizes = np.fromiter(map(len, windows), np.int64, len(windows))
        segments = np.stack([np.cumsum(sizes) - sizes, sizes], axis=1).astype("<u8")
        windows = zstandard.BufferWithSegments(b"".join(windows), segments.tobytes())
        packed = []
        for content in (MARK + self.ordinary + FILLER, MARK + self.toxic + FILLER):
            parameters = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=64, dict_size=len(content), write_content_size=0, write_checksum=0, write_dict_id=0
            )
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            out = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).multi_compress_to_buffer(windows, threads=1)
            packed.append(np.fromiter(map(len, out), np.int64, len(out)))
        gain = np.clip(packed[0] - packed[1], LOWEST, HIGHEST) - LOWEST
        np.add.at(counts, (words.documents(), gain[codes]), 1)
        return counts

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _probability(_features(self.histograms(texts)), self.weights)


def _features(histograms: np.ndarray) -> np.ndarray:
    total = histograms.sum(axis=1, keepdims=True)
    return np.hstack([histograms / np.sqrt(total + 3), np.log1p(histograms), np.log1p(total), np.ones_like(total)])


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        chance = _probability(features, weights)
        slope = features.T @ (labels - chance) - ridge * weights
        bend = (features * (chance * (1 - chance))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def _neighbour_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", 4 << 20):
        words = [[None, *text.lower().split(), None] for text in batch.column("text").to_pylist()]
        sizes = [len(own) - 2 for own in words]
        moved = [[w for own in words for w in own[k : len(own) - 2 + k]] for k in (1, 0, 2)]
        toxic = np.repeat(batch.column("toxic").to_numpy(), sizes)
        yield pa.RecordBatch.from_arrays([pa.array(toxic), *(pa.array(m, pa.string()) for m in moved)], ["toxic", "word", "before", "after"])


def typical_words(texts: DataFrame) -> tuple[list[str], list[str]]:
    """Words typical of toxic text and, for comparison, as many frequent ordinary ones.

    texts has text and toxic (0 or 1). A word counts once for each pair of neighbours
    it has, so copied passages do not make their words look typical. Most typical first.
    There are no more of them than the labelled sample can prove, so they fit the driver.
    """
    seen = texts.select("toxic", "text").mapInArrow(_neighbour_rows, "toxic int, word string, before string, after string").distinct()
    counts = materialise(seen.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")))
    toxic, ordinary = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not toxic or not ordinary:
        return [], []
    share = (F.col("toxic") + F.col("ordinary")) / (toxic + ordinary)
    in_ordinary = F.when(F.col("ordinary") > 0, F.col("ordinary") * F.log(F.col("ordinary") / ordinary / share)).otherwise(0.0)
    in_toxic = F.when(F.col("toxic") > 0, F.col("toxic") * F.log(F.col("toxic") / toxic / share)).otherwise(0.0)
    evident = counts.withColumn("evidence", 2 * (in_toxic + in_ordinary))
    evident = evident.where((F.col("evidence") > WORD_EVIDENCE) & (F.col("toxic") / toxic > WORD_RATIO * F.col("ordinary") / ordinary))
    typical = [r.word for r in evident.orderBy(F.desc("evidence"), "word").collect()]
    frequent = [r.word for r in counts.orderBy(F.desc("ordinary"), "word").limit(len(typical)).collect()]
    return typical, frequent


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from labelled documents: docs has id and text, labels id and toxic (0 or 1).

    Of each class the per_class documents with the smallest id hashes are used; scores are
    probabilities at the share of toxic texts among all labels, not among those used. With no
    labelled document of either class every score is the share of toxic labels, or 0.5.
    """
    labels = labels.where("id IS NOT NULL AND toxic IN (0, 1)")
    totals = {int(r.toxic): r["count"] for r in labels.groupBy("toxic").count().collect()}
    picked = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(per_class) for c in (0, 1)]
    picked = materialise(picked[0].unionByName(picked[1]).groupBy("id").agg(F.max("toxic").cast("int").alias("toxic")))
    known = materialise(rows_with_keys(docs, picked, "id").select("id", F.coalesce("text", F.lit("")).alias("text"), "toxic"))
    typical, frequent = typical_words(known)

    place = F.pmod(F.xxhash64("id"), F.length("text")).cast("int") + 1
    excerpts = known.where("toxic = 0 AND length(text) > 0").orderBy(F.xxhash64("id"), "id").limit(ORDINARY_EXCERPTS)
    excerpts = [r.excerpt for r in excerpts.select(F.lower(F.substring("text", place, F.lit(EXCERPT_CHARS))).alias("excerpt")).collect()]
    base = " ".join(excerpts) + " "
    # The most typical words come last: what is nearest to the window is cheapest to refer to.
    ordinary = base + " ".join(reversed(frequent)) + " "
    model = ToxicityModel(ordinary.encode(), (ordinary + " ".join(reversed(typical)) + " ").encode(), np.zeros(0))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            own = model.histograms(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(own), pa.list_(pa.float64()))], ["toxic", "histogram"])

    table = known.select("text", "toxic").mapInArrow(rows, "toxic int, histogram array<double>").toArrow()
    counts = np.array(table["histogram"].to_pylist(), float).reshape(-1, HIGHEST - LOWEST + 1)
    weights = _logistic(_features(counts), table["toxic"].to_numpy().astype(float))
    # The sample may hold a larger share of one class than of the other; the last weight is the intercept.
    used = [min(1.0, per_class / totals.get(c, 1)) for c in (0, 1)]
    weights[-1] -= np.log(used[1] / used[0])
    return ToxicityModel(model.ordinary, model.toxic, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a score between 0 and 1 to every document (id, text); null texts are empty."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.scores(batch.column("text")))], ["id", "score"])

    return docs.select("id", "text").mapInArrow(rows, "id long, score double")


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document. A quarter of the labels is held out, to measure accuracy on."""
    docs = read_table(prepare(spark), base_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_table(spark, base_dir, "labels").select(F.col("doc_id").alias("id"), "toxic")

    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
