"""Text quality from document statistics with a kernel classifier.

Every document is described by a few statistics of its characters and words.
Random Fourier features turn them into coordinates in which a linear fit acts
like a Gaussian kernel. The fit is a ridge regression: each partition adds up its
part of the normal equations, so no row leaves its task. An isotonic curve,
fitted on scores of documents that the scoring half has not seen, turns the
regression's output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import materialise
from candlewick.llm.membership import free_name
from candlewick.llm.words import hash_words, spaced_word_bytes, split_words, text_bytes, text_slices
from candlewick.session import prepare
from candlewick.sources.tables import read_table

FEATURES = 256
RIDGE = 1e-3
#: Scores are gathered in this many steps for the isotonic curve.
CALIBRATION_STEPS = 1000
#: A document is called good from this probability on.
THRESHOLD = 0.3


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; all finite, for empty texts too."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets, spaced_word_bytes(data))
    hashes, docs = hash_words(words), words.documents()

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])

    def per_word(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[words.first])

    upper, lower = (data - np.uint8(65)) < 26, (data - np.uint8(97)) < 26
    digits, other = (data - np.uint8(48)) < 10, data >= 128
    marks = ~(upper | lower | digits | other) & spaced_word_bytes(data)
    stops = (data == 44) | (data == 46)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (docs[1:] == docs[:-1])
    repeated = pd.DataFrame({"doc": docs, "word": hashes}).duplicated().to_numpy() if len(hashes) else again
    long_words = (words.ends - words.starts) > 6
    repeated_long = repeated & long_words
    n_bytes, n_words = np.diff(offsets), words.counts
    by_bytes, by_words = np.maximum(n_bytes, 1), np.maximum(n_words, 1)
    return np.stack(
        [
            np.log1p(n_bytes),
            np.log1p(n_words),
            np.minimum(n_bytes / by_words, 50),
            per_text(upper) / by_bytes,
            per_text(lower) / by_bytes,
            per_text(digits) / by_bytes,
            per_text(other) / by_bytes,
            per_text(marks & ~stops) / by_bytes,
            per_text(stops) / by_words,
            per_text(data == 10) / by_words,
            per_word(again) / by_words,
            per_word(repeated) / by_words,
            per_word(repeated_long) / np.maximum(per_word(long_words), 1),
            np.sqrt(per_text(marks & ~stops) / by_words),
            np.sqrt(per_text(upper) / by_words),
        ],
        axis=1,
    )


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, the random features, ridge weights and the isotonic curve."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, scaled / 10, np.ones((len(scaled), 1))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        return np.interp(self.features(document_statistics(texts)) @ self.weights, *self.curve)


def _statistic_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        own = document_statistics(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(own), pa.list_(pa.float64()))], ["id", "statistics"])


def _summed(partials: DataFrame, groups: int = 8) -> np.ndarray:
    """Sum float vectors (binary column total) over all rows, most of it in tasks."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for part in batch.column("total"):
                total = total + np.frombuffer(part.as_buffer(), np.float64)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    rows = partials.repartition(groups).mapInArrow(add, "total binary").collect()
    return np.sum([np.frombuffer(r.total, np.float64) for r in rows], axis=0)


def isotonic_curve(values: np.ndarray, means: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best non-decreasing fit to means at ascending values, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, mean, weight in zip(values, means, weights):
        pools.append([value * weight, mean * weight, weight])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    pooled = np.array(pools)
    return pooled[:, 0] / pooled[:, 2], pooled[:, 1] / pooled[:, 2]


def fit_quality(docs: DataFrame, labels: DataFrame, n_features: int = FEATURES, ridge: float = RIDGE) -> QualityModel:
    """Learn from all labelled documents: docs has id and text, labels id and quality (0 or 1).

    Without any labelled document every score is 0.5.
    """
    labels = labels.where("id IS NOT NULL AND quality IN (0, 1)").groupBy("id").agg(F.max("quality").alias("quality"))
    known = docs.select("id", "text").mapInArrow(_statistic_rows, "id long, statistics array<double>").join(labels, "id")
    known = materialise(known.select("statistics", F.col("quality").cast("double").alias("quality"), F.pmod(F.xxhash64("id"), F.lit(2)).alias("half")))
    width = document_statistics(pa.array([""])).shape[1]
    columns = [F.col("statistics")[k] for k in range(width)]
    moments = known.agg(F.count("*"), *(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first()
    random = np.random.default_rng(7)
    flat = (np.array([-1.0, 2.0]), np.array([0.5, 0.5]))
    scale = np.array([x or 0.0 for x in moments[1:]], float)
    # The kernel's width follows the number of statistics.
    directions = random.normal(0, 1.5 / np.sqrt(width), (width, n_features))
    base = QualityModel(scale[:width], np.maximum(scale[width:], 1e-6), directions, random.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + width + 1), flat)
    if not moments[0]:
        return base
    size = len(base.weights)

    def equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per half of the documents: features times features, and features times labels."""
        total = np.zeros((2, size, size + 1))
        for batch in batches:
            own = base.features(np.array(batch.column("statistics").flatten()).reshape(-1, width))
            sides = np.hstack([own, batch.column("quality").to_numpy()[:, None]])
            half = batch.column("half").to_numpy()
            for k in (0, 1):
                total[k] += own[half == k].T @ sides[half == k]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    halves = _summed(known.mapInArrow(equations, "total binary")).reshape(2, size, size + 1)

    def solve(sums: np.ndarray) -> np.ndarray:
        strength = ridge * max(sums[-1, size - 1], 1.0)  # the last feature is 1, so this is the number of rows
        return np.linalg.solve(sums[:, :size] + strength / n_features * np.eye(size), sums[:, size])

    other = [solve(halves[1]), solve(halves[0])]  # each half is scored by weights from the other

    def unseen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = base.features(np.array(batch.column("statistics").flatten()).reshape(-1, width))
            half = batch.column("half").to_numpy()
            values = np.clip(np.where(half == 0, own @ other[0], own @ other[1]), -1, 2)
            steps = np.round(values * CALIBRATION_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("quality")], ["step", "quality"])

    steps = known.mapInArrow(unseen, "step long, quality double").groupBy("step").agg(F.avg("quality").alias("mean"), F.count("*").alias("n"))
    steps = steps.toPandas().sort_values("step")
    curve = isotonic_curve(steps["step"].to_numpy() / CALIBRATION_STEPS, steps["mean"].to_numpy(), steps["n"].to_numpy())
    return QualityModel(base.mean, base.spread, base.directions, base.phases, solve(halves.sum(axis=0)), curve)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a text is of good quality, as a column; null texts are empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(part.column("text")) for part in text_slices([batch], "text"))]))

    return score(text)


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labels").select(F.col("doc_id").alias("id"), "quality")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document. A fifth of the labels is held out, to measure accuracy on."""
    docs = read_table(prepare(spark), base_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(docs, _labels(spark, base_dir).where(~held_out))
    scored = docs.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents whose probability of good quality reaches the threshold, all their columns unchanged.

    Null texts are judged as empty ones, rows that share an id each by their own text. Without
    labels nothing is known and all documents stay; an empty table stays empty.
    """
    model = fit_quality(docs.select(F.col("doc_id").alias("id"), "text"), _labels(prepare(spark), base_dir))
    score = free_name(docs, "_score")
    return docs.withColumn(score, quality_score(model, F.col("text"))).where(F.col(score) >= THRESHOLD).drop(score)
