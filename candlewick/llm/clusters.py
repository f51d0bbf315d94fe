"""K-means over whole-number vectors, exact to the last digit.

Vectors are cut into short blocks of dimensions. Within a page of many vectors each
block's different subvectors form a dictionary, and a vector is its codes in these
dictionaries; nothing is rounded. Pages are written once. In every round a page works
out the distance of each dictionary entry to each centroid once, and a vector's distance
is the sum over its codes. A task returns one sum per centroid, so what is shuffled
doesn't grow with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import materialise
from candlewick.session import prepare
from candlewick.sources.tables import read_table

CLUSTERS, ROUNDS, SEED = 40, 5, 2
DIMENSIONS, SCALE = 64, 256
#: Dimensions of a block: wider ones have hardly any subvector twice.
BLOCK = 2
#: Vectors of a page, which takes about 30 MB while it is worked on.
PAGE = 1 << 15
#: Components are below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27

Batches = Iterable[pa.RecordBatch]
_PAGE_SCHEMA = "ids binary, missing binary, entries array<binary>, codes array<binary>"


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Every component times scale, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """Whether a vector has so many components, all finite and small enough to be measured exactly."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False)))  # NaN is larger than any number
    return F.coalesce((F.size(vector) == dimensions) & fits, F.lit(False))


def _encode(ids: np.ndarray, missing: np.ndarray, vectors: np.ndarray) -> dict:
    entries, codes = [], []
    for start in range(0, vectors.shape[1], BLOCK):
        part = np.ascontiguousarray(vectors[:, start : start + BLOCK])
        code, distinct = pd.factorize(part.view(f"<i{4 * part.shape[1]}").ravel())  # a subvector as one number
        entries.append(distinct.tobytes())
        codes.append(code.astype("<u4").tobytes())
    return {"ids": ids.tobytes(), "missing": missing.tobytes(), "entries": entries, "codes": codes}


def _pages(dimensions: int, page: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("ids", pa.binary()), ("missing", pa.binary()), ("entries", pa.list_(pa.binary())), ("codes", pa.list_(pa.binary()))])

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_encode(*map(np.concatenate, zip(*held)))], schema=schema)

        for batch in batches:
            ids = batch.column("id")
            values = batch.column("vector").flatten().to_numpy().astype("<i4").reshape(-1, dimensions)
            for at in range(0, batch.num_rows, page):
                part = slice(at, at + page)
                held.append((ids.fill_null(0).to_numpy()[part], ids.is_null().to_numpy(zero_copy_only=False)[part], values[part]))
                rows += len(held[-1][0])
                if rows >= page:
                    yield full()
                    held, rows = [], 0
        if held:
            yield full()

    return run


def _assign(page: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector of a page, the first of equally near ones, and its squared distance."""
    total = None
    for k, (entries, codes) in enumerate(zip(page["entries"], page["codes"])):
        part = centroids[:, k * BLOCK : (k + 1) * BLOCK]
        entries = np.frombuffer(entries, "<i4").reshape(-1, part.shape[1]).astype(np.int64)
        distances = sum((entries[:, d, None] - part[None, :, d]) ** 2 for d in range(part.shape[1]))
        own = distances[np.frombuffer(codes, "<u4")]
        total = own if total is None else np.add(total, own, out=total)
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(total)), nearest]


def _sums(centroids: np.ndarray) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """One row per centroid and task: the number of its vectors, their summed distance and their sum."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        k, dimensions = centroids.shape
        count, inertia, total = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            for page in (row for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
                nearest, distance = _assign(page, centroids)
                count += np.bincount(nearest, minlength=k)
                np.add.at(inertia, nearest, distance)
                for b, (entries, codes) in enumerate(zip(page["entries"], page["codes"])):
                    entries = np.frombuffer(entries, "<i4").reshape(-1, min(BLOCK, dimensions - b * BLOCK)).astype(np.int64)
                    # How often each entry occurs in each cluster says what it adds to the cluster's sum.
                    often = np.bincount(nearest * len(entries) + np.frombuffer(codes, "<u4"), minlength=k * len(entries)).reshape(k, -1)
                    total[:, b * BLOCK : (b + 1) * BLOCK] += often @ entries
        columns = [pa.array(np.arange(k)), pa.array(count), pa.array(inertia), pa.array(list(total), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "count", "inertia", "total"])

    return run


def _summed(pages: DataFrame, centroids: np.ndarray) -> list:
    """Count, inertia and component sums of every cluster: as many rows as there are centroids."""
    parts = pages.mapInArrow(_sums(centroids), "cluster long, count long, inertia long, total array<long>")
    exact = [F.sum(F.col("total")[d].cast("decimal(38,0)")).alias(f"d{d}") for d in range(centroids.shape[1])]
    return parts.groupBy("cluster").agg(F.sum("count"), F.sum("inertia"), *exact).orderBy("cluster").collect()


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    page: int = PAGE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign every usable vector (see usable) to one of so many clusters.

    The vectors whose ids have the smallest hashes are the first centroids. Each round
    assigns all vectors to the nearest centroid, the first of equally near ones, and
    moves every centroid to the mean of its vectors, rounded down; one without vectors
    stays. A last assignment follows. Returns one row per vector: id_col, cluster,
    distance (squared), cluster_inertia and inertia (distances summed over the cluster
    and over all), centroid (its components). Rows that share an id or have none are
    vectors of their own; fewer vectors than clusters make fewer clusters. Other
    columns are ignored.
    """
    kept = vectors.where(usable(F.col(vector_col), dimensions, scale))
    kept = kept.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "vector").limit(clusters).collect()
    result = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return vectors.sparkSession.createDataFrame([], result).withColumnRenamed("id", id_col)
    centroids = np.array([row.vector for row in first], np.int64)
    pages = materialise(kept.mapInArrow(_pages(dimensions, page), _PAGE_SCHEMA))
    for _ in range(rounds):
        for cluster, count, _, *total in _summed(pages, centroids):
            if count:
                centroids[cluster] = [int(x) // count for x in total]
    inertia = np.array([row[2] for row in _summed(pages, centroids)], np.int64)

    def rows(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in (row for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
                nearest, distance = _assign(own, centroids)
                ids = pa.array(np.frombuffer(own["ids"], np.int64), mask=np.frombuffer(own["missing"], bool))
                numbers = [pa.array(x) for x in (nearest.astype(np.int32), distance, inertia[nearest], np.full(len(nearest), inertia.sum()))]
                listed = pa.array(list(centroids), pa.list_(pa.int64())).take(pa.array(nearest))
                yield pa.RecordBatch.from_arrays([ids, *numbers, listed], ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"])

    return pages.mapInArrow(rows, result).withColumnRenamed("id", id_col)


def cluster_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, its distance and a digest of the cluster's centroid."""
    found = cluster_vectors(read_table(prepare(spark), base_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")

