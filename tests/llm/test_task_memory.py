"""The memory that a task takes beside its data, for texts and documents as they come in bulk."""

import tracemalloc

import numpy as np
import pyarrow as pa

from candlewick.llm import benchmark_overlap, near_dedup, quality
from candlewick.session import prepare


def _peak(work) -> float:
    """MB that work takes at most, beyond what was there before."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def _texts() -> pa.RecordBatch:
    """Made-up documents of 8 MB in all."""
    draw = np.random.default_rng(2)
    texts = [" ".join(f"w{k}" for k in draw.integers(0, 50_000, 500)) for _ in range(2500)]
    return pa.record_batch({"id": range(2500), "text": texts, "block": range(2500), "parts": [1] * 2500})


def test_text_passes_need_little_memory_at_a_time():
    batch = _texts()
    for rows in (near_dedup._sketch_rows, near_dedup._set_rows, quality._statistic_rows, benchmark_overlap._posting_rows(None)):
        assert _peak(lambda: [None for _ in rows([batch])]) < 100


def test_sketches_of_many_short_documents_need_little_memory():
    samples = np.random.default_rng(3).integers(0, 2**32, (10_000, near_dedup.BANDS * near_dedup.BAND_ROWS), dtype=np.uint32)
    assert _peak(lambda: near_dedup.odd_sketches(samples)) < 20


def test_comparing_a_full_part_needs_little_more_than_its_sets():
    draw = np.random.default_rng(5)
    sets = [np.sort(draw.integers(0, 2**63, 2000).astype(np.uint64)) for _ in range(1000)]  # 16 MB
    sketches = draw.integers(0, 2**63, (1000, near_dedup.SKETCH_WORDS)).astype(np.uint64)
    side = np.zeros(1000, int)
    assert _peak(lambda: near_dedup.linked_chains(np.arange(1000), side, sketches, sets, 0.8)) < 50


def test_long_texts_reach_python_in_batches_of_bounded_size(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    texts = prepare(spark).range(0, 3000, 1, 1).selectExpr("id", "repeat('long text ', 1000) AS text")
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 30e6 and max(found) < 9e6
