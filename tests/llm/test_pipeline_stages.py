"""Every stage that filters documents, on small tables with odd rows and column names the code uses itself."""

import random

import pytest

from candlewick.llm.benchmark_overlap import drop_benchmark_documents
from candlewick.llm.exact_dedup import drop_exact_copies
from candlewick.llm.near_dedup import drop_near_copies
from candlewick.llm.quality import keep_good_documents

_draw = random.Random(8)
TEXT, OTHER = (" ".join(_draw.choices([f"word{k}" for k in range(300)], k=90)) for _ in range(2))
PHRASE = " ".join(OTHER.split()[20:35])
#: Made-up documents: copies, near copies, a benchmark phrase, nulls, empty texts, and ids that are missing or repeated.
ROWS = [(1, TEXT), (2, TEXT.replace(" ", "\n")), (3, TEXT + " more"), (4, f"intro {PHRASE} outro"), (5, None), (6, ""), (7, "short"), (8, OTHER), (None, TEXT), (7, "short")]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", PHRASE), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage, gone", [(keep_good_documents, set()), (drop_exact_copies, {2, 6}), (drop_near_copies, {2, 3}), (drop_benchmark_documents, {4, 8})])
def test_a_stage_drops_what_it_is_for_and_keeps_the_rest_unchanged(spark, base, stage, gone):
    schema = "doc_id long, text string, _bucket int, _bitmap string, _possible boolean, _score double, id int, key string"
    rows = [(k, t, 1, "x", None, 0.5, 7, "k") for k, t in ROWS]
    docs = spark.createDataFrame(rows, schema)
    kept = stage(spark, docs, base)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted((r for r in rows if r[0] not in gone), key=repr)
    assert stage(spark, docs.limit(0), base).count() == 0
