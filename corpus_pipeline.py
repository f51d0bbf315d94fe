"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, base_dir) and returns what the next one works on.
All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.benchmark_overlap import drop_benchmark_documents
from candlewick.llm.exact_dedup import drop_exact_copies
from candlewick.llm.near_dedup import drop_near_copies
from candlewick.llm.packing import pack_corpus
from candlewick.llm.quality import keep_good_documents
from candlewick.session import prepare, run_dir
from candlewick.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_texts", drop_benchmark_documents),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each writes its result for the next to read."""
    docs = read_table(prepare(spark), base_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
