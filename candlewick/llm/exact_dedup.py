"""Exact duplicates, found by progressive refinement.

Documents are told apart by the cheapest evidence first: the length of the
normalised text, then a hash of its beginning, then a hash of all of it. Only
documents that share length and beginning with another one get the full hash,
and a text is never moved between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import materialise
from candlewick.llm.membership import flag_possible, rows_without_keys
from candlewick.session import prepare
from candlewick.sources.tables import read_table

PREFIX_CHARS = 256

#: What exact_copies_report returns, as SQL over documents.
EXACT_COPIES_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM hashed
WINDOW same AS (PARTITION BY text_sha256)
"""


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose normalised texts are identical.

    Returns id_col, keep_id (smallest id of the group), group_size and kept, one row
    per input row. Null texts are empty texts and equal each other. Rows that share
    an id are kept or dropped together; rows without an id are left out, as nothing
    could refer to them. Other columns are ignored.
    """
    text = normalised(F.col("text"))
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    keyed = keyed.select("id", text.alias("text")).select(
        "id", "text", F.length("text").alias("length"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix")
    )
    repeated = keyed.groupBy("length", "prefix").count().where("count > 1").select("length", "prefix")
    flagged = flag_possible(keyed, repeated, {"length": F.col("length"), "prefix": F.col("prefix")}, "maybe")
    # A document on its own gets its id as the key, so it forms a group of one.
    key = F.when(F.col("maybe"), F.sha2(F.col("text"), 256)).otherwise(F.concat(F.lit("id "), F.col("id").cast("string")))
    hashed = materialise(flagged.select("id", key.alias("key")))
    groups = hashed.groupBy("key").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return hashed.join(groups, "key").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept")
    )


def exact_copies_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of it that stays, its group's size and its text's SHA-256."""
    docs = read_table(prepare(spark), base_dir, "documents")
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without later copies: of equal texts the smallest doc_id stays.

    Null texts equal empty ones. Rows that share an id stay or go together, rows without
    one stay. An empty table stays empty.
    """
    dropped = exact_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return rows_without_keys(docs, materialise(dropped), "doc_id")
