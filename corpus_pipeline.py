"""From raw documents to packed training sequences, in stages that are stored between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm import language_id, line_dedup, mixing, ngram_join, packing
from spendcast.llm.common import SPACES, free_name, stored
from spendcast.llm.jobs import MIX_WEIGHTS


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (no text or no letters); set ``lang`` to the language found."""
    found = language_id.predicted(docs, language_id.fit(docs))["lang"]
    return docs.withColumn("lang", found).where(F.col("lang") != language_id.UNKNOWN).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    cut = line_dedup.without_repeats(docs, report=False).where(F.btrim("text", F.lit(SPACES)) != "")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group linked by similar word n-grams.

    Rows without an id are compared like all others, and go only if their group has another row.
    """
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = ngram_join.similar_documents(numbered.select(F.col(row).alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = found.select(F.col("doc_id").alias(row), "component").join(numbered.select(row, "doc_id"), row).groupBy(
        "component").agg(F.min_by(row, order).alias(row))
    return numbered.join(kept, row, "left_semi").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out the documents of each source to the target weights."""
    return mixing.repeated(docs, MIX_WEIGHTS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 2,048 tokens."""
    return packing.packed(docs)


STAGES = [
    ("language", known_language),
    ("repeated passages", without_repeated_passages),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``, each written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
