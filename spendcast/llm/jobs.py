"""The corpus operators applied to a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.config import new_run_dir
from spendcast.llm import (divergence, exact_dedup, importance, language_id, line_dedup, minmax_dedup, mixing, ngram_join, packing,
                           pii, quality, sharding, warc)
from spendcast.llm.common import numbered, stored

MIX_WEIGHTS = [3.0, 1.0, 2.0]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report what each page became."""
    path = new_run_dir(spark, "warc")
    warc.write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)

    def page(name: str):
        return F.regexp_extract(name, r"^<urn:page:(-?[0-9]+):", 1).try_cast("long")

    return warc.read_archive(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("record_type") == "response", warc.base32_sha1(F.col("payload"))).otherwise(
            F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "whole")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each distinct text."""
    return exact_dedup.deduplicate(documents(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text, equal = F.coalesce(F.col("text"), F.lit("")), [1.0] * shards
    placed = stored(documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), equal).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [*equal, 1.0]).alias("grown_shard")), "shards")
    return numbered(placed, ["shard"], ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mixing.mixture(documents(spark, data_dir), MIX_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.personal_data(documents(spark, data_dir))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.written(F.col("base")), 256).alias("base_sha256"),
                        pii.written(F.col("spans")).alias("spans"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2,048 tokens."""
    return packing.packed(documents(spark, data_dir))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.75 or more of their five-word shingles."""
    found = ngram_join.similar_documents(documents(spark, data_dir))
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component").select("doc_id", "n_shingles", "component_id")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predicted(docs, model).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    found = quality.quality_verdicts(documents(spark, data_dir))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), "kept")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones hold, and where they were."""
    return line_dedup.without_repeats(documents(spark, data_dir)).select("doc_id", "text", "removed_lines", "earlier_ids")


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more of their word pairs, and which one stays."""
    return minmax_dedup.near_copies(documents(spark, data_dir))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's language, and the ranks of the twentieth that is drawn."""
    return importance.resampled(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the words that set each of them off."""
    return divergence.source_divergence(documents(spark, data_dir))
