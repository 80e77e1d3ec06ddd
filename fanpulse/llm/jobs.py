"""The text operators as jobs: (spark, tables_dir) -> DataFrame, over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm import (decontaminate, embeddings, hidden_markov, language, mixing, personal_data, phrases, quality,
                          secret_scan, simhash, tokens)
from fanpulse.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return embeddings.near_duplicate_vectors(read(spark, tables_dir, "embeddings"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document under the 32k piece vocabulary in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.count_tokens(read(spark, tables_dir, "documents"), model)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score per document, learned from the labelled ones."""
    return quality.score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of each document so that sources reach their target weights."""
    return mixing.mix_sources(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return simhash.near_duplicate_texts(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with a few edits."""
    return decontaminate.find_benchmark_items(read(spark, tables_dir, "documents"),
                                              read(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under the hidden Markov language model."""
    return hidden_markov.score_texts(read(spark, tables_dir, "documents"))


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def personal_data_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and a digest of the personal data found in every document."""
    found = personal_data.find_personal_data(read(spark, tables_dir, "documents"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *[F.size(F.filter("rule_spans", _is_kind(kind))).cast("long").alias(f"n_{kind}")
          for kind in personal_data.KINDS],
        F.sha2(line("rule_spans"), 256).alias("base_sha256"), line("spans").alias("spans"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_language(read(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrases.top_phrases(read(spark, tables_dir, "documents"))


def secret_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and a digest of the secrets found in every document."""
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.size(F.filter("rule_spans", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(secret_scan.span_line("rule_spans"), 256).alias("base_sha256"),
        secret_scan.span_line("spans").alias("spans"))
