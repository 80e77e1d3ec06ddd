"""Builds a training corpus from raw documents in five stages.

Each stage takes (spark, docs, tables_dir), works on everything that the stage
before it kept, and returns the documents it keeps.  All but the last return the
columns of ``documents``; the last adds how many copies the mix takes of each.
Other columns of the input are left out.  Documents without an id count as texts
under one id; an empty table gives an empty corpus.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm.decontaminate import with_benchmark_items
from fanpulse.llm.jobs import read
from fanpulse.llm.language import UNKNOWN, with_language
from fanpulse.llm.mixing import mix_sources
from fanpulse.llm.personal_data import redact
from fanpulse.llm.simhash import near_duplicate_texts
from fanpulse.session import remove_written, shared_dir, temporary_stages

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _same_id(other: str) -> Column:
    """Joins rows by doc_id, where a missing id equals a missing id."""
    return F.col("doc_id").eqNullSafe(F.col(other))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any text to tell a language by; fill in missing languages."""
    return (with_language(docs).where(F.col("lang_pred") != UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share both id and text become one.  Different texts under one id
    stay together, if any of them is kept.
    """
    docs = docs.select(*COLUMNS)
    groups = near_duplicate_texts(docs, shingle=3, max_bits=2)
    kept = groups.groupBy(F.col("doc_id").alias("kept_id")).agg(
        F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("is_first"),
        (F.count(F.lit(1)) > 1).alias("is_repeated")).where("is_first")
    once = docs.join(kept.where("NOT is_repeated"), _same_id("kept_id"), "left_semi").select(*COLUMNS)
    repeated = kept.where("is_repeated")
    if repeated.isEmpty():
        return once
    rest = [name for name in COLUMNS if name not in ("doc_id", "text")]
    merged = (docs.join(repeated, _same_id("kept_id"), "left_semi").groupBy("doc_id", "text")
              .agg(F.min(F.struct(*rest)).alias("rest")).select("doc_id", "text", "rest.*"))
    return once.unionByName(merged)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, unless it is so short that prose may hold it by chance."""
    checked = with_benchmark_items(docs, read(spark, tables_dir, "benchmark"))
    return checked.where(~F.exists("benchmark_items", lambda item: ~item["may_be_chance"])).select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; a NULL text stays NULL."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the mix takes, with the number of copies.

    Different texts under one id all get the largest number of copies among them.
    """
    docs = docs.select(*COLUMNS)
    taken = (mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies"))
             .where("taken_copies > 0"))
    return docs.join(taken, _same_id("taken_id")).select(*COLUMNS, F.col("taken_copies").alias("copies"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's result is a table in the shared folder, removed once the next one is written.
    """
    docs = read(spark, tables_dir, "documents")
    folder = os.path.join(shared_dir(spark), "corpus", uuid.uuid4().hex)
    before = None
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        with temporary_stages():
            stage(spark, docs, tables_dir).write.parquet(path)
        if before:
            remove_written(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
