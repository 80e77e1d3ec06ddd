"""Typed readers of the source tables.

Every read declares its schema, so a malformed file fails loudly instead of
silently changing types, and Parquet column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fanpulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.SOURCE_TABLES[name]).parquet(table_path(tables_dir, name))


def read_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "members")


def read_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signals")


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshots")


def read_feed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_landing")


def read_metric_log_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_log")
