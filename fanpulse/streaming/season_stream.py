"""Keeping the weekly snapshot table current as signal files land.

Signal files are read as a file stream with a declared schema.  Ranks and
streaks need every member of a week, which a streaming aggregation cannot
hold, so the state lives in tables and each micro-batch (``foreachBatch``):

1. appends its valid rows to the signal history, in a folder per week and
   batch id (rewritten, not duplicated, if the batch is replayed), so that
   reading some weeks skips the others;
2. appends its invalid-week rows to the quarantine, likewise per batch;
3. rescoring: a row of week w changes the means of weeks w..w+window-1, the
   ranks of those weeks and the streaks of up to k weeks after, so weeks
   w..T are recomputed from history weeks w-window+1-k..T and only those
   week partitions of the snapshot table are replaced.

Once every file has arrived the snapshot table equals the batch season
scoring over all rows, however the rows were split into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanpulse import config, schemas
from fanpulse.operators.quality import signal_quarantine
from fanpulse.operators.scoring import valid_week
from fanpulse.plans.season import (history_weeks_needed, read_snapshot_table, score_season,
                                   write_snapshot_table)
from fanpulse.session import path_exists, temporary_stages


def stream_glob(path: str) -> str:
    """A file stream lists a folder or a glob; a single local file becomes a one-file glob."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def rescore_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str,
                  window: int, decline_weeks: int, risk_percentile: float) -> None:
    history_path = os.path.join(state_dir, "signal_history")
    quarantine_path = os.path.join(state_dir, "signal_quarantine")
    snapshot_path = os.path.join(state_dir, "snapshots")
    previous_last = _last_week(spark, history_path, batch_id)

    (batch.where(valid_week(F.col("week"))).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week", "batch_id").parquet(history_path))
    (signal_quarantine(batch).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(quarantine_path))

    first_changed = batch.where(valid_week(F.col("week"))).agg(F.min("week")).first()[0]
    if first_changed is None:
        return
    if previous_last is not None:
        # Weeks after the previous last week were never scored, also those without rows.
        first_changed = min(first_changed, previous_last + 1)
    history = spark.read.schema(schemas.SIGNALS).parquet(history_path)
    reach = history_weeks_needed(window, decline_weeks)
    needed = history.where(F.col("week") >= F.lit(max(first_changed - reach, 1)))
    last = history.agg(F.max("week")).first()[0]
    rescored = score_season(needed, window, decline_weeks, risk_percentile,
                            weeks=(max(first_changed - decline_weeks, 1), last))
    write_snapshot_table(rescored.where(F.col("week") >= F.lit(first_changed)), snapshot_path,
                         replace_all=False)


def _last_week(spark: SparkSession, history_path: str, batch_id: int):
    """Largest week in the signal history written by earlier batches (None if none)."""
    if not path_exists(spark, history_path):
        return None
    with_batch = T.StructType(schemas.SIGNALS.fields + [T.StructField("batch_id", T.LongType())])
    history = spark.read.schema(with_batch).parquet(history_path)
    return history.where(F.col("batch_id") < F.lit(batch_id)).agg(F.max("week")).first()[0]


def start_season_stream(spark: SparkSession, landing_path: str, state_dir: str,
                        checkpoint_dir: str, window: int = config.WINDOW,
                        decline_weeks: int = config.DECLINE_WEEKS,
                        risk_percentile: float = config.RISK_PERCENTILE,
                        files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream over signal files at ``landing_path``; returns the StreamingQuery."""
    reader = spark.readStream.schema(schemas.SIGNALS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(stream_glob(landing_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds the history, the quarantine and the changed-week scan.
        batch.persist()
        try:
            with temporary_stages():
                rescore_batch(spark, batch, batch_id, state_dir, window, decline_weeks, risk_percentile)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_season_stream(spark: SparkSession, landing_path: str, state_dir: str,
                      checkpoint_dir: str, **kwargs) -> DataFrame:
    """Process every landed file, then return the snapshot table."""
    query = start_season_stream(spark, landing_path, state_dir, checkpoint_dir, **kwargs)
    query.awaitTermination()
    path = os.path.join(state_dir, "snapshots")
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.SNAPSHOTS)
    return read_snapshot_table(spark, path)
