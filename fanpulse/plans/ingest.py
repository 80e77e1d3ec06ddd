"""Folding landed feed payloads into the idempotent metric log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanpulse import schemas
from fanpulse.operators.feeds import new_metric_rows, parse_landings, scan_metric_log, source_status
from fanpulse.session import materialize, path_exists


class IngestFailed(RuntimeError):
    """Raised after an ingest run when at least one week and source failed."""


def read_metric_log(spark: SparkSession, path: str | None) -> DataFrame:
    """The appended metric log (Parquet, partitioned by week and source); empty if absent."""
    if path is None or not path_exists(spark, path):
        return spark.createDataFrame([], schemas.METRIC_LOG)
    return spark.read.schema(schemas.METRIC_LOG).parquet(path).select(
        *[f.name for f in schemas.METRIC_LOG.fields])


def ingest_metrics(spark: SparkSession, landing: DataFrame, log_text: DataFrame | None,
                   log_path: str, raise_on_failure: bool = False) -> DataFrame:
    """Append new metrics to the log at ``log_path`` and report each key's status.

    The existing log is the typed text log (readable rows only) plus what
    earlier runs appended at ``log_path``.  The status is materialised to a
    checkpoint before appending, so the append cannot feed back into it, and a
    second run over the same landings appends nothing.
    """
    existing = read_metric_log(spark, log_path)
    if log_text is not None:
        existing = scan_metric_log(log_text).unionByName(existing)
    parsed = materialize(parse_landings(landing))
    existing = materialize(existing)
    status = materialize(source_status(parsed, existing))
    rows = materialize(new_metric_rows(parsed, existing))
    rows.write.mode("append").partitionBy("week_start_date", "source").parquet(log_path)
    if raise_on_failure and status.where("status = 'failed'").limit(1).count() > 0:
        raise IngestFailed("at least one week and source failed to ingest")
    return status
