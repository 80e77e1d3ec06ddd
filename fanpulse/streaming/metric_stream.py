"""Ingesting feed landings into the metric log as they land.

Landing files are read as a file stream with a declared schema.  Each
micro-batch anti-joins its chosen metrics against everything logged so far
(the typed text log plus earlier appends), materialises the new rows, and
appends them partitioned by week and source.  A replayed batch finds its own
earlier append already logged and adds nothing, so no key is written twice;
a key whose landings so far were bad or held an empty event list stays
unlogged and is retried by later landings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanpulse import schemas
from fanpulse.operators.feeds import new_metric_rows, parse_landings, scan_metric_log
from fanpulse.plans.ingest import read_metric_log
from fanpulse.session import materialize, temporary_stages
from fanpulse.streaming.season_stream import stream_glob


def start_metric_stream(spark: SparkSession, landing_path: str, log_text: DataFrame | None,
                        log_path: str, checkpoint_dir: str, files_per_batch: int | None = None,
                        available_now: bool = True):
    reader = spark.readStream.schema(schemas.FEED_LANDING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(stream_glob(landing_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_stages():
            existing = read_metric_log(spark, log_path)
            if log_text is not None:
                existing = scan_metric_log(log_text).unionByName(existing)
            parsed = materialize(parse_landings(batch))
            rows = materialize(new_metric_rows(parsed, existing))
            rows.write.mode("append").partitionBy("week_start_date", "source").parquet(log_path)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_metric_stream(spark: SparkSession, landing_path: str, log_text: DataFrame | None,
                      log_path: str, checkpoint_dir: str, **kwargs) -> DataFrame:
    """Process every landed file, then return the rows the stream appended."""
    query = start_metric_stream(spark, landing_path, log_text, log_path, checkpoint_dir, **kwargs)
    query.awaitTermination()
    return read_metric_log(spark, log_path)
