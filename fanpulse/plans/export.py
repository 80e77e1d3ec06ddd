"""Exporting the snapshot table as one header-bearing CSV folder per week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse import schemas
from fanpulse.functions.columns import flag

# Header line, text kept exactly (no trimming), and NULL distinct from "".
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""'}


def export_weekly_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write week=N CSV folders with a header line; only the exported weeks are replaced."""
    (snapshots.withColumn("at_risk", flag(F.col("at_risk"))).hint("rebalance", "week")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_OPTIONS).partitionBy("week").csv(path))


def read_weekly_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported CSV folders back with the declared snapshot schema."""
    body = schemas.SNAPSHOTS
    return (spark.read.options(**CSV_OPTIONS).schema(body).csv(path)
            .select(*[f.name for f in body.fields]))


def export_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_weekly_export(spark, path).groupBy("week").agg(
        F.count(F.lit(1)).alias("row_count"))
