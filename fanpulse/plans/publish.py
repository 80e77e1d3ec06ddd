"""Publishing members and snapshots as catalog tables with the reporting views."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.functions.columns import flag

NAMESPACE = "fanpulse"

VIEW_ENGAGEMENT_TREND = """
CREATE OR REPLACE VIEW {ns}.v_engagement_trend AS
SELECT fan_id, week, engagement_score,
       engagement_score - LAG(engagement_score) OVER (PARTITION BY fan_id ORDER BY week) AS score_delta
FROM {ns}.weekly_snapshots
"""

VIEW_TIER_BY_PLAN = r"""
CREATE OR REPLACE VIEW {ns}.v_tier_by_plan AS
SELECT s.week, lower(regexp_replace(f.plan_tier, r'^\s+|\s+$', '')) AS plan_tier,
       AVG(s.engagement_score) AS avg_engagement_score, COUNT(*) AS n_fans
FROM {ns}.weekly_snapshots s JOIN {ns}.fans f ON s.fan_id = f.fan_id
GROUP BY s.week, lower(regexp_replace(f.plan_tier, r'^\s+|\s+$', ''))
"""

VIEW_AT_RISK_CURRENT = """
CREATE OR REPLACE VIEW {ns}.v_at_risk_current AS
SELECT fan_id, engagement_score, tier
FROM {ns}.weekly_snapshots
WHERE at_risk AND week = (SELECT MAX(week) FROM {ns}.weekly_snapshots)
"""


def fans_table(members: DataFrame) -> DataFrame:
    """Members as published: one row per fan_id, the cohort flag as a boolean."""
    return members.dropDuplicates(["fan_id"]).withColumn(
        "is_planted_churn", flag(F.col("is_planted_churn")))


def weekly_snapshots_table(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("at_risk", flag(F.col("at_risk")))


def switch_table(spark: SparkSession, table: str, rows: DataFrame, path: str) -> None:
    """Write ``rows`` to the new folder ``path`` and make ``table`` show them, in one step for its readers."""
    rows.write.mode("errorifexists").parquet(path)
    columns = [(f.name, f.dataType) for f in rows.schema.fields]
    if spark.catalog.tableExists(table) and [(f.name, f.dataType) for f in spark.table(table).schema.fields] == columns:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        # A table with other columns can't show the new rows, so it has to go.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet")


def publish_tables(spark: SparkSession, members: DataFrame, snapshots: DataFrame,
                   location: str, namespace: str = NAMESPACE) -> DataFrame:
    """Create the namespace and tables if absent, replace both tables, define the views.

    Tables are external Parquet tables; every run replaces them wholly, so row counts never
    accumulate.  New rows are written to a folder of their own below ``location`` first and
    the table then points there.  So readers find the old rows until the new ones are complete, and
    running queries keep their files; old folders are left to the owner of ``location``.
    Returns (table_name, row_count).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name, df in (("fans", fans_table(members)),
                     ("weekly_snapshots", weekly_snapshots_table(snapshots))):
        switch_table(spark, f"{namespace}.{name}", df, os.path.join(location, name, uuid.uuid4().hex))
    for view in (VIEW_ENGAGEMENT_TREND, VIEW_TIER_BY_PLAN, VIEW_AT_RISK_CURRENT):
        spark.sql(view.format(ns=namespace))
    counts = [spark.table(f"{namespace}.{t}").select(
        F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in ("fans", "weekly_snapshots")]
    return counts[0].unionByName(counts[1])
