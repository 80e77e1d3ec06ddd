"""Declared schemas of every table read or written by the jobs."""

from pyspark.sql import types as T

MEMBERS_RAW = T.StructType([
    T.StructField("fan_id", T.LongType()),
    T.StructField("tenure_years", T.IntegerType()),
    T.StructField("plan_tier", T.StringType()),
    T.StructField("baseline_engagement", T.DoubleType()),
    T.StructField("is_planted_churn", T.IntegerType()),
    T.StructField("decline_start_week", T.IntegerType()),
])

MEMBERS = T.StructType([
    T.StructField("fan_id", T.LongType()),
    T.StructField("tenure_years", T.IntegerType()),
    T.StructField("plan_tier", T.StringType()),
    T.StructField("baseline_engagement", T.DoubleType()),
    T.StructField("is_planted_churn", T.BooleanType()),
    T.StructField("decline_start_week", T.IntegerType()),
])

SIGNALS = T.StructType([
    T.StructField("fan_id", T.LongType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("attendance_signal", T.DoubleType()),
    T.StructField("digital_signal", T.DoubleType()),
    T.StructField("purchase_signal", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

SNAPSHOTS_RAW = T.StructType([
    T.StructField("fan_id", T.LongType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("engagement_score", T.DoubleType()),
    T.StructField("tier", T.StringType()),
    T.StructField("at_risk", T.IntegerType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("fan_id", T.LongType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("engagement_score", T.DoubleType()),
    T.StructField("tier", T.StringType()),
    T.StructField("at_risk", T.BooleanType()),
])

FEED_LANDING = T.StructType([
    T.StructField("week_start_date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("fetch_status", T.StringType()),
    T.StructField("payload", T.StringType()),
])

METRIC_LOG_TEXT = T.StructType([
    T.StructField("week_start_date", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

METRIC_LOG = T.StructType([
    T.StructField("week_start_date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

SEASON_CALENDAR = T.StructType([
    T.StructField("week_start_date", T.DateType()),
    T.StructField("week", T.IntegerType()),
])

# Parquet tables of the source folder and the schema each is read with.
SOURCE_TABLES = {
    "members": MEMBERS_RAW,
    "signals": SIGNALS,
    "snapshots": SNAPSHOTS_RAW,
    "feed_landing": FEED_LANDING,
    "metric_log": METRIC_LOG_TEXT,
    "season_calendar": SEASON_CALENDAR,
}
