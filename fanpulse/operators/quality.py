"""Data quality: the clean member dimension, signal quarantine and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse import config
from fanpulse.functions.columns import flag, nan_to_null, normalized_plan
from fanpulse.operators.scoring import member_parts


def member_dimension(members: DataFrame) -> DataFrame:
    """One row per member: repeated rows (exact copies) once, plan normalised, flag typed."""
    return (members.dropDuplicates(["fan_id"])
            .select("fan_id", "tenure_years",
                    normalized_plan(F.col("plan_tier")).alias("plan_tier"),
                    "baseline_engagement",
                    flag(F.col("is_planted_churn")).alias("is_planted_churn"),
                    "decline_start_week"))


def member_keys(members: DataFrame) -> DataFrame:
    """Distinct member ids with their cohort fields, the side of every fact join."""
    return (members.select("fan_id", flag(F.col("is_planted_churn")).alias("is_planted_churn"),
                           "decline_start_week", "plan_tier", "tenure_years")
            .dropDuplicates(["fan_id"]))


def delivery_lateness(signals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Signal rows per season week and whole weeks between the week's end and delivery.

    Rows delivered before their week ended are on time (0).  Every delivered row
    counts, also repeats and restatements; rows outside the calendar do not.
    """
    ends = calendar.select("week", F.date_add("week_start_date", 7).cast("timestamp").alias("week_end"))
    late = F.floor((F.unix_micros("received_at") - F.unix_micros("week_end")) / F.lit(7 * 86_400_000_000))
    return (signals.join(ends, "week").groupBy("week", F.greatest(late, F.lit(0)).cast("int").alias("weeks_late"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def signal_quarantine(signals: DataFrame) -> DataFrame:
    """Signal rows that cannot be scored, with the reason: missing_week or bad_week."""
    reason = (F.when(F.col("week").isNull(), F.lit("missing_week"))
              .when(F.col("week") < 1, F.lit("bad_week")))
    return (signals.where(F.col("week").isNull() | (F.col("week") < 1))
            .withColumn("reason", reason))


def key_violations(members: DataFrame, snapshots: DataFrame, signals: DataFrame) -> DataFrame:
    """Duplicate keys of members and snapshots, and rows of members that do not exist."""
    null_week = F.lit(None).cast("int")
    # Nearly every key occurs once, so keys are counted in parts of bounded size, not where the rows are read.
    snapshots = snapshots.select("fan_id", "week").repartition(member_parts(snapshots), "fan_id")
    dup_members = (members.groupBy("fan_id").agg(F.count(F.lit(1)).alias("n_rows"))
                   .where(F.col("n_rows") > 1)
                   .select(F.lit("members").alias("table_name"),
                           F.lit("duplicate_key").alias("violation"),
                           "fan_id", null_week.alias("week"), "n_rows"))
    dup_snapshots = (snapshots.groupBy("fan_id", "week").agg(F.count(F.lit(1)).alias("n_rows"))
                     .where(F.col("n_rows") > 1)
                     .select(F.lit("snapshots").alias("table_name"),
                             F.lit("duplicate_key").alias("violation"),
                             "fan_id", "week", "n_rows"))
    known = members.select("fan_id").distinct().hint("shuffle_hash")
    orphan_snapshots = (snapshots.groupBy("fan_id", "week").agg(F.count(F.lit(1)).alias("n_rows"))
                        .join(known, on="fan_id", how="left_anti")
                        .select(F.lit("snapshots").alias("table_name"),
                                F.lit("orphan").alias("violation"), "fan_id", "week", "n_rows"))
    orphan_signals = (signals.groupBy("fan_id").agg(F.count(F.lit(1)).alias("n_rows"))
                      .join(known, on="fan_id", how="left_anti")
                      .select(F.lit("signals").alias("table_name"),
                              F.lit("orphan").alias("violation"), "fan_id",
                              null_week.alias("week"), "n_rows"))
    return dup_members.unionByName(dup_snapshots).unionByName(orphan_snapshots) \
        .unionByName(orphan_signals)


def signal_restatements(signals: DataFrame) -> DataFrame:
    """Member-weeks whose signals were delivered more than once with different values.

    One row per (fan_id, valid week) having at least two distinct value triples
    (NaN and NULL count as missing): how many rows were delivered, how many
    distinct triples, and the first and last arrival.  Exact repeats alone are
    not restatements.  Distinct triples are formed by a first aggregation that
    is combined map-side, so a member with many rows per week stays cheap.
    """
    values = [nan_to_null(F.col(c)).alias(c) for c in config.SIGNAL_COLUMNS]
    rows = signals.where(F.col("week").isNotNull() & (F.col("week") >= 1)).select(
        "fan_id", "week", *values, "received_at")
    triples = rows.groupBy("fan_id", "week", *config.SIGNAL_COLUMNS).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"))
    per_week = triples.groupBy("fan_id", "week").agg(
        F.sum("_rows").alias("n_deliveries"), F.count(F.lit(1)).alias("n_versions"),
        F.min("_first").alias("first_received_at"), F.max("_last").alias("last_received_at"))
    return per_week.where(F.col("n_versions") > 1)
