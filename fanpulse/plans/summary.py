"""One-row validation report of the latest week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.operators.churn import risk_threshold
from fanpulse.operators.reports import latest_week
from fanpulse.operators.stats import cohort_rank_test, detection_intervals, detection_vs_chance
from fanpulse.operators.validation import detection_metrics
from fanpulse.session import materialize


def season_validation_summary(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Detection quality, threshold, rank test, intervals and chance test of the latest week.

    The latest week and the members, each once, are written first, and every part is
    computed from there.
    """
    latest = materialize(snapshots.where(F.col("week") == latest_week(snapshots)))
    members = materialize(members.dropDuplicates(["fan_id"]))
    week = latest.select(F.max("week").alias("week"))
    parts = [
        detection_metrics(latest, members),
        risk_threshold(latest).select("week", "risk_threshold"),
        cohort_rank_test(latest, members).select(
            "week", F.col("p_value").alias("mw_p_value"), "planted_median", "rest_median"),
        detection_intervals(latest, members).select(
            "week", "precision_lower", "precision_upper", "recall_lower", "recall_upper"),
        detection_vs_chance(latest, members).select(
            "week", F.col("p_value").alias("hypergeom_p_value"), "expected_hits", "lift"),
    ]
    out = week
    for part in parts:
        out = out.join(part, on="week", how="left")
    return out.select(
        "week", "n_flagged", "true_positives", "false_positives", "false_negatives", "precision",
        "recall", "f1", "risk_threshold", "mw_p_value", "planted_median", "rest_median",
        "precision_lower", "precision_upper", "recall_lower", "recall_upper",
        "hypergeom_p_value", "expected_hits", "lift")
