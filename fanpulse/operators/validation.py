"""Measuring churn flags against the labelled cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse import config
from fanpulse.functions.columns import f1_of, flag, ratio_or
from fanpulse.operators.churn import decline_streak, risk_gate
from fanpulse.operators.quality import member_keys


def ground_truth_labels(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Per joined member-week: truly churning (cohort and decline started) and flagged."""
    dim = member_keys(members).select("fan_id", "is_planted_churn", "decline_start_week")
    churning = (F.col("is_planted_churn") & F.col("decline_start_week").isNotNull()
                & (F.col("week") >= F.col("decline_start_week")))
    return (snapshots.select("fan_id", "week", "at_risk").join(dim, on="fan_id", how="inner")
            .select("fan_id", "week", F.coalesce(churning, F.lit(False)).alias("is_churning"),
                    flag(F.col("at_risk")).alias("at_risk")))


def confusion_counts(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Weekly true/false positives and negatives of the flags against the labels."""
    labels = ground_truth_labels(snapshots, members)
    t, f = F.col("is_churning"), F.col("at_risk")
    return labels.groupBy("week").agg(
        F.count_if(f & t).alias("true_positives"),
        F.count_if(f & ~t).alias("false_positives"),
        F.count_if(~f & t).alias("false_negatives"),
        F.count_if(~f & ~t).alias("true_negatives"))


def metrics_from_counts(counts: DataFrame, keys: list[str], undefined=0.0) -> DataFrame:
    """Flagged count, precision, recall and F1 from tp/fp/fn columns."""
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    with_ratios = counts.select(
        *keys, (tp + fp).alias("n_flagged"), "true_positives", "false_positives",
        "false_negatives", ratio_or(tp, tp + fp, undefined).alias("precision"),
        ratio_or(tp, tp + fn, undefined).alias("recall"))
    return with_ratios.withColumn("f1", f1_of(F.col("precision"), F.col("recall"), undefined))


def detection_metrics(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Weekly flagged count, precision, recall and F1; 0.0 when undefined."""
    return metrics_from_counts(confusion_counts(snapshots, members), ["week"])


def dashboard_detection(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Dashboard measures per week and season-wide; truth is cohort membership alone."""
    dim = member_keys(members).select("fan_id", "is_planted_churn")
    rows = snapshots.select("fan_id", "week", flag(F.col("at_risk")).alias("flagged")) \
        .join(dim, on="fan_id", how="inner")
    t, f = F.col("is_planted_churn"), F.col("flagged")
    counts = rows.rollup("week").agg(
        F.count_if(f & t).alias("true_positives"),
        F.count_if(f & ~t).alias("false_positives"),
        F.count_if(~f & t).alias("false_negatives"))
    return metrics_from_counts(counts, ["week"], undefined=None).drop("n_flagged")


def best_detection_weeks(metrics: DataFrame) -> DataFrame:
    """Weeks where F1 and recall reach their season maximum (ties give several rows)."""
    out = None
    for measure in ("f1", "recall"):
        best = metrics.select(F.max(measure)).scalar()
        rows = metrics.where(F.col(measure) == best).select(
            F.lit(measure).alias("measure"), "week", F.col(measure).alias("value"))
        out = rows if out is None else out.unionByName(rows)
    return out


def gate_diagnostics(snapshots: DataFrame, members: DataFrame,
                     k: int = config.DECLINE_WEEKS, q: float = config.RISK_PERCENTILE) -> DataFrame:
    """Cohort members passing the percentile gate, the streak gate and both, per week."""
    scores = snapshots.select("fan_id", "week", "engagement_score")
    gated = decline_streak(risk_gate(scores, q), k)
    cohort = member_keys(members).where(F.col("is_planted_churn")).select("fan_id")
    rows = gated.where(F.col("engagement_score").isNotNull()).join(
        cohort, on="fan_id", how="left_semi")
    per_week = rows.groupBy("week").agg(
        F.count(F.lit(1)).alias("n_cohort_scored"),
        F.count_if(F.col("in_risk_gate")).alias("n_percentile_gate"),
        F.count_if(F.col("declining")).alias("n_streak_gate"),
        F.count_if(F.col("in_risk_gate") & F.col("declining")).alias("n_both"))
    weeks = snapshots.select("week").distinct()
    cols = ["n_cohort_scored", "n_percentile_gate", "n_streak_gate", "n_both"]
    return weeks.join(per_week, on="week", how="left").select(
        "week", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
