"""Approximate ranks and thresholds stay within their tolerance; the summary agrees with its parts."""

import os

import pytest
from pyspark.sql import functions as F

from fanpulse import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_scores_within_one_point(spark, tables):
    exact = jobs.engagement_scores(spark, tables).alias("e")
    approx = jobs.approx_engagement_scores(spark, tables).alias("a")
    joined = exact.join(approx, ["fan_id", "week"], "full")
    stats = joined.select(
        F.count_if(F.col("e.fan_id").isNull() | F.col("a.fan_id").isNull()).alias("unmatched"),
        F.count_if(F.col("e.engagement_score").isNull() != F.col("a.engagement_score").isNull()).alias("nulls"),
        F.max(F.abs(F.col("e.engagement_score") - F.col("a.engagement_score"))).alias("err"),
        F.count_if((F.col("e.tier") != F.col("a.tier")) & ~(
            (F.abs(F.col("e.engagement_score") - 25) <= 1) | (F.abs(F.col("e.engagement_score") - 50) <= 1)
            | (F.abs(F.col("e.engagement_score") - 75) <= 1))).alias("far_tier_changes")).first()
    assert stats.unmatched == 0 and stats.nulls == 0 and stats.far_tier_changes == 0
    assert stats.err <= 1.0


def test_approx_threshold_rank_tolerance(spark, tables):
    approx = {r.week: (r.approx_threshold, r.n_scored)
              for r in jobs.approx_risk_threshold(spark, tables).collect()}
    snaps = jobs.typed_snapshots(spark, tables).select("week", "engagement_score").toPandas()
    for week, group in snaps.groupby("week"):
        values = sorted(group["engagement_score"].dropna())
        n = len(values)
        value, n_scored = approx[week]
        assert n_scored == n
        target = 1 + (n - 1) * 25 / 100
        positions = [i + 1 for i, v in enumerate(values) if v == value]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_summary_matches_its_parts(spark, tables):
    row = jobs.season_validation_summary(spark, tables).first()
    week = row.week
    metrics = jobs.detection_metrics(spark, tables).where(F.col("week") == week).first()
    threshold = jobs.risk_threshold(spark, tables).where(F.col("week") == week).first()
    rank = jobs.cohort_rank_test(spark, tables).where(F.col("week") == week).first()
    chance = jobs.detection_vs_chance(spark, tables).where(F.col("week") == week).first()
    intervals = jobs.detection_intervals(spark, tables).where(F.col("week") == week).first()
    assert (row.true_positives, row.false_positives, row.false_negatives) == (
        metrics.true_positives, metrics.false_positives, metrics.false_negatives)
    assert row.f1 == pytest.approx(metrics.f1) and row.risk_threshold == pytest.approx(threshold.risk_threshold)
    assert row.mw_p_value == pytest.approx(rank.p_value) and row.planted_median == rank.planted_median
    assert row.hypergeom_p_value == pytest.approx(chance.p_value) and row.lift == pytest.approx(chance.lift)
    assert row.recall_upper == pytest.approx(intervals.recall_upper)
