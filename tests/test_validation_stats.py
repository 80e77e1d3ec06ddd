"""Detection metrics, Wilson intervals, hypergeometric and rank-sum tests."""

import pytest
from pyspark.sql import functions as F

from fanpulse.functions.stats import hypergeom_upper_tail, rank_sum_exact_cdf
from fanpulse.operators.stats import cohort_rank_test, detection_intervals
from fanpulse.operators.validation import dashboard_detection, detection_metrics

MEMBERS = ("fan_id long, tenure_years int, plan_tier string, baseline_engagement double, "
           "is_planted_churn int, decline_start_week int")
SNAPS = "fan_id long, week int, engagement_score double, tier string, at_risk int"


def _frames(spark, cohort, flags, start=5, week=10):
    members = spark.createDataFrame(
        [(i, 1, "club", 0.5, int(c), start if c else None) for i, c in enumerate(cohort)], MEMBERS)
    snaps = spark.createDataFrame(
        [(i, week, 50.0, "Cooling", int(f)) for i, f in enumerate(flags)], SNAPS)
    return snaps, members


def _metrics(spark, *args, **kwargs):
    return detection_metrics(*_frames(spark, *args, **kwargs)).collect()[0]


def test_perfect_detection(spark):
    m = _metrics(spark, [False, True, True, False, True], [False, True, True, False, True])
    assert (m.precision, m.recall, m.f1) == (1.0, 1.0, 1.0)


def test_no_flags_gives_zero_recall(spark):
    m = _metrics(spark, [True, False, True, True], [False] * 4)
    assert (m.true_positives, m.false_negatives, m.recall, m.precision, m.f1) == (0, 3, 0.0, 0.0, 0.0)


def test_mixed_counts(spark):
    m = _metrics(spark, [True] * 4 + [False] * 3, [True, False, False, False, True, True, True])
    assert (m.true_positives, m.false_positives, m.false_negatives) == (1, 3, 3)
    assert m.precision == pytest.approx(1 / 4) and m.recall == pytest.approx(1 / 4)


def test_before_start_week_nothing_is_churning(spark):
    m = _metrics(spark, [True, False], [False, False], start=15, week=10)
    assert (m.true_positives, m.false_positives, m.false_negatives) == (0, 0, 0)


def test_flag_before_start_is_false_positive_but_dashboard_hit(spark):
    snaps, members = _frames(spark, [True], [True], start=15, week=10)
    assert detection_metrics(snaps, members).collect()[0].false_positives == 1
    rows = dashboard_detection(snaps, members).where(F.col("week").isNotNull()).collect()
    assert rows[0].true_positives == 1


@pytest.mark.parametrize("tp,fp,fn,precision,recall,f1", [
    (8, 5, 17, 0.615385, 0.32, 0.421053), (2, 1, 1, 2 / 3, 2 / 3, 2 / 3)])
def test_published_ratios(spark, tp, fp, fn, precision, recall, f1):
    cohort = [True] * (tp + fn) + [False] * fp
    flags = [True] * tp + [False] * fn + [True] * fp
    m = _metrics(spark, cohort, flags)
    assert (m.precision, m.recall, m.f1) == pytest.approx((precision, recall, f1), abs=1e-6)


def test_wilson_intervals(spark):
    # 8 of 13 flagged are hits; 8 of 25 churners found.
    snaps, members = _frames(spark, [True] * 25 + [False] * 5, [True] * 8 + [False] * 17 + [True] * 5)
    r = detection_intervals(snaps, members).collect()[0]
    assert (r.precision_lower, r.precision_upper) == pytest.approx((0.355229, 0.822903), abs=1e-6)
    assert (r.recall_lower, r.recall_upper) == pytest.approx((0.172052, 0.515897), abs=1e-6)
    empty = detection_intervals(*_frames(spark, [False], [False])).collect()[0]
    assert (empty.precision_estimate, empty.precision_lower, empty.precision_upper) == (0.0, 0.0, 0.0)


def test_hypergeometric_tail():
    assert hypergeom_upper_tail(4, 2, 2, 2) == pytest.approx(1 / 6)
    assert hypergeom_upper_tail(300, 25, 13, 0) == 1.0
    assert hypergeom_upper_tail(300, 25, 13, 8) == pytest.approx(7.196288e-07, rel=1e-6)


def test_exact_rank_sum_tail():
    assert rank_sum_exact_cdf(5, 5, 0) == pytest.approx(1 / 252)
    assert rank_sum_exact_cdf(5, 5, 10) == pytest.approx(87 / 252)


def _rank_test(spark, cohort_scores, rest_scores):
    scores = [(True, s) for s in cohort_scores] + [(False, s) for s in rest_scores]
    members = spark.createDataFrame(
        [(i, 1, "club", 0.5, int(c), 1 if c else None) for i, (c, _) in enumerate(scores)], MEMBERS)
    snaps = spark.createDataFrame(
        [(i, 1, s, "Cooling", 0) for i, (_, s) in enumerate(scores)], SNAPS)
    return cohort_rank_test(snaps, members).collect()[0]


def test_rank_test_exact_branch(spark):
    r = _rank_test(spark, [10.0, 12.0, 14.0, 16.0, 18.0], [70.0, 72.0, 74.0, 76.0, 78.0])
    assert (r.u_statistic, r.planted_median, r.rest_median, r.n_planted, r.n_rest) == (0.0, 14.0, 74.0, 5, 5)
    assert r.p_value == pytest.approx(1 / 252)
    r = _rank_test(spark, [48.0, 49.0, 50.0, 51.0, 52.0], [48.5, 49.5, 50.5, 51.5, 52.5])
    assert r.u_statistic == 10.0 and r.p_value == pytest.approx(87 / 252)


def test_rank_test_normal_branch_with_ties(spark):
    import math
    cohort = [1.0, 2.0, 2.0, 3.0, 5.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    rest = [2.0, 4.0, 5.0, 6.0, 8.0, 9.0, 10.0, 11.0, 12.0, 13.0]
    r = _rank_test(spark, cohort, rest)
    allv = sorted(cohort + rest)
    rank = {v: (allv.index(v) + 1 + allv.index(v) + allv.count(v)) / 2 for v in allv}
    u = sum(rank[v] for v in cohort) - 10 * 11 / 2
    ties = sum(allv.count(v) ** 3 - allv.count(v) for v in set(allv))
    s = math.sqrt(10 * 10 / 12 * (21 - ties / (20 * 19)))
    p = 0.5 * math.erfc(-((u - 50 + 0.5) / s) / math.sqrt(2))
    assert r.u_statistic == pytest.approx(u) and r.p_value == pytest.approx(p)
    assert (r.planted_median, r.rest_median) == (5.0, 8.5)
