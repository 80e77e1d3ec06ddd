"""Literal cases of value, trend, histogram, reshaping and the planted decline."""

import datetime as dt

import pytest

from fanpulse.operators import feeds, reports

MEMBERS = ("fan_id long, tenure_years int, plan_tier string, baseline_engagement double, "
           "is_planted_churn int, decline_start_week int")
SNAPS = "fan_id long, week int, engagement_score double, tier string, at_risk int"


def test_lifetime_value_examples(spark):
    members = spark.createDataFrame([(1, 3, " Club", 0.5, 0, None), (2, 3, "standard", 0.5, 0, None),
                                     (3, 3, "suite", 0.5, 0, None), (4, 3, None, 0.5, 0, None)], MEMBERS)
    snaps = spark.createDataFrame([(1, 1, 90.0, "Super Fan", 0), (2, 1, 10.0, "Dormant", 1),
                                   (3, 1, 10.0, "Dormant", 0), (4, 1, 10.0, "Dormant", 0),
                                   (9, 1, 10.0, "Dormant", 0)], SNAPS)
    got = {r.fan_id: (r.plan_tier, r.clv) for r in reports.member_lifetime_value(snaps, members).collect()}
    assert got == {1: ("club", 120000.0), 2: ("standard", 500.0), 3: ("suite", None), 4: (None, None)}


def test_trend_spans_a_missing_week(spark):
    snaps = spark.createDataFrame([(1, 1, 80.0, "Super Fan", 0), (1, 3, 60.0, "Engaged", 0)], SNAPS)
    assert [(r.week, r.score_delta) for r in reports.score_trend(snaps).orderBy("week").collect()] == [
        (1, None), (3, -20.0)]


def test_histogram_with_equal_scores_uses_bin_one(spark):
    snaps = spark.createDataFrame([(i, 2, 40.0, "Cooling", 0) for i in range(3)]
                                  + [(9, 1, 99.0, "Super Fan", 0)], SNAPS)
    rows = reports.score_histogram(snaps).orderBy("bin").collect()
    assert len(rows) == 20 and rows[0].n_scores == 3 and sum(r.n_scores for r in rows) == 3
    assert (rows[0].bin_start, rows[19].bin_end) == (40.0, 40.0)


def test_histogram_maximum_falls_in_last_bin(spark):
    snaps = spark.createDataFrame([(i, 1, float(v), "Cooling", 0) for i, v in enumerate([0, 10, 20])], SNAPS)
    rows = {r.bin: r.n_scores for r in reports.score_histogram(snaps).collect()}
    assert rows[1] == 1 and rows[11] == 1 and rows[20] == 1


def test_normalize_two_metrics(spark):
    wide = spark.createDataFrame([(dt.date(2026, 8, 10), 142.5, 87)], "week_start_date date, a double, b int")
    got = sorted(tuple(r) for r in feeds.normalize_metrics(wide, "src", ["a", "b"]).collect())
    assert got == [(dt.date(2026, 8, 10), "src", "a", 142.5), (dt.date(2026, 8, 10), "src", "b", 87.0)]


def test_key_violations_and_population(spark):
    from fanpulse.operators.quality import key_violations
    members = spark.createDataFrame([(1, 3, "club", 0.5, 1, 4), (1, 3, "club", 0.5, 1, 4),
                                     (2, 3, "standard", 0.5, 0, None)], MEMBERS)
    snaps = spark.createDataFrame([(1, 1, 50.0, "Cooling", 0), (7, 1, 50.0, "Cooling", 0),
                                   (7, 2, None, None, 0)], SNAPS)
    signals = spark.createDataFrame([(7, None, 0.1, 0.1, 0.1, None), (7, 1, 0.1, 0.1, 0.1, None),
                                     (2, 1, 0.1, 0.1, 0.1, None)],
                                    "fan_id long, week int, attendance_signal double, digital_signal double, "
                                    "purchase_signal double, received_at timestamp")
    got = sorted(tuple(r) for r in key_violations(members, snaps, signals).collect())
    assert got == [("members", "duplicate_key", 1, None, 2), ("signals", "orphan", 7, None, 2),
                   ("snapshots", "orphan", 7, 1, 1), ("snapshots", "orphan", 7, 2, 1)]
    summary = reports.population_summary(members, snaps, signals).first()
    assert tuple(summary) == (2, 1, 2, 2, 3, 3)


def test_at_risk_order_nulls_last_ties_by_id(spark):
    members = spark.createDataFrame([(i, 3, "premium", 0.5, 0, None) for i in (1, 2, 3)], MEMBERS)
    snaps = spark.createDataFrame([(3, 2, 10.0, "Dormant", 1), (1, 2, 10.0, "Dormant", 1),
                                   (2, 2, None, None, 1), (4, 2, 5.0, "Dormant", 1),
                                   (5, 2, 1.0, "Dormant", 0), (6, 1, 1.0, "Dormant", 1)], SNAPS)
    got = [(r.position, r.fan_id, r.clv) for r in
           reports.at_risk_current(snaps, members).orderBy("position").collect()]
    assert got == [(1, 4, None), (2, 1, 1500.0), (3, 3, 1500.0), (4, 2, None)]


def test_dashboard_and_value_season_rows(spark):
    members = spark.createDataFrame([(1, 3, "standard", 0.5, 0, None)], MEMBERS)
    snaps = spark.createDataFrame([(1, 1, 10.0, "Dormant", 1), (1, 2, 60.0, "Engaged", 0),
                                   (8, 2, 60.0, "engaged", 0)], SNAPS)
    counts = {r.week: tuple(r)[1:] for r in reports.dashboard_counts(snaps).collect()}
    assert counts == {1: (1, 0, 0, 0, 1), 2: (0, 0, 1, 0, 0), None: (1, 0, 1, 0, 1)}
    value = {r.week: tuple(r)[1:] for r in reports.value_at_risk(snaps, members).collect()}
    assert value == {1: (500.0, 500.0, 1), 2: (10000.0, 0.0, 1), None: (10500.0, 500.0, 2)}
