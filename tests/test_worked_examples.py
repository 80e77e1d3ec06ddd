"""Small cases worked out by hand for the validation, drill-down and comparison reports."""

import datetime as dt

import pytest

from fanpulse.operators import feeds, reports, validation

MEMBERS = "fan_id long, is_planted_churn int, decline_start_week int, plan_tier string, tenure_years int"
SNAPS = "fan_id long, week int, engagement_score double, tier string, at_risk int"
SIGNALS = ("fan_id long, week int, attendance_signal double, digital_signal double, purchase_signal double, "
           "received_at timestamp")


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.fixture(scope="module")
def members(spark):
    return spark.createDataFrame([(1, 1, 2, None, 1), (1, 1, 2, None, 1), (2, 1, None, None, 1), (3, 0, 1, None, 1),
                                  (4, 0, None, None, 1)], MEMBERS)


def test_gate_diagnostics(spark, members):
    # Scores of week 4 are 10, 40, 50, 70 and 80 (of a stranger): the 25th percentile is 40.
    falling = {1: (90.0, 60.0, 30.0, 10.0), 2: (40.0, 40.0, 40.0, 40.0), 3: (90.0, 80.0, 60.0, 50.0), 9: (80.0,) * 4}
    snaps = [(m, week, s, None, 0) for m, scores in falling.items() for week, s in enumerate(scores, 1)]
    snaps += [(4, 4, 70.0, None, 0), (1, 5, None, None, 0)]
    found = rows(validation.gate_diagnostics(spark.createDataFrame(snaps, SNAPS), members))
    # Week 1: 40, 80, 90, 90 gives 70.  Week 2: 40, 60, 80, 80 gives 55.  Week 3: 30, 40, 60, 80 gives 37.5.
    assert found == [(1, 2, 1, 0, 0), (2, 2, 1, 0, 0), (3, 2, 1, 0, 0), (4, 2, 2, 1, 1), (5, 0, 0, 0, 0)]


def test_cohort_momentum_spans_missing_weeks(spark, members):
    snaps = spark.createDataFrame([(1, 1, 50.0, None, 0), (1, 3, 30.0, None, 0), (2, 2, 20.0, None, 0), (2, 3, 30.0, None, 0),
                                   (3, 2, 90.0, None, 0), (3, 3, 10.0, None, 0)], SNAPS)
    assert rows(reports.cohort_momentum(snaps, members)) == [(1, None, 0, 0), (2, None, 0, 0), (3, -5.0, 1, 2)]


def test_best_detection_weeks_keeps_ties(spark):
    metrics = spark.createDataFrame([(1, 0.2, 0.5), (2, 0.4, 0.1), (3, 0.4, 0.5)], "week int, f1 double, recall double")
    assert rows(validation.best_detection_weeks(metrics)) == [
        ("f1", 2, 0.4), ("f1", 3, 0.4), ("recall", 1, 0.5), ("recall", 3, 0.5)]


def test_member_drilldown_shows_members_without_a_member_row(spark, members):
    snaps = spark.createDataFrame([(1, 2, 50.0, "Cooling", 1), (1, 4, 45.0, "Cooling", 0), (3, 2, 60.0, "Engaged", 0),
                                   (9, 2, None, None, 0), (4, 2, 60.0, "Engaged", 0)], SNAPS)
    picked = spark.createDataFrame([(1,), (1,), (3,), (9,), (77,)], "fan_id long")
    assert rows(reports.member_drilldown(snaps, members, picked)) == [
        (1, 2, 50.0, None, "Cooling", True, True), (1, 4, 45.0, -5.0, "Cooling", False, True),
        (3, 2, 60.0, None, "Engaged", False, False), (9, 2, None, None, None, False, False)]


def test_pending_sources_count_failed_landings_of_a_week(spark):
    at = lambda hour: dt.datetime(2026, 9, 15, hour)
    # 7 September 2026 is a Monday; the landing labelled with the Wednesday belongs to it.
    landing = spark.createDataFrame([
        (dt.date(2026, 9, 7), "seatgeek", at(5), "error", None), (dt.date(2026, 9, 9), "seatgeek", at(3), "ok", "{}"),
        (dt.date(2026, 9, 7), "google_trends", at(4), "ok", "{}"), (dt.date(2026, 9, 14), "google_trends", at(9), "ok", "{}")],
        "week_start_date date, source string, landed_at timestamp, fetch_status string, payload string")
    log = spark.createDataFrame([(dt.date(2026, 9, 7), "google_trends", "search_interest_score", 5.0)],
                                "week_start_date date, source string, metric_name string, value double")
    assert rows(feeds.pending_sources(landing, log)) == [
        (dt.date(2026, 9, 14), "google_trends", 1, at(9), at(9)), (dt.date(2026, 9, 7), "seatgeek", 2, at(3), at(5))]
