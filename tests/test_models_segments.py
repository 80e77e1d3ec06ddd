"""Learned models, segments and retention reports on small built rows."""

import random

import pytest
from pyspark.sql import functions as F

from fanpulse.operators import segments
from fanpulse.operators import scoring
from fanpulse.operators.history import member_history
from fanpulse.plans import models, retention

SIGNALS = "fan_id long, week int, attendance_signal double, digital_signal double, purchase_signal double"
MEMBERS = "fan_id long, is_planted_churn int, decline_start_week int, plan_tier string, tenure_years int"
SNAPS = "fan_id long, week int, engagement_score double, tier string, at_risk boolean"


@pytest.fixture(scope="module")
def season(spark):
    """Signals of 400 members over 14 weeks; every fifth one declines from week 5 on."""
    chosen, rows = random.Random(1), []
    for member in range(400):
        usual = chosen.uniform(0.3, 0.9)
        for week in range(1, 15):
            now = usual * (0.75 ** max(0, week - 4) if member % 5 == 0 else 1)
            rows.append((member, week, *[max(0.0, now + chosen.uniform(-0.1, 0.1)) for _ in range(3)]))
    rows += [(900, 3, None, float("nan"), None), (901, None, 0.5, 0.5, 0.5), (1, 9, 0.5, None, 0.5)]
    members = [(m, int(m % 5 == 0), 5 if m % 5 == 0 else None, "club", 3) for m in range(400)]
    return (spark.createDataFrame(rows, SIGNALS),
            spark.createDataFrame([*members, members[0], (902, 1, None, None, None)], MEMBERS))


def changed_after(signals, week):
    """The same rows, with all values after ``week`` turned upside down."""
    return signals.select("fan_id", "week", *[
        F.when(F.col("week") > week, 1 - F.col(name)).otherwise(F.col(name)).alias(name) for name in signals.columns[2:]])


def values(frame, digits=9):
    return {tuple(r)[:2]: [round(v, digits) if isinstance(v, float) else v for v in tuple(r)[2:]] for r in frame.collect()}


def test_history_knows_nothing_of_later_weeks(season):
    signals, _ = season
    before = values(member_history(signals).drop("purchase_ahead").where("week <= 8"))
    assert before == values(member_history(changed_after(signals, 8)).drop("purchase_ahead").where("week <= 8"))
    ahead = {(r.fan_id, r.week): r.purchase_ahead for r in member_history(signals, ahead=2).collect()}
    given = {(r.fan_id, r.week): r.purchase_signal for r in signals.where("fan_id = 7").collect()}
    assert ahead[7, 3] == pytest.approx((given[7, 4] + given[7, 5]) / 2)
    assert ahead[7, 13] == pytest.approx(given[7, 14]) and ahead[7, 14] is None


def test_classifier_beats_chance_on_members_it_has_not_seen(season):
    signals, members = season
    scored = models.churn_classifier(signals, members)
    rows = scored.collect()
    assert len({(r.fan_id, r.week) for r in rows}) == len(rows) == member_history(signals).count()
    assert all(0 <= r.churn_probability <= 1 for r in rows)
    unseen = [r for r in rows if r.is_held_out and r.is_later and r.fan_id < 400]
    assert {r.is_churning for r in unseen} == {True, False}
    assert sum(r.is_predicted == r.is_churning for r in unseen) > 0.95 * len(unseen)
    assert {r.is_churning for r in rows if r.fan_id == 900} == {None}


def test_classifier_scores_do_not_look_ahead(season):
    signals, members = season
    # Learning ends with week 8 of 14, so nothing after week 10 can reach the scores of week 10.
    early = "week <= 10"
    given = values(models.churn_classifier(signals, members).where(early), 6)
    assert given == values(models.churn_classifier(changed_after(signals, 10), members).where(early), 6)


def test_classifier_without_labels_predicts_nobody(season):
    signals, members = season
    scored = models.churn_classifier(signals, members.where("is_planted_churn = 0"))
    assert scored.where("is_predicted OR churn_probability IS NOT NULL").count() == 0
    assert models.churn_classifier(signals.limit(0), members).count() == 0


def test_comparison_counts_held_out_members(season):
    rows = {r.week: r for r in models.churn_model_comparison(*season).collect()}
    assert rows[12].is_later and rows[12].n_churning > 0
    assert rows[12].model_f1 > rows[12].rule_f1


def test_forecast_and_backtest(season):
    signals, _ = season
    made = models.purchase_forecast(signals)
    rows = {(r.fan_id, r.origin_week): r for r in made.collect()}
    assert {week for _, week in rows} == {10, 14} and len(rows) == 800
    assert all(r.expected_purchase is not None and r.expected_purchase >= 0 for r in rows.values())
    assert all((r.actual_purchase is None) == (week == 14) for (_, week), r in rows.items())
    error = [abs(r.expected_purchase - r.actual_purchase) for (_, week), r in rows.items() if week == 10]
    assert sum(error) / len(error) < 0.08
    backtest = values(made.where("origin_week = 10").drop("actual_purchase"), 6)
    assert backtest == values(models.purchase_forecast(changed_after(signals, 10)).where("origin_week = 10")
                              .drop("actual_purchase"), 6)
    assert models.purchase_forecast(signals.where("week < 10")).count() == 0
    no_purchases = signals.withColumn("purchase_signal", F.lit(None).cast("double"))
    assert {r.expected_purchase for r in models.purchase_forecast(no_purchases).collect()} == {None}


def test_segments_find_separate_groups(spark):
    # Four groups around different means; the last week has one row with a missing signal.
    middles = [(0.1, 0.1, 0.1), (0.8, 0.1, 0.2), (0.1, 0.9, 0.5), (0.9, 0.9, 0.9)]
    chosen = random.Random(2)
    rows = [(m, week, *[x + chosen.uniform(-0.05, 0.05) for x in middles[m % 4]]) for m in range(400) for week in (6, 7)]
    signals = spark.createDataFrame([*rows, (900, 7, None, 0.5, 0.5), (901, 1, 0.5, 0.5, 0.5)], SIGNALS)
    found = {r.fan_id: r.segment for r in segments.member_segments(signals).collect()}
    assert found == {m: m % 4 + 1 for m in range(400)}
    again = {r.fan_id: r.segment for r in segments.member_segments(signals.repartition(11)).collect()}
    assert again == found
    alike = spark.createDataFrame([(m, 1, 0.5, 0.5, 0.5) for m in range(9)], SIGNALS)
    assert {r.segment for r in segments.member_segments(alike).collect()} == {1}
    assert segments.member_segments(signals.limit(0)).count() == 0
    profile = segments.segment_profiles(segments.member_segments(alike)).first()
    assert tuple(profile) == (1, 9, 0.5, 0.5, 0.5)


def test_detection_delay_ignores_flags_before_the_decline(spark):
    members = spark.createDataFrame([(1, 1, 6, None, 1), (1, 1, 6, None, 1), (2, 1, 6, None, 1), (3, 1, 5, None, 1),
                                     (4, 0, 5, None, 1), (5, 1, None, None, 1)], MEMBERS)
    snaps = spark.createDataFrame([(m, week, 10.0, "Dormant", True) for m, week in
                                   [(1, 5), (1, 9), (1, 10), (2, 5), (3, 5), (4, 7), (5, 7)]], SNAPS)
    assert sorted(map(tuple, retention.detection_delay(snaps, members).collect()), key=str) == [
        (5, 0, 1), (6, 3, 1), (6, None, 1)]


def test_lapsed_members_show_their_last_standing(spark):
    members = spark.createDataFrame([(1, 0, None, " Club\t", 1), (1, 0, None, " Club\t", 1), (2, 0, None, "premium", 1),
                                     (3, 0, None, "suite", 1)], MEMBERS)
    signals = spark.createDataFrame([(1, 2, 0.5, 0.5, 0.5), (2, 5, 0.5, 0.5, 0.5), (9, 10, 0.5, 0.5, 0.5)], SIGNALS)
    snaps = spark.createDataFrame([(1, 2, 30.0, "Cooling", False), (1, 3, 20.0, "Dormant", True),
                                   (2, 5, 90.0, "Super Fan", False), (2, 10, 90.0, "Super Fan", False)], SNAPS)
    found = sorted(map(tuple, retention.lapsed_members(signals, snaps, members).collect()))
    assert found == [(1, "club", 2, 30.0, "Cooling", True, 30000.0), (3, "suite", None, None, None, False, None)]


def test_drivers_name_the_signal_that_fell_most(spark):
    # The others' means stay at 1 to 4.  Member 0's go from 2.5 to 1.5 in attendance, which is from the
    # 60th percentile to the 40th, and from 4.5 to 0.5 in the other two, from the 100th to the 20th.
    rows = [(0, 1, 2.5, 4.5, 4.5), (0, 2, 2.5, 3.0, 3.0), (0, 3, 2.5, 1.5, 1.5), (0, 4, 0.0, -2.5, -2.5)]
    rows += [(m, week, float(m), float(m), float(m)) for m in (1, 2, 3, 4) for week in (1, 2, 3, 4)]
    found = [tuple(r) for r in retention.decline_drivers(spark.createDataFrame(rows, SIGNALS)).collect()]
    assert [(*r[:2], r[-1]) for r in found] == [(0, 4, "digital")]
    assert found[0][2:6] == pytest.approx((-56.0, -8.0, -24.0, -24.0))


def test_history_is_laid_out_in_more_parts_as_rows_grow(spark, monkeypatch):
    rows = [(m, week, 0.5, m / 8, week / 8) for m in range(40) for week in range(1, 7)]
    signals = spark.createDataFrame(rows, "fan_id long, week int, attendance_signal double, digital_signal double, "
                                    "purchase_signal double")
    monkeypatch.setattr(scoring, "ROWS_PER_TASK", 10)
    assert member_history(signals).rdd.getNumPartitions() == len(rows) // 10 + 1


def test_history_adds_members_up_in_bounded_parts(spark, monkeypatch):
    rows = [(fan, week, fan / 8, week / 8, .5) for fan in range(6) for week in range(1, 9)] + [(9, 1, .5, .5, .25)] * 30
    signals = spark.createDataFrame(rows, SIGNALS)
    history = member_history(signals)
    plan = history._jdf.queryExecution().executedPlan().toString()
    below = plan.partition("REPARTITION_BY_NUM")[2].partition("Scan")[0]
    assert below and "partial_sum" not in below, "members are added up only within their part"
    expected = {tuple(r) for r in history.collect()}
    # An account too large for a part is added up apart from the others.
    monkeypatch.setattr(scoring, "ROWS_PER_TASK", 20)
    assert {tuple(r) for r in member_history(signals).collect()} == expected
