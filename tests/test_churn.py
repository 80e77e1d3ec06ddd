"""Decline streak, percentile gate and threshold on small built rows."""

import random

from fanpulse.operators.churn import (approx_risk_threshold, churn_flags, decline_streak, gate_limits,
                                      risk_episodes, risk_gate, risk_threshold)

SNAP = "fan_id long, week int, engagement_score double"


def _flags(spark, rows, k=3, q=25.0):
    df = spark.createDataFrame(rows, SNAP)
    return {(r.fan_id, r.week): r.at_risk for r in churn_flags(df, k, q).collect()}


def test_three_strict_drops_flag_week_four(spark):
    flags = _flags(spark, [(1, w, s) for w, s in zip(range(1, 5), [80.0, 60.0, 40.0, 20.0])], q=100.0)
    assert flags == {(1, 1): False, (1, 2): False, (1, 3): False, (1, 4): True}


def test_short_history_is_not_flagged(spark):
    assert not any(_flags(spark, [(1, 3, 50.0), (1, 4, 45.0)], q=100.0).values())


def test_percentile_gate_keeps_bottom_members(spark):
    rows = []
    for fan, end in enumerate([10.0, 30.0, 70.0, 90.0]):
        rows += [(fan, w, end + 10.0 * (4 - w)) for w in range(1, 5)]
    flags = _flags(spark, rows, q=50.0)
    assert [fan for (fan, week), v in flags.items() if v] == [0, 1]
    # Scores above 100 are allowed and not range-checked.
    assert max(r[2] for r in rows) > 100


def test_ties_gaps_and_nulls_break_the_streak(spark):
    rows = [(1, 1, 80.0), (1, 2, 60.0), (1, 3, 60.0), (1, 4, 20.0),
            (2, 1, 80.0), (2, 2, 60.0), (2, 4, 40.0), (2, 5, 20.0),
            (3, 1, 80.0), (3, 2, None), (3, 3, 40.0), (3, 4, 20.0)]
    df = spark.createDataFrame(rows, SNAP)
    assert not any(r.declining for r in decline_streak(df).collect())


def test_zero_streak_length_always_holds_for_scored_rows(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (1, 2, None)], SNAP)
    got = {r.week: r.declining for r in decline_streak(df, k=0).collect()}
    assert got == {1: True, 2: False}


def test_threshold_interpolates_linearly(spark):
    df = spark.createDataFrame([(i, 1, s) for i, s in enumerate([10.0, 30.0, 70.0, 90.0])] + [(9, 2, None)], SNAP)
    got = {r.week: (r.risk_threshold, r.n_scored) for r in risk_threshold(df).collect()}
    assert got == {1: (25.0, 4), 2: (None, 0)}


def test_risk_episodes_last_until_the_score_recovers(spark):
    rows = [(1, w, s) for w, s in zip(range(4, 11), [10.0, 9.0, 9.0, 9.5, 9.5, 9.0, 99.0])]
    rows += [(2, w, 70.0 if w == 10 else 90.0) for w in range(4, 11)]
    rows += [(m, w, 90.0 + m) for m in (3, 4, 5) for w in range(4, 11)]
    scores = spark.createDataFrame(rows, "fan_id long, week int, engagement_score double")
    # Member 1 falls in weeks 5 and 9 and stays low between; member 2 falls in the last week.
    assert sorted(tuple(r) for r in risk_episodes(scores, k=1).collect()) == [(1, 5, 9, 2, False), (2, 10, 10, 1, True)]


def test_approximate_threshold_is_nearest_in_weeks_of_any_size(spark):
    chosen = random.Random(1)
    # Weeks of 0 to 200 scores, every other one with many ties; each has a row without a score.
    weeks = {n: sorted(float(chosen.randint(1, 40 if n % 2 else 10 ** 6)) for _ in range(n)) for n in range(201)}
    rows = [(i, n, score) for n, scores in weeks.items() for i, score in enumerate([*scores, None])]
    for q in (25.0, 60.0):
        found = approx_risk_threshold(spark.createDataFrame(rows, SNAP).repartition(5), q).collect()
        assert len(found) == 201
        for week, threshold, n in found:
            scores = weeks[week]
            assert n == len(scores) and (threshold is None) == (n == 0)
            target = 1 + (n - 1) * q / 100
            assert not n or min(abs(i - target) for i, s in enumerate(scores, 1) if s == threshold) <= max(0.5, 0.01 * n)


def test_risk_gate_leaves_the_scores_where_they_are(spark):
    scores = spark.createDataFrame([(fan, week, float(fan % 7)) for fan in range(40) for week in (1, 2)], SNAP)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        gated = risk_gate(scores)
        plan = gated._jdf.queryExecution().executedPlan().toString()
        inside = {(r.fan_id, r.week) for r in gated.where("in_risk_gate").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Only the table of limits is sent around, however large the scores are.
    assert "BroadcastHashJoin" in plan
    assert inside == {(fan, week) for fan in range(40) for week in (1, 2) if fan % 7 <= 1}


def test_one_pass_gives_the_limits_of_several_percentiles(spark):
    rows = [(fan, 1, float(fan)) for fan in range(1, 12)] + [(1, 2, None), (2, 2, 5.0)]
    limits = gate_limits(spark.createDataFrame(rows, SNAP), {"low": 20.0, "quarter": 25.0, "all": 100.0})
    assert {tuple(r) for r in limits.collect()} == {(1, 3.0, 3.0, 11.0), (2, 5.0, 5.0, 5.0)}
