"""Weighted means, percentile ranks, scores and tiers on small built rows."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from fanpulse.config import MEAN_COLUMNS
from fanpulse.functions.columns import tier_of
from fanpulse.operators import scoring
from fanpulse.operators.scoring import (composite_score, engagement_scores, percentile_ranks,
                                        recency_weighted_avg)

SIGNALS = "fan_id long, week int, attendance_signal double, digital_signal double, purchase_signal double"


def _signals(spark, rows):
    return spark.createDataFrame(rows, SIGNALS)


def _means(spark, rows, window=6):
    return {(r.fan_id, r.week): r for r in recency_weighted_avg(_signals(spark, rows), window).collect()}


def test_window_cut_off_averages_only_recent_weeks(spark):
    rows = [(1, w, 1.0, 1.0, 1.0) for w in range(1, 5)] + [(1, w, 0.0, 0.0, 0.0) for w in range(8, 11)]
    m = _means(spark, rows, window=3)[(1, 10)]
    assert (m.attendance_mean, m.digital_mean, m.purchase_mean) == (0.0, 0.0, 0.0)


def test_partial_window_weights_restart_at_one(spark):
    m = _means(spark, [(1, 1, 1.0, 1.0, 1.0), (1, 2, 4.0, 4.0, 4.0)])
    assert m[(1, 2)].attendance_mean == 3.0


def test_missing_week_drops_out_and_member_stays_scored(spark):
    m = _means(spark, [(1, 1, 1.0, 1.0, 1.0), (1, 3, 5.0, 5.0, 5.0), (2, 4, 0.0, 0.0, 0.0)])
    assert m[(1, 3)].attendance_mean == 4.0
    assert m[(1, 4)].attendance_mean == 4.0


def test_null_or_nan_in_window_nulls_that_mean_only(spark):
    m = _means(spark, [(1, 1, None, 1.0, 1.0), (1, 2, 1.0, float("nan"), 1.0)])
    assert m[(1, 2)].attendance_mean is None
    assert m[(1, 2)].digital_mean is None
    assert m[(1, 2)].purchase_mean == 1.0


def test_invalid_weeks_are_ignored(spark):
    m = _means(spark, [(1, 0, 9.0, 9.0, 9.0), (1, None, 9.0, 9.0, 9.0), (1, 1, 1.0, 1.0, 1.0)])
    assert list(m) == [(1, 1)]


def test_percentile_rank_averages_ties(spark):
    means = spark.createDataFrame(
        [(i, 1, v, v, v) for i, v in enumerate([1.0, 2.0, 2.0, 4.0])],
        "fan_id long, week int, attendance_mean double, digital_mean double, purchase_mean double")
    got = {r.fan_id: r.attendance_pct for r in percentile_ranks(means).collect()}
    assert got == {0: 25.0, 1: 62.5, 2: 62.5, 3: 100.0}


def test_score_weights_and_population_of_one(spark):
    # Percentiles 100, 50 and 25 for the last member give 0.4*100 + 0.3*50 + 0.3*25.
    rows = [(1, 1, 0.1, 0.1, 0.1), (2, 1, 0.2, 0.2, 0.2), (3, 1, 0.3, 0.3, 0.3), (4, 1, 0.9, 0.15, 0.05)]
    scores = {r.fan_id: r for r in engagement_scores(_signals(spark, rows)).collect()}
    assert scores[4].engagement_score == 62.5
    single = engagement_scores(_signals(spark, [(7, 1, 0.3, 0.2, 0.1)])).collect()
    assert [(r.engagement_score, r.tier) for r in single] == [(100.0, "Super Fan")]


def test_tier_bands_are_right_closed(spark):
    df = spark.createDataFrame([(25.0,), (25.0001,), (50.0,), (75.0,), (100.0,), (None,)], "s double")
    got = [r.t for r in df.select(tier_of(F.col("s")).alias("t")).collect()]
    assert got == ["Dormant", "Cooling", "Cooling", "Engaged", "Super Fan", None]


def test_highest_means_score_exactly_100_whatever_the_signals_rank(spark):
    rows = [(m, week, float(m), None if m == 0 and week > 1 else float(m), float(m))
            for week in range(1, 13) for m in range(week)]
    scores = engagement_scores(_signals(spark, rows), window=1).groupBy("week").agg(F.max("engagement_score")).collect()
    assert [r[1] for r in scores] == [100.0] * 12


def test_score_is_the_exact_sum_cut_to_sixteen_places(spark):
    chance, rows = random.Random(5), []
    for i in range(3000):
        # Small and equal populations often leave remainders that add up to a whole place.
        sizes = [chance.randint(1, chance.choice((9, 1000, 10 ** 10))) for _ in range(3)]
        sizes = sizes[:1] * 3 if i % 3 == 0 else sizes
        rows.append([part for n in sizes for part in (chance.randint(2, 2 * n) if n > 1 else 2, n)])
    names = [f"_{mean}_{part}" for mean in MEAN_COLUMNS for part in ("r2", "n")]
    found = spark.createDataFrame(rows, ", ".join(f"{n} long" for n in names)).select(*names, composite_score().alias("score"))
    for *v, score in found.collect():
        exact = sum(Fraction(5 * tenths * v[2 * i], v[2 * i + 1]) for i, tenths in enumerate((4, 3, 3)))
        assert score == float(int(exact * 10 ** 16)) / 1e16


def test_parts_by_member_grow_with_the_rows_and_large_accounts_are_added_up_apart(spark, monkeypatch):
    rows = [(1, week, n / 64, 0.5, 0.25) for week in range(1, 9) for n in range(50)]
    rows += [(m, week, m / 8, week / 8, 0.5) for week in range(1, 9) for m in range(2, 40)]
    values = lambda: sorted((r.fan_id, r.week, *[round(v, 9) for v in r[2:]])
                            for r in recency_weighted_avg(_signals(spark, rows)).collect())
    whole = values()
    monkeypatch.setattr(scoring, "ROWS_PER_TASK", 100)
    assert values() == whole
    assert scoring.member_parts(_signals(spark, rows)) == len(rows) // 100 + 1
