"""Churn rule: a strict decline streak combined with a bottom-percentile gate.

A member-week is at risk when its score fell strictly in each of the last k
weeks (weeks t-k..t all present) and the score is at or below the week's
linearly interpolated q-th percentile of scores.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanpulse import config
from fanpulse.operators.ranking import order_statistic, value_positions


def decline_streak(scores: DataFrame, k: int = config.DECLINE_WEEKS,
                   score: str = "engagement_score", member: tuple[str, ...] = ("fan_id",)) -> DataFrame:
    """Adds ``declining`` to (fan_id, week, score) rows, unique per (fan_id, week).

    True where the scores of weeks t-k..t all exist and fall strictly each
    week.  ``member`` names the columns that tell members apart, where one table holds several scorings.
    """
    if k == 0:
        return scores.withColumn("declining", F.col(score).isNotNull())
    by_member = Window.partitionBy(*member).orderBy("week")
    falls, later = F.lit(True), F.col(score)
    for i in range(1, k + 1):
        earlier = F.lag(score, i).over(by_member)
        falls, later = falls & (F.lag("week", i).over(by_member) == F.col("week") - i) & (later < earlier), earlier
    return scores.withColumn("declining", F.coalesce(falls, F.lit(False)))


def score_positions(scores: DataFrame, score: str = "engagement_score",
                    keys: tuple[str, ...] = ("week",), counts: dict | None = None) -> DataFrame:
    return value_positions(scores, list(keys), score, counts=counts)


def gate_limits(scores: DataFrame, percentiles: dict[str, float], score: str = "engagement_score",
                keys: tuple[str, ...] = ("week",)) -> DataFrame:
    """Per group, the highest score at or below each of its ``percentiles``, named by their keys.

    With v1 <= .. <= vn the group's scores, h = (n-1) q / 100 and j = floor(h)+1,
    the interpolated threshold lies in [v_j, v_(j+1)), and no score lies strictly
    between those two, so ``score <= threshold`` holds exactly when fewer than j
    scores are strictly below it: 100 * below <= (n - 1) * q.  This needs no
    interpolation and no floating-point comparison with a computed threshold.
    The limit lies in the last value bucket that begins so low; only its scores are ordered.
    """
    def is_low(below: Column, q: float) -> Column:
        return F.lit(100.0) * below <= (F.col("n_total") - 1) * F.lit(float(q))

    offset, above = F.col("n_offset"), F.col("n_offset") + F.col("n_bucket")
    holds = reduce(or_, [is_low(offset, q) & ~is_low(above, q) for q in percentiles.values()])
    return value_positions(scores, list(keys), score, within=holds).groupBy(*keys).agg(*[
        F.max(F.when(is_low(F.col("n_below"), q), F.col(score))).alias(name) for name, q in percentiles.items()])


def risk_gate(scores: DataFrame, q: float = config.RISK_PERCENTILE,
              score: str = "engagement_score", keys: tuple[str, ...] = ("week",)) -> DataFrame:
    """Adds ``in_risk_gate``: score at or below its week's q-th percentile.

    The limits have one row per week and are sent to all tasks, so the scores stay where they are.
    """
    limits = gate_limits(scores, {"_limit": q}, score, keys)
    return (scores.join(F.broadcast(limits), on=list(keys), how="left")
            .withColumn("in_risk_gate", F.coalesce(F.col(score) <= F.col("_limit"), F.lit(False))).drop("_limit"))


def with_churn_flag(scores: DataFrame, k: int = config.DECLINE_WEEKS,
                    q: float = config.RISK_PERCENTILE, score: str = "engagement_score") -> DataFrame:
    """Adds ``at_risk`` = decline streak AND risk gate to unique (fan_id, week) rows."""
    gated = risk_gate(scores, q, score)
    streak = decline_streak(gated, k, score)
    return (streak.withColumn("at_risk", F.col("declining") & F.col("in_risk_gate"))
            .drop("declining", "in_risk_gate"))


def risk_episodes(scores: DataFrame, k: int = config.DECLINE_WEEKS, q: float = config.RISK_PERCENTILE,
                  score: str = "engagement_score") -> DataFrame:
    """Churn-risk episodes from unique (fan_id, week, score) rows of whole seasons.

    An episode begins where the churn rule fires and lasts while the member's
    following weeks stay in the risk gate.  Every unbroken run of gated weeks therefore
    holds at most one: from its first flagged week to its end.
    """
    low = decline_streak(risk_gate(scores, q, score), k, score).where("in_risk_gate")
    run = F.col("week") - F.row_number().over(Window.partitionBy("fan_id").orderBy("week"))
    return (low.withColumn("_run", run).groupBy("fan_id", "_run")
            .agg(F.min(F.when(F.col("declining"), F.col("week"))).alias("first_week"),
                 F.max("week").alias("last_week"), F.count_if("declining").alias("n_flagged"))
            .where(F.col("n_flagged") > 0)
            .select("fan_id", "first_week", "last_week", "n_flagged",
                    (F.col("last_week") == scores.select(F.max("week")).scalar()).alias("is_open")))


def churn_flags(snapshots: DataFrame, k: int = config.DECLINE_WEEKS,
                q: float = config.RISK_PERCENTILE) -> DataFrame:
    """Recomputed churn flag of each stored (fan_id, week, engagement_score) row."""
    scores = snapshots.select("fan_id", "week", "engagement_score")
    return with_churn_flag(scores, k, q).select("fan_id", "week", "at_risk")


def threshold_from_positions(pos: DataFrame, keys: list[str], q: float,
                             value: str = "engagement_score", prefix: str = "n") -> DataFrame:
    """Linear q-th percentile per group from a positions table.

    h = (n-1) q / 100; threshold = v[floor(h)+1] + (h - floor(h)) (v[floor(h)+2] - v[floor(h)+1]).
    """
    total = F.col(f"{prefix}_total")
    h = (total - 1).cast("double") * F.lit(float(q)) / F.lit(100.0)
    base = F.floor(h)
    stats = order_statistic(pos, keys, value, {"_lo": base + 1, "_hi": base + 2}, prefix=prefix)
    h2 = (F.col(f"{prefix}_total") - 1).cast("double") * F.lit(float(q)) / F.lit(100.0)
    frac = h2 - F.floor(h2)
    return stats.select(
        *keys, F.col(f"{prefix}_total"),
        F.when(frac == 0, F.col("_lo"))
        .otherwise(F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("threshold"))


def risk_threshold(snapshots: DataFrame, q: float = config.RISK_PERCENTILE) -> DataFrame:
    """Exact linear percentile of each week's non-NULL scores, with their count."""
    weeks = snapshots.select("week").distinct()
    pos = score_positions(snapshots.select("week", "engagement_score"))
    th = threshold_from_positions(pos, ["week"], q)
    return (weeks.join(th, on="week", how="left")
            .select("week", F.col("threshold").alias("risk_threshold"),
                    F.coalesce(F.col("n_total"), F.lit(0)).cast("long").alias("n_scored")))


# Relative rank accuracy of the approximate percentile sketches: rank error at
# most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10000
# Shares at which the sketches are read; weeks of up to half as many scores get exact positions.
THRESHOLD_STEPS = 400


def approx_risk_threshold(snapshots: DataFrame, q: float = config.RISK_PERCENTILE) -> DataFrame:
    """Approximate q-th percentile of each week's scores from mergeable sketches.

    ``percentile_approx`` combines partial sketches map-side, so no week's
    scores are ever sorted or gathered in one place.  The result is a score of the
    week: the one nearest to the position 1 + (n - 1) q / 100 in weeks of up to 200 scores,
    and one within half a percent of all positions in larger ones.
    """
    shares = [i / THRESHOLD_STEPS for i in range(1, THRESHOLD_STEPS + 1)]
    sketches = snapshots.groupBy("week").agg(
        F.percentile_approx("engagement_score", shares, APPROX_ACCURACY).alias("steps"),
        F.count("engagement_score").alias("n_scored"))
    # A share s gives the score at position ceil(s n); half a position less is surely within the wanted one.
    position = F.round((F.col("n_scored") - 1) * F.lit(float(q) / 100)) + 0.5
    step = F.ceil(F.lit(float(THRESHOLD_STEPS)) * position / F.nullif(F.col("n_scored"), F.lit(0)))
    return sketches.select("week", F.try_element_at("steps", step.cast("int")).alias("approx_threshold"), "n_scored")


def stored_risk_gate(snapshots: DataFrame, q: float = config.RISK_PERCENTILE) -> DataFrame:
    """Whether each stored score is at or below its week's q-th percentile."""
    scores = snapshots.select("fan_id", "week", "engagement_score")
    return risk_gate(scores, q).select("fan_id", "week", "engagement_score", "in_risk_gate")
