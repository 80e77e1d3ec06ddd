"""Significance of the churn flags: rank-sum test, Wilson intervals, hypergeometric test.

Each test aggregates the fact table first and evaluates its distribution tail
on one row per week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse import config
from fanpulse.functions.columns import wilson_bounds
from fanpulse.functions.stats import exact_rank_sum_p, hypergeom_p, normal_cdf
from fanpulse.operators.churn import score_positions
from fanpulse.operators.quality import member_keys
from fanpulse.operators.validation import confusion_counts
from fanpulse.session import materialize

# Smaller group size at or below which an untied rank-sum test is evaluated exactly.
EXACT_RANK_SUM_MAX = 8


def _median(prefix: str) -> dict:
    total = F.col(f"{prefix}_total")
    return {f"_{prefix}_mid_lo": F.floor((total + 1) / 2), f"_{prefix}_mid_hi": F.floor(total / 2) + 1}


def cohort_rank_test(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Per week: one-sided Mann-Whitney test that the cohort scores lower than the rest.

    One positions pass over distinct (week, score) values gives, per value, how
    many cohort and other rows are equal to and below it.  From those: the
    cohort's average-rank sum, the tie correction, and both groups' medians.
    """
    cohort = member_keys(members).select("fan_id", "is_planted_churn")
    rows = (snapshots.where(F.col("engagement_score").isNotNull())
            .select("fan_id", "week", "engagement_score")
            .join(cohort, on="fan_id", how="inner"))
    planted = F.col("is_planted_churn").cast("int")
    # The sums and both medians read the positions, so they are computed once.
    pos = materialize(score_positions(materialize(rows), counts={"n": F.lit(1), "c": planted, "r": 1 - planted}))

    avg_rank = F.col("n_below") + (F.col("n_equal") + 1) / 2.0
    eq = F.col("n_equal").cast("double")
    sums = pos.groupBy("week").agg(
        F.sum(F.col("c_equal") * avg_rank).alias("rank_sum"),
        F.sum(eq * eq * eq - eq).alias("tie_sum"),
        F.max("n_equal").alias("max_tie"),
        F.max("c_total").alias("n_planted"),
        F.max("r_total").alias("n_rest"))

    medians = None
    for prefix, name in (("c", "planted_median"), ("r", "rest_median")):
        targets = _median(prefix)
        hits = [(F.col(f"{prefix}_equal") > 0) & (F.col(f"{prefix}_below") < p)
                & (p <= F.col(f"{prefix}_below") + F.col(f"{prefix}_equal")) for p in targets.values()]
        part = pos.where(hits[0] | hits[1]).groupBy("week").agg(
            ((F.min(F.when(hits[0], F.col("engagement_score")))
              + F.min(F.when(hits[1], F.col("engagement_score")))) / 2.0).alias(name))
        medians = part if medians is None else medians.join(part, on="week", how="full")

    n1, n2 = F.col("n_planted").cast("double"), F.col("n_rest").cast("double")
    big_n = n1 + n2
    u = F.col("rank_sum") - n1 * (n1 + 1) / 2.0
    s2 = n1 * n2 / 12.0 * ((big_n + 1) - F.coalesce(F.try_divide(F.col("tie_sum"), big_n * (big_n - 1)), F.lit(0.0)))
    both = (F.col("n_planted") > 0) & (F.col("n_rest") > 0)
    exact = (F.col("max_tie") == 1) & (F.least("n_planted", "n_rest") <= EXACT_RANK_SUM_MAX)
    tested = sums.select(
        "week", "n_planted", "n_rest", "tie_sum", "max_tie",
        F.when(both, u).alias("u_statistic"),
        F.when(both & ~exact & (s2 > 0), (u - n1 * n2 / 2.0 + 0.5) / F.sqrt(s2)).alias("_z"),
        (both & exact).alias("_exact"), (both & ~exact & (s2 <= 0)).alias("_flat"))
    exact_in = [F.when(F.col("_exact"), F.col(c)) for c in ("n_planted", "n_rest", "u_statistic")]
    p = (F.when(F.col("_exact"), exact_rank_sum_p(*exact_in))
         .when(F.col("_flat"), F.lit(1.0))
         .when(F.col("_z").isNotNull(), normal_cdf(F.col("_z"))))
    weeks = snapshots.select("week").distinct()
    return (weeks.join(tested, on="week", how="left").join(medians, on="week", how="left")
            .select("week", "u_statistic", p.alias("p_value"), "planted_median", "rest_median",
                    F.coalesce(F.col("n_planted"), F.lit(0)).cast("long").alias("n_planted"),
                    F.coalesce(F.col("n_rest"), F.lit(0)).cast("long").alias("n_rest")))


def detection_intervals(snapshots: DataFrame, members: DataFrame,
                        confidence: float = 0.95) -> DataFrame:
    """Wilson intervals on weekly precision (tp of tp+fp) and recall (tp of tp+fn)."""
    if confidence not in config.WILSON_Z:
        raise ValueError(f"confidence must be one of {sorted(config.WILSON_Z)}")
    z = config.WILSON_Z[confidence]
    counts = confusion_counts(snapshots, members)
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    pe, pl, pu = wilson_bounds(tp, tp + fp, z)
    re, rl, ru = wilson_bounds(tp, tp + fn, z)
    return counts.select("week", pe.alias("precision_estimate"), pl.alias("precision_lower"),
                         pu.alias("precision_upper"), re.alias("recall_estimate"),
                         rl.alias("recall_lower"), ru.alias("recall_upper"))


def detection_vs_chance(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Per week: P(hits >= observed) under random flagging, expected hits and lift."""
    dim = member_keys(members)
    population = dim.select(F.count(F.lit(1))).scalar()
    cohort = dim.select(F.count_if(F.col("is_planted_churn"))).scalar()
    counts = confusion_counts(snapshots, members).select(
        "week", "true_positives", (F.col("true_positives") + F.col("false_positives")).alias("_draws"),
        population.alias("_population"), cohort.alias("_successes"))
    expected = (F.col("_draws") * F.col("_successes").cast("double")
                / F.col("_population").cast("double"))
    return counts.select(
        "week",
        hypergeom_p(F.col("_population"), F.col("_successes"), F.col("_draws"),
                    F.col("true_positives")).alias("p_value"),
        expected.alias("expected_hits"),
        F.col("true_positives").alias("observed_hits"),
        F.when(expected == 0, F.lit(None).cast("double"))
        .otherwise(F.col("true_positives") / expected).alias("lift"))
