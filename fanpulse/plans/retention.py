"""Reports for outreach: why members decline, how soon they are noticed, and who has already gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanpulse import config
from fanpulse.functions.columns import lifetime_value, normalized_plan
from fanpulse.operators.churn import with_churn_flag
from fanpulse.operators.quality import member_keys
from fanpulse.operators.scoring import composite_score, recency_weighted_avg, valid_week, with_rank_counts
from fanpulse.session import materialize


def _digits(above: Column, below: Column, groups: int = 5) -> Column:
    """A fraction of whole decimals as an array that orders like it: the whole part, then groups of eight digits."""
    step, out = F.lit(10 ** 8).cast("decimal(9,0)"), []
    for _ in range(groups + 1):
        out.append(F.call_function("div", above, below))
        above = ((above % below).cast("decimal(20,0)") * step).cast("decimal(29,0)")
    return F.array(*out)


def decline_drivers(signals: DataFrame, k: int = config.DECLINE_WEEKS) -> DataFrame:
    """How much each signal contributed to the falling score behind every churn-risk flag.

    A signal's change is its weight times the change of the member's percentile since the week
    before the ``k`` falls.  ``main_driver`` is the signal that fell most, compared as exact
    fractions of ranks; of equal ones the first of attendance, digital and purchase.
    """
    means = materialize(recency_weighted_avg(signals))
    ranked = materialize(with_rank_counts(means, ["week"]).withColumn("engagement_score", composite_score()))
    # A flag needs the k weeks before it, so the k-th row before is the week where the falls began.
    by_member = Window.partitionBy("fan_id").orderBy("week")
    counts = [f"_{mean}_{part}" for mean in config.MEAN_COLUMNS for part in ("r2", "n")]
    before = F.lag(F.struct("engagement_score", *counts), k).over(by_member)
    flagged = with_churn_flag(ranked).withColumn("before", before).where("at_risk")

    names = [mean.removesuffix("_mean") for mean in config.MEAN_COLUMNS]
    changes, orders = [], []
    for name, mean, tenths in zip(names, config.MEAN_COLUMNS, config.SCORE_WEIGHTS_TENTHS):
        now, then = F.col(f"_{mean}_r2"), F.col(f"before._{mean}_r2")
        of_now, of_then = [F.col(f"{at}_{mean}_n").cast("decimal(10,0)") for at in ("", "before.")]
        changes.append((F.lit(5.0 * tenths) * (now / of_now.cast("double") - then / of_then.cast("double")))
                       .alias(f"{name}_change"))
        # Raised by 100, so that no change is negative.
        weight, whole = F.lit(5 * tenths).cast("decimal(2,0)"), (of_now * of_then).cast("decimal(20,0)")
        difference = now.cast("decimal(11,0)") * of_then - then.cast("decimal(11,0)") * of_now
        above = weight * difference + F.lit(100).cast("decimal(3,0)") * whole
        orders.append(F.struct(_digits(above.cast("decimal(29,0)"), whole).alias("change"), F.lit(len(orders)).alias("i"),
                               F.lit(name).alias("name")))
    return flagged.select(
        "fan_id", "week", (F.col("engagement_score") - F.col("before.engagement_score")).alias("score_change"),
        *changes, F.least(*orders)["name"].alias("main_driver"))


def detection_delay(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Members of the labelled cohort by the start of their decline and the weeks until the churn rule flags them.

    Flags before the decline are false alarms and don't count.  ``weeks_to_flag`` is NULL for
    members who are never flagged from then on.
    """
    cohort = member_keys(members).where("is_planted_churn AND decline_start_week IS NOT NULL").select(
        "fan_id", "decline_start_week")
    flags = snapshots.where("at_risk").select("fan_id", "week")
    first = (flags.join(cohort, "fan_id").where("week >= decline_start_week")
             .groupBy("fan_id").agg(F.min("week").alias("first_flag")))
    return (cohort.join(first, "fan_id", "left")
            .groupBy("decline_start_week", (F.col("first_flag") - F.col("decline_start_week")).alias("weeks_to_flag"))
            .agg(F.count(F.lit(1)).alias("n_members")))


def lapsed_members(signals: DataFrame, snapshots: DataFrame, members: DataFrame,
                   window: int = config.WINDOW) -> DataFrame:
    """Members whose signals stopped, so that the latest week has no score of theirs.

    Shows their score and tier in the last week with signals, the lifetime value at that
    time, and whether the churn rule ever flagged them.  Members who never had signals have
    only their plan.  ``snapshots`` are the season's scores of the same ``signals``.
    """
    valid = signals.where(valid_week(F.col("week")))
    active = valid.groupBy("fan_id").agg(F.max("week").alias("last_active_week"))
    dim = member_keys(members).select("fan_id", "plan_tier")
    # A member is scored as long as the trailing window holds a row.
    gone = dim.join(active, "fan_id", "left").where(
        F.col("last_active_week").isNull()
        | (F.col("last_active_week") + window - 1 < valid.select(F.max("week")).scalar()))
    is_last = F.col("week") == F.col("last_active_week")
    standing = (snapshots.join(gone.select("fan_id", "last_active_week"), "fan_id").groupBy("fan_id").agg(
        F.max(F.when(is_last, F.struct("engagement_score", "tier", "at_risk"))).alias("last"),
        F.max("at_risk").alias("was_flagged")))
    return gone.join(standing, "fan_id", "left").select(
        "fan_id", normalized_plan(F.col("plan_tier")).alias("plan_tier"), "last_active_week",
        "last.engagement_score", "last.tier", F.coalesce("was_flagged", F.lit(False)).alias("was_flagged"),
        lifetime_value(F.col("plan_tier"), F.col("last.tier"), F.col("last.at_risk")).alias("clv"))
