"""Reports over the stored snapshot table: trends, segments, latest-week views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanpulse import config
from fanpulse.functions.columns import flag, lifetime_value, normalized_plan, tier_of
from fanpulse.functions.columns import nan_to_null
from fanpulse.operators.quality import member_keys
from fanpulse.operators.ranking import ordered_row_numbers
from fanpulse.session import materialize


def typed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with the 0/1 risk flag as a boolean; nothing else changes."""
    return snapshots.select("fan_id", "week", "engagement_score", "tier",
                            flag(F.col("at_risk")).alias("at_risk"))


def latest_week(snapshots: DataFrame):
    """The largest week of the snapshot table, as a scalar subquery."""
    return snapshots.select(F.max("week")).scalar()


def latest_week_rows(snapshots: DataFrame) -> DataFrame:
    """All typed snapshot rows of the most recent week."""
    return typed_snapshots(snapshots.where(F.col("week") == latest_week(snapshots)))


def score_trend(snapshots: DataFrame) -> DataFrame:
    """Week-over-week change in score: minus the member's previous row, spanning gaps."""
    by_member = Window.partitionBy("fan_id").orderBy("week")
    return snapshots.select(
        "fan_id", "week", "engagement_score",
        (F.col("engagement_score") - F.lag("engagement_score").over(by_member)).alias("score_delta"))


def enriched_snapshots(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Snapshots joined to the member dimension (inner; unknown members dropped)."""
    dim = member_keys(members)
    return (typed_snapshots(snapshots).join(dim, on="fan_id", how="inner")
            .select("fan_id", "week", "engagement_score", "tier", "at_risk",
                    normalized_plan(F.col("plan_tier")).alias("plan_tier"),
                    "tenure_years", "is_planted_churn", "decline_start_week"))


def engagement_by_plan(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Mean score and member count per week and normalised plan."""
    joined = snapshots.select("fan_id", "week", "engagement_score").join(
        member_keys(members).select("fan_id", normalized_plan(F.col("plan_tier")).alias("plan_tier")),
        on="fan_id", how="inner")
    return joined.groupBy("week", "plan_tier").agg(
        F.avg("engagement_score").alias("avg_engagement_score"),
        F.count(F.lit(1)).alias("n_fans"))


def member_lifetime_value(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Placeholder lifetime value of each stored member-week (inner join to members)."""
    joined = typed_snapshots(snapshots).join(
        member_keys(members).select("fan_id", "plan_tier").hint("shuffle_hash"), on="fan_id", how="inner")
    return joined.select(
        "fan_id", "week", normalized_plan(F.col("plan_tier")).alias("plan_tier"), "tier", "at_risk",
        lifetime_value(F.col("plan_tier"), F.col("tier"), F.col("at_risk")).alias("clv"))


def value_at_risk(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Total and at-risk lifetime value per week, plus a season row (week NULL)."""
    clv = member_lifetime_value(snapshots, members)
    return clv.rollup("week").agg(
        F.coalesce(F.sum("clv"), F.lit(0.0)).alias("total_clv"),
        F.coalesce(F.sum(F.when(F.col("at_risk"), F.col("clv"))), F.lit(0.0)).alias("at_risk_clv"),
        F.count("clv").alias("n_valued"))


def at_risk_current(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Flagged members of the latest week, lowest score first, with lifetime value."""
    # Written once: numbering reads the rows several times.
    latest = materialize(snapshots.where((F.col("week") == latest_week(snapshots)) & flag(F.col("at_risk"))))
    numbered = ordered_row_numbers(latest, "engagement_score", ["fan_id"])
    valued = numbered.join(member_keys(members).select("fan_id", "plan_tier"), on="fan_id", how="left")
    return valued.select(
        "position", "fan_id", "engagement_score", "tier",
        lifetime_value(F.col("plan_tier"), F.col("tier"), F.lit(True)).alias("clv"))


def tier_distribution(snapshots: DataFrame) -> DataFrame:
    """Members per stored tier in the latest week, largest first."""
    counts = (snapshots.where(F.col("week") == latest_week(snapshots))
              .groupBy("tier").agg(F.count(F.lit(1)).alias("n_members")))
    # One row per distinct tier label: a handful of rows, numbered in one window.
    order = Window.orderBy(F.col("n_members").desc(), F.col("tier").asc_nulls_last())
    return counts.select(F.row_number().over(order).alias("position"), "tier", "n_members")


def score_histogram(snapshots: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins between the latest week's lowest and highest score."""
    latest = snapshots.where((F.col("week") == latest_week(snapshots))
                             & F.col("engagement_score").isNotNull())
    bounds = latest.agg(F.min("engagement_score").alias("lo"), F.max("engagement_score").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    x = F.col("engagement_score")
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(bins), F.lit(1) + F.floor(F.lit(float(bins)) * (x - lo) / (hi - lo)))).cast("int")
    counted = latest.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n_scores"))
    m, span = F.col("lo"), F.col("hi") - F.col("lo")
    frame = bounds.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (frame.join(counted, on="bin", how="left").select(
        "bin",
        (m + (F.col("bin") - 1) * span / F.lit(float(bins))).alias("bin_start"),
        (m + F.col("bin") * span / F.lit(float(bins))).alias("bin_end"),
        F.coalesce(F.col("n_scores"), F.lit(0)).cast("long").alias("n_scores")))


def dashboard_counts(snapshots: DataFrame) -> DataFrame:
    """At-risk count and the four tier counts per week, plus a season row."""
    names = dict(zip(config.TIERS, ("dormant_count", "cooling_count", "engaged_count",
                                    "super_fan_count")))
    return snapshots.rollup("week").agg(
        F.count_if(flag(F.col("at_risk"))).alias("at_risk_count"),
        *[F.count_if(F.col("tier") == F.lit(t)).alias(names[t])
          for t in ("Super Fan", "Engaged", "Cooling", "Dormant")])


def top_score_drops(snapshots: DataFrame, n: int = 20) -> DataFrame:
    """The n steepest week-over-week score drops of the season."""
    drops = score_trend(snapshots).where(F.col("score_delta") < 0)
    # A top-n report: each task keeps its own n best before the final merge.
    top = drops.orderBy("score_delta", "fan_id", "week").limit(n)
    order = Window.orderBy("score_delta", "fan_id", "week")
    return top.select(F.row_number().over(order).alias("position"), "fan_id", "week",
                      "engagement_score", "score_delta")


def member_drilldown(snapshots: DataFrame, members: DataFrame, fan_ids: DataFrame) -> DataFrame:
    """Full score trend of chosen members with their cohort flag.

    ``fan_ids`` is a one-column (fan_id) DataFrame of the chosen members.
    """
    chosen = fan_ids.select("fan_id").distinct()
    rows = snapshots.join(chosen, on="fan_id", how="left_semi")
    trend = score_trend(rows).join(rows.select("fan_id", "week", "tier", "at_risk"),
                                   on=["fan_id", "week"])
    cohort = member_keys(members).select("fan_id", "is_planted_churn")
    return (trend.join(cohort, on="fan_id", how="left")
            .select("fan_id", "week", "engagement_score", "score_delta", "tier",
                    flag(F.col("at_risk")).alias("at_risk"),
                    F.coalesce(F.col("is_planted_churn"), F.lit(False)).alias("in_cohort")))


def demand_by_season_week(signals: DataFrame, calendar: DataFrame, external: DataFrame) -> DataFrame:
    """Mean behaviour signals of every season week beside the external metrics of its date.

    ``external`` has one row per week_start_date.  NULL and NaN signals are skipped.
    """
    means = signals.groupBy("week").agg(*[
        F.avg(F.nanvl(F.col(f"{name}_signal"), F.lit(None).cast("double"))).alias(f"{name}_mean")
        for name in ("attendance", "digital", "purchase")])
    return (calendar.join(means, "week", "left").join(external, "week_start_date", "left")
            .select("week_start_date", "week", "attendance_mean", "digital_mean", "purchase_mean", "avg_event_score",
                    "avg_event_popularity", "search_interest_score", "pageview_count"))


def population_summary(members: DataFrame, snapshots: DataFrame, signals: DataFrame) -> DataFrame:
    """Headline sizes of the member, snapshot and signal tables, as one row."""
    dim = member_keys(members)
    sizes = dim.agg(F.count(F.lit(1)).alias("n_members"),
                    F.count_if(F.col("is_planted_churn")).alias("n_cohort"))
    return sizes.select(
        "n_members", "n_cohort",
        snapshots.select(F.count_distinct("fan_id")).scalar().alias("n_scored_members"),
        snapshots.select(F.count_distinct("week")).scalar().cast("long").alias("n_weeks"),
        snapshots.select(F.count(F.lit(1))).scalar().alias("n_snapshot_rows"),
        signals.select(F.count(F.lit(1))).scalar().alias("n_signal_rows"))


def sample_members(snapshots: DataFrame, n: int = 8, seed: int = 0) -> DataFrame:
    """Seeded uniform sample of n distinct scored members.

    Every member gets a pseudo-random key from a hash of (seed, fan_id), so the
    sample does not depend on partitioning; the n smallest keys form a uniform
    random subset.  Only a top-n of keys reaches the final merge.
    """
    key = F.xxhash64(F.lit(seed), F.col("fan_id"))
    ids = snapshots.select("fan_id").distinct()
    return ids.orderBy(key, F.col("fan_id")).limit(n).select("fan_id")


def cohort_signal_trend(signals: DataFrame, members: DataFrame) -> DataFrame:
    """Weekly mean attendance of the planted cohort against everyone else.

    Signal rows are first summed per (fan_id, week), combined map-side, so a
    member with many rows per week reaches the cohort join as one row.
    """
    cohort = member_keys(members).where(F.col("is_planted_churn")).select(
        "fan_id", F.lit(True).alias("_in_cohort"))
    a = nan_to_null(F.col("attendance_signal"))
    per_member = (signals.where(F.col("week") >= 1).groupBy("fan_id", "week")
                  .agg(F.sum(a).alias("_sum"), F.count(a).alias("_n")))
    rows = per_member.join(cohort, on="fan_id", how="left")
    planted = F.coalesce(F.col("_in_cohort"), F.lit(False))
    grouped = rows.groupBy("week").agg(
        F.sum(F.when(planted, F.col("_sum"))).alias("_ps"), F.sum(F.when(planted, F.col("_n"))).alias("_pn"),
        F.sum(F.when(~planted, F.col("_sum"))).alias("_es"), F.sum(F.when(~planted, F.col("_n"))).alias("_en"))
    return grouped.select(
        "week",
        F.when(F.col("_pn") > 0, F.col("_ps") / F.col("_pn")).alias("planted_churn"),
        F.when(F.col("_en") > 0, F.col("_es") / F.col("_en")).alias("everyone_else"))


def cohort_momentum(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Mean weekly score change of the cohort and how many of its members fall."""
    weeks = snapshots.select("week").distinct()
    cohort = member_keys(members).where(F.col("is_planted_churn")).select("fan_id")
    deltas = score_trend(snapshots).join(cohort, on="fan_id", how="left_semi")
    per_week = deltas.groupBy("week").agg(
        F.avg("score_delta").alias("mean_delta"),
        F.count_if(F.col("score_delta") < 0).alias("n_falling"),
        F.count("score_delta").alias("n_deltas"))
    return (weeks.join(per_week, on="week", how="left")
            .select("week", "mean_delta",
                    F.coalesce(F.col("n_falling"), F.lit(0)).cast("long").alias("n_falling"),
                    F.coalesce(F.col("n_deltas"), F.lit(0)).cast("long").alias("n_deltas")))


def tier_buckets(snapshots: DataFrame) -> DataFrame:
    """Tier of each stored score by the right-closed bands, beside the stored tier."""
    return snapshots.select(
        "fan_id", "week", "engagement_score", F.col("tier").alias("stored_tier"),
        tier_of(F.col("engagement_score")).alias("tier"))


def tag_cohort(signals: DataFrame, members: DataFrame) -> DataFrame:
    """Signal rows labelled "Planted Churn" or "Everyone Else" (unknown members: the latter)."""
    cohort = member_keys(members).where(F.col("is_planted_churn")).select(
        "fan_id", F.lit(True).alias("_in_cohort"))
    return signals.join(cohort, on="fan_id", how="left").select(
        *signals.columns,
        F.when(F.col("_in_cohort"), F.lit("Planted Churn")).otherwise(F.lit("Everyone Else"))
        .alias("cohort"))


def ordered_preview(report: DataFrame, order: list, n: int = 10, last: bool = False) -> DataFrame:
    """First (or last) n rows of a report ordered ascending with NULLs last.

    Runs as a top-n (each task keeps its n best before the merge), not a full sort.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    cols = [c.desc_nulls_first() if last else c.asc_nulls_last() for c in cols]
    return report.orderBy(*cols).limit(n)
