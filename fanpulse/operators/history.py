"""What is known of a member's behaviour up to each week, as input of learned models.

Rows are those of ``scoring.recency_weighted_avg``: every member and week whose trailing
window holds a signal row.  All values come from that week and earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanpulse import config
from fanpulse.operators.scoring import last_week, member_parts, member_week_totals, rows_by_member, valid_week

SIGNALS = tuple(name.removesuffix("_signal") for name in config.SIGNAL_COLUMNS)
# Weeks that count as recent behaviour.
RECENT_WEEKS = 2
# Weeks that a population mean counts for beside a member's own values.
PRIOR_WEEKS = 4


def _blended(total: Column, count: Column, prior: Column, weight: float) -> Column:
    """A mean of ``count`` values, drawn towards ``prior`` when there are few."""
    return (total + weight * prior) / (count + weight)


def member_history(signals: DataFrame, window: int = config.WINDOW, ahead: int = 4) -> DataFrame:
    """Levels of each signal per member and week, and what purchases followed.

    Per signal ``x`` there is ``x_level``, the mean of all values so far, ``x_window`` of
    the trailing window and ``x_recent`` of the last two weeks.  Each is drawn towards the
    next longer one, and the first towards the mean of all members so far, so that few
    values, NULL or NaN give no wild means.  They are NULL only while no member has a value.
    ``n_weeks`` counts the weeks with rows so far.  ``purchase_ahead`` is the mean
    of the member's purchase values in the next ``ahead`` weeks, NULL if there are none.
    """
    valid = signals.where(valid_week(F.col("week")))
    # Added up after they are laid out by member, so no task holds the totals of a whole file at once.
    others, large = rows_by_member(signals)
    totals = member_week_totals(others)
    if large is not None:
        totals = totals.unionByName(member_week_totals(large)).repartition(member_parts(signals), "fan_id")
    targets = F.sequence("week", F.least(F.col("week") + window - 1, last_week(valid)))
    rows = totals.withColumn("_source", F.col("week")).withColumn("week", F.explode(targets))
    is_own = F.col("week") == F.col("_source")
    sums = []
    for name in SIGNALS:
        count = F.col("n_rows") - F.col(f"{name}_signal_nulls")
        sums += [F.coalesce(F.sum(F.when(is_own, F.col(f"{name}_signal"))), F.lit(0.0)).alias(f"_{name}"),
                 F.coalesce(F.sum(F.when(is_own, count)), F.lit(0)).alias(f"_{name}_n")]
    own = rows.groupBy("fan_id", "week").agg(*sums)

    by_member = Window.partitionBy("fan_id").orderBy("week")
    so_far, next_weeks = by_member.rangeBetween(Window.unboundedPreceding, 0), by_member.rangeBetween(1, ahead)
    spans = {"all": so_far, "window": by_member.rangeBetween(1 - window, 0),
             "recent": by_member.rangeBetween(1 - RECENT_WEEKS, 0)}
    known = own.select(
        "fan_id", "week",
        *[F.sum(f"_{name}{n}").over(frame).alias(f"_{name}_{span}{n}")
          for name in SIGNALS for span, frame in spans.items() for n in ("", "_n")],
        (F.sum("_purchase").over(next_weeks) / F.nullif(F.sum("_purchase_n").over(next_weeks), F.lit(0)))
        .alias("purchase_ahead"))

    # One row per week: the mean of every value that any member had so far.
    weekly = member_week_totals(signals, ("week",)).select("week", *[
        part for name in SIGNALS for part in (
            F.col(f"{name}_signal").alias(f"_{name}"),
            (F.col("n_rows") - F.col(f"{name}_signal_nulls")).alias(f"_{name}_n"))])
    weeks = valid.agg(F.max("week").alias("last")).select(F.explode(F.sequence(F.lit(1), "last")).alias("week"))
    season = Window.orderBy("week")
    everyone = weeks.join(weekly, "week", "left").select("week", *[
        (F.sum(f"_{name}").over(season) / F.nullif(F.sum(f"_{name}_n").over(season), F.lit(0))).alias(f"_{name}_mean")
        for name in SIGNALS])

    joined, levels = known.join(F.broadcast(everyone), "week"), []
    peaks = [F.max(f"{name}_window").over(so_far).alias(f"{name}_peak") for name in SIGNALS]
    for name in SIGNALS:
        prior = F.col(f"_{name}_mean")
        for span, label in (("all", "level"), ("window", "window"), ("recent", "recent")):
            weight = PRIOR_WEEKS if span == "all" else 1
            prior = _blended(F.col(f"_{name}_{span}"), F.col(f"_{name}_{span}_n"), prior, weight)
            levels.append(prior.alias(f"{name}_{label}"))
    return joined.select("fan_id", "week", *levels, "purchase_ahead").select("*", *peaks)
