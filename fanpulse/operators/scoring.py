"""Engagement scoring: trailing windows, weighted means, population ranks, tiers.

For target week t the window is weeks s..t with s = max(1, t - window + 1); a
row of week v in the window weighs v - s + 1, so weights restart at 1 while
the window is partial.  Every target week is computed in one plan: signal rows
are added up to one row per member and week, each of which is then expanded into
the (at most ``window``) target weeks it serves and averaged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanpulse import config
from fanpulse.functions.columns import nan_to_null, tier_of
from fanpulse.operators.block_ranks import with_block_ranks
from fanpulse.session import materialize

SIGNAL_TO_MEAN = dict(zip(config.SIGNAL_COLUMNS, config.MEAN_COLUMNS))
MEAN_TO_PCT = dict(zip(config.MEAN_COLUMNS, config.PCT_COLUMNS))
# Rows of whole members that one task takes.
ROWS_PER_TASK = 250_000


def valid_week(week: Column) -> Column:
    return week.isNotNull() & (week >= 1)


def last_week(valid: DataFrame) -> Column:
    """The largest valid week, as a scalar subquery evaluated once by Spark."""
    return valid.select(F.max("week")).scalar()


def trailing_window_rows(signals: DataFrame, window: int = config.WINDOW) -> DataFrame:
    """Each valid signal row once per target week whose window holds it, with its weight.

    Target weeks run up to the largest valid week.
    """
    valid_rows = signals.where(valid_week(F.col("week")))
    targets = F.sequence("week", F.least(F.col("week") + (window - 1), last_week(valid_rows)))
    exploded = valid_rows.select(
        "fan_id", F.col("week").alias("source_week"), *config.SIGNAL_COLUMNS,
        F.explode(targets).alias("week"))
    start = F.greatest(F.lit(1), F.col("week") - (window - 1))
    return exploded.select(
        "fan_id", "week", "source_week",
        (F.col("source_week") - start + 1).cast("int").alias("weight"),
        *config.SIGNAL_COLUMNS)


def member_week_totals(signals: DataFrame, by: tuple[str, ...] = ("fan_id", "week")) -> DataFrame:
    """One row per member and valid week: n_rows, and each signal's sum and number of NULLs.

    ``by`` may name further columns that split the rows of a week.  Sums keep their signal's name; NaN counts as NULL.  Rows are combined before
    the shuffle, so an account with a large share of all rows leaves one row a week,
    and everything after this step works on member-weeks alone.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for signal in config.SIGNAL_COLUMNS:
        value = nan_to_null(F.col(signal))
        aggs += [F.sum(value).alias(signal), F.count_if(value.isNull()).alias(f"{signal}_nulls")]
    return signals.where(valid_week(F.col("week"))).groupBy(*by).agg(*aggs)


def member_parts(rows: DataFrame) -> int:
    """Into how many parts to lay out rows by member, so that a part stays small however many there are."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)


def rows_by_member(signals: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Signal rows laid out by member in parts of bounded size, and those of accounts that would fill a part alone.

    The latter, None without such accounts, are best added up where they are.
    """
    large = [r.fan_id for r in signals.groupBy("fan_id").count().where(F.col("count") > ROWS_PER_TASK).collect()]
    is_large = F.coalesce(F.col("fan_id").isin(large), F.lit(False))
    others = signals.where(~is_large).repartition(member_parts(signals), "fan_id")
    return others, signals.where(is_large) if large else None


def window_means(totals: DataFrame, first: Column, last: Column, window: Column,
                 member: tuple[str, ...] = ("fan_id",)) -> DataFrame:
    """Recency-weighted means of target weeks ``first`` to ``last`` from member-week totals.

    The three bounds may be columns of ``member``, which names the columns that tell
    members apart; so one pass serves several windows or several states of the data.
    """
    begin, stop = F.greatest(F.col("week"), first), F.least(F.col("week") + window - 1, last)
    rows = totals.where(begin <= stop).withColumn("_source", F.col("week")).withColumn(
        "week", F.explode(F.sequence(begin, stop)))
    weight = F.col("_source") - F.greatest(F.lit(1), F.col("week") - window + 1) + 1
    aggs = [F.sum(weight * F.col("n_rows")).alias("_wsum")]
    for signal, mean in SIGNAL_TO_MEAN.items():
        aggs += [F.sum(weight * F.col(signal)).alias(f"_{mean}_num"),
                 F.sum(f"{signal}_nulls").alias(f"_{mean}_nulls")]
    return rows.groupBy(*member, "week").agg(*aggs).select(
        *member, "week",
        *[F.when(F.col(f"_{m}_nulls") == 0, F.col(f"_{m}_num") / F.col("_wsum")).alias(m)
          for m in config.MEAN_COLUMNS])


def recency_weighted_avg(signals: DataFrame, window: int = config.WINDOW,
                         weeks: tuple[int, int] | None = None) -> DataFrame:
    """Recency-weighted mean of each signal per member and target week.

    A NULL (or NaN) value anywhere in the window makes that signal's mean NULL.
    Target weeks run up to the largest valid week; ``weeks`` = (first, last)
    restricts them to that range instead (used to score a single week from a pruned read).
    """
    first, last = weeks or (1, last_week(signals.where(valid_week(F.col("week")))))

    def means(rows: DataFrame) -> DataFrame:
        return window_means(member_week_totals(rows), F.lit(first), F.lit(last), F.lit(window))

    # Laid out by member, the rows need no further shuffle to form the totals and means.
    others, large = rows_by_member(signals)
    return means(others) if large is None else means(others).unionByName(means(large))


def with_rank_counts(means: DataFrame, keys: list[str]) -> DataFrame:
    """Replace each signal mean by twice its average rank and the number of ranked members."""
    out, counted = with_block_ranks(means, keys, {mean: f"_{mean}_r2" for mean in config.MEAN_COLUMNS})
    sizes = counted.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("column") == i, F.col("n"))), F.lit(0)).alias(f"_{mean}_n")
        for i, mean in enumerate(config.MEAN_COLUMNS)])
    return out.join(F.broadcast(sizes), keys, "left")


def percentile_ranks(means: DataFrame) -> DataFrame:
    """Percentile rank (100 x average rank / n) of each mean within its week."""
    ranked = with_rank_counts(means, ["week"])
    return ranked.select(
        "fan_id", "week",
        *[(F.lit(50.0) * F.col(f"_{m}_r2") / F.col(f"_{m}_n")).alias(MEAN_TO_PCT[m])
          for m in config.MEAN_COLUMNS])


def composite_score() -> Column:
    """0.4 / 0.3 / 0.3 weighted sum of the three percentile ranks.

    With r = twice the average rank, a percentile is 50 r / n, and n may differ
    between signals.  The sum is rounded down to 16 decimal places before it
    becomes a double.  So equal scores are equal doubles, in one week or across weeks, and
    tier edges are exact, up to ten billion members a week.

    Each term is divided on its own in whole numbers, and what remains of the three adds up to
    less than 3 last places.  Only where that is too near to a whole number to tell on which side it
    lies, the remainders are compared as exact fractions.
    """
    step, places, rest, remainders = 10 ** 8, F.lit(0), F.lit(0.0), []
    for tenths, mean in zip(config.SCORE_WEIGHTS_TENTHS, config.MEAN_COLUMNS):
        above, below = F.col(f"_{mean}_r2") * (5 * tenths), F.col(f"_{mean}_n")
        for unit in (step ** 2, step, 1):
            places = places + F.call_function("div", above, below) * F.lit(unit)
            left = above % below
            above = left * step
        rest = rest + left / below
        remainders.append((left.cast("decimal(11,0)"), below.cast("decimal(11,0)")))
    (a, of_a), (b, of_b), (c, of_c) = remainders
    total, whole = a * of_b * of_c + b * of_a * of_c + c * of_a * of_b, of_a * of_b * of_c
    exact = (total >= whole).cast("long") + (total >= whole + whole).cast("long")
    is_near = (rest > 0.5) & (F.abs(rest - F.rint(rest)) < 1e-9)
    return (places + F.when(is_near, exact).otherwise(F.floor(rest))).cast("double") / F.lit(float(step ** 2))


def score_means(means: DataFrame, scoring: tuple[str, ...] = (), wanted: DataFrame | None = None) -> DataFrame:
    """Score and tier of every member-week from its stored means.

    Several passes read ``means``, so it should be a table.  ``scoring`` names columns
    that tell several scorings in it apart; each is ranked on its own.  ``wanted`` limits the
    result to the members (``scoring`` and fan_id) in it; they are ranked among all.
    """
    ranked = with_rank_counts(means, [*scoring, "week"])
    if wanted is not None:
        ranked = ranked.join(wanted, [*scoring, "fan_id"], "left_semi")
    scored = ranked.select(*scoring, "fan_id", "week", composite_score().alias("engagement_score"))
    return scored.withColumn("tier", tier_of(F.col("engagement_score")))


def engagement_scores(signals: DataFrame, window: int = config.WINDOW,
                      weeks: tuple[int, int] | None = None) -> DataFrame:
    """Score and tier of every member in every week from raw signal rows."""
    return score_means(materialize(recency_weighted_avg(signals, window, weeks)))


# Quantile grid of the approximate ranks: boundaries at every 1/QUANTILE_STEPS.
QUANTILE_STEPS = 400


def _steps_below(grid: Column, value: Column, or_equal: bool) -> Column:
    """How many values of an ascending array are below ``value`` (or equal to it), by binary search."""
    strides = F.array(*[F.lit(1 << bit) for bit in reversed(range(QUANTILE_STEPS.bit_length()))])

    def step(at: Column, stride: Column) -> Column:
        here = F.try_element_at(grid, at + stride)
        return F.when((here <= value) if or_equal else (here < value), at + stride).otherwise(at)

    return F.aggregate(strides, F.lit(0), step)


def approx_percentiles(means: DataFrame) -> DataFrame:
    """Percentile ranks of the weekly means from per-week quantile sketches.

    Per week and signal a mergeable sketch gives the values at quantiles
    i / QUANTILE_STEPS.  A value's percentile is then read off the grid as the
    mean of the shares of boundaries strictly below it and at or below it,
    plus half a position (an average rank counts the value itself by half), which
    tracks the average-rank percentile, ties included, to within about
    100 / QUANTILE_STEPS points plus the sketch's rank error in weeks of any size.  The
    grids have one row per week and are sent to all tasks, so members are looked up without a shuffle.
    """
    from fanpulse.operators.churn import APPROX_ACCURACY
    fractions = [i / QUANTILE_STEPS for i in range(1, QUANTILE_STEPS + 1)]
    grids = means.groupBy("week").agg(*[
        part for mean in MEAN_TO_PCT for part in (
            F.percentile_approx(mean, fractions, APPROX_ACCURACY).alias(f"_{mean}_grid"), F.count(mean).alias(f"_{mean}_n"))])
    looked_up = []
    for mean, pct in MEAN_TO_PCT.items():
        value, grid = F.col(mean), F.col(f"_{mean}_grid")
        steps = _steps_below(grid, value, False) + _steps_below(grid, value, True)
        share = F.lit(50.0) * steps / F.lit(float(QUANTILE_STEPS)) + F.lit(50.0) / F.col(f"_{mean}_n")
        looked_up.append(F.when(value.isNotNull(), F.least(F.lit(100.0), share)).alias(pct))
    return means.join(F.broadcast(grids), "week").select("fan_id", "week", *looked_up)


def approx_engagement_scores(signals: DataFrame, window: int = config.WINDOW) -> DataFrame:
    """Engagement scores and tiers from sketch-based approximate percentile ranks."""
    means = materialize(recency_weighted_avg(signals, window))
    pct = approx_percentiles(means)
    wa, wd, wp = config.SCORE_WEIGHTS_TENTHS
    a, d, p = [F.col(c) for c in config.PCT_COLUMNS]
    score = (F.lit(wa / 10.0) * a + F.lit(wd / 10.0) * d + F.lit(wp / 10.0) * p)
    return pct.select("fan_id", "week", score.alias("engagement_score")).select(
        "fan_id", "week", "engagement_score", tier_of(F.col("engagement_score")).alias("tier"))
