"""Column-level helpers: cleaning, tiers, lifetime value, ratios and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fanpulse import config


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that aggregates and ordering treat it as missing."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def flag(c: Column) -> Column:
    """A 0/1 (or boolean) flag as a boolean; NULL stays NULL."""
    return c.cast("boolean")


def normalized_plan(c: Column) -> Column:
    """Plan label without white space around it, lower-cased; NULL stays NULL, unknown labels are kept."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def tier_of(score: Column) -> Column:
    """Right-closed tier bands of the engagement score; NULL score gives NULL."""
    expr = None
    for upper, label in config.TIER_CUTS:
        cond = score <= F.lit(upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(config.TOP_TIER))


def map_lookup(mapping: dict, key: Column) -> Column:
    """Look a key up in a small constant table; unknown or NULL keys give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def lifetime_value(plan_tier: Column, tier: Column, at_risk: Column) -> Column:
    """Placeholder lifetime value: plan value x remaining years x risk factor."""
    plan_value = map_lookup(config.PLAN_VALUE, normalized_plan(plan_tier))
    years = map_lookup(config.TIER_YEARS, tier)
    factor = F.when(at_risk, F.lit(config.AT_RISK_VALUE_FACTOR)).otherwise(F.lit(1.0))
    return plan_value * years * factor


def ratio_or(numer: Column, denom: Column, default) -> Column:
    """numer / denom as a double, ``default`` when the denominator is 0."""
    return F.when(denom == 0, F.lit(default).cast("double")).otherwise(
        numer.cast("double") / denom.cast("double"))


def f1_of(precision: Column, recall: Column, default) -> Column:
    return F.when((precision + recall) == 0, F.lit(default).cast("double")).otherwise(
        2.0 * precision * recall / (precision + recall))


def iso_monday(d: Column) -> Column:
    """Monday of the ISO week holding a date."""
    return F.trunc(d, "week")


def wilson_bounds(k: Column, n: Column, z: float) -> tuple[Column, Column, Column]:
    """Wilson score interval (estimate, lower, upper); n = 0 gives 0, 0, 0."""
    nd = n.cast("double")
    p = k.cast("double") / nd
    z2 = z * z
    denom = 1.0 + z2 / nd
    center = (p + z2 / (2.0 * nd)) / denom
    margin = F.lit(z) * F.sqrt((p * (1.0 - p) + z2 / (4.0 * nd)) / nd) / denom
    zero = F.lit(0.0)
    estimate = F.when(n == 0, zero).otherwise(p)
    lower = F.when(n == 0, zero).otherwise(F.greatest(zero, center - margin))
    upper = F.when(n == 0, zero).otherwise(F.least(F.lit(1.0), center + margin))
    return estimate, lower, upper
