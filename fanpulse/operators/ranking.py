"""Exact population ranks without putting a whole population in one task.

A window ``partitionBy(week).orderBy(value)`` sends every member of a week to
a single task.  ``value_positions`` ranks in two levels instead:

1. each value falls into one of ``n_buckets`` ordered value buckets; the
   per-(group, bucket) totals form a small table whose running sums give
   each bucket's offset;
2. rows collapse to distinct values per group with their multiplicities
   (a map-side combined aggregation, so a value shared by a third of all rows
   becomes one row);
3. within a (group, bucket) the distinct values are ordered and their running
   counts are added to the bucket offset.

``with_average_ranks`` ranks the rows themselves in the same buckets: every row moves
once, and nothing is joined back.  For several columns, ``operators.block_ranks`` moves less.

The result holds, per group and distinct value, how many rows are equal to it
and how many lie strictly below it, for any number of count columns (for
example all rows and cohort rows).  Ranks, percentile ranks, order statistics,
medians, linear quantiles and rank-sum tests all follow from these counts
exactly; bucket bounds only affect balance, never results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_value_bucket"
N_BUCKETS = 64
# Rows that need no order among themselves are dealt out in so many parts per group.
PARTS = 64


def value_cuts(df: DataFrame, values: list[str], n_buckets: int = N_BUCKETS) -> dict[str, list[float]]:
    """Ascending cut points per column that split its rows into about equal buckets.

    One pass fills a mergeable quantile sketch per column, so neither stray large
    values nor clustered ones can crowd a bucket; only the cut points are read back.
    A value that fills a bucket or more has one of its own.
    """
    shares = [i / n_buckets for i in range(1, n_buckets)] or [0.5]
    found = df.agg(*[F.percentile_approx(v, shares, 20 * n_buckets).alias(v) for v in values]).first()
    cuts = {}
    for v in values:
        known = [cut for cut in found[v] or [] if cut == cut]
        ends = {math.nextafter(cut, math.inf) for cut, following in zip(known, known[1:]) if cut == following}
        cuts[v] = sorted({*known, *ends})
    return cuts


def bucket_of(value: Column, cuts: list[float]) -> Column:
    """How many of the ascending ``cuts`` are at or below a value, by binary search."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < F.lit(cuts[middle]), search(low, middle)).otherwise(search(middle + 1, high))
    return search(0, len(cuts))


def bucket_offsets(df: DataFrame, keys: list[str], value: str, cuts: list[float],
                   counts: dict[str, Column]) -> DataFrame:
    """Per group and bucket of non-NULL values: each count in it, in the buckets below it and in the group."""
    rows = df.where(F.col(value).isNotNull()).withColumn(BUCKET, bucket_of(F.col(value), cuts))
    per_bucket = rows.groupBy(*keys, BUCKET).agg(
        *[F.sum(w.cast("long")).alias(f"{c}_bucket") for c, w in counts.items()])
    running = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    return per_bucket.select(
        *keys, BUCKET, *[f"{c}_bucket" for c in counts],
        *[F.coalesce(F.sum(f"{c}_bucket").over(running), F.lit(0)).alias(f"{c}_offset")
          for c in counts],
        *[F.sum(f"{c}_bucket").over(whole).alias(f"{c}_total") for c in counts])


def with_average_ranks(df: DataFrame, keys: list[str], value: str, offsets: DataFrame, cuts: list[float],
                       doubled_rank: str) -> DataFrame:
    """Replace ``value`` by twice its average rank in the row's group, NULL where the value is.

    ``offsets`` are the ``bucket_offsets`` of the same values, with the count ``n``.
    """
    # All values of such a bucket are equal, so its rows need no order.
    equal = [i + 1 for i, (cut, following) in enumerate(zip(cuts, cuts[1:])) if following == math.nextafter(cut, math.inf)]
    bucket = F.coalesce(F.when(F.col(value).isNotNull(), bucket_of(F.col(value), cuts)), F.lit(len(cuts) + 1))
    part = F.when(bucket.isin(*equal, len(cuts) + 1), F.pmod(F.xxhash64(*df.columns), F.lit(PARTS))).otherwise(0)
    # Bucket and part travel as one number.
    inside = Window.partitionBy(*keys, "_place").orderBy(value)
    # Rows up to the last equal one are counted, and the rank is one more than the rows before the first.
    placed = (df.withColumn("_place", (bucket * PARTS + part).cast("int"))
              .withColumn("_inside", F.rank().over(inside) + F.count(F.lit(1)).over(inside))
              .withColumn(BUCKET, F.floor(F.col("_place") / PARTS).cast("int")))
    within = F.when(F.col(BUCKET).isin(equal), F.col("n_bucket") + 1).otherwise(F.col("_inside"))
    return placed.join(F.broadcast(offsets), [*keys, BUCKET], "left").select(
        *[c for c in df.columns if c != value], (2 * F.col("n_offset") + within).alias(doubled_rank))


def value_positions(df: DataFrame, keys: list[str], value: str,
                    counts: dict[str, Column] | None = None,
                    cuts: list[float] | None = None, n_buckets: int = N_BUCKETS,
                    within: Column | None = None) -> DataFrame:
    """Per group and distinct non-NULL ``value``: counts equal, below and in total.

    ``counts`` maps an output prefix to a per-row integer weight (default
    ``{"n": 1}``).  For each prefix ``c`` the result has ``c_equal`` (weight of
    rows with this value), ``c_below`` (weight of rows of the group with a
    strictly smaller value) and ``c_total`` (weight of the group).

    Buckets lie between ``cuts``, by default the column's own approximate quantiles.
    ``within`` limits the result to some buckets, by their ``c_bucket`` (weight of its
    rows), ``c_offset`` (of those below it) and ``c_total``; other rows are not moved.
    """
    counts = counts or {"n": F.lit(1)}
    names = list(counts)
    if cuts is None:
        cuts = value_cuts(df, [value], n_buckets)[value]
    rows = df.where(F.col(value).isNotNull()).withColumn(BUCKET, bucket_of(F.col(value), cuts))
    offsets = bucket_offsets(df, keys, value, cuts, counts)
    if within is not None:
        offsets = offsets.where(within)
        rows = rows.join(F.broadcast(offsets.select(*keys, BUCKET)), [*keys, BUCKET], "left_semi")
    vals = rows.groupBy(*keys, BUCKET, value).agg(
        *[F.sum(w.cast("long")).alias(f"{c}_equal") for c, w in counts.items()])

    inside = Window.partitionBy(*keys, BUCKET).orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    vals = vals.select(
        *keys, value, BUCKET, *[f"{c}_equal" for c in names],
        *[F.coalesce(F.sum(f"{c}_equal").over(inside), F.lit(0)).alias(f"{c}_inside")
          for c in names])

    joined = vals.join(F.broadcast(offsets), on=[*keys, BUCKET], how="inner")
    return joined.select(
        *keys, value,
        *[F.col(f"{c}_equal") for c in names],
        *[(F.col(f"{c}_offset") + F.col(f"{c}_inside")).alias(f"{c}_below") for c in names],
        *[F.col(f"{c}_total") for c in names])


def positions_by_window(df: DataFrame, keys: list[str], value: str,
                        counts: dict[str, Column] | None = None) -> DataFrame:
    """Single-level form of ``value_positions``: one window per group.

    Equal results; only suitable when every group fits one task.  Kept as the
    brute-force counterpart the two-level form is tested against.
    """
    counts = counts or {"n": F.lit(1)}
    names = list(counts)
    vals = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(*[F.sum(w.cast("long")).alias(f"{c}_equal") for c, w in counts.items()]))
    before = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    return vals.select(
        *keys, value, *[F.col(f"{c}_equal") for c in names],
        *[F.coalesce(F.sum(f"{c}_equal").over(before), F.lit(0)).alias(f"{c}_below")
          for c in names],
        *[F.sum(f"{c}_equal").over(whole).alias(f"{c}_total") for c in names])


def contains_position(prefix: str, position: Column) -> Column:
    """True on the distinct value that occupies 1-based ``position`` of the order."""
    below = F.col(f"{prefix}_below")
    equal = F.col(f"{prefix}_equal")
    return (equal > 0) & (below < position) & (position <= below + equal)


def order_statistic(positions: DataFrame, keys: list[str], value: str,
                    targets: dict[str, Column], prefix: str = "n") -> DataFrame:
    """Values at given 1-based positions, one row per group.

    ``targets`` maps output names to position expressions over the
    ``{prefix}_total`` column, e.g. ``{"lo": F.floor(...) + 1}``.  A position
    outside 1..total yields NULL; a group with no position in range is absent.
    Only the rows holding a wanted position reach the (tiny) aggregation.
    """
    hits = [contains_position(prefix, pos) for pos in targets.values()]
    keep = hits[0]
    for h in hits[1:]:
        keep = keep | h
    aggs = [F.min(F.when(h, F.col(value))).alias(name) for name, h in zip(targets, hits)]
    return (positions.where(keep).groupBy(*keys)
            .agg(F.max(f"{prefix}_total").alias(f"{prefix}_total"), *aggs))


def ordered_row_numbers(df: DataFrame, value: str, tiebreak: list[str],
                        cuts: list[float] | None = None, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Adds ``position``: 1-based row number by ``value`` ascending (NULLs last), then ``tiebreak``.

    The global numbering is built from per-bucket offsets, so rows are
    numbered inside their value bucket in parallel instead of in one task.
    """
    if cuts is None:
        cuts = value_cuts(df, [value], n_buckets)[value]
    bucket = F.when(F.col(value).isNull(), F.lit(len(cuts) + 1)).otherwise(bucket_of(F.col(value), cuts))
    rows = df.withColumn(BUCKET, bucket)
    sizes = rows.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    offsets = sizes.select(
        BUCKET, F.coalesce(F.sum("_bucket_rows").over(
            Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_bucket_offset"))
    inside = Window.partitionBy(BUCKET).orderBy(F.col(value).asc_nulls_last(),
                                                *[F.col(c).asc() for c in tiebreak])
    numbered = rows.withColumn("_inside", F.row_number().over(inside))
    return (numbered.join(offsets, on=BUCKET, how="inner")
            .withColumn("position", (F.col("_bucket_offset") + F.col("_inside")).cast("int"))
            .drop(BUCKET, "_inside", "_bucket_offset"))
