"""Behavioural segments: members grouped by their recency-weighted signal means.

Members are first counted per cell of a fixed grid over the three means.  However many
members there are, the grid has at most (GRID + 1) ** 3 cells, and k-means runs on cells and their
counts.  Cells and counts are whole numbers, so sums are exact in any order: segments do not depend on
how the data is laid out, and members with the same means share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanpulse import config
from fanpulse.operators.scoring import recency_weighted_avg
from fanpulse.session import materialize

# Grid steps between a mean of 0 and one of 1.
GRID = 64
ROUNDS = 50
AXES = tuple(f"_{mean}" for mean in config.MEAN_COLUMNS)

Centre = tuple[float, ...]


def _distance(centre: Centre) -> Column:
    return sum((F.col(axis) - F.lit(float(at))) ** 2 for axis, at in zip(AXES, centre))


def _nearest(centres: list[Centre]) -> Column:
    """Number of the nearest centre, from 1; the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(_distance(centre).alias("distance"), F.lit(i).alias("segment"))
                                 for i, centre in enumerate(centres, 1)]))["segment"]


def _centre(sums) -> Centre:
    return tuple(sums[axis] / sums["n"] for axis in AXES)


def _spread_centres(cells: DataFrame, k: int) -> list[Centre]:
    """Cells far from each other that hold many members, the first one far from the middle of all."""
    sums = [F.sum(F.col(axis) * F.col("n")).alias(axis) for axis in AXES]
    middle = cells.agg(F.sum("n").alias("n"), *sums).first()
    if not middle["n"]:
        return []
    centres, chosen = [_centre(middle)], []
    while len(chosen) < k:
        room = F.array_min(F.array(*[_distance(centre) for centre in centres]))
        best = cells.where(room > 0).select((room * F.col("n")).alias("room"), *AXES).agg(
            F.max(F.struct("room", *AXES)).alias("best")).first()["best"]
        if best is None:
            # Fewer different cells than segments.
            break
        chosen.append(tuple(float(best[axis]) for axis in AXES))
        centres = list(chosen)
    return chosen or centres


def segment_centres(cells: DataFrame, k: int) -> list[Centre]:
    """Centres of at most ``k`` segments of ``cells`` (the three axes and n), by mean, lowest first."""
    centres = _spread_centres(cells, k)
    sums = [F.sum(F.col(axis) * F.col("n")).alias(axis) for axis in AXES]
    for _ in range(ROUNDS if centres else 0):
        found = {row["segment"]: _centre(row) for row in
                 cells.groupBy(_nearest(centres).alias("segment")).agg(F.sum("n").alias("n"), *sums).collect()}
        moved = [found.get(i, centre) for i, centre in enumerate(centres, 1)]
        if moved == centres:
            break
        centres = moved
    return sorted(centres, key=lambda centre: (sum(centre), centre))


def member_segments(signals: DataFrame, k: int = 4, window: int = config.WINDOW) -> DataFrame:
    """Segment of every member with three signal means in the latest valid week.

    Segments are numbered from 1 by the mean of their three signals, lowest first; there are
    fewer than ``k`` only if there are fewer different members.  Returns fan_id, segment and the
    member's attendance_mean, digital_mean and purchase_mean.
    """
    last = signals.where("week >= 1").agg(F.max("week")).first()[0]
    week = int(last or 1)
    recent = signals.where(F.col("week").between(max(week - window + 1, 1), week))
    means = recency_weighted_avg(recent, window, weeks=(week, week))
    # Means beyond 0 and 1 would be errors of the feed; they count as the nearest end.
    to_grid = lambda mean: F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(mean))) * GRID).cast("int")
    placed = materialize(means.dropna(subset=list(config.MEAN_COLUMNS)).select(
        "fan_id", *config.MEAN_COLUMNS, *[to_grid(mean).alias(axis) for mean, axis in zip(config.MEAN_COLUMNS, AXES)]))
    cells = materialize(placed.groupBy(*AXES).agg(F.count(F.lit(1)).alias("n")))
    centres = segment_centres(cells, k)
    segment = _nearest(centres) if centres else F.lit(None).cast("int")
    return placed.select("fan_id", segment.alias("segment"), *config.MEAN_COLUMNS)


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Members and mean signals of each segment: segment, n_members and the three means."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_members"), *[F.avg(mean).alias(mean) for mean in config.MEAN_COLUMNS])
