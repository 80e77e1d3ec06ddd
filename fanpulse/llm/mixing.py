"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the copies of it that the mix would ideally take.
Rates stay as close to one copy as the token targets allow, measured by relative
entropy.  Weighted by size plus mean size, so that short documents don't bear
most of the change, the solution is an exponential tilt

    rate = min(max_copies, exp(tilt * size / (size + mean size of the source)))

whose tilt per source solves the convex dual.  Each Newton step is one grouped
aggregation over the table of distinct sizes, for all sources at once; it adds up
decimals, which give the same sums in any order.  Rates are then rounded into
whole copies along the sizes, so that roundings cancel out, and the few words
still missing or in excess are made up with the shortest documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanpulse.llm.texts import WORD
from fanpulse.session import materialize

NEWTON_STEPS = 40
MAX_TILT = 500.0
# Share of a target by which the ideal words may miss it; rounding makes up for it.
TOLERANCE = 1e-7


def target_tokens(sources: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    the total size.  A target stops at ``max_copies`` times its source's size
    and the excess is shared again by weight until none is above.  Capped
    sources are those with the smallest size per weight, so the final share per
    weight follows from running totals in that order.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    whole = Window.partitionBy()
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(max_copies))
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (weighted.withColumn("level", level)
            .withColumn("is_free", limit >= F.col("level") * F.col("weight"))
            .withColumn("share", F.max(F.when(F.col("is_free"), F.col("level"))).over(whole))
            .withColumn("target", F.when(F.col("is_free"), F.col("share") * F.col("weight"))
                        .otherwise(limit))
            .drop("weight", "level", "is_free", "share"))


def _rate(size: Column, tilt: Column, mean: Column, max_copies: int) -> Column:
    return F.least(F.lit(float(max_copies)),
                   F.exp(F.least(tilt * size / (size + mean), F.lit(20.0))))


def solve_tilts(groups: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Add ``tilt`` to ``sources`` by Newton steps on the dual, each kept inside a shrinking bracket.

    ``groups`` has source, size and n (documents of that size), ``sources`` one row per
    source with source_size, target and mean.
    """
    full = F.col("target") >= F.col("source_size") * F.lit(float(max_copies))
    state = materialize(sources.select(
        "*", F.lit(-MAX_TILT).alias("low"), F.lit(MAX_TILT).alias("high"),
        # A source taken as often as allowed has no tilt that is large enough, so it gets a huge one.
        F.when(full, 1e9).otherwise(0.0).alias("tilt"), full.alias("solved")))
    size, total = F.col("size"), lambda value: F.sum(value.cast("decimal(28,6)")).cast("double")
    rate = _rate(size, F.col("tilt"), F.col("mean"), max_copies)
    words = F.col("n") * size * rate
    for _ in range(NEWTON_STEPS):
        open_sources = state.where("NOT solved")
        if open_sources.isEmpty():
            break
        sums = (groups.join(open_sources, groups["source"].eqNullSafe(open_sources["source"]))
                .groupBy(groups["source"].alias("s_source")).agg(
                    total(words).alias("sum"),
                    total(F.when(rate < max_copies, words * size / (size + F.col("mean"))).otherwise(0.0)).alias("slope")))
        missed = F.col("sum") - F.col("target")
        low, high = F.when(missed < 0, F.col("tilt")).otherwise(F.col("low")), F.when(missed < 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") - F.try_divide(missed, F.col("slope"))
        solved = F.abs(missed) <= TOLERANCE * F.col("target")
        moved = F.when(solved, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        change = lambda name, value: F.when(F.col("solved"), F.col(name)).otherwise(value).alias(name)
        state = materialize(state.join(sums, F.col("source").eqNullSafe(F.col("s_source")), "left").select(
            *sources.columns, change("low", low), change("high", high), change("tilt", moved), change("solved", solved)))
    return state.select(*sources.columns, "tilt")


def round_copies(groups: DataFrame, max_copies: int) -> DataFrame:
    """Whole ``copies`` of all documents of each size, from source, size, n, rate and target.

    From the largest size down, running totals of ideal copies are rounded.  That leaves a
    source off its target by less than its largest document, which copies of its shortest ones make up.
    """
    downwards = Window.partitionBy("source").orderBy(F.desc("size"))
    upwards = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    most = F.col("n") * max_copies
    so_far = groups.withColumn("so_far", F.round(F.sum(F.col("n") * F.col("rate")).over(
        downwards.rowsBetween(Window.unboundedPreceding, 0))))
    first = so_far.withColumn("copies", F.greatest(F.lit(0.0), F.least(
        most, F.col("so_far") - F.coalesce(F.lag("so_far").over(downwards), F.lit(0.0)))))
    missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(Window.partitionBy("source"))
    room = F.when(F.col("missing") > 0, most - F.col("copies")).otherwise(F.col("copies"))
    left = F.abs("missing") - F.coalesce(F.sum(F.col("room") * F.col("size")).over(upwards), F.lit(0.0))
    change = F.greatest(F.lit(0.0), F.least(F.col("room"), F.round(left / F.col("size"))))
    return (first.withColumn("missing", missing).withColumn("room", room)
            .withColumn("copies", F.col("copies") + F.signum("missing") * change).drop("so_far", "missing", "room"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3,
                spread: int = 256) -> DataFrame:
    """Decide how many copies of every document the mix takes.

    ``docs`` has doc_id, text and source.  Returns one row per row of ``docs``:
    doc_id, size (words), source, source_size, target (words of its source in
    the mix), copies and taken (copies times size).  Equal sizes of a source get
    copies that differ by at most one, the extra ones going to ``spread``
    buckets of documents by hash, in order of hash and id, so reruns agree.
    Documents without words are kept once and take no words.  A source without
    words gets target 0; an empty table gives no rows.
    """
    sized = docs.select("doc_id", "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = sized.withColumn("hash", F.xxhash64(F.col("doc_id")))
    sized = materialize(sized.withColumn("bucket", F.pmod("hash", F.lit(spread)).cast("int")))
    # A third of the corpus may share one source and size: rows are counted per bucket first.
    cells = sized.groupBy("source", "size", "bucket").agg(F.count(F.lit(1)).alias("cell_n"))
    groups = materialize(cells.where("size > 0").groupBy("source", "size").agg(F.sum("cell_n").cast("double").alias("n")))
    sources = cells.groupBy("source").agg(
        F.sum(F.col("cell_n") * F.col("size")).alias("source_size"),
        F.sum(F.when(F.col("size") > 0, F.col("cell_n"))).alias("worded"))
    targets = (target_tokens(sources, weights, max_copies)
               .withColumn("mean", F.coalesce(F.try_divide("source_size", "worded"), F.lit(1.0))))
    tilted = solve_tilts(groups, targets, max_copies)
    rated = groups.join(tilted.withColumnRenamed("source", "t_source"), F.col("source").eqNullSafe(F.col("t_source"))).select(
        "source", "size", "n", "target", _rate(F.col("size"), F.col("tilt"), F.col("mean"), max_copies).alias("rate"))
    plan = round_copies(rated, max_copies).select(
        F.col("source").alias("p_source"), F.col("size").alias("p_size"), F.floor(F.col("copies") / F.col("n")).alias("each"),
        (F.col("copies") % F.col("n")).cast("long").alias("extra"))
    # The first ``extra`` documents of a size, in bucket and hash order, get one more copy.
    in_group = Window.partitionBy("source", "size").orderBy("bucket")
    offsets = (cells.withColumn("offset", F.sum("cell_n").over(in_group) - F.col("cell_n"))
               .join(plan, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size")))
               .select("p_source", "p_size", F.col("bucket").alias("p_bucket"), "each",
                       (F.col("extra") - F.col("offset")).alias("extra")))
    totals = tilted.select(F.col("source").alias("t_source"), "source_size", "target")
    in_cell = Window.partitionBy("source", "size", "bucket").orderBy("hash", "doc_id")
    return (sized.withColumn("position", F.row_number().over(in_cell))
            .join(offsets, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size"))
                  & (F.col("bucket") == F.col("p_bucket")), "left")
            .withColumn("copies", F.coalesce(F.col("each") + F.when(F.col("position") <= F.col("extra"), 1)
                                             .otherwise(0), F.lit(1)).cast("long"))
            .join(totals, F.col("source").eqNullSafe(F.col("t_source")))
            .select("doc_id", "size", "source", F.col("source_size").cast("long").alias("source_size"),
                    "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
