"""Two-level exact ranks equal single-window ranks, ties and NULLs included."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from fanpulse.operators.ranking import (bucket_of, bucket_offsets, ordered_row_numbers, positions_by_window, value_cuts,
                                        value_positions, with_average_ranks)


def _rows(n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        week = rng.randint(1, 4)
        v = None if rng.random() < 0.05 else rng.choice([0.0, 0.0, 0.25, 1.0, rng.random(), 2.5, -1.0])
        rows.append((i, week, v, rng.random() < 0.3))
    return rows


def test_value_positions_match_window(spark):
    df = spark.createDataFrame(_rows(), "id long, week int, v double, c boolean")
    counts = {"n": F.lit(1), "c": F.col("c").cast("int")}
    two = value_positions(df, ["week"], "v", counts=counts, cuts=[0.0, 0.3, 0.5, 0.9])
    one = positions_by_window(df, ["week"], "v", counts=counts)
    cols = ["week", "v", "n_equal", "n_below", "n_total", "c_equal", "c_below", "c_total"]
    assert sorted(two.select(cols).collect()) == sorted(one.select(cols).collect())


def test_positions_count_rows_strictly_below(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 2.0), (1, 4.0), (1, None)], "week int, v double")
    pos = {r.v: (r.n_below, r.n_equal, r.n_total)
           for r in value_positions(df, ["week"], "v", n_buckets=3).collect()}
    assert pos == {1.0: (0, 1, 4), 2.0: (1, 2, 4), 4.0: (3, 1, 4)}


def test_ordered_row_numbers_match_window(spark):
    df = spark.createDataFrame([(i, r[2]) for i, r in enumerate(_rows(300, 9))], "id long, v double")
    got = ordered_row_numbers(df, "v", ["id"], cuts=[0.0, 0.3, 0.5, 0.9])
    want = df.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("v").asc_nulls_last(), "id")))
    assert sorted(got.select("id", "position").collect()) == sorted(want.select("id", "position").collect())


def test_derived_cuts_and_single_value_groups(spark):
    rows = [(1, 5.0), (1, 5.0), (2, -3.0), (2, 1e9), (2, 7.5), (3, None)]
    df = spark.createDataFrame(rows, "week int, v double")
    two = value_positions(df, ["week"], "v", n_buckets=4)
    one = positions_by_window(df, ["week"], "v")
    cols = ["week", "v", "n_equal", "n_below", "n_total"]
    assert sorted(two.select(cols).collect()) == sorted(one.select(cols).collect())
    same = spark.createDataFrame([(1, 2.0), (1, 2.0)], "week int, v double")
    assert [tuple(r) for r in value_positions(same, ["week"], "v").select(
        "n_equal", "n_below", "n_total").collect()] == [(2, 0, 2)]


def test_one_huge_value_keeps_buckets_even(spark):
    df = spark.range(1000).select(F.when(F.col("id") == 0, 1e12).otherwise(F.col("id") / 1000).alias("v"))
    cuts = value_cuts(df, ["v"], 8)["v"]
    sizes = [r["count"] for r in df.groupBy(bucket_of(F.col("v"), cuts)).count().collect()]
    assert len(sizes) == 8 and max(sizes) <= 150


def test_positions_property_against_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    value = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, -2.0, 1e6]),
                      st.floats(min_value=-10, max_value=10, allow_nan=False))
    rows = st.lists(st.tuples(st.integers(1, 3), value), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None)
    @given(rows, st.integers(1, 9))
    def check(data, buckets):
        df = spark.createDataFrame(data, "week int, v double")
        got = {(r.week, r.v): (r.n_equal, r.n_below, r.n_total)
               for r in value_positions(df, ["week"], "v", n_buckets=buckets).collect()}
        want = {}
        for week in {w for w, _ in data}:
            vals = [v for w, v in data if w == week and v is not None]
            for v in set(vals):
                want[(week, v)] = (vals.count(v), sum(1 for x in vals if x < v), len(vals))
        assert got == want

    check()


def test_average_ranks_move_each_row_once_and_match_counting(spark):
    # A third of the rows share one value, and some have none.
    rows = [(i, i % 3, None if i % 11 == 0 else 0.5 if i % 3 == 1 else (i * 37 % 101) / 64) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, week int, v double")
    cuts = value_cuts(df, ["v"], 8)["v"]
    assert math.nextafter(0.5, 1) in cuts
    ranked = with_average_ranks(df, ["week"], "v", bucket_offsets(df, ["week"], "v", cuts, {"n": F.lit(1)}), cuts, "r2")
    by_week = {w: [v for _, week, v in rows if week == w and v is not None] for w in range(3)}
    expected = {i: None if v is None else 2 * sum(o < v for o in by_week[w]) + sum(o == v for o in by_week[w]) + 1
                for i, w, v in rows}
    assert {r.id: r.r2 for r in ranked.collect()} == expected
