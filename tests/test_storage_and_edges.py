"""Shared storage, small weeks, keyed appends and the lateness and demand reports."""

import datetime as dt
import math
import os
from types import SimpleNamespace

import pytest

from fanpulse import schemas, session
from fanpulse.functions.stats import rank_sum_exact_cdf
from fanpulse.operators import quality, reports, scoring, stats
from fanpulse.plans import ingest, keyed


def test_rank_test_of_a_week_with_one_row(spark):
    members = spark.createDataFrame([(1, None, "club", None, 1, 3)], schemas.MEMBERS_RAW)
    snaps = spark.createDataFrame([(1, 4, 50.0, "Cooling", 0)], schemas.SNAPSHOTS_RAW)
    row = stats.cohort_rank_test(snaps, members).first()
    assert (row["u_statistic"], row["p_value"], row["planted_median"], row["n_planted"], row["n_rest"]) == (
        None, None, 50.0, 1, 0)


def test_exact_tail_against_a_large_population():
    # One sampled member among N: U is uniform on 0..N-1.
    assert rank_sum_exact_cdf(1, 10_000_000, 2_499_999) == pytest.approx(2_500_000 / 10_000_001)
    # Half of all orderings lie below the middle.
    middle = 8 * 10_000_000 // 2
    assert rank_sum_exact_cdf(8, 10_000_000, middle) == pytest.approx(0.5, abs=1e-6)


def test_approximate_percentiles_hold_in_weeks_of_any_size(spark):
    rows = [(week * 10_000 + i, week, *[float(i * 7 % max(1, size // 2))] * 3)
            for week, size in enumerate((1, 2, 10, 30, 1000), 1) for i in range(size)]
    means = spark.createDataFrame(rows, "fan_id long, week int, attendance_mean double, digital_mean double, "
                                        "purchase_mean double")
    exact = {r["fan_id"]: r["attendance_pct"] for r in scoring.percentile_ranks(means).collect()}
    near = {r["fan_id"]: r["attendance_pct"] for r in scoring.approx_percentiles(means).collect()}
    assert exact.keys() == near.keys() and max(abs(exact[i] - near[i]) for i in exact) <= 1.0


def test_a_cluster_needs_a_shared_folder():
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default),
                              sparkContext=SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(cluster)


def test_jobs_leave_the_overwrite_mode_alone(spark):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    session.apply_job_conf(spark)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


def test_temporary_stages_are_removed(spark):
    with session.temporary_stages():
        path = session.materialize(spark.range(3)).inputFiles()[0]
        folder = os.path.dirname(path.removeprefix("file://"))
        assert os.path.exists(folder)
    assert not os.path.exists(folder)


def test_failed_and_unknown_sources_are_reported(spark, scratch):
    monday, landed = dt.date(2026, 1, 5), dt.datetime(2026, 1, 12)
    good = '{"items": [{"timestamp": "x", "views": 5}]}'
    landing = spark.createDataFrame(
        [(monday, "wikipedia_pageviews", landed, "ok", good), (monday, "weather", landed, "ok", "{}"),
         (monday, "seatgeek", landed, "no_credentials", None)], schemas.FEED_LANDING)
    log = os.path.join(scratch, "log")
    status = {r["source"]: (r["status"], r["rows_written"])
              for r in ingest.ingest_metrics(spark, landing, None, log).collect()}
    assert status == {"wikipedia_pageviews": ("pulled", 1), "weather": ("failed", 0), "seatgeek": ("skipped", 0)}
    with pytest.raises(ingest.IngestFailed):
        ingest.ingest_metrics(spark, landing, None, log, raise_on_failure=True)
    assert ingest.read_metric_log(spark, log).count() == 1


def test_keyed_batches(spark, scratch):
    path = os.path.join(scratch, "weekly")
    rows = spark.createDataFrame([(1, 1), (2, 1), (1, 2), (1, 2), (3, 2)], "fan_id long, week int")
    report = lambda: {tuple(r) for r in keyed.append_batches(rows, path, ["fan_id", "week"], "week").collect()}
    assert report() == {(1, "appended", 0, 2), (2, "rejected", 1, 0)}
    assert report() == {(1, "rejected", 2, 0), (2, "rejected", 1, 0)}
    assert spark.read.parquet(path).count() == 2


def test_lateness_and_demand(spark):
    calendar = spark.createDataFrame([(dt.date(2026, 9, 7), 1), (dt.date(2026, 9, 14), 2)], schemas.SEASON_CALENDAR)
    at = lambda day, hour=0: dt.datetime(2026, 9, day, hour, tzinfo=dt.timezone.utc)
    signals = spark.createDataFrame(
        [(1, 1, 0.5, math.nan, None, at(10)), (1, 1, 0.5, 0.25, None, at(20, 23)), (2, 1, 0.2, None, None, at(21)),
         (2, None, 0.1, 0.1, 0.1, at(9)), (2, 9, 0.1, 0.1, 0.1, at(9))], schemas.SIGNALS)
    assert {tuple(r) for r in quality.delivery_lateness(signals, calendar).collect()} == {(1, 0, 2), (1, 1, 1)}
    external = spark.createDataFrame([(dt.date(2026, 9, 14), 1.0, 2.0, 3.0, 4.0)],
                                     "week_start_date date, avg_event_score double, avg_event_popularity double, "
                                     "search_interest_score double, pageview_count double")
    found = {r["week"]: tuple(r)[2:] for r in reports.demand_by_season_week(signals, calendar, external).collect()}
    assert found == {1: (pytest.approx(0.4), 0.25, None, None, None, None, None), 2: (None, None, None, 1.0, 2.0, 3.0, 4.0)}


@pytest.fixture
def no_broadcast(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_keys_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(scoring, "ROWS_PER_TASK", 1)
    members = spark.createDataFrame([(1, None, "club", None, 1, 2)], schemas.MEMBERS_RAW)
    snapshots = spark.createDataFrame([(1, 2, 50.0, "Cooling", 0)] * 2 + [(3, 2, 50.0, "Cooling", 0)] * 7, schemas.SNAPSHOTS_RAW)
    found = quality.key_violations(members, snapshots, spark.createDataFrame([(2,)], "fan_id long"))
    assert {(r.table_name, r.violation, r.fan_id, r.n_rows) for r in found.collect()} == {
        ("snapshots", "duplicate_key", 1, 2), ("snapshots", "duplicate_key", 3, 7), ("snapshots", "orphan", 3, 7),
        ("signals", "orphan", 2, 1)}
    assert "hashpartitioning(fan_id#" in (plan := found._jdf.queryExecution().toString()) and ", 10)" in plan


def test_snapshots_join_members_without_being_sorted(spark, no_broadcast):
    members = spark.createDataFrame([(1, None, "club", None, 1, 2)], schemas.MEMBERS_RAW)
    snapshots = spark.createDataFrame([(1, 2, 50.0, "Cooling", 0)], schemas.SNAPSHOTS_RAW)
    valued = reports.value_at_risk(snapshots, members)
    assert "SortMergeJoin" not in valued._jdf.queryExecution().executedPlan().toString()
