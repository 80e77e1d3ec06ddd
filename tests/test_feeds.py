"""Feed payload reductions, week helpers and metric-log parsing on built rows.

Payloads below are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from fanpulse import jobs
from fanpulse.functions.columns import iso_monday
from fanpulse.operators import feeds

LANDING = "week_start_date date, source string, landed_at timestamp, fetch_status string, payload string"


def _landing(spark, rows):
    return spark.createDataFrame(rows, LANDING)


def _at(hour):
    return dt.datetime(2026, 8, 17, hour)


def test_iso_monday_and_completed_week(spark):
    df = spark.createDataFrame([(dt.date(2026, 8, 12),), (dt.date(2026, 8, 15),), (dt.date(2027, 1, 1),)], "d date")
    assert [r.m for r in df.select(iso_monday(F.col("d")).alias("m")).collect()] == [
        dt.date(2026, 8, 10), dt.date(2026, 8, 10), dt.date(2026, 12, 28)]
    landed = _landing(spark, [(dt.date(2026, 8, 10), "wikipedia_pageviews", _at(9), "ok", "{}")])
    r = feeds.completed_week_range(landed).first()
    assert (r.start_yyyymmdd, r.end_yyyymmdd) == ("20260810", "20260816")


def test_event_means_and_empty_lists(spark):
    week = dt.date(2026, 8, 10)
    rows = [(week, "seatgeek", _at(9), "ok", '{"events":[]}'),
            (week, "seatgeek", _at(10), "ok",
             '{"events":[{"score":0.6,"popularity":0.8},{"score":0.8,"popularity":0.9}]}'),
            (dt.date(2026, 8, 17), "seatgeek", _at(9), "ok", '{"events":[]}')]
    got = [tuple(r) for r in feeds.event_demand_weekly(_landing(spark, rows)).collect()]
    assert len(got) == 1 and got[0][0] == week
    assert abs(got[0][1] - 0.7) < 1e-12 and abs(got[0][2] - 0.85) < 1e-12


def test_event_missing_field_or_null_score_is_not_good(spark):
    week = dt.date(2026, 8, 10)
    rows = [(week, "seatgeek", _at(9), "ok", '{"events":[{"score":null,"popularity":0.5}]}'),
            (week, "seatgeek", _at(10), "ok", '{"events":[{"score":0.5}]}'),
            (week, "seatgeek", _at(11), "ok", '{"events":[{"score":0.2,"popularity":0.4}'),
            (week, "seatgeek", _at(12), "ok", '{"events":[{"score":0.3,"popularity":0.1}]}')]
    got = feeds.event_demand_weekly(_landing(spark, rows)).first()
    assert (got.avg_event_score, got.avg_event_popularity) == (0.3, 0.1)


def test_interest_truncates_and_pageviews_sum(spark):
    week = dt.date(2026, 8, 10)
    points = '{"points":[{"interest":42,"isPartial":false},{"interest":43},{"interest":43,"isPartial":true}]}'
    rows = [(week, "google_trends", _at(9), "ok", points),
            (week, "wikipedia_pageviews", _at(9), "ok",
             '{"items":[{"views":1000},{"views":1200},{"views":900}]}'),
            (dt.date(2026, 8, 17), "wikipedia_pageviews", _at(9), "ok", '{"items":[]}'),
            (dt.date(2026, 8, 17), "google_trends", _at(9), "ok", '{"points":[]}')]
    landing = _landing(spark, rows)
    assert [tuple(r) for r in feeds.search_interest_weekly(landing).collect()] == [(week, 42.0)]
    views = {r.week_start_date: r.pageview_count for r in feeds.pageviews_weekly(landing).collect()}
    assert views == {week: 3100, dt.date(2026, 8, 17): 0}


def test_status_pulled_skipped_failed(spark):
    week = dt.date(2026, 8, 10)
    rows = [(week, "seatgeek", _at(9), "ok", '{"events":[{"score":0.5,"popularity":0.5}]}'),
            (week, "google_trends", _at(9), "no_credentials", None),
            (week, "wikipedia_pageviews", _at(9), "error", "<html>502</html>"),
            (dt.date(2026, 8, 3), "seatgeek", _at(9), "ok", '{"events":[{"score":0.1,"popularity":0.2}]}')]
    log = spark.createDataFrame([(dt.date(2026, 8, 3), "seatgeek", "avg_event_score", 0.1)],
                                "week_start_date date, source string, metric_name string, value double")
    status = {(r.week_start_date, r.source): (r.status, r.rows_written)
              for r in feeds.source_status(_landing(spark, rows), log).collect()}
    assert status == {(week, "seatgeek"): ("pulled", 2), (week, "google_trends"): ("skipped", 0),
                      (week, "wikipedia_pageviews"): ("failed", 0),
                      (dt.date(2026, 8, 3), "seatgeek"): ("skipped", 0)}


def test_metric_log_drops_unreadable_rows(spark):
    # Made-up log lines: a header line, a truncated date, junk bytes, an empty value.
    rows = [("week_start_date", "source", "metric_name", "value"),
            ("2025-06-0", "seatgeek", "avg_event_score", "0.5"),
            ("2025-06-02", "seatgeek", "avg_event_score", "0.5\x00x"),
            ("2025-06-02", "seatgeek", "avg_event_score", ""),
            ("2025-02-30", "seatgeek", "avg_event_score", "1"),
            ("2025-06-02", "google_trends", "search_interest_score", " 33.0 "),
            ("2025-06-02", None, None, None)]
    df = spark.createDataFrame(rows, "week_start_date string, source string, metric_name string, value string")
    got = [tuple(r) for r in feeds.scan_metric_log(df).collect()]
    assert got == [(dt.date(2025, 6, 2), "google_trends", "search_interest_score", 33.0)]


def test_wide_metrics_null_on_conflict_and_repeats_once(spark):
    w = dt.date(2025, 6, 2)
    log = spark.createDataFrame(
        [(w, "seatgeek", "avg_event_score", 0.5), (w, "seatgeek", "avg_event_score", 0.5),
         (w, "google_trends", "search_interest_score", 30.0), (w, "google_trends", "search_interest_score", 31.0),
         (w, "other", "unknown_metric", 1.0), (dt.date(2025, 6, 9), "other", "unknown_metric", 2.0)],
        "week_start_date date, source string, metric_name string, value double")
    got = {r.week_start_date: r for r in feeds.external_metrics_wide(log).collect()}
    assert got[w].avg_event_score == 0.5 and got[w].search_interest_score is None
    assert got[w].pageview_count is None and got[dt.date(2025, 6, 9)].avg_event_score is None


def test_normalized_metrics_hold_every_source(spark, data_root):
    rows = jobs.normalize_metrics(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {(r["source"], r["metric_name"]) for r in rows} == {
        ("seatgeek", "avg_event_popularity"), ("seatgeek", "avg_event_score"),
        ("google_trends", "search_interest_score"), ("wikipedia_pageviews", "pageview_count")}
