"""Every job with a plain-SQL statement returns what DuckDB returns for it.

Runs on the smallest table folder and on the folder of odd rows (NULLs,
repeated rows and repeated keys).
"""

import os

import pytest

from fanpulse import jobs
from fanpulse.operators import feeds_sql, reports_sql
from fanpulse.plans import retention_sql, season_sql
from fanpulse.testing import diff_frames, duckdb_frame

PAIRS = [
    ("trailing_window_rows", season_sql.TRAILING_WINDOW_ROWS),
    ("recency_weighted_avg", season_sql.RECENCY_WEIGHTED_AVG),
    ("percentile_ranks", season_sql.PERCENTILE_RANKS),
    ("engagement_scores", season_sql.ENGAGEMENT_SCORES),
    ("season_snapshots", season_sql.SEASON_SNAPSHOTS),
    ("advance_week", season_sql.SEASON_SNAPSHOTS_LAST_WEEK),
    ("stream_season_snapshots", season_sql.SEASON_SNAPSHOTS),
    ("at_risk_now", None),
    ("signal_quarantine", season_sql.SIGNAL_QUARANTINE),
    ("churn_flags", season_sql.CHURN_FLAGS),
    ("decline_streak", season_sql.DECLINE_STREAK),
    ("risk_threshold", season_sql.RISK_THRESHOLD),
    ("inject_decline", season_sql.INJECT_DECLINE),
    ("injected_decline_backtest", season_sql.INJECTED_DECLINE_BACKTEST),
    ("rule_parameter_sweep", season_sql.RULE_PARAMETER_SWEEP),
    ("risk_episodes", season_sql.RISK_EPISODES),
    ("scorer_comparison", season_sql.SCORER_COMPARISON),
    ("snapshot_revisions", season_sql.SNAPSHOT_REVISIONS),
    ("decline_drivers", retention_sql.DECLINE_DRIVERS),
    ("detection_delay", retention_sql.DETECTION_DELAY),
    ("lapsed_members", retention_sql.LAPSED_MEMBERS),
    ("member_dimension", reports_sql.MEMBER_DIMENSION),
    ("key_violations", reports_sql.KEY_VIOLATIONS),
    ("signal_restatements", reports_sql.SIGNAL_RESTATEMENTS),
    ("typed_snapshots", reports_sql.TYPED_SNAPSHOTS),
    ("latest_week_rows", reports_sql.LATEST_WEEK_ROWS),
    ("score_trend", reports_sql.SCORE_TREND),
    ("enriched_snapshots", reports_sql.ENRICHED_SNAPSHOTS),
    ("engagement_by_plan", reports_sql.ENGAGEMENT_BY_PLAN),
    ("at_risk_current", reports_sql.AT_RISK_CURRENT),
    ("tier_distribution", reports_sql.TIER_DISTRIBUTION),
    ("score_histogram", reports_sql.SCORE_HISTOGRAM),
    ("dashboard_counts", reports_sql.DASHBOARD_COUNTS),
    ("top_score_drops", reports_sql.TOP_SCORE_DROPS),
    ("member_lifetime_value", reports_sql.MEMBER_LIFETIME_VALUE),
    ("value_at_risk", reports_sql.VALUE_AT_RISK),
    ("member_drilldown", reports_sql.MEMBER_DRILLDOWN),
    ("population_summary", reports_sql.POPULATION_SUMMARY),
    ("cohort_signal_trend", reports_sql.COHORT_SIGNAL_TREND),
    ("cohort_momentum", reports_sql.COHORT_MOMENTUM),
    ("ground_truth_labels", reports_sql.GROUND_TRUTH_LABELS),
    ("confusion_counts", reports_sql.CONFUSION_COUNTS),
    ("detection_metrics", reports_sql.DETECTION_METRICS),
    ("dashboard_detection", reports_sql.DASHBOARD_DETECTION),
    ("best_detection_weeks", reports_sql.BEST_DETECTION_WEEKS),
    ("gate_diagnostics", reports_sql.GATE_DIAGNOSTICS),
    ("detection_intervals", reports_sql.DETECTION_INTERVALS),
    ("detection_vs_chance", reports_sql.DETECTION_VS_CHANCE),
    ("risk_gate", reports_sql.RISK_GATE),
    ("tier_buckets", reports_sql.TIER_BUCKETS),
    ("tag_cohort", reports_sql.TAG_COHORT),
    ("ordered_preview", reports_sql.ORDERED_PREVIEW),
    ("member_csv_roundtrip", reports_sql.MEMBER_CSV_ROUNDTRIP),
    ("iso_week_start", feeds_sql.ISO_WEEK_START),
    ("completed_week_range", feeds_sql.COMPLETED_WEEK_RANGE),
    ("normalize_metrics", feeds_sql.NORMALIZE_METRICS),
    ("scan_metric_log", feeds_sql.SCAN_METRIC_LOG),
    ("logged_sources", feeds_sql.LOGGED_SOURCES),
    ("pending_sources", feeds_sql.PENDING_SOURCES),
    ("event_demand_weekly", feeds_sql.EVENT_DEMAND_WEEKLY),
    ("search_interest_weekly", feeds_sql.SEARCH_INTEREST_WEEKLY),
    ("pageviews_weekly", feeds_sql.PAGEVIEWS_WEEKLY),
    ("external_metrics_wide", feeds_sql.EXTERNAL_METRICS_WIDE),
    ("ingest_metrics", feeds_sql.INGEST_STATUS),
    ("stream_metric_log", feeds_sql.NEW_METRIC_ROWS),
]

AT_RISK_NOW = ("WITH" + season_sql.SEASON_SNAPSHOTS.split("WITH", 1)[1].rsplit("SELECT", 1)[0]
               + """, dim AS (SELECT DISTINCT fan_id, plan_tier FROM members)
SELECT CAST(row_number() OVER (ORDER BY f.engagement_score ASC NULLS LAST, f.fan_id) AS INTEGER) AS position,
       f.fan_id, f.engagement_score, f.tier,
       CASE lower(trim(d.plan_tier)) WHEN 'standard' THEN 2000.0 WHEN 'premium' THEN 6000.0
            WHEN 'club' THEN 15000.0 END::DOUBLE
       * CASE f.tier WHEN 'Dormant' THEN 0.5 WHEN 'Cooling' THEN 2.0 WHEN 'Engaged' THEN 5.0
            WHEN 'Super Fan' THEN 8.0 END::DOUBLE * 0.5 AS clv
FROM flagged f LEFT JOIN dim d USING (fan_id)
WHERE f.at_risk AND f.week = (SELECT max(week) FROM flagged)
""")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_equals_sql(spark, data_root, folder, name, sql):
    tables = os.path.join(data_root, folder)
    actual = getattr(jobs, name)(spark, tables).toPandas()
    expected = duckdb_frame(sql or AT_RISK_NOW, tables)
    assert diff_frames(actual, expected) == []
