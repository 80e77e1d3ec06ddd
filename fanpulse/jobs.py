"""Ready-to-run jobs: each reads the source tables of a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
Parquet tables members, signals, snapshots, feed_landing and metric_log.
Jobs that write (snapshot tables, exports, the metric log, published tables)
write below a new folder inside the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse import schemas
from fanpulse.operators import churn, feeds, quality, reports, scoring, segments, stats, validation
from fanpulse.plans import backtest, export, ingest, models, publish, retention, revisions, season, summary
from fanpulse.session import apply_job_conf, materialize, new_run_dir
from fanpulse.sources import tables as src


def _prepare(spark: SparkSession) -> None:
    apply_job_conf(spark)


# ---- scoring -------------------------------------------------------------

def trailing_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal rows expanded into the target weeks whose window holds them."""
    _prepare(spark)
    return scoring.trailing_window_rows(src.read_signals(spark, tables_dir))


def recency_weighted_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency-weighted signal means per member and week."""
    _prepare(spark)
    return scoring.recency_weighted_avg(src.read_signals(spark, tables_dir))


def percentile_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly population percentile ranks of the signal means."""
    _prepare(spark)
    means = materialize(scoring.recency_weighted_avg(src.read_signals(spark, tables_dir)))
    return scoring.percentile_ranks(means)


def engagement_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement score and tier per member and week."""
    _prepare(spark)
    return scoring.engagement_scores(src.read_signals(spark, tables_dir))


def season_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **rule) -> DataFrame:
    """Score the whole season, write quarantine and snapshot tables, return the snapshots.

    ``rule`` takes window, decline_weeks and risk_percentile.
    """
    _prepare(spark)
    return season.run_season(spark, src.read_signals(spark, tables_dir),
                             out_dir or new_run_dir(spark, "season"), **rule)


def advance_week(spark: SparkSession, tables_dir: str, table: str | None = None, **rule) -> DataFrame:
    """Score the latest valid week alone and write it into the snapshot table at ``table``."""
    _prepare(spark)
    signals = src.read_signals(spark, tables_dir)
    week = signals.where(scoring.valid_week(F.col("week"))).agg(F.max("week")).first()[0]
    table = table or os.path.join(new_run_dir(spark, "advance"), "snapshots")
    if week is None:
        return spark.createDataFrame([], schemas.SNAPSHOTS)
    return season.advance_week(spark, signals, table, int(week), **rule)


def signal_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal rows set aside because their week is missing or below 1."""
    _prepare(spark)
    return quality.signal_quarantine(src.read_signals(spark, tables_dir))


# ---- churn rule ----------------------------------------------------------

def churn_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn flag recomputed for every stored member-week."""
    _prepare(spark)
    return churn.churn_flags(src.read_snapshots(spark, tables_dir))


def decline_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored member-weeks whose score fell strictly three weeks running."""
    _prepare(spark)
    snaps = src.read_snapshots(spark, tables_dir).select("fan_id", "week", "engagement_score")
    return churn.decline_streak(snaps).select("fan_id", "week", "declining")


def risk_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 25th percentile of each week's stored scores."""
    _prepare(spark)
    return churn.risk_threshold(src.read_snapshots(spark, tables_dir))


def risk_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn-risk episodes per member, from the first flag until the score recovers."""
    _prepare(spark)
    return churn.risk_episodes(materialize(scoring.engagement_scores(src.read_signals(spark, tables_dir))))


def scorer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiers and flags of the stored snapshots against freshly scored ones, per week."""
    _prepare(spark)
    return revisions.scorer_comparison(src.read_snapshots(spark, tables_dir),
                                       season.score_season(src.read_signals(spark, tables_dir)))


def snapshot_revisions(spark: SparkSession, tables_dir: str, grace_days: int = 7) -> DataFrame:
    """How late and restated signals change each week's published tiers and flags."""
    _prepare(spark)
    return revisions.snapshot_revisions(src.read_signals(spark, tables_dir),
                                        src.read_table(spark, tables_dir, "season_calendar"), grace_days)


# ---- learned models and outreach ------------------------------------------

def churn_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned probability that each member is churning, per week."""
    _prepare(spark)
    return models.churn_classifier(src.read_signals(spark, tables_dir), src.read_members(spark, tables_dir))


def churn_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The churn classifier beside the churn rule on members held out of learning, per week."""
    _prepare(spark)
    return models.churn_model_comparison(src.read_signals(spark, tables_dir), src.read_members(spark, tables_dir))


def purchase_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected purchases of every member in the next four weeks, with a backtest on the last four."""
    _prepare(spark)
    return models.purchase_forecast(src.read_signals(spark, tables_dir))


def member_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behavioural segment of every member in the latest week."""
    _prepare(spark)
    return segments.member_segments(src.read_signals(spark, tables_dir))


def decline_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each signal contributed to the falling score behind every churn-risk flag."""
    _prepare(spark)
    return retention.decline_drivers(src.read_signals(spark, tables_dir))


def detection_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks from the start of a decline to the first churn-risk flag, over the labelled cohort."""
    _prepare(spark)
    return retention.detection_delay(season.score_season(src.read_signals(spark, tables_dir)),
                                     src.read_members(spark, tables_dir))


def lapsed_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members who are no longer scored because their signals stopped, with their last standing."""
    _prepare(spark)
    signals = src.read_signals(spark, tables_dir)
    return retention.lapsed_members(signals, season.score_season(signals), src.read_members(spark, tables_dir))


# ---- members and data quality ---------------------------------------------

def member_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per member."""
    _prepare(spark)
    return quality.member_dimension(src.read_members(spark, tables_dir))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys and rows of unknown members."""
    _prepare(spark)
    return quality.key_violations(src.read_members(spark, tables_dir),
                                  src.read_snapshots(spark, tables_dir),
                                  src.read_signals(spark, tables_dir))


# ---- reports -------------------------------------------------------------

def typed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.typed_snapshots(src.read_snapshots(spark, tables_dir))


def latest_week_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.latest_week_rows(src.read_snapshots(spark, tables_dir))


def score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.score_trend(src.read_snapshots(spark, tables_dir))


def enriched_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.enriched_snapshots(src.read_snapshots(spark, tables_dir),
                                      src.read_members(spark, tables_dir))


def engagement_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.engagement_by_plan(src.read_snapshots(spark, tables_dir),
                                      src.read_members(spark, tables_dir))


def at_risk_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.at_risk_current(src.read_snapshots(spark, tables_dir),
                                   src.read_members(spark, tables_dir))


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.tier_distribution(src.read_snapshots(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.score_histogram(src.read_snapshots(spark, tables_dir))


def dashboard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.dashboard_counts(src.read_snapshots(spark, tables_dir))


def top_score_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.top_score_drops(src.read_snapshots(spark, tables_dir))


def member_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.member_lifetime_value(src.read_snapshots(spark, tables_dir),
                                         src.read_members(spark, tables_dir))


def value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.value_at_risk(src.read_snapshots(spark, tables_dir),
                                 src.read_members(spark, tables_dir))


def member_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend of the cohort members: every member flagged in the planted cohort.

    A user picks the members; run as a job, the pick is the labelled cohort.
    """
    _prepare(spark)
    members = src.read_members(spark, tables_dir)
    picked = quality.member_keys(members).where(F.col("is_planted_churn")).select("fan_id")
    return reports.member_drilldown(src.read_snapshots(spark, tables_dir), members, picked)


def population_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.population_summary(src.read_members(spark, tables_dir),
                                      src.read_snapshots(spark, tables_dir),
                                      src.read_signals(spark, tables_dir))


def sample_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.sample_members(src.read_snapshots(spark, tables_dir), n=8, seed=42)


def cohort_signal_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.cohort_signal_trend(src.read_signals(spark, tables_dir),
                                       src.read_members(spark, tables_dir))


def cohort_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return reports.cohort_momentum(src.read_snapshots(spark, tables_dir),
                                   src.read_members(spark, tables_dir))


# ---- validation and statistics --------------------------------------------

def ground_truth_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return validation.ground_truth_labels(src.read_snapshots(spark, tables_dir),
                                          src.read_members(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return validation.confusion_counts(src.read_snapshots(spark, tables_dir),
                                       src.read_members(spark, tables_dir))


def detection_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return validation.detection_metrics(src.read_snapshots(spark, tables_dir),
                                        src.read_members(spark, tables_dir))


def dashboard_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return validation.dashboard_detection(src.read_snapshots(spark, tables_dir),
                                          src.read_members(spark, tables_dir))


def best_detection_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    metrics = validation.detection_metrics(src.read_snapshots(spark, tables_dir),
                                           src.read_members(spark, tables_dir))
    return validation.best_detection_weeks(metrics)


def gate_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return validation.gate_diagnostics(src.read_snapshots(spark, tables_dir),
                                       src.read_members(spark, tables_dir))


def cohort_rank_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return stats.cohort_rank_test(src.read_snapshots(spark, tables_dir),
                                  src.read_members(spark, tables_dir))


def detection_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return stats.detection_intervals(src.read_snapshots(spark, tables_dir),
                                     src.read_members(spark, tables_dir))


def detection_vs_chance(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return stats.detection_vs_chance(src.read_snapshots(spark, tables_dir),
                                     src.read_members(spark, tables_dir))


def season_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return summary.season_validation_summary(src.read_snapshots(spark, tables_dir),
                                             src.read_members(spark, tables_dir))


# ---- backtests -----------------------------------------------------------

def inject_decline(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return backtest.inject_decline(src.read_signals(spark, tables_dir),
                                   src.read_members(spark, tables_dir))


def injected_decline_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return backtest.injected_decline_backtest(src.read_signals(spark, tables_dir),
                                              src.read_members(spark, tables_dir))


def rule_parameter_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return backtest.rule_parameter_sweep(src.read_signals(spark, tables_dir),
                                         src.read_members(spark, tables_dir))


# ---- tables and exports ----------------------------------------------------

def publish_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish members and snapshots with the three reporting views; return row counts."""
    _prepare(spark)
    location = new_run_dir(spark, "warehouse")
    return publish.publish_tables(spark, src.read_members(spark, tables_dir),
                                  src.read_snapshots(spark, tables_dir), location)


def export_weekly_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export one CSV folder per week; return the rows written per week."""
    _prepare(spark)
    path = os.path.join(new_run_dir(spark, "export"), "weekly_snapshots_csv")
    export.export_weekly_snapshots(src.read_snapshots(spark, tables_dir), path)
    return export.export_counts(spark, path)


# ---- external metrics --------------------------------------------------------

def scan_metric_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return feeds.scan_metric_log(src.read_metric_log_text(spark, tables_dir))


def logged_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return feeds.logged_sources(feeds.scan_metric_log(src.read_metric_log_text(spark, tables_dir)))


def pending_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    log = feeds.scan_metric_log(src.read_metric_log_text(spark, tables_dir))
    return feeds.pending_sources(src.read_feed_landing(spark, tables_dir), log)


def event_demand_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return feeds.event_demand_weekly(src.read_feed_landing(spark, tables_dir))


def search_interest_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return feeds.search_interest_weekly(src.read_feed_landing(spark, tables_dir))


def pageviews_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return feeds.pageviews_weekly(src.read_feed_landing(spark, tables_dir))


def external_metrics_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    _prepare(spark)
    return feeds.external_metrics_wide(
        feeds.scan_metric_log(src.read_metric_log_text(spark, tables_dir)))


def ingest_metrics(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                   raise_on_failure: bool = False) -> DataFrame:
    """Fold the landed payloads into the metric log at ``log_path``; report each week and source."""
    _prepare(spark)
    log_path = log_path or os.path.join(new_run_dir(spark, "metric-log"), "metric_log")
    return ingest.ingest_metrics(spark, src.read_feed_landing(spark, tables_dir),
                                 src.read_metric_log_text(spark, tables_dir), log_path, raise_on_failure)


def demand_by_season_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members' mean behaviour beside the external demand metrics of every season week."""
    _prepare(spark)
    log = feeds.scan_metric_log(src.read_metric_log_text(spark, tables_dir))
    landed = feeds.new_metric_rows(materialize(feeds.parse_landings(src.read_feed_landing(spark, tables_dir))), log)
    external = feeds.external_metrics_wide(log.unionByName(landed.select(*log.columns)))
    return reports.demand_by_season_week(src.read_signals(spark, tables_dir),
                                         src.read_table(spark, tables_dir, "season_calendar"), external)


# ---- streams -------------------------------------------------------------------

def stream_season_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the snapshot stream over the landed signal files; return the snapshot table."""
    from fanpulse.streaming.season_stream import run_season_stream
    _prepare(spark)
    run = new_run_dir(spark, "season-stream")
    return run_season_stream(spark, src.table_path(tables_dir, "signals"),
                             os.path.join(run, "state"), os.path.join(run, "checkpoint"))


def stream_metric_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the metric stream over the landed feed files; return the rows it appended."""
    from fanpulse.streaming.metric_stream import run_metric_stream
    _prepare(spark)
    run = new_run_dir(spark, "metric-stream")
    return run_metric_stream(spark, src.table_path(tables_dir, "feed_landing"),
                             src.read_metric_log_text(spark, tables_dir),
                             os.path.join(run, "metric_log"), os.path.join(run, "checkpoint"))


# ---- approximate variants and the flagship ---------------------------------------

def approx_risk_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate weekly 25th percentile of stored scores from mergeable sketches."""
    _prepare(spark)
    return churn.approx_risk_threshold(src.read_snapshots(spark, tables_dir))


def approx_engagement_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement scores with sketch-based approximate population ranks."""
    _prepare(spark)
    return scoring.approx_engagement_scores(src.read_signals(spark, tables_dir))


def at_risk_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the season from raw signals, then list the latest week's at-risk members."""
    _prepare(spark)
    scored = materialize(season.score_season(src.read_signals(spark, tables_dir)))
    return reports.at_risk_current(scored, src.read_members(spark, tables_dir))


def delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal rows per season week by how many weeks late they were delivered."""
    _prepare(spark)
    return quality.delivery_lateness(src.read_signals(spark, tables_dir),
                                     src.read_table(spark, tables_dir, "season_calendar"))


def append_keyed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append members and weekly snapshots to keyed tables below ``out_dir``; report every batch."""
    from fanpulse.plans import keyed
    _prepare(spark)
    out_dir = out_dir or new_run_dir(spark, "keyed")
    fans = keyed.append_batches(src.read_members(spark, tables_dir), os.path.join(out_dir, "fans"), ["fan_id"])
    weekly = keyed.append_batches(src.read_snapshots(spark, tables_dir), os.path.join(out_dir, "weekly_snapshots"),
                                  ["fan_id", "week"], "week")
    return (fans.select(F.lit("fans").alias("table_name"), "*")
            .unionByName(weekly.select(F.lit("weekly_snapshots").alias("table_name"), "*"))
            .withColumnRenamed("batch", "week"))


def signal_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member-weeks delivered more than once with different signal values."""
    _prepare(spark)
    return quality.signal_restatements(src.read_signals(spark, tables_dir))


# ---- operator-level jobs ---------------------------------------------------------

def risk_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored score sits at or below its week's 25th percentile."""
    _prepare(spark)
    return churn.stored_risk_gate(src.read_snapshots(spark, tables_dir))


def tier_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier of each stored score by the bands, beside the stored tier."""
    _prepare(spark)
    return reports.tier_buckets(src.read_snapshots(spark, tables_dir))


def tag_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal rows labelled Planted Churn or Everyone Else."""
    _prepare(spark)
    return reports.tag_cohort(src.read_signals(spark, tables_dir), src.read_members(spark, tables_dir))


def ordered_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten weekly plan segments with the lowest mean score."""
    _prepare(spark)
    report = reports.engagement_by_plan(src.read_snapshots(spark, tables_dir),
                                        src.read_members(spark, tables_dir))
    return reports.ordered_preview(report, ["avg_engagement_score", "week", "plan_tier"], n=10)


def iso_week_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing's labelled date with the Monday of its ISO week."""
    _prepare(spark)
    return feeds.iso_week_start(src.read_feed_landing(spark, tables_dir))


def completed_week_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last completed week before each landing, as yyyyMMdd bounds."""
    _prepare(spark)
    return feeds.completed_week_range(src.read_feed_landing(spark, tables_dir))


def normalize_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly event demand, search interest and page views reshaped into long metric rows."""
    _prepare(spark)
    landing = src.read_feed_landing(spark, tables_dir)
    demand = feeds.normalize_metrics(feeds.event_demand_weekly(landing), "seatgeek",
                                     ["avg_event_popularity", "avg_event_score"])
    interest = feeds.normalize_metrics(feeds.search_interest_weekly(landing), "google_trends", ["search_interest_score"])
    views = feeds.normalize_metrics(feeds.pageviews_weekly(landing), "wikipedia_pageviews", ["pageview_count"])
    return demand.unionByName(interest).unionByName(views)


def member_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the member table as CSV and read it back with the declared schema."""
    from fanpulse.plans import keyed
    _prepare(spark)
    path = os.path.join(new_run_dir(spark, "members-csv"), "members")
    keyed.write_members_csv(src.read_members(spark, tables_dir), path)
    return keyed.read_members_csv(spark, path)
