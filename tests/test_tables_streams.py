"""Writes, reruns, incremental weeks, exports, publishing and streams."""

import os

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from fanpulse.operators.reports import sample_members
from fanpulse.plans import export, ingest, publish
from fanpulse.sources import tables as src
from fanpulse.streaming.metric_stream import run_metric_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_export_round_trip_and_partial_rewrite(spark, data_root, scratch):
    snaps = src.read_snapshots(spark, os.path.join(data_root, "odd"))
    path = os.path.join(scratch, "csv")
    export.export_weekly_snapshots(snaps, path)
    typed = snaps.withColumn("at_risk", F.col("at_risk").cast("boolean"))
    assert _rows(export.read_weekly_export(spark, path)) == _rows(typed)
    export.export_weekly_snapshots(snaps.where("week = 3"), path)
    assert _rows(export.read_weekly_export(spark, path)) == _rows(typed)
    header = [f for f in os.listdir(os.path.join(path, "week=3")) if f.endswith(".csv")][0]
    with open(os.path.join(path, "week=3", header)) as fh:
        assert fh.readline().strip() == "fan_id,engagement_score,tier,at_risk"


def test_publish_twice_does_not_accumulate(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    members, snaps = src.read_members(spark, d), src.read_snapshots(spark, d)
    publish.publish_tables(spark, members, snaps, scratch, namespace="fp_test")
    counts = {r.table_name: r.row_count for r in
              publish.publish_tables(spark, members, snaps, scratch, namespace="fp_test").collect()}
    assert counts == {"fans": members.select("fan_id").distinct().count(), "weekly_snapshots": snaps.count()}
    assert spark.table("fp_test.v_at_risk_current").count() == snaps.where(
        F.col("week") == snaps.agg(F.max("week")).first()[0]).where("at_risk = 1").count()


def test_readers_find_the_old_rows_until_the_new_ones_are_complete(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS fp_switch")
    old, new = spark.range(3), spark.range(10, 15)
    publish.switch_table(spark, "fp_switch.numbers", old, os.path.join(scratch, "a"))
    running = spark.table("fp_switch.numbers")

    # The table still shows the old rows after the new ones are written, until it is switched.
    new.write.parquet(os.path.join(scratch, "half-done"))
    assert _rows(spark.table("fp_switch.numbers")) == _rows(old)
    publish.switch_table(spark, "fp_switch.numbers", new, os.path.join(scratch, "b"))
    assert _rows(spark.table("fp_switch.numbers")) == _rows(new)
    assert _rows(running) == _rows(old)
    wider = new.withColumn("name", F.lit("x"))
    publish.switch_table(spark, "fp_switch.numbers", wider, os.path.join(scratch, "c"))
    assert _rows(spark.table("fp_switch.numbers")) == _rows(wider)


def test_ingest_twice_appends_nothing_the_second_time(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    landing, log_text = src.read_feed_landing(spark, d), src.read_metric_log_text(spark, d)
    log_path = os.path.join(scratch, "log")
    first = ingest.ingest_metrics(spark, landing, log_text, log_path)
    written = first.agg(F.sum("rows_written")).first()[0]
    assert ingest.read_metric_log(spark, log_path).count() == written
    second = ingest.ingest_metrics(spark, landing, log_text, log_path)
    assert second.agg(F.sum("rows_written")).first()[0] == 0
    assert ingest.read_metric_log(spark, log_path).count() == written


def _land_in_files(df, order_col, folder, parts):
    """Split a table into Parquet files that land in order of ``order_col``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        table = ranked.where(F.col("_part") == i).drop("_part").toArrow()
        pq.write_table(table, os.path.join(folder, f"landing-{i:03d}.parquet"))


def test_metric_stream_equals_batch_ingest(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    landing_df = src.read_feed_landing(spark, d)
    log_text = src.read_metric_log_text(spark, d)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land_in_files(landing_df, "landed_at", landing, 6)
    streamed = run_metric_stream(spark, landing, log_text, os.path.join(scratch, "log"),
                                 os.path.join(scratch, "ckpt"), files_per_batch=1)
    batch_log = os.path.join(scratch, "batch_log")
    ingest.ingest_metrics(spark, landing_df, log_text, batch_log)
    assert _rows(streamed) == _rows(ingest.read_metric_log(spark, batch_log))
    assert streamed.groupBy("week_start_date", "source", "metric_name").count() \
        .where("count > 1").count() == 0


def test_sample_is_seeded_sized_and_partition_independent(spark, data_root):
    snaps = src.read_snapshots(spark, os.path.join(data_root, "sf0.001"))
    a = {r.fan_id for r in sample_members(snaps, n=5, seed=7).collect()}
    b = {r.fan_id for r in sample_members(snaps.repartition(7), n=5, seed=7).collect()}
    c = {r.fan_id for r in sample_members(snaps, n=5, seed=8).collect()}
    assert a == b and len(a) == 5 and a != c
    total = snaps.select("fan_id").distinct().count()
    assert sample_members(snaps, n=total + 10, seed=1).count() == total


def test_append_keyed_refuses_repeated_keys(spark, scratch):
    import pytest
    from fanpulse.plans.keyed import DuplicateKeyError, append_keyed
    path = os.path.join(scratch, "keyed")
    first = spark.createDataFrame([(1, 1, 10.0), (1, 2, 20.0)], "fan_id long, week int, s double")
    append_keyed(spark, first, path, ["fan_id", "week"])
    with pytest.raises(DuplicateKeyError):
        append_keyed(spark, spark.createDataFrame([(1, 2, 99.0)], first.schema), path, ["fan_id", "week"])
    with pytest.raises(DuplicateKeyError):
        append_keyed(spark, spark.createDataFrame([(2, 1, 1.0), (2, 1, 1.0)], first.schema), path,
                     ["fan_id", "week"])
    append_keyed(spark, spark.createDataFrame([(2, 1, 5.0)], first.schema), path, ["fan_id", "week"])
    assert spark.read.parquet(path).count() == 3


def test_published_views_equal_the_reports(spark, data_root, scratch):
    from fanpulse.operators import reports
    d = os.path.join(data_root, "odd")
    members, snaps = src.read_members(spark, d), src.read_snapshots(spark, d)
    publish.publish_tables(spark, members, snaps, scratch, namespace="fp_views")
    assert _rows(spark.table("fp_views.v_engagement_trend")) == _rows(reports.score_trend(snaps))
    assert _rows(spark.table("fp_views.v_tier_by_plan")) == _rows(reports.engagement_by_plan(snaps, members))
    assert _rows(spark.table("fp_views.v_at_risk_current")) == _rows(
        reports.at_risk_current(snaps, members).select("fan_id", "engagement_score", "tier"))
