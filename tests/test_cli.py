"""The command-line runner lists jobs and runs one."""

import os

from fanpulse.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "season_snapshots" in listed and "ingest_metrics" in listed


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "tiers")
    main(["tier_distribution", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
