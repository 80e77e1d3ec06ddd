"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import atexit
import contextlib
import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "fanpulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        # Otherwise Spark's own default holds, which adaptive execution coalesces.
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL setting the jobs depend on, UTC time, to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", DEFAULT_CONF["spark.sql.session.timeZone"])


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh local folder.  On a cluster
    a missing setting is an error: executors would each write to their own disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="fanpulse-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one job's outputs."""
    base = shared_dir(spark)
    return os.path.join(base, "fanpulse-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    files, location = _storage(spark, path)
    return files.exists(location)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run and needs no more."""
    files, location = _storage(spark, path)
    files.delete(location, True)


class _Stages(threading.local):
    """Intermediate tables of this thread that still exist."""
    def __init__(self):
        self.made: list[tuple] = []


_stages = _Stages()


def _remove(made: list[tuple]) -> None:
    while made:
        files, location = made.pop()
        # At exit the JVM may be gone; then the folder stays in the shared folder.
        with contextlib.suppress(Exception):
            files.delete(location, True)


atexit.register(_remove, _stages.made)


@contextlib.contextmanager
def temporary_stages():
    """Remove the intermediate tables made inside, once their results are written elsewhere."""
    outer, _stages.made = _stages.made, []
    try:
        yield
    finally:
        _remove(_stages.made)
        _stages.made = outer


def materialize(df):
    """Write an intermediate result once to the shared folder and read it back.

    Used where one result feeds several branches of a plan (which would
    otherwise recompute it per branch) and to cut a long lineage, so a lost
    executor does not replay it.  The result is a Parquet table in a new
    folder below ``spark.checkpoint.dir``; columnar, compressed and prunable,
    it is cheaper to write and read than a row checkpoint.  The folder is removed
    when the program ends, or with the ``temporary_stages`` block around it.
    """
    return materialize_removable(df)[0]


def materialize_removable(df):
    """Like ``materialize``, with a function that removes the table as soon as nothing reads it any more."""
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "fanpulse-stages", uuid.uuid4().hex)
    made, stage = _stages.made, _storage(spark, path)
    made.append(stage)

    def remove() -> None:
        made.remove(stage)
        remove_written(spark, path)

    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), remove
