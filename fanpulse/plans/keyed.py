"""Appending to keyed tables and CSV round trips of the member dimension.

Parquet has no key constraints, so an append first checks that the new rows
neither repeat a key among themselves nor collide with the stored table; it
then appends, or raises and writes nothing.  One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse import schemas
from fanpulse.plans.export import CSV_OPTIONS
from fanpulse.session import materialize, path_exists


class DuplicateKeyError(ValueError):
    """Raised when an append would store a key twice."""


def duplicate_keys(new_rows: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    """Key values that the append would store more than once, with their row counts."""
    rows = new_rows.select(*keys)
    if existing is not None:
        rows = rows.unionByName(existing.select(*keys))
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def append_keyed(spark: SparkSession, new_rows: DataFrame, path: str, keys: list[str],
                 schema=None) -> None:
    """Append rows to the Parquet table at ``path`` unless a key would repeat."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    existing = reader.parquet(path) if path_exists(spark, path) else None
    clashes = duplicate_keys(new_rows, existing, keys)
    if clashes.limit(1).count() > 0:
        raise DuplicateKeyError(f"append would repeat keys {keys}; first: {clashes.first()}")
    new_rows.write.mode("append").parquet(path)


def append_batches(rows: DataFrame, path: str, keys: list[str], batch: str | None = None) -> DataFrame:
    """Append each batch of rows whose keys are new and unrepeated; report every batch.

    Batches are the values of the key column ``batch`` (all rows are one batch
    without it), so no two batches share a key and all are checked in one pass.
    Returns batch, status (appended or rejected), duplicate_keys and rows_written.
    A rejected batch writes nothing.
    """
    spark = rows.sparkSession
    found = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_stored", F.lit(False))
    if path_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).select(*keys).distinct()
        found = found.join(stored.withColumn("_here", F.lit(True)), keys, "left").withColumn(
            "_stored", F.col("_here").isNotNull())
    name = F.col(batch) if batch else F.lit(None).cast("int")
    checked = materialize(found.groupBy(name.alias("batch")).agg(
        F.count_if((F.col("_rows") > 1) | F.col("_stored")).alias("duplicate_keys"), F.sum("_rows").alias("_rows")))
    good = checked.where("duplicate_keys = 0").select(F.col("batch").alias("_batch"))
    accepted = rows.join(good, F.col("_batch").eqNullSafe(name), "left_semi")
    accepted.write.mode("append").parquet(path)
    is_good = F.col("duplicate_keys") == 0
    return checked.select("batch", F.when(is_good, "appended").otherwise("rejected").alias("status"), "duplicate_keys",
                          F.when(is_good, F.col("_rows")).otherwise(F.lit(0)).alias("rows_written"))


def write_members_csv(members: DataFrame, path: str) -> None:
    """The member dimension as header-bearing CSV, replacing an earlier export."""
    members.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_members_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the member CSV back with the declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schemas.MEMBERS_RAW).csv(path)
