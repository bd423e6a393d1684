"""Small helpers for jobs that persist their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import job_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def persist_result(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` under the job's folder and return the stored copy.

    Reading the stored copy back cuts the lineage, so later actions on the
    result never recompute the job.
    """
    path = f"{job_dir(spark, job)}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)
