"""Readers for the stored Parquet tables of a sensor data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("sensor_messages", "api_responses", "backfill_ranges", "hot_rows", "archive_lines",
          "fault_labels", "metric_catalog")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a table with fewer input splits than task slots one partition per slot.

    Parsing a payload is CPU-heavy and narrow, so a small table stored in one row
    group would otherwise be parsed by a single task. Large inputs already have
    more splits than slots and pass unchanged, without a shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The topic dump ``sensor_messages``, spread over the available task slots."""
    return spread(read_table(spark, folder, "sensor_messages"))
