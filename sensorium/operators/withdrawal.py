"""Removing a data provider's rows from the hot table and the archive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.sources import archive as A
from sensorium.sources.hot_table import HotTable, read_small_file, replace_small_file


def _prepare(hot: HotTable, archive_root: str, providers: list[str], folder: str) -> None:
    """Write to ``folder`` what each store holds, and the archive lines that stay and that are set aside."""
    spark = hot.spark
    gone = F.col("db_name").isin(providers)
    stored = hot.read_stored().groupBy("generation").agg(F.count_if(gone).alias("removed"))
    stored = stored.select(F.lit("hot").alias("store"), "generation", "removed", F.lit(0).cast("long").alias("set_aside"))
    archived = (A.parse_lines(A.read_lines(spark, archive_root)).groupBy("generation")
                .agg(F.count_if(F.col("readable") & gone).alias("removed"), F.count_if(~F.col("readable")).alias("set_aside"))
                .select(F.lit("archive").alias("store"), "generation", "removed", "set_aside"))
    stored.unionByName(archived).write.parquet(f"{folder}/counts")

    changed = _changed(spark.read.parquet(f"{folder}/counts"))
    if changed:
        lines = A.parse_lines(A.read_lines(spark, archive_root, changed))
        (lines.where(~F.col("readable")).select("archive_path", "generation", "line").write.parquet(f"{folder}/unreadable"))
        (lines.where(F.col("readable") & ~gone).select(F.col("line").alias("value"), "generation")
         .write.partitionBy("generation").text(f"{folder}/kept"))


def _changed(counts: DataFrame) -> list[int]:
    """Archived generations that lose lines."""
    lost = counts.where((F.col("store") == "archive") & (F.col("removed") + F.col("set_aside") > 0))
    return sorted(row[0] for row in lost.select("generation").collect())


def withdraw(hot: HotTable, archive_root: str, providers: list[str], job: str) -> DataFrame:
    """Remove every stored row whose ``db_name`` is one of ``providers``, and report what each store lost.

    All other rows and lines stay as they are, copies included. Archive lines that can't be read may hold withdrawn data,
    so they leave the archive for the table ``unreadable`` under ``job``, with the path of their file.

    Nothing stored is replaced before all that takes its place is written under ``job``, a folder for this withdrawal
    alone. After a stop, the same call completes the removal and gives the same report. Only generations that lose
    something are rewritten. One row comes back for each ``store`` and ``generation``: rows ``removed``, lines
    ``set_aside`` and rows ``kept``, the last counted in the stores afterwards.
    """
    spark = hot.spark
    prepared = read_small_file(spark, f"{job}/_prepared")
    if prepared is None:
        prepared = f"{job}/{uuid.uuid4().hex}"
        _prepare(hot, archive_root, providers, prepared)
        replace_small_file(spark, f"{job}/_prepared", prepared)
    counts = spark.read.parquet(f"{prepared}/counts")

    hot.remove(F.col("db_name").isin(providers))
    changed = _changed(counts)
    if changed:
        A.replace_generations(spark, archive_root, f"{prepared}/kept", changed)

    left = hot.read_stored().select(F.lit("hot").alias("store"), "generation")
    lines = A.read_lines(spark, archive_root).select(
        F.lit("archive").alias("store"), A.generation_of(F.col("archive_path")).alias("generation"))
    left = left.unionByName(lines).groupBy("store", "generation").agg(F.count("*").alias("kept"))
    return counts.join(left, ["store", "generation"], "left").select(
        "store", "generation", "removed", "set_aside", F.coalesce("kept", F.lit(0)).alias("kept"))
