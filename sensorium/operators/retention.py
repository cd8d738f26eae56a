"""Hourly rollover of the hot table into the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators.keys import content_key
from sensorium.schema import FLAT_COLUMNS
from sensorium.sources.archive import generation_folder, generation_of
from sensorium.sources.hot_table import HotTable, has_data_files


def sealed_generations(hot: HotTable) -> list[int]:
    """All stored generations except the newest, which may still receive rows."""
    gens = hot.generations()
    return gens[:-1]


def rollover(hot: HotTable, archive_root: str, generations: list[int] | None = None) -> DataFrame:
    """Archive each sealed generation to its own folder under ``archive_root``, then clear it.

    Per generation: rows that its folder lacks are added, be it new, left by a failed
    export or rewritten since; only then is the generation cleared. A failure at any
    point leaves the hot table untouched for every generation not yet exported, and
    a rerun finishes the work. Returns (generation, rows) for the generations
    handled, rows being the distinct rows exported.
    """
    spark = hot.spark
    gens = sealed_generations(hot) if generations is None else list(generations)
    done = []
    for g in gens:
        target = generation_folder(archive_root, g)
        rows = hot.read_stored().where(F.col("generation") == F.lit(g)).dropDuplicates(["key"])
        if has_data_files(spark, target):
            stored = archived_rows(spark, archive_root, g).select(content_key().alias("key"))
            late = rows.join(stored, "key", "left_anti").select(*FLAT_COLUMNS)
            if not late.isEmpty():
                late.write.mode("append").json(target)
        else:
            rows.select(*FLAT_COLUMNS).write.mode("append").json(target)
        hot.clear([g])
        done.append(g)
    counts = [(g,) for g in done]
    if not counts:
        return spark.createDataFrame([], "generation bigint, rows bigint")
    exported = spark.read.schema(", ".join(f"`{c}` string" for c in FLAT_COLUMNS)).json(
        [generation_folder(archive_root, g) for g in done]).withColumn("_f", F.col("_metadata.file_path"))
    return (exported.select(generation_of(F.col("_f")).alias("generation"))
            .groupBy("generation").agg(F.count("*").alias("rows")))


def archived_rows(spark: SparkSession, archive_root: str, generation: int) -> DataFrame:
    """The rows of one archived generation folder."""
    return spark.read.schema(", ".join(f"`{c}` string" for c in FLAT_COLUMNS)).json(
        generation_folder(archive_root, generation))
