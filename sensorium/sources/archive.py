"""The hourly JSON Lines archive: one folder per generation, one JSON object per line.

Layout: ``<root>/generation=<yyyyMMddHH>/part-*``, so the whole archive also
reads as one dataset partitioned by generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.functions.payload import is_one_value
from sensorium.operators.spread import spread_by_size
from sensorium.schema import FLAT_COLUMNS, MISSING
from sensorium.sources.hot_table import list_children

_LINE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FLAT_COLUMNS])


def export_jsonl(rows: DataFrame, path: str) -> None:
    """Write the 22 columns of ``rows`` as JSON Lines to a new folder.

    Fails, changing nothing, if ``path`` exists. Spark's commit writes the
    ``_SUCCESS`` marker once every part file is in place.
    """
    rows.select(*FLAT_COLUMNS).write.mode("errorifexists").json(path)


def generation_of(path: Column) -> Column:
    """The integer generation segment of ``.../<generation>/part-NNNNN``."""
    return F.regexp_extract(path, r"(?:^|/)(?:generation=)?(\d+)/[^/]*$", 1).try_cast("long")


def line_is_object(line: Column) -> Column:
    """True when the whole line is exactly one JSON object."""
    return is_one_value(line) & F.coalesce(line.rlike(r"^\s*\{"), F.lit(False))


def parse_lines(lines: DataFrame, line: str = "line", path: str = "archive_path") -> DataFrame:
    """Archive lines as typed rows: the 22 columns, ``archive_path``, ``generation`` and ``readable``.

    Each column takes the same-named field as text, 'no_value' where absent or
    null; other fields (such as an old ``key``) are ignored.
    """
    parsed = F.from_json(F.col(line), _LINE_SCHEMA)
    df = lines.select(F.col(path).alias("archive_path"), F.col(line).alias("_line"),
                      line_is_object(F.col(line)).alias("readable"), parsed.alias("_row"))
    return df.select(*[F.coalesce(F.col("_row")[c], F.lit(MISSING)).alias(c) for c in FLAT_COLUMNS],
                     "archive_path", generation_of(F.col("archive_path")).alias("generation"),
                     "readable", F.col("_line").alias("line"))


def generation_folder(root: str, generation: int) -> str:
    return f"{root.rstrip('/')}/generation={int(generation)}"


def read_lines(spark: SparkSession, root: str, generations: list[int] | None = None) -> DataFrame:
    """Every line of every part file of the generations (default: all) under the archive root, with its file path."""
    folders = [f"{root.rstrip('/')}/generation=*"] if generations is None else [generation_folder(root, g) for g in generations]
    return (spark.read.text([f"{folder}/part-*" for folder in folders])
            .select(F.col("_metadata.file_path").alias("archive_path"), F.col("value").alias("line")))


def replace_generations(spark: SparkSession, root: str, kept: str, generations: list[int]) -> None:
    """Put the lines stored under ``kept``, by generation, in place of those of the archive's ``generations``.

    A generation of which nothing is kept becomes a folder with an empty file. Doing it again changes nothing.
    """
    full = {name for name in list_children(spark, kept) if name.startswith("generation=")}
    if full:
        (spark.read.schema("value string, generation bigint").text(kept)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("generation").text(root))
    for generation in generations:
        if f"generation={generation}" not in full:
            spark.createDataFrame([], "value string").write.mode("overwrite").text(generation_folder(root, generation))


def compact_archive(spark: SparkSession, root: str, staging: str, quarantine: str,
                    rows_per_file: int = 5_000_000) -> None:
    """Rewrite every archived generation as its distinct readable rows.

    Unreadable lines are kept in ``quarantine`` (a new folder) with the file they stood in. The distinct rows are
    written completely to ``staging`` (a new folder) too; only then does a dynamic-partition overwrite replace each
    generation folder of the archive, leaving generations it does not write untouched. A large generation is spread
    over several files by a hash of its rows.
    """
    lines = parse_lines(read_lines(spark, root))
    (lines.where(~F.col("readable")).select("archive_path", "generation", "line")
     .write.mode("errorifexists").parquet(quarantine))
    rows = lines.where("readable").where(F.col("generation").isNotNull()).select(*FLAT_COLUMNS, "generation").distinct()
    (spread_by_size(rows, ["generation"], rows_per_file).write.mode("errorifexists").partitionBy("generation").json(staging))
    schema = ", ".join(f"`{c}` string" for c in FLAT_COLUMNS) + ", generation bigint"
    (spark.read.schema(schema).json(staging)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("generation").json(root))
