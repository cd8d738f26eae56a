"""Jobs over the shared hot table and its archive.

The stored table ``hot_rows`` is the hot table as last stored. Jobs that change
the table first copy it, rows and repeats as they are, into a new hot table under
the shared folder, then run the operation there and return what reading it back
gives, so the stored input is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import keys as K
from sensorium.operators import retention
from sensorium.operators.parse import number_value
from sensorium.operators.recovery import rebuild_hot_table
from sensorium.operators.withdrawal import withdraw
from sensorium.schema import DECLARED_METRICS, FLAT_COLUMNS
from sensorium.session import configure, scratch_path
from sensorium.sources import archive as A
from sensorium.sources.hot_table import HotTable
from sensorium.sources.tables import read_messages, read_table

DEFAULT_GENERATION = 2024030600


def hot_rows(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "hot_rows").select(*FLAT_COLUMNS, F.col("generation").cast("long"))


def copy_into_new_table(spark: SparkSession, rows: DataFrame, name: str) -> HotTable:
    """A new hot table under the shared folder holding ``rows`` exactly, repeats included."""
    table = HotTable(spark, scratch_path(spark, name))
    (rows.select(*FLAT_COLUMNS, K.content_key().alias("key"), F.col("generation").cast("long"))
     .write.mode("errorifexists").partitionBy("generation").parquet(table.path))
    return table


# ---- keys and distinct rows ------------------------------------------------------

def content_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row with its content key over the 22 values."""
    return hot_rows(spark, folder).withColumn("key", K.content_key())


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each generation holding each 22-value row once."""
    return K.dedup_rows(hot_rows(spark, folder)).select(*FLAT_COLUMNS, "generation")


def hot_generation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per generation: stored rows, distinct rows, leftover repeats and sensors."""
    rows = hot_rows(spark, folder).withColumn("key", K.content_key())
    per_key = rows.groupBy("generation", "key", "name").agg(F.count("*").alias("n"))
    return (per_key.groupBy("generation")
            .agg(F.sum("n").alias("stored"), F.count("*").alias("distinct_rows"),
                 F.countDistinct("name").alias("sensors"))
            .select("generation", "stored", "distinct_rows",
                    (F.col("stored") - F.col("distinct_rows")).alias("repeated"), "sensors"))


def pack_messages_frame(rows: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Pack distinct rows into replayable JSON-array messages per (generation, db_name).

    Without ``max_rows`` each group becomes one message, as large as a source
    database's rows in one hour. With ``max_rows`` a group is cut into parts of at
    most that many rows (a ``part`` column numbers them, by content key), so no
    task ever builds an unbounded message; ``rows`` is then the part's size.
    """
    distinct = rows.select("generation", *FLAT_COLUMNS).distinct()
    if max_rows is None:
        return (distinct.groupBy("generation", "db_name")
                .agg(F.count("*").alias("rows"),
                     F.to_json(F.collect_list(F.struct(*FLAT_COLUMNS))).alias("value")))
    keyed = distinct.withColumn("_k", K.content_key())
    parts = F.pmod(F.xxhash64("_k"), F.lit(1 << 30))
    counts = keyed.groupBy("generation", "db_name").agg(F.count("*").alias("_n"))
    keyed = (keyed.join(counts, ["generation", "db_name"])
             .withColumn("part", F.pmod(parts, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(max_rows))))))
    return (keyed.groupBy("generation", "db_name", "part")
            .agg(F.count("*").alias("rows"), F.to_json(F.collect_list(F.struct(*FLAT_COLUMNS))).alias("value")))


def pack_messages(spark: SparkSession, folder: str) -> DataFrame:
    return pack_messages_frame(hot_rows(spark, folder))


# ---- reading the table -----------------------------------------------------------

def scan_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Store the table, then open it by path from a separate session and read every row."""
    table = copy_into_new_table(spark, hot_rows(spark, folder), "scan")
    other = spark.newSession()
    configure(other)
    return HotTable(other, table.path).read()


def sql_hot(spark: SparkSession, folder: str, statement: str = "SELECT * FROM hot",
            args: dict | None = None) -> DataFrame:
    """Run a SQL statement over the hot table's 22-column view ``hot``."""
    hot_rows(spark, folder).select(*FLAT_COLUMNS).createOrReplaceTempView("hot")
    return spark.sql(statement, args=args) if args else spark.sql(statement)


def lookup_frame(rows: DataFrame, column: str = "name", eq: str | None = None,
                 lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Rows whose ``column`` equals ``eq`` exactly, or lies in [lo, hi] as text."""
    c = F.col(column)
    if eq is not None:
        return rows.where(c == F.lit(eq))
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return rows.where(cond)


def lookup_hot(spark: SparkSession, folder: str, column: str = "name", eq: str | None = "centre_wx_01",
               lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Equality or text-range lookup; the predicate reaches the Parquet scan."""
    return lookup_frame(hot_rows(spark, folder), column, eq, lo, hi).select(*FLAT_COLUMNS, "generation")


def numeric_range_lookup(spark: SparkSession, folder: str, column: str = "Temperature",
                         lo: float = -5.0, hi: float = 0.0) -> DataFrame:
    """Rows whose metric column is a plain decimal number within [lo, hi]."""
    v = number_value(F.col(column))
    return (hot_rows(spark, folder).where(v.isNotNull() & (v >= F.lit(lo)) & (v <= F.lit(hi)))
            .select(*FLAT_COLUMNS, "generation"))


def preview_frame(rows: DataFrame, n: int = 20) -> DataFrame:
    """``n`` distinct rows, chosen by smallest content key so reruns show the same rows."""
    keyed = rows.select(*FLAT_COLUMNS).withColumn("_k", K.content_key())
    return keyed.dropDuplicates(["_k"]).orderBy("_k").limit(n).select(*FLAT_COLUMNS)


def preview_hot(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return preview_frame(hot_rows(spark, folder), n)


# ---- changing the table -----------------------------------------------------------

def export_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Write every stored row as a JSON line to a new folder and read the lines back."""
    target = scratch_path(spark, "export")
    A.export_jsonl(hot_rows(spark, folder), target)
    return spark.read.schema(", ".join(f"`{c}` string" for c in FLAT_COLUMNS)).json(target)


def clear_hot(spark: SparkSession, folder: str, generations: list[int] | None = None) -> DataFrame:
    """Remove the chosen generations (default: all but the newest) and read the table back."""
    table = copy_into_new_table(spark, hot_rows(spark, folder), "clear")
    gens = table.generations()
    chosen = gens[:-1] if generations is None else generations
    table.clear(chosen)
    table.clear(chosen)
    return table.read_with_generation()


def hourly_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and clear every sealed generation; return rows exported per generation."""
    table = copy_into_new_table(spark, hot_rows(spark, folder), "rollover")
    archive_root = scratch_path(spark, "archive")
    return retention.rollover(table, archive_root)


def merge_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Restore readable archived rows into the hot table under their own generation."""
    table = copy_into_new_table(spark, hot_rows(spark, folder), "merge")
    lines = A.parse_lines(read_table(spark, folder, "archive_lines"))
    restored = lines.where("readable").where(F.col("generation").isNotNull()).select(*FLAT_COLUMNS, "generation")
    table.merge_rows(restored)
    return K.dedup_rows(table.read_with_generation()).select(*FLAT_COLUMNS, "generation")


def batch_merge_messages(spark: SparkSession, folder: str, generation: int = DEFAULT_GENERATION) -> DataFrame:
    """Merge the flat rows of all messages into the hot table under one generation."""
    from sensorium.plans.parsing import process_messages_frame

    table = copy_into_new_table(spark, hot_rows(spark, folder), "batch-merge")
    table.merge(process_messages_frame(read_messages(spark, folder)), generation)
    return K.dedup_rows(table.read_with_generation()).select(*FLAT_COLUMNS, "generation")


def hot_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each generation into few files of distinct rows, then read the table back."""
    table = copy_into_new_table(spark, hot_rows(spark, folder), "compact")
    table.compact(table.generations())
    return table.read_with_generation()


# ---- the archive ---------------------------------------------------------------

def archive_frame(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return A.parse_lines(read_table(spark, folder, "archive_lines"))


def archive_read(spark: SparkSession, folder: str) -> DataFrame:
    """Readable archive lines as typed rows; broken lines are quarantined to a side folder."""
    lines = archive_frame(spark, folder)
    quarantine = scratch_path(spark, "archive-quarantine")
    lines.where(~F.col("readable")).select("archive_path", "line").write.mode("errorifexists").parquet(quarantine)
    return lines.where("readable").select(*FLAT_COLUMNS, "archive_path", "generation")


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each archived generation as one set of distinct lines; report what changed.

    The stored lines are laid out as an archive under the shared folder, then
    compacted in place: the distinct rows are staged completely before any
    generation folder is replaced.
    """
    lines = archive_frame(spark, folder)
    root = scratch_path(spark, "archive")
    (lines.where(F.col("generation").isNotNull()).select(F.col("line").alias("value"), "generation")
     .write.mode("errorifexists").partitionBy("generation").text(root))
    A.compact_archive(spark, root, scratch_path(spark, "archive-staging"), scratch_path(spark, "archive-unreadable"))
    keyed = lines.withColumn("_k", F.when(F.col("readable"), K.content_key()))
    return (keyed.where(F.col("generation").isNotNull()).groupBy("generation")
            .agg(F.count("*").alias("lines"), F.sum(F.when(~F.col("readable"), 1).otherwise(0)).alias("bad_lines"),
                 F.countDistinct("_k").alias("distinct_rows"), F.countDistinct("archive_path").alias("files"))
            .select("generation", "lines", F.col("bad_lines").cast("long"), "distinct_rows", "files"))


def source_withdrawal(spark: SparkSession, folder: str, providers: tuple[str, ...] = ("volunteer",)) -> DataFrame:
    """Remove all stored data of providers who withdraw it, and report what each store and generation lost."""
    table = copy_into_new_table(spark, hot_rows(spark, folder), "withdrawal-hot")
    archive = scratch_path(spark, "withdrawal-archive")
    (read_table(spark, folder, "archive_lines")
     .select(F.col("line").alias("value"), A.generation_of(F.col("archive_path")).alias("generation"))
     .write.partitionBy("generation").text(archive))
    return withdraw(table, archive, list(providers), scratch_path(spark, "withdrawal"))


def hot_table_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every generation of a lost hot table from the topic and the ingest log, and read it back."""
    configure(spark)
    table = HotTable(spark, scratch_path(spark, "rebuilt"))
    rebuild_hot_table(read_messages(spark, folder), read_table(spark, folder, "ingest_commits"), table,
                      scratch_path(spark, "rebuilt-unreadable"))
    return table.read_with_generation()


def hot_archive_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored both in the hot table and in the archive, as an interrupted rollover leaves."""
    hot = (hot_rows(spark, folder).groupBy(*FLAT_COLUMNS).agg(F.min("generation").alias("hot_generation")))
    arch = (archive_frame(spark, folder).where("readable")
            .groupBy(*FLAT_COLUMNS).agg(F.min("generation").alias("archive_generation"),
                                        F.count("*").alias("archive_copies")))
    return hot.join(arch, FLAT_COLUMNS, "inner").select(*FLAT_COLUMNS, "hot_generation", "archive_generation",
                                                        "archive_copies")


def archive_restore_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Generations that the archive holds and the hot table lacks, with what a restore of each would read and add."""
    lines = archive_frame(spark, folder).where(F.col("generation").isNotNull())
    keyed = lines.withColumn("_k", F.when(F.col("readable"), K.content_key()))
    sizes = keyed.groupBy("generation").agg(
        F.countDistinct("archive_path").alias("files"), F.count("*").alias("lines"),
        F.count_if(~F.col("readable")).alias("bad_lines"), F.countDistinct("_k").alias("restore_rows"),
        F.sum(F.octet_length("line")).cast("bigint").alias("bytes"))
    return sizes.join(hot_rows(spark, folder).select("generation").distinct(), "generation", "left_anti")


def stored_metric_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric's sensors, readings and range per stored hour, over the archive and the hot table as one history.

    A row that an interrupted rollover left in both counts once.
    """
    columns = ["generation", *FLAT_COLUMNS]
    archived = archive_frame(spark, folder).where("readable").where(F.col("generation").isNotNull())
    history = hot_rows(spark, folder).select(*columns).unionByName(archived.select(*columns)).distinct()
    texts = history.unpivot(["generation", "name"], list(DECLARED_METRICS.values()), "metric", "text")
    numbers = texts.withColumn("value", number_value(F.col("text"))).where(F.col("value").isNotNull())
    return numbers.groupBy("generation", "metric").agg(
        F.countDistinct("name").alias("sensors"), F.count("*").alias("readings"), F.min("value").alias("min_value"),
        F.avg("value").alias("avg_value"), F.max("value").alias("max_value"))



# ---- independent SQL answers over the stored tables (DuckDB dialect), used by the tests ----

_COLS = ", ".join(FLAT_COLUMNS)

DEDUP_ROWS_SQL = f"SELECT DISTINCT {_COLS}, generation FROM hot_rows"

HOT_GENERATION_STATS_SQL = f"""
SELECT generation, sum(n) AS stored, count(*) AS distinct_rows, sum(n) - count(*) AS repeated,
       count(DISTINCT name) AS sensors
FROM (SELECT generation, {_COLS}, count(*) AS n FROM hot_rows GROUP BY ALL) GROUP BY generation
"""

SCAN_HOT_SQL = f"SELECT {_COLS} FROM hot_rows"

SQL_HOT_SQL = SCAN_HOT_SQL

LOOKUP_HOT_SQL = f"SELECT {_COLS}, generation FROM hot_rows WHERE name = 'centre_wx_01'"

NUMERIC_RANGE_LOOKUP_SQL = f"""
SELECT {_COLS}, generation FROM hot_rows
WHERE regexp_full_match(Temperature, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
  AND TRY_CAST(Temperature AS DOUBLE) BETWEEN -5.0 AND 0.0
"""

EXPORT_JSONL_SQL = SCAN_HOT_SQL

CLEAR_HOT_SQL = f"SELECT {_COLS}, generation FROM hot_rows WHERE generation = (SELECT max(generation) FROM hot_rows)"

HOURLY_ROLLOVER_SQL = f"""
SELECT generation, count(*) AS rows FROM (SELECT DISTINCT generation, {_COLS} FROM hot_rows)
WHERE generation < (SELECT max(generation) FROM hot_rows) GROUP BY generation
"""

HOT_TABLE_COMPACTION_SQL = DEDUP_ROWS_SQL

_ARCHIVE_ROWS = (
    "SELECT archive_path, CAST(regexp_extract(archive_path, '(\\d+)/[^/]*$', 1) AS BIGINT) AS generation, readable, "
    + ", ".join(f"CASE WHEN readable THEN coalesce(json_extract_string(line, '$.\"{c}\"'), 'no_value') END AS {c}"
                for c in FLAT_COLUMNS)
    + " FROM (SELECT archive_path, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"
    " AS readable FROM archive_lines)")

ARCHIVE_READ_SQL = f"""
SELECT {_COLS}, archive_path, generation FROM ({_ARCHIVE_ROWS}) WHERE readable
"""

ARCHIVE_COMPACTION_SQL = f"""
WITH a AS ({_ARCHIVE_ROWS})
SELECT generation, count(*) AS lines, count(*) FILTER (WHERE NOT readable) AS bad_lines,
       count(DISTINCT CASE WHEN readable THEN ({_COLS}) END) AS distinct_rows,
       count(DISTINCT archive_path) AS files
FROM a WHERE generation IS NOT NULL GROUP BY generation
"""

HOT_ARCHIVE_OVERLAP_SQL = f"""
WITH a AS (SELECT * FROM ({_ARCHIVE_ROWS}) WHERE readable),
h AS (SELECT {_COLS}, min(generation) AS hot_generation FROM hot_rows GROUP BY ALL),
x AS (SELECT {_COLS}, min(generation) AS archive_generation, count(*) AS archive_copies FROM a GROUP BY ALL)
SELECT {_COLS}, hot_generation, archive_generation, archive_copies FROM h JOIN x USING ({_COLS})
"""

MERGE_HOT_SQL = f"""
SELECT DISTINCT {_COLS}, generation FROM (
  SELECT {_COLS}, generation FROM hot_rows
  UNION ALL
  SELECT {_COLS}, generation FROM ({_ARCHIVE_ROWS}) WHERE readable AND generation IS NOT NULL)
"""
