"""The shared hot table: flat sensor rows, one per content key per generation.

Layout: a Parquet directory partitioned by ``generation`` (the ingest hour,
``yyyyMMddHH``). Each file holds the 22 flat columns and the content ``key``.
Any application can open it by path; files are listed afresh on every read, and a
directory that was never written reads as an empty table with the 22 columns.

Writes go through Spark only:

* ``merge`` anti-joins a batch against the keys already stored in the target
  generations and appends the rest, so replays and retries add nothing;
* ``clear`` empties generations, which leaves the table readable and writable;
* ``compact`` writes the distinct rows of generations to a new version folder. A small pointer file says which version
  of a generation counts; replacing it is one rename, so a reader finds the old rows or the new ones, never none.

One writer at a time is assumed; readers need no care.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.operators.keys import content_key
from sensorium.operators.spread import spread_by_size
from sensorium.schema import FLAT_COLUMNS

STORED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FLAT_COLUMNS]
                             + [T.StructField("key", T.StringType()),
                                T.StructField("generation", T.LongType())])

#: Columns whose row groups get a bloom filter when a generation is rewritten, and the distinct values it is made for.
LOOKUP_COLUMNS = ("name", "coordinates", "source_name", "db_name")
BLOOM_VALUES = 20_000

_NO_VALUES = ", ".join(f"CAST(NULL AS STRING) AS `{c}`" for c in [*FLAT_COLUMNS, "key"])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, None if there is no such file."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Put ``text`` in place of a small file at once: it is written beside it and renamed over it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    beside = f"{path}-{uuid.uuid4().hex}"
    fs, p = _fs(spark, beside)
    stream = fs.create(p)
    stream.write(bytearray(text.encode()))
    stream.close()
    modes = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    modes[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    files = hadoop.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(p, hadoop.Path(path), modes)


def has_data_files(spark: SparkSession, path: str) -> bool:
    return any(not n.startswith(("_", ".")) for n in list_children(spark, path))


@dataclass
class HotTable:
    """A hot table rooted at ``path`` (a shared folder)."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        self.path = self.path.rstrip("/")
        self.table_name = "hot_" + hashlib.sha1(self.path.encode()).hexdigest()[:16]

    # ---- versions ------------------------------------------------------------

    def versions(self) -> dict[int, int]:
        """The version that counts of each generation that was rewritten; the others have their first files."""
        text = read_small_file(self.spark, f"{self.path}/_current")
        return {int(g): v for g, v in json.loads(text or "{}").items()}

    def _folder(self, generation: int, version: int) -> str:
        root = f"{self.path}/_versions/v={version}" if version else self.path
        return f"{root}/generation={generation}"

    def _set_versions(self, generations: list[int], version: int) -> None:
        current = self.versions() | {int(g): version for g in generations}
        replace_small_file(self.spark, f"{self.path}/_current", json.dumps(current))

    def _next_version(self) -> int:
        written = [int(name[2:]) for name in list_children(self.spark, f"{self.path}/_versions") if name.startswith("v=")]
        return max([0, *written, *self.versions().values()]) + 1

    # ---- reading -------------------------------------------------------------

    def read_stored(self) -> DataFrame:
        """Every stored row with its key and generation."""
        current = self.versions()
        parts = []
        if has_data_files(self.spark, self.path):
            first = self.spark.read.schema(STORED_SCHEMA).option("basePath", self.path).parquet(self.path)
            parts.append(first.where(~F.col("generation").isin(list(current))) if current else first)
        rewritten = [self._folder(g, v) for g, v in sorted(current.items())]
        rewritten = [folder for folder in rewritten if has_data_files(self.spark, folder)]
        if rewritten:
            parts.append(self.spark.read.schema(STORED_SCHEMA).option("basePath", f"{self.path}/_versions")
                         .parquet(*rewritten).select(*STORED_SCHEMA.names))
        if not parts:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def read(self) -> DataFrame:
        """The 22 flat columns of every stored row (key and generation hidden)."""
        return self.read_stored().select(*FLAT_COLUMNS)

    def read_with_generation(self) -> DataFrame:
        return self.read_stored().select(*FLAT_COLUMNS, "generation")

    def generations(self) -> list[int]:
        """Generations that hold at least one data file, ascending (a partition listing)."""
        current = self.versions()
        names = list_children(self.spark, self.path)
        first = [int(name[11:]) for name in names if name.startswith("generation=") and name[11:].isdigit()]
        return sorted(g for g in {*first, *current} if has_data_files(self.spark, self._folder(g, current.get(g, 0))))

    def view(self, name: str = "hot") -> str:
        """Expose the 22-column rows to SQL as temporary view ``name``."""
        self.read().createOrReplaceTempView(name)
        return name

    def sql(self, text: str, args: dict | None = None, view: str = "hot") -> DataFrame:
        """Run a SQL statement over the table, exposed as ``view``."""
        self.view(view)
        return self.spark.sql(text, args=args) if args else self.spark.sql(text)

    def lookup(self, column: str, eq: str | None = None, lo=None, hi=None, numeric: bool = False) -> DataFrame:
        """Rows (with generation) whose ``column`` equals ``eq`` or lies in [lo, hi].

        Text comparison by default, so '9.5' > '10.0'; these predicates reach the
        Parquet scan. ``numeric=True`` compares values that are plain decimal
        numbers as doubles; other text never matches.
        """
        from sensorium.operators.parse import number_value

        rows = self.read_with_generation()
        c = F.col(column)
        if numeric:
            v = number_value(c)
            cond = v.isNotNull()
            if lo is not None:
                cond = cond & (v >= F.lit(float(lo)))
            if hi is not None:
                cond = cond & (v <= F.lit(float(hi)))
            return rows.where(cond)
        if eq is not None:
            return rows.where(c == F.lit(eq))
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c <= F.lit(hi))
        return rows.where(cond)

    def preview(self, n: int = 20) -> DataFrame:
        """``n`` distinct rows, the same ones on every run over the same content."""
        return (self.read_stored().select(*FLAT_COLUMNS, content_key().alias("_k"))
                .dropDuplicates(["_k"]).orderBy("_k").limit(n).select(*FLAT_COLUMNS))

    # ---- writing -------------------------------------------------------------

    def _register(self) -> str:
        cols = ", ".join(f"`{c}` STRING" for c in FLAT_COLUMNS)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table_name} ({cols}, `key` STRING, generation BIGINT) "
                       f"USING parquet PARTITIONED BY (generation) LOCATION '{self.path}'")
        return self.table_name

    def new_rows(self, rows: DataFrame, generations: list[int] | None = None) -> DataFrame:
        """The distinct rows of ``rows`` (22 columns and generation) not yet stored.

        Only the key column of the target generations is read (partition pruning on
        ``generations``, listed from the batch when not given), so the anti-join
        scans a small part of the table.
        """
        batch = (rows.select(*FLAT_COLUMNS, F.col("generation").cast("long"))
                 .distinct().withColumn("key", content_key()))
        if generations is None:
            generations = [r[0] for r in batch.select("generation").distinct().collect()]
        stored = self.read_stored().where(F.col("generation").isin([int(g) for g in generations]))
        return batch.join(stored.select("generation", "key"), ["generation", "key"], "left_anti")

    def merge_rows(self, rows: DataFrame, files_per_generation: int | None = None,
                   generations: list[int] | None = None, balanced: bool = False) -> None:
        """Append rows (22 columns and generation) that the table does not hold yet.

        Idempotent: merging the same rows again, or retrying after a failure, adds
        nothing that is already stored. ``balanced`` brings each generation together in files of
        even size, which suits a merge into many generations at once.
        """
        new = self.new_rows(rows, generations).select(*FLAT_COLUMNS, "key", "generation")
        if files_per_generation:
            new = new.repartition(files_per_generation, "generation", "key")
        if balanced:
            new = new.hint("rebalance", F.col("generation"))
        self._append(new)

    def _append(self, rows: DataFrame) -> None:
        """Add rows to the files of their generations that count."""
        current = self.versions()
        if not current:
            rows.write.mode("append").partitionBy("generation").parquet(self.path)
            return
        rows = rows.persist()
        own = {row[0] for row in rows.select("generation").distinct().collect()}
        for version in sorted({current.get(g, 0) for g in own}):
            root = f"{self.path}/_versions/v={version}" if version else self.path
            chosen = [g for g in own if current.get(g, 0) == version]
            rows.where(F.col("generation").isin(chosen)).write.mode("append").partitionBy("generation").parquet(root)
        rows.unpersist()

    def merge(self, rows: DataFrame, generation: int) -> None:
        """Merge flat rows (22 columns) into one generation."""
        self.merge_rows(rows.select(*FLAT_COLUMNS).withColumn("generation", F.lit(int(generation))),
                        generations=[int(generation)])

    def clear(self, generations: list[int] | None = None) -> None:
        """Remove every row of the given generations (default: all).

        The table stays usable and accepts the removed rows again. The files of a generation are overwritten with no
        rows; one that was rewritten first gets a new, empty version.
        """
        gens = self.generations() if generations is None else [int(g) for g in generations]
        rewritten = [g for g in gens if g in self.versions()]
        if rewritten:
            self._set_versions(rewritten, self._next_version())
            self.empty_replaced()
        first = [g for g in gens if g not in rewritten]
        if first:
            self._empty_first(first)

    def _empty_first(self, generations: list[int]) -> None:
        """Overwrite the first files of generations with no rows."""
        name = self._register()
        for g in generations:
            self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (generation={g}) SELECT {_NO_VALUES} WHERE false")

    def remove(self, condition: Column) -> None:
        """Remove every row that meets ``condition``, and leave no file that holds one.

        Only generations with such rows are rewritten, their other rows as they are, repeats included. Readers find the
        old rows or the new ones. Nothing may be merged meanwhile.
        """
        met = F.coalesce(condition, F.lit(False))
        chosen = [row[0] for row in self.read_stored().where(met).select("generation").distinct().collect()]
        if chosen:
            version = self._next_version()
            (self.read_stored().where(F.col("generation").isin(chosen) & ~met)
             .write.partitionBy("generation").parquet(f"{self.path}/_versions/v={version}"))
            self._set_versions(chosen, version)
        self.empty_replaced()

    def empty_replaced(self) -> None:
        """Overwrite with no rows the files that a rewrite or a clearing has replaced."""
        current = self.versions()
        self._empty_first([g for g in current if has_data_files(self.spark, self._folder(g, 0))])
        for version in list_children(self.spark, f"{self.path}/_versions"):
            for name in list_children(self.spark, f"{self.path}/_versions/{version}"):
                folder = f"{self.path}/_versions/{version}/{name}"
                if name.startswith("generation=") and current.get(int(name[11:])) != int(version[2:]):
                    self.spark.sql(f"INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT {_NO_VALUES} WHERE false")

    def compact(self, generations: list[int] | None = None, rows_per_file: int = 5_000_000,
                row_group_bytes: int = 16 << 20) -> DataFrame:
        """Rewrite generations as their distinct rows in few files, by default all but the newest.

        The newest one may still receive rows, which a rewrite would miss; name it only while nothing is merged. The rows
        are written completely before they take the place of the old ones. Files that an earlier compaction replaced
        are emptied first, so readers have had the time between two compactions to finish with them.

        Rows are sorted by sensor, and the columns in ``LOOKUP_COLUMNS`` get bloom filters, so a lookup of one value
        skips most row groups. Returns the number of rows of each generation.
        """
        chosen = self.generations()[:-1] if generations is None else [int(g) for g in generations]
        self.empty_replaced()
        version = self._next_version()
        stored = self.read_stored().where(F.col("generation").isin(chosen))
        distinct = stored.select(*FLAT_COLUMNS, "generation").distinct().withColumn("key", content_key())
        writer = (spread_by_size(distinct, ["generation"], rows_per_file).select(*FLAT_COLUMNS, "key", "generation")
                  .sortWithinPartitions("generation", "name").write.option("parquet.block.size", row_group_bytes))
        for column in LOOKUP_COLUMNS:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
            writer = writer.option(f"parquet.bloom.filter.expected.ndv#{column}", BLOOM_VALUES)
        writer.partitionBy("generation").parquet(f"{self.path}/_versions/v={version}")
        self._set_versions(chosen, version)
        return self.read_stored().groupBy("generation").agg(F.count("*").alias("rows"))
