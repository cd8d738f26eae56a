"""Hot table, rollover and archive sequences on hand-made rows."""

import threading

import pytest
from pyspark.sql import functions as F

from sensorium.operators import retention
from sensorium.schema import FLAT_COLUMNS
from sensorium.session import scratch_path
from sensorium.sources import archive as A
from sensorium.sources.hot_table import HotTable


def _rows(spark, names, generation=None):
    data = [tuple([n] + ["no_value"] * (len(FLAT_COLUMNS) - 1)) for n in names]
    cols = ["name"] + [c for c in FLAT_COLUMNS if c != "name"]
    df = spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in cols)).select(*FLAT_COLUMNS)
    return df if generation is None else df.withColumn("generation", F.lit(generation).cast("long"))


def _names(df):
    return sorted(r.name for r in df.collect())


@pytest.fixture()
def table(spark):
    return HotTable(spark, scratch_path(spark, "test-hot"))


def test_never_written_table_reads_empty(spark, table):
    df = table.read()
    assert df.columns == FLAT_COLUMNS and df.count() == 0


def test_merges_are_idempotent(spark, table):
    table.merge(_rows(spark, ["A", "A", "B"]), 2024030100)
    table.merge(_rows(spark, ["B", "C"]), 2024030100)
    table.merge(_rows(spark, ["B", "C"]), 2024030100)
    assert _names(table.read()) == ["A", "B", "C"]


def test_clear_then_merge_stores_again(spark, table):
    table.merge(_rows(spark, ["A"]), 2024030100)
    table.clear()
    assert table.read().count() == 0
    table.merge(_rows(spark, ["A"]), 2024030100)
    assert _names(table.read()) == ["A"]


def test_second_session_sees_merges(spark, table):
    table.merge(_rows(spark, ["A", "B"]), 2024030100)
    other = spark.newSession()
    assert _names(HotTable(other, table.path).read()) == ["A", "B"]


def test_rollover_archives_sealed_generations(spark, table):
    table.merge(_rows(spark, ["A", "B"]), 2024030100)
    table.merge(_rows(spark, ["A", "C"]), 2024030101)
    root = scratch_path(spark, "test-archive")
    out = {r.generation: r.rows for r in retention.rollover(table, root).collect()}
    assert out == {2024030100: 2}
    assert _names(retention.archived_rows(spark, root, 2024030100)) == ["A", "B"]
    assert _names(table.read()) == ["A", "C"]
    assert table.generations() == [2024030101]


def test_rollover_retry_after_failed_export(spark, table):
    table.merge(_rows(spark, ["A", "B"]), 2024030100)
    table.merge(_rows(spark, ["C"]), 2024030101)
    root = scratch_path(spark, "test-archive")
    # A made-up failed export: a folder without its completion marker.
    _rows(spark, ["A"]).write.json(A.generation_folder(root, 2024030100) + "/part-partial")
    assert table.generations() == [2024030100, 2024030101]
    retention.rollover(table, root)
    assert _names(retention.archived_rows(spark, root, 2024030100)) == ["A", "B"]
    assert table.generations() == [2024030101]


def test_rollover_retry_after_failed_clear_does_not_export_twice(spark, table):
    table.merge(_rows(spark, ["A", "B"]), 2024030100)
    table.merge(_rows(spark, ["C"]), 2024030101)
    root = scratch_path(spark, "test-archive")
    A.export_jsonl(table.read_stored().where("generation = 2024030100"), A.generation_folder(root, 2024030100))
    before = sorted(A.read_lines(spark, root).select("archive_path").distinct().collect())
    retention.rollover(table, root)
    after = sorted(A.read_lines(spark, root).select("archive_path").distinct().collect())
    assert before == after
    assert table.generations() == [2024030101]


def test_compaction_keeps_distinct_content(spark, table):
    for _ in range(3):
        _rows(spark, ["A", "B"], 2024030100).withColumn("key", F.lit("x")).select(
            *FLAT_COLUMNS, "key", "generation").write.mode("append").partitionBy("generation").parquet(table.path)
    table.compact(table.generations())
    assert sorted((r.name, r.generation) for r in table.read_with_generation().collect()) == [
        ("A", 2024030100), ("B", 2024030100)]


def test_readings_table_rerun_replaces_partitions(spark, small):
    from sensorium.plans import readings

    target = scratch_path(spark, "test-readings")
    first = sorted(tuple(r) for r in readings.readings_table_build(spark, small, target).collect())
    again = sorted(tuple(r) for r in readings.readings_table_build(spark, small, target).collect())
    assert first == again and len(first) == len(set(first))


def test_rollover_adds_rows_merged_after_the_first_export(spark, table):
    root = scratch_path(spark, "test-archive")
    table.merge(_rows(spark, ["A", "B"]), 2024030100)
    table.merge(_rows(spark, ["Z"]), 2024030101)
    retention.rollover(table, root)
    table.merge(_rows(spark, ["B", "C"]), 2024030100)
    retention.rollover(table, root)
    assert _names(retention.archived_rows(spark, root, 2024030100)) == ["A", "B", "C"]
    assert table.generations() == [2024030101]


def test_compaction_leaves_the_newest_generation_alone(spark, table):
    for generation in (2024030100, 2024030101):
        for _ in range(2):
            _rows(spark, ["A"], generation).withColumn("key", F.lit("x")).select(
                *FLAT_COLUMNS, "key", "generation").write.mode("append").partitionBy("generation").parquet(table.path)
    table.compact()
    assert sorted(r.generation for r in table.read_with_generation().collect()) == [2024030100, 2024030101, 2024030101]


def test_large_generation_is_written_to_several_files(spark, table):
    table.merge(_rows(spark, [f"s{i}" for i in range(200)]), 2024030100)
    table.compact([2024030100], rows_per_file=50)
    stored = table.read_stored()
    assert stored.count() == 200 and len(stored.inputFiles()) > 1


def test_archive_compaction_keeps_unreadable_lines(spark):
    root, quarantine = scratch_path(spark, "test-archive"), scratch_path(spark, "test-quarantine")
    # Made-up lines, some broken in ways that a lenient reader would accept.
    bad = ["{'name': 'q'}", '{"name": "a"}]', '{"name": NaN}', '{"name": "cut', '"text"', ""]
    good = ['{"name": "a"}', '\t{"name": "b"} ', '{"name": "a"}']
    (spark.createDataFrame([(x, 2024030100) for x in bad + good], "value string, generation bigint").coalesce(1)
     .write.partitionBy("generation").text(root))
    A.compact_archive(spark, root, scratch_path(spark, "test-staging"), quarantine)
    assert _names(retention.archived_rows(spark, root, 2024030100)) == ["a", "b"]
    assert sorted(r.line for r in spark.read.parquet(quarantine).collect()) == sorted(bad)


def test_readers_never_miss_a_generation_while_it_is_rewritten(spark, table):
    generations = [2024030100, 2024030101]
    for generation in generations:
        table.merge(_rows(spark, ["A", "B"]), generation)
    seen, done = [], threading.Event()

    def read():
        reader = HotTable(spark.newSession(), table.path)
        while not done.is_set():
            seen.append(sorted((r.generation, r.name) for r in reader.read_with_generation().collect()))

    thread = threading.Thread(target=read)
    thread.start()
    try:
        for _ in range(3):
            table.compact(generations)
    finally:
        done.set()
        thread.join()
    assert len(seen) > 3 and all(rows == [(g, n) for g in generations for n in "AB"] for rows in seen)


def test_rewritten_generations_take_rows_and_are_cleared(spark, table):
    table.merge(_rows(spark, ["A", "B"]), 2024030100)
    table.compact([2024030100])
    both = _rows(spark, ["B", "C"], 2024030100).unionByName(_rows(spark, ["D"], 2024030101))
    table.merge_rows(both)
    assert sorted((r.name, r.generation) for r in table.read_with_generation().collect()) == [
        ("A", 2024030100), ("B", 2024030100), ("C", 2024030100), ("D", 2024030101)]
    table.clear([2024030100])
    assert _names(table.read()) == ["D"] and table.generations() == [2024030101]
    table.merge(_rows(spark, ["A"]), 2024030100)
    assert _names(table.read()) == ["A", "D"]


def _rows_scanned(frame):
    """How many rows the scans of a finished query passed on."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan()
    plan = plan.finalPhysicalPlan() if "Adaptive" in plan.getClass().getSimpleName() else plan
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_lookup_skips_most_row_groups_of_a_rewritten_generation(spark, table):
    ids = spark.range(120_000)
    rows = ids.select(*(F.lit("no_value").alias(c) if c not in ("name", "coordinates", "Temperature") else
                        F.concat(F.lit(c), F.floor(F.col("id") / (40 if c != "Temperature" else 1))).alias(c)
                        for c in FLAT_COLUMNS))
    table.merge(rows, 2024030100)
    table.compact([2024030100], row_group_bytes=1 << 18)
    for column in ("name", "coordinates"):
        found = table.lookup(column, eq=f"{column}777")
        assert found.count() == 40
        assert _rows_scanned(found) < 30_000
