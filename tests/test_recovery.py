"""Rebuilding the hot table, withdrawing a provider's data and finding level shifts, against plain Python."""

import collections
import json
import math
from itertools import combinations
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from sensorium.operators import retention
from sensorium.operators.levels import cheapest_cut
from sensorium.operators.recovery import rebuild_hot_table
from sensorium.operators.withdrawal import withdraw
from sensorium.plans import history, hot
from sensorium.schema import FLAT_COLUMNS
from sensorium.session import scratch_path
from sensorium.sources import archive as A
from sensorium.sources.hot_table import HotTable
from sensorium.sources.tables import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_hot_table_is_rebuilt_by_hour_of_first_start(spark, folder):
    batches = collections.defaultdict(list)
    for r in read_table(spark, folder, "ingest_commits").collect():
        batches[r.batch_id].append(r)
    ranges = collections.defaultdict(set)
    for rows in batches.values():
        if any(r.committed_at for r in rows):
            generation = int(min(r.started_at for r in rows).strftime("%Y%m%d%H"))
            for r in rows:
                ranges[r.topic, r.topic_partition].add((r.from_offset, r.until_offset, generation))
    want = set()
    for m in read_table(spark, folder, "sensor_messages").collect():
        held = {g for a, b, g in ranges[m.topic, m.topic_partition] if a <= m.msg_offset < b}
        for record in brute.records_of(m.value) or [] if held else []:
            want |= {(g, brute.normalise(brute.flat_row(record))) for g in held}
    found = [(r.generation, brute.normalise(r.asDict())) for r in hot.hot_table_rebuild(spark, folder).collect()]
    assert want and len(found) == len(set(found)) and set(found) == want


def test_rebuild_goes_on_after_a_stop(spark, small):
    messages, commits = read_table(spark, small, "sensor_messages"), read_table(spark, small, "ingest_commits")
    table, unreadable = HotTable(spark, scratch_path(spark, "test-rebuild")), scratch_path(spark, "test-unreadable")
    rebuild_hot_table(messages.where("msg_offset % 2 = 0"), commits, table, unreadable)
    part = table.read_stored().count()
    counts = []
    for _ in range(2):
        rebuild_hot_table(messages, commits, table, unreadable)
        counts.append((table.read_stored().count(), spark.read.parquet(unreadable).count()))
    lost = {(m.topic, m.topic_partition, m.msg_offset) for m in messages.collect() if brute.records_of(m.value) is None}
    assert part < counts[0][0] and counts[0] == counts[1] and counts[0][1] == len(lost)


def _archived(line):
    """Whether a line is one JSON object, and its ``db_name``."""
    try:
        value = json.loads(line)
    except ValueError:
        return False, None
    return isinstance(value, dict), value.get("db_name") if isinstance(value, dict) else None


def test_withdrawal_counts(spark, folder):
    want = collections.defaultdict(lambda: [0, 0, 0])
    for r in read_table(spark, folder, "hot_rows").collect():
        want["hot", r.generation][0 if r.db_name == "volunteer" else 2] += 1
    for r in read_table(spark, folder, "archive_lines").collect():
        readable, provider = _archived(r.line)
        want["archive", int(r.archive_path.split("/")[-2])][1 if not readable else 0 if provider == "volunteer" else 2] += 1
    found = {tuple(r[:2]): list(r[2:]) for r in hot.source_withdrawal(spark, folder).collect()}
    assert found == dict(want) and any(n[0] for n in want.values())


def _stores(spark, line_sets):
    """A hot table with repeated rows of providers a and b, and an archive of given lines by generation."""
    table = HotTable(spark, scratch_path(spark, "test-withdrawal-hot"))
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "a"), (3, "b")], "generation bigint, db_name string")
    rows = rows.select(*(F.col(c) if c == "db_name" else F.lit("x").alias(c) for c in FLAT_COLUMNS), "generation")
    rows.withColumn("key", F.lit("k")).write.partitionBy("generation").parquet(table.path)
    root = scratch_path(spark, "test-withdrawal-archive")
    lines = [(line, g) for g, own in line_sets.items() for line in own]
    spark.createDataFrame(lines, "value string, generation bigint").write.partitionBy("generation").text(root)
    return table, root


def test_withdrawal_removes_all_traces_and_resumes(spark, monkeypatch):
    kept = ['{"db_name": "b",  "name":"é"}', '{"db_name": "b",  "name":"é"}', '{"name": "no provider"}']
    table, root = _stores(spark, {5: [*kept, '{"db_name":"a"}', '{"db_name":"a'], 6: ['{"db_name":"a"}'], 7: [kept[0]]})
    job = scratch_path(spark, "test-withdrawal")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(A, "replace_generations", stop)
        with pytest.raises(RuntimeError):
            withdraw(table, root, ["a"], job)
    for _ in range(2):
        report = {tuple(r) for r in withdraw(table, root, ["a"], job).collect()}
        assert report == {("hot", 1, 1, 0, 2), ("hot", 2, 1, 0, 0), ("hot", 3, 0, 0, 1),
                          ("archive", 5, 1, 1, 3), ("archive", 6, 1, 0, 0), ("archive", 7, 0, 0, 1)}
    lines = A.read_lines(spark, root).collect()
    assert sorted(r.line for r in lines) == sorted([*kept, kept[0]])
    # No file of the hot table holds the withdrawn rows any more, replaced ones included.
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(table.path)
    assert files.where("db_name = 'a'").count() == 0
    assert table.generations() == [1, 3]


def test_rows_that_arrive_after_an_archive_rewrite_are_added(spark):
    table, root = _stores(spark, {1: ['{"db_name":"old"}']})
    A.compact_archive(spark, root, scratch_path(spark, "test-staging"), scratch_path(spark, "test-unreadable"))
    retention.rollover(table, root, [1])
    assert sorted(r.db_name for r in retention.archived_rows(spark, root, 1).collect()) == ["a", "old"]


def _cost(values, cuts, penalty):
    parts = [values[a:b] for a, b in zip(cuts, [*cuts[1:], len(values)])]
    return sum(sum((x - fmean(part)) ** 2 for x in part) + penalty for part in parts)


def test_cheapest_cut_is_the_best_of_all_cuts():
    random = np.random.default_rng(1)
    for size in range(2, 13):
        for penalty in (0.1, 1.0, 5.0):
            values = random.normal(size=size) + 3 * (np.arange(size) > size // 2)
            cuts = [[0, *rest] for k in range(size // 2) for rest in combinations(range(2, size - 1), k)
                    if all(b - a >= 2 for a, b in zip([0, *rest], [*rest, size]))]
            best = min(_cost(values, cut, penalty) for cut in cuts)
            assert _cost(values, cheapest_cut(values, 2, penalty), penalty) == pytest.approx(best)


def test_level_shifts(spark, folder):
    readings = collections.defaultdict(dict)
    for r in read_table(spark, folder, "reading_history").collect():
        if r.value is not None and not math.isnan(r.value):
            readings[r.name, r.metric][r.reading_time] = r.value
    found = collections.defaultdict(list)
    for r in sorted(history.level_shifts(spark, folder).collect(), key=lambda r: r.first_day):
        found[r.name, r.metric].append(r)
    judged = 0
    for key, own in readings.items():
        days = collections.defaultdict(list)
        for time, value in own.items():
            days[time.date()].append(value)
        order = sorted(days)
        means = [fmean(days[day]) for day in order]
        noise = median(abs(b - a) for a, b in zip(means, means[1:])) / 0.954 if len(means) > 1 else 0
        if len(means) < 7 or noise <= 1e-9:
            assert key not in found
            continue
        judged += 1
        rows = found[key]
        assert [r.first_day for r in rows] == [order[0], *(order[order.index(r.last_day) + 1] for r in rows[:-1])]
        assert rows[-1].last_day == order[-1] and sum(r.days for r in rows) == len(order) and min(r.days for r in rows) >= 7
        for before, r in zip([None, *rows], rows):
            assert r.level == pytest.approx(fmean(means[order.index(r.first_day):order.index(r.last_day) + 1]))
            assert r.shift is None if before is None else r.shift == pytest.approx(r.level - before.level)
    assert judged and any(len(rows) > 1 for rows in found.values())
