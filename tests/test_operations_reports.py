"""Reports on stored rows, ingest latency, unreadable messages and wind, against plain Python."""

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq

from sensorium.plans import feeds, hot, readings
from sensorium.schema import DECLARED_METRICS, FLAT_COLUMNS

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def _archive(folder):
    """Each stored line with its generation, file and 22 values, or None where it can't be read."""
    for line in pq.read_table(f"{folder}/archive_lines.parquet").to_pylist():
        generation = int(re.search(r"(\d+)/[^/]*$", line["archive_path"])[1])
        try:
            fields = json.loads(line["line"])
            row = tuple(fields.get(c) or "no_value" for c in FLAT_COLUMNS) if isinstance(fields, dict) else None
        except ValueError:
            row = None
        yield generation, line["archive_path"], line["line"], row


def test_restore_plan_and_trend(spark, odd):
    stored = pq.read_table(f"{odd}/hot_rows.parquet").to_pylist()
    held = {row["generation"] for row in stored}
    plan = collections.defaultdict(lambda: [set(), 0, 0, set(), 0])
    history = {(row["generation"], *(row[c] for c in FLAT_COLUMNS)) for row in stored}
    for generation, path, line, row in _archive(odd):
        own = plan[generation]
        own[0].add(path)
        own[1] += 1
        own[2] += row is None
        own[3] |= {row} - {None}
        own[4] += len(line.encode())
        if row:
            history.add((generation, *row))
    want = {g: (len(f), n, bad, len(rows), size) for g, (f, n, bad, rows, size) in plan.items() if g not in held}
    assert want and {r.generation: tuple(r)[1:] for r in hot.archive_restore_plan(spark, odd).collect()} == want

    trend = collections.defaultdict(list)
    for generation, *values in history:
        row = dict(zip(FLAT_COLUMNS, values))
        for metric in DECLARED_METRICS.values():
            if NUMBER.fullmatch(row[metric]):
                trend[generation, metric].append((row["name"], float(row[metric])))
    found = {(r.generation, r.metric): r for r in hot.stored_metric_trend(spark, odd).collect()}
    assert found.keys() == trend.keys()
    for key, pairs in trend.items():
        r, numbers = found[key], [value for _, value in pairs]
        assert (r.sensors, r.readings, r.min_value, r.max_value) == (
            len({name for name, _ in pairs}), len(pairs), min(numbers), max(numbers))
        assert abs(r.avg_value - sum(numbers) / len(numbers)) < 1e-6


def test_latency_counts_each_message_once_from_the_first_commit(spark):
    start = dt.datetime(2024, 3, 4)
    at = [start + dt.timedelta(seconds=i) for i in range(60)]
    messages = [("t", 0, 1, at[0]), ("t", 0, 1, at[0]), ("t", 0, 9000, at[1]), ("t", 1, 5, at[2]), ("t", 0, 9001, at[3])]
    commits = [(1, "t", 0, 0, 9001, at[0], None), (1, "t", 0, 0, 9001, at[4], at[7]), (1, "t", 0, 0, 9001, at[9], at[30]),
               (1, "t", 1, 5, 6, at[4], at[7]), (2, "t", 0, 9001, 9002, at[8], None), (3, "t", 1, 6, 6, at[8], at[9])]
    found = feeds.ingest_latency(
        spark.createDataFrame(messages, "topic string, topic_partition int, msg_offset bigint, published_at timestamp"),
        spark.createDataFrame(commits, "batch_id bigint, topic string, topic_partition int, from_offset bigint, "
                                       "until_offset bigint, started_at timestamp, committed_at timestamp")).collect()
    assert [tuple(r) for r in found] == [(1, at[7], 3, 6.0, 7.0, 2)]


def test_wind_speeds_meet_the_nearest_direction(spark):
    start = dt.datetime(2024, 3, 4)
    values = [("a", "Wind Speed", 100, 5.0), ("a", "Wind Direction", 40, 10.0), ("a", "Wind Direction", 160, 20.0),
              ("a", "Wind Direction", 101, 361.0), ("a", "Wind Speed", 300, 6.0), ("b", "Wind Direction", 300, 1.0),
              ("a", "Wind Speed", 155, 7.0)]
    rows = [(name, metric, start + dt.timedelta(seconds=at), value) for name, metric, at, value in values]
    table = spark.createDataFrame(rows, "name string, metric string, reading_time timestamp, value double")
    assert sorted(tuple(r) for r in readings.wind_pairs(table).collect()) == [("a", 5.0, 10.0), ("a", 7.0, 20.0)]


def test_wind_rose_shares_add_up(spark, small):
    rows = readings.wind_rose(spark, small).collect()
    total = collections.Counter()
    for r in rows:
        assert 0 <= r.sector <= 15 and r.avg_speed <= r.max_speed
        total[r.name] += r.share
    assert rows and all(abs(share - 1) < 1e-9 for share in total.values())
