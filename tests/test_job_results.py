"""Results of jobs over the small tables compared with plain Python over the same rows."""

import json
import math
from collections import Counter, defaultdict

import brute
import pytest

from sensorium.plans import backfill, hot, readings
from sensorium.sources.tables import read_table


@pytest.fixture(scope="module")
def messages(spark, small):
    """The topic's messages, each once."""
    rows = [r.asDict() for r in read_table(spark, small, "sensor_messages").collect()]
    return list({(r["topic"], r["topic_partition"], r["msg_offset"]): r for r in rows}.values())


@pytest.fixture(scope="module")
def stored(spark, small):
    return {tuple(r[c] for c in ("generation", *brute.FLAT)) for r in read_table(spark, small, "hot_rows").collect()}


@pytest.fixture(scope="module")
def typed(spark, small):
    return readings.readings_long(spark, small).collect()


def _hour(time):
    return time.replace(minute=0, second=0, microsecond=0)


def test_packed_messages_hold_each_stored_row_once(spark, small, stored):
    found = hot.pack_messages(spark, small).collect()
    rows = [(r.generation, *(row[c] for c in brute.FLAT)) for r in found for row in json.loads(r.value)]
    assert len(rows) == len(set(rows)) == sum(r.rows for r in found) and set(rows) == stored


def test_preview_shows_the_same_stored_rows_each_time(spark, small, stored):
    first, again = ([tuple(r) for r in hot.preview_hot(spark, small).collect()] for _ in range(2))
    assert first == again and len(set(first)) == 20 and set(first) <= {row[1:] for row in stored}


def test_backfill_adds_the_published_rows_under_its_generation(spark, small, stored):
    want = set(stored)
    for r in backfill.ingest_backfill(spark, small).where("status = 'published'").collect():
        want |= {(2024030600, *brute.normalise(brute.flat_row(x))) for x in json.loads(r.value)}
    found = {(r.generation, *(r[c] for c in brute.FLAT)) for r in backfill.backfill_to_hot(spark, small).collect()}
    assert {(g, *brute.normalise(dict(zip(brute.FLAT, row)))) for g, *row in found} == {
        (g, *brute.normalise(dict(zip(brute.FLAT, row)))) for g, *row in want}


def test_grid_means_cover_every_placed_reading(spark, small, typed):
    found = readings.geo_grid_hourly(spark, small).collect()
    temperatures = [r for r in typed if r.metric == "Temperature"]
    assert 0 < sum(r.n for r in found) <= len(temperatures)
    by_hour = defaultdict(list)
    for r in temperatures:
        by_hour[_hour(r.reading_time)].append(r.value)
    for r in found:
        assert min(by_hour[r.hour]) <= r.avg_value <= max(by_hour[r.hour]) and r.sensors <= r.n


def test_alert_agreement_counts_every_alert_and_label(spark, small, typed):
    faults = read_table(spark, small, "fault_labels").collect()
    alerts = {(r.name, r.metric, r.reading_time) for r in readings.rolling_zscore_alerts(spark, small).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for r in typed:
        fault = any(f.sensor_name == r.name and f.metric == r.metric and f.fault_start <= r.reading_time
                    and (f.fault_end is None or r.reading_time < f.fault_end) for f in faults)
        flagged = (r.name, r.metric, r.reading_time) in alerts
        for i, counts in enumerate((flagged and fault, flagged and not fault, fault and not flagged)):
            want[r.metric][i] += counts
    assert {r.metric: [r.tp, r.fp, r.fn] for r in readings.alert_label_agreement(spark, small).collect()} == dict(want)
