"""Message jobs checked against the brute-force Python versions on the small and odd tables."""

import collections
import os

import pyarrow.parquet as pq
import pytest

import brute
from sensorium.plans import readings
from sensorium.schema import FLAT_COLUMNS


def _messages(folder):
    rows = pq.read_table(os.path.join(folder, "sensor_messages.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["topic_partition"], r["msg_offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_readings_long_matches_python(spark, folder):
    ms = _messages(folder)
    expected = brute.readings(ms)
    got = {}
    for r in readings.readings_long(spark, folder).collect():
        t = r.reading_time
        from datetime import timezone
        t = t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t
        got[(r.name, r.metric, t)] = (r.value, r.units, r.type)
    assert len(got) == len(expected)
    local = {(k[0], k[1], k[2].timestamp()): v for k, v in expected.items()}
    mine = {(k[0], k[1], k[2].timestamp()): v for k, v in got.items()}
    assert mine == local
