"""Spatial, history and run jobs against all-pairs and one-pass Python versions on the test tables."""

import json
import math
import os
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest

import brute
from sensorium.plans import readings, registry

R = 6371008.8


def _dist(a, b):
    (lon1, lat1), (lon2, lat2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _positions(spark, folder):
    pos = {}
    for r in registry.sensor_registry(spark, folder).collect():
        try:
            v = json.loads(r.coordinates)
        except (TypeError, ValueError):
            continue
        if isinstance(v, list) and len(v) == 2 and all(isinstance(x, (int, float)) for x in v):
            pos[r.name] = (float(v[0]), float(v[1]))
    return pos


def test_attribute_history_runs(spark, folder):
    rows = pq.read_table(os.path.join(folder, "sensor_messages.parquet")).to_pylist()
    seen, recs = set(), []
    for m in rows:
        k = (m["topic"], m["topic_partition"], m["msg_offset"])
        if k in seen:
            continue
        seen.add(k)
        for i, rec in enumerate(brute.records_of(m["value"]) or []):
            if rec.get("name") is not None:
                flat = brute.flat_row(rec)
                recs.append((flat["name"], m["published_at"], m["msg_offset"], i,
                             tuple(flat[c] for c in registry.ATTRIBUTES)))
    recs.sort()
    want = {}
    for name in sorted({r[0] for r in recs}):
        mine = [r for r in recs if r[0] == name]
        runs = []
        for r in mine:
            if not runs or runs[-1][1] != r[4]:
                runs.append((r[1], r[4]))
        for j, (start, attrs) in enumerate(runs):
            end = runs[j + 1][0] if j + 1 < len(runs) else None
            want[(name, pd.Timestamp(start).tz_convert(None))] = (None if end is None else pd.Timestamp(end).tz_convert(None), attrs)
    got = {}
    for r in registry.sensor_attribute_history(spark, folder).collect():
        got[(r.name, pd.Timestamp(r.valid_from))] = (None if r.valid_to is None else pd.Timestamp(r.valid_to),
                                                     tuple(r[c] for c in registry.ATTRIBUTES))
    assert got == want


def test_sessions_and_stuck_runs_on_readings(spark, folder):
    rows = pq.read_table(os.path.join(folder, "sensor_messages.parquet")).to_pylist()
    r = pd.DataFrame([(k[0], k[1], pd.Timestamp(k[2]).tz_convert(None), v[0]) for k, v in brute.readings(rows).items()],
                     columns=["name", "metric", "reading_time", "value"])
    want = []
    for name, g in r.sort_values(["name", "reading_time"]).groupby("name"):
        start, prev, n, metrics = None, None, 0, set()
        for t, m in zip(g.reading_time, g.metric):
            if prev is not None and (t - prev).total_seconds() >= 600:
                want.append((name, start, prev, n, len(metrics)))
                start, n, metrics = None, 0, set()
            start = t if start is None else start
            prev, n = t, n + 1
            metrics.add(m)
        want.append((name, start, prev, n, len(metrics)))
    got = sorted((x.name, pd.Timestamp(x.session_start), pd.Timestamp(x.session_end), x.readings, x.metrics)
                 for x in readings.reporting_sessions(spark, folder).collect())
    assert got == sorted(want)
    runs = []
    for (name, metric), g in r.sort_values(["name", "metric", "reading_time"]).groupby(["name", "metric"]):
        vals, times = list(g.value), list(g.reading_time)
        i = 0
        while i < len(vals):
            j = i
            while j + 1 < len(vals) and vals[j + 1] == vals[i]:
                j += 1
            if j - i + 1 >= 10 and vals[i] != 0:
                runs.append((name, metric, times[i], times[j], j - i + 1, vals[i]))
            i = j + 1
    got = sorted((x.name, x.metric, pd.Timestamp(x.run_start), pd.Timestamp(x.run_end), x.readings, x.value)
                 for x in readings.stuck_sensor_runs(spark, folder).collect())
    assert got == sorted(runs)
