"""Seasonal jobs, alert limits and incidents compared with plain Python over the same readings."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean, median, stdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorium.operators import sequence
from sensorium.plans import history, readings
from sensorium.sources.tables import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def stored(request, spark):
    """The folder, its distinct readings by series in order of time, and its hourly means."""
    folder = request.getfixturevalue(request.param)
    series = defaultdict(dict)
    for r in read_table(spark, folder, "reading_history").collect():
        if r.value is not None and not math.isnan(r.value):
            series[r.name, r.metric][r.reading_time] = r.value
    hours = defaultdict(list)
    for key, own in series.items():
        for time, value in own.items():
            hours[*key, time.replace(minute=0, second=0, microsecond=0)].append(value)
    return folder, series, {key: fmean(values) for key, values in hours.items()}


def test_seasonal_anomalies(spark, stored):
    folder, _, hourly = stored
    want = {}
    for (name, metric, hour), value in hourly.items():
        before = [hourly.get((name, metric, hour - timedelta(days=i))) for i in range(1, 29)]
        before = [x for x in before if x is not None]
        if len(before) >= 14:
            usual = median(before)
            spread = 1.4826 * median(abs(x - usual) for x in before)
            if spread > 1e-9 and abs(value - usual) / spread >= 4:
                want[name, metric, hour] = value, usual, spread, (value - usual) / spread
    found = {tuple(r[:3]): tuple(r[3:]) for r in history.seasonal_anomalies(spark, folder).collect()}
    assert found.keys() == want.keys() and want
    assert all(found[key] == pytest.approx(want[key]) for key in want)


def test_forecast_beats_last_week(spark, stored):
    folder, _, hourly = stored
    week, cut = timedelta(days=7), datetime(2024, 2, 26)
    want = {key for key in hourly if cut <= key[2] < cut + week and (*key[:2], key[2] - week) in hourly}
    found = {tuple(r[:3]): r.forecast for r in history.week_ahead_forecast(spark, folder).collect()}
    assert found.keys() == want
    errors = defaultdict(lambda: [0, 0])
    for key, forecast in found.items():
        errors[key[1]][0] += abs(forecast - hourly[key])
        errors[key[1]][1] += abs(hourly[*key[:2], key[2] - week] - hourly[key])
    assert fmean(own / last for own, last in errors.values() if last) <= 0.9


def test_forecast_uses_only_earlier_readings(spark):
    day = [(("a", "Rain", datetime(2024, 1, d, h), float(d))) for d in range(1, 20) for h in (3, 4)]
    table = spark.createDataFrame(day, "name string, metric string, hour timestamp, value double")
    wanted = spark.createDataFrame([("a", "Rain", datetime(2024, 1, 13, 3)), ("a", "Rain", datetime(2024, 1, 13, 9)),
                                    ("b", "Rain", datetime(2024, 1, 13, 3))], "name string, metric string, hour timestamp")
    found = history.SE.forecast_hours(table, wanted, F.lit("2024-01-06").cast("timestamp"))
    assert sorted((r.hour.hour, r.forecast) for r in found.collect()) == [(3, 3.0), (9, 3.0)]


def test_alert_tuning(spark, stored):
    folder, series, _ = stored
    faults = read_table(spark, folder, "fault_history").collect()
    want = defaultdict(lambda: [0, 0, 0])
    for (name, metric), own in series.items():
        values = [own[t] for t in sorted(own)]
        for i, time in enumerate(sorted(own)):
            past = values[max(0, i - 30):i]
            spread = stdev(past) if len(past) >= 10 else 0
            z = abs(values[i] - fmean(past)) / spread if spread and len(set(past)) > 1 else -1
            fault = any(f.sensor_name == name and f.metric == metric and f.fault_start <= time
                        and (f.fault_end is None or time < f.fault_end) for f in faults)
            for limit in (2, 3, 4, 5, 6, 8):
                if z >= limit or fault:
                    want[metric, limit][0 if z >= limit and fault else 1 if not fault else 2] += 1
    found = history.alert_tuning(spark, folder).collect()
    assert {(r.metric, r.z_limit): [r.tp, r.fp, r.fn] for r in found if r.tp or r.fp or r.fn} == dict(want)
    for metric in {r.metric for r in found}:
        own = [r for r in found if r.metric == metric]
        best = [r for r in own if r.best]
        scores = [(r.f1, r.z_limit) for r in own if r.f1 is not None]
        assert [(r.f1, r.z_limit) for r in best] == ([max(scores)] if scores else [])


def merged(rows, gap):
    """Incidents by comparing each alert with all others until nothing changes."""
    groups = [[row] for row in rows]
    while True:
        for a in groups:
            b = next((b for b in groups if b is not a and any(
                x[0] == y[0] and x[1] - y[2] <= gap and y[1] - x[2] <= gap for x in a for y in b)), None)
            if b:
                a += b
                groups.remove(b)
                break
        else:
            return sorted((g[0][0], min(x[1] for x in g), max(x[2] for x in g), len(g), sorted({x[3] for x in g}),
                           sorted({x[4] for x in g})) for g in groups)


def test_sensor_incidents_hold_every_alert(spark, small):
    found = readings.sensor_incidents(spark, small).collect()
    kinds = [readings.threshold_alerts, readings.rolling_zscore_alerts, readings.stuck_sensor_runs]
    assert sum(r.alerts for r in found) == sum(kind(spark, small).count() for kind in kinds) > 0


def test_pollution_by_wind(spark, small):
    all_readings = readings.readings_long(spark, small).collect()
    catalog = {r.metric for r in read_table(spark, small, "metric_catalog").collect() if r.theme == "Air Quality"}
    wind = defaultdict(complex)
    for r in all_readings:
        if r.metric == "Wind Direction" and 0 <= r.value <= 360:
            wind[r.reading_time.replace(minute=0, second=0)] += complex(math.cos(math.radians(r.value)), math.sin(math.radians(r.value)))
    want, whole = defaultdict(list), defaultdict(list)
    for r in all_readings:
        blows = wind.get(r.reading_time.replace(minute=0, second=0), 0)
        if r.metric in catalog and abs(blows) >= 1e-6:
            degrees = math.degrees(math.atan2(blows.imag, blows.real)) % 360
            want[r.name, r.metric, int((degrees + 11.25) // 22.5) % 16].append(r.value)
            whole[r.name, r.metric].append(r.value)
    found = readings.pollution_by_wind(spark, small).collect()
    assert {(r.name, r.metric, r.sector): r.readings for r in found} == {key: len(own) for key, own in want.items()} and found
    for r in found:
        assert r.avg_value == pytest.approx(fmean(want[r.name, r.metric, r.sector]))
        mean = fmean(whole[r.name, r.metric])
        assert r.ratio == (pytest.approx(r.avg_value / mean) if mean else None)
