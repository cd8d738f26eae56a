"""Readings jobs checked against pandas over the brute-force readings of the small and odd tables."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import brute
from sensorium.plans import feeds, readings, registry


def _messages(folder):
    return pq.read_table(os.path.join(folder, "sensor_messages.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    r = brute.readings(_messages(folder))
    df = pd.DataFrame([(k[0], k[1], pd.Timestamp(k[2]).tz_convert(None), v[0], v[1], v[2]) for k, v in r.items()],
                      columns=["name", "metric", "reading_time", "value", "units", "type"])
    return folder, df


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _rows(df):
    return {tuple(r[:-1]) if False else tuple(r) for r in df.itertuples(index=False)}


def _compare(got, want, key):
    got = got.set_index(key).sort_index()
    want = want.set_index(key).sort_index()
    assert list(got.index) == list(want.index)
    for c in want.columns:
        for a, b in zip(got[c].tolist(), want[c].tolist()):
            if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
                assert pd.Timestamp(a) == pd.Timestamp(b), c
            else:
                assert _close(a, b), (c, a, b)


def _spark(df):
    out = df.toPandas()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].dt.tz_localize(None) if getattr(out[c].dt, "tz", None) is not None else out[c]
    return out


def test_hourly_rollup(spark, case):
    folder, r = case
    r = r.assign(hour=r.reading_time.dt.floor("h"))
    want = (r.groupby(["name", "metric", "hour"]).value.agg(["count", "min", "max", "mean"]).reset_index()
            .rename(columns={"count": "n", "min": "min_value", "max": "max_value", "mean": "avg_value"}))
    _compare(_spark(readings.hourly_metric_rollup(spark, folder)), want, ["name", "metric", "hour"])


def test_daily_summary_and_coverage(spark, case):
    folder, r = case
    r = r.assign(day=r.reading_time.dt.date, hour=r.reading_time.dt.floor("h"))
    g = r.groupby(["name", "metric", "day"])
    want = pd.DataFrame({"n": g.value.count(), "min_value": g.value.min(), "max_value": g.value.max(),
                         "avg_value": g.value.mean(), "stddev_value": g.value.std(),
                         "first_time": g.reading_time.min(), "last_time": g.reading_time.max()}).reset_index()
    got = _spark(readings.daily_sensor_summary(spark, folder))
    _compare(got, want, ["name", "metric", "day"])
    g = r.groupby(["name", "metric"])
    want = pd.DataFrame({"first_time": g.reading_time.min(), "last_time": g.reading_time.max(),
                         "readings": g.value.count(), "active_hours": g.hour.nunique()}).reset_index()
    _compare(_spark(readings.metric_coverage(spark, folder)), want, ["name", "metric"])


def test_exact_percentiles(spark, case):
    folder, r = case
    rows = []
    for m, g in r.groupby("metric"):
        v = np.sort(g.value.values)
        n = len(v)
        rows.append((m, n, v[0], *[v[math.ceil(q * n) - 1] for q in (0.5, 0.9, 0.99)], v[-1]))
    want = pd.DataFrame(rows, columns=["metric", "n", "min_value", "p50", "p90", "p99", "max_value"])
    _compare(_spark(readings.exact_metric_percentiles(spark, folder)), want, ["metric"])


def test_approximations_within_bounds(spark, case):
    folder, r = case
    q = _spark(readings.approx_metric_quantiles(spark, folder)).set_index("metric")
    for m, g in r.groupby("metric"):
        v = np.sort(g.value.values)
        n = len(v)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = np.searchsorted(v, q.loc[m, col], side="left") + 1
            hi = np.searchsorted(v, q.loc[m, col], side="right")
            k = math.ceil(p * n)
            assert lo <= hi and lo - 0.01 * n <= k <= hi + 0.01 * n
    d = _spark(readings.approx_distinct_sensors(spark, folder)).set_index("hour")
    exact = r.assign(hour=r.reading_time.dt.floor("h")).groupby("hour").name.nunique()
    for h, e in exact.items():
        est = d.loc[h, "sensors"]
        assert est == e if e <= 100 else abs(est - e) <= 0.05 * e


def test_latest_uptime_and_thresholds(spark, case):
    folder, r = case
    last = r.sort_values("reading_time").groupby(["name", "metric"])
    want = pd.DataFrame({"reading_time": last.reading_time.last(), "value": last.value.last(),
                         "readings": last.value.count()}).reset_index()
    _compare(_spark(readings.latest_reading_per_sensor_metric(spark, folder)), want, ["name", "metric"])
    inside = r[(r.reading_time >= "2024-03-04") & (r.reading_time < "2024-03-06")]
    up = inside.assign(h=inside.reading_time.dt.floor("h")).groupby("name").h.nunique()
    want = pd.DataFrame({"active_hours": up, "uptime": up / 48.0}).reset_index()
    _compare(_spark(readings.sensor_uptime(spark, folder)), want, ["name"])
    cat = pq.read_table(os.path.join(folder, "metric_catalog.parquet")).to_pandas()
    j = r.merge(cat[["metric", "alert_low", "alert_high"]], on="metric")
    low = j[j.value < j.alert_low].assign(bound="low", threshold=lambda x: x.alert_low)
    high = j[j.value > j.alert_high].assign(bound="high", threshold=lambda x: x.alert_high)
    want = pd.concat([low, high])[["name", "metric", "reading_time", "value", "bound", "threshold"]]
    _compare(_spark(readings.threshold_alerts(spark, folder)), want, ["name", "metric", "reading_time"])


def test_sequence_jobs_match_pandas(spark, case):
    folder, r = case
    r = r.sort_values(["name", "metric", "reading_time"]).reset_index(drop=True)
    g = r.groupby(["name", "metric"])
    r["prev_value"] = g.value.shift(1)
    r["prev_time"] = g.reading_time.shift(1)
    gap = (r.reading_time - r.prev_time).dt.total_seconds()
    sp = r[(gap <= 600) & ((r.value - r.prev_value).abs() >= 25.0)]
    got = _spark(readings.spike_alerts(spark, folder))
    assert sorted(zip(got.name, got.metric, got.reading_time)) == sorted(zip(sp.name, sp.metric, sp.reading_time))
    r["mean_prev"] = g.value.transform(lambda s: s.shift(1).rolling(30, min_periods=10).mean())
    r["sd_prev"] = g.value.transform(lambda s: s.shift(1).rolling(30, min_periods=10).std())
    z = (r.value - r.mean_prev) / r.sd_prev
    zz = r[(r.sd_prev > 0) & (z.abs() >= 4)]
    got = _spark(readings.rolling_zscore_alerts(spark, folder))
    assert sorted(zip(got.name, got.metric, got.reading_time)) == sorted(zip(zz.name, zz.metric, zz.reading_time))
    times = r[["name", "reading_time"]].drop_duplicates().sort_values(["name", "reading_time"])
    times["prev"] = times.groupby("name").reading_time.shift(1)
    secs = (times.reading_time - times.prev).dt.total_seconds()
    gaps = times[secs >= 1800]
    end = r.reading_time.max()
    lastt = times.groupby("name").reading_time.max()
    tails = lastt[(end - lastt).dt.total_seconds() >= 1800]
    want = sorted(list(zip(gaps.name, gaps.prev)) + list(zip(tails.index, tails.values)))
    got = _spark(readings.silent_sensors(spark, folder))
    assert sorted(zip(got.name, got.silent_from)) == [(a, pd.Timestamp(b)) for a, b in want]


def test_registry_and_undeclared(spark, case):
    folder, _ = case
    msgs = {}
    for m in _messages(folder):
        msgs.setdefault((m["topic"], m["topic_partition"], m["msg_offset"]), m)
    newest, seen, undeclared = {}, {}, {}
    cat = pq.read_table(os.path.join(folder, "metric_catalog.parquet")).to_pandas()
    declared = set(cat[cat.declared].metric)
    for ident, m in msgs.items():
        for i, rec in enumerate(brute.records_of(m["value"]) or []):
            data = rec.get("data") if isinstance(rec.get("data"), dict) else {}
            for metric, body in data.items():
                if metric not in declared:
                    u = undeclared.setdefault(metric, [set(), 0, set()])
                    if rec.get("name") is not None:
                        u[0].add(brute.text(rec.get("name")))
                    s = body.get("data") if isinstance(body, dict) else None
                    u[1] += len(s) if isinstance(s, dict) else 0
                    u[2].add(ident)
            name = rec.get("name")
            if name is None:
                continue
            order = (m["published_at"], m["msg_offset"], i)
            if name not in newest or newest[name][0] < order:
                newest[name] = (order, brute.flat_row(rec))
            seen.setdefault(name, set()).add(ident)
    got = _spark(registry.sensor_registry(spark, folder)).set_index("name")
    assert set(got.index) == set(newest)
    for name, (_, row) in newest.items():
        for c in registry.ATTRIBUTES:
            assert got.loc[name, c] == row[c], (name, c)
        assert got.loc[name, "messages"] == len(seen[name])
    und = _spark(registry.undeclared_metrics(spark, folder)).set_index("metric")
    assert set(und.index) == set(undeclared)
    for metric, (names, entries, mids) in undeclared.items():
        assert (und.loc[metric, "sensors"], und.loc[metric, "entries"], und.loc[metric, "messages"]) == (
            len(names), entries, len(mids))


def test_feed_throughput_counts(spark, case):
    folder, _ = case
    msgs = {}
    for m in _messages(folder):
        msgs.setdefault((m["topic"], m["topic_partition"], m["msg_offset"]), m)
    want = {}
    for m in msgs.values():
        recs = brute.records_of(m["value"]) or []
        entries = sum(len(b["data"]) for rec in recs if isinstance(rec.get("data"), dict)
                      for b in rec["data"].values() if isinstance(b, dict) and isinstance(b.get("data"), dict))
        hour = pd.Timestamp(m["published_at"]).tz_convert(None).floor("h")
        k = (m["msg_key"], hour)
        w = want.setdefault(k, [0, 0, 0, 0])
        w[0] += 1
        w[1] += len(recs)
        w[2] += entries
        w[3] += len(m["value"].encode("utf-8")) if m["value"] is not None else 0
    got = _spark(feeds.feed_throughput(spark, folder))
    got_map = {(f if f == f else None, pd.Timestamp(h)): [a, b, c, d] for f, h, a, b, c, d in got.itertuples(index=False)}
    assert got_map == want


def test_sensor_health_daily(spark, case):
    folder, r = case
    r = r.sort_values(["name", "metric", "reading_time"]).reset_index(drop=True)
    r["day"] = r.reading_time.dt.date
    base = r.groupby(["name", "day"]).agg(readings=("value", "count"), metrics=("metric", "nunique"))
    cat = pq.read_table(os.path.join(folder, "metric_catalog.parquet")).to_pandas()
    j = r.merge(cat[["metric", "alert_low", "alert_high"]], on="metric")
    th = j[(j.value < j.alert_low) | (j.value > j.alert_high)].groupby(["name", "day"]).size()
    g = r.groupby(["name", "metric"])
    gap = (r.reading_time - g.reading_time.shift(1)).dt.total_seconds()
    sp = r[(gap <= 600) & ((r.value - g.value.shift(1)).abs() >= 25.0)].groupby(["name", "day"]).size()
    t = r[["name", "reading_time"]].drop_duplicates().sort_values(["name", "reading_time"])
    t["gap"] = (t.reading_time - t.groupby("name").reading_time.shift(1)).dt.total_seconds()
    t["day"] = t.reading_time.dt.date
    lg = t.dropna().groupby(["name", "day"]).gap.max()
    want = base.assign(threshold_alerts=th, spikes=sp, longest_gap_s=lg).fillna(
        {"threshold_alerts": 0, "spikes": 0}).reset_index()
    got = _spark(readings.sensor_health_daily(spark, folder))
    _compare(got, want, ["name", "day"])
