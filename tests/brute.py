"""Brute-force Python versions of the message jobs, used as independent answers in tests.

They read payloads with Python's own literal parser, one message at a time, so they
share no logic with the Spark plans under test.
"""

from __future__ import annotations

import ast
import json
import re
from datetime import datetime, timezone

DECLARED = {"Temperature": "Temperature", "Rain": "Rain", "Pressure": "Pressure", "Humidity": "Humidity",
            "Visibility": "Visibility", "CO": "CO", "Sound": "Sound", "NO": "NO", "NO2": "NO2",
            "Wind Gust": "Wind_Gust", "Wind Direction": "Wind_Direction", "Wind Speed": "Wind_Speed"}
FLAT = ["active", "type", "name", "coordinates", "Temperature", "Rain", "Pressure", "Humidity", "Visibility",
        "CO", "Sound", "NO", "NO2", "sensor_height", "source_name", "db_name", "document", "webDisplay",
        "third_party", "Wind_Gust", "Wind_Direction", "Wind_Speed"]
METRIC_COLS = set(DECLARED.values())


def records_of(value):
    """The list of records of a payload, or None when it is unreadable."""
    if value is None:
        return None
    try:
        x = ast.literal_eval(value)
    except Exception:
        try:
            x = json.loads(value)
        except Exception:
            return None
    if isinstance(x, dict):
        x = [x]
    if not isinstance(x, list) or any(not isinstance(e, dict) for e in x):
        return None
    return x


def text(v):
    """A JSON-ish text of a scalar or structure, as the flat row stores it."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _series(rec, metric):
    d = rec.get("data")
    if not isinstance(d, dict):
        return None
    m = d.get(metric)
    if not isinstance(m, dict):
        return None
    s = m.get("data")
    return s if isinstance(s, dict) else None


def flat_row(rec, pick="last"):
    src = rec.get("source") if isinstance(rec.get("source"), dict) else {}
    geom = rec.get("geom") if isinstance(rec.get("geom"), dict) else {}
    row = {
        "active": text(rec.get("active")), "type": text(rec.get("type")), "name": text(rec.get("name")),
        "coordinates": text(geom.get("coordinates")), "sensor_height": text(rec.get("sensor_height")),
        "source_name": text(src.get("fancy_name")), "db_name": text(src.get("db_name")),
        "document": ("None" if "document" in src and src["document"] is None else text(src.get("document"))),
        "webDisplay": text(src.get("web_display_name")), "third_party": text(src.get("third_party")),
    }
    for metric, col in DECLARED.items():
        s = _series(rec, metric)
        v = None
        if s:
            if pick == "last":
                v = list(s.values())[-1]
            else:
                v = s[max(s)]
        row[col] = text(v)
    return {c: ("no_value" if row[c] is None else row[c]) for c in FLAT}


def normalise(row):
    """Compare metric texts as numbers, all else as exact text."""
    out = []
    for c in FLAT:
        v = row[c]
        if c in METRIC_COLS and v != "no_value":
            try:
                v = float(v)
            except ValueError:
                pass
        out.append(v)
    return tuple(out)


TIME_KEY = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def readings(messages):
    """(name, metric, reading_time) -> (value, units, type), the last published copy winning."""
    best = {}
    for m in messages:
        recs = records_of(m["value"])
        if not recs:
            continue
        for ri, rec in enumerate(recs):
            name = rec.get("name")
            if name is None or not isinstance(rec.get("data"), dict):
                continue
            for metric, body in rec["data"].items():
                if not isinstance(body, dict) or not isinstance(body.get("data"), dict):
                    continue
                meta = body.get("meta") if isinstance(body.get("meta"), dict) else {}
                for ei, (k, v) in enumerate(body["data"].items()):
                    if not TIME_KEY.match(k) or isinstance(v, bool) or not isinstance(v, (int, float)):
                        continue
                    try:
                        t = datetime.strptime(k, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
                    except ValueError:
                        continue
                    order = (m["published_at"], m["msg_offset"], m["topic_partition"], ri, ei)
                    key = (text(name), metric, t)
                    if key not in best or best[key][0] < order:
                        best[key] = (order, (float(v), text(meta.get("units")), text(rec.get("type"))))
    return {k: v[1] for k, v in best.items()}
