"""Sequence operators checked against pandas on the whole sequence, with tiny chunks.

Chunks of three rows force every chunk boundary, context copy and running-count
offset to be exercised on small data.
"""

import math
from datetime import datetime, timedelta

import pandas as pd
import pytest
from sensorium.operators import sequence as S


@pytest.fixture()
def tiny_chunks(monkeypatch):
    monkeypatch.setattr(S, "CHUNK_ROWS", 3)


def _readings(spark):
    base = datetime(2024, 3, 4, 0, 0, 0)
    rows = []
    # A hot sensor with many readings across hours, a quiet one, and equal values in runs.
    for i in range(60):
        v = 5.0 if 20 <= i < 33 else float((i * 7) % 11)
        if i == 45:
            v = 400.0
        rows.append(("hot", "Temperature", base + timedelta(minutes=7 * i), v))
    for i in range(5):
        rows.append(("quiet", "Temperature", base + timedelta(hours=3 * i), float(i)))
    rows.append(("quiet", "Rain", base + timedelta(minutes=1), 0.0))
    return spark.createDataFrame(rows, "name string, metric string, reading_time timestamp, value double")


def _pdf(df):
    return df.toPandas().sort_values(["name", "metric", "reading_time"]).reset_index(drop=True)


def test_exact_percentiles_across_chunks(spark, tiny_chunks):
    import numpy as np

    from sensorium.operators import rollups as R

    values = [float(v) for v in [5, 1, 1, 9, 3, 3, 3, 7, 2, 8, 6, 6, 4, 0, 10, 2.5, 2.5, 11, 12, 13]]
    rows = [("s", "Rain", datetime(2024, 3, 4) + timedelta(minutes=i), v) for i, v in enumerate(values)]
    rows += [("s", "CO", datetime(2024, 3, 4), 0.5), ("t", "CO", datetime(2024, 3, 4), 0.5)]
    df = spark.createDataFrame(rows, "name string, metric string, reading_time timestamp, value double")
    got = {r.metric: r for r in R.exact_percentiles(df).collect()}
    v = np.sort(values)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        assert got["Rain"][col] == v[math.ceil(q * len(v)) - 1]
        assert got["CO"][col] == 0.5
    assert got["Rain"].n == len(values) and got["CO"].n == 2
