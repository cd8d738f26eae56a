"""Fetching poll slices from the sensor API, and the folder of published backfill messages.

A live fetch runs on executors with ``mapInPandas``: each task takes a share of
the slices, reads the API key from its own environment (so the key never enters a
plan or a log), and retries each request a bounded number of times. Slices that
already have a final response are removed before fetching, so a rerun never
requests them again.
"""

from __future__ import annotations

import os
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FETCH_SCHEMA = "feed string, start_time string, end_time string, attempts int, http_status int, value string"


def is_final(status: Column) -> Column:
    """True for an answer that asking again won't change: a success or a refusal, but no overload or server error."""
    return F.coalesce(status.between(200, 499) & (status != 429), F.lit(False))


def read_published(spark: SparkSession, folder: str) -> DataFrame | None:
    """The messages published to a backfill folder so far, or None if nothing was published."""
    from sensorium.sources.hot_table import has_data_files

    if not has_data_files(spark, folder):
        return None
    return spark.read.schema("feed string, start_time string, end_time string, value string").parquet(folder)


def _fetcher(url: str, key_env: str, max_attempts: int, timeout_s: float, backoff_s: float):
    def fetch(batches):
        import pandas as pd

        key = os.environ.get(key_env, "")
        for pdf in batches:
            out = []
            for feed, start, end in zip(pdf["feed"], pdf["start_time"], pdf["end_time"]):
                query = urllib.parse.urlencode({"api_key": key, "start_time": start, "end_time": end, "feed": feed})
                status, body, attempts = None, None, 0
                while attempts < max_attempts:
                    attempts += 1
                    try:
                        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout_s) as resp:
                            status, body = resp.status or 200, resp.read().decode("utf-8")
                    except urllib.error.HTTPError as e:
                        status, body = e.code, None
                    except (urllib.error.URLError, OSError):
                        status, body = None, None
                    if status == 200 or (status is not None and status < 500 and status != 429):
                        break
                    time.sleep(backoff_s * attempts)
                out.append((feed, start, end, attempts, status, body if status == 200 else None))
            yield pd.DataFrame(out, columns=["feed", "start_time", "end_time", "attempts", "http_status", "value"])
    return fetch


def fetch_slices(slices: DataFrame, url: str, done: DataFrame | None = None, key_env: str = "SENSOR_API_KEY",
                 max_attempts: int = 3, timeout_s: float = 30.0, backoff_s: float = 1.0,
                 partitions: int | None = None) -> DataFrame:
    """Request every slice (feed, start_time, end_time) not yet in ``done`` from the API.

    ``partitions`` caps the number of concurrent requesters; task retries repeat
    requests, so keep it modest.
    """
    todo = slices.select("feed", "start_time", "end_time").distinct()
    if done is not None:
        todo = todo.join(done.where(is_final(F.col("http_status"))).select("feed", "start_time", "end_time"),
                         ["feed", "start_time", "end_time"], "left_anti")
    if partitions:
        todo = todo.repartition(partitions)
    return todo.mapInPandas(_fetcher(url, key_env, max_attempts, timeout_s, backoff_s), FETCH_SCHEMA)
