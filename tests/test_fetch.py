"""Slice fetching: bounded retries and no second request for a slice already fetched."""

from sensorium.sources import http


def test_fetch_skips_done_slices_and_bounds_retries(spark, tmp_path):
    slices = spark.createDataFrame([("feed-a", "20240304000000", "20240304000005"),
                                    ("feed-a", "20240304000005", "20240304000010")],
                                   "feed string, start_time string, end_time string")
    done = spark.createDataFrame([("feed-a", "20240304000000", "20240304000005", 1, 200, "[]")], http.FETCH_SCHEMA)
    # The URL points at a file that does not exist, so every request fails.
    url = (tmp_path / "missing-api").as_uri()
    got = http.fetch_slices(slices, url, done=done, max_attempts=3, backoff_s=0.0).collect()
    assert [(r.start_time, r.attempts, r.http_status, r.value) for r in got] == [("20240304000005", 3, None, None)]
