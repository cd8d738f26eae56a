"""Polling the API: every answer is stored before it is published, and a query that stopped half-way goes on.

All feeds and answers are made up for the tests.
"""

import duckdb
import pytest
from pyspark.sql import functions as F

from sensorium.plans import backfill
from sensorium.session import scratch_path
from sensorium.streaming import polling

BEGIN, END = "20240304000000", "20240304000100"


@pytest.fixture(scope="module")
def responses(spark):
    """Attempts for slices from 00:00:02 on: a success after a failure, refusals, broken and empty bodies, repeats."""
    rows = [("a", "20240304000000", "20240304000002", 1, 500, None), ("a", "20240304000000", "20240304000002", 2, 200, "[{}, {}]"),
            ("a", "20240304000002", "20240304000007", 1, 404, '{"error": 1}'), ("b", "20240304000002", "20240304000007", 1, 200, "[]"),
            ("a", "20240304000007", "20240304000012", 1, 200, '{"name": "x"}'), ("b", "20240304000007", "20240304000012", 1, 200, "[{"),
            ("a", "20240304000052", "20240304000057", 1, 200, "[1]"), ("a", "20240304000052", "20240304000057", 2, 503, None),
            ("b", "20240304000057", "20240304000102", 1, 200, " [5]"), ("b", "20240304000058", "20240304000103", 1, 200, "[6]"),
            ("b", "20240304000102", "20240304000107", 1, 200, "[7]")]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate([*rows, rows[1]])],
                                  "response_id bigint, feed string, start_time string, end_time string, attempt int, "
                                  "http_status int, body string")
    return table.withColumn("requested_at", F.lit("2024-03-05").cast("timestamp"))


WANT = [("a", "20240304000000", 2, "[{}, {}]"), ("a", "20240304000007", 1, '{"name": "x"}'), ("a", "20240304000052", 1, "[1]"),
        ("b", "20240304000002", 0, "[]"), ("b", "20240304000057", 1, " [5]")]


def run(feeds, ask, job, **options):
    query = polling.poll_api(feeds, ask, job, BEGIN, END, trigger="0 seconds", **options)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_polling_resumes_after_a_stop(spark, responses, monkeypatch):
    job, feeds, answer = scratch_path(spark, "test-polling"), responses.select("feed").distinct(), polling.recorded(responses)
    asked = []

    def ask(requests):
        asked.append(sorted(tuple(row) for row in requests.collect()))
        return answer(requests)

    publish = polling.publish_answers
    calls = []

    def failing(*args):
        calls.append(args)
        if len(calls) == 1:
            raise RuntimeError("stopped between storing and publishing")
        publish(*args)

    monkeypatch.setattr(polling, "publish_answers", failing)
    with pytest.raises(Exception, match="stopped between"):
        run(feeds, ask, job, slices=3)
    stored = spark.read.parquet(f"{job}/answers")
    assert stored.count() == 5 and stored.where("http_status = 404").count() == 1
    assert polling.read_polled(spark, job).count() == 0
    before = len(asked)
    run(feeds, ask, job, slices=3)
    found = polling.read_polled(spark, job).collect()
    assert sorted((r.feed, r.start_time, r.records, r.value) for r in found) == WANT
    assert all(len(requests) <= 6 for requests in asked)
    final = {tuple(row) for row in stored.where("http_status < 500").select(*polling.SLICE).collect()}
    assert not final & {request for requests in asked[before:] for request in requests}
    run(feeds, ask, job, slices=3)
    assert polling.read_polled(spark, job).count() == len(WANT)


def test_a_new_start_on_stored_answers_asks_only_for_the_rest(spark, responses):
    job, feeds = scratch_path(spark, "test-polling"), responses.select("feed").distinct()
    plan = {"begin": BEGIN, "first": 2, "step": 5}
    batch = spark.createDataFrame([(0, 12)], "first_slice bigint, last_slice bigint")
    asked = []

    def ask(requests):
        asked.append(requests.count())
        return polling.recorded(responses)(requests)

    for _ in range(2):
        polling.poll_batch(feeds, ask, f"{job}/answers", f"{job}/messages", plan)(batch, 0)
    assert asked == [26, 26 - 7]
    assert polling.read_polled(spark, job).count() == len(WANT)


@pytest.mark.parametrize("end, slices", [("20240304000000", 0), ("20240304000001", 1), ("20240304000002", 1),
                                         ("20240304000003", 2), ("20240304000007", 2), (None, None)])
def test_slices_of_a_range(end, slices):
    clock = polling.SliceClock({"begin": BEGIN, "end": end, "first": "2", "step": "5", "slices": "100"})
    begin = polling._seconds(BEGIN)
    assert [clock._over(begin + x) for x in (1, 2, 6, 7)] == [min(x, 9 if slices is None else slices) for x in (0, 1, 1, 2)]


def test_live_api_ingest_publishes_the_recorded_slices(spark, small):
    found = {tuple(row) for row in backfill.live_api_ingest(spark, small).select("feed", "start_time", "end_time").collect()}
    rows = duckdb.sql(f"""SELECT DISTINCT feed, start_time, end_time FROM read_parquet('{small}/api_responses.parquet')
        WHERE http_status = 200 AND json_valid(body) AND start_time < '20240306000000'
          AND CASE WHEN start_time = '20240304000000' THEN end_time = '20240304000002'
              ELSE (epoch(strptime(start_time, '%Y%m%d%H%M%S')) - epoch(TIMESTAMP '2024-03-04 00:00:02')) % 5 = 0
                   AND epoch(strptime(end_time, '%Y%m%d%H%M%S')) - epoch(strptime(start_time, '%Y%m%d%H%M%S')) = 5 END""")
    assert found == set(rows.fetchall()) and found
