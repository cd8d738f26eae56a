"""Polling the sensor API as a stream: every feed is asked for one slice of time after the other.

The stream's source hands out runs of slices, and its offset is the number of the next one, so a query that is started
again goes on where it stopped. A micro-batch asks for the slices of its run, stores every answer, and only then
publishes the usable ones. Slices whose final answer is stored are not asked for again, and messages that were published
are not published again, so a batch can run any number of times.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.streaming import StreamingQuery

from sensorium.functions.payload import is_one_value
from sensorium.sources.hot_table import has_data_files
from sensorium.sources.http import is_final
from sensorium.streaming.topic import append_values

SLICE = ["feed", "start_time", "end_time"]
_SLICES = "feed string, start_time string, end_time string"
ANSWERS = f"{_SLICES}, attempts bigint, http_status int, value string, hour string"
MESSAGES = f"{_SLICES}, records int, value string, hour string"


def _seconds(text: str) -> int:
    """The UTC time of 14 digits as seconds since 1970."""
    return int(datetime.strptime(text, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc).timestamp())


class SliceClock(SimpleDataSourceStreamReader):
    """Runs of slice numbers, at most ``slices`` in one, of slices that begin before ``end`` and lie in the past."""

    def __init__(self, options: dict):
        self.begin, self.end = _seconds(options["begin"]), _seconds(options["end"]) if options.get("end") else None
        self.first, self.step, self.slices = (int(options[x]) for x in ("first", "step", "slices"))

    def _over(self, now: float) -> int:
        """The number of slices that have passed."""
        passed = int(now) - self.begin - self.first
        slices = 1 + passed // self.step if passed >= 0 else 0
        if self.end is None:
            return slices
        planned = 1 + max(0, -((self.begin + self.first - self.end) // self.step)) if self.begin < self.end else 0
        return min(slices, planned)

    def initialOffset(self) -> dict:
        return {"slice": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = {"slice": max(start["slice"], min(start["slice"] + self.slices, self._over(time.time())))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(start["slice"], end["slice"] - 1)] if start["slice"] < end["slice"] else [])


class PollSlices(DataSource):
    """The stream source ``poll_slices``; see ``SliceClock`` for its options."""

    @classmethod
    def name(cls) -> str:
        return "poll_slices"

    def schema(self) -> str:
        return "first_slice bigint, last_slice bigint"

    def simpleStreamReader(self, schema) -> SliceClock:
        return SliceClock(self.options)


def slice_requests(feeds: DataFrame, begin: str, first: int, step: int, from_slice: int, to_slice: int) -> DataFrame:
    """A request for each feed and slice of a run: ``feed``, ``start_time``, ``end_time`` and the ``hour`` of its start."""
    number = F.explode(F.sequence(F.lit(from_slice).cast("bigint"), F.lit(to_slice).cast("bigint")))
    start = F.when(F.col("n") == 0, 0).otherwise(first + (F.col("n") - 1) * step) + _seconds(begin)
    end = start + F.when(F.col("n") == 0, first).otherwise(step)
    texts = [F.date_format(F.timestamp_seconds(x), "yyyyMMddHHmmss") for x in (start, end)]
    return (feeds.select("feed", number.alias("n")).select("feed", texts[0].alias("start_time"), texts[1].alias("end_time"))
            .withColumn("hour", F.substring("start_time", 1, 10)))


def is_usable(status: Column, body: Column) -> Column:
    """True for a success whose body is a JSON list or object."""
    return F.coalesce((status == 200) & body.rlike(r"^\s*[\[{]") & is_one_value(body), F.lit(False))


def _stored(spark: SparkSession, folder: str, schema: str, hours: tuple[str, str]) -> DataFrame:
    """The rows of a folder for the hours from the first to the last given."""
    if not has_data_files(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).where(F.col("hour").between(*hours))


def poll_batch(feeds: DataFrame, ask: Callable[[DataFrame], DataFrame], answers: str, messages: str, plan: dict,
               topic: str | None = None):
    """``foreachBatch`` body: ask for a run of slices, store the answers, publish the usable ones.

    ``ask`` takes requests and returns the answers: the request's columns, ``attempts``, ``http_status`` and ``value``.
    Requests that get no answer, or none that is final, are asked for again when the batch runs again.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first, last = batch.agg(F.min("first_slice"), F.max("last_slice")).first()
        if first is None:
            return
        requests = slice_requests(feeds, plan["begin"], plan["first"], plan["step"], first, last)
        hours = requests.agg(F.min("hour"), F.max("hour")).first()
        if hours[0] is None:
            return
        final = _stored(spark, answers, ANSWERS, hours).where(is_final(F.col("http_status")))
        open_requests = requests.join(final.select(*SLICE), SLICE, "left_anti").select(*SLICE)
        (ask(open_requests).select(*SLICE, F.col("attempts").cast("bigint"), F.col("http_status").cast("int"), "value",
                                   F.substring("start_time", 1, 10).alias("hour"))
         .write.mode("append").partitionBy("hour").parquet(answers))
        publish_answers(spark, answers, messages, hours, topic)
    return run


def publish_answers(spark: SparkSession, answers: str, messages: str, hours: tuple[str, str],
                    topic: str | None = None) -> None:
    """Publish one message for each usable answer of some hours that has none yet.

    Messages are appended to the folder ``messages``. With a ``topic`` they are sent there first, so each gets there at
    least once.
    """
    usable = _stored(spark, answers, ANSWERS, hours).where(is_usable(F.col("http_status"), F.col("value")))
    best = usable.groupBy(*SLICE, "hour").agg(F.max_by("value", "attempts").alias("value"))
    before = _stored(spark, messages, MESSAGES, hours).select(*SLICE)
    records = F.coalesce(F.json_array_length("value"), F.lit(1))
    new = best.join(before, SLICE, "left_anti").select(*SLICE, records.alias("records"), "value", "hour")
    if topic:
        append_values(new.select("value"), topic)
    new.write.mode("append").partitionBy("hour").parquet(messages)


def poll_api(feeds: DataFrame, ask: Callable[[DataFrame], DataFrame], job: str, begin: str, end: str | None = None,
             first: int = 2, step: int = 5, slices: int = 720, topic: str | None = None,
             trigger: str = "5 seconds") -> StreamingQuery:
    """Start polling every feed from ``begin`` (14 digits, UTC) up to ``end``, or for good.

    The first slice lasts ``first`` seconds, the others ``step``, and a micro-batch takes at most ``slices`` of them.
    Answers, messages and progress are kept in the folder ``job``; started again on it, the query goes on.
    """
    spark = feeds.sparkSession
    spark.dataSource.register(PollSlices)
    plan = {"begin": begin, "first": first, "step": step}
    source = spark.readStream.format("poll_slices").options(**plan, slices=slices, **({"end": end} if end else {})).load()
    run = poll_batch(feeds, ask, f"{job}/answers", f"{job}/messages", plan, topic)
    return (source.writeStream.foreachBatch(run).option("checkpointLocation", f"{job}/checkpoint")
            .trigger(processingTime=trigger).start())


def read_polled(spark: SparkSession, job: str) -> DataFrame:
    """Every published message of a polling job with its slice."""
    return _stored(spark, f"{job}/messages", MESSAGES, ("", "~")).select(*SLICE, "records", "value")


def recorded(responses: DataFrame, usable: Callable[[Column, Column], Column] = is_usable) -> Callable[[DataFrame], DataFrame]:
    """Answer requests from recorded attempts instead of the live API: by the last usable attempt, or else the last."""
    order = F.struct(usable(F.col("http_status"), F.col("body")), "attempt", "requested_at", "response_id")
    last = responses.groupBy(*SLICE).agg(F.countDistinct("response_id").alias("attempts"),
                                         F.max_by(F.struct("http_status", F.col("body").alias("value")), order).alias("a"))
    last = last.select(*SLICE, "attempts", "a.http_status", "a.value")
    return lambda requests: requests.join(last, SLICE)
