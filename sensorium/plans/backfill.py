"""Backfills: poll slices for requested ranges, recorded API responses and publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import messages as M
from sensorium.session import configure, scratch_path
from sensorium.sources import http
from sensorium.sources.tables import read_table

DATA_END = "20240306000000"
BLOCK = 10_000


def _ts14(c: Column) -> Column:
    return F.when(c.rlike(r"^\d{14}$"), F.try_to_timestamp(c, F.lit("yyyyMMddHHmmss")))


def _fmt14(c: Column) -> Column:
    return F.date_format(c, "yyyyMMddHHmmss")


def plan_ranges(ranges: DataFrame, data_end: str = DATA_END) -> DataFrame:
    """Distinct ranges with parsed bounds, slice lengths, slice count and ``valid``.

    A range is valid when both bounds are 14-digit ``yyyyMMddHHmmss`` times (a
    null end means ``data_end``), begin < end and both slice lengths are positive.
    """
    r = ranges.dropDuplicates(["range_id"])
    begin = _ts14(F.col("begin_time"))
    end = _ts14(F.coalesce(F.col("end_time"), F.lit(data_end)))
    first = F.coalesce(F.col("first_seconds"), F.lit(2)).cast("long")
    step = F.coalesce(F.col("step_seconds"), F.lit(5)).cast("long")
    r = r.select("range_id", "feed", "begin_time", "end_time", begin.alias("b"), end.alias("e"),
                 first.alias("first"), step.alias("step"))
    span = F.col("e").cast("long") - F.col("b").cast("long")
    rest = F.greatest(F.lit(0), span - F.col("first"))
    count = F.lit(1) + F.ceil(rest / F.col("step")).cast("long")
    valid = (F.col("b").isNotNull() & F.col("e").isNotNull() & (F.col("b") < F.col("e"))
             & (F.col("first") > 0) & (F.col("step") > 0))
    return r.withColumn("valid", F.coalesce(valid, F.lit(False))).withColumn("slices", F.when(valid, count))


def _slice_bounds(number: Column, first: Column, step: Column) -> tuple[Column, Column]:
    """Seconds from the start of a range to the start and end of its slice ``number``."""
    start = F.when(number == 0, F.lit(0)).otherwise(first + (number - 1) * step)
    return start, F.when(number == 0, first).otherwise(start + step)


def poll_slices(ranges: DataFrame, data_end: str = DATA_END) -> DataFrame:
    """Cut every valid range into adjacent poll slices [start, end).

    Slice 0 lasts ``first_seconds`` and later ones ``step_seconds``; slices are
    made while their start is before the range end, and the last keeps its full
    length. Long ranges are first cut into blocks of slices that are spread over
    tasks, so no task generates a whole range.
    """
    r = plan_ranges(ranges, data_end).where("valid")
    blocks = r.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.floor((F.col("slices") - 1) / F.lit(BLOCK)))))
    blocks = blocks.repartition("range_id", "block")
    lo = F.col("block") * BLOCK
    hi = F.least(F.col("slices"), lo + BLOCK) - 1
    s = blocks.withColumn("window_id", F.explode(F.sequence(lo, hi)))
    start_s, end_s = _slice_bounds(F.col("window_id"), F.col("first"), F.col("step"))
    s = (s.withColumn("start", F.timestamp_seconds(F.col("b").cast("long") + start_s))
          .withColumn("end", F.timestamp_seconds(F.col("b").cast("long") + end_s)))
    return s.select("range_id", "feed", "window_id", "start", "end",
                    _fmt14(F.col("start")).alias("start_time"), _fmt14(F.col("end")).alias("end_time"))


def distinct_slices(ranges: DataFrame) -> DataFrame:
    """Each (feed, start_time, end_time) slice of the valid ranges once."""
    return poll_slices(ranges).select("feed", "start_time", "end_time").distinct()


def resolve_responses(responses: DataFrame) -> DataFrame:
    """The final recorded attempt of each (feed, start_time, end_time).

    The chosen attempt is the successful one with the greatest attempt number,
    then latest request, then greatest id; if no attempt succeeded, the greatest
    of all attempts in the same order.
    """
    r = responses.dropDuplicates(["response_id"])
    order = F.struct((F.col("http_status") == 200).alias("ok"), "attempt", "requested_at", "response_id")
    g = (r.groupBy("feed", "start_time", "end_time")
         .agg(F.countDistinct("response_id").alias("attempts"),
              F.max_by(F.struct("http_status", "body"), order).alias("c"),
              F.max_by("http_status", F.struct("attempt", "requested_at", "response_id")).alias("last_status")))
    return g.select("feed", "start_time", "end_time", "attempts",
                    F.col("c")["http_status"].alias("http_status"),
                    F.when(F.col("c")["http_status"] == 200, F.col("c")["body"]).alias("value"), "last_status")


def poll_windows(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return poll_slices(read_table(spark, folder, "backfill_ranges")).select(
        "range_id", "window_id", "start", "end", "start_time", "end_time")


def fetch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested slice resolved to its final recorded response."""
    configure(spark)
    resolved = resolve_responses(read_table(spark, folder, "api_responses"))
    return resolved.select("feed", "start_time", "end_time", "attempts", "http_status", "value")


def response_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded attempts per feed and HTTP status: attempts, slices and retries."""
    configure(spark)
    r = read_table(spark, folder, "api_responses").dropDuplicates(["response_id"])
    return (r.groupBy("feed", "http_status")
            .agg(F.countDistinct("response_id").alias("attempts"),
                 F.countDistinct("start_time", "end_time").alias("slices"),
                 F.sum((F.col("attempt") > 1).cast("long")).alias("retried")))


def backfill_refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Requested slices still lacking a successful response, with the reason."""
    configure(spark)
    slices = distinct_slices(read_table(spark, folder, "backfill_ranges"))
    resolved = resolve_responses(read_table(spark, folder, "api_responses"))
    j = slices.join(resolved, ["feed", "start_time", "end_time"], "left")
    return (j.where(F.col("http_status").isNull() | (F.col("http_status") != 200))
            .select("feed", "start_time", "end_time",
                    F.when(F.col("attempts").isNull(), F.lit("never_recorded")).otherwise(F.lit("failed"))
                    .alias("reason"), F.col("last_status").cast("int").alias("last_status")))


def slice_responses(ranges: DataFrame, responses: DataFrame) -> DataFrame:
    """The recorded answers that belong to each slice of the valid ranges: ``records`` and their joined list ``value``.

    Answers were recorded for bounds of their own. One belongs to the slice in which it starts, or to the first slice
    if it began before the range and reaches into it. Both sides are brought together by feed and hour, so an answer
    is only compared with ranges near it.
    """
    usable = responses.where((F.col("http_status") == 200) & F.json_array_length("body").isNotNull())
    order = F.struct("attempt", "requested_at", "response_id")
    answers = (usable.groupBy("feed", "start_time", "end_time").agg(F.max_by("body", order).alias("body"))
               .withColumn("s", F.unix_seconds(_ts14(F.col("start_time")))).withColumn("e", F.unix_seconds(_ts14(F.col("end_time"))))
               .where(F.col("s") <= F.col("e")))
    answers = answers.withColumn("hour", F.explode(F.sequence(F.floor(F.col("s") / 3600), F.floor(F.col("e") / 3600))))
    begin, number = F.unix_seconds("b"), F.col("number")
    r = plan_ranges(ranges).where("valid").withColumn("begin", begin)
    r = r.withColumn("last", F.col("begin") + _slice_bounds(F.col("slices") - 1, F.col("first"), F.col("step"))[1])
    r = r.select("feed", "begin", "last", "first", "step", F.explode(F.sequence(
        F.floor(F.col("begin") / 3600), F.floor((F.col("last") - 1) / 3600))).alias("hour"))
    counted = F.greatest(F.col("s"), F.col("begin"))
    inside = ((F.col("s") < F.col("last")) & ((F.col("s") >= F.col("begin")) | (F.col("e") > F.col("begin")))
              & (F.floor(counted / 3600) == F.col("hour")))
    late = counted - F.col("begin") - F.col("first")
    found = (answers.join(r, ["feed", "hour"]).where(inside)
             .withColumn("number", F.when(late < 0, F.lit(0)).otherwise(1 + F.floor(late / F.col("step")))))
    start, end = (F.timestamp_seconds(F.col("begin") + x) for x in _slice_bounds(number, F.col("first"), F.col("step")))
    lists = F.array_sort(F.collect_set(F.struct(F.col("start_time").alias("at"), F.col("end_time").alias("to"), "body")))
    grouped = found.groupBy("feed", _fmt14(start).alias("slice_start"), _fmt14(end).alias("slice_end")).agg(lists.alias("own"))
    inner = F.transform("own", lambda x: F.regexp_replace(x["body"], r"^\s*\[\s*|\s*\]\s*$", ""))
    count = F.aggregate("own", F.lit(0), lambda n, x: n + F.json_array_length(x["body"]))
    return grouped.select("feed", F.col("slice_start").alias("start_time"), F.col("slice_end").alias("end_time"),
                          count.alias("records"),
                          F.concat(F.lit("["), F.array_join(F.filter(inner, lambda x: x != ""), ","), F.lit("]")).alias("value"))


def backfill_messages(ranges: DataFrame, responses: DataFrame) -> DataFrame:
    """Every slice of the valid ranges with its status, record count and message value."""
    j = distinct_slices(ranges).join(slice_responses(ranges, responses), ["feed", "start_time", "end_time"], "left")
    status = F.when(F.col("value").isNotNull(), F.lit("published")).otherwise(F.lit("missing"))
    return j.select("feed", "start_time", "end_time", status.alias("status"), "records", "value")


def publish_slices(slices: DataFrame, target: str) -> DataFrame:
    """Append one message per published slice to the folder ``target``, skipping published ones.

    Slices already present in the folder are left out by an anti-join, so a
    rerun or a resume after a stop publishes no slice twice. Returns what was
    appended.
    """
    spark = slices.sparkSession
    todo = slices.where(F.col("status") == "published").select("feed", "start_time", "end_time", "value")
    done = http.read_published(spark, target)
    if done is not None:
        todo = todo.join(done.select("feed", "start_time", "end_time"), ["feed", "start_time", "end_time"],
                         "left_anti")
    todo.write.mode("append").parquet(target)
    return todo


def ingest_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Plan slices, take each slice's recorded response and publish one message per slice."""
    configure(spark)
    ranges = read_table(spark, folder, "backfill_ranges")
    out = backfill_messages(ranges, read_table(spark, folder, "api_responses"))
    target = scratch_path(spark, "backfill-topic")
    publish_slices(out, target)
    publish_slices(out, target)
    plan_ranges(ranges).where(~F.col("valid")).write.mode("errorifexists").parquet(target + "-rejected")
    return out


def live_api_ingest(spark: SparkSession, folder: str, begin: str = "20240304000000", end: str = "20240306000000",
                    slices: int = 8640) -> DataFrame:
    """Poll every feed slice by slice and publish each usable answer as one message.

    Recorded answers stand in for the live API. The polling query is stopped once it has caught up and started again,
    which adds nothing.
    """
    from sensorium.streaming.polling import poll_api, read_polled, recorded

    configure(spark)
    responses = read_table(spark, folder, "api_responses")
    job = scratch_path(spark, "api-polling")
    for _ in range(2):
        query = poll_api(responses.select("feed").distinct(), recorded(responses), job, begin, end, slices=slices,
                         trigger="0 seconds")
        query.processAllAvailable()
        query.stop()
    return read_polled(spark, job)


def backfill_to_hot(spark: SparkSession, folder: str, generation: int = 2024030600) -> DataFrame:
    """Replay a backfill end to end into the hot table under one generation."""
    from sensorium.operators import keys as K
    from sensorium.plans.hot import copy_into_new_table, hot_rows
    from sensorium.plans.parsing import process_messages_frame

    configure(spark)
    slices = backfill_messages(read_table(spark, folder, "backfill_ranges"),
                               read_table(spark, folder, "api_responses"))
    topic = scratch_path(spark, "backfill-topic")
    publish_slices(slices, topic)
    table = copy_into_new_table(spark, hot_rows(spark, folder), "backfill-hot")
    published = http.read_published(spark, topic)
    if published is not None:
        table.merge(process_messages_frame(M.as_messages(published)), generation)
    return K.dedup_rows(table.read_with_generation()).select(*K.FLAT_COLUMNS, "generation")


# ---- independent SQL answers over the stored tables (DuckDB dialect), used by the tests ----

_RANGES_SQL = """
WITH r AS (SELECT DISTINCT ON (range_id) range_id, feed, begin_time, coalesce(end_time, '20240306000000') AS e_txt,
                  coalesce(first_seconds, 2) AS f, coalesce(step_seconds, 5) AS s FROM backfill_ranges),
p AS (SELECT *, CASE WHEN regexp_full_match(begin_time, '\\d{14}') THEN try_strptime(begin_time, '%Y%m%d%H%M%S') END AS b,
             CASE WHEN regexp_full_match(e_txt, '\\d{14}') THEN try_strptime(e_txt, '%Y%m%d%H%M%S') END AS e FROM r),
v AS (SELECT * FROM p WHERE b IS NOT NULL AND e IS NOT NULL AND b < e AND f > 0 AND s > 0),
w AS (SELECT range_id, feed, b, f, s,
             unnest(generate_series(0, CAST(ceil(greatest(0, epoch(e) - epoch(b) - f) / s) AS BIGINT))) AS window_id
      FROM v),
slices AS (SELECT range_id, feed, window_id,
                  b + to_seconds(CASE WHEN window_id = 0 THEN 0 ELSE f + (window_id - 1) * s END) AS "start",
                  b + to_seconds(CASE WHEN window_id = 0 THEN f ELSE f + window_id * s END) AS "end"
           FROM w)
"""

POLL_WINDOWS_SQL = _RANGES_SQL + """
SELECT range_id, window_id, "start", "end", strftime("start", '%Y%m%d%H%M%S') AS start_time,
       strftime("end", '%Y%m%d%H%M%S') AS end_time FROM slices
"""

_RESOLVED_SQL = """
resp AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
att AS (SELECT feed, start_time, end_time, count(DISTINCT response_id) AS attempts FROM resp GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed, start_time, end_time
                                        ORDER BY (http_status = 200) DESC, attempt DESC, requested_at DESC,
                                                 response_id DESC) AS rn,
                     row_number() OVER (PARTITION BY feed, start_time, end_time
                                        ORDER BY attempt DESC, requested_at DESC, response_id DESC) AS rl
           FROM resp),
chosen AS (SELECT feed, start_time, end_time, http_status, CASE WHEN http_status = 200 THEN body END AS value
           FROM ranked WHERE rn = 1),
lastst AS (SELECT feed, start_time, end_time, http_status AS last_status FROM ranked WHERE rl = 1)
"""

FETCH_WINDOWS_SQL = "WITH " + _RESOLVED_SQL + """
SELECT feed, start_time, end_time, attempts, http_status, value FROM chosen JOIN att USING (feed, start_time, end_time)
"""

RESPONSE_STATUS_SUMMARY_SQL = """
WITH resp AS (SELECT DISTINCT ON (response_id) * FROM api_responses)
SELECT feed, http_status, count(DISTINCT response_id) AS attempts, count(DISTINCT (start_time, end_time)) AS slices,
       count(*) FILTER (WHERE attempt > 1) AS retried
FROM resp GROUP BY feed, http_status
"""

BACKFILL_REFETCH_PLAN_SQL = _RANGES_SQL + ", " + _RESOLVED_SQL + """,
ds AS (SELECT DISTINCT feed, strftime("start", '%Y%m%d%H%M%S') AS start_time, strftime("end", '%Y%m%d%H%M%S') AS end_time
       FROM slices)
SELECT ds.feed, ds.start_time, ds.end_time,
       CASE WHEN att.attempts IS NULL THEN 'never_recorded' ELSE 'failed' END AS reason,
       lastst.last_status
FROM ds LEFT JOIN chosen USING (feed, start_time, end_time) LEFT JOIN att USING (feed, start_time, end_time)
        LEFT JOIN lastst USING (feed, start_time, end_time)
WHERE chosen.http_status IS NULL OR chosen.http_status <> 200
"""

INGEST_BACKFILL_SQL = _RANGES_SQL + """,
ok AS (SELECT feed, start_time, end_time, body, strptime(start_time, '%Y%m%d%H%M%S') AS s, strptime(end_time, '%Y%m%d%H%M%S') AS e
       FROM (SELECT *, row_number() OVER (PARTITION BY feed, start_time, end_time
                                          ORDER BY attempt DESC, requested_at DESC, response_id DESC) AS rn
             FROM api_responses WHERE http_status = 200 AND json_type(body) = 'ARRAY') WHERE rn = 1),
own AS (SELECT DISTINCT slices.feed, "start", "end", ok.start_time, ok.end_time, ok.body FROM slices JOIN ok
        ON slices.feed = ok.feed AND ((s >= "start" AND s < "end") OR (window_id = 0 AND s < "start" AND e > "start"))),
joined AS (SELECT feed, "start", "end", CAST(sum(json_array_length(body)) AS INTEGER) AS records,
                  '[' || coalesce(string_agg(nullif(trim(body, '[] '), ''), ',' ORDER BY start_time, end_time), '') || ']' AS value
           FROM own GROUP BY ALL)
SELECT DISTINCT slices.feed, strftime(slices."start", '%Y%m%d%H%M%S') AS start_time,
       strftime(slices."end", '%Y%m%d%H%M%S') AS end_time,
       CASE WHEN value IS NOT NULL THEN 'published' ELSE 'missing' END AS status, records, value
FROM slices LEFT JOIN joined USING (feed, "start", "end")
"""
