"""Derived message datasets shared by many jobs: records, flat rows and readings.

A topic may redeliver a record (same topic, partition and offset). Jobs whose
result has one row per message or record drop the copies on that identity after
parsing, on the smaller parsed rows rather than the raw payloads. Jobs that
collapse rows anyway (distinct flat rows, readings per sensor, metric and time)
need no separate copy removal, since copies collapse with everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.operators import parse as P
from sensorium.schema import DECLARED_METRICS, FLAT_COLUMNS, MESSAGE_ID

POSITION = ["topic", "topic_partition", "msg_offset", "msg_key", "published_at"]


def as_messages(df: DataFrame, topic: str = "backfill") -> DataFrame:
    """Give rows holding only a ``value`` (and optionally ``feed``) the topic record's columns."""
    cols = set(df.columns)
    return df.select(
        F.lit(topic).alias("topic"),
        (F.col("topic_partition") if "topic_partition" in cols else F.lit(None).cast("int")).alias("topic_partition"),
        (F.col("msg_offset") if "msg_offset" in cols else F.lit(None).cast("long")).alias("msg_offset"),
        (F.col("feed") if "feed" in cols else F.lit(None).cast("string")).alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        (F.col("published_at") if "published_at" in cols else F.lit(None).cast("timestamp")).alias("published_at"))


def parsed(messages: DataFrame) -> DataFrame:
    """Messages with their parse columns; frames that already carry them pass unchanged.

    A job that derives several outputs from one batch parses it once, persists
    the result and hands it to each operator.
    """
    return messages if "records" in messages.columns else P.parse_messages(messages)


def message_records(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per sensor record of every readable message, with its message columns."""
    keep = keep or POSITION
    return P.explode_records(parsed(messages), keep)


def distinct_messages(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Drop redelivered copies: one row per message identity (plus ``extra`` key columns)."""
    return df.dropDuplicates(MESSAGE_ID + (extra or []))


def flat_records(messages: DataFrame, pick: str = "last") -> DataFrame:
    """Flat 22-column rows, one per record of each message, with the message position."""
    return P.flatten(message_records(messages), POSITION + ["record_index"], pick)


def distinct_flat_rows(messages: DataFrame) -> DataFrame:
    """Each distinct 22-value flat row over all records of all messages."""
    return flat_records(messages).select(*FLAT_COLUMNS).distinct()


def series_entries(messages: DataFrame, declared_only: bool = False) -> DataFrame:
    """One row per series entry of every metric of every record.

    Columns: the message position, ``record_index``, ``name``, ``type``, ``metric``,
    ``units``, ``entry_index``, ``time_key`` (key text), ``reading`` (its text) and ``is_number``.
    """
    metrics = P.metric_entries(message_records(messages), POSITION)
    if declared_only:
        metrics = metrics.where(F.col("metric").isin(list(DECLARED_METRICS)))
    return P.series_entries(metrics, POSITION)


def reading_candidates(messages: DataFrame) -> DataFrame:
    """Series entries that are readings: a named record, a time key and a number."""
    entries = series_entries(messages).where(F.col("name").isNotNull())
    return (entries
            .withColumn("reading_time", P.reading_time(F.col("time_key")))
            .withColumn("value", F.when(F.col("is_number"), P.number_value(F.col("reading"))))
            .where(F.col("reading_time").isNotNull() & F.col("value").isNotNull()))


def readings_long(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The typed readings table: one row per (name, metric, reading_time).

    When several messages carry the same reading, the one published last wins
    (then the greatest offset, then the later record and entry). The reduction is
    an aggregate, so it combines map-side before the shuffle and a hot sensor's
    copies never gather in one task. ``extra`` adds columns of the winning record
    (such as ``coordinates``).
    """
    extra = extra or []
    c = reading_candidates(messages)
    order = F.struct("published_at", "msg_offset", "topic_partition", "record_index", "entry_index")
    won = (c.groupBy("name", "metric", "reading_time")
           .agg(F.max_by(F.struct("value", "units", "type", *extra), order).alias("w")))
    return won.select("name", "metric", "reading_time",
                      *[F.col("w")[c].alias(c) for c in ["value", "units", "type", *extra]])


def first_arrival_readings(messages: DataFrame) -> DataFrame:
    """Readings where, among equal (name, metric, reading_time), the first arrival wins.

    Arrival order is published_at, then topic_partition, then msg_offset.
    """
    c = reading_candidates(messages)
    order = F.struct("published_at", "topic_partition", "msg_offset", "record_index", "entry_index")
    won = (c.groupBy("name", "metric", "reading_time")
           .agg(F.min_by(F.struct("value", "units", "type"), order).alias("w")))
    return won.select("name", "metric", "reading_time", F.col("w")["value"].alias("value"))
