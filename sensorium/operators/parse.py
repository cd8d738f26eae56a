"""Parse topic messages into sensor records, flat rows and series entries.

All functions here are narrow (no shuffle): a message is parsed where it is read,
so the work spreads over as many tasks as the source has splits. Removing
redelivered copies is left to the caller, who can do it on the smallest data the
job produces instead of shuffling raw payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions import payload
from sensorium.schema import (DECLARED_METRICS, FLAT_COLUMNS, MESSAGE_SCHEMA, MESSAGE_TEXT_SCHEMA, METRIC_SCHEMA,
                              MISSING)

_TIME_KEY = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_messages(messages: DataFrame, value: str = "value", with_json: bool = False) -> DataFrame:
    """Add ``readable``, ``json`` (repaired text) and ``records`` (array of records).

    A message is readable when its text is a complete Python 2 literal or JSON
    text whose top level is a list of objects or one object; ``[]`` is readable
    and has no records. ``json`` and ``records`` are null for unreadable messages.

    Numbers that are dict values (readings, sensor height) are parsed from their
    source text, so they keep it exactly, with a mark before it that ``plain_text`` takes off. ``json`` (the repaired text with JSON
    numbers) is only built when ``with_json`` is set.

    Metric bodies are parsed as typed structs in the same pass. A record whose
    ``data`` comes out null (absent, or voided by a metric that is not an object)
    sends its message through a second parse that keeps each body as text and
    parses the bodies one by one, so only the odd metric is lost.

    The three columns come out of a one-row generator, so filters on them stay
    above the parse instead of being pushed into it, which would repeat it.
    """
    df = (messages.withColumn("_json", payload.literal_to_json(F.col(value), quote_numbers=True))
          .withColumn("_plain", payload.repair_json(F.col(value)) if with_json else F.lit(None).cast("string"))
          .withColumn("_complete", payload.is_one_value(F.col("_json"))))
    df = df.withColumn("_typed", F.from_json(F.col("_json"), MESSAGE_SCHEMA))
    retry = F.coalesce(F.exists(F.col("_typed"), lambda r: r["data"].isNull()), F.lit(False))
    by_body = F.transform(
        F.from_json(F.col("_json"), MESSAGE_TEXT_SCHEMA),
        lambda r: r.withField("data", F.transform_values(r["data"], lambda k, v: F.from_json(v, METRIC_SCHEMA))))
    df = df.withColumn("_parsed", F.when(retry, by_body).otherwise(F.col("_typed"))).drop("_typed")
    readable = F.coalesce(F.col(value).isNotNull() & F.col("_complete") & F.col("_parsed").isNotNull()
                          & ~F.exists(F.col("_parsed"), lambda r: r.isNull()), F.lit(False))
    result = F.struct(readable.alias("readable"), F.when(readable, F.col("_plain")).alias("json"),
                      F.when(readable, F.col("_parsed")).alias("records"))
    return df.select(*messages.columns, F.inline_outer(F.array(result)))


def explode_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of a readable message: ``keep`` columns, ``record_index``, ``record``.

    The outer form keeps Catalyst from inferring a non-empty filter in front of the
    generator, which would inline (and so repeat) the whole parse.
    """
    return (parsed.select(*keep, F.posexplode_outer(F.col("records")).alias("record_index", "record"))
            .where(F.col("record_index").isNotNull()))


def bool_text(c: Column) -> Column:
    """Booleans read from JSON as 'true'/'false' are stored as 'True'/'False'."""
    return F.when(c == "true", F.lit("True")).when(c == "false", F.lit("False")).otherwise(payload.plain_text(c))


def metric_body(record: Column, metric: str) -> Column:
    """The parsed body (meta and series) of one metric of a record, null if absent."""
    return F.try_element_at(record["data"], F.lit(metric))


def last_value(series: Column) -> Column:
    """The value of the last entry in written order (null if empty)."""
    return payload.plain_text(F.try_element_at(F.map_values(series), F.lit(-1)))


def latest_value(series: Column) -> Column:
    """The value of the entry with the greatest time key (keys compare as text)."""
    return payload.plain_text(F.array_max(F.map_entries(series))["value"])


def attribute_columns(record: Column) -> dict[str, Column]:
    """The nine non-metric attributes of the flat row (before filling)."""
    def source(key: str) -> Column:
        return payload.plain_text(F.try_element_at(record["source"], F.lit(key)))

    document = F.when(F.map_contains_key(record["source"], "document"), F.coalesce(source("document"), F.lit("None")))
    return {
        "active": bool_text(record["active"]),
        "type": payload.plain_text(record["type"]),
        "coordinates": record["geom"]["coordinates"],
        "sensor_height": payload.plain_text(record["sensor_height"]),
        "source_name": source("fancy_name"),
        "db_name": source("db_name"),
        "document": document,
        "webDisplay": source("web_display_name"),
        "third_party": bool_text(source("third_party")),
    }


def flat_columns(record: Column, pick: str = "last") -> list[Column]:
    """The 22 flat-row columns of a record, missing values filled with 'no_value'.

    Each declared metric column holds one reading of its series: the last entry in
    written order (``pick='last'``) or the one with the greatest time key
    (``pick='latest'``).
    """
    picker = last_value if pick == "last" else latest_value
    exprs = dict(attribute_columns(record))
    exprs["name"] = payload.plain_text(record["name"])
    for metric, column in DECLARED_METRICS.items():
        exprs[column] = picker(metric_body(record, metric)["data"])
    return [F.coalesce(exprs[c], F.lit(MISSING)).alias(c) for c in FLAT_COLUMNS]


def flatten(records: DataFrame, keep: list[str], pick: str = "last") -> DataFrame:
    """Flat 22-column rows of exploded records, with the ``keep`` columns after them."""
    return records.select(*flat_columns(F.col("record"), pick), *keep)


def metric_entries(records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per metric of each record: ``metric``, ``units`` and ``series``.

    Metric bodies arrive parsed with the message.
    """
    bodies = F.transform(F.map_entries(F.col("record")["data"]),
                         lambda e: F.struct(e["key"].alias("metric"), e["value"].alias("body")))
    df = (records.select(*keep, F.col("record_index"),
                         payload.plain_text(F.col("record")["name"]).alias("name"),
                         payload.plain_text(F.col("record")["type"]).alias("type"),
                         F.col("record")["geom"]["coordinates"].alias("coordinates"),
                         F.explode_outer(bodies).alias("m"))
          .where(F.col("m").isNotNull()))
    return df.select(*keep, "record_index", "name", "type", "coordinates",
                     payload.plain_text(F.col("m")["metric"]).alias("metric"),
                     payload.plain_text(F.col("m")["body"]["meta"]["units"]).alias("units"),
                     F.col("m")["body"]["data"].alias("series"))


def series_entries(metrics: DataFrame, keep: list[str]) -> DataFrame:
    """One row per series entry: ``entry_index``, ``time_key``, ``reading`` (its text) and ``is_number``."""
    entries = (metrics.select(*keep, "record_index", "name", "type", "coordinates", "metric", "units",
                              F.posexplode_outer(F.col("series")).alias("entry_index", "time_key", "_reading"))
               .where(F.col("entry_index").isNotNull()))
    return (entries.withColumn("reading", payload.plain_text(F.col("_reading")))
            .withColumn("is_number", payload.is_number(F.col("_reading"))).drop("_reading"))


def reading_time(time_key: Column) -> Column:
    """The UTC timestamp of a 'yyyy-MM-dd HH:mm:ss' series key, null if it has another form."""
    return F.when(time_key.rlike(_TIME_KEY), F.try_to_timestamp(time_key, F.lit("yyyy-MM-dd HH:mm:ss")))


def number_value(text: Column) -> Column:
    """The double value of number text, null for anything that is not a plain number."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))
