"""Sensor registry, attribute history and metrics outside the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.payload import plain_text
from sensorium.operators import messages as M
from sensorium.operators import parse as P
from sensorium.operators import sequence as S
from sensorium.schema import MESSAGE_ID, MISSING
from sensorium.session import configure, shared_root
from sensorium.sources.tables import read_messages, read_table

ATTRIBUTES = ["type", "active", "coordinates", "sensor_height", "source_name", "db_name", "document",
              "webDisplay", "third_party"]


def named_records(messages: DataFrame) -> DataFrame:
    """Records with a non-null name, their nine flat-row attributes and message position."""
    recs = M.message_records(messages)
    attrs = P.attribute_columns(F.col("record"))
    return (recs.where(F.col("record")["name"].isNotNull())
            .select(*MESSAGE_ID, "published_at", "record_index", plain_text(F.col("record")["name"]).alias("name"),
                    *[F.coalesce(attrs[a], F.lit(MISSING)).alias(a) for a in ATTRIBUTES]))


def sensor_registry_frame(messages: DataFrame) -> DataFrame:
    """Current attributes of every named sensor, from its newest record, with first and last sighting."""
    r = named_records(messages)
    newest = F.max_by(F.struct(*ATTRIBUTES), F.struct("published_at", "msg_offset", "record_index"))
    g = (r.groupBy("name")
         .agg(newest.alias("a"), F.min("published_at").alias("first_seen"), F.max("published_at").alias("last_seen"),
              F.countDistinct(*MESSAGE_ID).alias("messages")))
    return g.select("name", *[F.col("a")[c].alias(c) for c in ATTRIBUTES], "first_seen", "last_seen", "messages")


def sensor_registry(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return sensor_registry_frame(read_messages(spark, folder))


def sensor_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity-dated runs of identical attributes per sensor, in publication order."""
    configure(spark)
    r = named_records(read_messages(spark, folder)).dropDuplicates(MESSAGE_ID + ["record_index"])
    shared_root(spark)
    r = r.withColumn("_attrs", F.to_json(F.array(*ATTRIBUTES))).checkpoint()
    prev = S.number_rows(r, ["name"], ["published_at", "msg_offset", "record_index"],
                      F.date_trunc("hour", F.col("published_at")), previous=["_attrs"])
    starts = F.col("prev__attrs").isNull() | (F.col("_attrs") != F.col("prev__attrs"))
    runs = S.run_ids(prev, ["name"], starts)
    first = F.min_by(F.struct("published_at", *ATTRIBUTES), "_seq")
    g = runs.groupBy("name", "_run").agg(first.alias("f"))
    g = g.select("name", "_run", F.col("f")["published_at"].alias("valid_from"),
                 *[F.col("f")[c].alias(c) for c in ATTRIBUTES])
    nxt = g.select("name", (F.col("_run") - 1).alias("_run"), F.col("valid_from").alias("valid_to"))
    return (g.join(nxt, ["name", "_run"], "left")
            .select("name", "valid_from", "valid_to", *ATTRIBUTES))


def undeclared_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics in payloads that the catalog does not declare, with sensors, entries and messages."""
    configure(spark)
    recs = M.message_records(read_messages(spark, folder), MESSAGE_ID)
    per = recs.select(*MESSAGE_ID, "record_index", plain_text(F.col("record")["name"]).alias("name"),
                      F.explode(F.map_entries(F.col("record")["data"])).alias("m"))
    per = per.select(*MESSAGE_ID, "record_index", "name", F.col("m")["key"].alias("metric"),
                     F.coalesce(F.size(F.col("m")["value"]["data"]), F.lit(0)).alias("entries"))
    per = per.dropDuplicates(MESSAGE_ID + ["record_index", "metric"])
    declared = read_table(spark, folder, "metric_catalog").where(F.col("declared")).select("metric")
    odd = per.join(declared, "metric", "left_anti")
    return (odd.groupBy("metric")
            .agg(F.countDistinct("name").alias("sensors"), F.sum(F.greatest("entries", F.lit(0))).cast("long")
                 .alias("entries"), F.countDistinct(*MESSAGE_ID).alias("messages")))
