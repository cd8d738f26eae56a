"""Jobs that watch the feeds: delivery lag, late and replayed data, volumes and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import messages as M
from sensorium.operators import parse as P
from sensorium.operators.ingest_log import RANGE, in_ranges
from sensorium.schema import MESSAGE_ID
from sensorium.session import configure
from sensorium.sources.tables import read_messages, read_table

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_messages(spark, folder)


def message_stats(messages: DataFrame) -> DataFrame:
    """Per message (copies collapsed): feed, publish time, readability, records, entries, bytes.

    Counting happens inside each message with higher-order functions, so no
    record or entry rows are materialised; copies collapse in an aggregate keyed
    by the message identity.
    """
    parsed = P.parse_messages(messages)

    def entries_of(rec):
        return F.aggregate(F.map_values(rec["data"]), F.lit(0).cast("long"),
                           lambda acc, v: acc + F.coalesce(F.greatest(F.size(v["data"]), F.lit(0)).cast("long"),
                                                        F.lit(0).cast("long")))

    per = parsed.select(
        *MESSAGE_ID, "msg_key", "published_at", "readable",
        F.coalesce(F.greatest(F.size("records"), F.lit(0)), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.aggregate("records", F.lit(0).cast("long"),
                               lambda acc, r: acc + F.coalesce(entries_of(r), F.lit(0).cast("long"))),
                   F.lit(0).cast("long")).alias("entries"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("bytes"))
    return per.groupBy(*MESSAGE_ID).agg(*[F.first(c).alias(c) for c in
                                          ["msg_key", "published_at", "readable", "records", "entries", "bytes"]])


def feed_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, records, series entries and payload bytes per feed and publish hour."""
    s = message_stats(_messages(spark, folder))
    return (s.groupBy(F.col("msg_key").alias("feed"), F.date_trunc("hour", "published_at").alias("hour"))
            .agg(F.count("*").alias("messages"), F.sum("records").alias("records"),
                 F.sum("entries").alias("entries"), F.sum("bytes").alias("bytes")))


def ingest_lag_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and publish hour: how long after their newest reading messages reached the topic."""
    parsed = P.parse_messages(_messages(spark, folder))
    # Times are compared inside each message, so no row is made for each of its readings.
    series = F.flatten(F.transform("records", lambda r: F.coalesce(F.map_values(r["data"]), F.array())))
    keys = F.flatten(F.transform(series, lambda body: F.coalesce(F.map_keys(body["data"]), F.array().cast("array<string>"))))
    newest = parsed.select(*MESSAGE_ID, "msg_key", "published_at",
                           F.array_max(F.transform(keys, P.reading_time)).alias("newest")).where(F.col("newest").isNotNull())
    newest = M.distinct_messages(newest)
    lag = (F.unix_micros("published_at") - F.unix_micros("newest")) / F.lit(1e6)
    return (newest.groupBy(F.col("msg_key").alias("feed"), F.date_trunc("hour", "published_at").alias("hour"))
            .agg(F.count("*").alias("messages"), F.avg(lag).alias("avg_lag_s"), F.max(lag).alias("max_lag_s")))


def late_readings(spark: SparkSession, folder: str, late_after_s: int = 300) -> DataFrame:
    """Series entries that reached the topic more than ``late_after_s`` seconds after their time."""
    e = M.series_entries(_messages(spark, folder)).where(F.col("name").isNotNull())
    e = e.withColumn("reading_time", P.reading_time(F.col("time_key"))).where(F.col("reading_time").isNotNull())
    lag = (F.unix_micros("published_at") - F.unix_micros("reading_time")) / F.lit(1e6)
    late = e.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > late_after_s)
    return (late.dropDuplicates(["topic", "topic_partition", "msg_offset", "name", "metric", "reading_time"])
            .select("topic_partition", "msg_offset", "name", "metric", "reading_time", "published_at",
                    "lag_seconds"))


def replayed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads published more than once under different offsets, with their first publication.

    Messages are grouped by a SHA-256 digest of the exact text, so the shuffle
    carries 32-byte keys instead of payloads of up to hundreds of kilobytes.
    """
    parsed = P.parse_messages(_messages(spark, folder))
    keep = parsed.where(F.col("readable") & (F.size("records") > 0))
    per = (keep.select(*MESSAGE_ID, "msg_key", "published_at", F.sha2("value", 256).alias("digest"))
           .dropDuplicates(MESSAGE_ID))
    first = F.min_by(F.struct("msg_key", "topic_partition", "msg_offset"),
                     F.struct("published_at", "topic_partition", "msg_offset"))
    g = (per.groupBy("digest")
         .agg(first.alias("f"), F.count("*").alias("copies"), F.max("published_at").alias("last_published_at"))
         .where(F.col("copies") >= 2))
    return g.select(F.col("f")["msg_key"].alias("msg_key"), F.col("f")["topic_partition"].alias("topic_partition"),
                    F.col("f")["msg_offset"].alias("msg_offset"), "copies", "last_published_at")


def sampled_message_audit(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of messages with readability and record counts.

    Each message is kept when a seeded hash of its identity falls under the
    fraction, so the choice does not depend on partitioning or run.
    """
    msgs = _messages(spark, folder)
    u = (F.pmod(F.xxhash64(*MESSAGE_ID, F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0))
    chosen = msgs.where(u < F.lit(fraction))
    parsed = P.parse_messages(chosen)
    out = parsed.select(*MESSAGE_ID, "readable",
                        F.coalesce(F.size("records"), F.lit(0)).cast("int").alias("records"))
    return M.distinct_messages(out).select("topic_partition", "msg_offset", "readable", "records")


def ingest_latency(messages: DataFrame, commits: DataFrame, target_s: float = 5.0) -> DataFrame:
    """Per committed micro-batch, the seconds from a message's publishing to its commit, and how many took longer than
    ``target_s``.

    A batch that ran again keeps its first commit.
    """
    published = messages.groupBy(*MESSAGE_ID).agg(F.min("published_at").alias("published_at"))
    committed = (commits.groupBy("batch_id").agg(F.min("committed_at").alias("committed_at"))
                 .where(F.col("committed_at").isNotNull()))
    batches = (in_ranges(published, commits.select("batch_id", *RANGE))
               .select("batch_id", *MESSAGE_ID, "published_at").distinct().join(committed, "batch_id"))
    latency = (F.unix_micros("committed_at") - F.unix_micros("published_at")) / F.lit(1e6)
    return batches.groupBy("batch_id", "committed_at").agg(
        F.count("*").alias("messages"), F.avg(latency).alias("avg_latency_s"), F.max(latency).alias("max_latency_s"),
        F.count_if(latency > target_s).alias("late_messages"))


def stream_ingest_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long messages waited for their commit to the hot table, per micro-batch of the ingest job's log."""
    configure(spark)
    return ingest_latency(read_table(spark, folder, "sensor_messages"), read_table(spark, folder, "ingest_commits"))
