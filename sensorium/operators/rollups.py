"""Aggregations over the typed readings table (name, metric, reading_time, value, units, type).

Every rollup is a grouped aggregate: Spark combines partial results map-side, so a
sensor or metric holding a large share of the readings is reduced in every task
before its (small) partial rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.schema import DECLARED_METRICS


def hour_of(ts: str = "reading_time"):
    return F.date_trunc("hour", F.col(ts))


def hourly_metric_rollup(readings: DataFrame) -> DataFrame:
    """Per (name, metric, UTC hour): count, min, max and mean of the values."""
    return (readings.groupBy("name", "metric", hour_of().alias("hour"))
            .agg(F.count("*").alias("n"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("avg_value")))


def daily_sensor_summary(readings: DataFrame) -> DataFrame:
    """Per (name, metric, UTC day): count, min, max, mean, sample stddev, first and last time."""
    return (readings.groupBy("name", "metric", F.to_date("reading_time").alias("day"))
            .agg(F.count("*").alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.avg("value").alias("avg_value"), F.stddev_samp("value").alias("stddev_value"),
                 F.min("reading_time").alias("first_time"), F.max("reading_time").alias("last_time")))


def five_minute_type_rollup(readings: DataFrame) -> DataFrame:
    """Per (type, metric, five-minute window aligned to 00:00 UTC) across the network."""
    w = F.window("reading_time", "5 minutes")["start"]
    return (readings.groupBy("type", "metric", w.alias("window_start"))
            .agg(F.countDistinct("name").alias("sensors"), F.count("*").alias("n"),
                 F.avg("value").alias("avg_value"), F.max("value").alias("max_value")))


def metric_pivot_hourly(readings: DataFrame) -> DataFrame:
    """One row per (name, hour) with the hourly mean of each declared metric as a column."""
    declared = list(DECLARED_METRICS)
    wide = (readings.where(F.col("metric").isin(declared))
            .groupBy("name", hour_of().alias("hour")).pivot("metric", declared).agg(F.avg("value")))
    return wide.select("name", "hour", *[F.col(f"`{m}`").alias(c) for m, c in DECLARED_METRICS.items()])


def metric_coverage(readings: DataFrame) -> DataFrame:
    """Per (name, metric): first and last reading time, count and distinct active hours."""
    return (readings.groupBy("name", "metric")
            .agg(F.min("reading_time").alias("first_time"), F.max("reading_time").alias("last_time"),
                 F.count("*").alias("readings"), F.countDistinct(hour_of()).alias("active_hours")))


def latest_reading(readings: DataFrame) -> DataFrame:
    """Per (name, metric): the newest reading and the number of readings."""
    return (readings.groupBy("name", "metric")
            .agg(F.max_by(F.struct("reading_time", "value"), "reading_time").alias("w"),
                 F.count("*").alias("readings"))
            .select("name", "metric", F.col("w")["reading_time"].alias("reading_time"),
                    F.col("w")["value"].alias("value"), "readings"))


def sensor_uptime(readings: DataFrame, start: str, end: str, hours: int) -> DataFrame:
    """Per name: distinct hours with a reading in [start, end) and their share of ``hours``."""
    inside = readings.where((F.col("reading_time") >= F.to_timestamp(F.lit(start)))
                            & (F.col("reading_time") < F.to_timestamp(F.lit(end))))
    return (inside.groupBy("name").agg(F.countDistinct(hour_of()).alias("active_hours"))
            .withColumn("uptime", F.col("active_hours") / F.lit(float(hours))))


def exact_percentiles(readings: DataFrame, qs=(0.5, 0.9, 0.99), slices: int = 64) -> DataFrame:
    """Exact nearest-rank percentiles per metric, with count, min and max.

    Readings are reduced to (metric, value, count). The running count over a
    metric's values, in value order, then finds for each q the smallest value
    whose running count reaches ceil(q * n). The running count is two-level, as
    in the sequence operators: values are numbered inside slices of their metric that
    hold about equally many distinct values, wherever these lie, and summed in
    fixed-size chunks, so no task holds all distinct values of a metric.
    """
    from sensorium.operators import sequence as S

    counts = readings.groupBy("metric", "value").agg(F.count("*").cast("double").alias("c")).checkpoint()
    cuts = F.percentile_approx("value", [i / slices for i in range(1, slices)])
    span = counts.groupBy("metric").agg(cuts.alias("_cuts"), F.sum("c").alias("n"))
    sliced = counts.join(span, "metric")
    slice_of = F.size(F.filter("_cuts", lambda cut: cut < F.col("value")))
    numbered = S.number_rows(sliced, ["metric"], ["value"], slice_of)
    running = S.cumulative_sums(numbered, ["metric"], ["c"]).withColumn("cum", F.col("cum_c") + F.col("c"))
    aggs = [F.first("n").cast("long").alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value")]
    for q in qs:
        label = f"p{int(round(q * 100))}"
        rank = F.ceil(F.col("n") * F.lit(q))
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("value"))).alias(label))
    return running.groupBy("metric").agg(*aggs)


def approx_quantiles(readings: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quantiles per metric (rank error about n / accuracy)."""
    est = F.percentile_approx("value", list(qs), accuracy)
    out = readings.groupBy("metric").agg(F.count("*").alias("n"), est.alias("q"))
    return out.select("metric", "n", *[F.col("q")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(qs)])


def approx_distinct_per_hour(readings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct sensors per UTC hour from mergeable HLL sketches.

    The sketches merge map-side, so memory per task is bounded by the sketch size
    whatever the number of sensors.
    """
    sketches = readings.groupBy(hour_of().alias("hour")).agg(F.hll_sketch_agg("name", lg_k).alias("s"))
    return sketches.select("hour", F.round(F.hll_sketch_estimate("s")).cast("double").alias("sensors"))


def top_sensors(readings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` names with the most readings.

    Counts are combined map-side and the top ``k`` is taken per partition before
    the final merge, so no task holds more than one partition's partial counts and
    ``k`` rows per partition.
    """
    counts = readings.groupBy("name").agg(F.count("*").cast("double").alias("readings"))
    return counts.orderBy(F.col("readings").desc(), F.col("name")).limit(k)
