"""Jobs over the typed readings derived from the topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.operators import alerts as AL
from sensorium.operators import messages as M
from sensorium.operators import rollups as R
from sensorium.operators.spread import spread_by_size
from sensorium.session import configure, scratch_path, shared_root
from sensorium.sources.tables import read_messages, read_table

SPAN_START = "2024-03-04 00:00:00"
SPAN_END = "2024-03-06 00:00:00"
SPAN_HOURS = 48


def readings_frame(spark: SparkSession, folder: str, extra: list[str] | None = None,
                   materialize: bool = False) -> DataFrame:
    """The typed readings of a data folder.

    ``materialize`` checkpoints them to the shared folder first; jobs whose plan
    reads the readings in several branches (self-joins on sequence numbers) then
    parse the messages once instead of once per branch.
    """
    configure(spark)
    r = M.readings_long(read_messages(spark, folder), extra)
    if materialize:
        shared_root(spark)
        r = r.checkpoint()
    return r


def hourly_frame(spark: SparkSession, folder: str, metric: str | None = None) -> DataFrame:
    """Hourly means per (name, metric, hour), checkpointed for jobs that read them in several branches.

    The hourly table is far smaller than the readings, so writing it once costs
    little and keeps the messages from being parsed once per branch.
    """
    r = readings_frame(spark, folder)
    if metric is not None:
        r = r.where(F.col("metric") == F.lit(metric))
    shared_root(spark)
    return R.hourly_metric_rollup(r).checkpoint()


def readings_long(spark: SparkSession, folder: str) -> DataFrame:
    """One typed reading per (name, metric, reading_time); the last published copy wins."""
    return readings_frame(spark, folder)


def readings_table_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the readings table partitioned by day and metric, then read it back.

    Reruns overwrite only the (day, metric) partitions they produce. Unreadable
    messages are written to a quarantine folder beside the table.
    """
    from sensorium.plans.parsing import malformed_frame

    from pyspark import StorageLevel

    configure(spark)
    target = target or scratch_path(spark, "readings")
    parsed = M.parsed(read_messages(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    write_readings_table(M.readings_long(parsed), f"{target}/table")
    malformed_frame(parsed).write.mode("overwrite").parquet(f"{target}/quarantine")
    parsed.unpersist()
    back = spark.read.parquet(f"{target}/table")
    return back.select("name", "metric", "reading_time", "value", "units", "type", "day")


def write_readings_table(readings: DataFrame, path: str, rows_per_file: int = 10_000_000) -> None:
    """Write readings partitioned by UTC day and metric, replacing only the partitions written.

    A day of one metric is written by as many tasks as its size asks for. A rerun over the same messages rewrites the
    same partitions with the same rows and leaves every other partition alone.
    """
    table = readings.withColumn("day", F.to_date("reading_time")).checkpoint()
    (spread_by_size(table, ["day", "metric"], rows_per_file).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "metric").parquet(path))


def hourly_metric_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_metric_rollup(readings_frame(spark, folder))


def daily_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_sensor_summary(readings_frame(spark, folder))


def five_minute_type_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return R.five_minute_type_rollup(readings_frame(spark, folder))


def metric_pivot_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return R.metric_pivot_hourly(readings_frame(spark, folder))


def metric_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return R.metric_coverage(readings_frame(spark, folder))


def latest_reading_per_sensor_metric(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_reading(readings_frame(spark, folder))


def sensor_uptime(spark: SparkSession, folder: str) -> DataFrame:
    return R.sensor_uptime(readings_frame(spark, folder), SPAN_START, SPAN_END, SPAN_HOURS)


def exact_metric_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    shared_root(spark)
    return R.exact_percentiles(readings_frame(spark, folder)).select(
        "metric", "n", "min_value", "p50", "p90", "p99", "max_value")


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_quantiles(readings_frame(spark, folder))


def approx_distinct_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_per_hour(readings_frame(spark, folder))


def approx_top_sensors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return R.top_sensors(readings_frame(spark, folder), k)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_catalog")


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return AL.threshold_alerts(readings_frame(spark, folder), _catalog(spark, folder))


def unit_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Per (name, metric, units): readings whose units differ from the catalog's."""
    r = readings_frame(spark, folder)
    cat = _catalog(spark, folder).select("metric", F.col("units").alias("catalog_units"))
    j = r.join(cat, "metric").where(F.col("units").isNotNull() & (F.col("units") != F.col("catalog_units")))
    return (j.groupBy("name", "metric", "units", "catalog_units")
            .agg(F.count("*").alias("readings"), F.min("reading_time").alias("first_time"),
                 F.max("reading_time").alias("last_time"))
            .select("name", "metric", "units", "catalog_units", "readings", "first_time", "last_time"))


def spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return AL.spike_alerts(readings_frame(spark, folder, materialize=True))


def rolling_zscore_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return AL.rolling_zscore_alerts(readings_frame(spark, folder, materialize=True))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    return AL.stuck_runs(readings_frame(spark, folder, materialize=True))


def sensor_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold, z-score and stuck-value alerts of a sensor that lie close together, as one incident each."""
    r = readings_frame(spark, folder, materialize=True)
    at = F.col("reading_time")
    found = [("threshold", AL.threshold_alerts(r, _catalog(spark, folder)), at, at), ("zscore", AL.rolling_zscore_alerts(r), at, at),
             ("stuck", AL.stuck_runs(r), F.col("run_start"), F.col("run_end"))]
    parts = [alerts.select("name", start.alias("start"), end.alias("end"), F.lit(rule).alias("rule"), "metric")
             for rule, alerts, start, end in found]
    return AL.incidents(parts[0].unionByName(parts[1]).unionByName(parts[2]).checkpoint())


def pollution_by_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Per air-quality sensor and pollutant: readings and their mean by the direction the wind comes from.

    An hour's wind is the direction of the sum of unit vectors of all readings of ``Wind Direction`` in it. Sector 0 is
    centred on north.
    """
    r = readings_frame(spark, folder, materialize=True).withColumn("hour", R.hour_of())
    angle = F.radians("value")
    wind = (r.where((F.col("metric") == "Wind Direction") & F.col("value").between(0, 360)).groupBy("hour")
            .agg(F.sum(F.sin(angle)).alias("east"), F.sum(F.cos(angle)).alias("north"))
            .where(F.hypot("east", "north") >= 1e-6))
    towards = F.degrees(F.atan2("east", "north")) + 360
    wind = wind.select("hour", (F.floor((towards + 11.25) / 22.5) % 16).cast("int").alias("sector"))
    pollutants = _catalog(spark, folder).where("theme = 'Air Quality'").select("metric")
    sums = (r.join(pollutants, "metric", "left_semi").join(wind, "hour").groupBy("name", "metric", "sector")
            .agg(F.count("*").alias("readings"), F.sum("value").alias("total")))
    whole = Window.partitionBy("name", "metric")
    mean = F.sum("total").over(whole) / F.sum("readings").over(whole)
    return (sums.withColumn("avg_value", F.col("total") / F.col("readings"))
            .withColumn("ratio", F.try_divide("avg_value", mean))
            .select("name", "metric", "sector", "readings", "avg_value", "ratio"))


def silent_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return AL.silent_periods(readings_frame(spark, folder, materialize=True))


def reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return AL.sessions(readings_frame(spark, folder, materialize=True))


def gap_fill_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    return AL.gap_fill(hourly_frame(spark, folder))


def alert_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    r = readings_frame(spark, folder, materialize=True)
    flagged = AL.rolling_zscore_alerts(r)
    return AL.alert_agreement(r, flagged, read_table(spark, folder, "fault_labels"))


def geo_grid_hourly(spark: SparkSession, folder: str, metric: str = "Temperature") -> DataFrame:
    """Mean of one metric per 0.01-degree grid cell and hour, at each reading's reported position."""
    r = readings_frame(spark, folder, extra=["coordinates"]).where(F.col("metric") == F.lit(metric))
    pos = F.from_json(F.col("coordinates"), "array<double>")
    r = (r.withColumn("_p", pos)
         .where((F.size("_p") == 2) & F.col("_p")[0].isNotNull() & F.col("_p")[1].isNotNull()))
    return (r.groupBy(F.floor(F.col("_p")[0] * 100).cast("long").alias("cell_lon"),
                      F.floor(F.col("_p")[1] * 100).cast("long").alias("cell_lat"),
                      R.hour_of().alias("hour"))
            .agg(F.countDistinct("name").alias("sensors"), F.count("*").alias("n"),
                 F.avg("value").alias("avg_value")))


def sensor_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: readings, metrics, threshold alerts, spikes and the longest silence.

    One checkpointed readings table feeds every branch. The longest silence is
    the greatest gap between consecutive reading times of the sensor (all
    metrics), counted on the day of the reading that ends it.
    """
    from sensorium.operators import sequence as S

    r = readings_frame(spark, folder, materialize=True)
    day = F.to_date("reading_time").alias("day")
    base = r.groupBy("name", day).agg(F.count("*").alias("readings"), F.countDistinct("metric").alias("metrics"))
    th = (AL.threshold_alerts(r, _catalog(spark, folder))
          .groupBy("name", day).agg(F.count("*").alias("threshold_alerts")))
    sp = AL.spike_alerts(r).groupBy("name", day).agg(F.count("*").alias("spikes"))
    times = r.select("name", "reading_time").distinct()
    prev = S.number_rows(times, ["name"], ["reading_time"], S.hour_slice(), previous=["reading_time"])
    gaps = (prev.where(F.col("prev_reading_time").isNotNull())
            .groupBy("name", day)
            .agg(F.max(F.col("reading_time").cast("long") - F.col("prev_reading_time").cast("long"))
                 .alias("longest_gap_s")))
    out = base.join(th, ["name", "day"], "left").join(sp, ["name", "day"], "left").join(gaps, ["name", "day"], "left")
    return out.select("name", "day", "readings", "metrics",
                      F.coalesce("threshold_alerts", F.lit(0)).alias("threshold_alerts"),
                      F.coalesce("spikes", F.lit(0)).alias("spikes"), "longest_gap_s")


def wind_pairs(readings: DataFrame, within_s: int = 60) -> DataFrame:
    """Each wind speed with the direction of the same sensor nearest to it in time, at most ``within_s`` seconds off; of
    two equally near, the earlier."""
    at = F.unix_micros("reading_time")
    slot = F.floor(at / (within_s * 1_000_000))
    directions = (readings.where((F.col("metric") == "Wind Direction") & F.col("value").between(0, 360))
                  .select("name", at.alias("_at"), F.col("value").alias("direction"), slot.alias("_slot")))
    speeds = (readings.where(F.col("metric") == "Wind Speed")
              .select("name", at.alias("_time"), F.col("value").alias("speed"),
                      F.explode(F.sequence(slot - 1, slot + 1)).alias("_slot")))
    away = F.abs(F.col("_at") - F.col("_time"))
    near = speeds.join(directions, ["name", "_slot"]).where(away <= within_s * 1_000_000)
    return (near.groupBy("name", "_time", "speed").agg(F.min_by("direction", F.struct(away, "_at")).alias("direction"))
            .select("name", "speed", "direction"))


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how hard the wind blows from each of 16 directions, per sensor. Sector 0 is centred on north."""
    pairs = wind_pairs(readings_frame(spark, folder, materialize=True))
    sector = (F.floor((F.col("direction") + 11.25) / 22.5) % 16).cast("int")
    counts = pairs.groupBy("name", sector.alias("sector")).agg(
        F.count("*").alias("n"), F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("name"))
    return counts.select("name", "sector", "n", share.alias("share"), "avg_speed", "max_speed")
