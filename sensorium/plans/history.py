"""Jobs over weeks of stored readings: unusual hours, forecasts and the choice of alert limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.operators import alerts as AL
from sensorium.operators import seasonal as SE
from sensorium.operators.levels import level_segments
from sensorium.session import configure, shared_root
from sensorium.sources.tables import read_table


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return SE.hourly_means(read_table(spark, folder, "reading_history"))


def seasonal_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a sensor is far from what it usually shows at that time of day."""
    return SE.unusual_hours(_hourly(spark, folder))


def level_shifts(spark: SparkSession, folder: str, least_days: int = 7) -> DataFrame:
    """Lasting changes in the level of a sensor's readings, as left by a move, a repair or a lost calibration."""
    configure(spark)
    return level_segments(read_table(spark, folder, "reading_history"), least_days)


def week_ahead_forecast(spark: SparkSession, folder: str, cut: str = "2024-02-26 00:00:00") -> DataFrame:
    """A forecast of the week from ``cut``, for every hour that can be compared with the hour a week before."""
    hourly = _hourly(spark, folder)
    start = F.to_timestamp(F.lit(cut))
    week = F.expr("INTERVAL 7 DAYS")
    coming = hourly.where((F.col("hour") >= start) & (F.col("hour") < start + week))
    wanted = coming.join(hourly.select(*SE.KEY, (F.col("hour") + week).alias("hour")), [*SE.KEY, "hour"], "left_semi")
    return SE.forecast_hours(hourly, wanted, start)


def alert_tuning(spark: SparkSession, folder: str, limits: tuple[int, ...] = (2, 3, 4, 5, 6, 8)) -> DataFrame:
    """How well the alerts of each z-score limit agree with labelled faults, per metric, and which limit is best.

    All limits are counted in one pass over the scored readings.
    """
    configure(spark)
    shared_root(spark)
    readings = read_table(spark, folder, "reading_history").dropDuplicates([*SE.KEY, "reading_time"])
    readings = readings.where(F.col("value").isNotNull() & ~F.isnan("value")).select(*SE.KEY, "reading_time", "value").checkpoint()
    z = F.abs(F.col("value") - F.col("mean_prev")) / F.when(F.col("sd_prev") > 0, F.col("sd_prev"))
    scored = AL.label_readings(AL.zscores(readings).withColumn("z", z), read_table(spark, folder, "fault_history"))
    flagged = [(limit, F.coalesce(F.col("z") >= limit, F.lit(False))) for limit in limits]
    counts = F.array(*(F.struct(F.lit(limit).alias("z_limit"), F.count_if(own & F.col("labelled")).alias("tp"),
                                F.count_if(own & ~F.col("labelled")).alias("fp"),
                                F.count_if(~own & F.col("labelled")).alias("fn")) for limit, own in flagged))
    each = scored.groupBy("metric").agg(counts.alias("counts")).select("metric", F.inline("counts"))
    f1 = F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    order = Window.partitionBy("metric").orderBy(F.desc_nulls_last("f1"), F.desc("z_limit"))
    return each.withColumn("f1", f1).withColumn("best", (F.row_number().over(order) == 1) & F.col("f1").isNotNull())
