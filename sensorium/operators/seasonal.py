"""What a sensor usually shows at a time of day, to forecast its values and to find unusual ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["name", "metric"]


def period_means(readings: DataFrame, unit: str) -> DataFrame:
    """The mean value of each name and metric in each UTC ``unit``, such as ``hour``, in a column of that name. Readings
    stored twice count once, and values that are null or no number are left out."""
    once = readings.select(*KEY, "reading_time", "value").dropDuplicates([*KEY, "reading_time"])
    return (once.where(F.col("value").isNotNull() & ~F.isnan("value"))
            .groupBy(*KEY, F.date_trunc(unit, "reading_time").alias(unit)).agg(F.avg("value").alias("value")))


def hourly_means(readings: DataFrame) -> DataFrame:
    """The mean value of each name and metric in each UTC hour."""
    return period_means(readings, "hour")


def median(values: Column) -> Column:
    """The median of an array without nulls: of an even number of values, the mean of the middle two."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_hours(hourly: DataFrame, days: int = 28, least: int = 14, limit: float = 4.0) -> DataFrame:
    """Hours whose mean is ``limit`` spreads or more from the median at the same hour on the ``days`` days before.

    The spread is the median distance from that median, scaled to a standard deviation. Hours with fewer than ``least``
    earlier values, or with equal ones, are not judged. A window holds one hour of the day of one sensor and metric, so
    even a sensor with very many readings has few rows in it.
    """
    day = F.unix_date(F.to_date("hour"))
    before = Window.partitionBy(*KEY, F.hour("hour")).orderBy(day).rangeBetween(-days, -1)
    judged = hourly.withColumn("earlier", F.collect_list("value").over(before)).where(F.size("earlier") >= least)
    judged = judged.withColumn("usual", median(F.col("earlier")))
    distances = F.transform("earlier", lambda x: F.abs(x - F.col("usual")))
    judged = judged.withColumn("spread", 1.4826 * median(distances)).where(F.col("spread") > 1e-9)
    return (judged.withColumn("score", (F.col("value") - F.col("usual")) / F.col("spread"))
            .where(F.abs("score") >= limit).select(*KEY, "hour", "value", "usual", "spread", "score"))


def forecast_hours(hourly: DataFrame, wanted: DataFrame, cut: Column) -> DataFrame:
    """A forecast for each name, metric and hour in ``wanted``, from the hourly means before ``cut``.

    It is the median of the earlier means at the same hour on the same kind of day, working day or weekend. Without
    any, it is the median at that hour on all days, or else of all hours. Medians keep faults out of the forecast. A
    series without any earlier mean has none.
    """
    def slots(frame: DataFrame) -> DataFrame:
        return frame.withColumn("at", F.hour("hour")).withColumn("weekend", F.weekday("hour") >= 5)

    past, found = slots(hourly.where(F.col("hour") < cut)), slots(wanted.select(*KEY, "hour"))
    levels = [["at", "weekend"], ["at"], []]
    for i, level in enumerate(levels):
        usual = past.groupBy(*KEY, *level).agg(F.median("value").alias(f"usual_{i}"))
        found = found.join(usual, [*KEY, *level], "left")
    forecast = F.coalesce(*(F.col(f"usual_{i}") for i in range(len(levels))))
    return found.select(*KEY, "hour", forecast.alias("forecast")).where(F.col("forecast").isNotNull())
