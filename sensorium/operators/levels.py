"""Lasting changes in the level of a sensor's readings."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.operators.seasonal import KEY, period_means


def cheapest_cut(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where to cut a series into segments of at least ``least`` values: the start of each segment.

    Of all cuts, the result has the smallest sum of squared distances from the segments' averages plus ``penalty`` for
    each segment. The best cut of every beginning of the series is found from those of shorter ones.
    """
    size = len(values)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred * centred))
    best, start_of_last = np.full(size + 1, np.inf), np.zeros(size + 1, int)
    best[0] = 0.0
    for end in range(least, size + 1):
        starts = np.arange(end - least + 1)
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = best[starts] + inside + penalty
        start_of_last[end] = costs.argmin()
        best[end] = costs[start_of_last[end]]
    cuts, end = [], size
    while end:
        end = int(start_of_last[end])
        cuts.append(end)
    return cuts[::-1]


def level_segments(readings: DataFrame, least_days: int = 7) -> DataFrame:
    """Each sensor's and metric's daily means, cut where their level changes for good.

    The noise of a series is the median step between its successive daily means, scaled to a standard deviation. A further
    segment must save more than three times the noise's variance times the log of the number of days. Series with fewer
    than ``least_days`` days, or without noise, have no rows. ``shift`` is the change from the segment before, null for
    the first. Readings are averaged per day before a series comes together, so it has one value a day, however many
    readings there are.
    """
    daily = period_means(readings, "day")
    series = (daily.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct(F.to_date("day").alias("day"), "value"))).alias("days"))
              .where(F.size("days") >= least_days)
              .select(*KEY, F.col("days.day").alias("days"), F.col("days.value").alias("values")))

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for name, metric, days, values in frame.itertuples(index=False):
                values = np.asarray(values, float)
                noise = float(np.median(np.abs(np.diff(values)))) / 0.954 if len(values) > 1 else 0.0
                if noise <= 1e-9:
                    continue
                cuts = cheapest_cut(values, least_days, 3 * noise ** 2 * math.log(len(values)))
                before = None
                for start, end in zip(cuts, [*cuts[1:], len(values)]):
                    level = float(values[start:end].mean())
                    rows.append((name, metric, days[start], days[end - 1], end - start, level,
                                 None if before is None else level - before))
                    before = level
            yield pd.DataFrame(rows, columns=["name", "metric", "first_day", "last_day", "days", "level", "shift"])

    return series.mapInPandas(segments, "name string, metric string, first_day date, last_day date, days bigint, "
                                        "level double, shift double")
