"""The ingest job's log: which micro-batch took which messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE = ["topic", "topic_partition", "from_offset", "until_offset"]


def in_ranges(rows: DataFrame, ranges: DataFrame, offsets_per_slice: int = 4096) -> DataFrame:
    """Rows of messages joined with every range of offsets that holds their message.

    ``ranges`` has the columns in ``RANGE`` and any others, which the result keeps. Ranges are cut into slices, so a message
    is compared only with the ranges near its offset and not with all of its topic partition.
    """
    first, last = (F.floor(offset / offsets_per_slice) for offset in (F.col("from_offset"), F.col("until_offset") - 1))
    cut = (ranges.distinct().where(F.col("from_offset") < F.col("until_offset"))
           .withColumn("_slice", F.explode(F.sequence(first, last))))
    return (rows.withColumn("_slice", F.floor(F.col("msg_offset") / offsets_per_slice))
            .join(cut, ["topic", "topic_partition", "_slice"])
            .where((F.col("msg_offset") >= F.col("from_offset")) & (F.col("msg_offset") < F.col("until_offset")))
            .drop("_slice", "from_offset", "until_offset"))
