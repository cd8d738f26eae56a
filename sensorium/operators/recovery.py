"""Rebuilding a lost hot table from the topic and the ingest job's log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.operators import messages as M
from sensorium.operators.ingest_log import RANGE, in_ranges
from sensorium.schema import FLAT_COLUMNS, MESSAGE_ID
from sensorium.sources.hot_table import HotTable, has_data_files


def committed_ranges(commits: DataFrame) -> DataFrame:
    """The offset ranges of batches that reached the hot table, with the generation that each was stored in.

    That is the hour in which the batch first started, so a batch that ran again after a crash stays where it was.
    """
    batches = (commits.groupBy("batch_id")
               .agg(F.min("started_at").alias("started"), F.max("committed_at").alias("committed"))
               .where(F.col("committed").isNotNull()))
    hour = F.date_format("started", "yyyyMMddHH").cast("long")
    return commits.join(batches, "batch_id").select(*RANGE, hour.alias("generation")).distinct()


def rebuild_hot_table(messages: DataFrame, commits: DataFrame, hot: HotTable, quarantine: str) -> None:
    """Store the flat rows of all committed batches in ``hot``, each in the generation that first held it.

    Messages in no committed batch are left to the ingest job. Those that can't be read are added to the table at
    ``quarantine``. Rows and messages that are already there are not added again, so after a stop the same call goes on.
    """
    unreadable = M.distinct_messages(
        M.parsed(messages).where(~F.col("readable")).select(*MESSAGE_ID, "published_at", "value"))
    if has_data_files(hot.spark, quarantine):
        unreadable = unreadable.join(hot.spark.read.parquet(quarantine), MESSAGE_ID, "left_anti")
    unreadable.write.mode("append").parquet(quarantine)

    ranges = committed_ranges(commits)
    generations = [row[0] for row in ranges.select("generation").distinct().collect()]
    rows = in_ranges(M.flat_records(messages), ranges).select(*FLAT_COLUMNS, "generation")
    hot.merge_rows(rows, generations=generations, balanced=True)
