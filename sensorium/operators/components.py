"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``: the smallest node that each linked node reaches, itself included.

    Every round, a node takes the smallest label among its own and its neighbours', and then that label's own label,
    so labels travel twice as far each round. It ends when no label changes, after about log2 of the longest chain of
    links. Links may repeat, stand in either direction or lead from a node to itself; those with a null end are left
    out. Each round is checkpointed to the shared folder, so lineage stays short and a lost executor costs one round.
    """
    pairs = links.select(F.col(left).alias("node"), F.col(right).alias("other")).dropna()
    pairs = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
    pairs = pairs.distinct().checkpoint()
    labels = pairs.groupBy("node").agg(F.min("other").alias("low"))
    labels = labels.select("node", F.least("node", "low").alias("component")).checkpoint()
    while True:
        offers = (pairs.join(labels.withColumnRenamed("node", "other"), "other")
                  .groupBy("node").agg(F.min("component").alias("offer")))
        taken = labels.join(offers, "node").select(
            "node", F.least("component", "offer").alias("low"), F.col("component").alias("was"))
        above = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        new = taken.join(above, "low").select("node", F.least("low", "next").alias("component"), "was").checkpoint()
        labels = new.select("node", "component")
        if new.where(F.col("component") != F.col("was")).isEmpty():
            return labels
