"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour on to its larger ones, then to its smaller ones. Each round's
    links are written below ``folder``, so a lost executor costs one round.
    """
    spark = links.sparkSession
    now, before, k = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), None, 0
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
        small.select("x.*").where("u != v").distinct().write.parquet(f"{folder}/{k}")
        now = spark.read.parquet(f"{folder}/{k}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, k = state, k + 1
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
