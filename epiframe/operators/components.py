"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``top``, the smallest node reachable, for all nodes in ``links`` (``a``, ``b``, of any one ordered type).

    Each round hangs every node and its neighbours under the smallest one among them, which at least
    halves long paths; rounds are written to ``folder`` and end when no link changes.  Links of a node with itself
    name no other node and are left out.
    """
    spark, turn = links.sparkSession, 0
    both = lambda df: df.select("a", "b").union(df.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().write.parquet(f"{folder}/0")
    while True:
        now = spark.read.parquet(f"{folder}/{turn}")
        # Larger neighbours go under the smallest neighbour, then all smaller ones under the smallest.
        around = both(now)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.where("m < a").select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        turn += 1
        small.write.parquet(f"{folder}/{turn}")
        after = spark.read.parquet(f"{folder}/{turn}")
        digest = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest(after) == digest(now):
            return after.select(F.col("a").alias("node"), F.col("b").alias("top")).union(after.select("b", "b").distinct())
