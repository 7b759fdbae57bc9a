"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.session import run_dir


def _least_neighbour(links: DataFrame) -> DataFrame:
    """(u, v, m): each link with the least of u and all that u is linked to."""
    least = links.groupBy("u").agg(F.min("v").alias("w"))
    return links.join(least, "u").select("u", "v", F.least("u", "w").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (long columns a and b); the root is the least node it reaches.

    Each round first ties all larger neighbours of a node to its least neighbour,
    then does the same for the smaller ones, until every node hangs on its root.
    The number of rounds grows with the logarithm of the longest path.  Rounds are
    written to the shared folder, so a lost executor costs one round at most, and
    no task needs more than a share of a node's links.
    """
    spark = links.sparkSession
    path = run_dir(spark, "components")
    now = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    now.write.parquet(f"{path}/0")
    done, before = 0, None
    while True:
        now = spark.read.parquet(f"{path}/{done}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if state == before:
            break
        before, done = state, done + 1
        both = now.union(now.select("v", "u"))
        large = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least_neighbour(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        small.where("u <> v").distinct().write.parquet(f"{path}/{done}")
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(now.select("v", "v")).distinct()
