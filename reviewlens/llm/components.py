"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import new_work_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of
    ``links`` (columns ``a`` and ``b``) that is not itself the root.

    Alternates two steps that replace links by links to a node's smallest
    neighbour until every component is a star, which takes a number of rounds
    that grows with the logarithm of the longest chain. Each round is written
    to the shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession

    def store(df: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "links")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def stars(pairs: DataFrame, larger_only: bool) -> DataFrame:
        """Link each neighbour of a node to the smallest of node and neighbours."""
        least = pairs.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        moved = pairs.join(least, "a")
        moved = moved.filter("b > a") if larger_only else moved
        return moved.select(F.col("b").alias("a"), F.col("_m").alias("b"))

    def unsettled(links: DataFrame) -> int:
        """How many nodes link to several smaller ones, or to one that links on."""
        ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
                .unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
        return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                .filter("up + down > 1 and up > 0").agg(F.count("*")).first()[0])

    links = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    while unsettled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stars(both, larger_only=True).filter("a <> b").distinct()
        large = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        own = large.groupBy("a").agg(F.min("b").alias("b"))
        links = store(stars(large, larger_only=False).unionByName(own).filter("a <> b")
                      .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
