"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.plans.workspace import job_dir


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the links ``a``, ``b``.

    Nodes are numbers or strings. Alternates two steps until nothing changes: each node points its larger
    neighbours at the smallest one it knows, then each points itself and its
    smaller neighbours there. That ends in one star per component after a
    number of rounds that grows with the logarithm of its size. Every step is
    written to the job's folder, which also lets Spark split the join of a node
    that has very many links.
    """
    spark = links.sparkSession
    out = job_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    before, step = None, 0
    while (now := state(links)) != before:
        before, step = now, step + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), f"near-{step}")
        links = stored(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .distinct(), f"large-{step}")
        least = stored(links.groupBy("a").agg(F.min("b").alias("low")), f"low-{step}")
        links = stored(links.join(least, "a").select(F.inline(F.array(
                           F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
                       .filter("a <> b").distinct(), f"small-{step}")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
