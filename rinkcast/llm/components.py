"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.session import stash


def _with_least(links: DataFrame) -> DataFrame:
    """Links u-v with the least vertex among u and its listed neighbours."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked vertex: (vertex, component), component being its least vertex.

    ``links`` has columns ``u`` and ``v``; direction, repeats and loops don't
    matter, NULLs are ignored. Vertices are re-attached to smaller ones, first
    among larger then among smaller neighbours, until only stars are left. The
    number of passes grows with the logarithm of the graph. A vertex with very
    many links is pre-aggregated and joined, never gathered into one row.
    """
    links = stash(links.select("u", "v").filter("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = _with_least(large.filter("u <> v").distinct())
        links = stash(small.select("u", F.col("least").alias("v")).unionByName(
            small.select(F.col("v").alias("u"), F.col("least").alias("v"))).filter("u <> v").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())
