"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrid.session import ensure_checkpoint_dir


def _smallest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with the smallest of itself and its neighbours."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for edges ``(u, v)`` of bigint nodes.

    Alternates two star contractions: neighbours above a node are linked to the
    smallest neighbour, then those below it. Every step is checkpointed, so a
    lost executor repeats one step only. No edges give an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("u", "v").where("u <> v").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        least = _smallest(down)
        small = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.union(roots).toDF("node", "component")
