"""Connected components of large graphs in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.session import checkpoint_root


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """Every vertex ``v`` of a vertex ``u``'s links, with the smallest vertex linked to ``u``.

    The minimum is taken before the join, so a hub's links are never gathered
    in one place, and the join against one row per vertex can be split.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every vertex to the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = _linked_to_smallest(both).where(F.col("v") > F.col("u"))
    return near.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    near = _linked_to_smallest(edges)
    links = near.select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    return links.unionByName(near.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex of the component of every vertex: columns vertex, component.

    ``edges`` has two bigint columns ``src`` and ``dst`` and is undirected;
    loops and rows with a null are ignored, so a vertex without another
    neighbour has no row.  Large-star and small-star steps alternate until
    nothing changes; the number of rounds grows with the logarithm of the
    component size, also for chains.  Each round is checkpointed to shared
    storage.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                  .where("src is not null and dst is not null and src != dst").distinct().checkpoint())
    seen = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        links = _small_star(_large_star(links)).checkpoint()
    members = links.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("vertex"), "component").distinct())
