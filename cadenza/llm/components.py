"""Connected components of an edge table, by alternating large-star and small-star steps.

Every step replaces edges by edges to the smallest neighbour, so the table never grows, and
its rounds grow with the logarithm of the graph's size. Each round is checkpointed in the
cluster's shared folder; nothing but a count and a checksum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpoint_dir


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each (u, v) with m, the smallest of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(id, component): every id that has an edge, with the smallest id it can reach.

    Self-loops, repeated edges and both directions of an edge are fine; edges with a null
    end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    links = (edges.where(a.isNotNull() & b.isNotNull())
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()).checkpoint()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        loops = links.where("u = v")
        small = _to_smallest(large)
        links = (small.select("u", F.col("m").alias("v"))
                 .unionByName(small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                 .unionByName(loops).distinct().checkpoint())
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == seen:
            break
        seen = now
    ids = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return (ids.unionByName(ids.select(F.col("component").alias("id"), "component"))
            .groupBy("id").agg(F.min("component").alias("component")))
