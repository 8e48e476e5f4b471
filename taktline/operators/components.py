"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and paths shorten by a constant factor in each iteration, so long paths converge quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from taktline.operators.lookup import Lookup
from taktline.workspace import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its component.

    Roots and nodes with only self-loops are omitted.
    """
    src, dst = edges.columns
    edges = edges.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    edges = edges.where(col("high") != col("low"))
    while True:
        edges = materialize_as_table(edges.distinct())
        neighbourhoods = Lookup(_summarize_neighbourhoods(edges), ["low"])
        if neighbourhoods.table.where("is_tangled").isEmpty():
            return edges.toDF("node", "root")
        large_star_edges = neighbourhoods.join(edges).select(
            "high", col("least").alias("low")
        )
        edges = _small_star(large_star_edges)


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node (``low``), its neighbourhood minimum and whether it violates the star shape.

    In a star, a node has either no smaller neighbour, or one smaller neighbour and no others.
    """
    adjacency = edges.select("low", "high").union(edges.select("high", "low"))
    min_neighbour = F.min("high")
    return adjacency.groupBy("low").agg(
        least("low", min_neighbour).alias("least"),
        ((min_neighbour < col("low")) & (count("*") > 1)).alias("is_tangled"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = Lookup(
        edges.groupBy("high").agg(F.min("low").alias("least")), ["high"]
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return min_neighbours.join(edges).select(new_high, "least").toDF("high", "low")
