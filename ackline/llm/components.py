"""Connected components using alternating large-star/small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.llm.shuffles import settle
from ackline.plans.joins import join_aggregate


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to the smallest node in its component.

    The number of iterations is logarithmic in the longest path length. Minima are aggregated and
    joined back, so no single task collects all neighbours of a high-degree node.
    """
    directed_edges = settle(
        edges.filter(F.col("a") != F.col("b")).select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        )
    )
    while True:
        directed_edges = settle(_small_star(settle(_large_star(directed_edges))))
        if _is_star_forest(directed_edges):
            return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = join_aggregate(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_aggregate(edges, min_neighbours, ["node"], "inner")
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("has_root") == 1) & (F.col("n") > 1)).count() == 0
