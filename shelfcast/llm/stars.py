"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.skew import join_lookup
from shelfcast.storage.tables import materialize_to_storage


def star_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to ``component_id``, the smallest id in its component. That id itself gets no row.

    ``raw_edges`` has two id columns. Duplicates are allowed; self-loops and edges with a null endpoint are ignored.
    Each step is an aggregation and a join, so no task collects a hub's neighbours. Every iteration is materialized.
    """
    src, dst = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    ).filter("high > low")
    edges = materialize_to_storage(edges.distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize_to_storage(_small_star(_large_star(edges)), "edges")
    return edges.select(
        F.col("high").alias("doc_id"), F.col("low").alias("component_id")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).select(
        F.col("high").alias("low"), "smallest"
    )
    joined = join_lookup(edges, min_neighbours, ["low"], spread="high", how="left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(
        edges, _smallest_neighbours(edges), ["high"], spread="low", size="degree"
    )
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(
        F.min("low").alias("smallest"), F.count("*").alias("degree")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()
