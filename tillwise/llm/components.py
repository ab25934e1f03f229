"""Distributed connected components using alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillwise.operators.execution import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. The number of iterations is logarithmic in the component size.
    Each step is materialized to shared storage, so losing an executor recomputes at most one step.
    High-degree nodes are partially aggregated before each shuffle, and Spark splits their skewed joins.
    """
    endpoints = greatest(*edge_list.columns).alias("node"), least(
        *edge_list.columns
    ).alias("root")
    edges = materialize(
        edge_list.select(*endpoints).where(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each ``node``.

    Materialized because Spark cannot split a skewed join that reads directly from an aggregation.
    """
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return edges.join(_min_neighbours(edges), "node").select(
        relinked_node.alias("node"), col("least").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    root_min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(root_min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("degree")
    )
    return not degrees.where((col("is_larger") == 1) & (col("degree") > 1)).count()
