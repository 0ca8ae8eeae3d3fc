"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from boardfoot.llm.checkpoints import checkpoint_to_storage, join_group_aggregates


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Large-star and small-star steps (Kiveris et al., 2014) alternate until every
    component is a star, which takes a logarithmic number of iterations even for a path graph.
    """
    current_edges = checkpoint_to_storage(_orient_edges(edges), "components")
    while not _has_converged(current_edges):
        current_edges = checkpoint_to_storage(
            _small_star(_large_star(current_edges)), "components"
        )
    return current_edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("one", "other").where("one != other")
    return endpoints.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    ).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_group_aggregates(
        edges, "root", _min_root_per_node(edges).withColumnRenamed("node", "root")
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_root_per_node(edges), "node")
    return _orient_edges(joined.select(explode(array("node", "root")), "smallest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.where("has_root = 1 AND links > 1").count() == 0
