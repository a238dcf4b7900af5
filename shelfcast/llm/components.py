"""Distributed connected components over an edge list."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from shelfcast.llm.salting import SaltedTable
from shelfcast.sources.scratch import staged

BATCHES_PER_CONTRACTION = 50


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of indices in place. On entry and exit, ``roots`` maps each index to the smallest in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity, a bounded number of batches at a time."""
    for batch_group in batched(batches, BATCHES_PER_CONTRACTION):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batch_group).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_edges(roots, *np.split(indices, 2))
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    """Return each node's smallest parent, flagged as ``settled`` if the node has one parent and no children."""
    endpoints = edges.unionByName(
        edges.select(col("parent").alias("node")), allowMissingColumns=True
    )
    is_leaf = (F.min("parent") == F.max("parent")) & (count("parent") == count("*"))
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("component_id"), is_leaf.alias("settled")
    )
    return nodes.filter(col("component_id").isNotNull())


def _relink(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each edge's node to the smallest parents of both endpoints, which also halves path lengths."""
    node_parents = parents.select("node", col("component_id").alias("own"))
    grandparents = parents.select(
        col("node").alias("parent"), col("component_id").alias("above")
    )
    joined = (
        SaltedTable(edges, ["parent"])
        .join(grandparents, "left")
        .join(node_parents, "node")
    )
    return joined.select(
        "node", explode(array("own", coalesce("above", "parent"))).alias("parent")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest node reachable from it.

    ``edges`` must have two non-null long columns and may contain duplicates and self-loops. The smallest node
    of each component is omitted from the result. Every iteration is written to shared storage. To limit skew,
    the edges of a high-degree node only go through a partial aggregation and a salted join.
    """
    while True:
        edges = staged(edges.mapInArrow(_contract, "node long, parent long"), "links")
        parents = staged(_find_min_parents(edges), "parents")
        if parents.filter(~col("settled")).isEmpty():
            return parents.drop("settled")
        edges = _relink(edges, parents)
