"""Distributed connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.operators.skew import join_skewed
from thermocast.sources.workspace import materialize

# Contract the graph until at most this many edges remain, then finish in a single task.
MAX_LOCAL_EDGES = 100_000


class DisjointSets:
    """Union-find over ``range(size)``. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each ``(left[i], right[i])`` pair."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def spanning_links(self, nodes: np.ndarray) -> pa.Table:
        """Return one edge from each non-root node, ``a``, to the root of its set, ``b``."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(nodes)))
        return pa.table({"a": nodes[non_roots], "b": nodes[self.roots[non_roots]]})


def connected_components(
    links: DataFrame, last_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` with its component's ``root``, given an edge list with bigint columns ``a`` and ``b``.

    Each iteration merges every node into its neighbour with the lowest random rank. This shrinks any graph,
    including long chains, by a constant factor on average. It needs only aggregations and joins, which Spark can
    split across tasks for high-degree nodes.
    """
    links, mappings = materialize(links), []
    for iteration in itertools.count():
        adjacency_df = links.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        min_ranked = F.least(
            *(
                F.struct(F.xxhash64(name, F.lit(iteration)), F.col(name).alias("id"))
                for name in adjacency_df.columns
            )
        )
        mappings.append(
            materialize(
                adjacency_df.groupBy("node").agg(F.min(min_ranked)["id"].alias("root"))
            )
        )
        links = materialize(_contract_edges(links, mappings[-1]))
        if links.count() <= last_links:
            break
    roots_df = (
        links.groupBy(F.lit(True))
        .applyInArrow(_resolve_components_locally, links.schema)
        .toDF("node", "root")
    )
    for mapping_df in reversed(mappings):
        joined_df = join_skewed(
            mapping_df, roots_df.toDF("root", "final"), ["root"], "left"
        )
        roots_df = joined_df.select("node", F.coalesce("final", "root").alias("root"))
    return roots_df


def _contract_edges(links: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        links = join_skewed(
            links, mapping_df.toDF(endpoint, f"root_{endpoint}"), [endpoint]
        )
    cross_edges_df = links.filter("root_a != root_b")
    return cross_edges_df.selectExpr(
        "least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b"
    ).distinct()


def _resolve_components_locally(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    sets = DisjointSets(len(nodes))
    sets.unite(*endpoints.reshape(2, -1))
    return sets.spanning_links(nodes)
