"""In-memory union-find and distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import lookup
from shelfrank.sources.files import Materializer


class UnionFind:
    """Union-find over the small set of ids in one tile. Each tree's root is its smallest id."""

    def __init__(self):
        self._parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        """Return the smallest id known to be connected to ``node``."""
        parents = self._parents
        while (parent := parents.get(node)) is not None:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    def apart(self, left: int, right: int) -> bool:
        """Return whether the two nodes are in different components."""
        return self.root(left) != self.root(right)

    def unite(self, left: int, right: int) -> None:
        """Merge the components of the two nodes."""
        low, high = sorted((self.root(left), self.root(right)))
        if low != high:
            self._parents[high] = low

    def links(self) -> list[tuple[int, int]]:
        """Return (id, root) for every non-root node."""
        return [(node, self.root(node)) for node in self._parents]


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Reduce edges (id, root) with root < id to one row per id, with its component's minimum id.

    The minimum id itself has no row. Each iteration hooks a node's other roots onto its smallest
    root and points its children at that root (pointer jumping), which halves path lengths. Edges
    stay distributed, their count never grows, and no iteration groups by component.
    """
    while True:
        endpoints = edges.selectExpr(
            "inline(array(struct(id AS node, root), struct(root AS node, NULL AS root)))"
        )
        active_nodes = materialize(
            endpoints.groupBy("node")
            .agg(F.min("root").alias("least"), F.count("*").alias("ends"))
            .filter("least IS NOT NULL AND ends > 1")
            .drop("ends"),
            "unsettled",
        )
        if active_nodes.isEmpty():
            return edges
        for join_key in ("id", "root"):
            edges = lookup(
                edges, active_nodes.toDF(join_key, f"{join_key}_least"), [join_key]
            )
        updated_edges = edges.selectExpr(
            "if(id_least < root, id_least, id) AS one",
            "coalesce(root_least, root) AS other",
        ).filter("one != other")
        oriented_edges = updated_edges.selectExpr(
            "greatest(one, other) AS id", "least(one, other) AS root"
        )
        edges = materialize(oriented_edges.distinct(), "links")
