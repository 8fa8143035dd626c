"""Connected components of a distributed graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.storage import stored


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every id hands its larger neighbours over to the smallest id it knows, itself included."""
    both = edges.union(edges.select("to", "id")).toDF("to", "other")
    least = stored(both.groupBy("to").agg(F.min("other").alias("least")), "graph-least")
    return edges.join(least, "to").select("id", F.least("to", "least").alias("to")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Every id hands itself and its smaller neighbours over to the smallest of them."""
    least = stored(edges.groupBy("id").agg(F.min("to").alias("least")), "graph-least")
    moved = edges.join(least, "id").where("to != least").select("to", "least")
    return least.union(moved).toDF("id", "to").distinct()


def _unsettled(edges: DataFrame) -> DataFrame:
    """Ids that hang on two others, or on one while others hang on them."""
    ends = edges.selectExpr("id", "1 as above", "0 as below").union(edges.selectExpr("to", "0", "1"))
    return ends.groupBy("id").agg(F.sum("above").alias("above"), F.max("below").alias("below")).where("above + below > 1")


def connected_components(links: DataFrame) -> DataFrame:
    """From undirected links (`a`, `b`): every linked id with its `component`, the smallest id it is connected to.

    Links run from the larger id to the smaller one. Two steps alternate until only stars around the smallest ids are
    left: hanging larger neighbours, then smaller ones, on the smallest id known. A hub or a dense group takes a few
    rounds whatever its size; a long chain takes more as it grows, but far fewer than it has links. The smallest ids are
    written before they are joined, so that Spark can split the join at a hub. So are the links of every round, so a
    lost executor costs no earlier round.
    """
    ends = [F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")]
    edges = stored(links.where("a != b").select(*ends).distinct(), "graph-links")
    while not _unsettled(edges).isEmpty():
        larger = stored(_hang_larger(edges), "graph-links")
        edges = stored(_hang_smaller(larger), "graph-links")
    roots = edges.select("to", "to").distinct()
    return edges.union(roots).toDF("id", "component")


class Forest:
    """Union-find over 0 to n-1, for the links inside one task."""

    def __init__(self, n: int) -> None:
        self._parent = list(range(n))

    def root(self, i: int) -> int:
        while self._parent[i] != i:
            self._parent[i] = i = self._parent[self._parent[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        """Connect two members; False if they were connected already."""
        a, b = self.root(i), self.root(j)
        self._parent[max(a, b)] = min(a, b)
        return a != b

    def roots(self) -> np.ndarray:
        return np.array([self.root(i) for i in range(len(self._parent))], np.int64)

    def join_all(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect many pairs. Each round joins every member with one it is still apart from, so few rounds are needed."""
        while len(a):
            roots = self.roots()
            apart = roots[a] != roots[b]
            a, b = a[apart], b[apart]
            for these, those in ((a, b), (b, a)):
                other = np.full(len(roots), -1)
                other[these] = those
                for i in np.flatnonzero(other >= 0).tolist():
                    self.join(i, int(other[i]))
