"""Connected components for graphs with 64-bit integer node IDs and highly skewed degrees.

Each task first reduces its local edges to stars centred on the lowest-ranked node. Every node is
then labelled with the lowest-ranked centre assigned by any task, and the edges between different
labels form the next, contracted graph. Ranks are rehashed at each level, so even a long chain
shrinks by a constant factor. No step collects all the neighbours of a node.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.llm.hashing import mix64
from feedsift.operators.joins import lookup
from feedsift.scratch import discard, materialize, materialize_and_measure

STAR_SCHEMA = "node long, centre long, rank long"


class UnionFind:
    """Track connected components among the nodes local to one task."""

    def __init__(self, nodes: np.ndarray, level: int = 0):
        ranks = mix64(nodes.view(np.uint64) + np.uint64(level)).view(np.int64)
        # Nodes are indexed in rank order, and each points to the lowest index in its component.
        self._ranks, first_indices, self._numbers, _ = np.unique_all(ranks)
        self._nodes = nodes[first_indices]
        self._roots = np.arange(len(first_indices))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the input node array."""
        left = self._numbers[left]
        right = self._numbers[right]
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return each non-isolated node with its component's centre and that centre's rank."""
        has_edges = np.bincount(self._roots)[self._roots] > 1
        roots = self._roots[has_edges]
        columns = self._nodes[has_edges], self._nodes[roots], self._ranks[roots]
        return pa.record_batch(list(columns), ["node", "centre", "rank"])


def merge_stars(stars_df: DataFrame) -> DataFrame:
    """Merge per-task :meth:`UnionFind.stars` into a ``group`` for each non-isolated ``node``.

    Two nodes share a group if and only if they are connected. The group ID is one of its node IDs.
    """
    labels_by_level = []
    stars_df, remaining_rows = materialize_and_measure(stars_df, F.count("*"))
    while remaining_rows or not labels_by_level:
        labels_df = materialize(
            stars_df.groupBy("node").agg(F.min_by("centre", "rank").alias("group"))
        )
        labels_by_level.append(labels_df)
        edges_df = (
            lookup(stars_df, labels_df, "node")
            .select("centre", "group")
            .toDF("node", "left")
        )
        edges_df = (
            lookup(edges_df, labels_df, "node")
            .select("left", "group")
            .filter("left != group")
        )
        previous_stars_df = stars_df
        stars_df, remaining_rows = materialize_and_measure(
            edges_df.mapInArrow(
                partial(_reduce_to_stars, level=len(labels_by_level)), STAR_SCHEMA
            ),
            F.count("*"),
        )
        discard(previous_stars_df)
    discard(stars_df)
    components_df = labels_by_level.pop()
    for labels_df in reversed(labels_by_level):
        joined_df = lookup(
            labels_df.toDF("member", "node"), components_df, "node", "left"
        )
        merged_df = joined_df.select("member", F.coalesce("group", "node")).toDF(
            "node", "group"
        )
        merged_df = materialize(merged_df)
        discard(labels_df, components_df)
        components_df = merged_df
    return components_df


def _reduce_to_stars(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        union_find = UnionFind(
            np.concatenate([col.to_numpy() for col in edges.columns]), level
        )
        union_find.link(*np.arange(2 * edges.num_rows).reshape(2, -1))
        yield union_find.stars()
