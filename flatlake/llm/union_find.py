"""Connected components via distributed union-find.

Each task builds a forest from its local edges. The forests are repartitioned by node to merge trees
that share a node, and a join then points each node at its root's root (pointer jumping). This
repeats until no node has two roots. Each iteration halves path lengths, and the edges of a
high-degree node are merged locally before the shuffle, so they never all land in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from flatlake.llm.arrays import rebatch_tables, columns
from flatlake.llm.frames import materialize
from flatlake.sources.scratch import RotatingScratch

LINK_SCHEMA = "node long, root long"

_LINK_BYTES = 16
_LINKS_PER_BATCH = 2**20


def build_spanning_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return edges linking each non-root node directly to the minimum node of its component."""
    nodes, node_indices = np.unique(np.append(left, right), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parents[is_child]]})


def _union_link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_tables(batches, _LINKS_PER_BATCH * _LINK_BYTES):
        yield build_spanning_links(*columns(edges, "node", "root"))


def _build_local_forests(edges: DataFrame) -> DataFrame:
    # Sorting keeps a node's edges together and makes batches deterministic across task retries.
    return edges.sortWithinPartitions("node", "root").mapInArrow(
        _union_link_batches, LINK_SCHEMA
    )


def find_roots(edges: DataFrame, links_per_task: int = _LINKS_PER_BATCH) -> DataFrame:
    """Return each non-isolated ``node`` with the minimum node of its component as ``root``.

    ``edges`` must be a materialized table of two non-null long columns. Edge direction and
    duplicates do not matter. A larger ``links_per_task`` means fewer iterations.
    """
    edges = edges.toDF("node", "root").coalesce(edges.count() // links_per_task + 1)
    scratch = RotatingScratch(edges.sparkSession)
    while True:
        with scratch.step():
            forest = materialize(
                _build_local_forests(_build_local_forests(edges).repartition("node")),
                "forest",
            )
            members = forest.select(
                explode(array("node", "root")).alias("member"), "root"
            )
            root_bounds = members.groupBy("member").agg(
                F.min("root").alias("least"), F.max("root").alias("greatest")
            )
            root_bounds = materialize(root_bounds, "claims")
        root_conflicts = root_bounds.filter("least < greatest").select(
            "greatest", "least"
        )
        if root_conflicts.isEmpty():
            return root_bounds.select(
                col("member").alias("node"), col("least").alias("root")
            )
        compressed_edges = forest.join(
            root_bounds, col("root") == col("member")
        ).select("node", "least")
        edges = compressed_edges.union(root_conflicts).toDF("node", "root")
