"""Random forest regression whose cost does not grow with the number of one-hot slots.

MLlib stores a value per row and slot, and scans a third of them per tree and level. Here each row
stores one value per feature and only contributes to its active slots. The algorithm is the same: a
row-level Poisson bootstrap, at most 32 bins per numeric feature, a random third of all slots per
node, and among those the split that most reduces the squared error.

Rows with identical bins and categories form a cell, which no split can separate. After
bootstrapping, only each cell's weight and target sum per tree are needed. Cells are grouped into
blocks, and each block is distributed across the cluster in chunks of a few trees. Each tree level
takes one shuffle of the per-node totals. Only the selected splits are collected to the driver.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    asinh,
    col,
    count,
    expr,
    floor,
    lit,
    pmod,
    xxhash64,
)

from flatlake.functions.shipping import register_pickle_by_value
from flatlake.session import session_setting

register_pickle_by_value(__name__)

MAX_BINS = 32

# Values are counted in buckets of this relative width, which keeps integers up to 4096 distinct.
_VALUE_STEP = 1 / 4096
_ROWS_PER_SAMPLING_BATCH = 100_000
_BLOCKS_PER_SHARD = 16
_NODES_PER_RECORD = 32_768
_TREES_PER_CHUNK = 10
_CHUNKS_PER_TASK = 10
# Workers hold Arrow batches outside Spark-managed memory, so limit a batch to about one chunk.
_CHUNK_BATCH_CONFIG = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
# A dense array is faster than hashing for up to this many possible keys per cell.
_PLACES_PER_CELL = 4
# A scoring task clears its prediction cache once it holds more than this many cells.
_REMEMBERED_CELLS = 150_000

# A cell is routed to ``child + 1`` if feature ``input`` is in ``[low, low + span]``, otherwise to
# ``child``. A leaf points to itself and has a range that never matches.
_SPLIT_CONDITION_FIELDS = [
    ("input", "<i4"),
    ("low", "<i4"),
    ("span", "<u4"),
    ("gain", "<f8"),
]
_NODE_DTYPE = np.dtype([*_SPLIT_CONDITION_FIELDS, ("child", "<i4"), ("mean", "<f8")])
_SPLIT_DTYPE = np.dtype(
    [*_SPLIT_CONDITION_FIELDS, ("node", "<i4"), ("means", "<f8", 2)]
)
_TOTAL_DTYPE = np.dtype([("key", "<i8"), ("weight", "<f8"), ("sum", "<f8")])


class FeatureSpec(NamedTuple):
    """A numeric feature with bin edges ``borders``, or a categorical one with ``labels`` values."""

    name: str
    labels: int | None
    borders: list[float]

    @property
    def slots(self) -> int:
        return self.labels or 1

    def bin(self) -> Column:
        """Return the category index, or the number of edges below a numeric value (0 if null)."""
        if self.labels:
            return col(self.name).cast("int")

        def build_search_expr(low: int, high: int) -> str:
            if low == high:
                return str(low)
            mid = (low + high) // 2
            is_above = f"`{self.name}` > double('{self.borders[mid]}')"
            return f"if({is_above}, {build_search_expr(mid + 1, high)}, {build_search_expr(low, mid)})"

        return expr(build_search_expr(0, len(self.borders)))


def _bin_features(features: Sequence[FeatureSpec]) -> Column:
    return array(*(spec.bin() for spec in features))


def _build_cell_dtype(num_features: int, num_trees: int) -> np.dtype:
    return np.dtype(
        [("cell", "<i4", (num_features,)), ("totals", "<f8", (2, num_trees))]
    )


def _to_matrix(cells: pa.Array, num_features: int) -> np.ndarray:
    return cells.flatten().to_numpy().reshape(-1, num_features)


def _find_distinct_rows(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and each input row's index into them."""
    order = np.lexsort(cells.T)
    is_new = np.diff(cells[order], axis=0, prepend=-1).any(axis=1)
    inverse = np.empty(len(cells), np.intp)
    inverse[order] = np.cumsum(is_new) - 1
    return cells[order[is_new]], inverse


def _merge_cells(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two arrays of distinct cells, summing the totals of cells present in both."""
    distinct, inverse = _find_distinct_rows(
        np.concatenate([left["cell"], right["cell"]])
    )
    merged = np.zeros(len(distinct), left.dtype)
    merged["cell"] = distinct
    merged["totals"][inverse[: len(left)]] = left["totals"]
    merged["totals"][inverse[len(left) :]] += right["totals"]
    return merged


def _pack_records(records: np.ndarray) -> pa.Array:
    """Wrap ``records`` in a single-element binary array, without copying if they are contiguous."""
    data = pa.py_buffer(records.ravel().view(np.uint8))
    offsets = pa.py_buffer(np.array([0, data.size], np.int32))
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, data])


def _unpack_records(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _build_leaf_nodes(means: np.ndarray, first_id: int) -> np.ndarray:
    nodes = np.zeros(len(means), _NODE_DTYPE)
    nodes["low"], nodes["child"], nodes["mean"] = (
        -1,
        first_id + np.arange(len(means)),
        means,
    )
    return nodes


def _build_traversal_arrays(nodes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Extract the fields needed for traversal, in compact dtypes as every worker holds a copy."""
    feature_ids = nodes["input"].astype(np.min_scalar_type(nodes["input"].max()))
    return (
        feature_ids,
        nodes["child"].copy(),
        nodes["low"].copy(),
        nodes["span"].astype(np.uint8),
    )


def _descend(
    traversal: Sequence[np.ndarray], cells: np.ndarray, tree: int, depth: int
) -> np.ndarray:
    """Return the ID of the node in ``tree`` that each cell reaches after ``depth`` levels."""
    feature_ids, children, lows, spans = traversal
    values = cells.ravel()
    row_offsets = np.arange(len(cells)) * cells.shape[1]
    node_ids = np.full(len(cells), tree)
    for _ in range(depth):
        deltas = (
            values.take(row_offsets + feature_ids.take(node_ids)) - lows.take(node_ids)
        ).view(np.uint32)
        node_ids = np.add(
            children.take(node_ids), deltas <= spans.take(node_ids), dtype=np.intp
        )
    return node_ids


@dataclass(frozen=True, eq=False)
class SparseForest:
    """A fitted forest. ``nodes`` is stored in level order, so the roots come first."""

    inputs: list[FeatureSpec]
    trees: int
    depth: int
    nodes: np.ndarray

    def estimate(self, spark: SparkSession) -> Column:
        """Return the mean prediction of all trees.

        Null numeric values fall in the lowest bin. Unknown category indices activate no slot.
        """
        model_bc = spark.sparkContext.broadcast(
            (_build_traversal_arrays(self.nodes), self.nodes["mean"].copy())
        )
        num_trees = self.trees
        depth = self.depth
        num_features = len(self.inputs)

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            (traversal, means), cache = model_bc.value, {}
            for batch in batches:
                if len(cache) > _REMEMBERED_CELLS:
                    cache.clear()
                keys = (
                    _to_matrix(batch, num_features)
                    .view(f"V{4 * num_features}")
                    .ravel()
                    .tolist()
                )
                if uncached := list(set(keys).difference(cache)):
                    cells = np.frombuffer(b"".join(uncached), np.int32).reshape(
                        -1, num_features
                    )
                    leaves = (
                        _descend(traversal, cells, tree, depth)
                        for tree in range(num_trees)
                    )
                    cache.update(
                        zip(
                            uncached,
                            (sum(map(means.take, leaves)) / num_trees).tolist(),
                        )
                    )
                yield pa.array(np.fromiter(map(cache.get, keys), float, len(keys)))

        return arrow_udf(predict_batches, "double")(_bin_features(self.inputs))

    def up_to(self, depth: int) -> "SparseForest":
        """Return the forest truncated to ``depth``.

        This equals a fit to that depth, because sampling at one level never depends on later ones.
        """
        depth = min(depth, self.depth)
        start = 0
        end = self.trees
        for _ in range(depth):
            start, end = end, end + 2 * np.count_nonzero(self.nodes["gain"][start:end])
        nodes = np.append(
            self.nodes[:start], _build_leaf_nodes(self.nodes["mean"][start:end], start)
        )
        return SparseForest(self.inputs, self.trees, depth, nodes)

    def importances(self) -> np.ndarray:
        """Return each slot's share of a tree's error reduction, averaged over trees that split."""
        offsets = np.cumsum([0, *(spec.slots for spec in self.inputs)])
        is_categorical = np.array([bool(spec.labels) for spec in self.inputs])
        importances = np.zeros(offsets[-1])
        for tree in range(self.trees):
            gains = np.zeros(len(importances))
            level = self.nodes[[tree]]
            while len(level := level[level["gain"] > 0]):
                slots = (
                    offsets[level["input"]]
                    + is_categorical[level["input"]] * level["low"]
                )
                np.add.at(gains, slots, level["gain"])
                level = self.nodes[np.append(level["child"], level["child"] + 1)]
            importances += gains / (gains.sum() or 1)
        return importances / (importances.sum() or 1)

    def save(self, spark: SparkSession, path: str) -> None:
        parts = np.array_split(self.nodes, len(self.nodes) // _NODES_PER_RECORD + 1)
        nodes = pa.table(
            {"part": range(len(parts)), "nodes": [part.tobytes() for part in parts]}
        )
        spark.createDataFrame(nodes).write.parquet(f"{path}/nodes", mode="overwrite")
        metadata_df = spark.createDataFrame(
            [(self.inputs, self.trees, self.depth)],
            """inputs array<struct<name string, labels int, borders array<double>>>,
            trees int, depth int""",
        )
        metadata_df.write.parquet(f"{path}/shape", mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SparseForest":
        ((features, num_trees, depth),) = spark.read.parquet(f"{path}/shape").collect()
        parts = spark.read.parquet(f"{path}/nodes").toArrow().sort_by("part")
        return cls(
            [FeatureSpec(*spec) for spec in features],
            num_trees,
            depth,
            _unpack_records(parts["nodes"], _NODE_DTYPE),
        )


def _compute_bin_edges(buckets: Sequence[Row]) -> list[float]:
    """Return edges between sorted buckets: all if they fit, else roughly equal-frequency ones."""
    rows_per_bin = sum(bucket.rows for bucket in buckets) / MAX_BINS
    edges, cumulative, target = [], 0, rows_per_bin
    for lower, upper in pairwise(buckets):
        cumulative += lower.rows
        if len(buckets) <= MAX_BINS or abs(cumulative - target) < abs(
            cumulative + upper.rows - target
        ):
            edges.append((lower.greatest + upper.least) / 2)
            target += rows_per_bin
    return edges


def _build_feature_specs(
    df: DataFrame, cardinalities: Mapping[str, int | None]
) -> list[FeatureSpec]:
    numeric_cols = [
        name for name, cardinality in cardinalities.items() if cardinality is None
    ]
    numeric_df = df.select(*(col(name).cast("double") for name in numeric_cols))
    histogram = numeric_df.unpivot([], numeric_cols, "name", "value").groupBy(
        "name", floor(asinh("value") / _VALUE_STEP)
    )
    histogram = histogram.agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        count("*").alias("rows"),
    )
    buckets = sorted(histogram.collect())
    return [
        FeatureSpec(
            name,
            cardinality,
            _compute_bin_edges([bucket for bucket in buckets if bucket.name == name]),
        )
        for name, cardinality in cardinalities.items()
    ]


def _build_totals(
    keys: np.ndarray, weights: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    encoded = pa.array(keys).dictionary_encode()
    totals = np.empty(len(encoded.dictionary), _TOTAL_DTYPE)
    indices = encoded.indices.to_numpy()
    totals["key"] = encoded.dictionary.to_numpy()
    totals["weight"], totals["sum"] = np.bincount(indices, weights), np.bincount(
        indices, sums
    )
    return totals


def _compute_feature_totals(
    nodes: np.ndarray,
    values: np.ndarray,
    num_values: int,
    weights: np.ndarray,
    sums: np.ndarray,
) -> np.ndarray:
    """Aggregate the totals of positive-weight cells by the key ``nodes * num_values + values``."""
    keys = nodes * num_values + values
    if keys.max() > _PLACES_PER_CELL * len(keys):
        return _build_totals(keys, weights, sums)
    weights = np.bincount(keys, weights)
    sums = np.bincount(keys, sums)
    observed = np.flatnonzero(weights > 0)
    totals = np.empty(len(observed), _TOTAL_DTYPE)
    totals["key"], totals["weight"], totals["sum"] = (
        observed,
        weights[observed],
        sums[observed],
    )
    return totals


def _score_splits(weights: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Compute each split's gain and child means from the left and right totals on the last axis."""
    splits = np.zeros(weights.shape[:-1], _SPLIT_DTYPE)
    with np.errstate(all="ignore"):
        splits["means"] = means = sums / weights
        delta = np.abs(means[..., 1] - means[..., 0])
        gains = (
            delta**2
            * weights[..., 0]
            * weights[..., 1]
            / (weights[..., 0] + weights[..., 1])
        )
        # The gain is zero if a child is empty or the means differ only by rounding error.
        splits["gain"] = np.where(
            (gains > 0) & (delta > 1e-12 * np.abs(means[..., 0])), gains, 0
        )
    return splits


def _find_categorical_splits(
    nodes: np.ndarray, categories: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return a one-vs-rest split for each category in each node."""
    _, inverse = np.unique(nodes, return_inverse=True)

    def sum_by_child(stats: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(inverse, stats)[inverse] - stats, stats], axis=-1)

    splits = _score_splits(sum_by_child(totals["weight"]), sum_by_child(totals["sum"]))
    splits["node"], splits["low"] = nodes, categories
    return splits


def _find_numeric_splits(
    nodes: np.ndarray, bins: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the best threshold split for each node."""
    nodes, inverse = np.unique(nodes, return_inverse=True)

    def sum_by_child(stats: np.ndarray) -> np.ndarray:
        histogram = np.zeros((len(nodes), bins.max() + 2))
        histogram[inverse, bins] = stats
        right_totals = histogram[:, :0:-1].cumsum(axis=1)[:, ::-1]
        return np.stack([histogram[:, :-1].cumsum(axis=1), right_totals], axis=-1)

    splits = _score_splits(sum_by_child(totals["weight"]), sum_by_child(totals["sum"]))
    thresholds = splits["gain"].argmax(axis=1)
    splits = splits[np.arange(len(nodes)), thresholds]
    splits["node"], splits["low"], splits["span"] = nodes, thresholds + 1, MAX_BINS
    return splits


def _select_best_sampled_splits(
    splits: np.ndarray, num_slots: int, num_sampled: int, rng: np.random.Generator
) -> np.ndarray:
    """Select each node's best split among a random ``num_sampled`` of ``num_slots`` slots.

    ``splits`` holds one candidate per node and active slot. A slot that is inactive in all of a
    node's rows cannot split it, so it is enough to sample how many active slots are chosen, and
    which.
    """
    order = rng.permutation(len(splits))
    order = order[np.argsort(splits["node"][order], kind="stable")]
    _, starts, counts = np.unique(
        splits["node"][order], return_index=True, return_counts=True
    )
    ends = starts + rng.hypergeometric(counts, num_slots - counts, num_sampled)
    splits = splits[np.sort(order[np.arange(len(order)) < np.repeat(ends, counts)])]
    splits = splits[splits["gain"] > 0]
    splits = splits[np.argsort(-splits["gain"], kind="stable")]
    return splits[np.unique(splits["node"], return_index=True)[1]]


@dataclass(frozen=True)
class SparseForestLearner:
    """Trains a ``SparseForest`` that depends only on the data and seed, not on the cluster."""

    trees: int
    max_depth: int
    seed: int
    slot_share: float = 1 / 3
    bootstrap: bool = True
    block_cells: int = 16_384

    def fit(
        self, df: DataFrame, cardinalities: Mapping[str, int | None], target_col: str
    ) -> SparseForest:
        """Fit a forest to ``target_col``. ``df`` must be non-empty, with a ``row_id`` and no nulls.

        ``cardinalities`` maps each feature column to its number of categories, or None if numeric.
        """
        with session_setting(df.sparkSession, *_CHUNK_BATCH_CONFIG):
            return self._grow(df, _build_feature_specs(df, cardinalities), target_col)

    def _grow(
        self, df: DataFrame, features: list[FeatureSpec], target_col: str
    ) -> SparseForest:
        # Hash by category so each block holds few categories and few blocks emit totals for each.
        category_hash = xxhash64(
            lit(0), *(spec.name for spec in features if spec.labels)
        )
        df = df.select(
            "row_id",
            col(target_col).cast("double").alias("target"),
            _bin_features(features).alias("cell"),
            category_hash.alias("place"),
        )
        num_rows, num_cells = df.agg(
            count("*"), approx_count_distinct(xxhash64("cell"))
        ).first()
        num_blocks = num_cells // self.block_cells + 1
        blocks_df = self._blocks(df, len(features), num_rows, num_blocks).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            root_totals = blocks_df.drop("cells").toArrow().sort_by("piece")["roots"]
            weights, sums = (
                _unpack_records(root_totals, np.dtype(("<f8", (self.trees, 2))))
                .sum(axis=0)
                .T
            )
            nodes, level_start, depth = (
                _build_leaf_nodes(sums / np.maximum(weights, 1), 0),
                0,
                0,
            )
            num_shards = math.ceil(num_blocks / _BLOCKS_PER_SHARD)
            while depth < self.max_depth and level_start < len(nodes):
                splits = self._splits(
                    blocks_df, features, nodes, level_start, depth, num_shards
                )
                level_start, depth = len(nodes), depth + 1
                for name, _ in _SPLIT_CONDITION_FIELDS:
                    nodes[name][splits["node"]] = splits[name]
                nodes["child"][splits["node"]] = level_start + 2 * np.arange(
                    len(splits)
                )
                nodes = np.append(
                    nodes, _build_leaf_nodes(splits["means"].ravel(), level_start)
                )
        finally:
            blocks_df.unpersist()
        return SparseForest(features, self.trees, depth, nodes)

    @property
    def _groves(self) -> list[range]:
        """The tree IDs in each chunk of a block. Chunks are numbered block by block."""
        tree_ids = range(self.trees)
        return [
            tree_ids[start : start + _TREES_PER_CHUNK]
            for start in tree_ids[::_TREES_PER_CHUNK]
        ]

    def _blocks(
        self, df: DataFrame, num_features: int, num_rows: int, num_blocks: int
    ) -> DataFrame:
        """Sample the rows and aggregate them into one record per chunk, keyed by ``piece``.

        ``cells`` holds each cell's weight and target sum per tree; ``roots`` holds their totals.
        """
        tree_groups = self._groves
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        seed, bootstrap = self.seed, self.bootstrap

        def sample_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches).sort_by("row_id")
            block = table["block"][0].as_py()
            part = table["part"][0].as_py()
            distinct, inverse = _find_distinct_rows(
                _to_matrix(table["cell"].combine_chunks(), num_features)
            )
            targets = table["target"].to_numpy()
            size = len(table)
            rng = np.random.default_rng([seed, 0, block, part])
            schema = pa.schema(
                {"piece": pa.int32(), "part": pa.int64(), "cells": pa.binary()}
            )
            for chunk_id, tree_ids in enumerate(tree_groups, block * len(tree_groups)):
                cells = np.empty(
                    len(distinct), _build_cell_dtype(num_features, len(tree_ids))
                )
                cells["cell"] = distinct
                for totals in cells["totals"].T:
                    weights = rng.poisson(size=size) if bootstrap else np.ones(size)
                    totals[0] = np.bincount(inverse, weights)
                    totals[1] = np.bincount(inverse, weights * targets)
                yield pa.record_batch(
                    [[chunk_id], [part], _pack_records(cells)], schema=schema
                )

        def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = None
            for batch in batches:
                chunk_id = batch["piece"][0].as_py()
                cell_dtype = _build_cell_dtype(
                    num_features, len(tree_groups[chunk_id % len(tree_groups)])
                )
                for packed in batch["cells"]:
                    part_cells = np.frombuffer(packed.as_buffer(), cell_dtype)
                    cells = _merge_cells(
                        part_cells[:0] if cells is None else cells, part_cells
                    )
            root_totals = cells["totals"].sum(axis=0).T
            columns = [
                pa.array([chunk_id], pa.int32()),
                _pack_records(cells),
                _pack_records(root_totals),
            ]
            yield pa.record_batch(columns, ["piece", "cells", "roots"])

        # Salt each block into several parts so that a skewed cell is not sampled by a single task.
        num_parts = math.isqrt(num_rows // _ROWS_PER_SAMPLING_BATCH) + 1
        salt = pmod(xxhash64("row_id"), lit(num_parts))
        df = df.withColumns({"block": pmod("place", lit(num_blocks)), "part": salt})
        samples = df.drop("place").repartition(
            min(num_blocks * num_parts, 4 * parallelism), "block", "part"
        )
        samples = samples.groupBy("block", "part")
        samples = samples.applyInArrow(
            sample_part, "piece int, part long, cells binary"
        )
        # Every level reads all chunks, so partition them to fill complete waves of tasks.
        num_chunks = num_blocks * len(tree_groups)
        num_partitions = min(
            num_chunks,
            parallelism * math.ceil(num_chunks / (parallelism * _CHUNKS_PER_TASK)),
        )
        # Parts are summed in arrival order, so sort them to keep floating-point sums deterministic.
        partitioned_df = samples.repartitionById(
            num_partitions, "piece"
        ).sortWithinPartitions("piece", "part")
        return partitioned_df.groupBy("piece").applyInArrow(
            merge_parts, "piece int, cells binary, roots binary"
        )

    def _splits(
        self,
        blocks_df: DataFrame,
        features: Sequence[FeatureSpec],
        nodes: np.ndarray,
        level_start: int,
        depth: int,
        num_shards: int,
    ) -> np.ndarray:
        """Find the best splits for the nodes at level ``depth``, which begin at ``level_start``."""
        sc = blocks_df.sparkSession.sparkContext
        tree_groups = self._groves
        traversal_bc = sc.broadcast(_build_traversal_arrays(nodes))
        num_slots = sum(spec.slots for spec in features)
        seed = self.seed
        num_sampled = math.ceil(num_slots * self.slot_share)
        # Each node has one key per bin or category of every feature.
        *offsets, keys_per_node = np.cumsum(
            [0, *(spec.labels or MAX_BINS for spec in features)]
        ).tolist()

        def compute_tree_totals(
            tree_ids: range, records: np.ndarray
        ) -> Iterator[tuple[int, np.ndarray]]:
            cells = records["cell"].copy()
            encoded_cols = [
                np.unique(values, return_inverse=True) for values in cells.T
            ]
            for tree, stats in zip(tree_ids, records["totals"].T.copy()):
                node_ids = _descend(traversal_bc.value, cells, tree, depth)
                active = np.flatnonzero((stats[0] > 0) & (node_ids >= level_start))
                if not len(active):
                    continue
                min_node, totals = node_ids.take(active).min(), []
                node_ids = node_ids.take(active) - min_node
                stats = stats.take(active, axis=1)
                for offset, (values, inverse) in zip(offsets, encoded_cols):
                    totals.append(
                        _compute_feature_totals(
                            node_ids, inverse.take(active), len(values), *stats
                        )
                    )
                    node_idx, value_idx = np.divmod(totals[-1]["key"], len(values))
                    totals[-1]["key"] = (
                        (min_node + node_idx) * keys_per_node
                        + offset
                        + values.take(value_idx)
                    )
                yield tree, np.frombuffer(b"".join(totals), _TOTAL_DTYPE)

        def compute_chunk_totals(chunk_id: int, cells: pa.Buffer) -> Iterator[dict]:
            block = chunk_id // len(tree_groups)
            tree_ids = tree_groups[chunk_id % len(tree_groups)]
            records = np.frombuffer(
                cells, _build_cell_dtype(len(features), len(tree_ids))
            )
            for tree, totals in compute_tree_totals(tree_ids, records):
                shard_ids = totals["key"] // keys_per_node % num_shards
                for shard in np.flatnonzero(np.bincount(shard_ids)).tolist():
                    shard_totals = totals.compress(shard_ids == shard).tobytes()
                    yield {
                        "group": tree * num_shards + shard,
                        "block": block,
                        "totals": shard_totals,
                    }

        def compute_partial_totals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(
                {"group": pa.int32(), "block": pa.int64(), "totals": pa.binary()}
            )
            for batch in batches:
                for chunk_id, cells in zip(batch["piece"].to_pylist(), batch["cells"]):
                    if totals := list(
                        compute_chunk_totals(chunk_id, cells.as_buffer())
                    ):
                        yield pa.RecordBatch.from_pylist(totals, schema)

        def select_splits(key: tuple, partials: pa.Table) -> pa.Table:
            totals = _unpack_records(partials.sort_by("block")["totals"], _TOTAL_DTYPE)
            totals = _build_totals(*(totals[name] for name in _TOTAL_DTYPE.names))
            totals, splits = totals[np.argsort(totals["key"])], []
            node_ids, bin_keys = np.divmod(totals["key"], keys_per_node)
            for feature_id, (start, end) in enumerate(
                pairwise([*offsets, keys_per_node])
            ):
                mask = (start <= bin_keys) & (bin_keys < end)
                find_splits = (
                    _find_categorical_splits
                    if features[feature_id].labels
                    else _find_numeric_splits
                )
                splits.append(
                    find_splits(node_ids[mask], bin_keys[mask] - start, totals[mask])
                )
                splits[-1]["input"] = feature_id
            rng = np.random.default_rng([seed, depth + 1, key[0].as_py()])
            best = _select_best_sampled_splits(
                np.concatenate(splits), num_slots, num_sampled, rng
            )
            return pa.table({"splits": [best.tobytes()]})

        totals_df = blocks_df.mapInArrow(
            compute_partial_totals, "group int, block long, totals binary"
        )
        grouped = totals_df.repartitionById(sc.defaultParallelism, "group").groupBy(
            "group"
        )
        try:
            splits_table = grouped.applyInArrow(
                select_splits, "splits binary"
            ).toArrow()
        finally:
            traversal_bc.destroy()
        splits = _unpack_records(splits_table["splits"], _SPLIT_DTYPE)
        return splits[np.argsort(splits["node"])]
