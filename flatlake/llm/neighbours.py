"""Approximate nearest neighbour search by inner product, using sharded proximity graphs.

Vectors are hash-partitioned by id, so clusters of identical or similar vectors are spread across
all shards, and each shard builds its own graph. Queries are replicated to every shard in bounded
blocks. Beam search candidates are rescored exactly and merged into a global top-k.

Both tables have an integer ``vec_id`` and an ``embedding``. A row is dropped if its id or vector
is null, or if the vector is empty, zero, or has a null or non-finite component. Rows are
deduplicated by id, keeping the lexicographically smallest vector. Only vectors of the same
dimension are compared. Other columns are ignored.
"""

import math
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    create_map,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_element_at,
    xxhash64,
)

from flatlake.llm.arrays import (
    columns,
    list_array,
    list_lengths,
    mix_hash,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
)
from flatlake.llm.frames import materialize, stored_step
from flatlake.llm.proximity_graph import (
    SEARCH_BATCH_SIZE,
    Graph,
    GraphSettings,
    beam_search,
    build_graph,
    scale_vectors,
)

_NODE_SCHEMA = (
    "dimension int, shard long, node long, vec_ids array<long>, vector array<double>,"
    " edges array<int>, is_entry boolean"
)
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    df = df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    df = df.agg(F.min(vector).alias("vector"))
    return materialize(df.withColumn("dimension", size("vector")), "vectors")


def _aggregate_by_dimension(df: DataFrame, agg_expr: Column) -> Column:
    """Collect ``agg_expr`` per vector dimension and return a column that looks it up for a row."""
    aggregates = df.groupBy("dimension").agg(agg_expr).collect()
    lookup = create_map(*map(lit, chain.from_iterable(aggregates))).cast(
        "map<int, long>"
    )
    return try_element_at(lookup, col("dimension"))


def _explode_range(stop: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), stop - 1))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _build_shard(settings: GraphSettings, table: pa.Table) -> pa.Table:
    """Build a shard's graph, with one node per distinct vector holding that vector's sorted ids."""
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors, first_indices, inverse, counts = np.unique(
        _to_matrix(table["vector"]),
        axis=0,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    hashes = mix_hash(ids[first_indices])
    order = np.argsort(hashes)
    vectors = vectors[order]
    nodes = np.arange(len(order))
    graph = build_graph(vectors, settings)
    return pa.table(
        {
            "dimension": table["dimension"][: len(nodes)],
            "shard": table["shard"][: len(nodes)],
            "node": nodes,
            "vec_ids": list_array(
                counts[order], ids[np.argsort(hashes[inverse.ravel()], stable=True)]
            ),
            "vector": list_array(
                np.full_like(nodes, vectors.shape[1]), vectors.ravel()
            ),
            "edges": list_array(
                np.full_like(nodes, settings.degree),
                graph.edges.ravel().astype(np.int32),
            ),
            "is_entry": np.isin(nodes, graph.entries),
        }
    )


@stored_step
def build_index(
    vectors: DataFrame,
    shard_size: int = 4096,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Index all valid vectors in shards of about ``shard_size``, returning a plain DataFrame."""
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = _aggregate_by_dimension(valid_vectors, ceil(count("*") / shard_size))
    valid_vectors = valid_vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), num_shards)
    )
    return valid_vectors.groupBy("dimension", "shard").applyInArrow(
        lambda shard: _build_shard(settings, shard), _NODE_SCHEMA
    )


class _Shard:
    def __init__(self, nodes: pa.Table, beam_width: int):
        nodes = nodes.sort_by("node")
        vectors = _to_matrix(nodes["vector"])
        self._components = vectors.T.copy()
        self._points = scale_vectors(vectors)
        self._beam = beam_width
        ids = nodes["vec_ids"].combine_chunks()
        self._ids = ids.flatten().to_numpy()
        self._id_offsets = lengths_to_offsets(list_lengths(ids))
        node_ids, is_entry = columns(nodes, "node", "is_entry")
        self._graph = Graph(
            _to_matrix(nodes["edges"]), node_ids[is_entry | (node_ids < beam_width)]
        )

    def nearest(self, queries: pa.Table, k: int) -> pa.Table:
        """Return the top ``k`` ids found in this shard for each query, with their scores."""
        vectors = _to_matrix(queries["vector"])
        zero_bias = np.zeros(len(self._points), np.float32)
        nodes = beam_search(
            self._graph,
            self._points,
            zero_bias,
            scale_vectors(vectors, axis=1),
            self._beam,
        )
        # Sum in component order so that a pair gets the same score in any shard or block.
        scores = np.zeros(nodes.shape)
        for component, query_component in zip(self._components, vectors.T):
            scores += component[nodes] * query_component[:, None]
        top_indices = np.lexsort((self._ids[self._id_offsets[nodes]], -scores))[:, :k]
        nodes, scores = (
            np.take_along_axis(arr, top_indices, 1).ravel() for arr in (nodes, scores)
        )

        counts = np.minimum(np.diff(self._id_offsets)[nodes], k)
        ids, scores = self._ids[
            concat_ranges(self._id_offsets[nodes], counts)
        ], np.repeat(scores, counts)
        query_indices = lengths_to_parent_indices(counts) // top_indices.shape[1]
        starts, hit_counts = runs(query_indices)
        top_k = np.lexsort((ids, -scores, query_indices))[
            concat_ranges(starts, np.minimum(hit_counts, k))
        ]
        query_ids = queries["vec_id"].take(query_indices[top_k])
        return pa.table(
            {"query_id": query_ids, "vec_id": ids[top_k], "score": scores[top_k]}
        )


def _search_shard(
    k: int, beam_width: int, nodes: pa.Table, queries: pa.Table
) -> pa.Table:
    if not len(nodes) or not len(queries):
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )
    shard = _Shard(nodes, beam_width)
    starts = range(0, len(queries), SEARCH_BATCH_SIZE)
    queries = queries.sort_by("vec_id")
    return pa.concat_tables(
        shard.nearest(queries.slice(start, SEARCH_BATCH_SIZE), k) for start in starts
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 80,
    exclude_self: bool = True,
    block_size: int = 8192,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id, rank, vec_id, score``.

    Scores are exact double-precision inner products, with ties broken by the smaller ``vec_id``. A
    query with fewer than ``k`` candidates returns all of them, and one with none returns no rows.
    ``exclude_self`` drops the candidate with the query's own id. A larger ``beam_width`` improves
    recall but takes longer.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries = _filter_valid_vectors(queries)
    num_blocks = _aggregate_by_dimension(valid_queries, ceil(count("*") / block_size))
    num_shards = _aggregate_by_dimension(index, F.max("shard") + 1)
    valid_queries = valid_queries.withColumn(
        "block", pmod(xxhash64("vec_id"), num_blocks)
    )
    group_keys = ["dimension", "shard", "block"]
    query_groups = valid_queries.withColumn(
        "shard", _explode_range(num_shards)
    ).groupBy(*group_keys)
    index_groups = index.withColumn("block", _explode_range(num_blocks)).groupBy(
        *group_keys
    )

    search = partial(_search_shard, k + exclude_self, max(beam_width, k + exclude_self))
    hits = index_groups.cogroup(query_groups).applyInArrow(
        lambda nodes, block: search(nodes, block), _SEARCH_RESULT_SCHEMA
    )
    if exclude_self:
        hits = hits.filter("vec_id != query_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
