"""Compare graph-based nearest neighbour search with exact inner product search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from flatlake.llm.neighbours import build_index, search_index
from flatlake.llm.proximity_graph import (
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
    scale_vectors,
)


def make_embeddings_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    clashing_columns = dict.fromkeys(
        ["vector", "shard", "score", "rank", "dimension"], lit("extra")
    )
    return spark.createDataFrame(pa.table(columns)).withColumns(clashing_columns)


def test_robust_prune_drops_candidates_occluded_by_selected_neighbour():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [0.6, 1.2]], np.float32)

    def select_neighbours(relaxation: float) -> set[int]:
        settings = GraphSettings(degree=4, relaxation=relaxation)
        return set(
            robust_prune(points, np.array([0]), np.array([[2, 4, 1, 1, 0]]), settings)[
                0
            ]
        )

    assert select_neighbours(1.0) == {0, 1}
    assert select_neighbours(1.2) == {0, 1, 4}


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "clusters"])
def test_single_graph_recall(shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4096, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (len(vectors), 1))
    if shape == "clusters":
        vectors = vectors[rng.integers(60, size=len(vectors))] + 0.2 * vectors
    graph = build_graph(vectors, GraphSettings())
    queries = vectors[:200]
    zero_bias = np.zeros(len(vectors), np.float32)
    approx_ids = beam_search(
        graph, scale_vectors(vectors), zero_bias, scale_vectors(queries, axis=1), 80
    )[:, :20]
    exact_ids = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean([len(set(a) & set(b)) for a, b in zip(approx_ids, exact_ids)]) / 20
        >= 0.93
    )


def test_sharded_index_recall_and_exact_scores_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index_df = build_index(embeddings_df, shard_size=1000)
    assert sorted(n for row in index_df.collect() for n in row.vec_ids) == list(
        range(3000)
    )
    result_pdf = search_index(
        index_df, embeddings_df.where("vec_id % 20 = 0"), block_size=100
    ).toPandas()

    vectors_f64, recalls = vectors.astype(float), []
    for query_id, neighbours in result_pdf.sort_values("rank").groupby("query_id"):
        scores = (vectors_f64 * vectors_f64[query_id]).cumsum(axis=1)[:, -1]
        assert neighbours["rank"].tolist() == list(range(1, 21))
        ranked = list(zip(-neighbours["score"], neighbours["vec_id"]))
        assert ranked == sorted(
            (-scores[n], n) for n in set(neighbours["vec_id"]) - {query_id}
        )
        scores[query_id] = -math.inf
        recalls.append(
            np.isin(
                neighbours["vec_id"], np.argsort(-scores, kind="stable")[:20]
            ).mean()
        )
    assert len(recalls) == 150
    assert np.mean(recalls) >= 0.95


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1, 0]), (0, [1, 0]), (2, [2, 1]), (1, [2, -1])]
    valid_rows += [(3, [-(2.0**100), 0]), (3, [5, 5])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 2, 3],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])]
    )
    result_df = search_index(
        build_index(embeddings_df), embeddings_df.where("vec_id = 0 or vec_id >= 10")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (0, 3, 3, -(2.0**100)),
    ]


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df).collect() == []
    assert search_index(build_index(single_row_df), empty_df).collect() == []
