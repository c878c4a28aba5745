"""Compare query results on the sample corpus with SQL or Python reference implementations."""

import hashlib

import duckdb
import pytest

from flatlake.llm import queries
from tests.llm.corpus import find_duplicate_positions, has_same_rows, positions_to_spans
from tests.support import read_table_rows


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.near_duplicates, queries.repeated_passages],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    result_df = query(spark, corpus_dir)
    expected = connection.sql(queries.get_reference_sql(query.__name__))
    assert result_df.columns == expected.columns
    assert has_same_rows(result_df.collect(), expected.fetchall())


def test_repeated_bytes_matches_brute_force(spark, corpus_dir):
    docs = [
        (row["doc_id"], row["text"].encode())
        for row in read_table_rows(corpus_dir, "documents")
    ]
    expected = []
    for (doc_id, data), dup_positions in zip(docs, find_duplicate_positions(docs, 50)):
        kept_hash = hashlib.sha256(
            bytes(byte for pos, byte in enumerate(data) if pos not in dup_positions)
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(dup_positions),
                len(positions_to_spans(dup_positions)),
                kept_hash.hexdigest(),
            )
        )
    assert has_same_rows(queries.repeated_bytes(spark, corpus_dir).collect(), expected)
