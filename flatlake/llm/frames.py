"""DataFrame steps that the operators share: reading documents, storing, and adding results."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce, wraps
from operator import and_
from typing import ParamSpec

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from flatlake.llm.units import CHUNK_BYTES, iter_text_chunks
from flatlake.sources.scratch import new_scratch_path, scratch_scope, store

P = ParamSpec("P")

# Texts that share an id are told apart by ``variant``, a hash of the text.
DOCUMENT_KEY = ["doc_id", "variant"]

_COMPACT_STORAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Otherwise the shuffle files behind a stored table stay until some later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both sides of the pipe to Python hold a batch or two, outside the heap that Spark manages.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def sanitized_text(name: str = "text") -> Column:
    """The column as valid UTF-8, with null as the empty text."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def document_key() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("long"), "variant": xxhash64(sanitized_text())}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Only the ``DOCUMENT_KEY`` and the text of each row."""
    key = (value.alias(name) for name, value in document_key().items())
    return docs.select(*key, sanitized_text().alias("text"))


def count_text_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(octet_length("text"))).first()[0] or 0


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _store_compact(rows: DataFrame, path: str) -> DataFrame:
    with _override_conf(rows.sparkSession, _COMPACT_STORAGE_CONF):
        return store(rows, path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` now, into the shared folder, and free the shuffles that they took.

    A join with a stored table shuffles both sides anew. Only such a join does adaptive execution
    split at hot keys, so aggregates are stored before they are joined back to their rows.
    """
    return _store_compact(rows, new_scratch_path(rows.sparkSession, label))


def stored_step(step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Store what a function of a DataFrame returns, and remove what it stored on the way."""

    @wraps(step)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = args[0].sparkSession
        path = new_scratch_path(spark, step.__name__.strip("_"))
        with scratch_scope(spark):
            return _store_compact(step(*args, **kwargs), path)

    return run


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array],
    result_type: str,
    *inputs: Column,
    budget: int = CHUNK_BYTES,
) -> Column:
    """A column that ``kernel`` computes from Arrow arrays, a portion of the first at a time."""

    def compute(*arrays: pa.Array) -> pa.Array:
        parts = iter_text_chunks(arrays[0], budget)
        return pa.concat_arrays(
            [kernel(*(array[part] for array in arrays)) for part in parts]
        )

    # The mark keeps the optimiser from running the kernel once more for a filter on its result.
    return arrow_udf(compute, result_type).asNondeterministic()(*inputs)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """``rows`` with each field of the struct ``result`` as a column."""
    name = _temp_column_name()
    rows = rows.withColumn(name, result)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def join_document_results(
    docs: DataFrame,
    findings: DataFrame,
    result: Callable[[Column], Column],
    key: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``docs`` with the fields that ``result`` makes of each one's row of ``findings``, or of null.

    ``key`` gives the value of each key column of ``findings`` for a row of ``docs``.
    """
    name, key = _temp_column_name(), key or document_key()
    found = col(name)
    # As columns the keys are computed once, not anew for the shuffle, the sort and the join.
    own_key = {f"{name}_{part}": value for part, value in key.items()}
    same_key = (col(own).eqNullSafe(found[part]) for own, part in zip(own_key, key))
    # Findings grow with the corpus, and the planner underrates their arrays, so never broadcast.
    findings = findings.select(struct("*").alias(name)).hint("merge")
    joined = docs.withColumns(own_key).join(findings, reduce(and_, same_key), "left")
    return with_struct_fields(joined.drop(*own_key), result(found)).drop(name)
