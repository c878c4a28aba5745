"""Helpers that run a streaming query until all available input is processed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flatlake.sources.keyed_table import KeyedTable
from flatlake.sources.lake import Lake
from flatlake.sources.scratch import scratch_scope

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count requires a lookup before every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_rocksdb_by_default(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured; state with no watermark outgrows the heap."""
    unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, root: str, job: str
) -> None:
    writer = writer.option("checkpointLocation", Lake(root).state(job, "checkpoint"))
    with _use_rocksdb_by_default(spark):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def append_to_table(stream: DataFrame, root: str, job: str) -> DataFrame:
    """Append the stream's rows exactly once to the Gold table ``job``; return that table."""
    spark = stream.sparkSession
    path = Lake(root).gold(job)
    _run_until_caught_up(
        spark, stream.writeStream.format("parquet").option("path", path), root, job
    )
    return spark.read.schema(stream.schema).parquet(path)


def for_each_batch(
    stream: DataFrame,
    root: str,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each batch and its ID; a restart may retry the last batch.

    Scratch tables created by the callback are deleted when it returns.
    """

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_in_scratch_scope
    )
    _run_until_caught_up(stream.sparkSession, writer, root, job)


def upsert_each_batch(
    stream: DataFrame,
    root: str,
    job: str,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
    output_mode: str = "append",
) -> None:
    """Apply ``transform`` to each batch and upsert the result into ``table`` exactly once."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # Committed before the restart. Spark must still run the batch to advance its state.
            batch.write.save(format="noop", mode="append")
        else:
            table.upsert(batch_id, transform(batch))

    for_each_batch(stream, root, job, upsert_batch, output_mode)
