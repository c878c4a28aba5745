"""Streaming sources for the jobs. Any streaming DataFrame with the same columns also works."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatlake.sources.scratch import new_scratch_path

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, processing each file once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    spark: SparkSession,
    path: str,
    *arrival_order: str,
    num_batches: int = REPLAY_BATCHES,
    only: Column | str = "true",
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``num_batches`` batches, to backfill a job.

    The table's files are streamed in place, in no guaranteed order. A table with fewer files than
    batches is first copied, range-partitioned by ``arrival_order``. The filter ``only`` is applied
    before that copy.
    """
    table = spark.read.parquet(path)
    file_count = len(table.inputFiles())
    if file_count < num_batches:
        path = new_scratch_path(spark, "feed")
        file_count = max(num_batches, table.rdd.getNumPartitions())
        table.filter(only).repartitionByRange(file_count, *arrival_order).write.parquet(
            path
        )
    return read_parquet_stream(
        spark, path, table.schema, math.ceil(file_count / num_batches)
    ).filter(only)
