"""Helpers for raw input tables (a ``<table>.parquet`` file or folder each) and literal tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flatlake.schemas import column_names


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small or empty table inlined in the plan, so reading it needs no Python worker."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    columns = dict(zip(column_names(schema), map(list, zip(*rows))))
    return spark.createDataFrame(pa.table(columns), schema)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A scan with at least as many partitions as cores is returned unchanged, so this never
    shuffles a large table.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )
