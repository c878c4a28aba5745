"""Idempotent partitioned writes: a rerun overwrites only its own partitions."""

from collections.abc import Collection, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter

from flatlake.sources import files

# Maximum number of partitions a task can write to before its output files get too small.
_PARTITIONS_PER_TASK = 4


def partitioned_writer(
    rows: DataFrame,
    partition_columns: Sequence[str],
    partitions: Collection[tuple] = (),
    gathered: bool = False,
) -> DataFrameWriter:
    """Return a writer that produces few, evenly sized files for ``partitions`` (default: unknown).

    A daily run has so few partitions that it is written without a shuffle. Other runs are
    rebalanced, which clusters rows by partition but, unlike a repartition by the same columns,
    splits a skewed day across tasks. Set ``gathered`` to skip this for already clustered rows.
    """
    if not gathered and (not partitions or len(partitions) > _PARTITIONS_PER_TASK):
        rows = rows.hint("rebalance", *partition_columns)
    return rows.write.partitionBy(*partition_columns)


def _build_partition_path(
    path: str, partition_columns: Sequence[str], values: tuple
) -> str:
    """Build a partition path, escaping the values to prevent path traversal out of the table."""
    segments = (
        f"{column}={quote(str(value), safe='')}"
        for column, value in zip(partition_columns, values)
    )
    return "/".join((path, *segments))


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    owned: Collection[tuple] = (),
    file_format: str = "parquet",
    gathered: bool = False,
    **options: str,
) -> None:
    """Overwrite the partitions present in ``rows``.

    ``owned`` lists the values of all partitions this run is responsible for. Any that already
    exist and receive no rows are emptied, so that they do not keep stale data.
    """
    spark = rows.sparkSession
    partitions_to_check = owned if files.exists(spark, path) else ()
    folders = (
        _build_partition_path(path, partition_columns, values)
        for values in partitions_to_check
    )
    files_before = {folder: files.list_names(spark, folder) for folder in folders}

    writer = partitioned_writer(rows, partition_columns, owned, gathered)
    writer.save(
        path, file_format, "overwrite", partitionOverwriteMode="dynamic", **options
    )

    for folder, file_names in files_before.items():
        if file_names and files.list_names(spark, folder) == file_names:
            rows.drop(*partition_columns).limit(0).write.save(
                folder, file_format, "overwrite", **options
            )


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an entire Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
