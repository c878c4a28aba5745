"""Readers and writers for the Silver tables."""

from collections.abc import Collection
from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatlake.schemas import (
    LISTING_TYPES,
    SILVER_SCHEMA,
    SILVER_COLUMNS,
    SILVER_PARTITION_COLUMNS,
)
from flatlake.session import session_setting
from flatlake.sources import files
from flatlake.sources.lake import Lake
from flatlake.sources.partitions import partitioned_writer, overwrite_partitions
from flatlake.sources.tables import create_literal_table

DayPartition = tuple[str, date]


def create_silver(spark: SparkSession, root: str) -> None:
    """Create an empty Silver table if none exists, so the first incremental run can read it."""
    files.make_folder(spark, Lake(root).silver)


def _use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit split size: write tasks sort by day, and a full decoded Parquet split exceeds memory."""
    return session_setting(spark, "spark.sql.files.maxPartitionBytes", "24m")


def write_silver(
    silver: DataFrame,
    root: str,
    owned: Collection[DayPartition] = (),
    gathered: bool = False,
) -> None:
    """Overwrite the partitions present in ``silver`` and empty any other ``owned`` partitions.

    Set ``gathered`` if the input was stored clustered by day, to copy it without a shuffle.
    """
    with _use_small_splits(silver.sparkSession) if gathered else nullcontext():
        overwrite_partitions(
            silver,
            Lake(root).silver,
            SILVER_PARTITION_COLUMNS,
            owned,
            gathered=gathered,
        )


def append_silver(
    silver: DataFrame,
    root: str,
    days: Collection[DayPartition] = (),
    gathered: bool = False,
) -> None:
    with _use_small_splits(silver.sparkSession) if gathered else nullcontext():
        writer = partitioned_writer(silver, SILVER_PARTITION_COLUMNS, days, gathered)
        writer.parquet(Lake(root).silver, mode="append")


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """Read all Silver rows. Filters on listing_type and scrape_date prune partitions.

    The explicit schema returns null for columns missing from older partitions, and avoids reading
    every file footer as schema merging would.
    """
    return (
        spark.read.schema(SILVER_SCHEMA)
        .parquet(Lake(root).silver)
        .select(*SILVER_COLUMNS)
    )


def list_silver_partitions(spark: SparkSession, root: str) -> list[DayPartition]:
    """List the (listing type, date) partitions, including empty ones, without opening any files."""
    return [
        (listing_type, date.fromisoformat(name.removeprefix("scrape_date=")))
        for listing_type in LISTING_TYPES
        for name in files.list_names(
            spark, f"{Lake(root).silver}/listing_type={listing_type}"
        )
    ]


def read_silver_partitions(
    spark: SparkSession, root: str, days: Collection[DayPartition]
) -> DataFrame:
    """Read a subset of ``list_silver_partitions`` without listing the files of other partitions."""
    if not days:
        return create_literal_table(spark, [], SILVER_SCHEMA).select(*SILVER_COLUMNS)
    path = Lake(root).silver
    folders = (
        f"{path}/listing_type={listing_type}/scrape_date={day}"
        for listing_type, day in days
    )
    reader = spark.read.schema(SILVER_SCHEMA).option("basePath", path)
    return reader.parquet(*folders).select(*SILVER_COLUMNS)


def read_silver_merged(spark: SparkSession, root: str) -> DataFrame:
    """Read all Silver rows with schema merging, including columns outside the declared schema."""
    declared_df = read_silver(spark, root)
    if not declared_df.inputFiles():
        return declared_df
    merged_df = spark.read.option("mergeSchema", "true").parquet(Lake(root).silver)
    return declared_df.limit(0).unionByName(merged_df, allowMissingColumns=True)


def collect_partitions(rows: DataFrame) -> list[DayPartition]:
    """Collect the distinct partitions in ``rows``; there is at most one per listing type and day."""
    return sorted(
        map(tuple, rows.select(*SILVER_PARTITION_COLUMNS).distinct().collect())
    )


def count_rows_per_partition(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``count`` per listing type and date, so consumers do not rescan ``rows``."""
    counts = rows.groupBy(*SILVER_PARTITION_COLUMNS).count()
    return create_literal_table(
        rows.sparkSession, counts.collect(), counts.schema.toDDL()
    ).coalesce(1)


def on_days(rows: DataFrame, days: Collection[DayPartition]) -> DataFrame:
    """Filter to the given listing types and dates with a predicate that allows partition pruning."""
    predicate = lit(False)
    for listing_type in sorted({listing_type for listing_type, _ in days}):
        dates = [day for partition_type, day in days if partition_type == listing_type]
        predicate |= (col("listing_type") == listing_type) & col("scrape_date").isin(
            dates
        )
    return rows.filter(predicate)


def between(rows: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Filter to scrape dates from ``start`` to ``end`` inclusive; None leaves a side unbounded."""
    if start is not None:
        rows = rows.filter(col("scrape_date") >= start)
    if end is not None:
        rows = rows.filter(col("scrape_date") <= end)
    return rows
