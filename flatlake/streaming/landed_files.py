"""Incremental refresh of Silver and Gold from the JSON Lines files that land in the Bronze folder.

Spark's file source identifies files by path alone and would skip a re-uploaded file. Each new
combination of path, size and modification time is therefore appended to a manifest. The jobs stream
that manifest, and each batch reads the files it lists.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from flatlake.jobs import gold, ingest
from flatlake.plans import market
from flatlake.plans.silver import DEFAULT_RULES, CleaningRules, filter_by_listing_type
from flatlake.schemas import RENT, SALE, SILVER_PARTITION_COLUMNS
from flatlake.sources import bronze_files, files, silver_store
from flatlake.sources.lake import Lake
from flatlake.sources.partitions import overwrite_partitions
from flatlake.streaming.feeds import read_parquet_stream
from flatlake.streaming.runner import for_each_batch


def _process_landed_dates(
    spark: SparkSession,
    root: str,
    job: str,
    process_dates: Callable[[list[date]], None],
) -> None:
    lake = Lake(root)
    manifest_path = lake.state(job, "deliveries")
    files.make_folder(spark, manifest_path)
    current_files = bronze_files.list_files(
        spark, bronze_files.find_files(spark, lake.bronze)
    )
    new_files = current_files.subtract(
        spark.read.schema(bronze_files.FILE_LISTING_SCHEMA).parquet(manifest_path)
    )
    new_files.write.parquet(manifest_path, mode="append")

    def process_batch(batch: DataFrame, _: int) -> None:
        if dates := batch.agg(collect_set("scrape_date")).first()[0]:
            process_dates(dates)

    for_each_batch(
        read_parquet_stream(spark, manifest_path, bronze_files.FILE_LISTING_SCHEMA),
        root,
        job,
        process_batch,
    )


def keep_silver_current(
    spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Run ``clean_files`` for the dates whose files have landed or changed since the last run."""
    _process_landed_dates(
        spark,
        root,
        "files_to_silver",
        lambda dates: ingest.clean_files(spark, root, dates, rules),
    )


def keep_gold_current(
    spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Refresh Silver like ``keep_silver_current``, then overwrite both Gold tables and their exports.

    Gold is built from stored sums per day and area, so only dates with new or changed files are read.
    """
    job = "files_to_gold"
    sums_path = Lake(root).state(job, "daily_sums")

    def refresh(dates: list[date]) -> None:
        ingest.clean_files(spark, root, dates, rules)
        partitions = [
            partition
            for partition in silver_store.list_silver_partitions(spark, root)
            if partition[1] in dates
        ]
        sums = market.compute_daily_sums(
            silver_store.read_silver_partitions(spark, root, partitions)
        )
        overwrite_partitions(sums, sums_path, SILVER_PARTITION_COLUMNS, partitions)
        sums = spark.read.schema(sums.schema).parquet(sums_path)
        sale_market = market.aggregate_sale_market_from_sums(
            filter_by_listing_type(sums, SALE)
        )
        gold.publish_markets(
            sale_market,
            market.aggregate_rent_market_from_sums(filter_by_listing_type(sums, RENT)),
            root,
        )

    _process_landed_dates(spark, root, job, refresh)
