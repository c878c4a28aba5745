"""Update tables incrementally from the Bronze rows that landed since the last run.

Each job takes an exclusive upper bound on landing time and tracks progress in its own ``LoadLog``.
A bound that has already been reached is a no-op. The caller must ensure that the input contains
every row that landed before the bound.
"""

import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit, trunc

from flatlake.jobs import gold
from flatlake.jobs.rules_log import record_rules
from flatlake.plans import history, market, silver
from flatlake.plans.silver import DEFAULT_RULES, CleaningRules
from flatlake.schemas import (
    SALE,
    SALE_GOLD_SCHEMA,
    SILVER_SCHEMA,
    SILVER_PARTITION_COLUMNS,
)
from flatlake.sources import files
from flatlake.sources.keyed_table import KeyedTable
from flatlake.sources.lake import Lake
from flatlake.sources.partitions import overwrite_partitions, overwrite_table
from flatlake.sources.run_log import LoadWindow, LoadLog, StageLog
from flatlake.sources.silver_store import (
    create_silver,
    collect_partitions,
    on_days,
    read_silver,
    count_rows_per_partition,
    write_silver,
)

log = logging.getLogger(__name__)

SALE_SNAPSHOTS = "sale_by_area_snapshots"


def month_ends(bronze: DataFrame) -> list[datetime]:
    """Return backfill cutoffs: the exclusive end of each month with landed rows, oldest first."""
    next_month = add_months(trunc(col("landed_at").cast("date"), "month"), 1)
    months = bronze.select(next_month).distinct().collect()
    return sorted(datetime.combine(first_day, time()) for (first_day,) in months)


def _get_silver_load_log(spark: SparkSession, root: str) -> LoadLog:
    return LoadLog(spark, Lake(root).state("silver_catch_up", "loads"))


def catch_up_silver(
    bronze: DataFrame, root: str, until: datetime, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Merge newly landed rows of any date into Silver, rewriting only the affected partitions."""
    create_silver(bronze.sparkSession, root)
    record_rules(bronze.sparkSession, root, rules)
    load_log = _get_silver_load_log(bronze.sparkSession, root)
    for load in load_log.due(until):
        _merge_load(load.select(bronze), root, load_log, load, rules)


def _merge_load(
    batch_df: DataFrame,
    root: str,
    load_log: LoadLog,
    load: LoadWindow,
    rules: CleaningRules,
) -> None:
    """Merge one load into Silver through a staging directory.

    Partition overwrites are not atomic, and repeating a merge would double-count duplicates. The
    merged partitions are therefore staged in full first; a resumed run only repeats the overwrite.
    """
    spark = batch_df.sparkSession
    batch_counts = count_rows_per_partition(batch_df)
    partitions = collect_partitions(batch_counts)
    manifest_path = Lake(root).state("silver_catch_up", f"staged/{load.number}")
    staging_dir = None
    if not files.exists(spark, manifest_path):
        existing_df = on_days(read_silver(spark, root), partitions)
        counts = batch_counts.union(
            existing_df.select(*SILVER_PARTITION_COLUMNS, lit(1))
        )
        partition_sizes = counts.groupBy(*SILVER_PARTITION_COLUMNS).sum("count")
        merged_df = silver.merge_into(existing_df, batch_df, rules, partition_sizes)
        staging_dir = files.OwnFolder.create(spark, manifest_path)
        merged_df.write.parquet(staging_dir.path, mode="append")
        files.write_json_atomic(spark, manifest_path, {"path": staging_dir.path})

    staged_df = spark.read.schema(SILVER_SCHEMA).parquet(
        files.read_json(spark, manifest_path)["path"]
    )
    write_silver(staged_df, root, owned=partitions, gathered=True)
    load_log.finish(
        load, days=[(listing_type, day.isoformat()) for listing_type, day in partitions]
    )
    log.info("load %d rewrote %d days of Silver", load.number, len(partitions))
    if staging_dir:
        staging_dir.remove()


def refresh_sale_gold(
    bronze: DataFrame, root: str, until: datetime, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Update Silver, then refresh sale Gold by rereading only the changed partitions.

    Gold is aggregated from persisted sums per day and area, which are recomputed only for changed
    days. Each refresh also writes a snapshot; see ``read_sale_snapshots``.
    """
    spark, lake = bronze.sparkSession, Lake(root)
    catch_up_silver(bronze, root, until, rules)

    refresh_log = StageLog(spark, lake.state("gold_refresh", "loads"))
    next_load_number = max(map(int, refresh_log.finished()), default=-1) + 1
    pending_loads = list(_get_silver_load_log(spark, root).finished(next_load_number))
    if not pending_loads:
        return
    last_load = pending_loads[-1][0]
    changed_partitions = {
        (SALE, date.fromisoformat(day))
        for _, load_result in pending_loads
        for listing_type, day in load_result["days"]
        if listing_type == SALE
    }

    def refresh() -> None:
        sums_path = lake.state("gold_refresh", "daily_sums")
        sums = market.compute_daily_sale_sums(
            on_days(read_silver(spark, root), changed_partitions)
        )
        overwrite_partitions(sums, sums_path, ["scrape_date"])
        metrics = market.aggregate_sale_market_from_sums(
            spark.read.schema(sums.schema).parquet(sums_path)
        )
        gold_df = gold.publish_summary(metrics, root, gold.SALE_TABLE)
        loaded_until = lit(last_load.until.isoformat()).cast("timestamp_ntz")
        snapshot = gold_df.withColumn("loaded_until", loaded_until)
        overwrite_table(
            snapshot, f"{lake.gold(SALE_SNAPSHOTS)}/load={last_load.number}"
        )

    refresh_log.run(str(last_load.number), refresh)


def read_sale_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read the sale Gold snapshot from each refresh, with its ``loaded_until`` watermark."""
    schema = f"{SALE_GOLD_SCHEMA}, loaded_until timestamp_ntz, load int"
    return files.read_parquet_or_empty(spark, Lake(root).gold(SALE_SNAPSHOTS), schema)


def current_listings_table(spark: SparkSession, root: str) -> KeyedTable:
    path = Lake(root).gold("current_listings")
    return KeyedTable(spark, path, history.LISTING_STATE_SCHEMA, history.merge_states)


def update_current_listings(
    bronze: DataFrame, root: str, until: datetime, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Upsert the latest state of every listing that has newly landed cards.

    A late-arriving card for an earlier date only adds to the listing's observations. Cards without
    a listing id are written to the quarantine table 'cards_without_id'.
    """
    spark, lake = bronze.sparkSession, Lake(root)
    table = current_listings_table(spark, root)
    load_log = LoadLog(spark, lake.state("current_listings", "loads"))
    for load in load_log.due(until):
        batch_df = load.select(bronze)
        missing_id_df = history.with_listing_id(batch_df).filter(
            col("listing_id").isNull()
        )
        overwrite_table(
            missing_id_df, f"{lake.quarantine('cards_without_id')}/load={load.number}"
        )
        if not table.has_version(load.number):
            table.upsert(
                load.number, history.get_latest_listing_states(batch_df, rules)
            )
        load_log.finish(load)
