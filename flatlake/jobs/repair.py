"""Repair missing columns and duplicate rows left in Silver by an append-mode job."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, struct, when
from pyspark.sql.types import StructField, StructType

from flatlake.operators.gathering import deduplicate_for_partitioned_write
from flatlake.plans.silver import DEFAULT_RULES, CleaningRules, with_location
from flatlake.schemas import OFFER_KEY, SILVER_PARTITION_COLUMNS
from flatlake.sources import files
from flatlake.sources.lake import Lake
from flatlake.sources.partitions import overwrite_table
from flatlake.sources.run_log import CommitLog
from flatlake.sources.silver_store import (
    collect_partitions,
    on_days,
    read_silver_merged,
    write_silver,
)

log = logging.getLogger(__name__)

LOG_TABLE = "silver_repair_log"
URL_COLUMNS = ("area", "location_detail", "listing_id")

_JOB_NAME = "silver_repair"
_LOG_SCHEMA = """listing_type string, scrape_date date, action string, rows_before bigint,
    rows_after bigint, repair_no int"""
_MISSING_COLUMN_SENTINEL = "(the file has no such column)"


def _read_with_missing_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """Read all Silver columns, using a sentinel to distinguish missing URL columns from nulls."""
    sentinel_metadata = {"EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"}
    fields = [
        StructField(
            field.name,
            field.dataType,
            True,
            sentinel_metadata if field.name in URL_COLUMNS else {},
        )
        for field in read_silver_merged(spark, root).schema
    ]
    return spark.read.schema(StructType(fields)).parquet(Lake(root).silver)


def _is_column_missing(name: str) -> Column:
    return col(name).eqNullSafe(_MISSING_COLUMN_SENTINEL)


def _plan_repairs(silver: DataFrame) -> DataFrame:
    has_missing_columns = bool_or(
        greatest(*map(_is_column_missing, URL_COLUMNS))
    ).alias("is_short")
    offers = silver.groupBy(*OFFER_KEY).agg(
        count("*").alias("rows"), has_missing_columns
    )
    has_missing_columns = bool_or("is_short")
    has_duplicates = F.max("rows") > 1
    action = (
        when(has_missing_columns & has_duplicates, "both")
        .when(has_missing_columns, "backfilled")
        .when(has_duplicates, "deduplicated")
        .otherwise("none")
    )
    return offers.groupBy(*SILVER_PARTITION_COLUMNS).agg(
        action.alias("action"),
        F.sum("rows").alias("rows_before"),
        count("*").alias("rows_after"),
    )


def _apply_repairs(
    silver: DataFrame, sizes: DataFrame, rules: CleaningRules
) -> DataFrame:
    offers = deduplicate_for_partitioned_write(
        silver, OFFER_KEY, "row_id", SILVER_PARTITION_COLUMNS, sizes=sizes
    )
    derived_df = with_location(offers.withColumn("stored", struct(*URL_COLUMNS)), rules)
    backfilled_columns = {
        name: when(_is_column_missing(f"stored.{name}"), col(name)).otherwise(
            col(f"stored.{name}")
        )
        for name in URL_COLUMNS
    }
    return derived_df.withColumns(backfilled_columns).select(*silver.columns)


def repair_silver(
    spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Rewrite partitions with missing ``URL_COLUMNS`` or duplicate offers; return this run's log.

    The log records each partition's ``action`` and its row counts before and after. Partition
    overwrites are not atomic, so the repaired partitions are staged in full first. An interrupted
    repair resumes from the staged data and only repeats the overwrite.
    """
    lake = Lake(root)
    staged_log, finished_log = (
        CommitLog(spark, lake.state(_JOB_NAME, name)) for name in ("staged", "finished")
    )
    repair_no, staging_dir = len(finished_log), None
    if len(staged_log) == repair_no:
        silver = _read_with_missing_sentinel(spark, root)
        repair_plan = overwrite_table(
            _plan_repairs(silver), f"{lake.gold(LOG_TABLE)}/repair_no={repair_no}"
        )
        sizes = repair_plan.filter("action != 'none'").select(
            *SILVER_PARTITION_COLUMNS, "rows_before"
        )
        target_partitions = collect_partitions(sizes)
        staging_dir = files.OwnFolder.create(spark, lake.state(_JOB_NAME, "mended"))
        _apply_repairs(on_days(silver, target_partitions), sizes, rules).write.parquet(
            staging_dir.path, mode="append"
        )
        days = [
            (listing_type, day.isoformat()) for listing_type, day in target_partitions
        ]
        staged_log.append({"path": staging_dir.path, "days": days})

    manifest = staged_log.last()
    if target_partitions := [
        (listing_type, date.fromisoformat(day))
        for listing_type, day in manifest["days"]
    ]:
        write_silver(
            spark.read.parquet(manifest["path"]),
            root,
            owned=target_partitions,
            gathered=True,
        )
    finished_log.append({})
    log.info("repair %d rewrote %d days of Silver", repair_no, len(target_partitions))
    if staging_dir:
        staging_dir.remove()
    return (
        spark.read.schema(_LOG_SCHEMA)
        .parquet(lake.gold(LOG_TABLE))
        .filter(col("repair_no") == repair_no)
    )
