"""Queries over the landed lines and raw cards, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession

from flatlake.jobs import gold, ingest, rebuild
from flatlake.plans import bronze, sketches
from flatlake.queries.inputs import read_bronze
from flatlake.schemas import CARD_TEXT_COLUMNS
from flatlake.sources.bronze_files import restore_files
from flatlake.sources.lake import Lake, get_scratch_lake_root
from flatlake.sources.silver_store import read_silver
from flatlake.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_lines")


def _create_lake_with_files(spark: SparkSession, data_dir: str) -> str:
    root = get_scratch_lake_root(spark)
    restore_files(_lines(spark, data_dir), Lake(root).bronze)
    return root


def bronze_jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's status and six text fields, quarantining stray and malformed lines."""
    validated = ingest.validate_lines(
        _lines(spark, data_dir), get_scratch_lake_root(spark)
    )
    return validated.select(
        "line_id", "status", "listing_type", "scrape_date", *CARD_TEXT_COLUMNS
    )


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, blank, malformed, stray and duplicate lines in each landed file."""
    return bronze.audit_files(bronze.scan_lines(_lines(spark, data_dir)))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed JSON keys and types, and when each was first and last seen."""
    return bronze.detect_schema_drift(bronze.scan_lines(_lines(spark, data_dir)))


def bronze_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's crawl is missing or arrived late and needs a backfill."""
    return bronze.build_delivery_calendar(read_bronze(spark, data_dir))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all dated Bronze files into Silver, and return Silver."""
    root = _create_lake_with_files(spark, data_dir)
    ingest.clean_files(spark, root)
    return read_silver(spark, root).drop("row_id", "copies")


def lake_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver, Gold and the exports from the Bronze files; return the yield export."""
    return rebuild.rebuild_lake(spark, _create_lake_with_files(spark, data_dir))


def approx_promoted_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's promoted cards (heavy hitters) without counting every URL."""
    return bronze.find_promoted_urls(read_bronze(spark, data_dir))


def approx_unique_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings per area, by week and overall, from stored daily sketches."""
    daily_sketches = gold.store_listing_sketches(
        read_bronze(spark, data_dir), get_scratch_lake_root(spark)
    )
    return sketches.unique_listings(daily_sketches)
