"""Queries over parsed card fields and the Silver tables produced by cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatlake.functions.language import detect_language
from flatlake.jobs import gold, incremental, ingest
from flatlake.plans import area_names, matching, quality, silver, word_votes
from flatlake.queries.inputs import read_bronze, silver_rows
from flatlake.schemas import OFFER_KEY
from flatlake.sources.lake import get_scratch_lake_root
from flatlake.sources.silver_store import create_silver, read_silver
from flatlake.sources.tables import read_table, spread


def listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's size, room counts and price as numbers; unparseable values become null."""
    return silver.parse_cards(read_bronze(spark, data_dir)).select(
        "row_id",
        "size_numeric",
        "bedrooms_numeric",
        "bathrooms_numeric",
        "price_numeric",
        "price_stripped",
    )


def listing_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's area, location detail, listing id and compound from its URL."""
    return silver.with_location(read_bronze(spark, data_dir)).select(
        "row_id", "area", "location_detail", "listing_id", "is_compound", "compound_raw"
    )


def listing_size_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's size as a decimal and flag mismatches with its concatenated digits."""
    return quality.compare_parsed_sizes(read_bronze(spark, data_dir))


def title_language_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each title's language with the cleaning job's detector (about fifty languages)."""
    titles = spread(read_bronze(spark, data_dir).select("row_id", "title"))
    return titles.select(
        "row_id", detect_language(col("title")).alias("title_language")
    )


def title_language_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each title's language from its stop words, and return it with its match count."""
    titles = spread(read_bronze(spark, data_dir).select("row_id", "title"))
    return word_votes.detect_language_by_words(
        titles, read_table(spark, data_dir, "language_words")
    )


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sale and rent Silver tables from all of Bronze, and read them back."""
    root = get_scratch_lake_root(spark)
    ingest.build_silver(read_bronze(spark, data_dir), root)
    return read_silver(spark, root).drop("copies")


def silver_late_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze incrementally by arrival month, repeat the last run, and return Silver."""
    bronze = read_bronze(spark, data_dir)
    root = get_scratch_lake_root(spark)
    create_silver(spark, root)
    cutoffs = incremental.month_ends(bronze)
    for cutoff in cutoffs + cutoffs[-1:]:
        incremental.catch_up_silver(bronze, root, cutoff)
    return read_silver(spark, root).select(
        "row_id", *OFFER_KEY, "size_numeric", "area", "copies"
    )


def silver_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned listings as CSV, and read them back."""
    return gold.export_listings(
        silver_rows(spark, data_dir), get_scratch_lake_root(spark)
    )


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily counts of Silver rows missing an area, id, price, size or rooms."""
    return gold.build_quality_report(
        silver_rows(spark, data_dir), get_scratch_lake_root(spark)
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers for which deduplication drops cards with conflicting values."""
    return quality.find_conflicting_duplicates(read_bronze(spark, data_dir))


def area_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each area name to its canonical spelling, so that typos do not split a market."""
    return matching.find_spelling_groups(silver_rows(spark, data_dir))


def area_name_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each URL slug at the area name boundary inferred from all slugs."""
    return area_names.discover_area_names(read_bronze(spark, data_dir))
