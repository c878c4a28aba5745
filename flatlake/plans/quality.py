"""Data quality checks for missing values, parsing errors and conflicting duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by

from flatlake.functions import numbers
from flatlake.schemas import OFFER_KEY, SILVER_PARTITION_COLUMNS

_CONFLICT_COLUMNS = ("title", "size", "bedrooms", "bathrooms")


def _count_nulls(column: Column) -> Column:
    return count("*") - count(column)


def compute_daily_quality(silver: DataFrame) -> DataFrame:
    """Count Silver rows with a missing area, id or numeric value, per listing type and day."""
    return silver.groupBy(*SILVER_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        _count_nulls(numbers.empty_as_null(col("area"))).alias("missing_area"),
        _count_nulls(numbers.empty_as_null(col("listing_id"))).alias("missing_id"),
        *(
            _count_nulls(col(f"{name}_numeric")).alias(f"missing_{name}")
            for name in ("price", "size", "bedrooms", "bathrooms")
        ),
        count_if(col("size_numeric") == 0).alias("zero_size"),
    )


def compute_daily_coverage(silver: DataFrame) -> DataFrame:
    """Count non-null areas, location details and sizes per listing type and day.

    A partition written before a column was added reports 0 for that column.
    """
    return silver.groupBy(*SILVER_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        count("area").alias("rows_with_area"),
        count("location_detail").alias("rows_with_detail"),
        count("size_numeric").alias("rows_with_size"),
    )


def compute_daily_row_ranges(silver: DataFrame) -> DataFrame:
    """Return the Silver row count and ``row_id`` range per listing type and day."""
    return silver.groupBy(*SILVER_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )


def find_conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Find offers whose same-day duplicates differ from the kept row in title, size or rooms."""
    versions = bronze.groupBy(*OFFER_KEY, *_CONFLICT_COLUMNS).agg(
        F.min("row_id").alias("first_row_id"), count("*").alias("rows")
    )
    offers = versions.groupBy(*OFFER_KEY).agg(
        F.min("first_row_id").alias("kept_row_id"),
        F.sum("rows").alias("copies"),
        count("*").alias("versions"),
        (F.sum("rows") - min_by("rows", "first_row_id")).alias("differing_rows"),
    )
    return offers.filter(col("versions") > 1).select(
        "kept_row_id", *OFFER_KEY, "copies", "versions", "differing_rows"
    )


def compare_parsed_sizes(cards: DataFrame) -> DataFrame:
    """Parse each size as a decimal and as Silver's concatenated digits, and flag mismatches."""
    parsed_sizes = cards.select(
        "row_id",
        numbers.first_number(col("size")).alias("size_decimal"),
        numbers.joined_digits(col("size")).alias("size_numeric"),
    )
    return parsed_sizes.withColumn(
        "differs", ~col("size_decimal").eqNullSafe(col("size_numeric"))
    )
