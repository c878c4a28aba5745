"""Schema contracts between the layers of the lake."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SALE = "sale"
RENT = "rent"
LISTING_TYPES = (SALE, RENT)

# Raw text fields scraped from a listing card. All are nullable.
CARD_TEXT_COLUMNS = ("price", "title", "size", "bedrooms", "bathrooms", "url")
CARD_SCHEMA = ", ".join(f"{name} string" for name in CARD_TEXT_COLUMNS)

BRONZE_COLUMNS = ("row_id", "listing_type", "scrape_date", *CARD_TEXT_COLUMNS)

# Deduplication key: matching cards are the same offer scraped more than once on the same day.
OFFER_KEY = ("listing_type", "scrape_date", "url", "price")
LISTING_KEY = ("listing_type", "listing_id")

SILVER_SCHEMA = f"""
    row_id bigint, {CARD_SCHEMA}, size_numeric int, title_language string, bedrooms_numeric int,
    bathrooms_numeric int, area string, location_detail string, price_numeric double,
    listing_id string, copies bigint, listing_type string, scrape_date date
"""
SILVER_PARTITION_COLUMNS = ("listing_type", "scrape_date")
SILVER_COLUMNS = (
    *BRONZE_COLUMNS,
    "size_numeric",
    "title_language",
    "bedrooms_numeric",
    "bathrooms_numeric",
    "area",
    "location_detail",
    "price_numeric",
    "listing_id",
    "copies",
)

SALE_GOLD_SCHEMA = (
    "area string, listing_count bigint, avg_price double, avg_price_per_m2 double"
)
RENTAL_YIELD_SCHEMA = f"{SALE_GOLD_SCHEMA}, rent_listing_count bigint, avg_monthly_rent double, rental_yield_percent double"
FAIR_VALUE_EXPORT_SCHEMA = (
    "url string, area string, price double, prediction double, fair_value_score double"
)


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Fail fast with a ``ValueError`` if ``df`` is missing any of ``required_cols``."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise ValueError(f"{dataset_name} lacks the columns {', '.join(missing_cols)}")
