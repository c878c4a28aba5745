"""Clean scraped cards: parse numbers and locations, detect language and deduplicate daily offers."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from flatlake.functions import location, numbers
from flatlake.functions.language import detect_language
from flatlake.operators.dedup import keep_first_per_key
from flatlake.operators.gathering import deduplicate_for_partitioned_write
from flatlake.schemas import (
    BRONZE_COLUMNS,
    OFFER_KEY,
    SILVER_COLUMNS,
    SILVER_PARTITION_COLUMNS,
    require_columns,
)


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for Bronze-to-Silver cleaning.

    ``cities`` are the names that precede the location slug in a URL, and ``area_words`` is the
    number of slug words in the area name. With ``decimal_sizes``, a size of '120.5' is parsed as
    121 rather than 1205.
    """

    cities: tuple[str, ...] = location.HOME_CITY
    area_words: int = location.AREA_WORDS
    decimal_sizes: bool = False

    @classmethod
    def from_note(cls, metadata: dict) -> "CleaningRules":
        """Restore the rules from fields that were serialized as JSON."""
        return cls(**metadata | {"cities": tuple(metadata["cities"])})


DEFAULT_RULES = CleaningRules()


# Building an expression takes many JVM calls, and streaming jobs reuse the same expressions in
# every micro-batch, so they are cached.
@cache
def _measure_columns(rules: CleaningRules) -> dict[str, Column]:
    if rules.decimal_sizes:
        size = F.round(numbers.first_number(col("size"))).try_cast("int")
    else:
        size = numbers.joined_digits(col("size"))
    return {
        "size_numeric": size,
        "bedrooms_numeric": numbers.whole_number(col("bedrooms")),
        "bathrooms_numeric": numbers.whole_number(col("bathrooms")),
    }


@cache
def _price_columns() -> dict[str, Column]:
    return {
        "price_numeric": numbers.decimal_number(col("price")),
        "price_stripped": numbers.stripped_number(col("price")),
    }


@cache
def _compound_columns() -> dict[str, Column]:
    detail = col("location_detail")
    return {
        "is_compound": location.is_compound(detail),
        "compound_raw": location.compound_name(detail),
    }


@cache
def _location_steps(rules: CleaningRules) -> tuple[dict[str, Column], ...]:
    url, slug = col("url"), col("slug")
    return (
        {
            "slug": location.slug(url, rules.cities),
            "listing_id": location.listing_id(url),
        },
        {"area": location.area(slug, rules.area_words)},
        {"location_detail": location.location_detail(slug, col("area"))},
        _compound_columns(),
    )


def with_measures(cards: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add size_numeric, bedrooms_numeric and bathrooms_numeric."""
    return cards.withColumns(_measure_columns(rules))


def with_prices(cards: DataFrame) -> DataFrame:
    """Add strictly and leniently parsed price columns.

    Market metrics use the strict ``price_numeric``. The price model uses ``price_stripped``, which
    also parses '1,200 EGP', and applies a price floor to exclude bad values.
    """
    return cards.withColumns(_price_columns())


def with_compound(df: DataFrame) -> DataFrame:
    """Add is_compound and compound_raw, derived from location_detail."""
    return df.withColumns(_compound_columns())


def with_location(cards: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add listing_id, area, location_detail, is_compound and compound_raw, parsed from the URL."""
    for step in _location_steps(rules):
        cards = cards.withColumns(step)
    return cards.drop("slug")


def parse_cards(cards: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add all numeric and location columns. Spark prunes any that are unused downstream."""
    return with_location(with_prices(with_measures(cards, rules)), rules)


def _with_initial_copy_count(bronze: DataFrame) -> DataFrame:
    require_columns(bronze, BRONZE_COLUMNS, "Bronze input")
    return bronze.select(*BRONZE_COLUMNS, lit(1).cast("bigint").alias("copies"))


def _to_offers(cards: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add parsed size, room counts and a null ``title_language`` to cards with a copy count."""
    return with_measures(cards, rules).withColumn(
        "title_language", lit(None).cast("string")
    )


def _keep_first_loaded(
    offers: DataFrame, gathered: bool, sizes: DataFrame | None = None
) -> DataFrame:
    if gathered:
        return deduplicate_for_partitioned_write(
            offers, OFFER_KEY, "row_id", SILVER_PARTITION_COLUMNS, ["copies"], sizes
        )
    return keep_first_per_key(offers, OFFER_KEY, ["row_id"], copies=F.sum("copies"))


def deduplicate_offers(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES, gathered: bool = False
) -> DataFrame:
    """Keep the first card loaded per type, day, URL and price; ``copies`` is the group's size."""
    cards = _with_initial_copy_count(bronze)
    if gathered:
        return _to_offers(_keep_first_loaded(cards, gathered), rules)
    # Parse sizes and room counts before deduplicating. A query that needs no string columns from
    # the retained row then keeps only numbers per offer, which Spark aggregates without sorting.
    return _keep_first_loaded(_to_offers(cards, rules), gathered)


def enrich_offers(offers: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Convert deduplicated offers to Silver. Unparseable values become null; no row is dropped."""
    enriched = with_location(with_prices(offers), rules).select(*SILVER_COLUMNS)
    existing_lang = col("title_language")
    detected_lang = detect_language(when(existing_lang.isNull(), col("title")))
    return enriched.withColumn("title_language", coalesce(existing_lang, detected_lang))


def clean(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES, gathered: bool = False
) -> DataFrame:
    """Clean Bronze into Silver. If ``gathered``, co-locate each day in as few tasks as needed."""
    return enrich_offers(deduplicate_offers(bronze, rules, gathered), rules)


def merge_into(
    existing: DataFrame,
    bronze: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Merge ``bronze`` into the ``existing`` Silver rows, as if all cards were cleaned together.

    The result is partitioned by day. ``sizes`` optionally provides precomputed daily row counts
    for both inputs combined.
    """
    incoming = _to_offers(_with_initial_copy_count(bronze), rules)
    offers = _keep_first_loaded(
        incoming.unionByName(existing.select(*incoming.columns)),
        gathered=True,
        sizes=sizes,
    )
    return enrich_offers(offers, rules)


def filter_by_listing_type(df: DataFrame, listing_type: str) -> DataFrame:
    return df.filter(col("listing_type") == listing_type)
