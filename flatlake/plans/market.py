"""Market metrics per area: sale prices, rents and rental yield.

Sale and rent listings are always aggregated before joining, so each side has one row per area and
high-volume areas cannot skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, try_divide, when

from flatlake.functions import location
from flatlake.functions.measures import (
    has_price_and_size,
    price_per_m2,
    size_bin,
    yield_percent,
)
from flatlake.plans.silver import filter_by_listing_type
from flatlake.schemas import RENT, SALE

MIN_LISTINGS = 5


def sale_aggregates() -> list[Column]:
    """Return aggregates for row count (including unpriced), mean price and mean price per m2."""
    return [
        count("*").alias("listing_count"),
        avg("price_numeric").alias("avg_price"),
        avg(price_per_m2()).alias("avg_price_per_m2"),
    ]


def rent_aggregates() -> list[Column]:
    return [
        count("*").alias("rent_listing_count"),
        avg("price_numeric").alias("avg_monthly_rent"),
    ]


def fill_unknown_area(df: DataFrame) -> DataFrame:
    return df.withColumn("area", location.fill_unknown(col("area")))


def filter_known_areas(df: DataFrame) -> DataFrame:
    return df.filter(location.is_known_area(col("area")))


def with_yield(markets: DataFrame) -> DataFrame:
    return markets.withColumn("rental_yield_percent", yield_percent())


def aggregate_sale_market(listings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute sale metrics and ``extra_aggs`` per area, grouping missing areas as 'unknown'."""
    return (
        fill_unknown_area(filter_by_listing_type(listings, SALE))
        .groupBy("area")
        .agg(*sale_aggregates(), *extra_aggs)
    )


def aggregate_rent_market(listings: DataFrame) -> DataFrame:
    """Compute rent metrics per area, leaving null and empty areas unchanged."""
    return (
        filter_by_listing_type(listings, RENT).groupBy("area").agg(*rent_aggregates())
    )


def rental_yield(sale_market: DataFrame, rent_market: DataFrame) -> DataFrame:
    """Compute the gross rental yield for each known area with both sale and rent listings."""
    return with_yield(filter_known_areas(sale_market).join(rent_market, "area"))


def left_join_yields(sale_market: DataFrame, yields: DataFrame) -> DataFrame:
    """Left join rent metrics and yield onto each area's sale metrics."""
    return sale_market.join(
        yields.drop(*sale_market.drop("area").columns), "area", "left"
    )


def aggregate_sale_and_rent(listings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute sale, rent and yield metrics per known area and ``group_cols`` in one aggregation.

    A listing type with no rows has a count of 0 and null means.
    """
    is_sale = col("listing_type") == SALE
    is_rent = col("listing_type") == RENT
    markets = (
        filter_known_areas(listings)
        .groupBy("area", *group_cols)
        .agg(
            count_if(is_sale).alias("listing_count"),
            avg(when(is_sale, col("price_numeric"))).alias("avg_price"),
            avg(when(is_sale, price_per_m2())).alias("avg_price_per_m2"),
            count_if(is_rent).alias("rent_listing_count"),
            avg(when(is_rent, col("price_numeric"))).alias("avg_monthly_rent"),
        )
    )
    return with_yield(markets)


def has_sale_and_rent_listings(min_listings: int = 1) -> Column:
    return (col("listing_count") >= min_listings) & (col("rent_listing_count") > 0)


def compute_yield_by_size_bin(
    listings: DataFrame, min_listings: int = MIN_LISTINGS
) -> DataFrame:
    """Compute yield per area and size bin to avoid comparing small rentals with large sales."""
    binned_listings = listings.withColumn("size_bin", size_bin(col("size_numeric")))
    markets = aggregate_sale_and_rent(
        binned_listings.filter(has_price_and_size()), "size_bin"
    )
    return markets.filter(has_sale_and_rent_listings(min_listings)).drop(
        "avg_price_per_m2"
    )


def roll_up_by_city(
    listings: DataFrame, cities: Sequence[str] = location.ALL_CITIES
) -> DataFrame:
    """Roll up sale metrics by area, city and grand total, parsing URLs against all ``cities``."""
    url = col("url")
    location_cols = {
        "city": location.fill_unknown(location.extract_city(url, cities)),
        "area": location.fill_unknown(location.area(location.slug(url, cities))),
    }
    grain = when(isnull("city"), "all").when(isnull("area"), "city").otherwise("area")
    sales = filter_by_listing_type(listings, SALE).withColumns(location_cols)
    metrics = sales.rollup("city", "area").agg(*sale_aggregates())
    return metrics.filter(col("listing_count") > 0).select(grain.alias("grain"), "*")


def compute_daily_sums(listings: DataFrame) -> DataFrame:
    """Compute sums and counts per listing type, day and area, for re-aggregation over any dates."""
    return (
        fill_unknown_area(listings)
        .groupBy("listing_type", "scrape_date", "area")
        .agg(
            count("*").alias("listing_count"),
            F.sum("price_numeric").alias("price_sum"),
            count("price_numeric").alias("price_count"),
            F.sum(price_per_m2()).alias("price_per_m2_sum"),
            count(price_per_m2()).alias("price_per_m2_count"),
        )
    )


def compute_daily_sale_sums(listings: DataFrame) -> DataFrame:
    return compute_daily_sums(filter_by_listing_type(listings, SALE)).drop(
        "listing_type"
    )


def aggregate_rent_market_from_sums(daily_sums: DataFrame) -> DataFrame:
    """Compute the ``aggregate_rent_market`` metrics from ``daily_sums``; equal for known areas."""
    return daily_sums.groupBy("area").agg(
        F.sum("listing_count").alias("rent_listing_count"),
        try_divide(F.sum("price_sum"), F.sum("price_count")).alias("avg_monthly_rent"),
    )


def aggregate_sale_market_from_sums(daily_sums: DataFrame) -> DataFrame:
    """Compute the ``aggregate_sale_market`` metrics from ``daily_sums``."""
    return daily_sums.groupBy("area").agg(
        F.sum("listing_count").alias("listing_count"),
        *(
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"avg_{name}"
            )
            for name in ("price", "price_per_m2")
        ),
    )


def compute_compound_premiums(model_rows: DataFrame) -> DataFrame:
    """Compare each compound's mean price per m2 with non-compound listings in the same area."""
    listings = filter_known_areas(model_rows).filter(col("size_numeric") > 0)
    unit_price = price_per_m2("price")
    compound_prices = (
        listings.filter(col("compound_final") != "no_compound")
        .groupBy("area", "compound_final")
        .agg(
            count("*").alias("row_count"),
            avg(unit_price).alias("compound_price_per_m2"),
        )
    )
    non_compound_prices = (
        listings.filter(col("is_compound") == 0)
        .groupBy("area")
        .agg(
            count("*").alias("outside_rows"),
            avg(unit_price).alias("outside_price_per_m2"),
        )
    )
    ratio = try_divide("compound_price_per_m2", "outside_price_per_m2")
    joined = compound_prices.join(non_compound_prices, "area", "left").fillna(
        0, ["outside_rows"]
    )
    return joined.withColumn("premium_ratio", ratio)
