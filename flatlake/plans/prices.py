"""Outlier-resistant price statistics, price outlier detection and valuation from comparables."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from flatlake.functions.measures import has_price_and_size, price_per_m2
from flatlake.operators.clipping import compute_clipped_log_means
from flatlake.operators.lookup import join_lookup
from flatlake.operators.medians import compute_exact_medians
from flatlake.plans.features import PRICE_FLOOR
from flatlake.plans.market import MIN_LISTINGS, filter_known_areas, fill_unknown_area
from flatlake.plans.silver import filter_by_listing_type
from flatlake.schemas import SALE
from flatlake.sources.scratch import materialize

MARKET_KEY = ("listing_type", "area")
PERCENTILES = (10, 25, 50, 75, 90)

# The relative rank error of each percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# At this scale, the logs of distinct integer sizes differ by far more than their rounding error.
_LOG_SCALE_FACTOR = 1e13
_LOG_ROUNDING = 4


def _with_price_per_m2(listings: DataFrame) -> DataFrame:
    return listings.filter(has_price_and_size()).withColumn(
        "price_per_m2", price_per_m2()
    )


def estimate_price_percentiles(listings: DataFrame) -> DataFrame:
    """Compute five approximate percentiles of the price per square metre for each market."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx("price_per_m2", fractions, _PERCENTILE_ACCURACY)
    return (
        fill_unknown_area(_with_price_per_m2(listings))
        .groupBy(*MARKET_KEY)
        .agg(count("*").alias("row_count"), quantiles.alias("bands"))
        .withColumns(
            {
                f"p{percentile}": col("bands")[i]
                for i, percentile in enumerate(PERCENTILES)
            }
        )
        .drop("bands")
    )


def compute_clipped_mean_prices(listings: DataFrame) -> DataFrame:
    """Compute each market's mean price per square metre after three-sigma clipping."""
    means = compute_clipped_log_means(
        fill_unknown_area(_with_price_per_m2(listings)), MARKET_KEY, "price_per_m2"
    )
    return means.withColumnRenamed("mean", "avg_price_per_m2")


def find_price_outliers(
    states: DataFrame, factor: float = 4.0, min_listings: int = MIN_LISTINGS
) -> DataFrame:
    """Find listings whose price per square metre is beyond a ``factor`` of the market median."""
    listings = filter_known_areas(_with_price_per_m2(states)).select(
        "listing_type", "listing_id", "area", "price_per_m2"
    )
    listings = materialize(listings, "homes")
    medians = compute_exact_medians(listings, MARKET_KEY, "price_per_m2").filter(
        col("row_count") >= min_listings
    )
    unit_price = col("price_per_m2")
    median = col("median")
    side = when(unit_price > median * factor, "high").when(
        unit_price < median / factor, "low"
    )
    return (
        join_lookup(listings, medians, MARKET_KEY)
        .select(
            *listings.columns, median.alias("median_price_per_m2"), side.alias("side")
        )
        .filter(col("side").isNotNull())
    )


def estimate_values_from_comparables(
    states: DataFrame, size_tolerance: float = 0.1, min_comparables: int = MIN_LISTINGS
) -> DataFrame:
    """Value each sale listing from all others in its area within ``size_tolerance`` of its size.

    To avoid a self-join, listings are aggregated by area and size. A relative tolerance has a fixed
    width in log space, so window range frames can then sum the neighbouring sizes.
    The maximum price per square metre for each size is excluded from its sum. This avoids
    catastrophic cancellation when subtracting a listing from a total that it dominates.
    """
    listings = filter_known_areas(
        _with_price_per_m2(filter_by_listing_type(states, SALE))
    ).filter(col("price_numeric") > PRICE_FLOOR)
    listings = listings.select("listing_id", "area", "size_numeric", "price_numeric")
    listings = materialize(listings, "homes")

    def to_log_offset(ratio: float) -> int:
        return round(math.log(ratio) * _LOG_SCALE_FACTOR)

    log_size = (log("size_numeric") * _LOG_SCALE_FACTOR).cast("bigint")
    size_window = Window.partitionBy("area").orderBy(log_size)
    lower_frame = size_window.rangeBetween(
        to_log_offset(1 - size_tolerance) - _LOG_ROUNDING, -1
    )
    upper_frame = size_window.rangeBetween(
        1, to_log_offset(1 + size_tolerance) + _LOG_ROUNDING
    )

    def sum_other_sizes(total: Column) -> Column:
        return sum(
            coalesce(F.sum(total).over(frame), lit(0))
            for frame in (lower_frame, upper_frame)
        )

    unit_price = price_per_m2()
    size_key = ["area", "size_numeric"]
    max_unit_price = col("largest")
    maxima = listings.groupBy(size_key).agg(F.max(unit_price).alias("largest"))
    listings_with_max = join_lookup(listings, maxima, size_key)
    sum_below_max = F.sum(when(unit_price < max_unit_price, unit_price).otherwise(0))
    comparable_stats = listings_with_max.groupBy(*size_key, max_unit_price).agg(
        (sum_other_sizes(count("*")) + count("*") - 1).alias("comparables"),
        sum_other_sizes(F.sum(unit_price)).alias("other_sizes"),
        (
            sum_below_max
            + (count_if(unit_price == max_unit_price) - 1) * max_unit_price
        ).alias("rest"),
    )
    same_size_sum = col("rest") + (max_unit_price - unit_price)
    leave_one_out_mean = (col("other_sizes") + same_size_sum) / col("comparables")
    has_enough_comparables = col("comparables") >= min_comparables
    estimate = when(has_enough_comparables, leave_one_out_mean * col("size_numeric"))
    return (
        join_lookup(listings, comparable_stats, size_key)
        .select(*listings.columns, "comparables", estimate.alias("estimate"))
        .withColumn("price_ratio", try_divide("price_numeric", "estimate"))
    )
