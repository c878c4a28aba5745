"""Approximate distinct listing counts over any date range, using mergeable theta sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from flatlake.functions.measures import week_start
from flatlake.plans.history import has_listing_id
from flatlake.plans.market import fill_unknown_area
from flatlake.plans.silver import with_location

# A sketch retains 2 ** 14 hashes: it is exact up to that cardinality, with about 0.8% error above.
_SKETCH_BITS = 14


def build_daily_listing_sketches(bronze: DataFrame) -> DataFrame:
    """Count observations and build a sketch of listing ids per listing type, area and day.

    A merged theta sketch holds only the smallest hashes of its ids, so unlike the usual
    HyperLogLog estimate it is unaffected by row order or duplicates.
    """
    return (
        fill_unknown_area(with_location(bronze).filter(has_listing_id()))
        .groupBy("listing_type", "area", "scrape_date")
        .agg(
            count("*").alias("sightings"),
            theta_sketch_agg("listing_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def unique_listings(sketches: DataFrame) -> DataFrame:
    """Count observations and estimate distinct listings per listing type, area and week.

    Rows with a null ``week_start`` cover all weeks.
    """
    periods = explode(array(week_start(), lit(None)))
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS))
    return (
        sketches.withColumn("week_start", periods)
        .groupBy("listing_type", "area", "week_start")
        .agg(F.sum("sightings").alias("sightings"), estimate.alias("unique_listings"))
    )
