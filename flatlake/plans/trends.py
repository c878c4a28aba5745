"""Market trends. Windows run over daily or weekly area aggregates, never individual listings."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, last, log, try_divide, unix_date, when

from flatlake.functions.measures import has_price_and_size, price_per_m2, week_start
from flatlake.operators.effects import fit_fixed_effects
from flatlake.plans.market import (
    aggregate_sale_and_rent,
    filter_known_areas,
    sale_aggregates,
    with_yield,
)
from flatlake.plans.silver import filter_by_listing_type
from flatlake.schemas import SALE
from flatlake.sources.tables import create_literal_table

_WEEK_DAYS = 7


def compute_daily_sale_trend(listings: DataFrame) -> DataFrame:
    """Aggregate sale metrics per area and day, leaving null and empty areas unchanged."""
    return (
        filter_by_listing_type(listings, SALE)
        .groupBy("area", "scrape_date")
        .agg(*sale_aggregates())
    )


def compute_rolling_price_per_m2(listings: DataFrame) -> DataFrame:
    """Compare each area's 7-day rolling mean price per square metre with the prior 7 days."""
    daily = (
        filter_known_areas(filter_by_listing_type(listings, SALE))
        .filter(has_price_and_size())
        .groupBy("area", "scrape_date")
        .agg(F.count("*").alias("rows"), F.sum(price_per_m2()).alias("total"))
    )
    date_window = Window.partitionBy("area").orderBy(unix_date("scrape_date"))
    this_week = date_window.rangeBetween(1 - _WEEK_DAYS, 0)
    prior_week = date_window.rangeBetween(1 - 2 * _WEEK_DAYS, -_WEEK_DAYS)
    rolling_means = daily.select(
        "area",
        "scrape_date",
        F.sum("rows").over(this_week).alias("row_count_7d"),
        (F.sum("total").over(this_week) / F.sum("rows").over(this_week)).alias(
            "price_per_m2_7d"
        ),
        (F.sum("total").over(prior_week) / F.sum("rows").over(prior_week)).alias(
            "prior_price_per_m2_7d"
        ),
    )
    ratio = try_divide("price_per_m2_7d", "prior_price_per_m2_7d")
    return rolling_means.withColumn("ratio_to_prior", ratio)


def compute_weekly_yield(listings: DataFrame) -> DataFrame:
    """Compute rental yield per area and week, forward-filling missing rents within each area."""
    priced = listings.filter(col("price_numeric") > 0).withColumn(
        "week_start", week_start()
    )
    fill_window = Window.partitionBy("area").orderBy("week_start")
    rent_week = when(col("rent_listing_count") > 0, col("week_start"))
    weekly = aggregate_sale_and_rent(priced, "week_start").select(
        "area",
        "week_start",
        "listing_count",
        "avg_price",
        last(rent_week, ignorenulls=True).over(fill_window).alias("rent_week"),
        last("avg_monthly_rent", ignorenulls=True)
        .over(fill_window)
        .alias("avg_monthly_rent"),
    )
    return with_yield(weekly.filter(col("listing_count") > 0))


def compute_weekly_price_index(model_rows: DataFrame) -> DataFrame:
    """Compute a weekly index of the price per square metre, with the first week as base 100.

    ``raw_index`` is affected by changes in the mix of areas and sizes listed. ``price_index``
    controls for this: it is the week effect in a regression with area and size bin fixed effects.
    """
    listings = filter_known_areas(model_rows).filter(col("size_numeric") > 0)
    log_price = log(price_per_m2("price")).alias("log")
    listings = listings.select(
        "area", "size_bin", week_start().alias("week_start"), log_price
    )
    effects = fit_fixed_effects(listings, "log", ["week_start", "size_bin"], "area")[
        "week_start"
    ]
    weekly = sorted(
        listings.groupBy("week_start").agg(F.count("*"), avg("log")).collect()
    )

    def to_index(log_value: float, log_baseline: float) -> float:
        return 100 * math.exp(log_value - log_baseline)

    rows = [
        (
            week,
            count,
            to_index(mean, weekly[0][2]),
            to_index(effects[week], effects[weekly[0][0]]),
        )
        for week, count, mean in weekly
    ]
    schema = "week_start date, row_count bigint, raw_index double, price_index double"
    return create_literal_table(model_rows.sparkSession, rows, schema)
