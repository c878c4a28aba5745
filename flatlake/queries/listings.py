"""Queries that track individual listings over time and compare them with their market."""

from pyspark.sql import DataFrame, SparkSession

from flatlake.jobs import gold, incremental
from flatlake.plans import history, matching, prices, title_signals
from flatlake.queries.inputs import read_bronze, load_listing_states, silver_rows
from flatlake.sources.lake import get_scratch_lake_root


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze in monthly batches and return the latest stored state of each listing."""
    bronze_df = read_bronze(spark, data_dir)
    lake_root = get_scratch_lake_root(spark)
    for cutoff in incremental.month_ends(bronze_df):
        incremental.update_current_listings(bronze_df, lake_root, cutoff)
    return incremental.current_listings_table(spark, lake_root).read().drop("row_id")


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each listing's price history with effective date ranges."""
    return gold.build_price_history(
        read_bronze(spark, data_dir), get_scratch_lake_root(spark)
    )


def daily_inventory_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, relisted and delisted listings between consecutive crawls."""
    return history.compute_inventory_flow(read_bronze(spark, data_dir))


def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise listings' time on market per area."""
    bronze_df = read_bronze(spark, data_dir)
    return history.compute_time_on_market(
        history.get_latest_listing_states(bronze_df), history.last_crawl_date(bronze_df)
    )


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves per market, including still-active (right-censored) listings."""
    bronze_df = read_bronze(spark, data_dir)
    return history.compute_survival_curves(
        history.get_latest_listing_states(bronze_df), history.last_crawl_date(bronze_df)
    )


def price_cuts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency, timing and size of price cuts per market."""
    return history.summarise_price_cuts(read_bronze(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings over 4x above or below their market median, typically deposits or typos."""
    return prices.find_price_outliers(load_listing_states(spark, data_dir))


def comparable_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale listing's value from all other similarly sized listings in its area."""
    return prices.estimate_values_from_comparables(load_listing_states(spark, data_dir))


def reposted_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listing to the group of listing IDs that refer to the same property."""
    return matching.find_repost_groups(silver_rows(spark, data_dir))


def title_price_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title unigrams and bigrams associated with a price premium or discount within an area."""
    states_df = history.get_latest_listing_states(
        read_bronze(spark, data_dir), kept=["title"]
    )
    return title_signals.compute_price_signals(states_df)
