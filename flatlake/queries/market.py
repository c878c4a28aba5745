"""Market queries: prices, rents and yields by area, size and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col

from flatlake.jobs import gold, incremental
from flatlake.plans import market, matching, prices, trends
from flatlake.plans.silver import filter_by_listing_type
from flatlake.queries.inputs import (
    read_bronze,
    create_lake_with_silver,
    load_listing_states,
    load_model_rows,
    read_sale_cards,
    silver_rows,
)
from flatlake.schemas import SALE, SALE_GOLD_SCHEMA, column_names
from flatlake.sources.lake import get_scratch_lake_root


def gold_sale_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sale Gold from stored Silver: listing count, mean price and price per square metre by area."""
    return gold.build_sale_gold(
        spark, create_lake_with_silver(read_sale_cards(spark, data_dir))
    )


def gold_rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both Gold tables from stored Silver and return the gross rental yield per area."""
    return gold.build_gold(spark, create_lake_with_silver(read_bronze(spark, data_dir)))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh sale Gold from changed days only and return a snapshot for each monthly load."""
    bronze_df = read_bronze(spark, data_dir)
    lake_root = get_scratch_lake_root(spark)
    for cutoff in incremental.month_ends(bronze_df):
        incremental.refresh_sale_gold(
            filter_by_listing_type(bronze_df, SALE), lake_root, cutoff
        )
    run_month = add_months(col("loaded_until").cast("date"), -1).alias("run_month")
    return incremental.read_sale_snapshots(spark, lake_root).select(
        run_month, *column_names(SALE_GOLD_SCHEMA)
    )


def gold_recent_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale metrics per area over the last seven days of stored Silver."""
    return gold.sale_market_between(
        spark, create_lake_with_silver(read_bronze(spark, data_dir))
    )


def gold_rent_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rent metrics per area, including areas with no sale listings."""
    return market.aggregate_rent_market(silver_rows(spark, data_dir))


def gold_unique_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market metrics and yield with each listing deduplicated to its latest state."""
    return market.aggregate_sale_and_rent(load_listing_states(spark, data_dir)).filter(
        col("listing_count") > 0
    )


def gold_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sale metrics by area, by city and overall for all known cities."""
    return market.roll_up_by_city(silver_rows(spark, data_dir))


def gold_by_canonical_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale metrics per area, mapping misspelt names to their canonical spelling."""
    silver_df = silver_rows(spark, data_dir)
    daily_sums_df = market.compute_daily_sale_sums(silver_df)
    spelling_groups = matching.find_spelling_groups(silver_df)
    return market.aggregate_sale_market_from_sums(
        matching.with_canonical_area(daily_sums_df, spelling_groups)
    )


def yield_by_size_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rental yield per area and size bin."""
    return market.compute_yield_by_size_bin(silver_rows(spark, data_dir))


def compound_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each compound's price premium per square metre over the rest of its area."""
    return market.compute_compound_premiums(load_model_rows(spark, data_dir))


def daily_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sale metrics per area from stored Silver."""
    return gold.daily_trend(
        spark, create_lake_with_silver(read_sale_cards(spark, data_dir))
    )


def rolling_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's rolling seven-day price per square metre with the prior seven days."""
    return trends.compute_rolling_price_per_m2(silver_rows(spark, data_dir))


def weekly_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly rental yield per area, forward-filling missing rents."""
    return trends.compute_weekly_yield(silver_rows(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly price index adjusted for changes in the mix of areas and sizes."""
    return trends.compute_weekly_price_index(load_model_rows(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of the price per square metre in each market."""
    return prices.estimate_price_percentiles(silver_rows(spark, data_dir))


def clipped_area_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's mean price per square metre after iterative outlier removal."""
    return prices.compute_clipped_mean_prices(silver_rows(spark, data_dir))
