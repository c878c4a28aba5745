"""Build the Gold tables and their CSV exports from Silver."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from flatlake.plans import history, market, quality, sketches, trends
from flatlake.plans.silver import filter_by_listing_type
from flatlake.schemas import (
    FAIR_VALUE_EXPORT_SCHEMA,
    RENTAL_YIELD_SCHEMA,
    SALE,
    SALE_GOLD_SCHEMA,
    SILVER_PARTITION_COLUMNS,
    column_names,
)
from flatlake.sources import files
from flatlake.sources.csv_exports import read_csv, write_csv
from flatlake.sources.lake import Lake
from flatlake.sources.partitions import overwrite_partitions, overwrite_table
from flatlake.sources.silver_store import (
    DayPartition,
    between,
    read_silver_partitions,
    read_silver,
    list_silver_partitions,
)

SALE_TABLE = "sale_by_area"
YIELD_TABLE = "rental_yield"
FAIR_VALUE_TABLE = "fair_value"
LISTINGS_EXPORT = "listings"
RECENT_DAYS = 7

EXPORT_SCHEMAS = {
    SALE_TABLE: SALE_GOLD_SCHEMA,
    YIELD_TABLE: RENTAL_YIELD_SCHEMA,
    FAIR_VALUE_TABLE: FAIR_VALUE_EXPORT_SCHEMA,
    LISTINGS_EXPORT: """row_id bigint, listing_type string, scrape_date date, title string,
        url string, area string, size_numeric int, price_numeric double""",
}


def publish_summary(summary: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite a per-area Gold table and its single-file export; return the written table."""
    lake = Lake(root)
    gold_df = overwrite_table(summary, lake.gold(name))
    write_csv(gold_df, lake.export(name), single_file=True)
    return gold_df


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_csv(spark, Lake(root).export(name), EXPORT_SCHEMAS[name])


def build_sale_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the per-area sale metrics from the full Silver history."""
    return publish_summary(
        market.aggregate_sale_market(read_silver(spark, root)), root, SALE_TABLE
    )


def publish_markets(sale_df: DataFrame, rent_df: DataFrame, root: str) -> DataFrame:
    """Overwrite the sale and rental yield tables from per-area metrics; return the yield table."""
    sale_df = publish_summary(sale_df, root, SALE_TABLE)
    return publish_summary(market.rental_yield(sale_df, rent_df), root, YIELD_TABLE)


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the per-area sale metrics and rental yield; return the yield table."""
    silver = read_silver(spark, root)
    return publish_markets(
        market.aggregate_sale_market(silver), market.aggregate_rent_market(silver), root
    )


def read_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a Gold table, limited to the columns in its export schema."""
    return files.read_parquet_or_empty(
        spark, Lake(root).gold(name), EXPORT_SCHEMAS[name]
    )


def check_sale_gold(spark: SparkSession, root: str) -> None:
    """Raise if the sale Gold listing counts do not add up to the Silver sale row count."""
    silver_rows = filter_by_listing_type(read_silver(spark, root), SALE).count()
    gold_df = read_gold(spark, root, SALE_TABLE)
    gold_rows = gold_df.agg(F.sum("listing_count")).first()[0] or 0
    if gold_rows != silver_rows:
        raise RuntimeError(
            f"sale Gold counts {gold_rows} rows, but Silver holds {silver_rows}"
        )


def sale_market_between(
    spark: SparkSession, root: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Compute per-area sale metrics for a date range, reading only its Silver partitions.

    ``end`` defaults to the latest date with data. Without ``start``, the range is the week ending
    on ``end``.
    """
    days = list_silver_partitions(spark, root)
    end = end or _find_latest_nonempty_date(spark, root, days) or date.max
    start = start or end - timedelta(days=RECENT_DAYS - 1)
    silver = read_silver_partitions(
        spark, root, [day for day in days if start <= day[1] <= end]
    )
    days_seen = count_distinct("scrape_date").alias("days_seen")
    return market.aggregate_sale_market(between(silver, start, end), days_seen)


def _find_latest_nonempty_date(
    spark: SparkSession, root: str, days: list[DayPartition]
) -> date | None:
    days_desc = sorted(days, key=lambda day: day[1], reverse=True)
    nonempty_dates = (
        day[1]
        for day in days_desc
        if not read_silver_partitions(spark, root, [day]).isEmpty()
    )
    return next(nonempty_dates, None)


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Compute sale metrics per area and day from the Silver table."""
    return trends.compute_daily_sale_trend(read_silver(spark, root))


def export_listings(silver: DataFrame, root: str) -> DataFrame:
    """Overwrite the cleaned listings CSV export with a parallel write, then read it back."""
    columns = column_names(EXPORT_SCHEMAS[LISTINGS_EXPORT])
    write_csv(silver.select(*columns), Lake(root).export(LISTINGS_EXPORT))
    return read_export(silver.sparkSession, root, LISTINGS_EXPORT)


def build_quality_report(silver: DataFrame, root: str) -> DataFrame:
    """Overwrite the data quality report of unparseable values per day."""
    return overwrite_table(
        quality.compute_daily_quality(silver), Lake(root).gold("silver_quality")
    )


def build_price_history(bronze: DataFrame, root: str) -> DataFrame:
    """Overwrite the price history table with each listing's price versions."""
    versions = history.build_price_versions(history.daily_prices(bronze))
    return overwrite_table(versions, Lake(root).gold("price_history"))


def store_listing_sketches(bronze: DataFrame, root: str) -> DataFrame:
    """Overwrite the listing sketches for the partitions in ``bronze``; return the full table."""
    path = Lake(root).gold("listing_sketches")
    daily_sketches = sketches.build_daily_listing_sketches(bronze)
    overwrite_partitions(daily_sketches, path, SILVER_PARTITION_COLUMNS)
    return bronze.sparkSession.read.schema(daily_sketches.schema).parquet(path)
