"""Queries that replay a raw table through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatlake.jobs.valuation import save_price_model
from flatlake.queries.inputs import silver_rows
from flatlake.schemas import RENT, SALE
from flatlake.sources.lake import get_scratch_lake_root
from flatlake.sources.silver_store import read_silver
from flatlake.sources.tables import read_table, table_path
from flatlake.streaming import daily_figures, ingest, listings
from flatlake.streaming.feeds import replay_as_stream


def _bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(
        spark, table_path(data_dir, "bronze_listings"), "landed_at", "row_id"
    )


def _bronze_stream_without_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``title`` for jobs that do not use it, since micro-batches are not column-pruned."""
    return _bronze_stream(spark, data_dir).drop("title")


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean Bronze lines as they arrive and return the resulting Silver table."""
    lines_stream = replay_as_stream(
        spark, table_path(data_dir, "bronze_lines"), "landed_at", "line_id"
    )
    lake_root = get_scratch_lake_root(spark)
    ingest.ingest_lines_to_silver(lines_stream, lake_root)
    return read_silver(spark, lake_root).drop("row_id", "copies")


def stream_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse result pages as they arrive and return the cards from each page's latest fetch."""
    pages_stream = replay_as_stream(
        spark, table_path(data_dir, "search_pages"), "fetched_at", "fetch_id"
    )
    searches_df = read_table(spark, data_dir, "crawl_searches")
    return ingest.ingest_page_cards(
        pages_stream, searches_df, get_scratch_lake_root(spark)
    )


def stream_new_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by listing and price, emitting the first occurrence of each."""
    return listings.append_new_offers(
        _bronze_stream(spark, data_dir), get_scratch_lake_root(spark)
    )


def stream_daily_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sale metrics per area, accepting rows up to three days late."""
    return daily_figures.track_daily_trend(
        _bronze_stream(spark, data_dir), get_scratch_lake_root(spark)
    )


def stream_rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rental yield per area from separate sale and rent streams."""
    path = table_path(data_dir, "bronze_listings")
    type_col = col("listing_type")
    sale_stream, rent_stream = (
        replay_as_stream(spark, path, "landed_at", only=type_col == listing_type)
        for listing_type in (SALE, RENT)
    )
    return daily_figures.track_daily_yield(
        sale_stream, rent_stream, get_scratch_lake_root(spark)
    )


def stream_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days a listing's price fell by at least 5%, correcting for late-arriving rows."""
    return listings.track_price_cuts(
        _bronze_stream_without_title(spark, data_dir), get_scratch_lake_root(spark)
    )


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listing into active periods, marked delisted after a week with no records."""
    return listings.track_spells(
        _bronze_stream(spark, data_dir), get_scratch_lake_root(spark)
    )


def stream_fair_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming sale card with a saved price model and flag the deals."""
    lake_root = get_scratch_lake_root(spark)
    save_price_model(silver_rows(spark, data_dir), lake_root)
    return listings.score_incoming_listings(_bronze_stream(spark, data_dir), lake_root)
