"""Queries over the crawler's stored search pages."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from flatlake.jobs import dashboard, gold, ingest
from flatlake.plans import crawl, market, reports
from flatlake.plans.silver import CleaningRules
from flatlake.sources.lake import Lake, get_scratch_lake_root
from flatlake.sources.silver_store import read_silver
from flatlake.sources.tables import read_table, spread

DASHBOARD_SETTINGS = {
    "default": (crawl.CrawlSettings(), CleaningRules()),
    "custom": (
        crawl.CrawlSettings(page_limit=50, cards_per_page=25),
        CleaningRules(area_words=2),
    ),
}


def _read_crawl_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pages = read_table(spark, data_dir, "search_pages")
    return pages, read_table(spark, data_dir, "crawl_searches")


def _read_parsed_fetches(
    spark: SparkSession, data_dir: str, predicate: Column | str = "true"
) -> DataFrame:
    pages = read_table(
        crawl.create_small_batch_session(spark), data_dir, "search_pages"
    )
    return _parse_pages(
        pages.filter(predicate), read_table(spark, data_dir, "crawl_searches")
    )


def _parse_pages(pages: DataFrame, searches: DataFrame) -> DataFrame:
    return crawl.parse_fetches(spread(pages), crawl.build_search_lookup(searches))


def page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all listing cards from successful fetches, with their six raw text fields."""
    return crawl.explode_cards(
        _read_parsed_fetches(spark, data_dir, crawl.is_successful_fetch()), "fetch_id"
    )


def page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages each crawl should fetch, based on the result count on its landing page."""
    is_landing_page = crawl.is_successful_fetch() & col("page_no").isNull()
    return crawl.plan_pages(_read_parsed_fetches(spark, data_dir, is_landing_page))


def crawl_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned pages that were never fetched successfully, so they can be retried."""
    pages = read_table(spark, data_dir, "search_pages")
    return crawl.missing_pages(page_plan(spark, data_dir), pages)


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failed fetches and missing card fields to detect blocking or layout changes."""
    return crawl.compute_daily_health(_read_parsed_fetches(spark, data_dir))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's coverage of advertised results and whether the page limit truncated it."""
    fetches = crawl.materialize_parsed(
        _parse_pages(*_read_crawl_tables(spark, data_dir)), "fetches"
    )
    plan = crawl.plan_pages(fetches)
    return crawl.compute_coverage(plan, crawl.planned_cards(plan, fetches))


def crawl_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cards from all planned pages to Bronze files, and return those cards."""
    return ingest.extract_cards(
        *_read_crawl_tables(spark, data_dir), Lake(get_scratch_lake_root(spark)).bronze
    ).cards


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pages for all days through Bronze files into Silver, and return Silver."""
    root = get_scratch_lake_root(spark)
    ingest.ingest_days(*_read_crawl_tables(spark, data_dir), root)
    return read_silver(spark, root).drop("row_id", "copies")


def crawl_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with both configurations and return the dashboard metrics per area."""

    def run_pipeline(settings_name: str) -> DataFrame:
        root = get_scratch_lake_root(spark)
        dashboard.build_dashboard(
            *_read_crawl_tables(spark, data_dir),
            root,
            *DASHBOARD_SETTINGS[settings_name]
        )
        release = dashboard.read_current_release(spark, root)
        areas = market.left_join_yields(
            release[gold.SALE_TABLE], release[gold.YIELD_TABLE]
        )
        deal_counts = (
            release[gold.FAIR_VALUE_TABLE]
            .groupBy("area")
            .agg(
                count("*").alias("scored_rows"),
                count_if(reports.is_deal()).alias("deals"),
            )
        )
        area_metrics = areas.join(deal_counts, "area", "left").fillna(
            0, ["scored_rows", "deals"]
        )
        return area_metrics.select(lit(settings_name).alias("settings"), "*")

    return reduce(DataFrame.union, map(run_pipeline, DASHBOARD_SETTINGS))
