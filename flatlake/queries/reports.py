"""Queries for the three report pages: market overview, rental yield and deal finder."""

from pyspark.sql import DataFrame, SparkSession

from flatlake.jobs import gold, valuation
from flatlake.models.price import estimate_fair_values
from flatlake.plans import market, reports
from flatlake.queries.inputs import (
    read_bronze,
    create_lake_with_silver,
    load_model_rows,
    read_sale_cards,
    silver_rows,
)
from flatlake.sources.scratch import materialize


def _compute_sale_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.aggregate_sale_market(silver_rows(spark, data_dir))


def _compute_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.aggregate_sale_and_rent(silver_rows(spark, data_dir)).filter(
        market.has_sale_and_rent_listings()
    )


def _compute_scores(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    return estimate_fair_values(load_model_rows(spark, data_dir), *kept)


def market_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview table from the sale Gold export, with areas by descending listing count."""
    lake_root = create_lake_with_silver(read_sale_cards(spark, data_dir))
    gold.build_sale_gold(spark, lake_root)
    return reports.overview_table(gold.read_export(spark, lake_root, gold.SALE_TABLE))


def market_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview page KPIs for each minimum listing count."""
    return reports.compute_overview_kpis(_compute_sale_market(spark, data_dir)).drop(
        "avg_price_weighted"
    )


def top_areas_by_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 areas by price per square metre for the overview chart."""
    return reports.get_most_expensive_areas(_compute_sale_market(spark, data_dir))


def rental_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yield table from the yield export, with areas by descending yield."""
    lake_root = create_lake_with_silver(read_bronze(spark, data_dir))
    gold.build_gold(spark, lake_root)
    return reports.yield_table(gold.read_export(spark, lake_root, gold.YIELD_TABLE))


def rental_yield_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yield page KPIs for each minimum sale listing count."""
    return reports.compute_yield_kpis(_compute_yields(spark, data_dir))


def top_areas_by_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 areas by rental yield for the yield chart."""
    return reports.get_top_yield_areas(_compute_yields(spark, data_dir))


def market_headline_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the overview and yield KPIs as display strings for each minimum listing count."""
    markets_df = materialize(
        market.aggregate_sale_and_rent(silver_rows(spark, data_dir)), "markets"
    )
    return reports.format_kpis(
        markets_df, markets_df.filter(market.has_sale_and_rent_listings())
    )


def deal_finder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deal table from the fair value export: listings underpriced by at least 20%."""
    lake_root = create_lake_with_silver(read_sale_cards(spark, data_dir))
    valuation.publish_fair_values(spark, lake_root)
    return reports.deal_table(gold.read_export(spark, lake_root, gold.FAIR_VALUE_TABLE))


def deal_finder_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deal page KPIs for each minimum discount."""
    return reports.compute_deal_kpis(_compute_scores(spark, data_dir, "area"))


def best_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 listings priced furthest below the model's prediction."""
    return reports.get_most_underpriced(_compute_scores(spark, data_dir))


def investor_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three deals in each of the 15 highest-yielding areas."""
    scores_df = _compute_scores(spark, data_dir, "row_id", "url", "area", "price")
    return reports.build_shortlist(scores_df, _compute_yields(spark, data_dir))
