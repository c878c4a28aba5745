"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from flatlake.jobs.ingest import build_silver
from flatlake.plans import features, history, silver
from flatlake.schemas import SALE
from flatlake.sources.lake import get_scratch_lake_root
from flatlake.sources.tables import read_table


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_listings")


def read_sale_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.filter_by_listing_type(read_bronze(spark, data_dir), SALE)


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive Silver without materializing it, so Spark can prune unused columns."""
    return silver.clean(read_bronze(spark, data_dir))


def load_listing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_latest_listing_states(read_bronze(spark, data_dir))


def load_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows for the price model."""
    return features.ModelInput.from_silver(silver_rows(spark, data_dir)).rows


def create_lake_with_silver(bronze_df: DataFrame) -> str:
    """Build Silver from ``bronze_df`` in a scratch lake and return the lake's root path."""
    lake_root = get_scratch_lake_root(bronze_df.sparkSession)
    build_silver(bronze_df, lake_root)
    return lake_root
