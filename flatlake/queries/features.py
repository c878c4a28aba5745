"""Queries for each feature engineering step from Silver to the price model input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatlake.functions import splits
from flatlake.jobs.valuation import prepare_model_input
from flatlake.plans import features, monitoring
from flatlake.plans.history import last_crawl_date
from flatlake.plans.silver import filter_by_listing_type
from flatlake.queries.inputs import read_bronze, load_model_rows, silver_rows
from flatlake.schemas import SALE
from flatlake.sources.scratch import materialize


def _read_sale_room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sales_df = features.with_size_bin(
        filter_by_listing_type(silver_rows(spark, data_dir), SALE)
    )
    return sales_df.select(
        "row_id", "size_bin", "bedrooms_numeric", "bathrooms_numeric"
    )


def size_bin_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean room counts per size bin, used to impute missing values."""
    return features.bin_means(_read_sale_room_counts(spark, data_dir))


def imputed_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing room counts in sale rows from size bin means and flag the imputed values."""
    rooms_df = materialize(_read_sale_room_counts(spark, data_dir), "rooms")
    imputed_df = features.impute_room_counts(rooms_df, features.bin_means(rooms_df))
    return imputed_df.select(
        *rooms_df.columns, "bedrooms_is_predicted", "bathrooms_is_predicted"
    )


def imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure room count imputation accuracy per size bin on rows with known counts."""
    return monitoring.compute_imputation_accuracy(
        _read_sale_room_counts(spark, data_dir)
    )


def compound_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and listings per compound, flagging those frequent enough for their own category."""
    return features.count_by_compound(
        features.get_priced_sales(silver_rows(spark, data_dir))
    )


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model input: one complete row per listing and price above the minimum."""
    model_input, _ = prepare_model_input(silver_rows(spark, data_dir))
    return model_input.rows


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's area and compound category labels, indexed by frequency."""
    return features.index_category_labels(load_model_rows(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row's sparse feature vector as its non-zero indices and values."""
    vectors_df = features.with_sparse_features(load_model_rows(spark, data_dir))
    return vectors_df.select("row_id", "price", "vector_size", "slots", "slot_values")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign model rows to a deterministic 80/20 train/test split based only on listing ID."""
    split_key = col("listing_id")
    return load_model_rows(spark, data_dir).select(
        "row_id",
        split_key,
        splits.split_number(split_key).alias("split_number"),
        splits.is_train(split_key).alias("is_train"),
    )


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel of sale rows from scraping to the price model input."""
    return features.compute_sale_funnel(silver_rows(spark, data_dir))


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the last two weeks and earlier data, to guide retraining."""
    last_crawl = last_crawl_date(read_bronze(spark, data_dir))
    return monitoring.compute_feature_drift(
        load_model_rows(spark, data_dir), last_crawl
    )
