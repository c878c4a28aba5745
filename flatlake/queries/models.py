"""Queries that fit, evaluate and apply the models."""

import logging
from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatlake.jobs import incremental, retraining, valuation
from flatlake.models import evaluation, ranges, rent, segments, title_language
from flatlake.models.price import PriceModel, estimate_fair_values
from flatlake.plans import history
from flatlake.plans.features import with_train_test_split
from flatlake.queries.inputs import (
    read_bronze,
    create_lake_with_silver,
    load_listing_states,
    load_model_rows,
    read_sale_cards,
    silver_rows,
)
from flatlake.sources.lake import get_scratch_lake_root
from flatlake.sources.scratch import materialize
from flatlake.sources.tables import create_literal_table, read_table, spread

log = logging.getLogger(__name__)


def fair_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the valuation job on stored Silver and return predicted prices and fair value scores."""
    scores_df, _ = valuation.publish_fair_values(
        spark, create_lake_with_silver(read_sale_cards(spark, data_dir))
    )
    return scores_df


def fair_value_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listing against the mean training price of its size bin."""
    return evaluation.compute_baseline_scores(load_model_rows(spark, data_dir)).select(
        "row_id", "url", "area", "price", "is_train", "prediction", "fair_value_score"
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for the size bin baseline, the benchmark for the random forest."""
    metrics_df = evaluation.compute_test_metrics(fair_value_baseline(spark, data_dir))
    return metrics_df.drop("test_price_stddev")


def price_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's RMSE and R-squared on the test set."""
    input_df = load_model_rows(spark, data_dir)
    return evaluation.compute_test_metrics(
        PriceModel.fit_on_split(input_df).predict(with_train_test_split(input_df))
    )


def price_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error for three tree depths and flag the best one."""
    return evaluation.tune_depth(load_model_rows(spark, data_dir)).results


def fair_value_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listing out of fold, using a model trained on none of that listing's prices."""
    return evaluation.compute_out_of_fold_scores(
        load_model_rows(spark, data_dir)
    ).select("row_id", "fold", "area", "price", "prediction", "fair_value_score")


def price_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the random forest's six input features."""
    return PriceModel.fit_on_split(load_model_rows(spark, data_dir)).importances(spark)


def price_error_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and baseline test errors per area to show where the model is reliable."""
    scores_df = estimate_fair_values(
        load_model_rows(spark, data_dir), "area", "price", "size_bin", "is_train"
    )
    return evaluation.compute_errors_by_area(scores_df)


def price_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier data and report daily metrics on new listings from the last two weeks."""
    last_crawl = history.last_crawl_date(read_bronze(spark, data_dir))
    return evaluation.backtest(load_model_rows(spark, data_dir), last_crawl)


def price_model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain after each month of landed data and compare the candidate with the serving model."""
    bronze_df = read_bronze(spark, data_dir)
    model_store = valuation.model_store(spark, get_scratch_lake_root(spark))
    runs = []
    serving_month = None
    cutoffs = incremental.month_ends(bronze_df)
    for cutoff, comparison in zip(
        cutoffs, retraining.retrain_each(bronze_df, model_store, cutoffs)
    ):
        run_month = (cutoff.date() - timedelta(days=1)).replace(day=1)
        serving_month = run_month if comparison.promoted else serving_month
        runs.append((run_month, *astuple(comparison), serving_month))
    schema = """run_month date, train_rows bigint, test_rows bigint, baseline_rmse double,
        candidate_rmse double, incumbent_rmse double, promoted boolean, serving_month date"""
    return create_literal_table(spark, runs, schema)


def fair_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's prediction interval and flag discounts that exceed model uncertainty."""
    passthrough_cols = ("row_id", "listing_id", "url", "area", "price", "is_train")
    return ranges.calibrate_ranges(
        estimate_fair_values(load_model_rows(spark, data_dir), *passthrough_cols)
    ).rows.select(
        *("row_id", "url", "area", "price", "role", "prediction", "fair_value_score"),
        *("price_low", "price_high", "position", "is_clear_deal"),
    )


def deal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether listings initially scored as deals were delisted sooner than others."""
    input_df = load_model_rows(spark, data_dir)
    states_df = load_listing_states(spark, data_dir)
    scores_df = estimate_fair_values(
        input_df, "row_id", "listing_id", "scrape_date", "area"
    )
    last_crawl = history.last_crawl_date(read_bronze(spark, data_dir))
    return history.deal_outcomes(scores_df, states_df, last_crawl)


def valuation_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the price model, then load it to score user valuation requests."""
    lake_root = get_scratch_lake_root(spark)
    valuation.save_price_model(silver_rows(spark, data_dir), lake_root)
    return valuation.value_requests(
        read_table(spark, data_dir, "valuation_requests"), lake_root
    )


def listing_yield_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale listing's rent and yield with a model trained on rent listings."""
    return rent.estimate_yields(load_listing_states(spark, data_dir)).listings


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model row to one of five market segments by size and price per square metre."""
    return segments.assign_market_segments(load_model_rows(spark, data_dir))


def title_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict the language of each held-out title and listing title."""
    examples_df = title_language.prepare_labelled_examples(
        read_table(spark, data_dir, "title_labels")
    )
    classifier = title_language.TitleClassifier.fit(examples_df.filter("is_train"))
    held_out_df = materialize(
        classifier.label(examples_df.filter("not is_train")), "held-out"
    )
    for lang, title_count, accuracy in title_language.compute_accuracy_by_language(
        held_out_df
    ).collect():
        log.info(
            "held-out accuracy for %s: %.3f over %d titles", lang, accuracy, title_count
        )
    listings_df = classifier.label(
        spread(read_bronze(spark, data_dir).select("row_id", "title"))
    )

    def select_labels(
        df: DataFrame, source: str, id_col: str, true_lang: Column
    ) -> DataFrame:
        return df.select(
            lit(source).alias("source"),
            col(id_col).alias("source_id"),
            true_lang.cast("string").alias("given_lang"),
            "title_language",
        )

    return select_labels(held_out_df, "held_out", "label_id", col("lang")).unionByName(
        select_labels(listings_df, "listing", "row_id", lit(None))
    )
