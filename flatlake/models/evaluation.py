"""Price model evaluation: baseline comparison, per-area errors, cross-validation and backtesting."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from flatlake.functions.measures import fair_value_score
from flatlake.functions.splits import NUM_FOLDS
from flatlake.models.concurrent import fit_concurrently
from flatlake.models.encoding import FeatureEncoder
from flatlake.models.price import PriceModel, TrainingSet
from flatlake.operators.lookup import join_lookup
from flatlake.plans.features import FEATURE_COLUMNS, with_train_test_split
from flatlake.sources.scratch import materialize
from flatlake.sources.tables import create_literal_table

log = logging.getLogger(__name__)

TUNING_DEPTHS = (5, 10, 15)
BACKTEST_DAYS = 14


def _rmse(error: Column) -> Column:
    return sqrt(avg(error * error))


def _when_test_row(value: Column) -> Column:
    return when(~col("is_train"), value)


def compute_test_metrics(
    scored_df: DataFrame, label_column: str = "price"
) -> DataFrame:
    """Return one row with train/test counts and the test set's label stddev, RMSE and R-squared."""
    test_label = _when_test_row(col(label_column))
    rmse = _rmse(test_label - col("prediction"))
    has_variance = F.min(test_label) < F.max(test_label)
    return scored_df.agg(
        count_if("is_train").alias("train_rows"),
        count(test_label).alias("test_rows"),
        stddev_pop(test_label).alias("test_price_stddev"),
        rmse.alias("rmse"),
        when(has_variance, 1 - try_divide(rmse * rmse, var_pop(test_label))).alias(
            "r2"
        ),
    )


def with_baseline(df: DataFrame, output_column: str = "prediction") -> DataFrame:
    """Add the mean training price of each row's size bin, falling back to the overall training mean."""
    training_price = when(col("is_train"), col("price"))
    bin_totals = df.groupBy("size_bin").agg(
        F.sum(training_price).alias("total"), count(training_price).alias("count")
    )
    # One row per size bin (at most five), so the unpartitioned window and the broadcast are cheap.
    all_bins = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    overall_mean = try_divide(
        F.sum("total").over(all_bins), F.sum("count").over(all_bins)
    )
    bin_means = bin_totals.select(
        "size_bin",
        coalesce(try_divide("total", "count"), overall_mean).alias(output_column),
    )
    return df.join(broadcast(bin_means), "size_bin")


def compute_baseline_scores(features_df: DataFrame) -> DataFrame:
    """Score each row against its size bin's mean price, as a baseline for the random forest."""
    return with_baseline(with_train_test_split(features_df)).withColumn(
        "fair_value_score", fair_value_score()
    )


def compute_errors_by_area(scored_df: DataFrame) -> DataFrame:
    """Compute model and baseline test errors for each area that has test rows."""
    test_price = _when_test_row(col("price"))
    errors_df = (
        with_baseline(scored_df, "baseline")
        .groupBy("area")
        .agg(
            count(test_price).alias("test_rows"),
            count_if("is_train").alias("train_rows"),
            avg(test_price).alias("avg_price"),
            _rmse(test_price - col("baseline")).alias("baseline_rmse"),
            avg(_when_test_row(col("prediction"))).alias("avg_prediction"),
            avg(F.abs(test_price - col("prediction"))).alias("mae"),
            _rmse(test_price - col("prediction")).alias("rmse"),
        )
    )
    return errors_df.filter(col("test_rows") > 0)


def _materialize_examples(split_df: DataFrame) -> DataFrame:
    """Materialize the model's input columns so that repeated training passes do not rehash IDs."""
    return materialize(
        split_df.select("row_id", "price", *FEATURE_COLUMNS, "is_train", "fold"),
        "examples",
    )


def compute_out_of_fold_scores(features_df: DataFrame) -> DataFrame:
    """Score each row with a model trained on the other folds, so leakage cannot mask underpricing."""
    split_df = with_train_test_split(features_df)
    encoder = FeatureEncoder.fit(features_df)
    examples_df = _materialize_examples(split_df)

    def score_fold(fold: int) -> DataFrame:
        model = PriceModel.fit(
            encoder, TrainingSet.of(examples_df.filter(col("fold") != fold))
        )
        return model.score(split_df.filter(col("fold") == fold))

    return reduce(
        DataFrame.unionByName,
        fit_concurrently(split_df.sparkSession, score_fold, range(NUM_FOLDS)),
    )


@dataclass(frozen=True)
class TuningResult:
    """Validation errors per depth, and the best model refitted on the full training set."""

    results: DataFrame
    best_model: PriceModel | None
    test_metrics: Row | None


def tune_depth(
    features_df: DataFrame, depths: tuple[int, ...] = TUNING_DEPTHS
) -> TuningResult:
    """Cross-validate ``depths`` on the training set and evaluate only the best on the test set."""
    spark = features_df.sparkSession
    examples_df = _materialize_examples(with_train_test_split(features_df))
    train_df = examples_df.filter("is_train")
    schema = """max_depth int, validated_rows bigint, mean_rmse double, min_rmse double,
        max_rmse double, is_best boolean"""
    fold_counts = dict(train_df.groupBy("fold").count().collect())
    if len(fold_counts) < NUM_FOLDS:
        return TuningResult(create_literal_table(spark, [], schema), None, None)

    encoder = FeatureEncoder.fit(features_df)

    def evaluate_fold(fold: int) -> list[float]:
        training_set = TrainingSet.of(train_df.filter(col("fold") != fold))
        validation_df = train_df.filter(col("fold") == fold)
        return [
            model.predict(validation_df)
            .agg(_rmse(col("price") - col("prediction")))
            .first()[0]
            for model in PriceModel.fit_depths(encoder, training_set, depths)
        ]

    rmses_by_depth = dict(
        zip(depths, zip(*fit_concurrently(spark, evaluate_fold, range(NUM_FOLDS))))
    )
    best_depth = min(
        depths, key=lambda depth: (sum(rmses_by_depth[depth]) / NUM_FOLDS, depth)
    )
    results = [
        (
            depth,
            sum(fold_counts.values()),
            sum(rmses) / NUM_FOLDS,
            min(rmses),
            max(rmses),
            depth == best_depth,
        )
        for depth, rmses in rmses_by_depth.items()
    ]

    model = PriceModel.fit(encoder, TrainingSet.of(train_df), best_depth)
    metrics = compute_test_metrics(
        model.predict(examples_df.filter("not is_train"))
    ).first()
    log.info(
        "best depth %d: RMSE %s and R² %s on the test rows",
        best_depth,
        metrics.rmse,
        metrics.r2,
    )
    return TuningResult(create_literal_table(spark, results, schema), model, metrics)


def backtest(
    features_df: DataFrame, last_crawl_date: Column, holdout_days: int = BACKTEST_DAYS
) -> DataFrame:
    """Train on all but the last ``holdout_days`` days and return daily errors on unseen listings."""
    in_training_period = col("scrape_date") <= date_sub(last_crawl_date, holdout_days)
    train_df = features_df.filter(in_training_period)
    model = PriceModel.fit(FeatureEncoder.fit(features_df), TrainingSet.of(train_df))
    mean_price = train_df.agg(avg("price")).first()[0]

    # Wrap the ID in a struct to make the join null-safe.
    join_key = struct("listing_id").alias("listing")
    holdout_df = features_df.filter(~in_training_period).select("*", join_key)
    unseen_df = join_lookup(
        holdout_df, train_df.select(join_key).distinct(), ["listing"], "left_anti"
    )
    price = col("price")
    errors_df = (
        model.predict(unseen_df)
        .groupBy("scrape_date")
        .agg(
            count("*").alias("test_rows"),
            avg(price).alias("avg_price"),
            _rmse(price - lit(mean_price)).alias("naive_rmse"),
            avg("prediction").alias("avg_prediction"),
            _rmse(price - col("prediction")).alias("rmse"),
        )
    )
    return errors_df if model.forest else errors_df.limit(0)
