"""A rent model trained on rental listings to estimate the yield of each sale listing."""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, greatest, lit

from flatlake.functions.measures import price_per_m2, yield_percent
from flatlake.models.evaluation import compute_test_metrics
from flatlake.models.price import SEED, repartition_deterministically
from flatlake.operators.lookup import Lookup
from flatlake.plans.features import PRICE_FLOOR, with_train_test_split
from flatlake.plans.market import fill_unknown_area
from flatlake.plans.silver import filter_by_listing_type
from flatlake.schemas import RENT, SALE
from flatlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Weight of the global mean, in listings, when smoothing each area's rent level.
_PRIOR_LISTINGS = 3
_LEVEL_DIGITS = 6
_UNKNOWN_BEDROOMS = -1
_FEATURE_COLUMNS = [
    "size_numeric",
    "bedrooms",
    "is_compound",
    "area_level",
    "area_rent",
]


@dataclass(frozen=True)
class YieldEstimates:
    """Yield estimates per sale listing, and the rent model's metrics on the test split."""

    listings: DataFrame
    held_out: Row | None


def estimate_yields(states_df: DataFrame) -> YieldEstimates:
    """Fit a rent model on size, bedrooms, compound and area, and apply it to the sale listings.

    Area is target-encoded by its typical rent per square metre, so one feature covers any number
    of areas, and areas without rentals fall back to the global mean. A forest does not extrapolate
    beyond its training rents, so misparsed sizes cannot produce extreme or negative predictions.
    """
    listings_df = fill_unknown_area(states_df.filter(col("size_numeric") > 0))
    listings_df = materialize(listings_df.drop("url"), "homes")
    rent_df = with_train_test_split(
        filter_by_listing_type(listings_df, RENT).filter(col("price_numeric") > 0)
    )
    train_df = rent_df.filter("is_train")
    sale_df = filter_by_listing_type(listings_df, SALE).filter(
        col("price_numeric") > PRICE_FLOOR
    )

    def with_yields(predictions_df: DataFrame) -> DataFrame:
        return predictions_df.select(
            "listing_id",
            "area",
            "size_numeric",
            "price_numeric",
            col("prediction").alias("predicted_rent"),
            yield_percent("prediction", "price_numeric").alias("yield_percent"),
        )

    log_rent_per_m2 = F.log(price_per_m2())
    summary_df = train_df.agg(count("*"), avg(log_rent_per_m2), F.min("price_numeric"))
    num_rows, global_mean, min_rent = summary_df.first()
    if global_mean is None:
        empty_df = sale_df.withColumn("prediction", lit(None).cast("double")).limit(0)
        return YieldEstimates(with_yields(empty_df), None)
    smoothed_mean = (F.sum(log_rent_per_m2) + global_mean * _PRIOR_LISTINGS) / (
        count("*") + _PRIOR_LISTINGS
    )
    # Round so that floating-point summation order across tasks does not affect the forest's splits.
    area_level, global_mean = F.round(smoothed_mean, _LEVEL_DIGITS), round(
        global_mean, _LEVEL_DIGITS
    )
    area_lookup = Lookup(
        train_df.groupBy("area").agg(area_level.alias("area_level")), ["area"]
    )

    def with_features(df: DataFrame) -> DataFrame:
        return (
            area_lookup.join(df, "left")
            .fillna(global_mean, ["area_level"])
            .withColumns(
                {
                    "bedrooms": coalesce("bedrooms_numeric", lit(_UNKNOWN_BEDROOMS)),
                    "area_rent": exp("area_level") * col("size_numeric"),
                }
            )
        )

    regressor = RandomForestRegressor(
        labelCol="price_numeric",
        numTrees=20,
        maxDepth=7,
        maxBins=128,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.6",
        seed=SEED,
    )
    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
    model = Pipeline(stages=[assembler, regressor]).fit(
        repartition_deterministically(with_features(train_df), num_rows)
    )

    def predict(df: DataFrame) -> DataFrame:
        # With very few rentals, a tree's bootstrap sample can be empty, making it predict zero.
        clamped = greatest("prediction", lit(min_rent))
        return model.transform(with_features(df)).withColumn("prediction", clamped)

    metrics = compute_test_metrics(predict(rent_df), "price_numeric").first()
    log.info(
        "rent model: RMSE %s and R² %s on the held-out rents", metrics.rmse, metrics.r2
    )
    return YieldEstimates(with_yields(predict(sale_df)), metrics)
