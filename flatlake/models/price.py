"""The price model: a random forest over size, rooms, area and compound."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from flatlake.functions.measures import fair_value_score
from flatlake.models.encoding import FEATURES_COLUMN, FeatureEncoder
from flatlake.models.forest import SparseForest, SparseForestLearner
from flatlake.plans.features import (
    FEATURE_COLUMNS,
    has_required_features,
    with_train_test_split,
)
from flatlake.sources.scratch import materialize
from flatlake.sources.tables import create_literal_table

NUM_TREES = 50
MAX_DEPTH = 15
SEED = 42

# MLlib stores and scans a value for every row and slot, active or not. Above this many values, use
# the sparse learner, which visits only active slots but has the same algorithm and settings.
MAX_DENSE_VALUES = 2**25

# Each task shuffles statistics for every node being split, which costs about this many rows' work.
_TASK_COST_IN_ROWS = 2_000


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with their row count and price range."""

    rows: DataFrame
    count: int
    price_range: tuple[float, float] | None

    @classmethod
    def of(cls, rows: DataFrame) -> "TrainingSet":
        num_rows, min_price, max_price = rows.agg(
            F.count("*"), F.min("price"), F.max("price")
        ).first()
        if num_rows == 1:
            # MLlib needs as many rows as a categorical feature has values. Duplicating the row
            # does not change the prediction.
            rows = rows.union(rows)
        return cls(
            rows.select("row_id", "price", *FEATURE_COLUMNS),
            num_rows,
            (min_price, max_price) if num_rows else None,
        )


def repartition_deterministically(rows: DataFrame, num_rows: int) -> DataFrame:
    """Repartition and sort by row_id, balancing partition size against per-task overhead.

    MLlib seeds its bootstrap per partition, so this is required for reproducible fits on any cluster.
    """
    num_partitions = math.isqrt(num_rows // _TASK_COST_IN_ROWS) + 1
    return rows.repartition(num_partitions, "row_id").sortWithinPartitions("row_id")


@dataclass(frozen=True)
class PriceModel:
    """A fitted forest with its encoder. ``forest`` is None if the training set was empty."""

    encoder: FeatureEncoder
    forest: RandomForestRegressionModel | SparseForest | None
    price_range: tuple[float, float] | None

    @classmethod
    def fit(
        cls, encoder: FeatureEncoder, training: TrainingSet, max_depth: int = MAX_DEPTH
    ) -> "PriceModel":
        if training.price_range is None:
            return cls(encoder, None, None)
        if training.count * sum(encoder.slot_counts.values()) > MAX_DENSE_VALUES:
            forest = SparseForestLearner(NUM_TREES, max_depth, SEED).fit(
                encoder.index(training.rows), encoder.indexed_inputs, "price"
            )
            return cls(encoder, forest, training.price_range)
        regressor = RandomForestRegressor(
            featuresCol=FEATURES_COLUMN,
            labelCol="price",
            predictionCol="estimate",
            numTrees=NUM_TREES,
            maxDepth=max_depth,
            seed=SEED,
            # Cache each row's node ID to avoid sending the trees to executors at every level.
            cacheNodeIds=True,
        )
        encoded_df = encoder.encode(
            repartition_deterministically(training.rows, training.count)
        )
        return cls(encoder, regressor.fit(encoded_df), training.price_range)

    @classmethod
    def fit_depths(
        cls, encoder: FeatureEncoder, training: TrainingSet, depths: Sequence[int]
    ) -> list["PriceModel"]:
        """Return the result of ``fit`` for each depth, training shared tree levels only once."""
        deepest = cls.fit(encoder, training, max(depths))
        if isinstance(deepest.forest, SparseForest):
            return [
                replace(deepest, forest=deepest.forest.up_to(depth)) for depth in depths
            ]
        # MLlib's per-node sampling can vary with the maximum depth, so each depth needs its own fit.
        return [
            deepest if depth == max(depths) else cls.fit(encoder, training, depth)
            for depth in depths
        ]

    @classmethod
    def fit_on_split(cls, features_df: DataFrame) -> "PriceModel":
        """Fit the encoder on all rows and the forest on the training split only."""
        split_df = (
            features_df
            if "is_train" in features_df.columns
            else with_train_test_split(features_df)
        )
        training = TrainingSet.of(split_df.filter("is_train"))
        return cls.fit(FeatureEncoder.fit(features_df), training)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null if a required feature is missing or there is no forest."""
        if self.forest is None:
            return rows.withColumn("prediction", lit(None).cast("double"))
        min_price, max_price = self.price_range
        # Rounding error can push the mean of the leaf values outside the training price range.
        clamped = least(greatest("estimate", lit(min_price)), lit(max_price))
        if isinstance(self.forest, SparseForest):
            # Keep the columns separate so that unused ones are pruned rather than read and buffered.
            estimate = self.forest.estimate(rows.sparkSession)
            estimated_df = self.encoder.index(rows).withColumn("estimate", estimate)
            prediction = when(has_required_features(), clamped)
            return estimated_df.select(*rows.columns, prediction.alias("prediction"))
        numeric_cols = ("size_numeric", "bedrooms_numeric", "bathrooms_numeric")
        # The assembler rejects nulls, so fill them with zeros and null out those rows' predictions.
        filled_df = rows.withColumns(
            {"original": struct(*rows.columns), "is_complete": has_required_features()}
        ).fillna(0, numeric_cols)
        return self.forest.transform(self.encoder.encode(filled_df)).select(
            "original.*", when(col("is_complete"), clamped).alias("prediction")
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``fair_value_score`` to rows that have a price."""
        return self.predict(rows).withColumn("fair_value_score", fair_value_score())

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank the features by their share of the squared error reduction, with slot counts."""
        slot_counts = self.encoder.slot_counts
        slot_importances = np.zeros(sum(slot_counts.values()))
        if isinstance(self.forest, SparseForest):
            slot_importances = self.forest.importances()
        elif self.forest:
            slot_importances = self.forest.featureImportances.toArray()
        feature_importances = [
            (name, num_slots, math.fsum(slot_importances[end - num_slots : end]))
            for (name, num_slots), end in zip(
                slot_counts.items(), accumulate(slot_counts.values())
            )
        ]
        ranked = sorted(feature_importances, key=lambda row: (-row[2], row[0]))
        return create_literal_table(
            spark,
            [(*row, rank_no) for rank_no, row in enumerate(ranked, 1)],
            "feature string, slot_count int, importance double, rank_no int",
        )


def estimate_fair_values(features_df: DataFrame, *kept: str) -> DataFrame:
    """Fit the price model, score every row and materialize the result.

    Returns the ``kept`` columns (default: all) plus prediction and fair_value_score. The result is
    empty if there are no training rows.
    """
    model = PriceModel.fit_on_split(features_df)
    scores_df = model.score(with_train_test_split(features_df))
    if kept:
        scores_df = scores_df.select(*kept, "prediction", "fair_value_score")
    return materialize(scores_df if model.forest else scores_df.limit(0), "scores")
