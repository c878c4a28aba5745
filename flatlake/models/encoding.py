"""Feature vector encoding for the price model."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from flatlake.plans.features import CATEGORICAL_COLUMNS, FEATURE_COLUMNS

FEATURES_COLUMN = "features"

# Label vocabularies ship to every task with the model. Real place names stay far below this limit;
# exceeding it indicates misparsed URLs, so fitting fails before collecting the labels.
MAX_LABELS = 1_000_000

_INDEX_COLUMNS = [f"{name}_index" for name in CATEGORICAL_COLUMNS]
_ONE_HOT_COLUMNS = {name: f"{name}_one_hot" for name in CATEGORICAL_COLUMNS}


@dataclass(frozen=True)
class FeatureEncoder:
    """Feature pipeline with area and compound class vocabularies, in descending frequency order.

    ``stages`` is None if the encoder was fitted on an empty DataFrame.
    """

    stages: PipelineModel | None

    @classmethod
    def fit(cls, features_df: DataFrame) -> "FeatureEncoder":
        num_labels = sum(
            features_df.agg(*map(count_distinct, CATEGORICAL_COLUMNS)).first()
        )
        if num_labels == 0:
            return cls(None)
        if num_labels > MAX_LABELS:
            raise ValueError(
                f"{num_labels} areas and compounds are too many for one slot each"
            )
        # Unseen labels get the last index, which OneHotEncoder drops, so they encode as all zeros.
        stages = [
            StringIndexer(
                inputCols=list(CATEGORICAL_COLUMNS),
                outputCols=_INDEX_COLUMNS,
                handleInvalid="keep",
            ),
            OneHotEncoder(
                inputCols=_INDEX_COLUMNS, outputCols=list(_ONE_HOT_COLUMNS.values())
            ),
            VectorAssembler(
                inputCols=[
                    _ONE_HOT_COLUMNS.get(name, name) for name in FEATURE_COLUMNS
                ],
                outputCol=FEATURES_COLUMN,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(features_df))

    @cached_property
    def slot_counts(self) -> dict[str, int]:
        """Number of vector slots per input feature, in vector order."""
        category_sizes = (
            self.stages.stages[1].categorySizes
            if self.stages
            else [1] * len(CATEGORICAL_COLUMNS)
        )
        cardinalities = {
            name: size - 1 for name, size in zip(CATEGORICAL_COLUMNS, category_sizes)
        }
        return {name: cardinalities.get(name, 1) for name in FEATURE_COLUMNS}

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the feature vector column. Evaluating it fails if a numeric feature is null."""
        return self.stages.transform(rows).select(*rows.columns, FEATURES_COLUMN)

    @property
    def indexed_inputs(self) -> dict[str, int | None]:
        """Cardinality of each feature column in the output of ``index``, or None if numeric."""
        index_columns = dict(zip(CATEGORICAL_COLUMNS, _INDEX_COLUMNS))
        return {
            index_columns.get(name, name): num_slots if name in index_columns else None
            for name, num_slots in self.slot_counts.items()
        }

    def index(self, rows: DataFrame) -> DataFrame:
        """Add each label's one-hot index. Unseen labels get an index equal to the vocabulary size."""
        return self.stages.stages[0].transform(rows)

    def with_known_flags(self, rows: DataFrame) -> DataFrame:
        """Add ``area_known`` and ``compound_final_known``, flagging labels seen during fitting."""
        if self.stages is None:
            return rows.withColumns(
                {f"{name}_known": lit(False) for name in CATEGORICAL_COLUMNS}
            )
        flags = (
            (col(index_column) < self.slot_counts[name]).alias(f"{name}_known")
            for name, index_column in zip(CATEGORICAL_COLUMNS, _INDEX_COLUMNS)
        )
        return self.index(rows).select(*rows.columns, *flags)
