"""Title language classification: naive Bayes on subwords, trained on hand-labelled titles."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from flatlake.functions.splits import is_train

_SUBWORD_PATTERN = r"\p{L}{1,4}+"
_NUM_HASH_FEATURES = 1 << 16
# Keep smoothing low so that empty hash buckets do not dominate for languages with few examples.
_SMOOTHING = 0.05


def _has_letter() -> Column:
    return col("title").rlike(r"\p{L}")


def _with_subwords(df: DataFrame) -> DataFrame:
    """Tokenise titles, keeping short words whole and splitting long ones into shared subwords."""
    return df.withColumn(
        "pieces", regexp_extract_all(lower("title"), lit(_SUBWORD_PATTERN), 0)
    )


def prepare_labelled_examples(labels_df: DataFrame) -> DataFrame:
    """Filter to valid examples and add is_train. Identical titles share a split to avoid leakage."""
    valid_df = labels_df.filter(col("lang").isNotNull() & _has_letter())
    return valid_df.withColumn("is_train", is_train(col("title")))


@dataclass(frozen=True)
class TitleClassifier:
    """A title language classifier. ``stages`` is None if there were no training examples."""

    stages: PipelineModel | None
    languages: list[str]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TitleClassifier":
        if train_df.isEmpty():
            return cls(None, [])
        weighted_df = train_df.groupBy("title", "lang").agg(count("*").alias("weight"))
        indexer = StringIndexer(inputCol="lang", outputCol="label").fit(train_df)
        stages = [
            HashingTF(
                inputCol="pieces", outputCol="features", numFeatures=_NUM_HASH_FEATURES
            ),
            NaiveBayes(
                smoothing=_SMOOTHING,
                weightCol="weight",
                rawPredictionCol="",
                probabilityCol="",
            ),
        ]
        model = Pipeline(stages=stages).fit(
            _with_subwords(indexer.transform(weighted_df))
        )
        return cls(model, indexer.labels)

    def label(self, df: DataFrame) -> DataFrame:
        """Add the predicted title_language, which is null for titles with no letters."""
        if self.stages is None:
            return df.withColumn("title_language", lit(None).cast("string"))
        language = get(lit(self.languages), col("prediction").cast("int"))
        return self.stages.transform(_with_subwords(df)).select(
            *df.columns, when(_has_letter(), language).alias("title_language")
        )


def compute_accuracy_by_language(predictions_df: DataFrame) -> DataFrame:
    """Return the title count and the accuracy of title_language for each true ``lang``."""
    is_correct = col("title_language").eqNullSafe(col("lang")).cast("double")
    return predictions_df.groupBy("lang").agg(
        count("*").alias("titles"), avg(is_correct).alias("accuracy")
    )
