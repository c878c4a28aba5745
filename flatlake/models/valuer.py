"""Versioned storage and inference for the price model and its preprocessing state."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from flatlake.functions.location import fill_unknown
from flatlake.functions.numbers import empty_as_null
from flatlake.models.encoding import FeatureEncoder
from flatlake.models.forest import SparseForest
from flatlake.models.price import PriceModel
from flatlake.plans import features
from flatlake.plans.reports import is_deal
from flatlake.plans.silver import CleaningRules, parse_cards
from flatlake.sources.run_log import CommitLog


@dataclass(frozen=True)
class Valuer:
    """A trained price model with its fitted preprocessing and training-time cleaning rules."""

    preparation: features.Preparation
    model: PriceModel
    rules: CleaningRules

    def value_requests(self, requests_df: DataFrame) -> DataFrame:
        """Predict a price for each distinct request.

        Unseen areas and compounds are supported. A missing size yields a null prediction.
        """
        compound = empty_as_null(col("compound_name"))
        homes_df = requests_df.select(
            "request_id",
            fill_unknown(col("area")).alias("area"),
            compound.alias("compound_raw"),
            coalesce(compound, lit(features.NO_COMPOUND)).alias("compound_final"),
            compound.isNotNull().cast("int").alias("is_compound"),
            col("size_m2").alias("size_numeric"),
            *(col(room).alias(f"{room}_numeric") for room in features.ROOM_COLUMNS),
        ).distinct()
        imputed_df = features.impute_room_counts(
            features.with_size_bin(homes_df), self.preparation.bin_means
        )
        features_df = self.model.encoder.with_known_flags(imputed_df).withColumn(
            "compound_final", features.compound_class(col("compound_final_known"))
        )
        return self.model.predict(features_df).select(
            "request_id",
            "area",
            "area_known",
            "compound_final",
            "bedrooms_numeric",
            "bathrooms_numeric",
            "prediction",
        )

    def score_cards(self, bronze_df: DataFrame) -> DataFrame:
        """Score sale cards above the price floor that have all required features, and flag deals."""
        cards_df = parse_cards(bronze_df, self.rules)
        sales_df = features.get_priced_sales(cards_df, self.preparation.price_floor)
        features_df = self.preparation.apply(sales_df)
        scored_df = self.model.score(
            features_df.filter(features.has_required_features())
        ).select(
            "row_id",
            "area",
            "price",
            "prediction",
            "fair_value_score",
            is_deal().alias("is_deal"),
        )
        return scored_df.filter(lit(self.model.forest is not None))


@dataclass(frozen=True)
class ModelStore:
    """Registry of saved price model versions that tracks the serving version.

    A single commit log entry, written after all artifacts are saved, registers a version and
    optionally promotes it to serving.
    """

    spark: SparkSession
    folder: str

    @property
    def _versions(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/_versions")

    def serving_version(self) -> int | None:
        return (self._versions.last() or {}).get("serving")

    def facts(self) -> Iterator[dict]:
        """Return the metadata recorded with each version, newest first."""
        return (commit["facts"] for commit in self._versions.newest_first())

    def save(self, valuer: Valuer, serve: bool = True, **facts: object) -> int:
        """Save a new version, retaining earlier ones, and return its version number."""
        version = len(self._versions)
        preparation = valuer.preparation
        model = valuer.model
        path = f"{self.folder}/version={version}"
        preparation.bin_means.write.parquet(f"{path}/bin_means", mode="overwrite")
        preparation.frequent_compounds.table.write.parquet(
            f"{path}/compounds", mode="overwrite"
        )
        forest_type = (
            "sparse_forest" if isinstance(model.forest, SparseForest) else "forest"
        )
        artifacts = {"encoder": model.encoder.stages, forest_type: model.forest}
        artifacts = {
            name: artifact
            for name, artifact in artifacts.items()
            if artifact is not None
        }
        for name, artifact in artifacts.items():
            if isinstance(artifact, SparseForest):
                artifact.save(self.spark, f"{path}/{name}")
            else:
                artifact.write().overwrite().save(f"{path}/{name}")
        self._versions.append(
            {
                "parts": list(artifacts),
                "price_floor": preparation.price_floor,
                "price_range": model.price_range,
                "rules": asdict(valuer.rules),
                "facts": facts,
                "serving": version if serve else self.serving_version(),
            }
        )
        return version

    def load(self) -> Valuer:
        """Load the serving version."""
        version = self.serving_version()
        if version is None:
            raise FileNotFoundError(f"no saved price model in {self.folder}")
        commit = self._versions.read(version)
        path = f"{self.folder}/version={version}"
        encoder, forest = (
            model_cls.load(f"{path}/{name}") if name in commit["parts"] else None
            for name, model_cls in (
                ("encoder", PipelineModel),
                ("forest", RandomForestRegressionModel),
            )
        )
        if "sparse_forest" in commit["parts"]:
            forest = SparseForest.load(self.spark, f"{path}/sparse_forest")
        tables = (
            self.spark.read.parquet(f"{path}/{name}")
            for name in ("bin_means", "compounds")
        )
        price_range = commit["price_range"] and tuple(commit["price_range"])
        return Valuer(
            features.Preparation.from_tables(commit["price_floor"], *tables),
            PriceModel(FeatureEncoder(encoder), forest, price_range),
            CleaningRules.from_note(commit["rules"]),
        )
