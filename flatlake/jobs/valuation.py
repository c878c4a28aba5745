"""Train the price model, publish fair values, and score user valuation requests."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatlake.jobs.gold import FAIR_VALUE_TABLE
from flatlake.jobs.rules_log import get_active_rules
from flatlake.models.evaluation import compute_test_metrics
from flatlake.models.price import PriceModel
from flatlake.models.valuer import ModelStore, Valuer
from flatlake.plans.features import PRICE_FLOOR, ModelInput
from flatlake.plans.silver import DEFAULT_RULES, CleaningRules
from flatlake.sources.csv_exports import write_csv
from flatlake.sources.lake import Lake
from flatlake.sources.partitions import overwrite_table
from flatlake.sources.silver_store import read_silver

log = logging.getLogger(__name__)

PRICE_MODEL = "price"
REPORT_TABLE = "price_model_report"


@dataclass(frozen=True)
class ModelReport:
    """Row counts and test metrics for a training run; metrics are None for an empty test set."""

    train_rows: int
    test_rows: int
    skipped_rows: int
    rmse: float | None
    r2: float | None


def prepare_model_input(
    silver: DataFrame, price_floor: float = PRICE_FLOOR, stored: bool = False
) -> tuple[ModelInput, int]:
    """Return the model input and the number of offers skipped for a missing size or room count.

    Set ``stored`` if ``silver`` is already in storage, to read it in place instead of copying it.
    """
    build_input = ModelInput.from_stored_silver if stored else ModelInput.from_silver
    model_input = build_input(silver, price_floor)
    skipped_count = model_input.skipped_rows()
    log.info("skipped %d rows for a missing input", skipped_count)
    return model_input, skipped_count


def publish_fair_values(
    spark: SparkSession,
    root: str,
    save_model: bool = False,
    price_floor: float = PRICE_FLOOR,
) -> tuple[DataFrame, ModelReport]:
    """Fit the price model on all Silver sale data, score every listing and overwrite the export.

    The report is also written to the Gold table 'price_model_report'. With ``save_model``, the
    model is saved with Silver's cleaning rules and served to valuations and streaming jobs.
    """
    return publish_scores(read_silver(spark, root), root, save_model, price_floor)


def publish_scores(
    silver: DataFrame,
    root: str,
    save_model: bool = False,
    price_floor: float = PRICE_FLOOR,
) -> tuple[DataFrame, ModelReport]:
    """Like ``publish_fair_values``, but take a Silver DataFrame already read from the lake."""
    spark, lake = silver.sparkSession, Lake(root)
    model_input, skipped_count = prepare_model_input(silver, price_floor, stored=True)
    model = PriceModel.fit_on_split(model_input.rows)
    if save_model:
        valuer = Valuer(model_input.preparation, model, get_active_rules(spark, root))
        model_store(spark, root).save(valuer)

    scored_df = model.score(model_input.rows).select(
        "row_id", "url", "area", "price", "is_train", "prediction", "fair_value_score"
    )
    gold_df = overwrite_table(
        scored_df if model.forest else scored_df.limit(0), lake.gold(FAIR_VALUE_TABLE)
    )
    write_csv(gold_df.drop("row_id", "is_train"), lake.export(FAIR_VALUE_TABLE))

    metrics_df = compute_test_metrics(gold_df if model.forest else scored_df)
    metrics_df = metrics_df.withColumn(
        "skipped_rows", lit(skipped_count).cast("bigint")
    )
    metrics = overwrite_table(metrics_df, lake.gold(REPORT_TABLE)).first()
    report = ModelReport(
        metrics.train_rows, metrics.test_rows, skipped_count, metrics.rmse, metrics.r2
    )
    log.info("%s", report)
    return gold_df, report


def model_store(spark: SparkSession, root: str) -> ModelStore:
    return ModelStore(spark, Lake(root).model(PRICE_MODEL))


def save_price_model(
    silver: DataFrame, root: str, rules: CleaningRules = DEFAULT_RULES
) -> int:
    """Fit and serve a price model on Silver rows cleaned with ``rules``; return its version."""
    model_input = ModelInput.from_silver(silver)
    valuer = Valuer(
        model_input.preparation, PriceModel.fit_on_split(model_input.rows), rules
    )
    return model_store(silver.sparkSession, root).save(valuer)


def load_price_model(spark: SparkSession, root: str) -> Valuer:
    return model_store(spark, root).load()


def value_requests(requests: DataFrame, root: str) -> DataFrame:
    """Score requests with the saved model, without refitting, and overwrite the valuations table.

    Requests with no prediction are also written to the quarantine table 'unscored_requests'.
    """
    lake = Lake(root)
    valuer = load_price_model(requests.sparkSession, root)
    valuations = overwrite_table(
        valuer.value_requests(requests), lake.gold("valuations")
    )
    unscored_df = valuations.filter(col("prediction").isNull())
    unscored_count = overwrite_table(
        unscored_df, lake.quarantine("unscored_requests")
    ).count()
    log.info("%d requests could not be scored", unscored_count)
    return valuations
