"""Retrain the price model as scrapes accumulate, promoting a new one only if it performs better."""

import logging
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from flatlake.models.concurrent import PARALLEL_FITS
from flatlake.models.evaluation import compute_test_metrics, with_baseline
from flatlake.models.price import PriceModel
from flatlake.models.valuer import ModelStore, Valuer
from flatlake.plans import silver
from flatlake.plans.features import ModelInput, with_train_test_split
from flatlake.plans.silver import DEFAULT_RULES, CleaningRules
from flatlake.sources.run_log import LoadWindow
from flatlake.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelComparison:
    """Test RMSEs of a run's three models; None if the model is absent or the test set is empty."""

    train_rows: int
    test_rows: int
    baseline_rmse: float | None
    candidate_rmse: float | None
    incumbent_rmse: float | None
    promoted: bool


def retrain(
    bronze: DataFrame,
    store: ModelStore,
    until: datetime,
    rules: CleaningRules = DEFAULT_RULES,
    after: Future | None = None,
) -> ModelComparison:
    """Fit a candidate on the cards that landed before ``until``, and save it as a new version.

    The candidate is promoted if there is no serving model, or if its test RMSE is lower than that
    of the serving model, which is loaded without refitting. If a version already exists for
    ``until``, its saved comparison is returned without retraining.

    ``after`` is an earlier run that may still be in progress. The candidate is fitted concurrently,
    but is compared and saved only once that run has succeeded.
    """
    for metadata in store.facts():
        if metadata.get("until") == until.isoformat():
            if after:
                after.result()
            return ModelComparison(**metadata["contest"])

    with scratch_scope(bronze.sparkSession):
        landed_df = LoadWindow(0, None, until).select(bronze)
        model_input = ModelInput.from_silver(silver.clean(landed_df, rules))
        split_df = with_train_test_split(model_input.rows)
        baseline = compute_test_metrics(with_baseline(split_df)).first()

        def compute_rmse(model: PriceModel) -> float | None:
            return (
                compute_test_metrics(model.predict(split_df.filter("not is_train")))
                .first()
                .rmse
            )

        candidate = PriceModel.fit_on_split(split_df)
        candidate_rmse = compute_rmse(candidate)
        if after:
            after.result()
        has_incumbent = store.serving_version() is not None
        rmses = candidate_rmse, (
            compute_rmse(store.load().model) if has_incumbent else None
        )
        is_better = not has_incumbent or (None not in rmses and rmses[0] < rmses[1])
        promoted = candidate.forest is not None and is_better
        comparison = ModelComparison(
            baseline.train_rows, baseline.test_rows, baseline.rmse, *rmses, promoted
        )
        if candidate.forest is not None:
            valuer = Valuer(model_input.preparation, candidate, rules)
            store.save(
                valuer,
                serve=promoted,
                until=until.isoformat(),
                contest=asdict(comparison),
            )
    log.info("%s", comparison)
    return comparison


def retrain_each(
    bronze: DataFrame,
    store: ModelStore,
    cutoffs: Iterable[datetime],
    rules: CleaningRules = DEFAULT_RULES,
) -> list[ModelComparison]:
    """Run ``retrain`` for each cutoff in order, fitting several candidates concurrently."""
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        futures = []
        for until in cutoffs:
            retrain_fn = inheritable_thread_target(bronze.sparkSession)(retrain)
            futures.append(
                pool.submit(
                    retrain_fn,
                    bronze,
                    store,
                    until,
                    rules,
                    futures[-1] if futures else None,
                )
            )
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
