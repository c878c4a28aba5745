"""Test that the model job reads the stored Silver table without copying it, using synthetic cards."""

from flatlake.jobs import ingest, valuation
from flatlake.models import price
from flatlake.plans import features
from flatlake.sources.scratch import materialize
from flatlake.sources.silver_store import read_silver
from tests.support import assert_same_rows, card, make_raw_df, url

LISTINGS = 12
CARDS = [
    card(
        n,
        on=n // LISTINGS,
        url=url(n % LISTINGS, f"old-mill-gate-compounds-palm-{min(n % LISTINGS, 2)}"),
        bedrooms=(None, "1", "1", "7")[n % 4],
    )
    for n in range(5 * LISTINGS)
]


def test_model_job_materializes_only_deduplicated_rows_and_splits_once(
    spark, root, monkeypatch
):
    row_counts, plans = [], []

    def materialize_spy(df, label):
        df = materialize(df, label)
        row_counts.append(df.count())
        return df

    def fit_stub(encoder, training):
        plans.append(training.rows._jdf.queryExecution().optimizedPlan().toString())
        return price.PriceModel(encoder, None, None)

    monkeypatch.setattr(features, "materialize", materialize_spy)
    monkeypatch.setattr(price.PriceModel, "fit", fit_stub)
    ingest.build_silver(make_raw_df(spark, CARDS), root)
    _, report = valuation.publish_fair_values(spark, root)
    assert report.train_rows + report.test_rows == max(row_counts) == LISTINGS
    assert "md5(" not in plans[0]


def test_from_stored_silver_matches_from_silver_and_imputes_means_over_all_observations(
    spark, root
):
    ingest.build_silver(make_raw_df(spark, CARDS), root)
    silver_df = read_silver(spark, root)
    actual_df = features.ModelInput.from_stored_silver(silver_df).rows
    reference_df = features.ModelInput.from_silver(silver_df).rows
    assert_same_rows(
        actual_df, features.with_train_test_split(reference_df).drop("fold")
    )
    imputed_df = actual_df.filter("row_id IN (0, 4)").select(
        "bedrooms_numeric", "compound_final"
    )
    assert sorted(imputed_df.collect()) == [(3, features.OTHER_COMPOUND), (3, "palm-2")]
