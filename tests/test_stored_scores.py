"""Test that reports materialize only the score columns they read, using synthetic cards."""

import pytest

from flatlake.models import price
from flatlake.models.encoding import FeatureEncoder
from flatlake.queries import models, reports
from tests.support import card, write_tables

STORED_COLUMNS = [
    (reports.deal_finder_kpis, 3),
    (models.deal_outcomes, 6),
    (models.price_error_by_area, 6),
    (models.fair_value_ranges, 8),
    (reports.investor_shortlist, 6),
]


@pytest.mark.parametrize(("query", "count"), STORED_COLUMNS)
def test_scores_are_materialized_without_unused_columns(
    spark, tmp_path, monkeypatch, query, count
):
    column_counts = []
    stub_model = price.PriceModel(FeatureEncoder(None), None, None)

    def materialize_spy(df, label):
        column_counts.append(len(df.columns))
        return df

    monkeypatch.setattr(price, "materialize", materialize_spy)
    monkeypatch.setattr(price.PriceModel, "fit_on_split", lambda df: stub_model)
    query(spark, write_tables(tmp_path, bronze_listings=[card(1)]))
    assert column_counts == [count]
