"""Test that queries return results rather than fail on empty or very small inputs."""

import pytest

from flatlake.plans import reports
from flatlake.queries import models
from flatlake.queries.catalog import discover_queries
from flatlake.schemas import SALE_GOLD_SCHEMA
from tests.support import card, url, write_tables

# Listing 1 falls in the training split.
TRAINING_CARD = card(1)


@pytest.mark.parametrize(
    ("name", "rows"),
    {
        "daily_ingest": 0,
        "lake_rebuild": 0,
        "clipped_area_prices": 0,
        "reposted_listing_groups": 0,
        "fair_value_scores": 0,
        "price_model_tuning": 0,
        "stream_price_cuts": 0,
        "feature_vectors": 0,
        "fair_value_ranges": 0,
        "price_model_retraining": 0,
        "deal_outcomes": 5,
        "market_overview_kpis": 50,
        "price_feature_importance": 6,
    }.items(),
)
def test_queries_handle_empty_tables(spark, tmp_path, name, rows):
    assert (
        len(discover_queries()[name](spark, write_tables(tmp_path)).collect()) == rows
    )


def test_models_train_on_single_example(spark, tmp_path):
    rent_card = card(2, url=url(1), listing_type="rent", price="5000")
    data_dir = write_tables(tmp_path, bronze_listings=[TRAINING_CARD, rent_card])
    (score,) = models.fair_value_scores(spark, data_dir).collect()
    assert (score.is_train, score.prediction, score.fair_value_score) == (
        True,
        1_000_000,
        0,
    )
    (estimate,) = models.listing_yield_estimates(spark, data_dir).collect()
    assert estimate.predicted_rent == 5000


@pytest.mark.parametrize(
    ("prices", "segments"),
    [([3, 3], [1, 1]), ([9, 3, 3, 5], [3, 1, 1, 2])],
    ids=["one", "three"],
)
def test_small_input_gets_one_segment_per_distinct_point(
    spark, tmp_path, prices, segments
):
    cards = [card(n, price=f"{price}00000") for n, price in enumerate(prices)]
    segments_df = models.listing_segments(
        spark, write_tables(tmp_path, bronze_listings=cards)
    )
    assert [row.segment for row in segments_df.orderBy("row_id").collect()] == segments


def test_reports_exclude_unknown_area_but_keep_null_areas_and_means(spark):
    area_rows = [("unknown", 9, 1.0, 1.0), (None, 8, 2.5, 1e30), ("a", 5, None, None)]
    sale_gold_df = spark.createDataFrame(area_rows, SALE_GOLD_SCHEMA)
    actual = [tuple(row) for row in reports.overview_table(sale_gold_df).collect()]
    assert actual == [(None, 1, 8, 2, None), ("a", 2, 5, None, None)]
    with pytest.raises(ValueError, match="from 1 to 50"):
        reports.overview_table(sale_gold_df, min_listings=0)
