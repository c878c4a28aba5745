"""Test physical plan properties that matter at scale but do not show up on small datasets."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from flatlake.jobs import gold, ingest
from flatlake.plans import reports as report_plans
from flatlake.queries import cleaning, crawl, features, listings, market, reports
from flatlake.sources import scratch
from tests.support import card, day, make_raw_df


def explain_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"(?m)^\(\d+\) (\w+)", explain_plan(df))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.listing_numbers,
        cleaning.listing_location,
        cleaning.listing_size_decimal,
    ],
)
def test_parsing_is_a_projection(spark, data_dir, query):
    assert set(get_plan_operators(query(spark, data_dir))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


@pytest.mark.parametrize(
    "query",
    [market.gold_rent_by_area, market.yield_by_size_bin, features.size_bin_averages],
)
def test_metrics_aggregate_before_each_shuffle_and_prune_title_column(
    spark, data_dir, query
):
    result_df = query(spark, data_dir)
    operators = get_plan_operators(result_df)
    pre_shuffle_operators = [
        operators[i - 1]
        for i, operator in enumerate(operators)
        if operator == "Exchange"
    ]
    assert pre_shuffle_operators == ["HashAggregate", "HashAggregate"]
    assert not {"Sort", "ArrowEvalPython"} & set(operators)
    assert "title" not in explain_plan(result_df)


def test_listing_type_filter_is_pushed_down(spark, data_dir):
    assert "EqualTo(listing_type,rent)" in explain_plan(
        market.gold_rent_by_area(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        market.rolling_area_trend,
        market.weekly_yield_trend,
        listings.daily_inventory_flow,
        listings.listing_survival,
        listings.price_cuts_by_area,
    ],
)
def test_window_functions_run_after_aggregation(spark, data_dir, query):
    operators = get_plan_operators(query(spark, data_dir))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert operators.index("Exchange") < operators.index("Window")


def test_top_n_report_avoids_full_sort(spark, data_dir):
    assert "TakeOrderedAndProject" in get_plan_operators(
        reports.top_areas_by_yield(spark, data_dir)
    )


def test_slider_values_are_not_cross_joined_with_areas(spark, data_dir):
    operators = get_plan_operators(reports.market_overview_kpis(spark, data_dir))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


def test_shortlist_applies_window_group_limit_before_shuffle(spark):
    def make_synthetic_df(*numeric_columns: str):
        df = spark.range(100).selectExpr("string(id % 2) AS area", "'' AS url", "id")
        return df.withColumns(dict.fromkeys(numeric_columns, df.id))

    scores_df = make_synthetic_df("row_id", "price", "prediction", "fair_value_score")
    yields_df = make_synthetic_df(
        "listing_count", "rent_listing_count", "rental_yield_percent"
    )
    operators = get_plan_operators(report_plans.build_shortlist(scores_df, yields_df))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


@pytest.mark.parametrize(
    "query", [crawl.page_cards, crawl.page_plan, crawl.crawl_health]
)
def test_page_parsing_evaluates_python_udfs_once(spark, data_dir, query):
    assert get_plan_operators(query(spark, data_dir)).count("ArrowEvalPython") == 1


def test_date_range_prunes_silver_partitions(spark, root):
    ingest.build_silver(make_raw_df(spark, [card(1), card(2, on=10)]), root)
    (filters,) = re.findall(
        "PartitionFilters: .*", explain_plan(gold.sale_market_between(spark, root))
    )
    assert f">= {day(4)}" in filters
    assert "= sale" in filters


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "probe")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in path
        for path in materialized_df.inputFiles()
    )
