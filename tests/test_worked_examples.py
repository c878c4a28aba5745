"""Test queries on small synthetic datasets against hand-calculated results."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from flatlake.models.ranges import calibrate_ranges
from flatlake.plans import history, monitoring
from flatlake.queries import cleaning, features, listings, market, reports
from tests.support import card, day, url, write_tables


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a query on cards and returns the selected columns, sorted."""

    def run_query(
        query, cards: list[dict], columns: str, where: str = "true"
    ) -> list[tuple]:
        result_df = query(spark, write_tables(tmp_path, bronze_listings=cards)).filter(
            where
        )
        rows = result_df.select(*columns.split()).orderBy(*columns.split()).collect()
        return [
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


def make_rent_card(row_id: int, price: str, **overrides) -> dict:
    return card(row_id, listing_type="rent", price=price, **overrides)


def sightings(listing_id: int, *day_offsets: int) -> list[dict]:
    return [
        card(100 * listing_id + offset, offset, url=url(listing_id))
        for offset in day_offsets
    ]


BEDROOM_CARDS = [
    card(1, bedrooms="2"),
    card(2, bedrooms="3"),
    card(3, bedrooms=None),
    card(4, bedrooms="Studio", size="40 m²"),
    card(5, bedrooms="6", size="300 m²"),
    card(6, bedrooms=None, size=None),
    make_rent_card(7, "5000", bedrooms="9"),
]


def test_rooms_are_imputed_with_size_bin_mean_rounded_up(answer):
    columns = "row_id bedrooms_numeric"
    actual = answer(
        features.imputed_rooms, BEDROOM_CARDS, columns, "bedrooms_is_predicted"
    )
    assert actual == [(3, 3), (4, None), (6, 6)]


def test_imputation_accuracy(answer):
    columns = "fill_value known_rows missing_rows exact_share mean_error"
    predicate = "size_bin = 'medium' and room = 'bedrooms'"
    assert answer(features.imputation_accuracy, BEDROOM_CARDS, columns, predicate) == [
        (3, 2, 1, 0.5, 0.5)
    ]


def test_comparables_are_within_ten_percent_of_listing_size(answer):
    sizes = [100, 90, 110, 100, 100, 100, 89, 111]
    cards = [
        card(n, size=f"{size}", price=f"{size * (n + 1)}0000")
        for n, size in enumerate(sizes)
    ]
    columns = "comparables estimate price_ratio"
    actual = answer(listings.comparable_valuation, cards, columns, "listing_id = '0'")
    assert actual == [(5, 4_000_000, 0.25)]


def test_price_outlier_is_valued_from_its_comparables(answer):
    cards = [card(0, price="1e25"), *map(card, range(1, 7))]
    actual = answer(
        listings.comparable_valuation, cards, "estimate", "listing_id = '0'"
    )
    assert actual == [(1_000_000,)]


def test_compound_premium_is_relative_to_non_compound_listings(answer):
    slug = "old-mill-gate-compounds-oak"
    compound_cards = [card(n, price="1500000", url=url(n, slug)) for n in range(10)]
    cards = [*compound_cards, card(20, price="900000"), card(21, price="1100000")]
    columns = "compound_final row_count outside_rows premium_ratio"
    assert answer(market.compound_premium, cards, columns) == [("oak", 10, 2, 1.5)]


# The last crawl is on day 20, so listings 1 and 2 are closed, and 3 and 4 are open.
SPELL_CARDS = [
    *sightings(1, 0, 1),
    *sightings(2, 9, 12),
    *sightings(3, 10, 13),
    *sightings(4, 19, 20),
]


def test_days_on_market(answer):
    columns = (
        "listing_count closed_listings avg_days_closed median_days_closed avg_days_open"
    )
    assert answer(listings.days_on_market, SPELL_CARDS, columns) == [(4, 2, 3, 3, 3)]


def test_survival_censors_listings_once_delisting_cannot_be_confirmed(answer):
    actual = answer(
        listings.listing_survival, SPELL_CARDS, "days at_risk still_listed_share"
    )
    assert actual == [(2, 3, 0.666667), (3, 2, 0.666667), (4, 1, 0)]


def test_survival_is_zero_when_each_listing_is_seen_once(answer):
    cards = [card(n, on=n) for n in range(20)]
    assert answer(listings.listing_survival, cards, "days still_listed_share") == [
        (1, 0)
    ]


def test_inventory_flow_compares_crawls_not_calendar_days(answer):
    cards = [*sightings(1, 0, 1, 5), *sightings(2, 0, 5), *sightings(3, 1)]
    columns = "scrape_date seen new_listings stayed came_back gone"
    expected = [
        (day(0), 2, 2, 0, 0, 0),
        (day(1), 2, 1, 1, 0, 1),
        (day(5), 2, 0, 1, 1, 1),
    ]
    assert answer(listings.daily_inventory_flow, cards, columns) == expected


def test_price_cuts_require_at_least_five_percent_drop(answer):
    def make_history(listing_id: int, *prices: int) -> list[dict]:
        observations = sightings(listing_id, 0, 2, 6)
        return [row | {"price": str(price)} for row, price in zip(observations, prices)]

    cards = [
        *make_history(1, 100, 95, 50),
        *make_history(2, 100, 96),
        *make_history(3, 100, 200, 170),
    ]
    columns = "listing_count cut_listings avg_first_cut_percent avg_days_to_first_cut"
    assert answer(listings.price_cuts_by_area, cards, columns) == [(3, 2, 10, 4)]


def test_city_rollup_is_weighted_by_listing_count(answer):
    cards = [
        card(1),
        card(2),
        card(3, price="4000000", url=url(3, "west-bank-road", "giza")),
    ]
    assert answer(
        market.gold_by_city, cards, "grain city area listing_count avg_price"
    ) == [
        ("all", None, None, 3, 2_000_000),
        ("area", "cairo", "old-mill-gate", 2, 1_000_000),
        ("area", "giza", "west-bank-road", 1, 4_000_000),
        ("city", "cairo", None, 2, 1_000_000),
        ("city", "giza", None, 1, 4_000_000),
    ]


def test_rolling_window_spans_seven_calendar_days(spark, tmp_path):
    cards = [card(1), card(2, on=6, price="2000000"), card(3, on=7, price="4000000")]
    trend_df = market.rolling_area_trend(
        spark, write_tables(tmp_path, bronze_listings=cards)
    )
    actual = (
        trend_df.orderBy("scrape_date")
        .select("price_per_m2_7d", "ratio_to_prior")
        .collect()
    )
    assert actual == [(10_000, None), (15_000, None), (30_000, 3)]


def test_weekly_yield_forward_fills_missing_rents(answer):
    cards = [
        card(1),
        make_rent_card(2, "5000", on=7),
        card(3, on=13),
        card(4, on=21, price="2000000"),
    ]
    actual = answer(market.weekly_yield_trend, cards, "week_start rental_yield_percent")
    assert actual == [(day(0), None), (day(7), 6), (day(21), 3)]


def test_headline_texts(answer):
    cards = [
        card(1),
        card(2),
        card(3, price="4000000", url=url(3, "bay")),
        make_rent_card(4, "5000"),
    ]
    columns = (
        "avg_price avg_price_weighted priciest_area priciest_price_per_m2 best_yield"
    )
    (texts,) = answer(reports.market_headline_texts, cards, columns, "min_listings = 1")
    assert texts == ("2,500,000 EGP", "2,000,000 EGP", "bay", "40,000 EGP/m²", "6.00%")


def test_area_discovery_keeps_frequent_name_distinct_from_its_prefix(answer):
    slugs = (
        ["palm-bay"] * 8
        + ["palm-bay-heights"] * 30
        + ["palm-bay-heights-oak-lane", "harbour"]
    )
    slugs += ["harbour-north-side", "palm-bay-north-side", "palm-bay-north-side-annex"]
    cards = [card(n, url=url(n, slug)) for n, slug in enumerate(slugs)]
    assert answer(
        cleaning.area_name_discovery, cards, "slug area_name", "slug like 'palm%'"
    ) == [
        ("palm-bay", "palm-bay"),
        ("palm-bay-heights", "palm-bay-heights"),
        ("palm-bay-heights-oak-lane", "palm-bay-heights"),
        ("palm-bay-north-side", "palm-bay"),
        ("palm-bay-north-side-annex", "palm-bay"),
    ]


def test_title_term_price_ratios_are_relative_to_listing_area(answer):
    expensive_cards = [
        card(n, price="4000000", title="Sea-view, sea VIEW") for n in range(10)
    ]
    cards = expensive_cards + [card(n, title=None) for n in range(10, 20)]
    actual = answer(
        listings.title_price_signals, cards, "term listing_count price_ratio ratio_low"
    )
    assert actual == [
        (term, 10, 2, 2) for term in ("sea", "sea view", "view", "view sea")
    ]


def test_drift_distinguishes_distribution_shift_from_sparse_categories(spark):
    rng = random.Random(1)

    def make_row(is_recent: bool) -> tuple:
        area = f"area-{math.floor(240 * rng.random() ** 2)}"
        return (
            day(30 * is_recent),
            area,
            int(rng.random() < (0.7 if is_recent else 0.3)),
        )

    rows = [make_row(n % 5 == 0) for n in range(3500)]
    rows = spark.createDataFrame(rows, "scrape_date date, area string, is_compound int")
    constant_features = set(monitoring.MONITORED_FEATURES) - set(rows.columns)
    rows = rows.withColumns(dict.fromkeys(constant_features, lit(1)))
    drift_df = monitoring.compute_feature_drift(rows, lit(day(30)))
    psi_by_feature = dict(drift_df.select("input", "stability_index").collect())
    assert psi_by_feature["area"] < 0.05
    assert psi_by_feature["is_compound"] == pytest.approx(
        0.8 * math.log(7 / 3), abs=0.1
    )
    assert psi_by_feature["size_bin"] == pytest.approx(0)


def test_deal_outcomes_use_first_score_and_exclude_unconfirmed_outcomes(spark):
    scores = [
        ("1", day(0), 1, "a", -20.0),
        ("1", day(1), 2, "a", 5.0),
        ("2", day(0), 3, "a", 0.0),
    ]
    scores += [("3", day(10), 4, "a", -50.0), ("4", day(0), 5, "unknown", -50.0)]
    states = [("sale", "1", day(2)), ("sale", "2", day(3)), ("sale", "3", day(10))]
    states += [("sale", "4", day(0)), ("rent", "1", day(18))]
    outcomes_df = history.deal_outcomes(
        spark.createDataFrame(
            scores, ["listing_id", "scrape_date", "row_id", "area", "fair_value_score"]
        ),
        spark.createDataFrame(states, ["listing_type", "listing_id", "last_seen"]),
        lit(day(18)),
        horizons=(1, 3, 14),
    )
    assert outcomes_df.collect() == [
        (1, 3, 1, 2, 1, 1, 0, 0.5, 0),
        (3, 2, 1, 1, 1, 1, 0, 1, 0),
        (14, 0, 0, 0, 0, 0, 0, None, None),
    ]


@pytest.mark.parametrize(
    ("count", "factors"), [(39, (2, 38)), (38, (1, 38)), (18, (None, None))]
)
def test_range_factors_are_order_statistics_of_calibration_ratios(
    spark, count, factors
):
    # Listing 16 falls in the calibration split.
    scores_df = spark.range(1, count + 1).selectExpr(
        *(
            "id AS row_id",
            "double(id) AS price",
            "1D AS prediction",
            "-30D AS fair_value_score",
        ),
        *("'16' AS listing_id", "false AS is_train", "'a' AS area"),
    )
    ranges = calibrate_ranges(scores_df)
    assert (ranges.low_factor, ranges.high_factor) == factors
    assert [row.row_id for row in ranges.rows.collect() if row.is_clear_deal] == [1] * (
        count == 39
    )
