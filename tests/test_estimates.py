"""Test approximate and iterative market metrics against exact computations in Python."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from flatlake.queries import bronze, cleaning, market, sql
from tests.support import (
    assert_same_rows,
    card,
    group_rows,
    collect_rows,
    url,
    write_tables,
)


@pytest.fixture(scope="module")
def market_values(duck):
    """Return each market's positive prices per square metre in ascending order."""
    rows = [
        row
        for row in duck(sql.load_sql("silver_rows"))
        if (row["price_per_m2"] or 0) > 0
    ]
    rows_by_market = group_rows(rows, "listing_type", "named_area")
    return {
        key: sorted(row["price_per_m2"] for row in group)
        for key, group in rows_by_market.items()
    }


def test_approx_quantiles_are_within_one_percent_rank_error(
    spark, data_dir, market_values
):
    quantiles_by_market = group_rows(
        collect_rows(market.approx_price_quantiles(spark, data_dir)),
        "listing_type",
        "area",
    )
    assert quantiles_by_market.keys() == market_values.keys()
    for key, (quantiles,) in quantiles_by_market.items():
        values = market_values[key]
        n = len(market_values[key])
        assert quantiles["row_count"] == n
        for percentile in (10, 25, 50, 75, 90):
            min_rank = max(1, math.floor((percentile - 1) / 100 * n))
            max_rank = min(n, math.ceil((percentile + 1) / 100 * n) + 1)
            assert (
                values[min_rank - 1]
                <= quantiles[f"p{percentile}"]
                <= values[max_rank - 1]
            )


def test_sigma_clipped_prices_match_reference(spark, data_dir, market_values):
    def sigma_clip(values: list[float]) -> dict:
        inliers, iterations = np.array(values), 0
        while True:
            log_prices = np.log(inliers)
            is_inlier = (
                abs(log_prices - log_prices.mean()) <= 3 * log_prices.std() + 1e-9
            )
            if is_inlier.all():
                return dict(
                    kept_rows=len(inliers),
                    rounds=iterations,
                    avg_price_per_m2=inliers.mean(),
                )
            inliers = inliers[is_inlier]
            iterations = iterations + 1

    expected = [
        dict(listing_type=listing_type, area=area, row_count=len(values))
        | sigma_clip(values)
        for (listing_type, area), values in market_values.items()
    ]
    assert max(row["rounds"] for row in expected) > 1
    assert_same_rows(market.clipped_area_prices(spark, data_dir), expected)


def test_price_index_matches_dense_regression(spark, data_dir, duck):
    rows = duck(
        f"""SELECT area, size_bin, date_trunc('week', scrape_date)::DATE AS week,
                   ln(price / size_numeric) AS log
            FROM ({sql.load_sql("model_rows")}) WHERE size_numeric > 0 AND area <> 'unknown'"""
    )
    factors = ("week", "area", "size_bin")
    levels = [
        (name, level) for name in factors for (level,) in sorted(group_rows(rows, name))
    ]
    design_matrix = np.array(
        [[row[name] == level for name, level in levels] for row in rows], float
    )
    effects = np.linalg.lstsq(design_matrix, [row["log"] for row in rows])[0]
    weekly_groups = sorted(group_rows(rows, "week").items())
    means = [np.mean([row["log"] for row in group]) for _, group in weekly_groups]
    expected = [
        {
            "week_start": week,
            "row_count": len(group),
            "raw_index": 100 * math.exp(mean - means[0]),
            "price_index": 100 * math.exp(effect - effects[0]),
        }
        for ((week,), group), mean, effect in zip(weekly_groups, means, effects)
    ]
    assert_same_rows(market.mix_adjusted_price_index(spark, data_dir), expected)


def test_approx_unique_listings_is_exact_for_small_markets(spark, data_dir, duck):
    expected = duck(
        f"""SELECT listing_type, named_area AS area, week_start, count(*) AS sightings,
                   count(DISTINCT listing_id) AS unique_listings
            FROM ({sql.load_sql("parsed_cards")}) WHERE listing_id <> ''
            GROUP BY listing_type, named_area, ROLLUP (week_start)"""
    )
    assert_same_rows(bronze.approx_unique_listings(spark, data_dir), expected)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, tmp_path):
    listing_ids = [1] * 20_000 + [2] * 1250 + [3] * 550 + list(range(10, 38_210))
    random.Random(6).shuffle(listing_ids)
    cards = [
        card(n, on=n % 7, url=url(listing_id))
        for n, listing_id in enumerate(listing_ids)
    ]
    data_dir = write_tables(tmp_path, bronze_listings=[*cards, card(-1, url=None)])

    exact_counts = Counter(map(url, listing_ids))
    heavy_hitters = bronze.approx_promoted_urls(spark, data_dir).collect()
    assert sorted(row.url for row in heavy_hitters) == [url(1), url(2)]
    for row in heavy_hitters:
        assert row.total_rows == len(listing_ids)
        assert abs(row.sightings - exact_counts[row.url]) <= 0.005 * len(listing_ids)

    estimates = bronze.approx_unique_listings(spark, data_dir).collect()
    assert [row.unique_listings for row in estimates] == pytest.approx(
        [len(exact_counts)] * 2, rel=0.05
    )


def test_discovers_area_names_of_any_length(spark, tmp_path):
    names = [
        "harbour",
        "palm-bay",
        "old-mill-gate",
        "new-east-river-gate",
        "salt-lake-hills",
    ]
    suffixes = ["", "-north-side", "-compounds-sun-view", "-elm-street"]
    expected = {name + suffix: name for name in names for suffix in suffixes}
    # These two areas only appear with a suffix.
    expected["far-gate-compounds-oak-park"] = "far-gate"
    expected["lone-pine-ridge-hills-north-side"] = "lone-pine-ridge-hills"
    cards = [card(n, url=url(n, slug)) for n, slug in enumerate(expected)]
    cards += [
        card(-1, url=None),
        card(-2, url=url(0, "Harbour").rstrip("/") + "?from=/a/"),
    ]

    result_df = cleaning.area_name_discovery(
        spark, write_tables(tmp_path, bronze_listings=cards)
    )
    assert dict(result_df.select("slug", "area_name").collect()) == expected


def test_spelling_edit_distance_uses_code_points_not_bytes(spark, tmp_path):
    areas = ["cafe", "cafe", "café", "caf🏠", "caf", "acfe", "cafe1"]
    cards = [card(n, url=url(n, area)) for n, area in enumerate(areas)]
    result_df = cleaning.area_spelling_groups(
        spark, write_tables(tmp_path, bronze_listings=cards)
    )
    expected = dict.fromkeys(areas[:5], "cafe") | {"acfe": "acfe", "cafe1": "cafe1"}
    assert dict(result_df.select("area", "canonical_area").collect()) == expected
