"""Test the models on edge cases and a synthetic market priced by size, area and compound."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from flatlake.jobs import valuation
from flatlake.models import encoding
from flatlake.models.price import PriceModel
from flatlake.plans.features import (
    FEATURE_COLUMNS,
    ModelInput,
    with_sparse_features,
    with_train_test_split,
)
from flatlake.queries import cleaning, inputs, models, reports, sql, streams
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    card,
    day,
    group_rows,
    noon,
    select_columns,
    collect_rows,
    side_by_side,
    make_sql_runner,
    read_table_rows,
    url,
    write_tables,
)

PRICE_PER_M2 = {
    "old-mill-gate": 10_000,
    "salt-lake-hills": 20_000,
    "east-river-park": 40_000,
}
COMPOUND_PREMIUM = 1.3
MONTHLY_RENT_SHARE = 0.005
LAST_DAY = 39
MARKET_IDS = range(1000, 3400)


def make_synthetic_cards() -> list[dict]:
    rng, cards = random.Random(7), []
    for row_id in MARKET_IDS:
        area = rng.choice(list(PRICE_PER_M2))
        size = rng.choice([70, 120, 180, 250])
        detail, premium = rng.choice(
            [("", 1), ("-compounds-sun-view", COMPOUND_PREMIUM)]
        )
        listing_type, price_factor = rng.choice(
            [("sale", 1), ("rent", MONTHLY_RENT_SHARE)]
        )
        price = (
            size
            * PRICE_PER_M2[area]
            * premium
            * price_factor
            * rng.lognormvariate(0, 0.15)
        )
        text_fields = dict(
            price=f"{price:.0f}", size=f"{size} m²", url=url(row_id, area + detail)
        )
        bedrooms = str(size // 50) if rng.random() < 0.9 else None
        day_offset = rng.randint(0, LAST_DAY)
        cards.append(
            card(
                row_id,
                day_offset,
                listing_type=listing_type,
                bedrooms=bedrooms,
                **text_fields,
            )
        )
    return cards


def make_request(request_id: int, **overrides) -> dict:
    defaults = dict(
        area="salt-lake-hills", compound_name=None, size_m2=120, bedrooms=2, bathrooms=1
    )
    return dict(request_id=request_id, requested_at=noon(0)) | defaults | overrides


REQUESTS = [
    make_request(1),
    make_request(1),
    make_request(2, compound_name="sun-view"),
    make_request(3, bedrooms=None, compound_name=""),
    make_request(4, area=" Salt-Lake-Hills", compound_name="never-seen"),
    make_request(5, size_m2=None, area=""),
]


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    cards = make_synthetic_cards() + odd_rows.EDGE_CASE_ROWS_BY_TABLE["bronze_listings"]
    data_dir = tmp_path_factory.mktemp("market")
    return write_tables(data_dir, bronze_listings=cards, valuation_requests=REQUESTS)


@pytest.fixture(scope="module")
def result_of(spark, market_dir):
    queries = (
        models.fair_value_scores,
        models.price_model_metrics,
        models.price_error_by_area,
        models.fair_value_out_of_fold,
        models.price_model_backtest,
        reports.deal_finder_report,
        reports.deal_finder_kpis,
        reports.best_deals,
        reports.investor_shortlist,
        streams.stream_fair_value,
        models.listing_segments,
        models.fair_value_ranges,
        models.deal_outcomes,
    )
    with side_by_side(spark, market_dir, queries) as get_result:
        # Wait for all queries to finish before any test patches a setting that they read.
        return {query: get_result(query) for query in queries}.get


@pytest.fixture(scope="module")
def stated(market_dir):
    """Return a function that runs a named SQL statement against the synthetic market."""
    run_sql = make_sql_runner(market_dir)
    return lambda name: run_sql(sql.load_sql(name))


@pytest.fixture(scope="module")
def model_rows(stated):
    """Return the model input rows with their split and baseline prediction, keyed by row_id."""
    rows_by_id = {row["row_id"]: row for row in stated("model_rows")}
    for row in stated("train_test_split"):
        rows_by_id[row["row_id"]] |= row
    for row in stated("fair_value_baseline"):
        rows_by_id[row["row_id"]]["baseline"] = row["prediction"]
    return rows_by_id


@pytest.fixture(scope="module")
def scores(result_of, model_rows):
    """Return the model job's scores. Training is deterministic, so all other queries must match."""
    scored_rows = result_of(models.fair_value_scores)
    input_columns = ("row_id", "url", "area", "price", "is_train")
    assert_same_rows(
        select_columns(scored_rows, *input_columns),
        select_columns(model_rows.values(), *input_columns),
    )
    return [model_rows[row["row_id"]] | row for row in scored_rows]


def held_out(rows) -> list[dict]:
    return [row for row in rows if not row["is_train"]]


def mean(rows, column: str) -> float:
    return float(np.mean([row[column] for row in rows]))


def rmse(rows, column: str = "prediction") -> float:
    return math.sqrt(np.mean([(row["price"] - row[column]) ** 2 for row in rows]))


def sort_by_fair_value_score(rows) -> list[dict]:
    return sorted(rows, key=lambda row: (row["fair_value_score"], row["row_id"]))


def filter_deals(rows, min_discount: int = 20) -> list[dict]:
    return [
        r
        for r in rows
        if r["area"] != "unknown" and r["fair_value_score"] <= -min_discount
    ]


def test_random_forest_beats_baseline_on_test_set(scores):
    assert rmse(held_out(scores)) < rmse(held_out(scores), "baseline") / 2


def test_predictions_depend_only_on_features_and_scores_match_formula(scores):
    train_prices = [row["price"] for row in scores if row["is_train"]]
    for same_feature_rows in group_rows(scores, *FEATURE_COLUMNS).values():
        (prediction,) = {row["prediction"] for row in same_feature_rows}
        assert min(train_prices) <= prediction <= max(train_prices)
        for row in same_feature_rows:
            expected_score = (row["price"] - prediction) / prediction * 100
            assert row["fair_value_score"] == pytest.approx(expected_score, abs=0.005)


def test_training_is_independent_of_test_labels_and_partitioning(
    spark, market_dir, scores
):
    df = with_train_test_split(inputs.load_model_rows(spark, market_dir)).repartition(5)
    perturbed_df = df.withColumn(
        "price", df.price * (100 - 99 * df.is_train.cast("int"))
    )
    predictions_df = (
        PriceModel.fit_on_split(perturbed_df).predict(df).select("row_id", "prediction")
    )
    assert_same_rows(predictions_df, select_columns(scores, "row_id", "prediction"))


def test_price_model_matches_mllib_random_forest_fit_on_training_set(
    spark, market_dir, scores
):
    df = with_train_test_split(inputs.load_model_rows(spark, market_dir))
    encoded_df = encoding.FeatureEncoder.fit(df).encode(df)
    estimator = RandomForestRegressor(
        labelCol="price", numTrees=50, maxDepth=15, seed=42
    )
    reference_model = estimator.fit(
        encoded_df.filter("is_train").repartition(1).sortWithinPartitions("row_id")
    )
    predictions_df = reference_model.transform(encoded_df).select(
        "row_id", "prediction"
    )
    assert_same_rows(predictions_df, select_columns(scores, "row_id", "prediction"))


def test_rare_expensive_areas_keep_high_predictions_among_many_distinct_listings(spark):
    df = spark.range(60_000).selectExpr(
        "id AS row_id",
        "string(id) AS listing_id",
        "if(id < 120, 'dear-' || id % 10, 'plain-' || id % 3) AS area",
        "if(id < 120, 2e7, 1e6) AS price",
        "int(50 + pmod(hash(id), 2000)) AS size_numeric",
        "double(pmod(hash(id, 1), 6)) AS bedrooms_numeric",
        "double(pmod(hash(id, 2), 6)) AS bathrooms_numeric",
        "0 AS is_compound",
        "'no_compound' AS compound_final",
    )
    expensive_df = PriceModel.fit_on_split(df).predict(df.filter("row_id < 120"))
    assert (
        min(
            price
            for _, price in expensive_df.groupBy("area").avg("prediction").collect()
        )
        > 12e6
    )


def test_joined_sparse_features_match_encoded_vectors(spark, market_dir, monkeypatch):
    df = inputs.load_model_rows(spark, market_dir)
    encoder = encoding.FeatureEncoder.fit(df)
    monkeypatch.setattr(encoding, "MAX_LABELS", 1)
    encoded_rows = encoder.encode(with_sparse_features(df)).collect()
    assert len(encoded_rows) == df.count()
    for row in encoded_rows:
        vector = row.features.toArray()
        assert (row.vector_size, row.slots) == (
            len(vector),
            np.flatnonzero(vector).tolist(),
        )
        assert row.slot_values == vector[row.slots].tolist()


def test_price_floor_and_compound_threshold_are_configurable(spark, market_dir, stated):
    silver_df = inputs.silver_rows(spark, market_dir)
    rows = ModelInput.from_silver(
        silver_df, 5_000_000, min_compound_rows=10_000
    ).rows.collect()
    assert min(row.price for row in rows) > 5_000_000
    assert {row.compound_final for row in rows} == {"no_compound", "other_compound"}

    missing_input_rows = group_rows(stated("row_funnel"), "outcome")[("missing_input",)]
    assert valuation.prepare_model_input(silver_df)[1] == sum(
        row["row_count"] for row in missing_input_rows
    )


def test_encoder_rejects_too_many_labels_before_collecting(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_LABELS", 10)
    df = spark.range(50).selectExpr(
        "string(id) AS area", "'no_compound' AS compound_final"
    )
    with pytest.raises(ValueError, match="too many"):
        encoding.FeatureEncoder.fit(df)


def test_metrics(result_of, scores):
    test_rows = held_out(scores)
    price_stddev = float(np.std([row["price"] for row in test_rows]))
    expected = {
        "train_rows": len(scores) - len(test_rows),
        "test_rows": len(test_rows),
        "test_price_stddev": price_stddev,
        "rmse": rmse(test_rows),
        "r2": 1 - (rmse(test_rows) / price_stddev) ** 2,
    }
    assert_same_rows(result_of(models.price_model_metrics), [expected])


def test_errors_by_area(result_of, scores):
    expected = [
        {
            "area": area,
            "test_rows": len(test_rows),
            "train_rows": len(rows) - len(test_rows),
            "avg_price": mean(test_rows, "price"),
            "baseline_rmse": rmse(test_rows, "baseline"),
            "avg_prediction": mean(test_rows, "prediction"),
            "mae": float(
                np.mean([abs(row["price"] - row["prediction"]) for row in test_rows])
            ),
            "rmse": rmse(test_rows),
        }
        for (area,), rows in group_rows(scores, "area").items()
        if (test_rows := held_out(rows))
    ]
    assert_same_rows(result_of(models.price_error_by_area), expected)


def test_feature_importance_ranks_area_first_and_constant_feature_last(
    spark, market_dir, stated
):
    ranked = (
        models.price_feature_importance(spark, market_dir).orderBy("rank_no").collect()
    )
    assert (ranked[0].feature, ranked[-1].feature) == ("area", "bathrooms_numeric")
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    labels = group_rows(stated("category_index"), "feature")
    slot_counts = {
        name: len(labels[(name,)]) if (name,) in labels else 1
        for name in FEATURE_COLUMNS
    }
    assert {row.feature: row.slot_count for row in ranked} == slot_counts


def test_tuning_selects_max_depth_with_lowest_rmse(spark, market_dir, model_rows):
    results = models.price_model_tuning(spark, market_dir).orderBy(
        "mean_rmse", "max_depth"
    )
    results = results.collect()
    train_prices = [row["price"] for row in model_rows.values() if row["is_train"]]
    assert sorted(row.max_depth for row in results) == [5, 10, 15]
    assert [row.is_best for row in results] == [True, False, False]
    for row in results:
        assert row.validated_rows == len(train_prices)
        assert row.min_rmse < row.mean_rmse < row.max_rmse < np.std(train_prices) / 2


def test_out_of_fold_scores_beat_baseline(result_of, model_rows):
    scored_rows = result_of(models.fair_value_out_of_fold)
    expected_folds = [
        dict(row_id=row_id, fold=row["split_number"] % 3)
        for row_id, row in model_rows.items()
    ]
    assert_same_rows(select_columns(scored_rows, "row_id", "fold"), expected_folds)
    assert rmse(scored_rows) < rmse(model_rows.values(), "baseline") / 2


def test_backtest_scores_only_unseen_listings_after_cutoff(result_of, model_rows):
    train_rows = [
        row for row in model_rows.values() if row["scrape_date"] <= day(LAST_DAY - 14)
    ]
    train_ids = {row["listing_id"] for row in train_rows}
    baseline = {"prediction": mean(train_rows, "price")}
    test_rows = [
        row | baseline
        for row in model_rows.values()
        if row["listing_id"] not in train_ids
    ]
    expected = [
        dict(
            scrape_date=scrape_date,
            test_rows=len(rows),
            avg_price=mean(rows, "price"),
            naive_rmse=rmse(rows),
        )
        for (scrape_date,), rows in group_rows(test_rows, "scrape_date").items()
    ]
    daily_metrics = result_of(models.price_model_backtest)
    assert_same_rows(select_columns(daily_metrics, *expected[0]), expected)
    assert mean(daily_metrics, "rmse") < mean(daily_metrics, "naive_rmse") / 2


def test_prediction_intervals_cover_90_percent_of_held_out_prices(result_of, scores):
    intervals = result_of(models.fair_value_ranges)
    assert_same_rows(
        select_columns(intervals, "row_id", "prediction"),
        select_columns(scores, "row_id", "prediction"),
    )
    is_covered = [
        row["position"] == "within" for row in intervals if row["role"] == "check"
    ]
    assert len(is_covered) == sum(row["split_number"] % 10 == 9 for row in scores)
    assert np.mean(is_covered) == pytest.approx(0.9, abs=0.08)


def test_deal_outcomes_count_first_score_per_listing(result_of, scores):
    scores_by_listing = group_rows(scores, "listing_id")
    first_scores = [
        min(rows, key=lambda row: (row["scrape_date"], row["row_id"]))
        for (listing_id,), rows in scores_by_listing.items()
        if listing_id
    ]
    for outcome in result_of(models.deal_outcomes):
        cutoff_date = day(LAST_DAY - 7 - outcome["horizon_days"])
        eligible = [
            r
            for r in first_scores
            if r["scrape_date"] <= cutoff_date and r["area"] != "unknown"
        ]
        assert (outcome["listings"], outcome["deal_listings"]) == (
            len(eligible),
            len(filter_deals(eligible)),
        )


def test_deal_finder_report_lists_all_deals_in_order(result_of, scores):
    report_rows = result_of(reports.deal_finder_report)
    expected = [
        row
        | {
            "shown_price": round(row["price"]),
            "shown_prediction": round(row["prediction"]),
        }
        for row in filter_deals(scores)
    ]
    assert_same_rows(report_rows, select_columns(expected, *report_rows[0]))
    sort_keys = [
        (row["fair_value_score"], row["url"] is None, row["url"]) for row in report_rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_deal_finder_kpis(result_of, scores):
    def compute_expected_kpis(min_discount: int) -> dict:
        best_score = min(
            (row["fair_value_score"] for row in filter_deals(scores, min_discount)),
            default=None,
        )
        return {
            "min_discount": min_discount,
            "scored_rows": sum(row["area"] != "unknown" for row in scores),
            "deals_found": len(filter_deals(scores, min_discount)),
            "best_score": best_score,
            "best_deal_text": "N/A" if best_score is None else f"{best_score:.1f}%",
        }

    assert_same_rows(
        result_of(reports.deal_finder_kpis), [*map(compute_expected_kpis, range(5, 91))]
    )


def test_best_deals(result_of, scores):
    result = result_of(reports.best_deals)
    expected = [
        row | {"rank_no": rank}
        for rank, row in enumerate(sort_by_fair_value_score(scores)[:15], 1)
    ]
    assert_same_rows(result, select_columns(expected, *result[0]))


def test_saved_model_request_predictions_match_fitted_model(spark, market_dir, scores):
    def get_expected_prediction(is_compound: int, compound: str) -> float:
        feature_values = (120, 2.0, 1.0, "salt-lake-hills", is_compound, compound)
        return pytest.approx(
            group_rows(scores, *FEATURE_COLUMNS)[feature_values][0]["prediction"]
        )

    valuations = (
        models.valuation_scoring(spark, market_dir).orderBy("request_id").collect()
    )
    base, in_compound, imputed, unseen, missing_size = valuations
    assert (
        base.prediction
        == imputed.prediction
        == get_expected_prediction(0, "no_compound")
    )
    assert in_compound.prediction == get_expected_prediction(1, "sun-view")
    assert (base.area_known, imputed.bedrooms_numeric) == (True, 2)
    assert (unseen.area_known, unseen.compound_final) == (False, "other_compound")
    assert unseen.prediction > 0
    assert (missing_size.area, missing_size.prediction) == ("unknown", None)


def test_stream_scores_all_eligible_cards_and_matches_batch(result_of, scores, stated):
    stream_rows = result_of(streams.stream_fair_value)
    sales = group_rows(stated("parsed_cards"), "listing_type")[("sale",)]
    above_price_floor = [row for row in sales if (row["price_stripped"] or 0) > 200_000]
    eligible = [row for row in above_price_floor if row["size_numeric"] is not None]
    assert_same_rows(
        select_columns(stream_rows, "row_id"), select_columns(eligible, "row_id")
    )

    batch_rows_by_id = {
        row["row_id"]: row | {"is_deal": bool(filter_deals([row]))} for row in scores
    }
    matched_rows = [row for row in stream_rows if row["row_id"] in batch_rows_by_id]
    assert_same_rows(
        matched_rows, select_columns(batch_rows_by_id.values(), *stream_rows[0])
    )


def test_estimated_rents_are_close_to_ground_truth(spark, market_dir, stated):
    sales = group_rows(stated("current_listings"), "listing_type")[("sale",)]
    listings_by_id = {
        row["listing_id"]: row
        for row in sales
        if (row["size_numeric"] or 0) > 0 and (row["price_numeric"] or 0) > 200_000
    }
    estimates = models.listing_yield_estimates(spark, market_dir).collect()
    assert sorted(row.listing_id for row in estimates) == sorted(listings_by_id)
    relative_errors = []
    for row in estimates:
        assert row.predicted_rent > 0
        assert row.yield_percent == pytest.approx(
            row.predicted_rent * 1200 / row.price_numeric
        )
        if int(row.listing_id) in MARKET_IDS:
            premium = (
                COMPOUND_PREMIUM if listings_by_id[row.listing_id]["is_compound"] else 1
            )
            true_rent = (
                row.size_numeric * PRICE_PER_M2[row.area] * premium * MONTHLY_RENT_SHARE
            )
            relative_errors.append(abs(row.predicted_rent / true_rent - 1))
    assert np.mean(relative_errors) < 0.05


def test_segments_are_compact_clusters_ordered_by_mean_price(result_of, model_rows):
    listings = result_of(models.listing_segments)
    eligible = [row for row in model_rows.values() if row["size_numeric"] > 0]
    assert_same_rows(
        select_columns(listings, "row_id", "price"),
        select_columns(eligible, "row_id", "price"),
    )

    points = np.log(
        [(listing["size_numeric"], listing["price_per_m2"]) for listing in listings]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids = np.array([listing["segment"] - 1 for listing in listings])
    centroids = np.array([points[cluster_ids == n].mean(axis=0) for n in range(5)])
    nearest_cluster_ids = (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert np.mean(nearest_cluster_ids == cluster_ids) >= 0.98
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= (points**2).sum() / 2
    mean_prices = [
        mean(group, "price")
        for _, group in sorted(group_rows(listings, "segment").items())
    ]
    assert mean_prices == sorted(mean_prices)


def test_language_model_and_detector_agree_with_manual_labels(
    spark, sample_dir, tmp_path
):
    labels = (
        read_table_rows(sample_dir / "sf0.01", "title_labels")
        + odd_rows.EDGE_CASE_ROWS_BY_TABLE["title_labels"]
    )
    cards = [card(label["label_id"], title=label["title"]) for label in labels]
    data_dir = write_tables(tmp_path, title_labels=labels, bronze_listings=cards)
    rows_with_letters = [
        label for label in labels if any(map(str.isalpha, label["title"] or ""))
    ]
    examples = [label for label in rows_with_letters if label["lang"]]

    def is_held_out(title: str) -> bool:
        return int(hashlib.md5(title.encode()).hexdigest()[:8], 16) % 10 >= 8

    predictions_by_source = group_rows(
        collect_rows(models.title_language_model(spark, data_dir)), "source"
    )
    test_rows = predictions_by_source[("held_out",)]
    listings = predictions_by_source[("listing",)]
    held_out_ids = [
        label["label_id"] for label in examples if is_held_out(label["title"])
    ]
    assert sorted(row["source_id"] for row in test_rows) == sorted(held_out_ids)
    assert (
        np.mean([row["title_language"] == row["given_lang"] for row in test_rows])
        >= 0.9
    )
    assert len(listings) == len(cards)
    assert sum(row["title_language"] is not None for row in listings) == len(
        rows_with_letters
    )

    detected_languages = dict(
        cleaning.title_language_detected(spark, data_dir).collect()
    )
    assert (
        np.mean(
            [
                detected_languages[label["label_id"]] == label["lang"]
                for label in examples
            ]
        )
        >= 0.9
    )
