"""The forest for many one-hot slots, on homes that are made up for these tests."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, raise_error, when

from flatlake.jobs import valuation
from flatlake.models import evaluation, price
from flatlake.models.encoding import FeatureEncoder
from flatlake.models.forest import (
    FeatureSpec,
    SparseForest,
    SparseForestLearner,
    _descend,
)
from flatlake.queries import inputs, streams
from tests.support import assert_same_rows, card, collect_rows, url, write_tables


def make_homes_df(spark, count: int, areas: int):
    rows = spark.range(count).selectExpr(
        "id AS row_id",
        "string(id) AS listing_id",
        f"string(pmod(hash(id), {areas})) AS area",
        "int(50 + pmod(hash(id, 1), 200)) AS size_numeric",
        "double(pmod(hash(id, 2), 3)) AS bedrooms_numeric",
        "1d AS bathrooms_numeric",
        "pmod(hash(id, 3), 2) AS is_compound",
        "string(pmod(hash(id, 4), 4)) AS compound_final",
    )
    worth = "1e4 * size_numeric * (1 + int(area) % 5) + 2e5 * int(compound_final)"
    noise = "0.9 + pmod(hash(row_id, 5), 997) / 4985"
    return rows.withColumn("price", expr(worth) * expr(noise))


def predict_prices(forest: SparseForest, indexed):
    return indexed.select(
        "row_id", forest.estimate(indexed.sparkSession).alias("prediction")
    )


def test_without_random_draws_the_tree_is_that_of_mllib(spark):
    rows = make_homes_df(spark, 5000, areas=9)
    encoder = FeatureEncoder.fit(rows)
    plain = RandomForestRegressor(
        labelCol="price",
        numTrees=1,
        maxDepth=6,
        bootstrap=False,
        featureSubsetStrategy="all",
    ).fit(encoder.encode(rows))
    learner = SparseForestLearner(
        1, 6, seed=0, slot_share=1, bootstrap=False, block_cells=180
    )
    forest = learner.fit(encoder.index(rows), encoder.indexed_inputs, "price")

    expected = plain.transform(encoder.encode(rows)).select("row_id", "prediction")
    assert_same_rows(
        predict_prices(forest, encoder.index(rows)), collect_rows(expected)
    )
    assert forest.importances() == pytest.approx(plain.featureImportances.toArray())


def test_the_draws_are_those_of_a_forest_and_ignore_the_partitioning(spark):
    rows = make_homes_df(spark, 2000, areas=21).withColumn(
        "price", expr("1e6 + 1e6 * is_compound")
    )
    encoder = FeatureEncoder.fit(rows)
    learner = SparseForestLearner(600, 1, seed=42)
    one, other = (
        learner.fit(encoder.index(each), encoder.indexed_inputs, "price")
        for each in (rows, rows.repartition(5))
    )
    assert np.array_equal(one.nodes, other.nodes)
    roots = one.nodes[:600]
    telling = list(encoder.indexed_inputs).index("is_compound")
    assert np.mean(roots["input"] == telling) == pytest.approx(1 / 3, abs=0.06)
    assert roots["mean"].std() == pytest.approx(5e5 / np.sqrt(2000), rel=0.1)


def test_many_rows_of_many_areas_are_never_made_dense(spark, monkeypatch):
    monkeypatch.setattr(price, "RandomForestRegressor", None)
    rows = make_homes_df(spark, 20_000, areas=2000).withColumn(
        "price", col("size_numeric") * 1e4
    )
    scored = price.PriceModel.fit(
        FeatureEncoder.fit(rows), price.TrainingSet.of(rows)
    ).score(rows)
    assert scored.agg(avg(F.abs("fair_value_score"))).first()[0] < 5


def test_a_saved_sparse_forest_scores_a_stream_like_a_table(
    spark, tmp_path, root, monkeypatch
):
    monkeypatch.setattr(price, "MAX_DENSE_VALUES", 0)
    cards = [
        card(
            n,
            n % 9,
            price=f"{1 + n % 3}000000",
            size=f"{50 + n % 3} m²",
            url=url(n, "old-mill"),
        )
        for n in range(1, 200)
    ]
    data_dir = write_tables(tmp_path, bronze_listings=cards)
    valuation.save_price_model(inputs.silver_rows(spark, data_dir), root)
    valuer = valuation.load_price_model(spark, root)
    fitted = price.PriceModel.fit_on_split(
        inputs.load_model_rows(spark, data_dir)
    ).forest
    assert valuer.model.forest.inputs == fitted.inputs
    assert np.array_equal(valuer.model.forest.nodes, fitted.nodes)

    expected = collect_rows(valuer.score_cards(inputs.read_bronze(spark, data_dir)))
    assert len(expected) == len(cards)
    assert_same_rows(streams.stream_fair_value(spark, data_dir), expected)


def test_the_first_levels_of_a_forest_are_the_forest_of_that_depth(spark):
    rows = make_homes_df(spark, 300, areas=40)
    encoder = FeatureEncoder.fit(rows)
    shallow, deep = (
        SparseForestLearner(12, depth, 42).fit(
            encoder.index(rows), encoder.indexed_inputs, "price"
        )
        for depth in (3, 5)
    )
    assert np.array_equal(deep.up_to(3).nodes, shallow.nodes)
    assert np.array_equal(deep.up_to(9).nodes, deep.nodes)
    assert (deep.up_to(3).depth, deep.up_to(9).depth) == (3, 5)


def test_tuning_grows_the_levels_of_each_fold_once(spark, monkeypatch):
    grown, fit = [], price.PriceModel.fit

    def counted(encoder, training, depth):
        grown.append(depth)
        return fit(encoder, training, depth)

    monkeypatch.setattr(price, "MAX_DENSE_VALUES", 0)
    monkeypatch.setattr(price.PriceModel, "fit", counted)
    results = evaluation.tune_depth(
        make_homes_df(spark, 600, areas=5), depths=(1, 2)
    ).results.collect()
    assert [(row.max_depth, row.is_best) for row in results] == [(1, False), (2, True)]
    assert grown == [2, 2, 2, 2]


def test_the_fits_of_the_folds_read_their_rows_without_hashing_ids(spark, monkeypatch):
    given = []

    def noted(encoder, training):
        given.append(training)
        return price.PriceModel(encoder, None, None)

    monkeypatch.setattr(price.PriceModel, "fit", noted)
    assert (
        evaluation.compute_out_of_fold_scores(make_homes_df(spark, 90, areas=3)).count()
        == 90
    )
    assert sum(training.count for training in given) == 2 * 90
    for training in given:
        assert (
            "md5(" not in training.rows._jdf.queryExecution().optimizedPlan().toString()
        )


@pytest.mark.parametrize("count", [0, 1, 6, 31])
def test_every_number_gets_the_bin_above_the_borders_below_it(spark, count):
    borders = [(n - 3) / 3 for n in range(count)]
    values = spark.range(-12, 70).selectExpr("nullif(id, 69) / 6 AS size")
    for size, found in values.select(
        "size", FeatureSpec("size", None, borders).bin()
    ).collect():
        assert found == sum(size is not None and size > border for border in borders)


def test_predicting_computes_no_unused_column_and_blanks_incomplete_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(price, "MAX_DENSE_VALUES", 0)
    rows = make_homes_df(spark, 200, areas=3)
    model = price.PriceModel.fit(
        FeatureEncoder.fit(rows), price.TrainingSet.of(rows), 1
    )
    size = when(col("row_id") >= 5, col("size_numeric"))
    asked = rows.withColumns({"size_numeric": size, "unused": raise_error(col("area"))})
    predicted = model.predict(asked)
    assert predicted.columns == [*asked.columns, "prediction"]
    assert predicted.agg(F.count("size_numeric"), F.count("prediction")).first() == (
        195,
        195,
    )


def test_a_single_block_of_cells_is_summed_on_several_cores(spark, monkeypatch):
    tasks, splits = [], SparseForestLearner._splits

    def counted(learner, blocks, *others):
        tasks.append(blocks.rdd.getNumPartitions())
        monkeypatch.undo()
        return splits(learner, blocks, *others)

    rows = make_homes_df(spark, 500, areas=3)
    encoder = FeatureEncoder.fit(rows)
    monkeypatch.setattr(SparseForestLearner, "_splits", counted)
    many, one = (
        SparseForestLearner(trees, 2, seed=0, slot_share=1, bootstrap=False).fit(
            encoder.index(rows), encoder.indexed_inputs, "price"
        )
        for trees in (25, 1)
    )
    assert tasks == [3]
    indexed = encoder.index(rows)
    assert_same_rows(
        predict_prices(many, indexed), collect_rows(predict_prices(one, indexed))
    )


def test_a_task_walks_the_trees_once_for_a_cell_that_it_remembers(
    spark, settings, monkeypatch
):
    rows = make_homes_df(spark, 400, areas=3)
    encoder, walked = FeatureEncoder.fit(rows), set()
    forest = SparseForestLearner(2, 3, 42).fit(
        encoder.index(rows), encoder.indexed_inputs, "price"
    )
    twice = encoder.index(rows.union(rows).coalesce(1))
    expected = collect_rows(predict_prices(forest, twice))

    def only_once(routes, cells, tree, depth):
        walks = {(tree, *cell) for cell in cells.tolist()}
        if walks & walked:
            raise RuntimeError("a cell was walked twice")
        walked.update(walks)
        return _descend(routes, cells, tree, depth)

    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    for name, value in (("_descend", only_once), ("_REMEMBERED_CELLS", 60)):
        with monkeypatch.context() as patch:
            patch.setattr(f"flatlake.models.forest.{name}", value)
            assert collect_rows(predict_prices(forest, twice)) == expected
