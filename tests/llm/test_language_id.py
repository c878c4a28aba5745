"""Tests for language identification: GRU gradients, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from flatlake.llm import gru, queries
from flatlake.llm.language_id import fit_language_model, pooled_probabilities
from tests.llm.corpus import EDGE_CASE_DOCS, collect_in_input_order, make_documents_df
from tests.support import read_table_rows


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.Weights.random(3, 2, rng))
    )
    sequences = np.array([[1, 2, 3, 1], [2, 2, gru.PADDING, gru.PADDING]])
    labels = np.array([0, 1])

    def compute_loss(perturbed_weights: gru.Weights) -> float:
        label_probs = gru.predict_positions(perturbed_weights, sequences)[
            :, labels, [0, 1]
        ]
        return -np.log(label_probs[sequences.T != gru.PADDING]).mean()

    for name, gradient in (
        gru.compute_gradients(weights, sequences, labels)._asdict().items()
    ):
        param, delta = getattr(weights, name), rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(weights._replace(**{name: param + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_predictions_are_bidirectional_and_independent_of_batch():
    weights = gru.Weights.random(4, 2, np.random.default_rng(2))
    sequences = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]])
    assert len(set(gru.predict_positions(weights, sequences)[1, 0])) == 3

    unpadded_probs = gru.predict_positions(weights, np.array([list(b"word")])).mean(
        axis=0
    )[:, 0]
    batched_probs = pooled_probabilities(weights, pa.array(["x" * 300, "word", ""]))[
        1
    ].as_py()
    assert batched_probs == pytest.approx(unpadded_probs, abs=1e-5)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    data_dir = str(sample_dir / "sf0.01")
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_handles_edge_cases_and_scores_end_of_long_text(spark):
    docs = [*EDGE_CASE_DOCS, (30, "na " * 2000 + "日本語のテキスト、" * 2000)]
    lang = when(col("doc_id") == 16, "na").when(col("doc_id").isin(1, 7, 18), "ja")
    docs_df = make_documents_df(spark, docs, clashing=True).withColumn("lang", lang)
    model = fit_language_model(docs_df, steps=20)
    predictions = collect_in_input_order(
        model.predict(docs_df.drop("lang")), "lang_pred", "score", "lang_scores"
    )
    for (_, text), (language, score, scores) in zip(docs, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert score == scores[language] == max(scores.values())
            assert sum(scores.values()) == pytest.approx(1)
        else:
            assert (language, score, scores) == ("und", 0, None)
    assert predictions[-1][:2] == ("ja", pytest.approx(0.9, abs=0.05))

    refit_model = fit_language_model(
        docs_df.repartition(2).withColumn("doc_id", lit(0)), steps=20
    )
    assert all(map(np.array_equal, refit_model.weights, model.weights))


def test_predicts_undetermined_without_training_labels(spark):
    empty_df = make_documents_df(spark, []).withColumn("lang", lit("en"))
    model = fit_language_model(empty_df)
    assert model.predict(empty_df).collect() == []
    assert collect_in_input_order(
        model.predict(make_documents_df(spark, [(1, "text")])), "lang_pred"
    ) == [("und",)]
