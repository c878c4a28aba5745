"""Test title tokenization and word score aggregation on synthetic titles."""

import numpy as np
import pyarrow as pa

from flatlake.functions import language


def test_substring_shared_across_titles_is_tokenized_once(monkeypatch):
    tokenizer_inputs = []
    original_tokenize = language._words

    def tokenize_spy(texts):
        tokenizer_inputs.extend(texts.to_pylist())
        return original_tokenize(texts)

    monkeypatch.setattr(language, "_words", tokenize_spy)
    titles = [f"Flat {n} for sale with a garden/terrace and a view" for n in range(200)]
    batch = pa.array([*titles, None, "", " \t"])
    (labels,) = language._label_batches([batch], language.language_samples())
    assert labels.to_pylist() == ["en"] * 200 + [None] * 3
    assert sum("garden/terrace" in text for text in tokenizer_inputs) == 1


def test_scores_include_all_words_when_input_exceeds_chunk_size(monkeypatch):
    monkeypatch.setattr(language, "_WORDS_AT_ONCE", 4)
    word_scores = np.arange(21.0).reshape(7, 3)
    word_counts = np.array([2, 11, 1, 2, 2, 4, 11, 2, 2])
    word_ids = np.arange(word_counts.sum()) ** 2 % 7
    expected = [
        word_scores[ids].sum(axis=0)
        for ids in np.split(word_ids, np.cumsum(word_counts)[:-1])
    ]
    assert np.array_equal(
        language._score_texts(word_scores, word_ids, word_counts), expected
    )
