"""Compare byte- and word-level deduplication with a brute-force index of all windows."""

import random

import pytest

from flatlake.llm import repeats
from flatlake.llm.substring_dedup import remove_repeated_passages
from flatlake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    PASSAGE,
    collect_in_input_order,
    find_duplicate_positions,
    make_documents_df,
    generate_text,
    positions_to_spans,
    split_words,
)


def assert_bytes_agree(spark, docs, window=50, **options):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (
            positions_to_spans(dup_positions),
            bytes(byte for pos, byte in enumerate(data) if pos not in dup_positions),
        )
        for (_, data), dup_positions in zip(
            encoded_docs, find_duplicate_positions(encoded_docs, window)
        )
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, docs, clashing=True), window, **options
    )
    assert collect_in_input_order(result_df, "removed_spans", "kept_bytes") == expected


def assert_words_agree(spark, docs, window=50, **options):
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in docs]
    expected = [
        (
            len(words),
            positions_to_spans(dup_positions),
            [w for pos, w in enumerate(words) if pos not in dup_positions],
        )
        for (_, words), dup_positions in zip(
            tokenized_docs, find_duplicate_positions(tokenized_docs, window)
        )
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, docs, clashing=True), window, **options
    )
    rows = collect_in_input_order(result_df, "n_words", "removed_spans", "kept_text")
    assert [
        (n_words, spans, split_words(kept_text)) for n_words, spans, kept_text in rows
    ] == expected
    assert all(
        spans or kept_text == (text or "")
        for (_, spans, kept_text), (_, text) in zip(rows, docs)
    )


PARAMETRIZE_BYTES_AND_WORDS = pytest.mark.parametrize(
    "assert_agrees", [assert_bytes_agree, assert_words_agree]
)


@PARAMETRIZE_BYTES_AND_WORDS
def test_handles_edge_case_rows(spark, assert_agrees):
    assert_agrees(spark, EDGE_CASE_DOCS)


@PARAMETRIZE_BYTES_AND_WORDS
def test_handles_empty_input(spark, assert_agrees):
    assert_agrees(spark, [])


@PARAMETRIZE_BYTES_AND_WORDS
def test_deduplicates_short_windows_in_random_texts_with_two_word_vocabulary(
    spark, assert_agrees
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["a", "é"], k=rng.randrange(60))) for _ in range(80)]
    window = 27 if assert_agrees is assert_bytes_agree else 11
    assert_agrees(spark, list(zip(rng.sample(range(1000), 80), texts)), window, waves=2)


@PARAMETRIZE_BYTES_AND_WORDS
def test_deduplicates_passage_partially_shared_by_most_documents(
    spark, assert_agrees, monkeypatch
):
    captured_anchors = []
    original_fn = repeats._frequent_anchors
    monkeypatch.setattr(repeats, "_FEWEST_FREQUENT", 10)
    monkeypatch.setattr(
        repeats,
        "_frequent_anchors",
        lambda *args: captured_anchors.append(original_fn(*args[:2], 10**6))
        or captured_anchors[0],
    )
    rng, words = random.Random(2), PASSAGE.split()

    def make_text(seed: int) -> str:
        excerpt = words[rng.randrange(15) : -rng.randrange(1, 15)]
        return " ".join(
            [generate_text(seed, rng.randrange(30)), *excerpt, rng.choice("xyz")]
        )

    docs = [(doc_id, make_text(doc_id + 100)) for doc_id in range(400)]
    # These documents have internal repeats that only partly occur in earlier documents.
    docs += [
        (500, f"{make_text(1)} {PASSAGE} " * 30),
        (501, "ha hi ho " * 17),
        (502, "ha hi ho " * 900),
    ]
    assert_agrees(spark, [*docs, (503, "la " * 20_000), (504, "la " * 20_000)])
    assert len(captured_anchors[0]) > 0
