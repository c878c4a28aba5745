"""Test cached encoding, incremental token counts and packing against full-text encoding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import broadcast, col

from flatlake.llm import tokenizing
from flatlake.llm.packing import Piece, WindowPacker, pack_sequences
from flatlake.llm.token_counts import EDITS_SCHEMA, apply_edits, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_in_input_order,
    make_documents_df,
    generate_text,
)

# Fragments that affect how adjacent text is tokenized.
EDGE_CASE_FRAGMENTS = [
    *"   \n\n\t'sa1é. 　\x85\x1f🙂日",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
    "<|end",
]


def generate_edge_case_text(rng: random.Random, fragment_limit: int) -> str:
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(fragment_limit)))


def test_cached_segment_encoding_matches_full_text_encoding(
    tokenizer_file, ids_of, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CACHED_SEGMENTS", 500)
    rng = random.Random(1)
    encoder = tokenizing.SegmentEncoder(tokenizer_file.read_text("utf-8"))
    batches = [[generate_edge_case_text(rng, 40) for _ in range(400)] for _ in range(4)]
    for texts in [*batches, [""], ["a"], ["a"]]:
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
            map(ids_of, texts)
        )


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        tokenizing.broadcast_tokenizer(
            spark, str(tokenizer_file.with_name("word_bpe_49k.json"))
        )


def with_edits(df, edits: list):
    edits_df = df.sparkSession.createDataFrame(
        list(enumerate(edits)), f"place long, edits {EDITS_SCHEMA}"
    )
    return apply_edits(
        df.drop("edits").join(broadcast(edits_df), "place"), col("edits")
    )


def test_token_counts_stay_exact_across_revisions(spark, ids_of):
    rng = random.Random(2)
    fragment_limits = [3, 3, 900]
    docs = EDGE_CASE_DOCS + [(n, generate_edge_case_text(rng, 600)) for n in range(300)]
    df = count_tokens(make_documents_df(spark, docs, clashing=True))
    texts = [text or "" for _, text in docs]
    expected = [[len(ids_of(text))] for text in texts]
    for revision in range(3):
        edits = []
        for index, text in enumerate(texts):
            bounds = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randrange(5)))
            doc_edits = [
                (
                    start,
                    rng.choice([start, end]),
                    generate_edge_case_text(rng, rng.choice(fragment_limits)),
                )
                for start, end in zip(bounds[::2], bounds[1::2])
            ]
            for start, end, replacement in reversed(doc_edits):
                text = text[:start] + replacement + text[end:]
            edits.append(doc_edits)
            texts[index] = text
            expected[index].append(len(ids_of(text)))
        df = with_edits(df.withColumn(f"before_{revision}", col("n_tokens")), edits)
    actual = collect_in_input_order(
        df, "text", "before_0", "before_1", "before_2", "n_tokens"
    )
    assert actual == [(text, *counts) for text, counts in zip(texts, expected)]


def test_apply_edits_handles_edge_cases_and_limits_reencoding(spark, ids_of):
    long_text = generate_text(1, 20_000)
    cases = [
        (
            long_text,
            [(60_000, 60_003, "new")],
            long_text[:60_000] + "new" + long_text[60_003:],
        ),
        ("abc def", None, "abc def"),
        ("abc def", [None, (None, 2, "x"), (1, 2, None)], "ac def"),
        ("abc def", [(2, 99, "!"), (-5, 3, "x")], "x!"),
        ("abc", [(1, 1, "2"), (1, 1, "1"), (3, 0, ".")], "a21bc."),
        (None, [(0, 0, "first words")], "first words"),
    ]
    df = count_tokens(make_documents_df(spark, [(1, text) for text, _, _ in cases]))
    edited_df = with_edits(df, [edits for _, edits, _ in cases])
    actual = collect_in_input_order(edited_df, "text", "n_tokens", "n_reencoded_chars")
    assert [row[:2] for row in actual] == [
        (text, len(ids_of(text))) for _, _, text in cases
    ]
    assert 0 < actual[0][2] < 250
    assert actual[1][2] == 0


def test_empty_input_returns_no_rows(spark):
    assert with_edits(count_tokens(make_documents_df(spark, [])), []).collect() == []
    assert pack_sequences(make_documents_df(spark, [])).collect() == []


def pack_lengths(lengths: list[int], **limits) -> list[list[tuple[int, int]]]:
    """Pack documents and return each sequence's (doc_id, length) pairs in output order."""
    packer = WindowPacker(**limits, number=0)
    sequences = defaultdict(list)
    for doc_id, length in enumerate(lengths):
        packer.add(Piece(doc_id, length, 0, length, bytes(4 * length)))
    packer.finish()
    for row in packer.take_rows().to_pylist():
        sequences[row["sequence_id"]].append((row["doc_id"], row["length"]))
    return list(sequences.values())


def test_packer_uses_best_fit_or_evicts_fullest_window():
    sequences = pack_lengths(
        [5, 7, 2, 6, 4, 5], capacity=10, open_windows=2, max_padding=10
    )
    assert sequences == [[(1, 7), (2, 2)], [(3, 6), (4, 4)], [(0, 5), (5, 5)]]


def test_packer_splits_documents_to_respect_max_padding():
    assert (
        len(pack_lengths([6] * 50, capacity=10, open_windows=4, max_padding=10)) == 50
    )
    assert len(pack_lengths([6] * 50, capacity=10, open_windows=4, max_padding=0)) == 30


def test_packed_sequences_contain_every_token_once_without_gaps(spark, ids_of):
    rng = random.Random(3)
    docs = EDGE_CASE_DOCS + [
        (n, generate_text(n, rng.randrange(700))) for n in range(100, 500)
    ]
    pieces = pack_sequences(
        make_documents_df(spark, docs, clashing=True), open_windows=8
    ).collect()

    expected = Counter()
    actual = Counter()
    sequence_lengths = Counter()
    for doc_id, text in docs:
        token_ids = [*ids_of(text), 0]
        expected.update(
            (doc_id, len(token_ids), *entry) for entry in enumerate(token_ids)
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        token_ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        indexed_tokens = enumerate(token_ids, piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry) for entry in indexed_tokens
        )
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(token_ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    _, *other_lengths = sorted(sequence_lengths.values())
    assert 1024 - 8 <= other_lengths[0] <= other_lengths[-1] <= 1024
