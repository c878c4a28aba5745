"""Test near-duplicate document and line detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from flatlake.llm import hyperminhash, linking
from flatlake.llm.arrays import MAX_HASH
from flatlake.llm.line_dedup import remove_repeated_lines
from flatlake.llm.linking import Similarity, similar_components
from flatlake.llm.near_dedup import DOCUMENT_BANDING, find_near_duplicates
from flatlake.llm.shingles import WordShingling
from flatlake.llm.units import WHITE_SPACE
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_in_input_order,
    find_connected_components,
    make_documents_df,
    mutate_text,
    lower_ascii,
    generate_text,
    build_shingles,
    split_words,
)

UNIGRAM_SHINGLING = WordShingling(1)


def make_near_duplicate_docs() -> list[tuple[int, str]]:
    """Build a chain of documents one edit apart, plus a cluster near the similarity threshold."""
    rng = random.Random(3)
    texts = [generate_text(20, 60)]
    for step in range(25):
        texts.append(mutate_text(texts[-1], step, 1))
    texts += [
        mutate_text(generate_text(21, 100), seed, rng.randrange(6))
        for seed in range(90)
    ]
    # One pair exactly at the document threshold (15 of 20 shingles), and one just below it.
    texts += [
        generate_text(22, 19),
        generate_text(22, 24),
        generate_text(23, 18),
        generate_text(23, 23),
    ]
    return list(zip(rng.sample(range(100, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "docs", [EDGE_CASE_DOCS + make_near_duplicate_docs(), []], ids=["odd", "empty"]
)
def test_document_dedup_matches_brute_force(spark, docs):
    shingle_sets = [
        build_shingles(tuple(split_words(lower_ascii(text))), 5) for _, text in docs
    ]
    labels = find_connected_components(
        [set() if doc[0] is None else s for doc, s in zip(docs, shingle_sets)], 75
    )
    expected = []
    for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels):
        min_doc_id = min(
            doc[0] for doc, other_label in zip(docs, labels) if other_label == label
        )
        expected.append((len(shingles), min_doc_id, doc_id == min_doc_id))
    result_df = find_near_duplicates(make_documents_df(spark, docs, clashing=True))
    assert (
        collect_in_input_order(result_df, "n_shingles", "component_id", "kept")
        == expected
    )


def make_multiline_docs() -> list[tuple[int | None, str | None]]:
    rng, lines = random.Random(4), [text for _, text in make_near_duplicate_docs()]
    lines += ["", "  ", "Menu", " menu\r", "ÉTÉ À PARIS", "été à paris"]
    random_docs = [
        (doc_id, "\n".join(rng.choices(lines, k=5))) for doc_id in range(100, 150)
    ]
    return random_docs + [
        doc for doc in EDGE_CASE_DOCS if "same id" not in (doc[1] or "")
    ]


@pytest.mark.parametrize("docs", [make_multiline_docs(), []], ids=["odd", "empty"])
def test_line_dedup_matches_brute_force(spark, docs):
    def normalize_line(line: str) -> str:
        return line.strip(WHITE_SPACE.decode()).lower()

    unique_docs = sorted(
        {(doc_id, text or "") for doc_id, text in docs if doc_id is not None}
    )
    line_records = [
        (*doc, line_no, line)
        for doc in unique_docs
        for line_no, line in enumerate(doc[1].split("\n"))
    ]
    labels = find_connected_components(
        [build_shingles(normalize_line(record[-1]), 7) for record in line_records], 80
    )
    removed = {
        record for index, record in enumerate(line_records) if labels[index] != index
    }
    expected = []
    for doc_id, text in docs:
        lines = text.split("\n") if text else []
        kept_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, text, line_no, line) not in removed
        ]
        expected.append(
            (len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    result_df = remove_repeated_lines(make_documents_df(spark, docs, clashing=True))
    assert (
        collect_in_input_order(result_df, "n_lines", "n_removed_lines", "kept_text")
        == expected
    )


def test_multi_block_bucket_preserves_connected_components(spark):
    rng = random.Random(5)
    template = generate_text(30, 40)
    texts = [mutate_text(template, seed, rng.randrange(10)) for seed in range(70)]
    texts += [
        mutate_text(text, 100 + seed, rng.randrange(8))
        for seed, text in enumerate(texts)
    ]
    items_df = spark.createDataFrame(
        pa.table({"item": range(len(texts)), "text": texts})
    )
    pairs = items_df.filter("item > 0").selectExpr("item", "0L AS pivot")

    similarity = Similarity(UNIGRAM_SHINGLING, 75, block_texts=8)
    roots = dict(similar_components(items_df, pairs, pairs, similarity).collect())
    expected = find_connected_components([set(text.split()) for text in texts], 75)
    assert 1 < len(set(expected)) < len(texts) / 2
    assert [roots.get(item, item) for item in range(len(texts))] == expected


def make_overlapping_text_pairs(size: int, overlap: int, pairs: int) -> pa.Array:
    """Build pairs of texts with ``size`` words each, ``overlap`` of which are shared."""
    starts = [(pair, start) for pair in range(pairs) for start in (0, size - overlap)]
    return pa.array(
        " ".join(f"{pair}-{start + n}" for n in range(size)) for pair, start in starts
    )


@pytest.mark.parametrize("size", [7, 70, 700])
def test_lsh_finds_pairs_at_threshold_and_jaccard_estimates_are_unbiased(size):
    texts = make_overlapping_text_pairs(size, size * 6 // 7, pairs=200)
    registers = hyperminhash.encode_registers(
        UNIGRAM_SHINGLING.minima(texts, DOCUMENT_BANDING.buckets)
    )
    bands = DOCUMENT_BANDING.hashes(registers, registers != 0)
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(0.75**5, abs=0.02)
    sizes = np.full(200, size)
    estimates, _ = hyperminhash.estimate_jaccard(
        registers[::2], registers[1::2], sizes, sizes
    )
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)


def test_registers_encode_leading_one_position_and_following_bits():
    minima = np.array([1 << 63, 0b101 << 58, MAX_HASH], np.uint64)
    assert hyperminhash.encode_registers(minima).tolist() == [
        1 << 10,
        4 << 10 | 0b01 << 8,
        0,
    ]


def test_disjoint_sets_match_expected_collision_count():
    rng = np.random.default_rng(6)
    buckets = 2_000_000
    size = 50
    minima = (rng.beta(1, size, (2, buckets)) * 2.0**64).astype(np.uint64)
    left, right = hyperminhash.encode_registers(minima)
    sizes = np.array([size * buckets])
    (expected,) = hyperminhash.expected_collisions(sizes, sizes, buckets)
    assert (left == right).sum() == pytest.approx(expected, rel=0.15)


@pytest.mark.parametrize("words", [1, 1024])
def test_filter_by_items_is_exact_regardless_of_bitset_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(linking, "_SIEVE_WORDS", words)
    df = spark.range(-200, 200).toDF("item")
    items_df = df.filter("item % 21 = 0")
    actual = linking.filter_by_items(df, items_df.union(items_df)).collect()
    assert sorted(item for (item,) in actual) == list(range(-189, 200, 21))


def test_filter_by_items_prefilters_before_shuffle(spark, capsys):
    linking.filter_by_items(
        spark.range(99).toDF("item"), spark.range(9).toDF("item")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("BroadcastHashJoin")
    )
