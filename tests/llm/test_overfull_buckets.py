"""Tests for skew from keys and passages that are rare per task but all shuffle to one bucket."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from flatlake.llm import parcels, repeats
from flatlake.llm.arrays import mix_hash
from flatlake.llm.key_matching import KeyMatcher
from flatlake.llm.suffix_dedup import SuffixSorter
from tests.llm.corpus import (
    PASSAGE,
    find_duplicate_positions,
    make_documents_df,
    generate_text,
)

OVERFULL_BYTES = 20_000


@pytest.fixture
def fold(monkeypatch):
    """Provide a bucket reducer with a low size limit that returns (rows, peak buffered bytes)."""
    monkeypatch.setattr(parcels, "_OVERFULL_BYTES", OVERFULL_BYTES)

    def run_reducer(batches, *callbacks) -> tuple[list[dict], int]:
        input_sizes = []

        def track_input_size(callback):
            return lambda records: input_sizes.append(records.nbytes) or callback(
                records
            )

        results = parcels.reduce_bucket(batches, *map(track_input_size, callbacks))
        return [row for batch in results for row in batch.to_pylist()], max(input_sizes)

    return run_reducer


def test_matches_hot_key_owners_with_bounded_memory(spark, fold):
    def make_batch(key: int, owners: range, is_indexed: bool) -> pa.Table:
        keys = mix_hash(np.full(len(owners), key))
        roles = np.full(len(owners), is_indexed, np.int8)
        return pa.table({"key": keys, "owner": np.array(owners), "role": roles})

    # Key 2 occurs both before and after all batches of hot key 1. Key 3 has a single owner.
    initial_batches = [
        make_batch(2, range(-2, -1), True),
        make_batch(3, range(-9, -8), True),
    ]
    hot_key_batches = [
        make_batch(1, range(start, start + 5), start == 0)
        for start in range(0, 20_000, 5)
    ]
    matcher = KeyMatcher(spark, 20_000)
    batches = [*initial_batches, *hot_key_batches, make_batch(2, range(-1, 0), False)]
    rows, peak_bytes = fold(batches, matcher._settle, matcher._match)
    assert sorted(row["owner"] for row in rows) == list(range(-2, 20_000))
    assert peak_bytes < 1.1 * OVERFULL_BYTES


def test_finds_duplicate_passages_in_any_order_with_bounded_memory(fold):
    rng, window = random.Random(1), 50
    docs = [
        (
            doc_id,
            PASSAGE[rng.randrange(9) : 200 + rng.randrange(9)] * rng.choice([1, 2]),
        )
        for doc_id in rng.sample(range(600), 600)
    ]
    no_anchors = SimpleNamespace(value=np.empty(0, np.uint64))
    anchor_pass = repeats._AnchorPass(
        SuffixSorter(window), parcels.Buckets(1), no_anchors, waves=1, number=0
    )
    doc_batches = (
        pa.record_batch({"doc_id": [n], "variant": [0], "text": [text]})
        for n, text in docs
    )
    map_outputs = [
        part
        for batch in doc_batches
        for segments in anchor_pass._cut(batch)
        for part in anchor_pass._thin_out(segments)
    ]
    rows, peak_bytes = fold(map_outputs, anchor_pass._settle, anchor_pass._compare)

    runs_per_doc = [
        [row for row in rows if row["doc_id"] == doc_id] for doc_id, _ in docs
    ]
    duplicate_positions = [
        {pos for span in spans for pos in range(span["start"], span["end"])}
        for spans in repeats._covered_spans(window, pa.array(runs_per_doc)).to_pylist()
    ]
    assert duplicate_positions == find_duplicate_positions(
        [(n, text.encode()) for n, text in docs], window
    )
    assert peak_bytes < sum(part.nbytes for part in map_outputs) / 8


def test_detects_frequent_anchors_that_occur_once_per_batch(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    shared_text = PASSAGE[:70]
    finder = SuffixSorter(50)
    docs_df = make_documents_df(
        spark, [(n, f"{generate_text(n + 10, 3)} {shared_text}") for n in range(2500)]
    )
    anchors = finder.segments(finder.units(pa.array([shared_text])), None).anchor_hashes
    frequent_anchors = repeats._frequent_anchors(docs_df, finder, buckets=100)
    assert set(anchors) <= set(frequent_anchors)
    assert len(frequent_anchors) < 10
