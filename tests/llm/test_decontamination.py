"""Compare winnowing with a brute-force search for every n-gram of every benchmark item."""

import random
import re

import pyarrow as pa
import pytest

from flatlake.llm.decontamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    PASSAGE,
    collect_in_input_order,
    make_documents_df,
    lower_ascii,
    generate_text,
    positions_to_spans,
)

EDGE_CASE_BENCHMARK_ITEMS = [
    (10, ", ".join(PASSAGE.split()[5:25])),
    (9, " ".join(PASSAGE.split()[12:22])),
    (9, " ".join(PASSAGE.split()[12:22])),
    (8, " ".join(PASSAGE.split()[40:49]) + " one-word-short"),
    (7, "SHORT!"),
    (6, "34 46"),
    (5, "na " * 12),
    (4, " ".join(generate_text(8, 60_000).split()[-10:])),
    (None, generate_text(6, 15)),
    (2, None),
    (1, "?!"),
]


def random_texts(
    seed: int, count: int, min_words: int, max_words: int
) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    lengths = [rng.randint(min_words, max_words) for _ in range(count)]
    return list(enumerate(" ".join(rng.choices("aBé", k=length)) for length in lengths))


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        (EDGE_CASE_DOCS, EDGE_CASE_BENCHMARK_ITEMS),
        (random_texts(1, 100, 0, 200), random_texts(2, 30, 6, 25)),
        (EDGE_CASE_DOCS[:9], []),
        ([], EDGE_CASE_BENCHMARK_ITEMS),
    ],
    ids=["odd", "random", "no items", "no documents"],
)
def test_find_contamination_matches_brute_force(spark, docs, items):
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = {}
    for item_id, text in items:
        item_words = tokenize(text)
        for pos in range(max(len(item_words) - 9, 1) if item_words else 0):
            item_ids_by_ngram.setdefault(item_words[pos : pos + 10], set()).add(item_id)
    expected = []
    for _, text in docs:
        doc_words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for pos in range(len(doc_words) - width + 1):
                if item_ids := item_ids_by_ngram.get(doc_words[pos : pos + width]):
                    hit_positions.update(range(pos, pos + width))
                    matched_ids |= item_ids - {None}
        expected.append(
            (
                len(doc_words),
                positions_to_spans(hit_positions),
                sorted(matched_ids),
                bool(hit_positions),
            )
        )

    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    benchmark = pa.Table.from_pylist(
        [dict(item_id=n, text=text) for n, text in items], schema
    )
    result_df = find_contamination(
        make_documents_df(spark, docs, True), spark.createDataFrame(benchmark)
    )
    assert (
        collect_in_input_order(
            result_df, "n_words", "hit_spans", "item_ids", "contaminated"
        )
        == expected
    )
