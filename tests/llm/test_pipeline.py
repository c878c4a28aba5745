"""Check that each pipeline stage drops exactly the test documents that target it."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from flatlake.sources.scratch import materialize
from tests.llm.corpus import generate_text

CORPUS_SCHEMA = pa.schema(
    dict(doc_id=pa.int64(), text=pa.string(), lang=pa.string(), n_chars=pa.int64())
    | dict.fromkeys(["source", "score", "kept", "row"], pa.string())
)


def write_corpus(
    output_dir, docs: list[tuple[int | None, str | None]], benchmark_text: str
) -> str:
    rows = [
        dict(
            doc_id=doc_id, text=text, lang="xx", n_chars=len(text or ""), score="extra"
        )
        for doc_id, text in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, CORPUS_SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, ids_of):
    # All texts are synthetic. The near-duplicate has different line breaks, so no line repeats.
    clean_docs = [(n, generate_text(n, 80)) for n in range(10)]
    near_duplicate = "\n".join(
        " ".join(generate_text(3, 80).split()[pos : pos + 20])
        for pos in range(0, 80, 20)
    )
    benchmark_text = generate_text(50, 12)
    injected_docs = [
        (20, None),
        (21, "### 123"),
        (22, generate_text(1, 80)),
        (23, f"{generate_text(2, 80)}!\n{generate_text(23, 30)}"),
        (24, near_duplicate),
        (25, f"{generate_text(25, 30)} {benchmark_text}"),
        (None, generate_text(26, 5000)),
        clean_docs[4],
    ]
    docs = random.Random(1).sample(
        clean_docs + injected_docs, len(clean_docs + injected_docs)
    )
    data_dir = write_corpus(tmp_path, docs, benchmark_text)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = [doc_id for doc_id, _ in docs]
    input_dtypes = docs_df.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([20, 21], [22], [4, 24], [25])
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), "stage")
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            remaining_ids, key=str
        )
        assert docs_df.dtypes == input_dtypes

    expected_texts = dict(clean_docs) | {
        23: generate_text(23, 30),
        None: generate_text(26, 5000),
    }
    assert {
        row.doc_id: (row.text, row.n_chars, row.score) for row in docs_df.collect()
    } == {doc_id: (text, len(text), "extra") for doc_id, text in expected_texts.items()}
    token_counts_df = (
        corpus_pipeline.pack(spark, docs_df, data_dir).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        n: len(ids_of(text)) + 1 for n, text in expected_texts.items()
    }


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], "an item")).collect()
        == []
    )
