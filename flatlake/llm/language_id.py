"""Language identification with a bidirectional recurrent network over UTF-8 bytes.

The network predicts language probabilities for every byte, which are mean-pooled per document.
Texts are split into chunks of ``CHUNK_BYTES`` and processed in batches, so the cost per byte does
not grow with text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from flatlake.llm import gru
from flatlake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
)
from flatlake.llm.frames import (
    apply_arrow_kernel,
    materialize,
    sanitized_text,
    with_struct_fields,
)
from flatlake.llm.units import to_utf8_buffer
from flatlake.sources.scratch import scratch_scope
from flatlake.sources.tables import spread

UNDETERMINED = "und"
CHUNK_BYTES = 128

_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 48


def has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")


def _split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``texts`` as padded, fixed-size byte chunks, with the source row index of each chunk."""
    data, offsets = to_utf8_buffer(texts)
    sizes = np.diff(offsets)
    chunk_counts = -(-sizes // CHUNK_BYTES)
    chunks = np.full(chunk_counts.sum() * CHUNK_BYTES, gru.PADDING, np.uint8)
    chunks[
        concat_ranges(lengths_to_offsets(chunk_counts)[:-1] * CHUNK_BYTES, sizes)
    ] = data
    return chunks.reshape(-1, CHUNK_BYTES), lengths_to_parent_indices(chunk_counts)


def pooled_probabilities(weights: gru.Weights, texts: pa.Array) -> pa.Array:
    """Return each text's language probabilities averaged over its bytes, or zeros if it is empty."""
    (chunks, row_indices), num_languages = _split_into_chunks(texts), len(weights.bias)
    scores = np.zeros((len(texts), num_languages))
    for start in range(0, len(chunks) if num_languages else 0, _INFERENCE_BATCH_SIZE):
        batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
        byte_probs = gru.predict_positions(weights, chunks[batch_slice])
        byte_probs *= (chunks[batch_slice].T != gru.PADDING)[:, None]
        np.add.at(scores, row_indices[batch_slice], byte_probs.sum(axis=0).T)
    scores /= np.maximum(scores.sum(axis=1, keepdims=True), 1e-9)
    return list_array(np.full(len(texts), num_languages), scores.ravel())


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: gru.Weights

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, and ``lang_scores`` for all languages.

        Predictions use only the ``text`` column, without truncation. A text that is null or has no
        letters is labelled ``UNDETERMINED`` with score 0 and null ``lang_scores``, as is every text
        if the model has no languages. Ties go to the language that sorts first.
        """
        kernel = partial(pooled_probabilities, self.weights)
        is_scorable = has_letter() & lit(bool(self.languages))
        scores = apply_arrow_kernel(
            kernel, "array<double>", sanitized_text(), budget=2**20
        )
        docs = with_struct_fields(
            spread(docs), struct(when(is_scorable, scores).alias("lang_scores"))
        )

        languages = lit(list(self.languages)).cast("array<string>")
        best_score = array_max("lang_scores")
        best_position = array_position("lang_scores", best_score).cast("int")
        return docs.withColumns(
            {
                "lang_pred": coalesce(
                    try_element_at(languages, best_position), lit(UNDETERMINED)
                ),
                "score": coalesce(best_score, lit(0.0)),
                "lang_scores": map_from_arrays(languages, "lang_scores"),
            }
        )


def _sample_chunks(docs: DataFrame, max_chunks: int, seed: int) -> pa.Table:
    """Sample up to ``max_chunks`` distinct labelled chunks, with an equal quota per language."""
    labelled = docs.filter(col("lang").isNotNull() & has_letter()).select(
        col("lang").cast("string"), sanitized_text().cast("binary").alias("text")
    )
    labelled = labelled.withColumn(
        "lanes", ceil(octet_length("text") / CHUNK_BYTES).cast("int")
    )
    totals = materialize(
        labelled.groupBy("lang").agg(F.sum("lanes").alias("total")), "languages"
    )
    num_languages = totals.count()
    if num_languages > max_chunks:
        raise ValueError(
            f"{max_chunks} lanes cannot hold an example of each of {num_languages} languages"
        )
    quota = max_chunks // max(num_languages, 1)

    # Downsample by hash to about twice the quota to bound each language's window partition.
    chunks = labelled.join(broadcast(totals), "lang").withColumn(
        "lot", xxhash64("text")
    )
    chunks = chunks.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    chunks = chunks.withColumn("lot", xxhash64("lot", "lane", lit(seed)))
    candidates = chunks.filter(pmod("lot", "total") < 2 * quota).select(
        "lang",
        "lot",
        substring("text", col("lane") * CHUNK_BYTES + 1, CHUNK_BYTES).alias("text"),
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    sample = (
        candidates.distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= quota)
        .toArrow()
    )
    return sample.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _balanced_batches(
    chunks: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    starts, counts = runs(labels)
    while True:
        batch_labels = rng.integers(len(starts), size=_TRAINING_BATCH_SIZE)
        batch = chunks[starts[batch_labels] + rng.integers(counts[batch_labels])]
        # Randomly truncate some chunks so the network also learns to classify short texts.
        lengths = rng.integers(8, 4 * CHUNK_BYTES, size=(len(batch), 1))
        yield np.where(
            np.arange(CHUNK_BYTES) < lengths, batch, gru.PADDING
        ), batch_labels


def fit_language_model(
    docs: DataFrame,
    max_chunks: int = 16_384,
    hidden_size: int = 8,
    steps: int = 250,
    seed: int = 42,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample of at most ``max_chunks`` chunks.

    Chunks are sampled from anywhere in any labelled text using a hash of the text, so the model
    does not depend on ids, row order or partitioning. Rows with a null ``lang`` or no letters are
    ignored. If no rows remain, the model has no languages.
    """
    with scratch_scope(docs.sparkSession):
        sample = _sample_chunks(docs, max_chunks, seed)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    languages = tuple(labels.dictionary.to_pylist())
    rng = np.random.default_rng(seed)
    weights = gru.Weights.random(hidden_size, len(languages), rng)
    if languages:
        chunks, _ = _split_into_chunks(sample["text"].combine_chunks())
        batches = _balanced_batches(chunks, labels.indices.to_numpy(), rng)
        gru.train(weights, batches, rates=np.linspace(0.04, 0.002, steps))
    return LanguageModel(languages, weights)
