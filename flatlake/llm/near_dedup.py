"""Cluster near-duplicate documents with HyperMinHash.

Exact duplicates are collapsed first. Each distinct text gets a sketch of 16-bit registers, and LSH
banding generates candidate pairs. A pair's texts are fetched only if its collision-corrected
Jaccard estimate is near or above the threshold, and the pair becomes an edge only if the exact
similarity of its shingle sets meets the threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from flatlake.llm.arrays import struct_array
from flatlake.llm.frames import (
    select_keyed_texts,
    apply_arrow_kernel,
    materialize,
    stored_step,
    sanitized_text,
    join_document_results,
)
from flatlake.llm.hyperminhash import estimate_jaccard, encode_registers
from flatlake.llm.linking import (
    Similarity,
    candidate_pairs,
    similar_components,
    join_pair_values,
)
from flatlake.llm.shingles import Banding, Shingling, WordShingling
from flatlake.llm.units import to_binary_array, to_utf8_buffer

# Fewer than one in a million pairs with a similarity of 0.75 share no band.
DOCUMENT_BANDING = Banding(bands=64, rows=5)

# Pairs estimated up to this many standard errors below the threshold are still verified.
_MAX_STANDARD_ERRORS = 6


def _compute_sketches(shingling: Shingling, buckets: int, texts: pa.Array) -> pa.Array:
    registers = encode_registers(shingling.minima(texts, buckets))
    packed = to_binary_array(
        registers.ravel(), np.arange(len(texts) + 1) * registers.strides[0]
    )
    return struct_array(size=shingling.sizes(texts), registers=packed.cast(pa.binary()))


def _unpack_registers(registers: pa.Array) -> np.ndarray:
    return to_utf8_buffer(registers)[0].view("<u2").reshape(len(registers), -1)


def _compute_band_hashes(banding: Banding, packed: pa.Array) -> np.ndarray:
    registers = _unpack_registers(packed)
    return banding.hashes(registers, registers != 0)


def _passes_sketch_filter(
    threshold: float,
    left: pa.Array,
    right: pa.Array,
    left_sizes: pa.Array,
    right_sizes: pa.Array,
) -> pa.Array:
    sizes = left_sizes.to_numpy(), right_sizes.to_numpy()
    estimates, used_buckets = estimate_jaccard(
        _unpack_registers(left), _unpack_registers(right), *sizes
    )
    std_error = np.sqrt(threshold * (1 - threshold) / used_buckets)
    return pa.array(
        estimates >= threshold - _MAX_STANDARD_ERRORS * std_error - 1 / used_buckets
    )


def _filter_candidate_pairs(
    pairs: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    sketches = col("sketch"), col("pivot_sketch")
    inputs = [sketch[field] for field in ("registers", "size") for sketch in sketches]
    passes_filter = apply_arrow_kernel(
        partial(_passes_sketch_filter, threshold), "boolean", *inputs
    )
    filtered_pairs = join_pair_values(pairs, items, "sketch").filter(passes_filter)
    return materialize(filtered_pairs.select("item", "pivot"), "promising")


def _text_digest() -> Column:
    return unhex(sha2(sanitized_text(), 256))


@stored_step
def _components(docs: DataFrame, similarity: Similarity, banding: Banding) -> DataFrame:
    """Return each distinct text's ``digest``, ``n_shingles`` and its component's minimum id."""
    kernel = partial(_compute_sketches, similarity.shingling, banding.buckets)
    items = (
        select_keyed_texts(docs).groupBy("text").agg(F.min("doc_id").alias("first_id"))
    )
    items = items.withColumns(
        {
            "item": monotonically_increasing_id(),
            "digest": _text_digest(),
            "sketch": apply_arrow_kernel(
                kernel, "size long, registers binary", col("text")
            ),
        }
    )
    items = materialize(items, "distinct-texts")

    eligible_items = items.filter("first_id is not null and sketch.size > 0")
    registers = eligible_items.select("item", "sketch.registers")
    pairs = candidate_pairs(
        registers, banding.bands, partial(_compute_band_hashes, banding)
    )
    filtered_pairs = _filter_candidate_pairs(pairs, items, similarity.percent / 100)
    roots = similar_components(items, pairs, filtered_pairs, similarity)

    members = items.select(
        "item", "digest", "first_id", col("sketch.size").alias("n_shingles")
    )
    members = members.join(roots, "item", "left").withColumn(
        "root", coalesce("root", "item")
    )
    min_ids = materialize(
        members.groupBy("root").agg(F.min("first_id").alias("least_id")), "least-ids"
    )
    return members.join(min_ids, "root").select("digest", "n_shingles", "least_id")


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_percent: int = 75,
    banding: Banding = DOCUMENT_BANDING,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``threshold_percent``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each document is represented
    by its set of ``shingle_size``-word shingles; a shorter document forms a single shingle. A lower
    ``threshold_percent`` needs a ``banding`` with fewer rows to achieve the same recall.

    Adds ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in the connected component) and
    ``kept`` (whether that is the row's own id). Null or blank texts have no shingles and match
    nothing. Rows that share an id are each evaluated on their own text, so duplicate rows get
    identical results. A row with a null id creates no edges, has a null component and is kept.
    """
    components = _components(
        docs, Similarity(WordShingling(shingle_size), threshold_percent), banding
    )

    def assign_component(result: Column) -> Column:
        doc_id = col("doc_id").cast("long")
        is_eligible = doc_id.isNotNull() & (result["n_shingles"] > 0)
        component_id = when(is_eligible, result["least_id"]).otherwise(doc_id)
        return struct(
            result["n_shingles"].alias("n_shingles"),
            component_id.alias("component_id"),
            doc_id.eqNullSafe(component_id).alias("kept"),
        )

    return join_document_results(
        docs, components, assign_component, key={"digest": _text_digest()}
    )
