"""Remove exact and near-duplicate lines across a corpus.

Identical lines are deduplicated first. MinHash LSH over character shingles generates candidate pairs
among the distinct lines, exact Jaccard similarity verifies them, and union-find builds the connected
components. Only the first line of each component, in corpus order, is kept.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from flatlake.llm.arrays import (
    MAX_HASH,
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    struct_array,
)
from flatlake.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    apply_arrow_kernel,
    materialize,
    stored_step,
    sanitized_text,
    join_document_results,
)
from flatlake.llm.linking import (
    Similarity,
    filter_by_items,
    candidate_pairs,
    similar_components,
)
from flatlake.llm.shingles import Banding, CharacterShingling, Shingling
from flatlake.llm.units import iter_text_chunks

# The false negative rate is about 1 in 10,000 pairs at a similarity of 0.8, and far lower above it.
LINE_BANDING = Banding(bands=32, rows=6)


def _compute_band_hashes(
    shingling: Shingling, banding: Banding, lines: pa.Array
) -> np.ndarray:
    chunk_signatures = [
        shingling.minima(lines[chunk], banding.buckets)
        for chunk in iter_text_chunks(lines)
    ]
    signatures = np.concatenate(chunk_signatures)
    return banding.hashes(signatures, signatures != MAX_HASH)


@stored_step
def _first_lines(
    docs: DataFrame, similarity: Similarity, banding: Banding
) -> DataFrame:
    """Return, per document, the ``numbers`` of the lines that come first in their component."""
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    lines = texts.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("number", "text")
    )
    position = struct(*DOCUMENT_KEY, "number")
    # Checking the first byte skips the regex for most non-blank lines. The grouping key starts with
    # a hash because it sorts faster than text.
    lines = lines.filter((col("text") >= "!") | col("text").rlike(r"\S"))
    items = lines.groupBy(xxhash64("text"), "text").agg(F.min(position).alias("place"))
    items = items.select("text", "place")
    items = materialize(
        items.withColumn("item", monotonically_increasing_id()), "distinct-lines"
    )

    band_hash_fn = partial(_compute_band_hashes, similarity.shingling, banding)
    pairs = candidate_pairs(items.select("item", "text"), banding.bands, band_hash_fn)
    roots = similar_components(items, pairs, pairs, similarity)

    # Most lines have no near-duplicates, so group only the linked lines by component.
    linked = filter_by_items(items.select("item", "place"), roots.select("item")).join(
        roots, "item"
    )
    linked = materialize(linked, "linked-lines")
    canonical = linked.groupBy("root").agg(F.min("place").alias("place"))
    sources = {"distinct": items, "linked": linked, "first": canonical}
    positions = (
        df.select("place.*", lit(kind).alias("kind")) for kind, df in sources.items()
    )
    distinct_numbers, linked_numbers, canonical_numbers = (
        collect_list(when(col("kind") == kind, col("number"))) for kind in sources
    )
    numbers = concat(
        array_except(distinct_numbers, linked_numbers), canonical_numbers
    ).alias("numbers")
    # A document's lines are spread across partitions, so map-side aggregation would not help.
    positions = reduce(DataFrame.union, positions).repartition(*DOCUMENT_KEY)
    return positions.groupBy(*DOCUMENT_KEY).agg(numbers)


def _filter_lines(texts: pa.Array, numbers: pa.Array, is_exempt: pa.Array) -> pa.Array:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_counts = list_lengths(line_lists).astype(np.int64)
    row_indices = lengths_to_parent_indices(line_counts)
    keep_mask = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() == 0
    keep_mask |= is_exempt.to_numpy(zero_copy_only=False)[row_indices]
    doc_offsets = np.repeat(lengths_to_offsets(line_counts)[:-1], list_lengths(numbers))
    keep_mask[doc_offsets + numbers.flatten().to_numpy()] = True
    kept_counts = np.bincount(row_indices[keep_mask], minlength=len(texts))
    kept_lines = list_array(kept_counts, lines.filter(keep_mask))
    return struct_array(
        n_lines=np.where(pc.binary_length(texts).to_numpy() == 0, 0, line_counts),
        n_removed_lines=line_counts - kept_counts,
        kept_text=pc.binary_join(kept_lines, pa.scalar("\n", lines.type)),
    )


def remove_repeated_lines(
    docs: DataFrame,
    shingle_size: int = 7,
    threshold_percent: int = 80,
    banding: Banding = LINE_BANDING,
) -> DataFrame:
    """Keep one line per cluster connected by a Jaccard similarity of at least ``threshold_percent``.

    Texts are split on line feeds, and lines are trimmed and lower-cased for comparison. Each line
    is represented by its shingles of ``shingle_size`` characters, or by the whole line if it is
    shorter. The earliest line of the lowest ``doc_id`` is kept, so duplicates within a document are
    removed too. Blank lines are always kept.

    Adds ``n_lines``, ``n_removed_lines`` and ``kept_text``, which holds the remaining lines verbatim.
    A null or empty text has no lines and an empty ``kept_text``. Duplicate rows count as one document
    and get identical results; different texts with the same id are ordered by hash. Rows with a null
    id keep all their lines and do not affect other rows.
    """
    similarity = Similarity(CharacterShingling(shingle_size), threshold_percent)

    def build_output(canonical_lines: Column) -> Column:
        schema = "n_lines long, n_removed_lines long, kept_text string"
        return apply_arrow_kernel(
            _filter_lines,
            schema,
            sanitized_text(),
            canonical_lines["numbers"],
            col("doc_id").isNull(),
        )

    return join_document_results(
        docs, _first_lines(docs, similarity, banding), build_output
    )
