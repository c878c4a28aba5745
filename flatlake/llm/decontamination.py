"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of each sliding
window as a fingerprint. Two texts that share a full window share its fingerprint, so no shared span
of that length is missed. Document fingerprints are joined to benchmark item fingerprints, and each
candidate match is expanded to its surrounding windows, which are verified by exact word comparison.
"""

import math
import string
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
)

from flatlake.llm.arrays import list_array, sliding_min, struct_array
from flatlake.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    apply_arrow_kernel,
    materialize,
    stored_step,
    sanitized_text,
    with_struct_fields,
    join_document_results,
)
from flatlake.llm.spans import maximal_spans, coalesce_spans
from flatlake.llm.units import Units, build_word_translation_table
from flatlake.sources.tables import spread

# Document fingerprints are prefiltered against this fixed-size bit set before any write or
# shuffle. A benchmark that saturates it makes the join larger but does not affect the results.
FILTER_BITS = 2**26

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_ALPHABET = build_word_translation_table(
    bytes(set(range(128)) - set(_ALPHANUMERIC)), lower_case=True
)
_NGRAM_WINDOW_RATIO = 0.6
_WINNOWED_SCHEMA = "n_words long, marks array<struct<fingerprint: long, width: int, start: long, context: string>>"


def _winnow(
    words: Units, width: int, text_mask: np.ndarray, bit_set: np.ndarray | None
) -> tuple[np.ndarray, pa.StructArray]:
    """Fingerprint windows of ``width`` words, keeping each fingerprint's windows as its context."""
    ngram_size = math.ceil(width * _NGRAM_WINDOW_RATIO)
    min_hashes = sliding_min(words.rolling_hashes(ngram_size), width - ngram_size + 1)
    rows, positions, widths = words.stretches(width, min_hashes)
    keep_mask = text_mask[rows]
    if bit_set is not None:
        bits = min_hashes[positions] % FILTER_BITS
        keep_mask &= (bit_set[bits // 64] >> bits % 64) & 1 == 1
    rows = rows[keep_mask]
    positions = positions[keep_mask]
    widths = widths[keep_mask]
    return rows, struct_array(
        fingerprint=min_hashes[positions].view(np.int64),
        width=np.full(len(rows), width, np.int32),
        start=positions - words.offsets[rows],
        context=words.cut(positions, widths).cast(pa.string()),
    )


def _group_fingerprints_by_text(
    words: Units, winnowed: Sequence[tuple[np.ndarray, pa.StructArray]]
) -> pa.Array:
    rows, fingerprints = zip(*winnowed)
    rows = np.concatenate(rows)
    fingerprints = pa.concat_arrays(fingerprints).take(np.argsort(rows, kind="stable"))
    counts = np.bincount(rows, minlength=len(words.counts))
    return struct_array(n_words=words.counts, marks=list_array(counts, fingerprints))


def _winnow_items(window: int, texts: pa.Array) -> pa.Array:
    words = Units.words(texts, _ALPHABET)
    widths = np.clip(words.counts, 1, window)
    distinct_widths = np.unique(widths).tolist()
    return _group_fingerprints_by_text(
        words,
        [_winnow(words, width, widths == width, None) for width in distinct_widths],
    )


def _winnow_documents(
    widths: Sequence[int], bit_set: Broadcast, texts: pa.Array
) -> pa.Array:
    words = Units.words(texts, _ALPHABET)
    text_mask = np.ones(len(texts), bool)
    return _group_fingerprints_by_text(
        words, [_winnow(words, width, text_mask, bit_set.value) for width in widths]
    )


def _build_bit_set(fingerprints: DataFrame) -> np.ndarray:
    bits = fingerprints.select(pmod("fingerprint", lit(FILTER_BITS)).alias("bit"))
    cells = bits.groupBy(expr("bit div 64").alias("cell"))
    cell_masks = cells.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    bit_set = np.zeros(FILTER_BITS // 64, np.int64)
    bit_set[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bit_set.view(np.uint64)


def _expand_windows(fingerprints: DataFrame, *key_columns: str) -> DataFrame:
    """Explode each fingerprint's context into one row per window, with its words and span."""
    fingerprints = fingerprints.withColumn("context", split(rtrim("context"), " "))
    shifts = sequence(lit(0), size("context") - col("width"))
    start = col("start") + col("shift")
    return fingerprints.withColumn("shift", explode(shifts)).select(
        *key_columns,
        "fingerprint",
        array_join(F.slice("context", col("shift") + 1, col("width")), " ").alias(
            "words"
        ),
        start.alias("start"),
        (start + col("width")).alias("end"),
    )


@stored_step
def _overlaps(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    winnowed = apply_arrow_kernel(
        partial(_winnow_items, window), _WINNOWED_SCHEMA, sanitized_text()
    )
    items = benchmark.select("item_id", winnowed.alias("winnowed"))
    item_fingerprints = materialize(
        items.select("item_id", inline("winnowed.marks")), "item-marks"
    )

    widths = sorted(
        row.width for row in item_fingerprints.select("width").distinct().collect()
    )
    bit_set = docs.sparkSession.sparkContext.broadcast(
        _build_bit_set(item_fingerprints)
    )
    kernel = partial(_winnow_documents, widths or [window], bit_set)
    texts = with_struct_fields(
        spread(select_keyed_texts(docs)),
        apply_arrow_kernel(kernel, _WINNOWED_SCHEMA, col("text")),
    )
    texts = materialize(
        texts.drop("text").dropDuplicates(DOCUMENT_KEY), "document-marks"
    )

    doc_fingerprints = texts.select(*DOCUMENT_KEY, inline("marks"))
    candidates = doc_fingerprints.join(
        item_fingerprints, ["fingerprint", "width"], "semi"
    )
    join_keys = ["fingerprint", "words"]
    item_windows = (
        _expand_windows(item_fingerprints, "item_id")
        .select("item_id", *join_keys)
        .distinct()
    )
    matches = _expand_windows(candidates, *DOCUMENT_KEY).join(
        item_windows, join_keys, "semi"
    )
    matches = materialize(matches, "shared-windows")

    spans = matches.groupBy(*DOCUMENT_KEY).agg(maximal_spans().alias("spans"))
    matched_items = (
        matches.select(*DOCUMENT_KEY, *join_keys)
        .distinct()
        .join(item_windows, join_keys)
    )
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    # Union and aggregate instead of joining, because a join would not match rows with a null id.
    combined_df = texts.drop("marks").unionByName(spans, allowMissingColumns=True)
    matched_items = matched_items.groupBy(*DOCUMENT_KEY).agg(item_ids)
    combined_df = combined_df.unionByName(matched_items, allowMissingColumns=True)
    agg_exprs = (
        any_value(name, True).alias(name) for name in ("n_words", "spans", "item_ids")
    )
    return combined_df.groupBy(*DOCUMENT_KEY).agg(*agg_exprs)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Flag document spans that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. An item shorter than ``window`` words is treated as
    a single window, and an item with null text or no words has no windows.

    Adds ``n_words``, ``hit_spans`` (maximal word spans covered by matching windows), ``item_ids``
    (sorted distinct ids of the matched items) and ``contaminated``. An item with a null id still
    produces spans but is omitted from ``item_ids``. Each row is evaluated on its own text, even if
    its id is null or duplicated. Null or empty text has no words and is never flagged, and an empty
    benchmark flags nothing.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    def build_result(overlaps: Column) -> Column:
        return struct(
            overlaps["n_words"].alias("n_words"),
            coalesce_spans(overlaps["spans"]).alias("hit_spans"),
            coalesce(overlaps["item_ids"], array()).alias("item_ids"),
            overlaps["spans"].isNotNull().alias("contaminated"),
        )

    return join_document_results(docs, _overlaps(docs, benchmark, window), build_result)
