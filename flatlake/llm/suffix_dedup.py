"""Substring deduplication using a depth-limited radix sort of all suffixes.

A suffix array makes identical windows adjacent (Lee et al., "Deduplicating Training Data Makes
Language Models Better", 2022). It is enough to run an MSD radix sort on the first ``window`` bytes
of each suffix, dropping any group that spans fewer than two documents.

The leading digit is the suffix's minimizer: the minimum hash of the short substrings in its window.
Spark uses it as the partition key. Unlike a byte prefix it is evenly distributed, and adjacent
suffixes share it, so their overlapping bytes can be shuffled once. The remaining digits are the raw
bytes, so the groups left after the final pass are exactly the duplicate windows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from flatlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sliding_min,
)
from flatlake.llm.frames import (
    apply_arrow_kernel,
    stored_step,
    sanitized_text,
    join_document_results,
)
from flatlake.llm.repeats import (
    RepeatFinder,
    Segments,
    select_comparable_texts,
    find_multi_document_groups,
    find_repeated_spans,
)
from flatlake.llm.spans import flatten_spans, coalesce_spans
from flatlake.llm.units import Units, to_binary_array, to_utf8_buffer


class SuffixSorter(RepeatFinder):
    def units(self, texts: pa.Array) -> Units:
        return Units.single_bytes(texts)

    def segments(self, units: Units, docs: pa.RecordBatch) -> Segments:
        ngram_size = max(1, self.window // 3)
        minimizers = sliding_min(
            units.rolling_hashes(ngram_size), self.window - ngram_size + 1
        )
        rows, positions, widths = units.stretches(self.window, minimizers)
        return Segments(
            rows, positions, widths, minimizers[positions], np.zeros_like(rows)
        )

    def repeated_windows(
        self,
        units: Units,
        groups: np.ndarray,
        doc_ids: np.ndarray,
        anchor_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        padded = np.append(units.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(units.data), ">u8", padded, strides=1)
        rows, suffixes = units.windows(self.window)
        groups, depth = groups[rows], 0
        while depth < self.window and len(suffixes):
            # Use as many bytes per digit as fit in the sort key alongside the group ID.
            digit_bytes = min(
                self.window - depth, (63 - int(groups[-1]).bit_length()) // 8
            )
            digits = uint64_view[suffixes + depth] >> (64 - 8 * digit_bytes)
            sort_keys = groups << (8 * digit_bytes) | digits.view(np.int64)
            order = np.argsort(sort_keys, kind="stable")
            is_shared, group_sizes = find_multi_document_groups(
                sort_keys[order], doc_ids[rows[order]]
            )
            order = order[is_shared]
            rows = rows[order]
            suffixes = suffixes[order]
            groups = lengths_to_parent_indices(group_sizes)
            depth += digit_bytes

        min_doc_ids = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, groups, doc_ids[rows])
        is_duplicate = doc_ids[rows] > min_doc_ids[groups]
        return rows[is_duplicate], (suffixes - units.offsets[rows])[is_duplicate]


def _strip_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = to_utf8_buffer(texts)
    rows, starts, ends = flatten_spans(spans)
    lengths = np.diff(offsets)
    np.subtract.at(lengths, rows, ends - starts)
    remaining = np.delete(data, concat_ranges(offsets[rows] + starts, ends - starts))
    return to_binary_array(remaining, lengths_to_offsets(lengths)).cast(pa.binary())


@stored_step
def _repeated_bytes(docs: DataFrame, window: int, waves: int) -> DataFrame:
    return find_repeated_spans(
        docs, select_comparable_texts(docs), SuffixSorter(window), waves
    )


def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, waves: int = 2
) -> DataFrame:
    """Remove each run of ``window`` UTF-8 bytes also found in a document with a lower ``doc_id``.

    Adds ``removed_spans`` (maximal ranges of removed bytes) and ``kept_bytes`` (the remainder).
    ``kept_bytes`` is binary because a span boundary can split a character. Windows are matched
    against the original input and never cross documents. Texts that are null, empty or shorter than
    a window have nothing removed. Matches within a text or between rows with the same ID are
    ignored, so duplicate rows get identical results. Rows with a null ID are excluded from matching.

    Increasing ``waves`` reduces shuffle disk usage at the cost of more scans of the texts.
    """
    if window < 1 or waves < 1:
        raise ValueError("window and waves must be at least 1")

    def remove_matches(matches: Column) -> Column:
        spans = coalesce_spans(matches["spans"])
        kept_bytes = apply_arrow_kernel(
            _strip_byte_spans, "binary", sanitized_text(), spans
        )
        return struct(spans.alias("removed_spans"), kept_bytes.alias("kept_bytes"))

    return join_document_results(
        docs, _repeated_bytes(docs, window, waves), remove_matches
    )
