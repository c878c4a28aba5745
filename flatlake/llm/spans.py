"""Utilities for half-open ``[start, end)`` spans over the words or bytes of a text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    collect_list,
    lit,
    struct,
)

from flatlake.llm.arrays import (
    list_array,
    list_lengths,
    lengths_to_parent_indices,
    concat_ranges,
    struct_array,
)

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# Exceeds the maximum byte length of a Spark string, so spans from different rows cannot touch.
_ROW_STRIDE = 2**32


class Spans(NamedTuple):
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def flatten_spans(spans: pa.ListArray) -> Spans:
    bounds = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    return Spans(lengths_to_parent_indices(list_lengths(spans)), *bounds)


def nest_spans(spans: Spans, n_rows: int) -> pa.ListArray:
    counts = np.bincount(spans.rows, minlength=n_rows)
    return list_array(counts, struct_array(start=spans.starts, end=spans.ends))


def merge_spans(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans within each row, and sort them by row and start."""
    starts = np.sort(rows * _ROW_STRIDE + starts)
    ends = np.sort(rows * _ROW_STRIDE + ends)
    is_gap = starts[1:] > ends[:-1]
    rows, starts = np.divmod(np.append(starts[:1], starts[1:][is_gap]), _ROW_STRIDE)
    return Spans(rows, starts, np.append(ends[:-1][is_gap], ends[-1:]) % _ROW_STRIDE)


def propagate_spans(merged: Spans, targets: Spans, shifts: np.ndarray) -> Spans:
    """Extend ``merged`` by copying into each target the coverage ``shifts`` positions before it."""
    source_offsets = targets.rows * _ROW_STRIDE - shifts
    first_overlaps = np.searchsorted(
        merged.rows * _ROW_STRIDE + merged.ends,
        source_offsets + targets.starts,
        "right",
    )
    counts = (
        np.searchsorted(
            merged.rows * _ROW_STRIDE + merged.starts, source_offsets + targets.ends
        )
        - first_overlaps
    )
    source_idx = concat_ranges(first_overlaps, counts)
    target_idx = lengths_to_parent_indices(counts)
    propagated = Spans(
        targets.rows[target_idx],
        np.maximum(
            merged.starts[source_idx] + shifts[target_idx], targets.starts[target_idx]
        ),
        np.minimum(
            merged.ends[source_idx] + shifts[target_idx], targets.ends[target_idx]
        ),
    )
    return merge_spans(*map(np.append, merged, propagated))


def _merge_span_lists(spans: pa.Array) -> pa.Array:
    return nest_spans(merge_spans(*flatten_spans(spans)), len(spans))


def maximal_spans() -> Column:
    """Aggregate the ``start`` and ``end`` of a document's rows into its maximal spans."""
    return arrow_udf(_merge_span_lists, SPANS_SCHEMA)(
        collect_list(struct("start", "end"))
    )


def coalesce_spans(spans: Column) -> Column:
    return coalesce(spans, array().cast(SPANS_SCHEMA))


def total_length(spans: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
