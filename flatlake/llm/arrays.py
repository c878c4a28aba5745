"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_HASH = np.uint64(2**64 - 1)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive equal rows."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_weight``, exceeded only by their last element."""
    starts, _ = runs(lengths_to_offsets(weights)[:-1] // target_weight)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating nulls as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def drain_tables(buffer: list[pa.Table]) -> pa.Table:
    """Concatenate the buffered tables and clear ``buffer`` to avoid holding two copies in memory."""
    table = pa.concat_tables(buffer).combine_chunks()
    buffer.clear()
    return table


def rebatch_tables(
    batches: Iterable[pa.Table | pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine ``batches`` into non-empty tables of about ``target_bytes`` each."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(pa.table(batch))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            buffered_bytes = 0
            yield drain_tables(buffer)
    if buffer:
        yield drain_tables(buffer)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[pa.Table]:
    """Yield one table per group from batches already sorted by ``key_columns``."""
    buffer, current_key = [], None
    for batch in batches:
        keys = columns(batch, *key_columns)
        for start, length in zip(*runs(*keys)):
            run_key = [column[start] for column in keys]
            if buffer and run_key != current_key:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, length))
            current_key = run_key
    if buffer:
        yield pa.Table.from_batches(buffer)
