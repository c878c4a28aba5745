"""Text batches as a flat buffer of units (such as bytes or words), with sliding-window operations."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatlake.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_weight,
    concat_ranges,
    runs,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

# Bytes of text processed at a time, sized so that per-byte arrays fit in the CPU cache.
CHUNK_BYTES = 128 * 1024

_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_SPAN_LENGTH = 1024


def iter_text_chunks(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` bytes each, without splitting any text."""
    # Freeing a block this large makes the C allocator reuse array memory between chunks.
    # Otherwise, mapping fresh pages takes as long as the computation itself.
    np.empty(2**24, np.uint8)
    return slice_by_weight(pc.binary_length(texts).to_numpy(), target_bytes)


def build_word_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a ``Units.words`` table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase.encode() if lower_case else b""
    byte_map = dict.fromkeys(separators, SPACE) | dict(
        zip(uppercase, uppercase.lower())
    )
    return bytes(byte_map.get(byte, byte) for byte in range(256))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and per-text offsets of ``texts``, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of ``data`` split at the byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Units:
    """Texts split into units. A position is a unit's index across the whole batch."""

    data: np.ndarray
    bounds: (
        np.ndarray
    )  # byte offset of each unit in ``data``, followed by the final end offset
    offsets: (
        np.ndarray
    )  # position of each text's first unit, followed by the total unit count

    @classmethod
    def single_bytes(cls, texts: pa.Array) -> "Units":
        data, offsets = to_utf8_buffer(texts)
        return cls(data, np.arange(len(data) + 1), offsets)

    @classmethod
    def starting_at(
        cls, is_start: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> "Units":
        """Split ``data`` at each byte flagged in ``is_start`` and at the start of each text."""
        is_boundary = np.append(is_start, True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return cls(data, bounds, np.searchsorted(bounds, offsets))

    @classmethod
    def words(cls, texts: pa.Array, translation_table: bytes) -> "Units":
        """Apply ``translation_table`` and split into words, each with exactly one trailing space."""
        data, offsets = to_utf8_buffer(texts)
        normalized = (
            np.insert(data, offsets[1:], SPACE).tobytes().translate(translation_table)
        )
        data = np.frombuffer(normalized, np.uint8)
        in_word = data != SPACE
        follows_word = np.roll(in_word, 1)
        word_ends = np.flatnonzero(follows_word & ~in_word)
        first_word_positions = np.searchsorted(
            word_ends, offsets + np.arange(len(offsets))
        )
        data = data[in_word | follows_word]
        return cls(
            data, np.append(0, np.flatnonzero(data == SPACE) + 1), first_word_positions
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def values(self) -> pa.LargeBinaryArray:
        return to_binary_array(self.data, self.bounds)

    def cut(
        self, positions: np.ndarray, widths: np.ndarray | int
    ) -> pa.LargeBinaryArray:
        """Extract the bytes of the spans of ``widths`` units starting at ``positions``."""
        starts = self.bounds[positions]
        lengths = self.bounds[positions + widths] - starts
        return to_binary_array(
            self.data.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
        )

    def hashes(self, positions: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Hash each span that ``cut`` would return."""
        prefix_hashes, scales = self._hash_terms()
        return mix_hash(
            (prefix_hashes[positions + widths] - prefix_hashes[positions])
            * scales[positions]
        )

    def rolling_hashes(self, width: int) -> np.ndarray:
        """Hash every window of ``width`` units, including those that cross text boundaries."""
        prefix_hashes, scales = self._hash_terms()
        return mix_hash(
            (prefix_hashes[width:] - prefix_hashes[:-width]) * scales[:-width]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and position of every ``width``-unit window within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return lengths_to_parent_indices(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def stretches(
        self, width: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and width of each span of consecutive same-key windows.

        ``keys`` holds one key per position. Long runs of a key are split into multiple spans.
        """
        text_indices, positions = self.windows(width)
        run_starts, run_lengths = runs(
            text_indices, keys[positions], positions // _MAX_SPAN_LENGTH
        )
        return text_indices[run_starts], positions[run_starts], run_lengths + width - 1

    def _hash_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the polynomial prefix hash at each unit boundary, and the scale factor that
        makes the hash of a span starting there independent of its position."""
        num_bytes = len(self.data)
        powers = np.cumprod(np.full(num_bytes + 1, _HASH_BASE, np.uint64))
        prefix_hashes = np.zeros(num_bytes + 1, np.uint64)
        np.cumsum(powers[:-1] * (self.data + np.uint8(1)), out=prefix_hashes[1:])
        scales = powers[num_bytes - self.bounds] * np.uint64(
            pow(_HASH_BASE, -num_bytes, 2**64)
        )
        return prefix_hashes[self.bounds], scales
